"""Models trained on the order history and evaluated on later orders."""

from datetime import date

# Default train/test cutoff: models are trained on orders placed before this date.
DEFAULT_CUTOFF = date(2020, 7, 1)
