"""Order numbers, GUIDs and seeded random keys."""

from hashlib import md5
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase
from uuid import UUID

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order number prefix, and the placeholder used when the order id is null.
ORDER_NUMBER_PREFIX = "SO"
MISSING_ORDER_NUMBER = "*** ERROR ***"

# The number of hexadecimal digits in each hyphen-separated group of a GUID.
GUID_GROUPS = (8, 4, 4, 4, 12)
# Length of the prefix shared by sequential GUIDs: the first three groups and their hyphens.
GUID_PREFIX_LENGTH = 19


def order_number(order_id: str = "sales_order_id") -> Column:
    """Derive the user-facing order number from the order id."""
    number = F.concat(F.lit(ORDER_NUMBER_PREFIX), F.col(order_id).cast("string"))
    return F.coalesce(number, F.lit(MISSING_ORDER_NUMBER))


def seeded_digest(seed: int, *keys: Column | str) -> Column:
    """Return the hex MD5 of `seed:key:...`, a pseudorandom value stable across task retries."""
    return F.md5(F.concat_ws(":", F.lit(str(seed)), *keys))


def new_guid(seed: int, *keys: Column | str) -> Column:
    """Generate a deterministic GUID from a seed and a row's keys, independent of partitioning."""
    # Slice as binary to avoid scanning the string's code points for every group.
    digits = seeded_digest(seed, *keys).cast("binary")
    groups = zip(accumulate(GUID_GROUPS, initial=1), GUID_GROUPS)
    return F.concat_ws(
        "-", *[digits.substr(start, size).cast("string") for start, size in groups]
    )


def sequential_guid(seed: int, id_col: str) -> Column:
    """Generate a GUID from a prefix fixed per seed and column name, followed by the encoded id.

    Distinct ids never collide, and the values compress far better than random GUIDs.
    """
    base_uuid = UUID(
        md5(f"{seed}:{id_col}".encode(), usedforsecurity=False).hexdigest()
    )
    return F.concat(F.lit(str(base_uuid)[:GUID_PREFIX_LENGTH]), guid_suffix(id_col))


def guid_suffix(id_col: str) -> Column:
    """Format a 64-bit id as the last two groups of a GUID."""
    digits = F.lpad(F.hex(id_col).cast("binary"), 16, F.lit(b"0"))
    groups = digits.substr(1, 4), digits.substr(5, 12)
    return F.lower(F.concat_ws("-", *[group.cast("string") for group in groups]))


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_guid(text: Column) -> Column:
    """Check whether the text is a well-formed GUID (case-insensitive)."""
    return is_full_match(
        text, "-".join(f"[0-9a-fA-F]{{{size}}}" for size in GUID_GROUPS)
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Used to normalize GUIDs for comparison."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
