"""Jobs that check constraints, reconcile totals and profile columns."""
