"""Reference DuckDB SQL for the results that the jobs compute or approximate.

The queries live in each package's `sql` directory. They are written for readability rather than
scale, and the tests compare job output against them.
"""

from importlib.resources import files


def equivalent_sql(package: str, name: str) -> str:
    """Load a reference query and prepend the shared definitions.

    The query expects views named after the source tables.
    """
    root = files("tallystar")
    shared_sql = (root / "shared_definitions.sql").read_text(encoding="utf-8")
    query = (root / package / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{query})"
