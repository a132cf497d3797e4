"""Helpers for comparing job results with reference SQL run by DuckDB on the same files."""

from pathlib import Path

import duckdb
import pyarrow as pa

from tallystar.equivalent_sql import equivalent_sql
from tests.rows import SOURCE_TABLES


def connect(source: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per source table."""
    connection = duckdb.connect()
    for name in SOURCE_TABLES:
        path = Path(source, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(name)
    return connection


def run_reference_query(package: str, name: str, source: str | Path) -> list[tuple]:
    """Run one of the library's reference queries and return its rows, sorted with nulls first."""
    ordered_sql = f"{equivalent_sql(package, name)} ORDER BY ALL NULLS FIRST"
    with connect(source) as connection:
        return connection.sql(ordered_sql).fetchall()


def assert_same_as_sql(result: pa.Table, sql: str, source: str | Path) -> None:
    """Assert that column names, types and rows match. Doubles use ten significant digits."""
    with connect(source) as connection:
        connection.execute(f"CREATE TABLE expected AS {sql}")
        connection.register("actual", result)
        expected, actual = connection.sql("FROM expected"), connection.sql(
            "FROM actual"
        )
        assert actual.columns == expected.columns
        assert actual.types == expected.types
        select_list = ", ".join(
            f"printf('%.9e', {name} + 0.0)" if str(dtype) == "DOUBLE" else f'"{name}"'
            for name, dtype in zip(expected.columns, expected.types)
        )
        extra, missing = (
            connection.sql(
                f"SELECT {select_list} FROM {a} EXCEPT ALL SELECT {select_list} FROM {b}"
            ).fetchall()
            for a, b in (("actual", "expected"), ("expected", "actual"))
        )
        assert not extra and not missing, f"surplus {extra[:3]}, missing {missing[:3]}"
