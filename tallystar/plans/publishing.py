"""Write-audit-publish helpers: a table becomes visible only if it satisfies its constraints."""

from pyspark.sql import DataFrame

from tallystar.operators.constraints import enforce
from tallystar.sources.specs import TableSpec
from tallystar.sources.warehouse import Release, Warehouse


def write_and_validate(release: Release, table: TableSpec, *batches: DataFrame) -> None:
    """Overwrite a table with batches cast to its schema, then validate the written files."""
    release.replace_in_passes(table.name, map(table.conform, batches))
    enforce(table, release.read(table.name), len(batches))


def copy_once(release: Release, table: TableSpec, original: DataFrame) -> DataFrame:
    """Return a table, first copying it from `original` (keeping ids and GUIDs) if it is missing."""
    if table.name not in release:
        release.replace(table.name, table.conform(original))
    return release.read(table.name)


def validate_and_publish(
    table: TableSpec, df: DataFrame, target: str | None
) -> DataFrame:
    """Validate a table against its spec, publish it under `target`, and read it back."""
    with Warehouse(df.sparkSession, target).release() as release:
        write_and_validate(release, table, df)
    return release.read(table.name)


def publish_table(name: str, df: DataFrame, target: str | None) -> DataFrame:
    """Publish a table without constraint validation and read it back."""
    with Warehouse(df.sparkSession, target).release() as release:
        release.replace(name, df)
    return release.read(name)
