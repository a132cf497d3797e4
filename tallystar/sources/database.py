"""Read declared tables from a snapshot directory, a warehouse or the Spark catalog."""

from pyspark.sql import DataFrame, SparkSession

from tallystar.sources.specs import TableSpec
from tallystar.sources.warehouse import Warehouse

CATALOG_PREFIX = "catalog:"


class Database:
    """Table reader for one source: a directory, or a catalog schema given as `catalog:<schema>`.

    In a directory, a table is either published by a job or stored as a `<name>.parquet` file or
    directory, so any job can use another job's target as its source. All published tables are read
    from the warehouse version that was current when this instance was created.
    """

    def __init__(self, spark: SparkSession, source: str):
        self.spark, self.root = spark, source.rstrip("/")
        is_catalog = source.startswith(CATALOG_PREFIX)
        self._schema = source.removeprefix(CATALOG_PREFIX) if is_catalog else None
        self._published = None if is_catalog else Warehouse(spark, source).current()

    def has_published(self, table: TableSpec) -> bool:
        return self._published is not None and table.name in self._published

    def read(self, table: TableSpec) -> DataFrame:
        """Read a table's stored columns. The schema is declared, which avoids schema inference."""
        if self._schema:
            return table.conform(self.spark.table(f"{self._schema}.{table.name}"))
        if self.has_published(table):
            return self._published.read(table.name).select(*table.columns)
        return self.spark.read.schema(table.schema).parquet(
            f"{self.root}/{table.name}.parquet"
        )

    def read_published(self, name: str) -> DataFrame:
        """Read a published table by name, whether or not it has a `TableSpec`."""
        if self._published is None:
            raise LookupError(f"{self.root} has no table {name}")
        return self._published.read(name)

    def read_stream(
        self, feed: TableSpec, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a change feed as a streaming DataFrame."""
        # By default, Spark ignores files that are more than a week older than the latest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._schema:
            return feed.conform(reader.table(f"{self._schema}.{feed.name}"))
        # A literal path must be a directory, whereas a glob can also match a single file.
        return reader.schema(feed.schema).parquet(
            f"{self.root}/{{{feed.name}.parquet}}"
        )
