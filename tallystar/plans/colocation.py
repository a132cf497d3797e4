"""Bucket order headers and lines by their join key so they can be joined without a shuffle.

That join is the largest shuffle in most reports. Spark only tracks bucketing in its catalog, so
the copy is saved as catalog tables rather than to a warehouse folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import from_records
from tallystar.session import run_concurrently
from tallystar.sources.database import Database
from tallystar.sources.specs import TableSpec
from tallystar.sources.tables import ORDER_ID, SNAPSHOT_TABLES


def colocate_orders(
    spark: SparkSession, source: str, schema: str, buckets: int
) -> DataFrame:
    """Copy the order database into a new catalog schema, with headers and lines bucketed by order.

    Jobs read it as the source `catalog:<schema>`. Spark cannot split a bucket, so this is only
    suitable when no single order is larger than a typical bucket.
    """
    database = Database(spark, source)

    def save_table(table: TableSpec) -> dict:
        df = database.read(table)
        name = f"{schema}.{table.name}"
        if ORDER_ID not in table.columns:
            df.write.saveAsTable(name, "parquet")
            return {"table_name": name, "buckets": None}
        writer = df.repartition(buckets, ORDER_ID).write
        writer.bucketBy(buckets, ORDER_ID).sortBy(ORDER_ID).saveAsTable(name, "parquet")
        return {"table_name": name, "buckets": buckets}

    spark.sql("CREATE SCHEMA IDENTIFIER(:schema)", {"schema": schema})
    records = run_concurrently(
        spark, *[partial(save_table, table) for table in SNAPSHOT_TABLES]
    )
    return from_records(spark, records, "table_name string, buckets int")
