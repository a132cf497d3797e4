"""Summaries of the order tables and their change feeds, and an entry point for ad hoc SQL."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, sales_measures, sum_money, total_due
from tallystar.functions.dates import truncate_to_day
from tallystar.operators.changes import deduplicate_changes
from tallystar.operators.frames import union_all
from tallystar.sources import tables
from tallystar.sources.database import Database
from tallystar.sources.warehouse import Warehouse


def orders_by_territory_and_status(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate order count and total due by territory and status, including null territories."""
    headers_df = Database(spark, source).read(tables.ORDER_HEADER)
    return headers_df.groupBy("territory_id", "status").agg(
        F.count("*").alias("order_count"), sum_money(total_due()).alias("total_due")
    )


def orders_by_size(spark: SparkSession, source: str) -> DataFrame:
    """Count orders by their number of lines."""
    lines_df = Database(spark, source).read(tables.ORDER_DETAIL)
    line_counts_df = lines_df.groupBy("sales_order_id").agg(
        F.count("*").alias("line_count")
    )
    return line_counts_df.groupBy("line_count").agg(F.count("*").alias("order_count"))


def products_by_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate all order lines by product, sorted by sales descending."""
    lines_df = Database(spark, source).read(tables.ORDER_DETAIL)
    by_product = lines_df.withColumn("sales_amount", line_total()).groupBy("product_id")
    return by_product.agg(*sales_measures()).orderBy(
        F.desc("total_sales"), "product_id"
    )


def products_in_use(spark: SparkSession, source: str) -> DataFrame:
    """List the distinct product IDs referenced by order lines, line changes or report requests."""
    database = Database(spark, source)
    referencing_tables = (
        tables.ORDER_DETAIL,
        tables.ORDER_DETAIL_FEED,
        tables.REPORT_REQUEST,
    )
    return union_all(
        database.read(t).select("product_id").dropna() for t in referencing_tables
    ).distinct()


def header_changes_by_type(spark: SparkSession, source: str) -> DataFrame:
    """Sum the amounts of deduplicated header changes by change type, ignoring nulls."""
    amount_cols = ("sub_total", "tax_amt", "freight")
    feed_df = Database(spark, source).read(tables.ORDER_HEADER_FEED)
    by_type = deduplicate_changes(feed_df, "change_type", *amount_cols).groupBy(
        "change_type"
    )
    return by_type.agg(*[sum_money(name).alias(name) for name in amount_cols])


def line_deliveries_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Count total and priced rows in the line change feed per day received, duplicates included."""
    feed_df = Database(spark, source).read(tables.ORDER_DETAIL_FEED)
    return feed_df.groupBy(truncate_to_day("received_at").alias("received_day")).agg(
        F.count("*").alias("row_count"), F.count("unit_price").alias("priced_count")
    )


def run_sql(spark: SparkSession, source: str, statement: str) -> DataFrame:
    """Run a Spark SQL query against a warehouse.

    Parquet tables are registered as temp views, e.g. `fact.sales` as `fact_sales`.
    """
    version = Warehouse(spark, source).current()
    for name in version.names():
        if version.holds_parquet(name):
            df = version.read(name)
            spec = tables.TABLES_WITH_COMPUTED_COLUMNS.get(name)
            view_df = spec.with_computed(df) if spec else df
            view_df.createOrReplaceTempView(name.replace(".", "_"))
    return spark.sql(statement)
