"""Batch processing of all logged report requests in a single run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, sales_measures, sum_columns
from tallystar.functions.dates import date_key, truncate_to_day
from tallystar.operators import star
from tallystar.operators.ranges import totals_per_range, totals_per_range_and_group
from tallystar.operators.skew import skew_safe_semi_join
from tallystar.sources.database import Database
from tallystar.sources.scratch import materialize
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER, REPORT_REQUEST


def customer_range_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute order count, line count and sales for each request's customer and date range."""
    database = Database(spark, source)
    requests_df = (
        database.read(REPORT_REQUEST)
        .dropna(subset=["customer_id"])
        .select("request_id", "customer_id", "from_date_key", "to_date_key")
    )
    order_totals_df = (
        database.read(ORDER_DETAIL)
        .withColumn("sales_amount", line_total())
        .groupBy("sales_order_id")
        .agg(*sales_measures())
    )
    daily_totals_df = (
        skew_safe_semi_join(database.read(ORDER_HEADER), requests_df, "customer_id")
        .join(order_totals_df, "sales_order_id")
        .groupBy("customer_id", date_key("order_date").alias("order_date_key"))
        .agg(
            F.count("*").alias("order_count"),
            *sum_columns("sales_count", "total_sales")
        )
    )
    measures = ["order_count", "sales_count", "total_sales"]
    range_totals_df = totals_per_range(
        daily_totals_df, requests_df, ["customer_id"], measures
    )
    return range_totals_df.select("request_id", "customer_id", *measures)


def category_range_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute sales and line count per category for each distinct requested date range."""
    database = Database(spark, source)
    daily_totals_df = materialize(
        star.build_catalogued_sales(database)
        .groupBy("category", truncate_to_day("order_date").alias("order_day"))
        .agg(*sales_measures())
    )
    ranges_df = (
        database.read(REPORT_REQUEST).select("from_date_key", "to_date_key").distinct()
    )
    range_totals_df = totals_per_range_and_group(
        daily_totals_df, ranges_df, "category", ["total_sales", "sales_count"]
    )
    return range_totals_df.filter(F.col("sales_count") > 0)
