"""Streaming jobs for the order line change feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import line_total, sum_columns
from tallystar.functions.dates import date_key, truncate_to_day
from tallystar.loads.product_totals import apply_line_changes, compute_line_measures
from tallystar.operators.changes import is_insert, get_latest_changes
from tallystar.operators.frames import union_labelled
from tallystar.operators.incremental import AffectedIds
from tallystar.operators.star import build_product_dimension
from tallystar.sources.database import Database
from tallystar.sources.tables import (
    FACT_SALES,
    LINE_ID,
    ORDER_DETAIL_FEED,
    ORDER_HEADER_FEED,
)
from tallystar.sources.warehouse import Release
from tallystar.streaming.runner import run_stream

LANDED_CHANGES_TABLE = "order_detail_changes"
LIVE_PRODUCT_TOTALS = "live_product_totals"
LIVE_CATEGORY_SALES = "live_category_sales"
LIVE_FACT = "live_fact_sales"
UNMATCHED_LINES = "live_lines_without_header"

_ONE_DAY = timedelta(hours=24)


def stream_land_detail_feed(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each order line change exactly once, flagging those received over 24 hours late."""

    def append_batch(release: Release, batch_df: DataFrame) -> None:
        release.append(LANDED_CHANGES_TABLE, batch_df)

    feed_df = Database(spark, source).read_stream(ORDER_DETAIL_FEED, files_per_batch)
    version = run_stream(
        feed_df.dropDuplicates(["change_id"]),
        target,
        "detail_feed",
        append_batch,
        "append",
    )
    return version.read(LANDED_CHANGES_TABLE).select(
        "change_id",
        "change_type",
        "changed_at",
        truncate_to_day("received_at").alias("received_day"),
        (F.col("received_at") - F.col("changed_at") > _ONE_DAY).alias("is_late"),
        "sales_order_id",
        "sales_order_detail_id",
        line_total().alias("line_total"),
    )


def stream_category_sales(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the category sales report from line changes, retracting superseded values."""
    database = Database(spark, source)

    def update_report(release: Release, batch_df: DataFrame) -> None:
        apply_line_changes(release, LIVE_PRODUCT_TOTALS, batch_df)
        report_df = (
            release.read(LIVE_PRODUCT_TOTALS)
            .join(build_product_dimension(database), "product_id")
            .groupBy("category", "subcategory")
            .agg(*sum_columns("total_sales", "sales_count"))
        )
        release.replace(LIVE_CATEGORY_SALES, report_df)

    feed_df = database.read_stream(ORDER_DETAIL_FEED, files_per_batch)
    measures_df = get_latest_changes(compute_line_measures(feed_df), LINE_ID)
    return run_stream(measures_df, target, "category_sales", update_report).read(
        LIVE_CATEGORY_SALES
    )


def stream_fact_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join header and line inserts into fact rows, regardless of arrival order or delay.

    A line matches a header with the same order ID whose event time is within 24 hours of its own.
    Lines that are still unmatched are tracked in a separate table.
    """
    database = Database(spark, source)
    headers_df = (
        database.read_stream(ORDER_HEADER_FEED, files_per_batch)
        .filter(is_insert() & F.col("sales_order_id").isNotNull())
        .select(
            F.col("change_id").alias("header_change_id"),
            F.col("changed_at").alias("header_entered_at"),
            "sales_order_id",
            date_key("order_date").alias("order_date_key"),
            "customer_id",
            "territory_id",
        )
        .dropDuplicates(["header_change_id"])
    )
    lines_df = (
        database.read_stream(ORDER_DETAIL_FEED, files_per_batch)
        .filter(is_insert())
        .select(
            F.col("change_id").alias("detail_change_id"),
            F.col("changed_at").alias("line_entered_at"),
            "sales_order_id",
            "sales_order_detail_id",
            "product_id",
            "order_qty",
            line_total().alias("sales_amount"),
        )
        .dropDuplicates(["detail_change_id"])
    )
    joined_df = _pairs(headers_df, lines_df)

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        facts_df = batch_df.filter(F.col("kind") == "fact").select(*joined_df.columns)
        release.append(LIVE_FACT, facts_df)
        new_lines_df = batch_df.filter(F.col("kind") == "line").select(
            *lines_df.columns
        )
        unmatched_df = new_lines_df.join(facts_df, "detail_change_id", "left_anti")
        AffectedIds(batch_df, "detail_change_id").replace_in(
            release, UNMATCHED_LINES, unmatched_df
        )

    combined_df = union_labelled("kind", {"fact": joined_df, "line": lines_df})
    return run_stream(combined_df, target, "fact_lines", write_batch, "append").read(
        LIVE_FACT
    )


def _pairs(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Join lines to headers with the same order ID and an event time within 24 hours.

    The day is part of the join key so that a heavily reused ID does not cause a join explosion.
    """
    header_day = truncate_to_day("header_entered_at")
    candidate_day = F.explode(
        F.sequence(F.date_sub(header_day, 1), F.date_add(header_day, 1))
    )
    return (
        lines_df.withColumn("day", truncate_to_day("line_entered_at"))
        .join(headers_df.withColumn("day", candidate_day), ["sales_order_id", "day"])
        .filter(
            F.abs(F.col("line_entered_at") - F.col("header_entered_at")) <= _ONE_DAY
        )
        .select("detail_change_id", "header_change_id", *FACT_SALES.columns)
    )
