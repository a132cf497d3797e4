"""Detect missing or corrupt rows through mismatched totals and gaps in id sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import MONEY_SUM, line_total, coalesce_default
from tallystar.operators.frames import union_labelled
from tallystar.operators.id_words import find_id_runs
from tallystar.operators.windows import last_non_null, with_window_measures
from tallystar.sources.database import Database
from tallystar.sources.tables import ORDER_DETAIL, ORDER_HEADER


def reconcile_order_totals(spark: SparkSession, source: str) -> DataFrame:
    """List orders with no header, no lines, or a subtotal that differs from their line sum."""
    database = Database(spark, source)
    order_totals = (
        database.read(ORDER_DETAIL)
        .groupBy("sales_order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_total()).cast(MONEY_SUM).alias("line_sum"),
        )
    )
    difference = (F.col("sub_total") - F.col("line_sum")).cast(MONEY_SUM)
    problem = (
        F.when(F.col("sub_total").isNull(), "no_header")
        .when(F.col("line_count").isNull(), "no_lines")
        .when(difference != 0, "mismatch")
    )
    return (
        database.read(ORDER_HEADER)
        .join(order_totals, "sales_order_id", "full")
        .select(
            "sales_order_id",
            problem.alias("problem"),
            "sub_total",
            coalesce_default("line_count").alias("line_count"),
            "line_sum",
            difference.alias("difference"),
        )
        .filter(F.col("problem").isNotNull())
    )


def find_identity_gaps(spark: SparkSession, source: str) -> DataFrame:
    """List the ranges of missing ids in the header and line tables."""
    database = Database(spark, source)
    id_runs = {
        t.name: find_id_runs(database.read(t), t.identity)
        for t in (ORDER_HEADER, ORDER_DETAIL)
    }
    runs_with_previous = with_window_measures(
        union_labelled("table_name", id_runs),
        ["table_name"],
        ["first_id"],
        previous_id=last_non_null(F.col("last_id"), before=True),
    )
    previous_id = F.col("previous_id")
    first_id = F.col("first_id")
    return runs_with_previous.filter(previous_id + 1 < first_id).select(
        "table_name",
        (previous_id + 1).alias("gap_start"),
        (first_id - 1).alias("gap_end"),
        (first_id - 1 - previous_id).alias("missing_count"),
    )
