"""Gap filling for daily and monthly time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_date_span(df: DataFrame, day: Column) -> DataFrame:
    """Return one row with a `span` struct of the `first` and `last` day (null if `df` is empty)."""
    return df.agg(
        F.struct(F.min(day).alias("first"), F.max(day).alias("last")).alias("span")
    )


def fill_calendar(
    totals: DataFrame,
    group_by: Sequence[str],
    period: str,
    span: DataFrame,
    unit: str = "day",
) -> DataFrame:
    """Return a row per group for every day or month in `span`, zero-filling missing periods.

    `totals` must have at most one row per group and period, all within the span, so the calendar
    bounds each group's size. Each row is exploded over the gap that follows it, avoiding a join.
    """
    measures = [name for name in totals.columns if name not in (*group_by, period)]
    period_window = Window.partitionBy(*group_by).orderBy(period)
    is_first = F.row_number().over(period_window) == 1
    ranges = totals.withColumn("_span", span.scalar()).withColumns(
        {
            "_from": F.when(is_first, F.col("_span.first")).otherwise(F.col(period)),
            "_to": F.coalesce(
                F.date_sub(F.lead(period).over(period_window), 1), "_span.last"
            ),
        }
    )
    periods = F.explode(F.sequence("_from", "_to", F.expr(f"INTERVAL 1 {unit}")))
    is_observed = F.col("_slot") == F.col(period)
    return ranges.withColumn("_slot", periods).select(
        *group_by,
        F.col("_slot").alias(period),
        *[
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ],
    )
