"""Totals over many date ranges at once, computed as differences of running totals.

A range join costs O(ranges * rows). Looking up a running total at both ends of each range costs
O(ranges + rows), however much the ranges overlap.

A range is `from_date_key` to `to_date_key`, both inclusive. A null bound means unbounded, a bound
need not be a valid date, and a reversed range is empty.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default
from tallystar.functions.dates import last_date_on_or_before
from tallystar.operators.calendar import fill_calendar, get_date_span
from tallystar.operators.frames import union_all
from tallystar.operators.windows import with_window_measures, running_sum

_LEAST_KEY, _GREATEST_KEY = -(2**31), 2**31 - 1


def _with_boundary_keys(ranges: DataFrame) -> DataFrame:
    """Add each range's exclusive start key and inclusive end key; they are equal if it is empty."""
    exclusive_start = coalesce_default("from_date_key", _LEAST_KEY).cast("long") - 1
    inclusive_end = F.greatest(
        exclusive_start, coalesce_default("to_date_key", _GREATEST_KEY)
    )
    return ranges.withColumns({"_before": exclusive_start, "_through": inclusive_end})


def totals_per_range(
    daily_df: DataFrame,
    ranges: DataFrame,
    entity_keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return each distinct row of `ranges` with the totals for its entity, or 0 if there are none.

    `daily_df` holds the measures per entity, such as a customer, and `order_date_key`.
    """
    endpoints = F.array(
        F.struct(F.col("_before").alias("order_date_key"), F.lit(-1).alias("_sign")),
        F.struct(F.col("_through").alias("order_date_key"), F.lit(1).alias("_sign")),
    )
    endpoints_df = _with_boundary_keys(ranges).select(
        *entity_keys, F.struct(*ranges.columns).alias("_range"), F.inline(endpoints)
    )
    # Daily rows have a null `_range`, so they sort before the endpoints on the same day.
    running_totals = with_window_measures(
        union_all(
            [daily_df.select(*entity_keys, "order_date_key", *measures), endpoints_df]
        ),
        entity_keys,
        ["order_date_key", "_range"],
        **{f"_{name}": running_sum(name) for name in measures},
    )
    return (
        running_totals.filter(F.col("_sign").isNotNull())
        .groupBy("_range")
        .agg(
            *[
                F.sum(F.col("_sign") * F.col(f"_{name}")).alias(name)
                for name in measures
            ]
        )
        .select("_range.*", *measures)
    )


def totals_per_range_and_group(
    daily_df: DataFrame, ranges: DataFrame, group_key: str, measures: Sequence[str]
) -> DataFrame:
    """Return the totals of every group for each distinct row of `ranges`.

    `daily_df` holds the measures per group, such as a category, and `order_day`. It is read more
    than once, so pass a materialized table. Ranges entirely outside the calendar produce no rows.
    """
    span = get_date_span(daily_df, F.col("order_day"))
    cumulative_window = Window.partitionBy(group_key).orderBy("order_day")
    running_totals = fill_calendar(daily_df, [group_key], "order_day", span).select(
        group_key,
        "order_day",
        *[F.sum(name).over(cumulative_window).alias(name) for name in measures],
    )

    def build_endpoint(boundary_column: str, sign: int):
        day = F.least(
            last_date_on_or_before(F.col(boundary_column)), F.col("_span.last")
        )
        return F.struct(day.alias("order_day"), F.lit(sign).alias("_sign"))

    endpoints_df = (
        _with_boundary_keys(ranges)
        .withColumn("_span", span.scalar())
        .select(
            *ranges.columns,
            F.inline(
                F.array(build_endpoint("_before", -1), build_endpoint("_through", 1))
            ),
        )
    )
    return (
        endpoints_df.join(running_totals, "order_day")
        .groupBy(*ranges.columns, group_key)
        .agg(*[F.sum(F.col("_sign") * F.col(name)).alias(name) for name in measures])
    )
