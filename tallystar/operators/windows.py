"""Skew-resistant window functions: row numbers, running totals and lead/lag values.

A standard window sends each group to a single task, or the whole table if there are no groups. Here
the rows are range-partitioned on both the group and order columns, which splits a large group into
even slices. Each slice is evaluated independently, then adjusted with carryover from other slices.

The slices are materialized to scratch storage first. Range boundaries come from a sample, so only a
materialized copy guarantees that every reader, and every retried task, sees the same slices.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallystar.sources.scratch import materialize_with_metrics

_SLICE = "_slice"
_POSITION = "_position"
_GROUP = "_group"

# monotonically_increasing_id() keeps a row's position within its partition in the low 33 bits.
_POSITION_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into per-slice and cross-slice steps.

    `within` is evaluated over a slice's rows, `summary` reduces a slice to one value, `across` is
    evaluated over those summaries, and `combine` merges the results of `within` and `across`.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _additive_measure(
    within: Callable[[WindowSpec], Column], summary: Column
) -> Measure:
    return Measure(
        within,
        summary,
        lambda summaries, window: F.sum(summaries).over(_before(window)),
        lambda local_value, carryover: F.coalesce(local_value, F.lit(0))
        + F.coalesce(carryover, F.lit(0)),
    )


def running_sum(value: Column | str) -> Measure:
    """Return a measure for the cumulative sum within the group, treating nulls as 0."""
    return _additive_measure(
        lambda window: F.sum(value).over(_cumulative_frame(window)), F.sum(value)
    )


def running_count() -> Measure:
    """Return a measure for the 1-based row number within the group."""
    return _additive_measure(lambda window: F.row_number().over(window), F.count("*"))


def rank_by(order: Column) -> Measure:
    """Return a measure for the rank within the group. `order` must be the window's full ordering."""
    return _additive_measure(
        lambda window: F.rank().over(window.orderBy(order)), F.count("*")
    )


def group_sum(value: Column | str) -> Measure:
    """Return a measure for the sum over all rows of the group."""
    return Measure(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        F.sum(value),
        lambda summaries, window: F.sum(summaries).over(_unbounded_frame(window)),
        lambda local_value, carryover: F.coalesce(carryover, local_value),
    )


def last_non_null(value: Column, before: bool = False) -> Measure:
    """Return a measure for the group's last non-null value so far; `before` excludes the current row."""
    frame = _before if before else _cumulative_frame
    return Measure(
        lambda window: F.last(value, ignorenulls=True).over(frame(window)),
        F.max_by(value, F.when(value.isNotNull(), F.col(_POSITION))),
        lambda summaries, window: F.last(summaries, ignorenulls=True).over(
            _before(window)
        ),
    )


def next_value(value: Column) -> Measure:
    """Return a measure for the next row's value, null on the group's last row. `value` must be non-null."""
    return Measure(
        lambda window: F.lead(value).over(window),
        F.min_by(value, _POSITION),
        lambda summaries, window: F.lead(summaries).over(window),
    )


def with_window_measures(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Measure,
) -> DataFrame:
    """Add one column per measure, evaluated over each group in the given order.

    Tied rows fall into the same slice in nondeterministic order, so `order_by` should end with a
    unique column. Null group keys form their own group.
    """
    group_key = F.struct(*group_by) if group_by else F.lit(0)
    sliced_df, num_slices = _sort_into_slices(
        rows.withColumn(_GROUP, group_key), [*group_by, *order_by]
    )
    num_partitions = max(num_slices, rows.sparkSession.sparkContext.defaultParallelism)
    slice_window = Window.partitionBy(*group_by, _SLICE).orderBy(_POSITION)
    return (
        sliced_df.repartitionById(num_partitions, _SLICE)
        .withColumns(
            {f"_inside_{name}": m.within(slice_window) for name, m in measures.items()}
        )
        .join(
            F.broadcast(_compute_slice_carryover(sliced_df, measures)),
            [_SLICE, _GROUP],
            "left",
        )
        .select(
            *rows.columns,
            *[
                m.combine(F.col(f"_inside_{name}"), F.col(f"_carried_{name}")).alias(
                    name
                )
                for name, m in measures.items()
            ],
        )
    )


def with_row_numbers(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, start: int = 1
) -> DataFrame:
    """Add consecutive row numbers from `start` with one shuffle. `order_by` must have no ties."""
    sliced_df, num_slices = _sort_into_slices(rows, order_by)
    slice_sizes = dict(sliced_df.groupBy(_SLICE).count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(num_slices)), initial=start
    )
    slice_offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        F.col(_SLICE)
    ]
    return sliced_df.withColumn(name, slice_offset + F.col(_POSITION)).drop(
        _SLICE, _POSITION
    )


def get_next_id(rows: DataFrame, column: str) -> int:
    """Return the next value of an identity column: its maximum plus 1, or 1 if it is empty."""
    max_id = rows.agg(F.max(column)).first()[0]
    return 1 if max_id is None else max_id + 1


def _sort_into_slices(
    rows: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return the sorted, materialized rows with slice id and position columns, and the slice count."""
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sliced_df, metrics = materialize_with_metrics(
        rows.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({_SLICE: F.spark_partition_id(), _POSITION: position}),
        slices=F.max(_SLICE) + 1,
    )
    return sliced_df, metrics["slices"] or 0


def _compute_slice_carryover(
    sliced_df: DataFrame, measures: dict[str, Measure]
) -> DataFrame:
    """Compute the values that other slices contribute to each slice's groups.

    Only a slice's first and last group can span other slices, so the result has at most two rows
    per shuffle partition, regardless of input size.
    """
    boundary_groups = sliced_df.groupBy(_SLICE).agg(
        F.min(_GROUP).alias("_first"), F.max(_GROUP).alias("_last")
    )
    summaries = (
        sliced_df.join(F.broadcast(boundary_groups), _SLICE)
        .filter((F.col(_GROUP) == F.col("_first")) | (F.col(_GROUP) == F.col("_last")))
        .groupBy(_SLICE, _GROUP)
        .agg(*[m.summary.alias(name) for name, m in measures.items()])
    )
    cross_slice_window = Window.partitionBy(_GROUP).orderBy(_SLICE)
    carryover_columns = [
        m.across(F.col(name), cross_slice_window).alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    return summaries.select(_SLICE, _GROUP, *carryover_columns)
