"""Sorted Parquet layouts and data-skipping lookups, the equivalent of indexes in a row store.

In a sorted table, every file, row group and page covers a narrow key range, so a filter on the
leading sort key can skip non-matching data using min/max statistics.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from tallystar.operators.calendar import get_date_span
from tallystar.operators.passes import build_hash_filters, build_range_filters
from tallystar.operators.skew import skew_safe_semi_join
from tallystar.operators.windows import last_non_null, with_window_measures

# Lookup keys are split into this many equal-count ranges; numeric keys also into equal-width ranges.
_MAX_KEY_RANGES = 16


class LayoutError(RuntimeError):
    """Raised when a stored table does not have the expected sort order or row count."""


@dataclass(frozen=True)
class Layout:
    """A storage layout sorted on `keys`. If set, `include` lists the only non-key columns stored."""

    name: str
    keys: tuple[str, ...] = ()
    include: tuple[str, ...] | None = None

    def arrange(self, df: DataFrame, row_id: str) -> DataFrame:
        """Partition and sort `df` for writing. A layout without keys hash-partitions by `row_id`."""
        if not self.keys:
            return df.repartition(row_id)
        sorted_df = range_partition_and_sort(
            df, self.keys, spread_by=None if row_id in self.keys else row_id
        )
        return (
            sorted_df
            if self.include is None
            else sorted_df.select(*self.keys, *self.include)
        )

    def in_passes(self, df: DataFrame, row_id: str, passes: int) -> list[DataFrame]:
        """Like `arrange`, but return one DataFrame per pass. Write them in order to get the layout."""
        filters = (
            build_range_filters(df, self.keys[0], passes)
            if self.keys
            else build_hash_filters(row_id, passes)
        )
        return [self.arrange(df.filter(condition), row_id) for condition in filters]


def range_partition_and_sort(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Range-partition by `keys` and sort within partitions, each to be written as one file.

    If keys can repeat, pass a unique column as `spread_by` so a hot key can span several files.
    """
    range_keys = [*keys, spread_by] if spread_by else keys
    partitioned_df = (
        df.repartitionByRange(files, *range_keys)
        if files
        else df.repartitionByRange(*range_keys)
    )
    return partitioned_df.sortWithinPartitions(*keys)


def range_partition_by_dense_key(
    df: DataFrame, key: str, ids: range, files: int
) -> DataFrame:
    """Like `range_partition_and_sort`, but without sampling, for a key whose values are `ids`."""
    ids_per_file = max(1, math.ceil(len(ids) / files))
    partition_id = F.call_function(
        "div", F.col(key) - ids.start, F.lit(ids_per_file)
    ).cast("int")
    return df.repartitionById(files, partition_id).sortWithinPartitions(key)


def range_partition_by_id_distribution(
    df: DataFrame, sample_ids: DataFrame, files: int
) -> DataFrame:
    """Like `range_partition_and_sort`, but without evaluating `df` again to find the boundaries.

    The keys are the columns of `sample_ids`, which holds non-null ids distributed like those in
    `df`. These are split into even ranges, and each row is assigned to its range by binary search.
    """
    keys = sample_ids.columns
    key = F.struct(*keys)
    range_index = F.col("_range")
    ranges = sample_ids.repartitionByRange(files, *keys).groupBy(F.spark_partition_id())
    lower_bounds = sorted(bound for _, bound in ranges.agg(F.min(key)).collect())
    literals = ", ".join(
        f"struct({'L, '.join(map(str, bound))}L)" for bound in lower_bounds
    )
    bounds_array = F.expr(f"array({literals})").cast(ArrayType(sample_ids.schema))
    df = df.withColumn("_range", F.lit(0))
    for bit in reversed(range(len(lower_bounds).bit_length())):
        candidate_index = range_index + (1 << bit)
        meets_lower_bound = F.get(bounds_array, candidate_index) <= key
        df = df.withColumn(
            "_range", F.when(meets_lower_bound, candidate_index).otherwise(range_index)
        )
    return (
        df.repartitionById(files, "_range").drop("_range").sortWithinPartitions(*keys)
    )


def verify_sort_order(
    stored_df: DataFrame, keys: Sequence[str], expected_rows: int
) -> None:
    """Check a Parquet table's row count and that its files are sorted and do not overlap."""
    key = F.struct(*keys)
    file_window = Window.partitionBy("_file").orderBy("_row_index")
    file_stats = (
        _get_run_boundaries(stored_df, keys)
        .withColumn(
            "falls", ~F.col("_is_sorted") | (F.lag(key).over(file_window) > key)
        )
        .groupBy("_file")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.count_if("falls").alias("falls"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
    )
    file_stats = with_window_measures(
        file_stats,
        [],
        ["first_key", "last_key"],
        reached=last_non_null(F.col("last_key"), before=True),
    )
    row_count, unsorted_count, overlap_count = file_stats.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)),
        F.count_if(F.col("falls") > 0),
        F.count_if(F.col("reached") > F.col("first_key")),
    ).first()
    if unsorted_count or overlap_count:
        raise LayoutError(
            f"on {keys}, {unsorted_count} files are unsorted and {overlap_count} overlap"
        )
    if row_count != expected_rows:
        raise LayoutError(f"{row_count} rows were stored instead of {expected_rows}")


def _get_run_boundaries(stored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the first and last row of each contiguous run read from a file, and whether it is sorted.

    The rows in between are checked in the task that reads them, so they are never shuffled.
    """
    sort_keys = [(key, "ascending") for key in keys]

    def summarize_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_ids = batch["_file"].to_numpy()
            row_index = batch["_row_index"].to_numpy()
            run_starts = (
                np.flatnonzero(
                    (file_ids[1:] != file_ids[:-1]) | (np.diff(row_index) != 1)
                )
                + 1
            )
            for start, stop in pairwise([0, *run_starts, len(file_ids)]):
                run = batch[start:stop]
                sort_indices = pc.sort_indices(
                    run, sort_keys, null_placement="at_start"
                ).to_numpy()
                boundary_rows = run.take([0, len(run) - 1]).append_column(
                    "_rows", pa.array([len(run), 0])
                )
                is_sorted = np.array_equal(sort_indices, np.arange(len(run)))
                yield boundary_rows.append_column(
                    "_is_sorted", pa.array([is_sorted] * 2)
                )

    indexed_df = stored_df.select(
        F.xxhash64("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row_index"),
        *keys,
    )
    return indexed_df.mapInArrow(
        summarize_runs, f"{indexed_df.schema.toDDL()}, _rows long, _is_sorted boolean"
    )


def seek(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `lookup_df`, skipping data if the table is sorted on `key`.

    Any number of lookup keys is reduced to a few range filters for the scan, followed by a semi join.
    """
    return skew_safe_semi_join(prune_by_key_ranges(df, lookup_df, key), lookup_df, key)


def prune_by_key_ranges(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Filter `df` to a few key ranges that together cover every key in `lookup_df`."""
    keys = lookup_df.select(key).dropna().distinct()
    bucket_ids = [F.spark_partition_id()]
    if isinstance(keys.schema[key].dataType, NumericType):
        span = get_date_span(keys, F.col(key)).scalar()
        bucket_ids.append(
            F.width_bucket(key, span["first"], span["last"], _MAX_KEY_RANGES)
        )
    bucketed_keys = keys.repartitionByRange(_MAX_KEY_RANGES, key).withColumn(
        "_range", F.struct(*bucket_ids)
    )
    ranges = bucketed_keys.groupBy("_range").agg(F.min(key), F.max(key))
    range_filters = [
        F.col(key).between(min_key, max_key) for _, min_key, max_key in ranges.collect()
    ]
    return df.filter(reduce(or_, range_filters, F.lit(False)))


def get_scanned_row_count(collected_df: DataFrame, column: str) -> int | None:
    """Return the number of rows an already collected query read from the files supplying `column`.

    Spark has no public accessor for this metric, so this returns None when it is unavailable.
    """

    def find_file_scans(node) -> Iterator:
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            yield node
        elif node_type == "AdaptiveSparkPlanExec":
            yield from find_file_scans(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from find_file_scans(node.plan())
        else:
            for index in range(node.children().size()):
                yield from find_file_scans(node.children().apply(index))

    try:
        counts = [
            scan.metrics().apply("numOutputRows").value()
            for scan in find_file_scans(
                collected_df._jdf.queryExecution().executedPlan()
            )
            if column in list(scan.schema().fieldNames())
        ]
    except (AttributeError, Py4JError):
        return None
    return sum(counts) if counts else None
