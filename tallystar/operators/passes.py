"""Split a large shuffle into several passes to limit how much shuffle data is on disk at once.

Each pass is defined by a filter, and every row matches exactly one. Spark pushes the filter below
the shuffle, even when it is applied to a DataFrame that is already repartitioned and sorted.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ROWS_PER_CORE = 1_000_000
# Every pass rescans the input, so the number of passes must not keep growing with input size.
_MAX_PASSES = 8


def estimate_pass_count(spark: SparkSession, rows: int) -> int:
    """Estimate the number of passes for a row count, such that each pass keeps all cores busy."""
    rows_per_pass = spark.sparkContext.defaultParallelism * _ROWS_PER_CORE
    return max(1, min(_MAX_PASSES, math.ceil(rows / rows_per_pass)))


def build_hash_filters(key: Column | str, passes: int) -> list[Column]:
    """Return one hash filter per pass. Equal keys share a pass, but key order is not preserved."""
    if passes == 1:
        return [F.lit(True)]
    return [
        F.pmod(F.xxhash64(key), passes) == pass_index for pass_index in range(passes)
    ]


def build_range_filters(rows: DataFrame, key: str, passes: int) -> list[Column]:
    """Return up to `passes` filters over ascending, similarly sized ranges of a numeric key, nulls first."""
    quantiles = [pass_index / passes for pass_index in range(1, passes)]
    boundaries = (
        rows.agg(F.percentile_approx(key, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    return build_filters_from_boundaries(key, boundaries or [])


def build_filters_from_boundaries(key: str, boundaries: list[int]) -> list[Column]:
    """Return half-open range filters that split `key` at `boundaries`. The first also matches nulls."""
    if not boundaries:
        return [F.lit(True)]
    value, boundaries = F.col(key), sorted(set(boundaries))
    inner_filters = [
        (value >= start) & (value < stop) for start, stop in pairwise(boundaries)
    ]
    return [
        value.isNull() | (value < boundaries[0]),
        *inner_filters,
        value >= boundaries[-1],
    ]
