"""Helpers for data skew that Spark does not handle automatically."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_SHUFFLE_PARTITIONS = 2**24


def enable_skew_join_split(aggregated_df: DataFrame) -> DataFrame:
    """Prepare an aggregated join side so that Spark can split hot keys on the other side.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle. A side that was just grouped by the join key reuses its partitioning instead, so the
    other side's hot key ends up in one task. This `coalesce` merges no partitions, but it hides
    the partitioning from the planner, which forces another shuffle.
    """
    return aggregated_df.coalesce(_MAX_SHUFFLE_PARTITIONS)


def repartition_by_row_id(
    df: DataFrame, row_id: str, rows_per_task: float
) -> DataFrame:
    """Repartition a materialized table by a unique column to use all cores and limit task size.

    Spark sizes tasks by input bytes, which does not account for rows that later fan out or are
    expensive to process.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, math.ceil(df.count() / rows_per_task)), row_id)


def skew_safe_semi_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is in `keys_df`, tolerating hot keys on either side."""
    return df.join(
        enable_skew_join_split(keys_df.select(key).distinct()), key, "left_semi"
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table with few rows per key; `how` is "inner" or "left".

    Each key's rows are spread over all partitions by hashing `salt_by`. Lookup rows are replicated
    only for the salts in use, so a rare key needs just one copy. `skewed_df` is evaluated twice.
    """
    salted_df = skewed_df.withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), get_shuffle_partitions(skewed_df))
    )
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
