"""Join and shuffle helpers for corpus-sized tables."""

from pyspark.sql import DataFrame, GroupedData

from tallystar.operators.skew import get_shuffle_partitions


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark a narrow per-document DataFrame as the build side of a shuffle hash join.

    It grows with the corpus, so it is never broadcast, and a hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Repartition and group by `keys` for a Python UDF.

    The explicit partition count stops AQE from coalescing partitions just because they are small.
    """
    return df.repartition(get_shuffle_partitions(df), *keys).groupBy(*keys)
