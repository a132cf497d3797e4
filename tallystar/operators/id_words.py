"""Exact statistics for an identity column, computed without shuffling every id.

Each block of 64 consecutive ids is packed into one bitmap word before the shuffle. Ids are issued
sequentially, so this usually shrinks the shuffle by a factor of 64, and it never adds rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import coalesce_default, sum_columns
from tallystar.operators.frames import union_all
from tallystar.operators.passes import build_hash_filters
from tallystar.sources.scratch import materialize

_WORD_BITS = 6
_WORD_SIZE = 2**_WORD_BITS


def word_index(column: str) -> Column:
    return F.shiftright(column, _WORD_BITS)


def count_ids(df: DataFrame, column: str, passes: int = 1) -> DataFrame:
    """Return one row with the non-null id count, the distinct id count and the maximum id."""
    if passes > 1:
        pass_dfs = map(df.where, build_hash_filters(word_index(column), passes))
        counts = union_all(
            materialize(count_ids(pass_df, column)) for pass_df in pass_dfs
        )
        return counts.agg(
            *sum_columns("row_count", "id_count"), F.max("max_id").alias("max_id")
        )
    return _build_bitmap_words(df, column).agg(
        coalesce_default(F.sum("rows")).alias("row_count"),
        coalesce_default(F.sum(F.bit_count("bits"))).alias("id_count"),
        F.max("greatest").alias("max_id"),
    )


def find_words_with_duplicates(df: DataFrame, column: str) -> DataFrame:
    """Return the index (`word`) of each bitmap word that contains a duplicate id."""
    return (
        _build_bitmap_words(df, column)
        .filter(F.bit_count("bits") < F.col("rows"))
        .select("word")
    )


def find_id_runs(df: DataFrame, column: str) -> DataFrame:
    """Return `first_id` and `last_id` for each run of consecutive ids, split at word boundaries."""
    bits = F.col("bits")
    base_id = F.shiftleft("word", _WORD_BITS)

    def get_boundary_ids(neighbour_bits: Column, full_word_offset: int) -> Column:
        boundary_bits = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        offsets = F.filter(
            F.lit(list(range(_WORD_SIZE))),
            lambda offset: F.bit_get(boundary_bits, offset) == 1,
        )
        offsets = F.when(bits == -1, F.lit([full_word_offset])).otherwise(offsets)
        return F.transform(offsets, lambda offset: base_id + offset)

    first_ids = get_boundary_ids(F.shiftleft(bits, 1), 0).alias("first_id")
    last_ids = get_boundary_ids(F.shiftrightunsigned(bits, 1), _WORD_SIZE - 1).alias(
        "last_id"
    )
    return _build_bitmap_words(df, column).select(
        F.inline(F.arrays_zip(first_ids, last_ids))
    )


def _build_bitmap_words(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(word_index(column).alias("word")).agg(
        F.count(column).alias("rows"),
        F.expr(f"bit_or(1L << int({column} & {_WORD_SIZE - 1}))").alias("bits"),
        F.max(column).alias("greatest"),
    )
