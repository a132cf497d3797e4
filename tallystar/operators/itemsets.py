"""Exact frequent itemset mining by pattern growth over projected baskets.

Only frequent itemsets are extended, and only with items already found to be frequent together with
the itemset's parent. Identical baskets and suffixes are merged into one weighted row. Baskets are
never exploded into item combinations: each task multiplies its sparse basket matrix by its
transpose and emits the partial counts.

The few largest baskets would be the most expensive, so they are excluded from candidate generation.
This is safe because there are too few of them to reach minimum support, so every frequent itemset
also occurs in another basket. Each item carries a bitmask of the large baskets that contain it, and
their contribution to an itemset's support is computed by intersecting the masks.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import union_all
from tallystar.sources.scratch import materialize, materialize_with_metrics

_MASK_BITS = 62
_BATCHES_PER_PRODUCT = 50
_EMPTY_ARRAY = np.empty(0, np.int64)


class Baskets:
    """Baskets filtered to the items that occur in at least `min_count` of them.

    `lines` has the columns `basket` and `item`, and may repeat an item within a basket. The `items`
    attribute holds each frequent `item` and its support count, `baskets`.
    """

    def __init__(self, lines: DataFrame, min_count: int):
        self.min_count = min_count
        item_counts = materialize(
            lines.groupBy("item").count().filter(F.col("count") >= min_count)
        )
        # Sort items by ascending frequency so the most frequent ones have the shortest suffixes.
        # Basket size is bounded by the number of common items, regardless of its line count.
        sorted_items = F.sort_array(F.collect_set(F.struct("count", "item")))[
            "item"
        ].alias("rest")
        baskets = materialize(
            lines.join(item_counts, "item").groupBy("basket").agg(sorted_items)
        )

        by_size = baskets.orderBy(F.size("rest").desc(), "basket").select("basket")
        largest_ids = [
            row.basket
            for row in by_size.limit(min(min_count - 1, _MASK_BITS)).collect()
        ]
        size_rank = F.array_position(
            F.lit(largest_ids).cast("array<bigint>"), F.col("basket")
        )
        self.items = materialize(
            baskets.withColumn("place", size_rank.cast("int"))
            .select("place", F.explode("rest").alias("item"))
            .groupBy("item")
            .agg(
                F.count("*").alias("baskets"),
                F.expr("bit_or((1L << place) >> 1) AS mask"),
            )
            .filter(F.col("baskets") >= min_count)
        )
        regular_baskets = baskets.filter((size_rank == 0) & (F.size("rest") > 1))
        self._ordinary = regular_baskets.select("rest", F.lit(1).alias("weight"))

    def frequent_pairs(self) -> DataFrame:
        """Return each frequent pair once, as `item_1`, `item_2` and the support count `baskets`."""
        singletons = self.items.withColumnRenamed("item", "item_1")
        return self._extend(singletons, self._ordinary, ["item_1"]).drop("mask")

    def frequent_sets(self, items_per_chunk: int = 1 << 20) -> DataFrame:
        """Return frequent itemsets of size 2 or more, as sorted `items` and the support count `baskets`.

        `items_per_chunk` controls how much data a task holds at once; it does not affect the result.
        """
        itemsets = self.items.withColumnRenamed("item", "item_1")
        projected = self._ordinary
        prefix = ["item_1"]
        levels = []
        while True:
            itemsets = materialize(self._extend(itemsets, projected, prefix))
            next_column = _next_item_column(prefix)
            items = F.sort_array(F.array(*prefix, next_column))
            levels.append(itemsets.select(items.alias("items"), "baskets"))
            extensions = itemsets.groupBy(*prefix).agg(
                F.collect_list(next_column).alias("partners")
            )
            projected, metrics = materialize_with_metrics(
                _extend_prefixes(projected, extensions, prefix, items_per_chunk),
                rows=F.count("*"),
            )
            if not metrics["rows"]:
                return union_all(levels)
            prefix = [*prefix, next_column]

    def _extend(
        self, itemsets: DataFrame, projected: DataFrame, prefix: list[str]
    ) -> DataFrame:
        """Return the frequent itemsets that extend `itemsets` by one item."""
        mask = F.col("mask").bitwiseAND(F.col("item_mask"))
        return (
            _count_cooccurrences(projected, prefix)
            .join(itemsets.select(*prefix, "mask"), prefix)
            .join(self.items.select("item", F.col("mask").alias("item_mask")), "item")
            .select(
                *prefix,
                F.col("item").alias(_next_item_column(prefix)),
                (F.col("weight") + F.bit_count(mask)).alias("baskets"),
                mask.alias("mask"),
            )
            .filter(F.col("baskets") >= self.min_count)
        )


def _next_item_column(prefix: list[str]) -> str:
    return f"item_{len(prefix) + 1}"


class _BasketMatrix:
    """A sparse matrix of weighted baskets, flattened into a single `items` array.

    `rows` has one row per prefix; `at_list` holds the positions of its last item in `items`.
    """

    def __init__(self, baskets: pa.Table, prefix: list[str]):
        *parent_columns, last_column = prefix
        suffixes = baskets["rest"].combine_chunks()
        self.items = suffixes.flatten().to_numpy()
        basket_indices = suffixes.value_parent_indices().to_numpy()
        self.weights = baskets["weight"].to_numpy()[basket_indices]
        self._ends = np.cumsum(suffixes.value_lengths().to_numpy())[basket_indices]
        entries = {name: baskets[name].take(basket_indices) for name in parent_columns}
        entries |= {last_column: self.items, "at": np.arange(len(self.items))}
        self.rows = pa.table(entries).group_by(prefix).aggregate([("at", "list")])

    def following(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions after each of `positions` in its basket, and each suffix's length."""
        ends = self._ends[positions]
        lengths = ends - positions - 1
        return (
            np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum()),
            lengths,
        )


def _extend_prefixes(
    projected: DataFrame, extensions: DataFrame, prefix: list[str], items_per_chunk: int
) -> DataFrame:
    """Append each item of `rest` to the prefix and prune its suffix to the frequent extensions.

    Distinct baskets are hash-partitioned into chunks, and each chunk is cogrouped with the extension
    lists it needs. This avoids copying a basket once per item: tasks emit only the pruned suffixes.
    """
    *parent_columns, last_column = prefix

    def prune_suffixes(baskets: pa.Table, extension_lists: pa.Table) -> pa.Table:
        matrix = _BasketMatrix(baskets, prefix)
        matches = _select_with_row_index(matrix.rows, prefix, "row").join(
            _select_with_row_index(extension_lists, prefix, "list"),
            prefix,
            join_type="inner",
        )
        position_lists = matrix.rows["at_list"].take(matches["row"]).to_numpy()
        items, sizes, weights = [], [], []
        for positions, allowed in zip(
            position_lists, extension_lists["partners"].take(matches["list"]).to_numpy()
        ):
            suffix_positions, lengths = matrix.following(positions)
            is_extension = np.isin(matrix.items[suffix_positions], allowed)
            suffix_ids = np.repeat(np.arange(len(positions)), lengths)[is_extension]
            counts = np.bincount(suffix_ids, minlength=len(positions))
            items.append(
                matrix.items[suffix_positions[is_extension][counts[suffix_ids] > 1]]
            )
            sizes.append(counts[counts > 1])
            weights.append(matrix.weights[positions[counts > 1]])
        suffixes = pa.ListArray.from_arrays(
            np.append(0, np.cumsum(_concat_arrays(sizes))), _concat_arrays(items)
        )
        pruned = _repeat_rows(matches.select(prefix), sizes).append_column(
            "rest", [suffixes]
        )
        return pruned.append_column("weight", [_concat_arrays(weights)])

    distinct_baskets, metrics = materialize_with_metrics(
        _merged(projected.filter(F.size("rest") > 2), parent_columns),
        items=F.sum(F.size("rest")),
    )
    cores = projected.sparkSession.sparkContext.defaultParallelism
    num_chunks = max(cores, math.ceil((metrics["items"] or 0) / items_per_chunk))
    chunk_id = F.pmod(F.xxhash64(*parent_columns, "rest"), num_chunks).alias("chunk")
    chunk_prefixes = distinct_baskets.select(
        chunk_id, *parent_columns, F.explode("rest").alias(last_column)
    ).distinct()
    chunk_extensions = chunk_prefixes.join(
        extensions.filter(F.size("partners") > 1), prefix
    )
    grouped_baskets, grouped_extensions = (
        df.toDF(*df.columns).repartition(num_chunks, "chunk").groupBy("chunk")
        for df in (distinct_baskets.select(chunk_id, "*"), chunk_extensions)
    )
    schema = (
        "".join(f"{name} long, " for name in prefix) + "rest array<long>, weight long"
    )
    return _merged(
        grouped_baskets.cogroup(grouped_extensions).applyInArrow(
            prune_suffixes, schema
        ),
        prefix,
    )


def _merged(baskets: DataFrame, prefix: list[str]) -> DataFrame:
    return baskets.groupBy(*prefix, "rest").agg(F.sum("weight").alias("weight"))


def _select_with_row_index(
    table: pa.Table, columns: list[str], index_column: str
) -> pa.Table:
    return table.select(columns).append_column(index_column, [np.arange(len(table))])


def _repeat_rows(table: pa.Table, arrays: list[np.ndarray]) -> pa.Table:
    """Repeat each row once per element of its corresponding array."""
    return table.take(
        np.repeat(np.arange(len(arrays)), np.fromiter(map(len, arrays), np.int64))
    )


def _concat_arrays(arrays: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([_EMPTY_ARRAY, *arrays])


def _count_cooccurrences(projected: DataFrame, prefix: list[str]) -> DataFrame:
    """Sum `weight` per prefix and `item`, over rows where `item` follows the prefix's last item in `rest`."""

    def compute_sparse_product(baskets: pa.Table) -> pa.Table:
        """Multiply row by row (Gustavson's algorithm), using memory linear in the input size."""
        matrix = _BasketMatrix(baskets, prefix)
        cooccurring_items = []
        totals = []
        for positions in matrix.rows["at_list"].to_numpy():
            suffix_positions, _ = matrix.following(positions)
            unique_items, inverse_indices = np.unique(
                matrix.items[suffix_positions], return_inverse=True
            )
            cooccurring_items.append(unique_items)
            totals.append(
                np.bincount(inverse_indices, matrix.weights[suffix_positions]).astype(
                    np.int64
                )
            )
        entries = _repeat_rows(matrix.rows.select(prefix), cooccurring_items)
        entries = entries.append_column("item", [_concat_arrays(cooccurring_items)])
        return entries.append_column("weight", [_concat_arrays(totals)])

    def count_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_PER_PRODUCT)):
            yield from compute_sparse_product(pa.Table.from_batches(chunk)).to_batches(
                100_000
            )

    schema = ", ".join(f"{name} long" for name in (*prefix, "item", "weight"))
    partial_counts = projected.mapInArrow(count_in_partition, schema)
    return partial_counts.groupBy(*prefix, "item").agg(F.sum("weight").alias("weight"))
