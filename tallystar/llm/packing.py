"""Pack documents into training sequences using best-fit decreasing (Ding et al., ICML 2024).

`chunk_documents` tokenizes and chunks the text, `assign_to_sequences` bin-packs the chunks, and
`assemble_sequences` builds the padded sequences. Token ids are serialized as little-endian uint32.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallystar.llm.bpe import WordEncoder
from tallystar.llm.ragged import (
    lengths_to_offsets,
    concat_ranges,
    row_indices,
    to_binary,
)
from tallystar.llm.texts import select_id_and_text, iter_text_blocks

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)
_ID_BYTES = 4


def chunk_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append `end_id`, and split into `capacity`-token chunks and a remainder.

    Each chunk has `doc_id`, its `start` in the document, `length`, the document's `doc_tokens`, and
    `token_ids`. A null or empty text yields one chunk containing only `end_id`. Rows are chunked
    independently, including those with null or duplicate ids. Other columns are ignored.
    """
    encoder = WordEncoder(tokenizer_file)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            token_ids, offsets = encoder.encode(block["text"])
            token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
            doc_tokens = np.diff(offsets) + 1
            chunk_counts = -(-doc_tokens // capacity)
            rows = row_indices(chunk_counts)
            starts = concat_ranges(0, chunk_counts) * capacity
            lengths = np.minimum(doc_tokens[rows] - starts, capacity)
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "start": starts,
                    "length": lengths,
                    "doc_tokens": doc_tokens[rows],
                    "token_ids": to_binary(token_ids, lengths_to_offsets(lengths)),
                }
            )

    return select_id_and_text(documents).mapInArrow(chunk_batches, _PIECES_SCHEMA)


class OpenWindows:
    """Partially filled context windows, indexed by remaining capacity in a segment tree.

    Each node stores the largest remaining capacity of any window in its range, or 0 if none.
    """

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._first_leaf = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._first_leaf)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit window and return the window index and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens fits no window of {self._capacity}"
            )
        remaining = self._tightest_room(length)
        if remaining:
            window = self._with_room[remaining].pop()
            self._refresh(remaining)
        else:
            window, remaining = self._opened, self._capacity
            self._opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(window)
            self._refresh(remaining - length)
        return window, self._capacity - remaining

    def _tightest_room(self, length: int) -> int:
        if self._tree[1] < length:
            return 0
        node = 1
        while node < self._first_leaf:
            node = 2 * node if self._tree[2 * node] >= length else 2 * node + 1
        return self._tree[node]

    def _refresh(self, remaining: int) -> None:
        node = self._first_leaf + remaining
        self._tree[node] = remaining if self._with_room[remaining] else 0
        while node > 1:
            node //= 2
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def assign_to_sequences(chunks: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset`, replacing those columns if they exist.

    Chunks are hash-partitioned into `pools` independent pools, regardless of source or order. A few
    thousand chunks per pool make padding negligible. Spark sorts each pool by descending `length`,
    then `doc_id` and `start`, and a task streams through it with only the open windows in memory.
    The result is independent of the input partitioning. Sequence ids are unique but not
    consecutive.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool, windows = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            lengths = batch["piece"].field("length").to_pylist()
            for row, (pool, length) in enumerate(
                zip(batch["pool"].to_pylist(), lengths)
            ):
                if pool != current_pool:
                    current_pool = pool
                    windows = OpenWindows(capacity)
                window, offset = windows.place(length)
                assignments[:, row] = window * pools + pool, offset
            yield pa.record_batch(
                [batch["piece"], *assignments], ["piece", "sequence_id", "offset"]
            )

    schema = StructType().add("piece", chunks.schema)
    pool = F.pmod(F.xxhash64("doc_id", "start", "length"), pools)
    return (
        chunks.select(pool.alias("pool"), F.struct("*").alias("piece"))
        .repartition("pool")
        .sortWithinPartitions(
            "pool", F.desc("piece.length"), "piece.doc_id", "piece.start"
        )
        .mapInArrow(
            pack_partition,
            schema.add("sequence_id", LongType()).add("offset", LongType()),
        )
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Build one row per sequence with `n_tokens`, chunk `doc_ids` and `offsets`, and `token_ids`.

    Token ids are padded to `capacity` unless `n_tokens` is a power of two.
    """
    sorted_chunks = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.repeat(
        F.lit(pad_id.to_bytes(_ID_BYTES, "little").hex()),
        (padded_length - F.col("n_tokens")).cast("int"),
    )
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
    )
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_ids, F.unhex(padding)).alias("token_ids"),
        )
    )
