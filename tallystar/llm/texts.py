"""Tokenize and hash text within a task, in blocks of a few megabytes."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.ragged import (
    from_binary,
    lengths_to_offsets,
    concat_ranges,
    iter_bounded_slices,
)

BLOCK_BYTES = 4 << 20

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_MIX_1 = 0xBF58476D1CE4E5B9
_MIX_2 = 0x94D049BB133111EB


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return documents.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))


def row_key() -> Column:
    """Return a key for joining results back to their row, even if `doc_id` is null or not unique."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64(text_or_empty()).alias("text_hash"))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of bounded text size. An oversized text gets its own block."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in iter_bounded_slices(lengths_to_offsets(sizes), block_bytes):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Tokenized texts, dictionary-encoded as a ragged array of vocabulary indices."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into words on ASCII whitespace."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    values = values + np.uint64(_GOLDEN)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(_MIX_1)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(_MIX_2)
    return values ^ (values >> np.uint64(31))


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each polynomial prefix hash by one word."""
    return prefix_hashes * np.uint64(_GOLDEN) + word_hashes


def wrapping_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array of hashes, modulo 2 ** 64."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets])


def hash_strings(strings: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across tasks."""
    data, offsets = from_binary(strings)
    indexed_bytes = (concat_ranges(0, np.diff(offsets)) << 8 | data).view(np.uint64)
    return mix_hash(wrapping_sums(mix_hash(indexed_bytes), offsets))


def window_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every sliding window of `size` words, and the window count per text."""
    hashes = words.hashes()
    num_windows = max(len(hashes) - size + 1, 0)
    windows = hashes[:num_windows]
    for shift in range(1, size):
        windows = extend_hashes(windows, hashes[shift : shift + num_windows])
    counts = np.maximum(words.lengths - size + 1, 0)
    return mix_hash(windows[concat_ranges(words.offsets[:-1], counts)]), counts
