"""Shuffle one key per word of a corpus without the overhead of one Spark row per word.

Each task sorts its hashed keys and range-partitions them into buckets. Each range is shuffled as a
single row of packed arrays. Keys are deduplicated within a task first, which prevents bucket skew.
"""

import math

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tallystar.llm.ragged import run_starts
from tallystar.operators.skew import get_shuffle_partitions

_KEYS_PER_BUCKET = 1 << 20


def bucket_count(df: DataFrame, n_keys: int) -> int:
    """Return a bucket count of at least one per shuffle partition, each fitting in task memory."""
    return max(get_shuffle_partitions(df), math.ceil(n_keys / _KEYS_PER_BUCKET))


def bucket_ranges(
    sorted_keys: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids of the non-empty buckets and the offsets of their key ranges."""
    bucket_ids = (sorted_keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    offsets = run_starts(bucket_ids)
    return bucket_ids[offsets[:-1]].astype(np.int64), offsets


def compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, split into byte planes so that small values compress well."""
    planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<i8").ravel()


def decompress_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.empty(0, np.int64), *map(unpack, column.to_pylist())])
