"""Candidate generation for substring deduplication: link passages to their reference passages.

Passage `p` of a document contains the windows starting at word offsets `32p` to `32p + 31`. If a
window also occurs in a document with a smaller id, its passage is linked to one passage of such a
document. Windows are compared by 64-bit hash here; the downstream matching is exact.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.joins import repartition_and_group
from tallystar.llm.messages import (
    bucket_count,
    bucket_ranges,
    compress_ints,
    decompress_column,
)
from tallystar.llm.texts import split_words, iter_text_blocks, window_hashes

PASSAGE_WINDOWS = 32
_LINK_COLUMNS = ["doc_id", "passage", "reference_id", "reference_passage"]
_MESSAGES_SCHEMA = (
    "bucket long, hashes binary, doc_ids binary, passages binary, links binary"
)
_BYTES_PER_WORD = 5
# Every Nth occurrence of a window is the reference for the ones after it, which limits fan-in.
_FOLLOWERS = 256


def link_passages(texts: DataFrame, window_words: int) -> DataFrame:
    """Return distinct links as `doc_id`, `passage`, `reference_id` and `reference_passage`.

    Duplicates within a block are linked map-side, so each window is shuffled only for the block's
    lowest-id document containing it. Fan-in per reference stays low even for very frequent windows.
    """
    texts = texts.where(F.col("doc_id").isNotNull())
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_buckets = bucket_count(texts, total_bytes // _BYTES_PER_WORD)

    def link_within_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, counts = window_hashes(split_words(block["text"]), window_words)
            if not len(hashes):
                continue
            doc_ids = np.repeat(block["doc_id"].to_numpy(), counts)
            passages = ragged.concat_ranges(0, counts) // PASSAGE_WINDOWS
            first_idx, links = _link_repeats(hashes, doc_ids, passages)
            bucket_ids, offsets = bucket_ranges(hashes[first_idx], num_buckets)
            parts = np.split(first_idx, offsets[1:-1])
            yield pa.record_batch(
                {
                    "bucket": bucket_ids,
                    "hashes": ragged.to_binary(hashes[first_idx], offsets),
                    "doc_ids": [compress_ints(doc_ids[part]) for part in parts],
                    "passages": [compress_ints(passages[part]) for part in parts],
                    "links": [
                        compress_ints(part.ravel())
                        for part in np.array_split(links, len(parts))
                    ],
                }
            )

    def link_across_blocks(messages: pa.Table) -> pa.Table:
        hashes = ragged.from_binary(messages["hashes"])[0].view(np.uint64)
        _, links = _link_repeats(
            hashes,
            decompress_column(messages["doc_ids"]),
            decompress_column(messages["passages"]),
        )
        links = np.vstack(
            [
                links,
                decompress_column(messages["links"]).reshape(-1, len(_LINK_COLUMNS)),
            ]
        )
        return pa.table(list(links.T), _LINK_COLUMNS)

    return (
        repartition_and_group(
            texts.mapInArrow(link_within_blocks, _MESSAGES_SCHEMA), "bucket"
        )
        .applyInArrow(
            link_across_blocks, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
        .distinct()
    )


def _link_repeats(
    hashes: np.ndarray, doc_ids: np.ndarray, passages: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hash-sorted indices of occurrences in each window's first document, and the links.

    The links connect occurrences in later documents to their reference passages.
    """
    order = np.argsort(hashes)
    run_lengths = np.diff(ragged.run_starts(hashes[order]))
    is_duplicate = np.repeat(run_lengths > 1, run_lengths)
    dup_idx = order[is_duplicate]
    dup_idx = dup_idx[
        np.lexsort((passages[dup_idx], doc_ids[dup_idx], hashes[dup_idx]))
    ]
    order[is_duplicate] = dup_idx

    rank = ragged.concat_ranges(0, run_lengths[run_lengths > 1])
    position = np.arange(len(dup_idx))
    is_new_doc = (rank == 0) | (doc_ids[dup_idx] != np.roll(doc_ids[dup_idx], 1))
    is_new_passage = is_new_doc | (passages[dup_idx] != np.roll(passages[dup_idx], 1))
    num_earlier = rank[np.maximum.accumulate(position * is_new_doc)]
    needs_link = is_new_passage & (num_earlier > 0)
    reference_pos = (position - rank + (num_earlier - 1) // _FOLLOWERS * _FOLLOWERS)[
        needs_link
    ]
    endpoints = dup_idx[needs_link], dup_idx[reference_pos]
    links = np.column_stack(
        [column[idx] for idx in endpoints for column in (doc_ids, passages)]
    )

    is_first = ~is_duplicate
    is_first[is_duplicate] = is_new_passage & (num_earlier == 0)
    return order[is_first], pd.DataFrame(links).drop_duplicates().to_numpy()
