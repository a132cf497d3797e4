import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tallystar.llm import jobs
from tallystar.llm.packing import (
    OpenWindows,
    assemble_sequences,
    chunk_documents,
    assign_to_sequences,
)
from tests.llm.texts import EDGE_CASE_ROWS, read_rows


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_place_selects_best_fit_window(capacity):
    rng = Random(capacity)
    windows = OpenWindows(capacity)
    window_fill = defaultdict(int)
    for _ in range(500):
        length = rng.randint(1, capacity)
        best_fit_offset = max(
            (n for n in window_fill.values() if n + length <= capacity), default=0
        )
        window, offset = windows.place(length)
        assert offset == best_fit_offset == window_fill[window]
        window_fill[window] += length
    with pytest.raises(ValueError):
        windows.place(capacity + 1)


def test_job_packs_each_token_once_with_minimal_padding(spark, sample, library_ids):
    ids_by_doc = {
        i: library_ids(t) + [2]
        for i, t in read_rows(sample, "documents", "doc_id", "text")
    }
    chunks = jobs.pack_documents(spark, sample).collect()
    doc_offsets = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        token_ids = ids_by_doc[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_offsets[chunk.doc_id],
            len(token_ids),
        )
        doc_offsets[chunk.doc_id] += chunk.length
        assert chunk.ids_crc32 == zlib.crc32(
            np.array(token_ids[chunk.start : doc_offsets[chunk.doc_id]], "<u4")
        )
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_offsets == {
        doc_id: len(token_ids) for doc_id, token_ids in ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 4096 and sum(
        sequence_lengths.values()
    ) > 0.99 * 4096 * len(sequence_lengths)


def test_sequences_contain_token_ids_then_padding_for_edge_cases(corpus, library_ids):
    rows = [*EDGE_CASE_ROWS, (1, "long " * 100)]
    chunks_df = chunk_documents(
        corpus(rows), jobs.default_tokenizer(), capacity=12, end_id=2
    )
    token_counts = Counter()
    for row in assemble_sequences(
        assign_to_sequences(chunks_df, 12, pools=5), 12, pad_id=70_000
    ).collect():
        token_ids = np.frombuffer(row.token_ids, "<u4")
        padding = 0 if row.n_tokens in (1, 2, 4, 8) else 12 - row.n_tokens
        assert token_ids[row.n_tokens :].tolist() == [70_000] * padding
        token_counts.update(token_ids[: row.n_tokens].tolist())
    assert token_counts == Counter(
        i for _, text in rows for i in library_ids(text) + [2]
    )


def test_tie_breaking_is_independent_of_partitioning(spark):
    chunks_df = spark.range(300).selectExpr(
        "id doc_id", "0 start", "id % 5 + 1 length", "'x' offset"
    )
    single_partition, multi_partition = (
        assign_to_sequences(chunks_df.repartition(n), 8, pools=3).collect()
        for n in (1, 5)
    )
    assert sorted(single_partition) == sorted(multi_partition)


def test_empty_input_returns_no_sequences(corpus):
    chunks_df = chunk_documents(corpus([]), jobs.default_tokenizer(), 8, 2)
    assert assemble_sequences(assign_to_sequences(chunks_df, 8, 1), 8).isEmpty()
