"""Score documents with an unpruned n-gram model trained on the corpus itself.

The model is as large as the corpus, so it is never assembled in full. Texts are stored as blocks of
tokens. Each block's n-gram counts are shuffled to hash buckets and summed, and the global counts
are shuffled back. Each block then builds and traverses only the automaton states and arcs that its
own texts can reach.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.backoff_automaton import (
    END,
    BackoffAutomaton,
    Smoothing,
    TokenStream,
)
from tallystar.llm.joins import repartition_and_group
from tallystar.llm.messages import (
    bucket_count,
    bucket_ranges,
    compress_ints,
    unpack,
    decompress_column,
)
from tallystar.llm.staging import write_staging_table, working_space
from tallystar.llm.texts import (
    hash_strings,
    split_words,
    iter_text_blocks,
    text_or_empty,
)
from tallystar.operators.frames import union_all

_STREAM_COLUMNS = ("vocabulary", "codes", "n_tokens")
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, tokens long, train_tokens long, "
    "vocabulary binary, codes binary, n_tokens binary"
)
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    documents: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens
    are identified by 64-bit hashes. Each output row has `doc_id`, `held_out`, `n_tokens`, `n_known`
    (tokens seen in training), the corpus-wide `train_tokens`, and two log10 probabilities:
    `base_score` from an add-one unigram model and `score` from the full model. Both are 0 if there
    is no training data. A null or empty text contains only the end token. Every input row is
    counted and scored, even if its id is null or duplicated.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    with working_space(documents.sparkSession) as materialize:
        blocks = texts.mapInArrow(_tokenize, _BLOCKS_SCHEMA)
        blocks = write_staging_table(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        total_tokens, train_tokens = _sum_columns(blocks, "tokens", "train_tokens")
        n_buckets = bucket_count(blocks, total_tokens)
        counts_by_order = [
            write_staging_table(_aggregate_ngram_counts(blocks, n, n_buckets))
            for n in range(1, order + 1)
        ]
        root_mass = train_tokens + _sum_columns(counts_by_order[0], "distinct")[0] + 1

        def score_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
            global_counts, stream = global_counts.sort_by(
                "bucket"
            ), _decode_token_stream(block, 0)
            counts = [
                decompress_column(
                    global_counts["counts"].filter(pc.equal(global_counts["order"], n))
                )
                for n in range(1, order + 1)
            ]
            automaton = BackoffAutomaton(stream, counts, root_mass, smoothing)
            unigram_counts = automaton.word_counts[stream.codes]
            starts = ragged.lengths_to_offsets(stream.n_tokens)[:-1] + 1
            return pa.table(
                {
                    "doc_id": block["doc_ids"][0].values,
                    "held_out": block["held_out"][0].values,
                    "n_tokens": stream.n_tokens,
                    "n_known": np.add.reduceat(
                        unigram_counts > 0, starts, dtype=np.int64
                    ),
                    "train_tokens": np.full(len(starts), train_tokens),
                    "base_score": np.add.reduceat(
                        np.log10((unigram_counts + 1) / root_mass), starts
                    ),
                    "score": np.add.reduceat(automaton.traverse(stream.codes), starts),
                }
            )

        global_counts = repartition_and_group(union_all(counts_by_order), "block")
        return materialize(
            repartition_and_group(blocks, "block")
            .cogroup(global_counts)
            .applyInArrow(score_block, _SCORES_SCHEMA)
        )


def _sum_columns(df: DataFrame, *columns: str) -> list[int]:
    return [total or 0 for total in df.agg(*map(F.sum, columns)).first()]


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = split_words(pc.ascii_lower(block["text"]))
        n_tokens = words.lengths + 1
        held_out = block["held_out"].to_numpy(zero_copy_only=False)
        list_offsets = [0, block.num_rows]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, block["doc_id"]),
                "held_out": pa.ListArray.from_arrays(list_offsets, block["held_out"]),
                "tokens": [n_tokens.sum()],
                "train_tokens": [n_tokens[~held_out].sum()],
                "vocabulary": [
                    np.insert(hash_strings(words.vocabulary), END, 0).tobytes()
                ],
                "codes": [
                    compress_ints(np.insert(words.codes + 1, words.offsets, END))
                ],
                "n_tokens": [compress_ints(n_tokens)],
            }
        )


def _decode_token_stream(blocks: pa.Table | pa.RecordBatch, row: int) -> TokenStream:
    vocabulary, codes, n_tokens = (
        blocks[name][row].as_py() for name in _STREAM_COLUMNS
    )
    return TokenStream(
        np.frombuffer(vocabulary, np.uint64), unpack(codes), unpack(n_tokens)
    )


def _aggregate_ngram_counts(blocks: DataFrame, order: int, n_buckets: int) -> DataFrame:
    """Return the global training `counts` of each block's n-grams, per bucket and in key order.

    The `distinct` column sums to the number of distinct n-grams in the training data.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                stream = _decode_token_stream(batch, row)
                ngrams = stream.grams(order)
                held_out = batch["held_out"][row].values.to_numpy(zero_copy_only=False)
                train_ngrams = ngrams.ending_at[1:][
                    np.repeat(~held_out, stream.n_tokens)
                ]
                counts = np.bincount(
                    train_ngrams[train_ngrams >= 0], minlength=len(ngrams.keys)
                )
                bucket_ids, offsets = bucket_ranges(ngrams.keys, n_buckets)
                counts_by_bucket = np.split(counts, offsets[1:])[:-1]
                yield pa.record_batch(
                    {
                        "bucket": bucket_ids,
                        "block": np.full(len(bucket_ids), block_id),
                        "keys": ragged.to_binary(ngrams.keys, offsets),
                        "counts": pa.array(
                            [compress_ints(part) for part in counts_by_bucket],
                            pa.binary(),
                        ),
                    }
                )

    return (
        repartition_and_group(
            blocks.select("block", "held_out", *_STREAM_COLUMNS).mapInArrow(
                count_ngrams, "bucket long, block long, keys binary, counts binary"
            ),
            "bucket",
        )
        .applyInArrow(
            _sum_bucket_counts, "bucket long, block long, counts binary, distinct long"
        )
        .withColumn("order", F.lit(order))
    )


def _sum_bucket_counts(messages: pa.Table) -> pa.Table:
    key_bytes, offsets = ragged.from_binary(messages["keys"])
    keys = key_bytes.view(np.uint64)
    ngram_ids, _ = pd.factorize(keys)
    totals = np.bincount(ngram_ids, decompress_column(messages["counts"])).astype(
        np.int64
    )
    totals_by_block = np.split(totals[ngram_ids], offsets[1:-1] // keys.itemsize)
    return pa.table(
        {
            "bucket": messages["bucket"],
            "block": messages["block"],
            "counts": [compress_ints(block_totals) for block_totals in totals_by_block],
            "distinct": [np.count_nonzero(totals)] + [0] * (len(totals_by_block) - 1),
        }
    )
