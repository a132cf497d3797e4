"""Exact substring deduplication: remove long spans that also occur in an earlier document.

Passages duplicated in later documents form the *reference* set. It is split into shards of bounded
size, each indexed by a suffix automaton. Text is streamed through the automata, and the maximal
spans whose matching statistics reach the threshold are removed.

With only a few shards, the automata are broadcast and every document is matched against all of
them. That costs O(documents * shards), so for larger reference sets each automaton stays in the
task that builds it and candidate passages are shuffled to it. Both strategies give the same result.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallystar.llm.joins import repartition_and_group, hint_shuffle_hash
from tallystar.llm.repeat_index import PASSAGE_WINDOWS, link_passages
from tallystar.llm.staging import write_staging_table, working_space
from tallystar.llm.suffix_automaton import SuffixAutomaton
from tallystar.llm.texts import (
    select_id_and_text,
    row_key,
    iter_text_blocks,
    text_or_empty,
)
from tallystar.operators.skew import get_shuffle_partitions

_NEIGHBOURING_PASSAGES = 64
_SPANS_SCHEMA = "key struct<doc_id:long, text_hash:long>, start long, end long"
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_text": pa.string(),
    }
)


def remove_repeated_spans(
    documents: DataFrame,
    min_words: int = 13,
    shard_passages: int = 2500,
    broadcast_shards: int = 3,
) -> DataFrame:
    """Remove spans of at least `min_words` words that also occur under a smaller `doc_id`.

    Words are split on ASCII whitespace and compared without normalization. Duplicates within one
    document are kept. Returns one row per input row with `doc_id`, `n_words`, `n_removed`, the
    `removed` word ranges, and `kept_text` joined by single spaces. Null text is treated as empty.
    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Other columns are ignored.
    """
    texts = documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    with working_space(documents.sparkSession) as save_result:
        links = write_staging_table(
            link_passages(select_id_and_text(documents), min_words)
        )
        num_shards = max(1, math.ceil(links.count() / shard_passages))
        if num_shards <= broadcast_shards:
            assignments = _assign_shards(links, num_shards).where("is_reference")
            spans = _match_with_broadcast(
                texts, _extract_passages(texts, assignments, min_words), min_words
            )
        else:
            assignments = _assign_shards(
                links, max(num_shards, 4 * get_shuffle_partitions(links))
            )
            spans = _match_in_shards(
                _extract_passages(texts, assignments, min_words), min_words
            )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        spans_by_key = save_result(
            spans.groupBy("key").agg(sorted_spans.alias("spans"))
        )
    texts_with_spans = texts.join(hint_shuffle_hash(spans_by_key), "key", "left")
    return texts_with_spans.mapInArrow(
        _remove_spans_from_batches, from_arrow_schema(_RESULT_SCHEMA)
    )


def _assign_shards(links: DataFrame, num_shards: int) -> DataFrame:
    """Assign both passages of each link to the shard of its reference passage."""
    passage_group = F.floor(F.col("reference_passage") / _NEIGHBOURING_PASSAGES)
    shard = F.pmod(F.xxhash64("reference_id", passage_group), num_shards).alias("shard")
    candidates = links.select(
        "doc_id", "passage", shard, F.lit(False).alias("is_reference")
    )
    return candidates.union(
        links.select("reference_id", "reference_passage", shard, F.lit(True))
    )


def _extract_passages(
    texts: DataFrame, assignments: DataFrame, min_words: int
) -> DataFrame:
    """Return each assigned passage with its `words` and its `start` word offset."""

    def slice_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length = PASSAGE_WINDOWS + min_words - 1
        for block in iter_text_blocks(batches):
            passages = []
            for text, requested in zip(block["text"].to_pylist(), block["wanted"]):
                words, starts = (
                    text.split(),
                    requested.values.field("start").to_pylist(),
                )
                passages += [
                    b" ".join(words[start : start + length]) for start in starts
                ]
            keys = block["key"].take(block["wanted"].value_parent_indices())
            rows = pa.RecordBatch.from_struct_array(block["wanted"].flatten())
            yield rows.append_column("key", keys).append_column(
                "words", pa.array(passages)
            )

    start = (F.col("passage") * PASSAGE_WINDOWS).alias("start")
    requests = assignments.groupBy("doc_id").agg(
        F.collect_set(F.struct("shard", "is_reference", start)).alias("wanted")
    )
    key_ddl = texts.schema["key"].simpleString()
    return texts.join(
        hint_shuffle_hash(requests), F.col("key.doc_id") == F.col("doc_id")
    ).mapInArrow(
        slice_passages,
        f"shard:long, is_reference:boolean, start:long, {key_ddl}, words:binary",
    )


def _build_automaton(passages: list[dict]) -> SuffixAutomaton:
    return SuffixAutomaton.of(
        (row["key"]["doc_id"], row["words"].split())
        for row in passages
        if row["is_reference"]
    )


def _span_rows(
    keys: pa.Array, matches: list[tuple[int, int, int]]
) -> dict[str, pa.Array]:
    indices, starts, ends = (
        pa.array([span[i] for span in matches], pa.int64()) for i in range(3)
    )
    return {"key": keys.take(indices), "start": starts, "end": ends}


def _match_with_broadcast(
    texts: DataFrame, references: DataFrame, min_words: int
) -> DataFrame:
    shards: dict[int, list[dict]] = {}
    for passage in references.toArrow().to_pylist():
        shards.setdefault(passage["shard"], []).append(passage)
    sc = texts.sparkSession.sparkContext
    automata_bc = sc.broadcast(
        [vars(_build_automaton(passages)) for passages in shards.values()]
    )

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [SuffixAutomaton(**fields) for fields in automata_bc.value]
        for block in iter_text_blocks(batches):
            matches = [
                (row_idx, *span)
                for row_idx, row in enumerate(block.to_pylist())
                for automaton in automata
                for span in automaton.repeated_spans(
                    row["key"]["doc_id"], row["text"].split(), min_words
                )
            ]
            yield pa.record_batch(_span_rows(block["key"], matches))

    return texts.where(F.col("key.doc_id").isNotNull()).mapInArrow(
        match_batches, _SPANS_SCHEMA
    )


def _match_in_shards(passages: DataFrame, min_words: int) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        rows = shard.to_pylist()
        automaton = _build_automaton(rows)
        matches = [
            (row_idx, row["start"] + start, row["start"] + end)
            for row_idx, row in enumerate(rows)
            if not row["is_reference"]
            for start, end in automaton.repeated_spans(
                row["key"]["doc_id"], row["words"].split(), min_words
            )
        ]
        return pa.table(_span_rows(shard["key"], matches))

    return repartition_and_group(passages, "shard").applyInArrow(
        match_shard, _SPANS_SCHEMA
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows = [_remove_spans_from_text(**row) for row in block.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _remove_spans_from_text(key: dict, text: bytes, spans: list[dict] | None) -> dict:
    words = text.split()
    kept_words = []
    merged_spans = []
    position = 0
    for span in spans or ():
        if not merged_spans or span["start"] > position:
            kept_words += words[position : span["start"]]
            merged_spans.append(span)
        position = merged_spans[-1]["end"] = max(position, span["end"])
    kept_words += words[position:]
    return {
        "doc_id": key["doc_id"],
        "n_words": len(words),
        "n_removed": len(words) - len(kept_words),
        "removed": merged_spans,
        "kept_text": b" ".join(kept_words),
    }
