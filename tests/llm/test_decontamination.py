import hashlib
import re
from collections import defaultdict
from random import Random

import pytest

from tallystar.llm import jobs
from tallystar.llm.decontamination import drop_contaminated, measure_contamination
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, generate_words, read_rows


def brute_force(documents: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index, rows = defaultdict(set), []
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)
    lengths = set(map(len, ngram_index))
    for doc_id, text in documents:
        words = tokenize(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        rows.append(
            (doc_id, len(words), sorted(matched_positions), sorted(matched_item_ids))
        )
    return rows


@pytest.fixture
def benchmark_of(corpus):
    return lambda items: corpus(items).withColumnRenamed("doc_id", "item_id")


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_finds_all_matches_for_items_of_any_length(
    corpus, benchmark_of, broadcast_bytes
):
    rng = Random(1)
    item_words = [
        generate_words(rng, length, 3 if length > 4 else 50)
        for length in [*range(1, 14), 40]
    ]
    items = [(i, " ".join(words)) for i, words in enumerate(item_words)]
    items += [items[-1], (20, items[-1][1]), (21, None), (22, "?!")]
    items += [(None, "ROW twice"), (23, "İx")]
    documents = [*EDGE_CASE_ROWS, (100, "w0 " * 30_000 + items[13][1])]
    for doc_id in range(60):
        excerpt = rng.choice(item_words)[rng.randrange(2) :]
        words = (
            generate_words(rng, rng.randrange(3), 3)
            + excerpt
            + generate_words(rng, doc_id % 2 * 50, 3)
        )
        documents.append((doc_id, rng.choice([" ", ", ", "_\n"]).join(words).upper()))
    result_df = measure_contamination(
        corpus(documents), benchmark_of(items), broadcast_bytes=broadcast_bytes
    )
    expected = brute_force(documents, items)
    assert sorted(map(tuple, result_df.collect()), key=str) == sorted(expected, key=str)


def test_drop_contaminated_allows_nine_word_overlap_and_preserves_columns(
    corpus, benchmark_of
):
    item_text = "a b c d e f g h i j"
    documents_df = corpus(
        [(1, item_text), (2, item_text[:-2]), (None, item_text), (3, None)]
    )
    clean_df = drop_contaminated(documents_df, benchmark_of([(1, item_text)]))
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


def test_handles_empty_inputs(corpus, benchmark_of):
    assert measure_contamination(corpus([]), benchmark_of([(1, "a")])).isEmpty()
    assert measure_contamination(corpus([(1, "a")]), benchmark_of([])).collect() == [
        (1, 1, [], [])
    ]


def test_job_matches_brute_force_on_sample_data(spark, sample):
    documents = read_rows(sample, "documents", "doc_id", "text")
    items = read_rows(sample, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, positions, item_ids in brute_force(documents, items):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, bool(positions))
        )
    assert any(row[-1] for row in expected)
    assert sorted(jobs.report_contamination(spark, sample).collect()) == sorted(
        expected
    )
