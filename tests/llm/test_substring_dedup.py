import hashlib
from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallystar.llm import jobs
from tallystar.llm.substring_dedup import remove_repeated_spans
from tallystar.llm.suffix_automaton import SuffixAutomaton
from tests.llm.texts import EDGE_CASE_ROWS, generate_words, read_rows, split_words


def brute_force(documents: list[tuple], ngram_size: int) -> list[tuple]:
    tokenized_docs = [(i, tuple(split_words(text))) for i, text in documents]
    min_doc_ids = {}
    rows = []
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - ngram_size + 1):
            min_doc_ids.setdefault(words[start : start + ngram_size], doc_id)
    for doc_id, words in tokenized_docs:
        removed = set()
        for start in range(len(words) - ngram_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[words[start : start + ngram_size]] < doc_id
            ):
                removed.update(range(start, start + ngram_size))
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        rows.append((doc_id, len(words), len(removed), deduplicated_text))
    return rows


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 4), st.text("abc", max_size=25))),
    st.integers(1, 5),
)
def test_automaton_only_matches_spans_from_lower_doc_ids(passages, ngram_size):
    automaton = SuffixAutomaton.of(passages)
    expected = brute_force([(i, " ".join(text)) for i, text in passages], ngram_size)
    for (doc_id, text), (*_, expected_text) in zip(passages, expected):
        removed = {
            i
            for span in automaton.repeated_spans(doc_id, text, ngram_size)
            for i in range(*span)
        }
        assert (
            " ".join(word for i, word in enumerate(text) if i not in removed)
            == expected_text
        )


@pytest.mark.parametrize("broadcast_shards", [0, 100])
def test_broadcast_and_routed_shards_match_brute_force(corpus, broadcast_shards):
    rng = Random(4)
    shared_text = generate_words(rng, 20)
    long_text = generate_words(rng, 20_000)
    texts = [generate_words(rng, rng.randrange(120), 2) for _ in range(40)]
    texts += [generate_words(rng, i % 40) + shared_text[i % 9 :] for i in range(900)]
    texts += [
        long_text,
        long_text[5:17],
        long_text[31:44] + ["x"] + long_text[9000:12_000],
        ["same"] * 500,
    ]
    doc_ids = rng.sample(range(5000), len(texts))
    documents = [(i, " \n".join(text)) for i, text in zip(doc_ids, texts)]
    documents += [
        *EDGE_CASE_ROWS,
        (None, " ".join(shared_text)),
        (9005, " ".join(shared_text)),
        documents[-1],
    ]
    results = remove_repeated_spans(
        corpus(documents), 13, 700, broadcast_shards
    ).collect()
    actual = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in results]
    assert Counter(actual) == Counter(brute_force(documents, 13))
    assert all(
        sum(end - start for start, end in r.removed) == r.n_removed for r in results
    )


def test_job_matches_brute_force_on_sample_data(spark, sample):
    rows = brute_force(read_rows(sample, "documents", "doc_id", "text"), 13)
    expected = [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]
    assert sorted(jobs.remove_repeated_passages(spark, sample).collect()) == sorted(
        expected
    )


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_spans(corpus([])).isEmpty()
