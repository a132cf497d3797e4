import zlib
from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from tallystar.llm import jobs
from tallystar.llm.backoff_automaton import Smoothing
from tallystar.llm.language_model import score_documents
from tests.llm.texts import EDGE_CASE_ROWS, ascii_lower, generate_words, split_words


def brute_force(documents: list[tuple], order: int) -> list[tuple]:
    """Score documents by interpolating n-gram counts directly, without the backoff automaton.

    Documents whose ID is divisible by 3 are held out from training.
    """
    counts, rows = Counter(), []
    tokenized_docs = [
        (i, i is not None and i % 3 == 0, (None, *split_words(ascii_lower(text)), None))
        for i, text in documents
    ]

    def get_ngrams(tokens, end):
        return [tokens[end - n : end + 1] for n in range(min(order, end + 1))]

    for _, held_out, tokens in tokenized_docs:
        for end in range(1, len(tokens) * (not held_out)):
            counts.update(get_ngrams(tokens, end))
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    total = sum(unigram_counts)
    for doc_id, held_out, tokens in tokenized_docs:
        n_known = base_score = score = 0
        for end in range(1, len(tokens)):
            unigram, *higher_order_ngrams = get_ngrams(tokens, end)
            probability = (counts[unigram] + 1) / (total + len(unigram_counts) + 1)
            n_known = n_known + (counts[unigram] > 0)
            base_score = base_score + log10(probability)
            for ngram in higher_order_ngrams:
                if context_count := counts[ngram[:-1]]:
                    prior = Smoothing().prior_mass(context_count)
                    probability = (counts[ngram] + prior * probability) / (
                        context_count + prior
                    )
            score += log10(probability)
        rows.append(
            (doc_id, held_out, len(tokens) - 1, n_known, total, base_score, score)
        )
    return rows


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_direct_interpolation(corpus, order):
    rng = Random(order)
    documents = [
        (i, " ".join(generate_words(rng, i % 30, 4 + i)).upper()) for i in range(80)
    ]
    documents += [*EDGE_CASE_ROWS, (100, " ".join(generate_words(rng, 20_000, 30)))]
    actual = score_documents(
        corpus(documents), F.col("doc_id") % 3 == 0, order
    ).collect()
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: str(row[:3]))
        for rows in (actual, brute_force(documents, order))
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5:] for row in actual] == [
        pytest.approx(row[5:], rel=1e-9) for row in expected
    ]


def test_handles_empty_training_set_and_empty_input(corpus):
    assert score_documents(corpus([(1, None)]), F.lit(True)).collect() == [
        (1, True, 1, 0, 0, 0, 0)
    ]
    assert score_documents(corpus([]), F.lit(False)).isEmpty()


def test_ngram_model_beats_unigram_baseline_on_held_out_sample_data(spark, sample):
    rows = jobs.rate_fluency(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    beats_baseline = [row.score > row.base_score for row in rows if row.held_out]
    assert sum(beats_baseline) > 0.7 * len(beats_baseline)
