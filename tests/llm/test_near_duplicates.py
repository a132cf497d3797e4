from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tallystar.llm import jobs
from tallystar.llm.minhash import MinHash, shingle_sets, filter_candidate_pairs
from tallystar.llm.near_duplicates import group_near_duplicates
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    generate_words,
    read_rows,
    split_words,
)


def brute_force(documents: list[tuple]) -> Counter:
    doc_shingles = []
    for doc_id, text in documents:
        words = tuple(split_words(ascii_lower(text)))
        doc_shingles.append(
            (
                doc_id,
                {words[i : i + 5] for i in range(max(len(words) - 4, bool(words)))},
            )
        )
    component = {doc_id: doc_id for doc_id, _ in doc_shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(
        [s for s in doc_shingles if s[0] is not None and s[1]], 2
    ):
        if 100 * len(shingles_a & shingles_b) >= 75 * len(shingles_a | shingles_b):
            low, high = sorted([component[a], component[b]])
            component = {
                i: low if label == high else label for i, label in component.items()
            }
    return Counter(
        (i, len(shingles), component[i], component[i] == i)
        for i, shingles in doc_shingles
    )


def test_handles_threshold_boundary_short_texts_and_edge_cases(corpus):
    words = [f"u{i}" for i in range(200)]
    long_text = generate_words(Random(0), 80_000)
    texts = [
        words[:104],
        words[:79],
        words[:60],
        words[100:],
        words[126:],
        long_text,
        long_text[9:],
    ]
    documents = [(i, " ".join(text)) for i, text in enumerate(texts)]
    documents += [
        (10, "Two  WORDS"),
        (11, "two words"),
        (12, "É"),
        (13, "é"),
        (14, ""),
        *EDGE_CASE_ROWS,
    ]
    actual = Counter(map(tuple, group_near_duplicates(corpus(documents)).collect()))
    assert actual == brute_force(documents)
    assert (1, 75, 0, False) in actual and (2, 56, 2, True) in actual


def test_chunking_oversized_buckets_preserves_all_matches(corpus):
    rng = Random(2)
    original, documents = generate_words(rng, 90), []
    for doc_id in range(150):
        words = list(original)
        for position in rng.sample(range(90), rng.choice([1, 2, 2, 3, 3])):
            words[position] = f"edit{doc_id}"
        documents.append((doc_id, " ".join(words)))
    expected = brute_force(documents)
    assert 5 < len({row[2] for row in expected}) < 100
    result_df = group_near_duplicates(corpus(documents), chunk_members=4)
    assert Counter(map(tuple, result_df.collect())) == expected


def test_job_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    expected = brute_force(read_rows(source_dir, "documents", "doc_id", "text"))
    assert (
        Counter(map(tuple, jobs.group_similar_documents(spark, source_dir).collect()))
        == expected
    )


def test_empty_input_returns_no_rows(corpus):
    assert group_near_duplicates(corpus([])).isEmpty()


def test_posterior_matches_numerical_integration():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    expected = density[similarity >= 0.75].sum() / density.sum()
    assert MinHash().posterior(20, 32) == pytest.approx(expected)


@pytest.mark.parametrize(("shared", "survivors"), [(75, 300), (25, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shared, survivors):
    rng, minhash = Random(3), MinHash()
    originals = [generate_words(rng, 104) for _ in range(300)]
    texts = [
        " ".join(words)
        for words in originals + [words[: shared + 4] for words in originals]
    ]
    signatures = minhash.signatures(shingle_sets(pa.array(texts), 5))
    left = np.arange(300)
    assert (signatures[:300] == signatures[300:]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )
    left, _ = filter_candidate_pairs(
        signatures, left, left + 300, minhash.pruning_bounds()
    )
    assert len(left) == survivors
