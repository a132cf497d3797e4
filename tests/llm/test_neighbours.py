from collections import defaultdict

import numpy as np
import pytest

from tallystar.llm import jobs
from tallystar.llm.centroids import CentroidGraph, fit_balanced_centroids
from tallystar.llm.neighbours import IndexSettings, nearest_neighbours
from tallystar.operators.frames import from_records
from tests.llm.texts import read_rows


def create_embeddings_df(spark, rows):
    records = [
        {"vec_id": i, "embedding": vector, "list": "extra"} for i, vector in rows
    ]
    return from_records(
        spark, records, "vec_id long, embedding array<double>, list string"
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    return l2_normalize(
        centres[rng.integers(40, size=count)] + rng.normal(0, 0.3, (count, 16))
    )


def recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@5, asserting that the scores and ranks are correct.

    A result tied with the true fifth-nearest neighbour counts as a hit.
    """
    rows_by_query = defaultdict(list)
    vectors = l2_normalize(vectors)
    hits = 0
    for row in sorted(results):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        similarities = vectors @ vectors[query_id]
        similarities[query_id] = -np.inf
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert all(
            row.score == pytest.approx(similarities[row.vec_id], abs=1e-12)
            for row in rows
        )
        hits += sum(row.score >= np.sort(similarities)[-5] - 1e-12 for row in rows)
    return hits / len(results)


def test_recall_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    vectors = np.array(
        [
            v
            for _, v in sorted(
                read_rows(source_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    results = jobs.search_embeddings(spark, source_dir).collect()
    assert recall(results, vectors, range(0, len(vectors), 50)) >= 0.9


def test_recall_with_small_training_sample_and_duplicate_vectors(spark):
    vectors = clustered(3000)
    vectors[::3] = vectors[0]
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = IndexSettings(list_size=50, sample_size=600, page_size=100)
    results = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 7 = 0"), 5, settings
    ).collect()
    assert recall(results, vectors, range(0, 3000, 7)) >= 0.9
    assert [row.vec_id for row in sorted(results) if row.query_id == 21] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_recall_on_many_small_clusters_with_four_training_vectors_per_list(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(4000, 128))
    vectors = centres.repeat(6, axis=0) + rng.normal(0, 0.7, (24_000, 128))
    embeddings_df = create_embeddings_df(spark, enumerate(vectors.tolist()))
    settings = IndexSettings(list_size=40, max_lists=256, sample_size=1024)
    results = nearest_neighbours(
        embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), 5, settings
    ).collect()
    assert recall(results, vectors, range(0, 24_000, 50)) >= 0.9


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (1, [1e200, 0.0]),
        (2, [0.0, 2.0]),
        (3, [0.0, 1.0]),
        (4, [-1.0, 0.0]),
    ] * 2
    embeddings_df = create_embeddings_df(
        spark, [*enumerate(invalid_vectors, 10), *valid_rows, (None, [1.0, 1.0])]
    )
    queries_df = embeddings_df.filter("vec_id = 1 OR vec_id >= 10")
    result_df = nearest_neighbours(
        embeddings_df, queries_df, 5, IndexSettings(list_size=1, recall=0.1)
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 2, 0.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = create_embeddings_df(spark, [])
    single_df = create_embeddings_df(spark, [(1, [1.0])])
    assert nearest_neighbours(empty_df, single_df, 5).isEmpty()
    assert nearest_neighbours(single_df, empty_df, 5).isEmpty()
    assert nearest_neighbours(single_df, single_df, 5).isEmpty()


def test_centroid_graph_list_balance_search_accuracy_and_probe_count():
    vectors = clustered(8000)
    graph = CentroidGraph.of(
        fit_balanced_centroids(vectors, 200, np.random.default_rng(0))
    )
    nearest_centroids = (vectors @ graph.centroids.T).argmax(axis=1)
    assert np.bincount(nearest_centroids).max() < 3 * 40
    assert (
        np.mean(
            [
                graph.search(v, 16)[0][0] == n
                for v, n in zip(vectors[:200], nearest_centroids)
            ]
        )
        > 0.95
    )

    row_ids, list_ids = graph.assign(vectors, replicas=4, ratio=1.5)
    assert 8000 < len(row_ids) < 16_000
    ground_truth = np.argsort(-vectors[:50] @ vectors.T)[:, 1:6]
    calibration_set = [
        (v, [list_ids[row_ids == i] for i in neighbours])
        for v, neighbours in zip(vectors, ground_truth)
    ]
    probe_settings = graph.calibrate(calibration_set, 0.95)
    assert (
        np.mean(
            [len(graph.probe(vector, probe_settings)) for vector in vectors[50:100]]
        )
        < 20
    )
