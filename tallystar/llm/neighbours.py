"""Approximate nearest neighbours by cosine in balanced posting lists (Chen et al., NeurIPS 2021).

Centroids are fitted on a bounded sample and broadcast. Each vector is assigned to the list of its
nearest centroid, and replicated to other lists if it lies near a boundary. A query searches the
centroid graph for candidates and prunes them by distance ratio. Probe settings are calibrated
against exact results for a sample of the queries, so recall holds whether or not the vectors are
clustered. That sample is held out from the fit: a vector that influenced a centroid pulls its
neighbours into its own list, which would overestimate the recall of a narrow search.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.centroids import CentroidGraph, ProbeSettings, fit_balanced_centroids
from tallystar.llm.joins import repartition_and_group
from tallystar.llm.staging import write_staging_table, working_space

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"
_ASSIGNMENTS_SCHEMA = "list long, vec_id long, vector array<double>"
_BATCH_ROWS = 512
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching the index.

    `sample_size` limits the rows collected to the driver, and `max_lists` the broadcast size.
    To handle skew, such as many duplicate vectors, a list larger than `page_size` is split into
    pages that are searched by separate tasks. A list's queries are split the same way.
    """

    list_size: int = 256
    max_lists: int = 8192
    sample_size: int = 32_768
    replicas: int = 4
    replica_ratio: float = 1.15
    page_size: int = 2048
    calibration_queries: int = 256
    recall: float = 0.98


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. The score is the exact
    cosine similarity, with ties broken by the smaller id. A query never matches its own id. If its
    probed lists hold fewer than `k` other vectors, it falls back to scanning all lists.

    Rows are dropped if the id is null, or if the vector is null, zero, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids are resolved by keeping
    the minimum vector. An empty input returns no rows.
    """
    spark = embeddings.sparkSession
    dim_counts = (
        _filter_valid_vectors(embeddings)
        .groupBy(F.size("vector").alias("length"))
        .count()
    )
    modal_dim = dim_counts.orderBy(F.desc("count"), "length").first()
    if modal_dim is None:
        return _rank_matches(spark.createDataFrame([], _MATCHES_SCHEMA), k)

    with working_space(spark) as persist_result:
        vectors, queries = (
            write_staging_table(
                _filter_valid_vectors(df)
                .filter(F.size("vector") == modal_dim["length"])
                .groupBy("vec_id")
                .agg(F.min("vector").alias("vector"))
            )
            for df in (embeddings, queries)
        )
        held_out = _draw_sample(queries, settings.calibration_queries)
        graph = _fit_graph(vectors, modal_dim["count"], held_out, settings)
        probe_settings = _calibrate(graph, vectors, held_out, k, settings)

        def assign_lists(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return graph.assign(unit_vectors, settings.replicas, settings.replica_ratio)

        postings = write_staging_table(_place(vectors, assign_lists))
        matches = write_staging_table(
            _search(
                postings,
                _assign_probes(queries, graph, probe_settings),
                k,
                settings.page_size,
            )
        )
        complete_ids = matches.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = write_staging_table(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if incomplete_queries.isEmpty():
            return persist_result(matches)
        full_scan_probes = _assign_probes(
            incomplete_queries, graph, ProbeSettings(len(graph.centroids), np.inf)
        )
        fallback_matches = _search(postings, full_scan_probes, k, settings.page_size)
        return persist_result(
            matches.join(complete_ids, "query_id", "left_semi").union(fallback_matches)
        )


def exact_neighbours(embeddings: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Return the exact top `k` for a small set of queries by brute force, one batch at a time.

    Both inputs need `vec_id` and `vector`.
    """

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_matches(queries, batch, k).to_batches()

    return _rank_matches(embeddings.mapInArrow(match_batches, _MATCHES_SCHEMA), k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    return df.filter(is_valid).select(
        F.col("vec_id").cast("long"), vector.alias("vector")
    )


def _draw_sample(vectors: DataFrame, size: int) -> pa.Table:
    """Collect a deterministic, hash-based sample of up to `size` rows.

    Rows are prefiltered before the sort so that each task does not have to send `size` rows.
    """
    hash_fraction = F.pmod(F.xxhash64("vec_id"), 1 << 40) / (1 << 40)
    candidates = vectors.filter(hash_fraction * vectors.count() < 2 * size + 64)
    return candidates.orderBy(hash_fraction, "vec_id").limit(size).toArrow()


def _to_scaled_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Scale each vector by a power of two, which keeps cosines exact and squares finite."""
    vectors = ragged.from_lists(rows["vector"])[0].reshape(len(rows), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = _to_scaled_matrix(rows)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_graph(
    vectors: DataFrame, n_vectors: int, held_out: pa.Table, settings: IndexSettings
) -> CentroidGraph:
    """Fit the centroid graph on a sample without `held_out`, or use one list if no rows remain."""
    candidates = _draw_sample(vectors, settings.sample_size + len(held_out))
    is_held_out = np.isin(
        candidates["vec_id"].to_numpy(), held_out["vec_id"].to_numpy()
    )
    sample = (
        candidates[:1]
        if is_held_out.all()
        else candidates.filter(~is_held_out)[: settings.sample_size]
    )
    n_lists = min(
        math.ceil(n_vectors / settings.list_size), settings.max_lists, len(sample)
    )
    rng = np.random.default_rng(0)
    return CentroidGraph.of(
        fit_balanced_centroids(_to_unit_vectors(sample), n_lists, rng)
    )


def _calibrate(
    graph: CentroidGraph,
    vectors: DataFrame,
    queries: pa.Table,
    k: int,
    settings: IndexSettings,
) -> ProbeSettings:
    if not len(queries):
        return ProbeSettings(len(graph.centroids), np.inf)
    ground_truth = vectors.join(
        F.broadcast(exact_neighbours(vectors, queries, k)), "vec_id"
    ).toArrow()
    neighbour_lists: dict[int, list] = {}
    for row, query_id in enumerate(ground_truth["query_id"].to_pylist()):
        neighbour = _to_unit_vectors(ground_truth[row : row + 1])
        _, list_ids = graph.assign(neighbour, settings.replicas, settings.replica_ratio)
        neighbour_lists.setdefault(query_id, []).append(list_ids)
    query_vectors = dict(zip(queries["vec_id"].to_pylist(), _to_unit_vectors(queries)))
    return graph.calibrate(
        [(query_vectors[i], list_ids) for i, list_ids in neighbour_lists.items()],
        settings.recall,
    )


def _place(vectors: DataFrame, assign_lists) -> DataFrame:
    """Emit one row per vector and assigned posting list.

    `assign_lists` maps unit vectors to parallel arrays of row indices and list ids.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_start in range(0, batch.num_rows, _BATCH_ROWS):
                block = batch.slice(block_start, _BATCH_ROWS)
                rows, list_ids = assign_lists(_to_unit_vectors(block))
                for chunk_start in range(0, len(rows), 16 * _BATCH_ROWS):
                    chunk = slice(chunk_start, chunk_start + 16 * _BATCH_ROWS)
                    yield block.take(rows[chunk]).add_column(
                        0, "list", pa.array(list_ids[chunk])
                    )

    return vectors.mapInArrow(assign_batches, _ASSIGNMENTS_SCHEMA)


def _assign_probes(
    queries: DataFrame, graph: CentroidGraph, probe_settings: ProbeSettings
) -> DataFrame:
    def probe_lists(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        list_ids = [graph.probe(query, probe_settings) for query in unit_vectors]
        return ragged.row_indices([len(ids) for ids in list_ids]), np.concatenate(
            list_ids
        )

    return _place(queries, probe_lists)


def _search(
    postings: DataFrame, probes: DataFrame, k: int, page_size: int
) -> DataFrame:
    """Find the top `k` by comparing every query page with every vector page of the same list."""

    def count_pages(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("list").agg(F.ceil(F.count("*") / page_size).alias(alias))

    def hash_to_page(count_col: str) -> Column:
        return F.pmod(F.xxhash64("vec_id"), count_col)

    def explode_pages(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))

    def match_tile(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        return _top_k_matches(queries, vectors, k)

    page_counts = F.broadcast(
        write_staging_table(
            count_pages(postings, "pages").join(
                count_pages(probes, "query_pages"), "list"
            )
        )
    )
    query_tiles = probes.join(page_counts, "list").withColumns(
        {"page": explode_pages("pages"), "query_page": hash_to_page("query_pages")}
    )
    vector_tiles = postings.join(page_counts, "list").withColumns(
        {"page": hash_to_page("pages"), "query_page": explode_pages("query_pages")}
    )
    tile_keys = ("list", "page", "query_page")
    query_tiles, vector_tiles = (
        repartition_and_group(df.select(*tile_keys, "vec_id", "vector"), *tile_keys)
        for df in (query_tiles, vector_tiles)
    )
    return _rank_matches(
        query_tiles.cogroup(vector_tiles).applyInArrow(match_tile, _MATCHES_SCHEMA), k
    )


def _top_k_matches(
    queries: pa.Table, vectors: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return the `k` most similar of `vectors` for each query.

    A matrix product selects candidates. Its rounding depends on a vector's position in the matrix,
    so candidates are rescored row by row to ensure identical vectors always get identical scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    matches = [(query_ids[:0], vec_ids[:0], np.empty(0))]
    if len(queries) and len(vectors):
        query_matrix = _to_scaled_matrix(queries)
        vec_matrix = _to_scaled_matrix(vectors)
        query_norms, vec_norms = (
            np.linalg.norm(x, axis=1) for x in (query_matrix, vec_matrix)
        )
        chunk_size = max(1, (1 << 22) // vec_matrix.size)
        for chunk in np.split(
            np.arange(len(query_matrix)),
            range(chunk_size, len(query_matrix), chunk_size),
        ):
            is_not_self = query_ids[chunk, None] != vec_ids
            approx_scores = (
                query_matrix[chunk]
                @ vec_matrix.T
                / vec_norms
                / query_norms[chunk, None]
            )
            approx_scores[~is_not_self] = -np.inf
            cutoff = -np.partition(-approx_scores, min(k, len(vec_matrix)) - 1)[
                :, min(k, len(vec_matrix)) - 1
            ]
            query_idx, vec_idx = np.nonzero(
                is_not_self & (approx_scores >= cutoff[:, None] - _ROUNDING_MARGIN)
            )
            query_idx = chunk[query_idx]
            scores = (query_matrix[query_idx] * vec_matrix[vec_idx]).sum(axis=1) / (
                query_norms[query_idx] * vec_norms[vec_idx]
            )
            top_idx = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
            top_idx = top_idx[
                ragged.concat_ranges(0, np.diff(ragged.run_starts(query_idx))) < k
            ]
            matches.append(
                (
                    query_ids[query_idx[top_idx]],
                    vec_ids[vec_idx[top_idx]],
                    scores[top_idx],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Keep each query's top `k` matches, deduplicating vectors found in multiple lists."""
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.dense_rank().over(rank_window).alias("rank")
    return (
        matches.select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
