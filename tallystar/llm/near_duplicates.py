"""Cluster near-duplicate documents using MinHash LSH, Bayesian pruning and exact verification.

Documents with identical shingle sets are deduplicated first. The members of each LSH bucket are
then compared in *tiles*, which are groups of bounded size processed within one task. A tile's pairs
are pruned by signature, and only documents in the remaining pairs are joined to their texts. Each
tile outputs a spanning forest of its verified edges.

A bucket too large for one tile is split into chunks, and pairs are first compared within each
chunk. This connects a large cluster of near duplicates at linear cost. Members that remain outside
the bucket's largest component are then compared with the whole bucket, so a candidate pair is
skipped only if it is already connected.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.joins import hint_shuffle_hash
from tallystar.llm.minhash import MinHash, shingle_sets, filter_candidate_pairs
from tallystar.llm.staging import write_staging_table, working_space
from tallystar.llm.texts import row_key, iter_text_blocks, text_or_empty
from tallystar.operators.components import connected_components
from tallystar.operators.skew import salted_join, get_shuffle_partitions

# Added to each member's shingle count so that chunk weight bounds both pair count and text size.
_MEMBER_WEIGHT = 2000
_PAIRS_PER_BATCH = 1 << 16


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), chunk_members: int = 512
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Two documents share an edge if the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the minimum id in the connected component, and only that document is kept.
    Null texts and texts without words have no edges. Rows with the same id are one graph node. Rows
    with a null id are not clustered: they are kept, with a null component. Other columns are
    ignored.
    """
    texts = documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    with working_space(documents.sparkSession) as materialize:
        sketches = write_staging_table(_compute_sketches(texts, minhash))
        is_eligible = (F.col("n_shingles") > 0) & F.col("key.doc_id").isNotNull()
        distinct_sets = write_staging_table(
            sketches.where(is_eligible)
            .groupBy("set_digest")
            .agg(F.min(F.struct("key", "n_shingles", "bands")).alias("first"))
            .select("set_digest", "first.key.doc_id", "first.*")
        )
        labels = _cluster_similar_documents(
            distinct_sets, texts, minhash, chunk_members * _MEMBER_WEIGHT
        )
        set_labels = distinct_sets.join(
            _label_with_min_doc_id(labels), "doc_id", "left"
        ).select(
            "set_digest", F.coalesce("component_id", "doc_id").alias("component_id")
        )
        doc_digests = sketches.select("key", "key.doc_id", "n_shingles", "set_digest")
        return materialize(
            salted_join(
                doc_digests.where(is_eligible), set_labels, "set_digest", "doc_id"
            )
            .unionByName(
                doc_digests.where(~is_eligible).withColumn(
                    "component_id", F.col("doc_id")
                )
            )
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
            .select("doc_id", "n_shingles", "component_id", "kept")
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Drop rows whose id `group_near_duplicates` marks as a duplicate, preserving all columns."""
    duplicates = (
        group_near_duplicates(documents, minhash).where(~F.col("kept")).select("doc_id")
    )
    return documents.join(
        hint_shuffle_hash(duplicates),
        documents["doc_id"] == duplicates["doc_id"],
        "left_anti",
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            sets = shingle_sets(block["text"], minhash.shingle_words)
            bands = minhash.signatures(sets).view(np.int64).ravel()
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets
                    ],
                    "bands": ragged.to_lists(
                        bands, np.arange(len(sets) + 1) * minhash.bands
                    ),
                }
            )

    key_schema = texts.schema["key"].simpleString()
    return texts.mapInArrow(
        sketch_batches,
        f"{key_schema}, n_shingles:long, set_digest:binary, bands:array<long>",
    )


def _cluster_similar_documents(
    sketches: DataFrame, texts: DataFrame, minhash: MinHash, chunk_weight: int
) -> DataFrame:
    """Return the connected `component` of each `doc_id` that has at least one edge."""
    postings = sketches.select(
        "doc_id", "n_shingles", F.posexplode("bands").alias("band", "value")
    )
    postings = postings.select(
        F.xxhash64("band", "value").alias("bucket"),
        "band",
        "doc_id",
        (F.col("n_shingles") + _MEMBER_WEIGHT).alias("weight"),
    )
    shared_buckets = write_staging_table(
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("members"),
            F.ceil(F.sum("weight") / chunk_weight).alias("chunks"),
        )
        .where(F.col("members") > 1)
    )
    members = write_staging_table(
        salted_join(postings, shared_buckets, "bucket", "doc_id")
    )
    chunked_members = members.where(F.col("chunks") > 1)
    candidates = _filter_candidates(
        _build_intra_chunk_tiles(members), sketches, minhash
    )
    required_ids = (
        candidates.select("doc_id").union(chunked_members.select("doc_id")).distinct()
    )
    texts = write_staging_table(
        texts.join(
            hint_shuffle_hash(required_ids),
            F.col("key.doc_id") == F.col("doc_id"),
            "left_semi",
        )
    )
    labels = _compute_components(_verify_candidates(candidates, texts, minhash))
    if chunked_members.isEmpty():
        return labels

    candidates = _filter_candidates(
        _build_cross_chunk_tiles(chunked_members, labels, chunk_weight),
        sketches,
        minhash,
    )
    merges = _compute_components(_verify_candidates(candidates, texts, minhash))
    merged = salted_join(
        labels, merges.toDF("component", "merged"), "component", "doc_id", "left"
    )
    relabelled = merged.select("doc_id", F.coalesce("merged", "component"))
    return write_staging_table(merges.union(relabelled).distinct())


def _compute_components(edges: DataFrame) -> DataFrame:
    return write_staging_table(connected_components(edges).toDF("doc_id", "component"))


def _label_with_min_doc_id(labels: DataFrame) -> DataFrame:
    min_doc_ids = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return salted_join(labels, min_doc_ids, "component", "doc_id")


def _assign_chunk(n_chunks_col: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "doc_id"), n_chunks_col)


def _build_intra_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build one tile for each chunk of a bucket.

    A pair is compared only in the first band it shares. Chunked buckets set `tries` to 2 to include
    the second shared band, because connecting the chunks requires a second, different chunking.
    """
    return members.select(
        F.xxhash64("bucket", _assign_chunk("chunks")).alias("tile"),
        "band",
        F.least("chunks", F.lit(2)).alias("tries"),
        "doc_id",
        F.col("doc_id").alias("side"),
        F.col("doc_id").alias("component"),
    )


def _build_cross_chunk_tiles(
    members: DataFrame, labels: DataFrame, chunk_weight: int
) -> DataFrame:
    """Build a tile for each chunk pair with a chunk outside the bucket's largest component."""
    members = members.join(labels, "doc_id", "left")
    members = write_staging_table(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    bucket_layouts = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", F.struct("weight", "component")).alias("largest"),
            F.ceil(F.max("weight") / chunk_weight).alias("inside"),
            F.ceil((F.sum("weight") - F.max("weight")) / chunk_weight).alias("outside"),
        )
        .where(F.col("outside") > 0)
    )
    is_in_largest = F.col("component") == F.col("largest")
    n_outside_chunks = F.col("outside")
    chunk = F.when(is_in_largest, n_outside_chunks + _assign_chunk("inside")).otherwise(
        _assign_chunk("outside")
    )
    n_paired_chunks = F.when(is_in_largest, n_outside_chunks).otherwise(
        n_outside_chunks + F.col("inside")
    )
    other_chunk = F.col("other")
    return (
        salted_join(members, bucket_layouts, "bucket", "doc_id")
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_paired_chunks - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(chunk, other_chunk), F.greatest(chunk, other_chunk)
            ).alias("tile"),
            "band",
            F.lit(1).alias("tries"),
            "doc_id",
            F.when(chunk == other_chunk, F.col("doc_id"))
            .otherwise(chunk)
            .alias("side"),
            "component",
        )
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(get_shuffle_partitions(df), "tile").sortWithinPartitions(
        "tile", "doc_id"
    )


def _filter_candidates(
    tiles: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members with a candidate match in their tile from a different `side` and `component`."""
    bounds = minhash.pruning_bounds()

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_tile(batches):
            is_candidate = np.zeros(members.num_rows, bool)
            for left, right in _generate_candidate_pairs(members, minhash, bounds):
                is_candidate[left] = is_candidate[right] = True
            yield members.filter(is_candidate)

    tile_sketches = tiles.join(sketches.drop("set_digest"), "doc_id")
    return write_staging_table(
        _repartition_by_tile(tile_sketches).mapInArrow(
            filter_batches, tile_sketches.schema
        )
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return enough verified edges to connect all components that contain similar documents."""
    bounds = minhash.pruning_bounds()

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members in _rebatch_by_tile(batches):
            yield _find_spanning_edges(members, minhash, bounds)

    return _repartition_by_tile(candidates.join(texts, "key")).mapInArrow(
        verify_batches, "a long, b long"
    )


def _rebatch_by_tile(
    batches: Iterable[pa.RecordBatch], shingles_per_batch: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_starts = ragged.run_starts(rows["tile"].to_numpy())[:-1]
        shingle_offsets = ragged.lengths_to_offsets(rows["n_shingles"].to_numpy())[
            tile_starts
        ]
        for start, end in ragged.iter_bounded_slices(
            shingle_offsets, shingles_per_batch
        ):
            yield rows[tile_starts[start] : tile_starts[end]]
        pending = [rows[tile_starts[-1] :]]
    yield from pending


def _generate_candidate_pairs(
    members: pa.RecordBatch, minhash: MinHash, bounds: list[tuple[int, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row index pairs within each tile that pass the set size and signature filters."""
    tile, band, tries, side, component, sizes = (
        members[name].to_numpy()
        for name in ("tile", "band", "tries", "side", "component", "n_shingles")
    )
    bands = ragged.from_lists(members["bands"])[0].reshape(-1, minhash.bands)
    tile_starts = ragged.run_starts(tile)
    row_indices = np.arange(len(tile))
    pair_counts = np.repeat(tile_starts[1:], np.diff(tile_starts)) - row_indices - 1
    for start, end in ragged.iter_bounded_slices(
        ragged.lengths_to_offsets(pair_counts), _PAIRS_PER_BATCH
    ):
        left = np.repeat(row_indices[start:end], pair_counts[start:end])
        right = ragged.concat_ranges(row_indices[start:end] + 1, pair_counts[start:end])
        is_eligible = (side[left] != side[right]) & (
            component[left] != component[right]
        )
        is_eligible &= _is_similar(
            np.minimum(sizes[left], sizes[right]), sizes, left, right, minhash
        )
        left, right = filter_candidate_pairs(
            bands.view(np.uint16), left[is_eligible], right[is_eligible], bounds
        )
        earlier_band_matches = (bands[left] == bands[right]) & (
            np.arange(minhash.bands) < band[left, None]
        )
        should_compare = np.count_nonzero(earlier_band_matches, axis=1) < tries[left]
        yield left[should_compare], right[should_compare]


def _is_similar(
    overlap: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    minhash: MinHash,
) -> np.ndarray:
    return 100 * overlap >= minhash.min_percent * (sizes[left] + sizes[right] - overlap)


def _find_spanning_edges(
    members: pa.RecordBatch, minhash: MinHash, bounds: list[tuple[int, int]]
) -> pa.RecordBatch:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected."""
    sizes = members["n_shingles"].to_numpy()
    components = members["component"].to_numpy()
    sets = shingle_sets(members["text"], minhash.shingle_words)
    codes, unique_shingles = pd.factorize(np.concatenate(sets))
    offsets = ragged.lengths_to_offsets(sizes)
    is_in_row = np.zeros(len(unique_shingles), bool)
    tree_ids, edges = np.arange(members.num_rows), []
    for left, right in _generate_candidate_pairs(members, minhash, bounds):
        starts = ragged.run_starts(left)
        for row, candidates in zip(left[starts[:-1]], np.split(right, starts[1:-1])):
            candidates = candidates[tree_ids[candidates] != tree_ids[row]]
            if not len(candidates):
                continue
            row_codes = codes[offsets[row] : offsets[row + 1]]
            candidate_codes, candidate_offsets = ragged.take_rows(
                codes, offsets, candidates
            )
            is_in_row[row_codes] = True
            overlap = np.add.reduceat(
                is_in_row[candidate_codes], candidate_offsets[:-1], dtype=np.int64
            )
            is_in_row[row_codes] = False
            for neighbour in candidates[
                _is_similar(overlap, sizes, row, candidates, minhash)
            ]:
                if tree_ids[neighbour] != tree_ids[row]:
                    tree_ids[tree_ids == tree_ids[neighbour]] = tree_ids[row]
                    edges.append((row, neighbour))
    a, b = components[np.array(edges, np.int64).reshape(-1, 2)].T
    return pa.record_batch({"a": a, "b": b})
