"""Jobs that run the corpus operators with production settings on tables in a source directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import (
    decontamination,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    pii,
    substring_dedup,
    token_counts,
    toxicity,
    warc,
)
from tallystar.llm.staging import write_staging_table
from tallystar.llm.toxicity_model import ToxicityModel
from tallystar.sources.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
DOCUMENTS_PER_POOL = 4096
TOXICITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def in_fold(fold: int, n_folds: int) -> Column:
    """Test fold membership by the CRC-32 of the id as a string, so any tool can reproduce it."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def archive_pages(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write `pages` as WARC archives to a new directory and read back each record's metadata."""
    output_dir = target or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, source, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir).select(
        "record_id",
        "record_type",
        "refers_to_record",
        F.col("fields")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    payload_columns = ("payload_bytes", "payload_digest")
    return warc.resolve_revisits(
        write_staging_table(records), "page_id", *payload_columns
    ).select(
        "page_id",
        *[F.coalesce(name, f"original.{name}").alias(name) for name in payload_columns],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def pack_documents(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Assign chunks of `documents` to 4,096-token sequences, with a checksum for each chunk."""
    documents = read_table(spark, source, "documents")
    chunks = packing.chunk_documents(
        documents, tokenizer or default_tokenizer(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return packing.assign_to_sequences(
        chunks, SEQUENCE_TOKENS, count_packing_pools(documents)
    )


def count_packing_pools(documents: DataFrame) -> int:
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_POOL))


def count_document_tokens(
    spark: SparkSession, source: str, tokenizer: str | None = None, limit: int = 2048
) -> DataFrame:
    """Count the bytes and tokens of each document and flag those with more than `limit` tokens."""
    documents = read_table(spark, source, "documents")
    counts = token_counts.count_tokens(documents, tokenizer or default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def report_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words in ten-word `benchmark` matches, and the items matched."""
    contamination = decontamination.measure_contamination(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def rate_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score all `documents` for toxicity, holding a third out of training to measure accuracy."""
    documents = read_table(spark, source, "documents")
    return toxicity.score_toxicity(
        documents, train_toxicity_model_from_source(spark, source)
    ).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def train_toxicity_model_from_source(spark: SparkSession, source: str) -> ToxicityModel:
    labels = read_table(spark, source, "labels").filter(~in_fold(1, 3))
    return toxicity.train_toxicity_model(read_table(spark, source, "documents"), labels)


def remove_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove spans of 13 or more words seen in earlier `documents` and hash the remaining text."""
    deduplicated = substring_dedup.remove_repeated_spans(
        read_table(spark, source, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def search_embeddings(
    spark: SparkSession, source: str, every: int = 50, k: int = 5
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is divisible by `every`."""
    embeddings = read_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    return neighbours.nearest_neighbours(embeddings, queries, k)


def rate_fluency(spark: SparkSession, source: str) -> DataFrame:
    """Score all `documents` with a trigram model trained on six of seven folds."""
    return language_model.score_documents(
        read_table(spark, source, "documents"), in_fold(2, 7)
    )


def group_similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cluster `documents` whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return near_duplicates.group_near_duplicates(read_table(spark, source, "documents"))


def report_personal_data(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest of those flagged `is_certain`."""
    documents = read_table(spark, source, "documents")
    certain_spans = F.filter("spans", lambda span: span["is_certain"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(certain_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(documents, pii.default_span_model(spark)).select(
        "doc_id",
        *[
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ],
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
