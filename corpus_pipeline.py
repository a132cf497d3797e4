"""Clean raw documents and pack them into training sequences.

    python corpus_pipeline.py SOURCE OUTPUT

The source directory contains the `documents`, `labels` and `benchmark` tables. Each stage consumes
the previous stage's output. Every stage except the last preserves the `documents` schema.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import decontamination, jobs, near_duplicates, packing, pii, toxicity
from tallystar.llm.staging import write_staging_table
from tallystar.llm.texts import text_or_empty
from tallystar.session import build_session
from tallystar.sources.filesystem import FileSystem
from tallystar.sources.scratch import new_scratch_path, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the source labels. Null texts are kept."""
    return toxicity.drop_toxic(
        docs,
        jobs.train_toxicity_model_from_source(spark, source),
        jobs.TOXICITY_THRESHOLD,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Deduplicate similar documents, keeping the lowest id in each cluster.

    Documents whose text is null or contains no words are kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Drop documents that overlap with the benchmark. Null texts are kept."""
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, source, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, source: str
) -> DataFrame:
    """Replace PII with placeholder tags and adjust `n_chars` by the change in text length."""
    text_length = F.length(text_or_empty())
    docs = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    redacted = pii.redact_personal_data(docs, pii.default_span_model(spark))
    return redacted.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a sequence."""
    chunks = packing.chunk_documents(
        docs, jobs.default_tokenizer(), jobs.SEQUENCE_TOKENS, jobs.END_OF_DOCUMENT
    ).withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.assign_to_sequences(
        chunks, jobs.SEQUENCE_TOKENS, jobs.count_packing_pools(docs)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, writing each result to Parquet and deleting it once it has been consumed."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    previous_path = None
    for name, stage in STAGES:
        staging_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_staging_table(stage(spark, docs, sf_dir), staging_path)
        if previous_path:
            FileSystem(spark, previous_path).delete(previous_path)
        previous_path = staging_path
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into sequences."
    )
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the padded sequences")
    args = parser.parse_args()
    chunks = run(build_session(), args.source)
    packing.assemble_sequences(chunks, jobs.SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
