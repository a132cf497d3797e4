"""Train a toxicity classifier on labelled documents and score a corpus in one shuffle-free pass."""

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.texts import select_id_and_text, iter_text_blocks, text_or_empty
from tallystar.llm.toxicity_model import ToxicityModel


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    texts_per_label: int = 2000,
    bytes_per_label: int = 8 << 20,
    steps: int = 100,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on a bounded sample of the documents where `labels.toxic` is 0 or 1.

    For each label, up to `texts_per_label` whole documents are sampled in id-hash order, until
    `bytes_per_label` would be exceeded. Null ids and labels are ignored, an id with both labels is
    treated as toxic, and identical texts are deduplicated. Features come from the text only.
    """
    labels = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    labels = labels.agg(F.max("toxic").cast("int").alias("toxic"))
    texts = select_id_and_text(documents)
    sizes = texts.groupBy("doc_id").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    labelled = (
        sizes.filter(F.col("bytes") <= bytes_per_label).join(labels, "doc_id").persist()
    )
    try:
        toxic_rate = labelled.agg(F.avg("toxic")).first()[0] or 0.0
        label_samples = []
        for label in (0, 1):
            ordered = labelled.filter(F.col("toxic") == label).orderBy(
                F.xxhash64("doc_id")
            )
            head = ordered.limit(texts_per_label).toArrow()
            label_samples.append(
                head.filter(head["bytes"].to_numpy().cumsum() <= bytes_per_label)
            )
    finally:
        labelled.unpersist()

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label_by_text: dict[str, int] = {}
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                label_by_text[text] = label or label_by_text.get(text, 0)
        texts = pa.array(sorted(label_by_text), pa.string())
        labels = np.array(
            [label_by_text.pop(text) for text in sorted(label_by_text)], np.int64
        )
        model = ToxicityModel.fit(texts, labels, toxic_rate, steps, seed)
        yield pa.record_batch({"model": [zlib.compress(pickle.dumps(vars(model)), 1)]})

    # Train in a single task: the sample is bounded, and a task has more spare memory than the driver.
    sampled_ids = documents.sparkSession.createDataFrame(
        pa.concat_tables(label_samples)
    )
    sample = (
        texts.join(F.broadcast(sampled_ids), "doc_id")
        .select("text", "toxic")
        .repartition(1)
    )
    # Spark runs no task for an empty sample, so fall back to fitting on the driver.
    (model_row,) = (
        sample.mapInArrow(fit, "model binary").collect()
        or next(fit(iter(()))).to_pylist()
    )
    return ToxicityModel(**pickle.loads(zlib.decompress(model_row["model"])))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and its `score` in [0, 1], the maximum over the text's windows.

    Null texts and texts without words score 0. Returns one row per input row, including those with
    null or duplicate ids. Other columns are ignored.
    """
    return documents.select(
        "doc_id", _score_column(documents.sparkSession, model).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return documents.filter(_score_column(documents.sparkSession, model) < threshold)


def _score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    model_bc = spark.sparkContext.broadcast(vars(model))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = ToxicityModel(**model_bc.value)
        for texts in batches:
            blocks = iter_text_blocks([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([model.score(block["text"]) for block in blocks])
            )

    return toxicity(text_or_empty())
