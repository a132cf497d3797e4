"""Detect and redact PII by generating candidate spans and scoring them with boosted trees.

Well-formed email addresses, IPv4 addresses, card numbers and international phone numbers are always
flagged. The trees classify the remaining candidates by format and context. They are compiled to
SQL, so a corpus is processed using only built-in Spark functions.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.llm.boosting import BoostedTrees
from tallystar.llm.joins import hint_shuffle_hash
from tallystar.llm.pii_candidates import FEATURES, PII_KINDS, generate_candidate_spans
from tallystar.llm.pii_examples import generate_synthetic_examples
from tallystar.llm.texts import row_key, text_or_empty
from tallystar.operators.frames import from_records

EXAMPLES_SCHEMA = "doc_id long, text string, spans array<struct<start:int, end:int>>"
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    """Calibrated trees and, per PII kind, the minimum probability for selecting a candidate."""

    trees: BoostedTrees
    thresholds: dict[str, float]


def train_span_model(
    examples: DataFrame, min_precision: float = 0.98, max_candidates: int = 50_000
) -> SpanModel:
    """Train a span classifier on texts with labelled `spans` (see `EXAMPLES_SCHEMA`).

    A candidate is positive if it lies within a labelled span. At most `max_candidates`, sampled by
    hash, are collected to the driver. Two thirds of the texts are used to fit the trees. The rest
    are used to calibrate them and to choose each kind's threshold: the lowest value of at least
    0.5 that achieves `min_precision`.
    """
    texts = examples.select(
        row_key().alias("key"), text_or_empty().alias("text"), "spans"
    )
    is_positive = F.exists(
        "spans",
        lambda span: (span["start"] <= F.col("start")) & (F.col("end") <= span["end"]),
    )
    sample = (
        generate_candidate_spans(texts.drop("spans"))
        .join(texts.drop("text"), "key")
        .orderBy(F.xxhash64("key", "kind", "start", "end"))
        .limit(max_candidates)
        .withColumn("label", F.coalesce(is_positive, F.lit(False)))
        .withColumn("calibrates", F.pmod("key.text_hash", 3) == 0)
        .select("kind", "is_certain", "label", "calibrates", *FEATURES)
        .toArrow()
        .to_pandas()
        .query("not is_certain")
    )
    features = sample[list(FEATURES)].to_numpy()
    labels = sample["label"].to_numpy(float)
    is_held_out = sample["calibrates"].to_numpy()
    if is_held_out.all() or not is_held_out.any():
        raise ValueError("the examples give too few proposals to learn from")
    trees = BoostedTrees.fit(features[~is_held_out], labels[~is_held_out])
    trees = trees.calibrated(features[is_held_out], labels[is_held_out])
    probabilities = trees.probabilities(features)
    thresholds = {}
    for kind in PII_KINDS:
        mask = is_held_out & (sample["kind"] == kind).to_numpy()
        thresholds[kind] = find_min_threshold(
            probabilities[mask], labels[mask], min_precision
        )
    return SpanModel(trees, thresholds)


def find_min_threshold(
    probabilities: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the lowest threshold >= 0.5 that achieves `min_precision`, else an unreachable one."""
    for threshold in np.unique(np.append(probabilities[probabilities > 0.5], 0.5)):
        selected_labels = labels[probabilities >= threshold]
        if len(selected_labels) and selected_labels.mean() >= min_precision:
            return float(threshold)
    return _UNREACHABLE_THRESHOLD


@cache
def default_span_model(spark: SparkSession, examples: int = 6000) -> SpanModel:
    """Return a model trained on synthetic examples. Real annotated texts give a better model."""
    return train_span_model(
        from_records(spark, generate_synthetic_examples(examples), EXAMPLES_SCHEMA)
    )


def find_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Return each row's `doc_id` and PII `spans`, sorted by start and then in `PII_KINDS` order.

    A span has `start` and `end` in code points, `kind`, `is_certain` and `probability`. Spans may
    overlap, but one without `is_certain` is dropped if another span contains it. Null and empty
    texts have no spans. Each input row yields one output row, including those with null or
    duplicate ids. Other columns are ignored.
    """
    return (
        documents.select(row_key().alias("key"))
        .join(_select_spans(documents, model), "key", "left")
        .select("key.doc_id", F.coalesce("spans", F.array()).alias("spans"))
    )


def redact_personal_data(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `[EMAIL]`, keeping all rows and columns.

    Overlapping spans are merged into one tag. Null texts and texts without spans are unchanged.
    """
    detections = hint_shuffle_hash(_select_spans(documents, model))
    text = documents["text"]
    spans = detections["spans"]

    def redact_segment(span: Column) -> Column:
        prefix = F.substring(text, span["covered"] + 1, span["start"] - span["covered"])
        tag = F.format_string("[%s]", F.upper(span["kind"]))
        return F.when(span["start"] >= span["covered"], F.concat(prefix, tag))

    suffix = F.substr(text, F.array_max(spans["end"]) + 1)
    redacted = F.concat(F.array_join(F.transform(spans, redact_segment), ""), suffix)
    return documents.join(detections, row_key() == detections["key"], "left").select(
        *[
            (
                F.coalesce(redacted, text).alias(name)
                if name == "text"
                else documents[f"`{name}`"]
            )
            for name in documents.columns
        ]
    )


def _select_spans(documents: DataFrame, model: SpanModel) -> DataFrame:
    """Score the candidates and collect the selected spans for each row key.

    A span's `covered` field is the maximum end offset of the selected spans that precede it.
    """
    candidates = generate_candidate_spans(
        documents.select(row_key().alias("key"), text_or_empty().alias("text"))
    )
    thresholds = F.create_map(
        *[F.lit(x) for entry in model.thresholds.items() for x in entry]
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy(
            "start",
            F.desc("end"),
            F.desc("is_certain"),
            F.desc("probability"),
            "kind_rank",
        )
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_certain = F.col("is_certain")
    is_selected = is_certain | (F.col("probability") >= thresholds[F.col("kind")])
    max_preceding_end = F.max(F.when(is_selected, F.col("end"))).over(preceding_window)
    span = F.struct(
        "start", "kind_rank", "end", "kind", "is_certain", "probability", "covered"
    )
    return (
        candidates.withColumn("probability", F.expr(model.trees.sql(list(FEATURES))))
        .withColumn(
            "kind_rank", F.array_position(F.lit(list(PII_KINDS)), F.col("kind"))
        )
        .withColumn("covered", F.coalesce(max_preceding_end, F.lit(0)))
        .where(is_certain | is_selected & (F.col("end") > F.col("covered")))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
