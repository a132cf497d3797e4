from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallystar.llm import jobs
from tallystar.llm.recurrent import ForwardPass, init_weights
from tallystar.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.texts import EDGE_CASE_ROWS, generate_words, read_rows

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark, corpus):
    # The toxic vocabulary is synthetic: any word with the stem "grok".
    rng, documents = Random(5), []
    for doc_id in range(300):
        words = generate_words(rng, rng.randint(3, 150), 300)
        if doc_id % 5 == 0:
            words.insert(
                rng.randrange(len(words)), "grok" + rng.choice(["a", "ed", "ing"])
            )
        documents.append((doc_id, " ".join(words)))
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [(9001, 1), (9002, 0), (None, 1), (1, None)]
    return train_toxicity_model(
        corpus(documents + EDGE_CASE_ROWS), spark.createDataFrame(labels, LABELS_SCHEMA)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {name: w.astype(float) for name, w in init_weights(3, 2, rng).items()}
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, mask, remember=True
    ).gradients(logit_grads)
    for values, gradient in [
        (inputs, input_grads),
        *[(weights[n], weight_grads[n]) for n in weights],
    ]:
        for index in np.ndindex(values.shape):
            before = ForwardPass(weights, inputs, mask).logits @ logit_grads
            values[index] += 1e-7
            after = ForwardPass(weights, inputs, mask).logits @ logit_grads
            assert (after - before) / 1e-7 == pytest.approx(gradient[index], abs=1e-4)


def test_detects_toxic_word_at_any_position_and_in_unseen_forms(model):
    clean_words = generate_words(Random(6), 70, 300)
    texts = [
        " ".join([*clean_words[:i], "Groking!", *clean_words[i:]]) for i in range(71)
    ]
    assert model.score(pa.array([*texts, "w1 grokers w2"])).min() >= 0.7


def test_scores_long_texts_without_truncation(model):
    clean_text = " ".join(generate_words(Random(7), 100_000, 300))
    clean_score, toxic_score = model.score(
        pa.array([clean_text, f"{clean_text} groked"])
    )
    assert clean_score < 0.7 <= toxic_score


def test_scores_and_retains_edge_case_rows_and_preserves_columns(corpus, model):
    documents_df = corpus([*EDGE_CASE_ROWS, (1, "w1 groka")])
    scores = score_toxicity(documents_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert {row.score for row in scores if row.doc_id in (9001, 9002, 9003)} == {0}
    clean_df = drop_toxic(documents_df, model, 0.7)
    assert clean_df.columns == documents_df.columns and clean_df.count() == len(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(corpus([]), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, corpus, labels):
    model = train_toxicity_model(
        corpus([(1, "text")]), spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    assert model.score(pa.array(["text"]))[0] < 0.01


def test_held_out_f1_on_sample_data_without_label_leakage(spark, sample, tmp_path):
    labels_df = jobs.read_table(spark, sample, "labels")
    flipped_label = F.when(jobs.in_fold(1, 3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    true_labels = dict(read_rows(sample, "labels", "doc_id", "toxic"))
    rows = [
        r
        for r in jobs.rate_toxicity(spark, str(tmp_path)).collect()
        if r.doc_id in true_labels
    ]
    predicted, actual = np.array(
        [(r.predicted, true_labels[r.doc_id]) for r in rows if r.held_out]
    ).T
    assert 2 * (predicted & actual).sum() / (predicted.sum() + actual.sum()) > 0.8
