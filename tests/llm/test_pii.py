"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from tallystar.llm import jobs, pii
from tallystar.llm.boosting import BoostedTrees
from tallystar.llm.pii_candidates import generate_candidate_spans
from tallystar.llm.pii_examples import generate_synthetic_examples
from tests.llm.texts import EDGE_CASE_ROWS, read_rows


def extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char.isdigit()]


def is_card(value: str) -> bool:
    luhn_terms = [
        digit * (1 + position % 2)
        for position, digit in enumerate(extract_digits(value)[::-1])
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(term // 10 + term % 10 for term in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return tuple(sorted(spans, key=lambda span: span[1]))


@pytest.fixture(scope="module")
def model(spark):
    return pii.default_span_model(spark)


def test_rule_based_spans_match_reference_on_random_texts(corpus, model):
    rng = Random(8)
    fragments = [
        "a@b.c",
        "@",
        "+",
        ".",
        "-",
        " ",
        "1.2.3",
        "255",
        "0256",
        "4111111111111111",
        "(",
        "😀",
    ]
    fragments += ["+49 30 1234567", "000000", "x", "\n", "7"]
    documents = [(i, "".join(rng.choices(fragments, k=i % 25))) for i in range(1500)]
    documents += [
        *EDGE_CASE_ROWS,
        *[(9004, "x a@b.c")] * 2,
        (9004, "d@e.f"),
        (None, "1.2.3.4"),
    ]
    actual = [
        (row.doc_id, tuple((s.kind, s.start, s.end) for s in row.spans if s.is_certain))
        for row in pii.find_personal_data(corpus(documents), model).collect()
    ]
    assert Counter(actual) == Counter(
        (i, find_expected_spans(text)) for i, text in documents
    )


def test_long_repetitive_text_avoids_stack_overflow_and_quadratic_time(corpus, model):
    fragments = ["a", "1", "1 ", "a:", "+1", "a at "]
    documents = [
        (i, f"{fragment * 200_000} dot ; x@y{'.z' * 20_000}")
        for i, fragment in enumerate(fragments)
    ]
    for row in pii.find_personal_data(corpus(documents), model).collect():
        assert [span.end - span.start for span in row.spans if span.is_certain] == [
            40_003
        ]


def test_redaction_uses_context_and_preserves_non_pii_text(corpus, model):
    expected = {
        "😀 mail jo@example.com, or 10.0.0.1.": "😀 mail [EMAIL], or [IP].",
        "+1 (555) 555-0100 and 4111 1111 1111 1111": "[PHONE] and [CARD]",
        "a 10.0.0.1@example.com b": "a [EMAIL] b",
        "call 555 010 4477 today": "call [PHONE] today",
        "set password=0123abcd4567ef89ab here": "set password=[SECRET] here",
        "ask jo.doe [at] example [dot] org": "ask [EMAIL]",
        "my SSN is 000-12-3456": "my SSN is [NATIONAL_ID]",
        "to GB82 WEST 1234 5698 7654 32 please": "to [IBAN] please",
    }
    non_pii_texts = [
        "order 555 010 4477",
        "commit=0123abcd4567ef89ab",
        "at 12:30:45",
        " x ",
        "",
        None,
    ]
    expected |= {text: text for text in non_pii_texts}
    documents_df = corpus(list(enumerate(expected)))
    redacted_df = pii.redact_personal_data(documents_df, model)
    assert redacted_df.columns == documents_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )
    assert not re.search(
        "Python|Pandas|InArrow", redacted_df._jdf.queryExecution().simpleString()
    )
    assert pii.redact_personal_data(corpus([]), model).isEmpty()


def test_generates_candidates_for_all_obfuscated_email_variants(corpus):
    at_variants = [" at ", "[at]", " (at) ", " [at]"]
    dot_variants = [".", " dot ", "(dot)", " [dot] ", "[dot] "]
    texts = [
        f"jo{at}my-example{dot}com" for at, dot in product(at_variants, dot_variants)
    ]
    candidates_df = generate_candidate_spans(
        corpus(list(enumerate(texts))).selectExpr("doc_id AS key", "text")
    )
    actual = (
        candidates_df.where("kind = 'email'").select("key", "start", "end").collect()
    )
    assert sorted(actual) == [(i, 0, len(text)) for i, text in enumerate(texts)]


def test_model_distinguishes_obfuscated_emails_from_prose(corpus, model):
    expected = {
        "write to jo at example.com today": "write to [EMAIL] today",
        "ask jo.doe at example.org, please": "ask [EMAIL], please",
    }
    non_pii_texts = [
        "the shop at example.com",
        "contact us at example.com",
        "call jo at 10.30",
    ]
    expected |= {text: text for text in non_pii_texts}
    redacted_df = pii.redact_personal_data(corpus(list(enumerate(expected))), model)
    assert [row.text for row in sorted(redacted_df.collect())] == list(
        expected.values()
    )


def test_accuracy_on_unseen_examples(corpus, model):
    examples = generate_synthetic_examples(1000, seed=1)
    documents_df = corpus(
        [(example["doc_id"], example["text"]) for example in examples]
    )
    rows = sorted(pii.find_personal_data(documents_df, model).collect())
    assert (
        np.mean([bool(r.spans) == bool(e["spans"]) for r, e in zip(rows, examples)])
        > 0.96
    )


def test_compiled_sql_matches_fitted_tree_predictions(spark):
    features = np.random.default_rng(0).normal(size=(600, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    trees = BoostedTrees.fit(features[:400], labels[:400], 10)
    trees = trees.calibrated(features[400:], labels[400:])
    features_df = spark.createDataFrame(features.tolist(), "a double, b double")
    sql_probabilities = np.array(
        features_df.selectExpr(trees.sql(["a", "b"])).collect()
    ).ravel()
    assert sql_probabilities == pytest.approx(trees.probabilities(features))
    assert ((sql_probabilities > 0.5) == labels)[400:].mean() > 0.9


def test_finds_min_threshold_for_target_precision():
    probabilities = np.array([0.2, 0.6, 0.7, 0.9])
    labels = np.array([1, 0, 1, 1])
    assert pii.find_min_threshold(probabilities, labels, 0.6) == 0.5
    assert pii.find_min_threshold(probabilities, labels, 0.9) == 0.7
    assert pii.find_min_threshold(probabilities, 1 - labels, 0.9) > 1


def test_job_matches_reference_rules_on_sample_data(spark, sample):
    texts = dict(read_rows(sample, "documents", "doc_id", "text"))
    rows = jobs.report_personal_data(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = find_expected_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        ]
        assert set(serialized_spans) <= set(row.spans.split(","))
