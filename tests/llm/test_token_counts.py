import json
import os
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallystar.llm import jobs
from tallystar.llm.bpe import WordEncoder
from tallystar.llm.token_counts import count_tokens
from tests.llm.texts import EDGE_CASE_ROWS, read_rows

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "aaa",
    " ",
    "́",
    "Σ",
    "İ",
    "\x85",
    "1",
]
EDGE_CASE_FRAGMENTS += ["  ", "\n", "\n\n", "\t", "\xa0", "\u1680", "\u2003", "\u3000"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def library_ids(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    encoder = WordEncoder(tokenizer_file)

    def encode_batch(texts: list[str]) -> list[list[int]]:
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        return [
            token_ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ]

    return encode_batch


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_matches_reference_tokenizer_on_arbitrary_text(encode, library_ids, texts):
    assert encode(texts) == [library_ids(text) for text in texts]


def test_matches_reference_tokenizer_on_latin_characters(encode, library_ids):
    texts = [f"{c}a{c}{c}1{c}'{c} {c}" for c in map(chr, range(0x250))]
    assert encode(texts) == [library_ids(text) for text in texts]


def test_matches_reference_tokenizer_on_long_and_repetitive_words(encode, library_ids):
    texts = ["a" * 100_001, "ab" * 999, "".join(Random(0).choices("etaoinshr", k=5000))]
    assert encode(texts) == [library_ids(text) for text in texts]


def test_counts_tokens_for_edge_cases_and_text_exceeding_block_size(
    corpus, tokenizer_file, library_ids
):
    expected = [
        (i, len((text or "").encode()), len(library_ids(text)))
        for i, text in EDGE_CASE_ROWS
    ]
    counts_df = count_tokens(
        corpus([*EDGE_CASE_ROWS, (1, " word" * 10**6)]), tokenizer_file
    )
    assert Counter(map(tuple, counts_df.collect())) == Counter(
        [*expected, (1, 5 * 10**6, 10**6)]
    )
    assert count_tokens(corpus([]), tokenizer_file).isEmpty()


def test_job_matches_reference_token_counts_on_sample_data(
    spark, sample, tokenizer_file, library_ids
):
    expected = {
        i: len(library_ids(t))
        for i, t in read_rows(sample, "documents", "doc_id", "text")
    }
    rows = jobs.count_document_tokens(spark, sample, tokenizer_file).collect()
    assert {row.doc_id: row.n_tokens for row in rows} == expected
    assert {r.doc_id for r in rows if r.over_limit} == {
        i for i in expected if expected[i] > 2048
    }


def test_rejects_tokenizer_with_unsupported_normalizer(tokenizer_file, tmp_path):
    config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"normalizer": {"type": "NFKC"}})
    )
    with pytest.raises(ValueError, match="known kind"):
        WordEncoder(str(tmp_path / "other.json"))
