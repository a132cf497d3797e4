from random import Random

import pytest

import corpus_pipeline
from tallystar.llm.staging import write_staging_table
from tests.llm.texts import EDGE_CASE_ROWS, generate_words

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, key string"
)


def write_source(
    spark, source_dir, texts: list[tuple], labels: list[tuple], items: list[tuple]
) -> str:
    documents = [
        (i, text, None, None, len(text or "") or None, "extra") for i, text in texts
    ]
    for name, rows, schema in (
        ("documents", documents, DOCUMENTS_SCHEMA),
        ("labels", labels, "doc_id long, toxic int"),
        ("benchmark", items, "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            f"{source_dir}/{name}.parquet"
        )
    return str(source_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path, library_ids):
    # The toxic word "grok" and the email address are synthetic test data.
    rng = Random(9)
    texts = {
        i: " ".join(generate_words(rng, 60, 200)) + " grok" * (i < 20)
        for i in range(100)
    }
    item_text = " ".join(generate_words(rng, 15, 200))
    texts |= {
        100: texts[50],
        101: texts[51] + " w1",
        102: f"w2 {item_text}",
        103: "to jo@example.com",
    }
    texts[104] = " ".join(generate_words(rng, 30_000, 200))
    labels = [(i, int(i < 20)) for i in range(100)]
    source_dir = write_source(
        spark, tmp_path, [*texts.items(), *EDGE_CASE_ROWS], labels, [(1, item_text)]
    )

    df, expected = spark.read.parquet(f"{source_dir}/documents.parquet"), [
        *texts.items(),
        *EDGE_CASE_ROWS,
    ]
    input_dtypes, (*filter_stages, (_, pack_stage)) = df.dtypes, corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, [range(20), (100, 101), (102,), ()], strict=True
    ):
        df, expected = write_staging_table(stage(spark, df, source_dir)), [
            r for r in expected if r[0] not in dropped_ids
        ]
        if name == "personal_data":
            expected = [(i, "to [EMAIL]" if i == 103 else text) for i, text in expected]
        assert df.dtypes == input_dtypes
        assert sorted((row[:2] for row in df.collect()), key=str) == sorted(
            expected, key=str
        )
    assert df.filter("doc_id = 103").first().n_chars == 10
    n_packed_tokens = sum(
        chunk.length for chunk in pack_stage(spark, df, source_dir).collect()
    )
    assert n_packed_tokens == sum(len(library_ids(text)) + 1 for _, text in expected)


@pytest.mark.parametrize(
    ("texts", "kept"), [([], []), ([(1, "a"), (2, "A"), (3, None)], [1, 3])]
)
def test_runs_end_to_end_with_empty_labels_and_benchmark(spark, tmp_path, texts, kept):
    chunks_df = corpus_pipeline.run(spark, write_source(spark, tmp_path, texts, [], []))
    assert sorted(chunk.doc_id for chunk in chunks_df.collect()) == kept
