"""Test that each pipeline stage is applied to the output of the previous stage."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, generate_words, words_of

pytestmark = pytest.mark.usefixtures("vocabularies")

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_produces_packed_sequences(spark, tmp_path):
    clean_texts = [" ".join(generate_words(seed, 300)) for seed in range(40)]
    # The email address is fictional.
    email = "jo.doe@mail.example.com"
    clean_texts[1] += f" {email}"
    low_quality_text = " | ".join(generate_words(99, 300))
    texts = [
        *clean_texts,
        clean_texts[0],
        clean_texts[2] + " and a little more",
        low_quality_text,
        *EDGE_CASE_TEXTS,
    ]
    docs = make_documents(
        spark, texts, [("web", "books", None)[i % 3] for i in range(len(texts))]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    packed = corpus_pipeline.run_pipeline(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect()
    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / f"{name}.parquet"))
        for name in STAGE_NAMES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        df.orderBy("doc_id").collect() for df in stage_dfs
    )

    assert [row.doc_id for row in filtered] == list(range(42))
    assert [row.text for row in deduplicated] == clean_texts
    assert [row.doc_id for row in redacted if row.text not in clean_texts] == [
        1
    ] and email not in redacted[1].text
    target_words = 1.5 * sum(len(words_of(text)) for text in clean_texts)
    assert sum(len(words_of(row.text)) for row in mixed) == pytest.approx(
        target_words, abs=1.5
    )
    assert all(
        redacted[row.doc_id].text.startswith(row.text) and row.n_chars == len(row.text)
        for row in mixed
    )
    assert Counter(row.doc_id for row in packed) == Counter(row.doc_id for row in mixed)


@pytest.mark.parametrize("name", STAGE_NAMES)
def test_stage_handles_edge_cases_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    texts = [*EDGE_CASE_TEXTS, *[" ".join(generate_words(0, 200))] * 2]
    docs = make_documents(
        spark, texts, [None] * len(texts), [0, 1, 2, 3, 4, None, 6, 6], lang=None
    )
    rows = stage(spark, docs, "").collect()
    if name == "source_mix":
        assert sum(len(words_of(row.text)) for row in rows) == 1.5 * 406
    else:
        assert len(rows) == {"quality_rules": 2, "jaccard_join": 7}.get(name, 8)
    assert stage(spark, docs.limit(0), "").collect() == []
