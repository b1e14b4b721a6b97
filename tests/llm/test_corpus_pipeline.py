"""Test that each pipeline stage drops or modifies only the intended rows. All texts and addresses are synthetic."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobaugur.llm.pieces import tokenizer_path
from jobaugur.llm.queries import WORD_TOKENIZER, read_corpus_table
from jobaugur.llm.storage import materialize
from tests.llm.corpus import prose, with_conflicting_columns, words, write_corpus

BENCHMARK_ITEM = prose(25, 500)
CLEAN_DOCS = {seed: prose(120, seed) for seed in range(60)} | {
    60: None,
    61: "",
    62: prose(60_000, 62),
    None: prose(50, 63),
}
LOW_QUALITY_DOCS = {seed: "$$$ ".join(words(120, seed)) for seed in range(100, 130)}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: f"{CLEAN_DOCS[2]} and more"}
CONTAMINATED_DOCS = {300: f"{prose(80, 300)} {BENCHMARK_ITEM} {prose(20, 301)}"}
PII_DOCS = {400: f"{prose(100, 400)} kim@example.org {prose(20, 401)}"}


@pytest.fixture
def folder(tmp_path) -> str:
    docs = [
        *(
            CLEAN_DOCS
            | LOW_QUALITY_DOCS
            | DUPLICATE_DOCS
            | CONTAMINATED_DOCS
            | PII_DOCS
        ).items(),
        (3, CLEAN_DOCS[3]),
    ]
    return write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, None, None, text and len(text) or None)
            for doc_id, text in docs
        ],
        labels=[(doc_id, 1) for doc_id in range(40)]
        + [(doc_id, 0) for doc_id in range(100, 120)]
        + [(41, None)],
        benchmark=[(1, BENCHMARK_ITEM), (2, None)],
    )


def test_each_stage_returns_expected_rows_and_preserves_schema(spark, folder):
    docs_df = with_conflicting_columns(read_corpus_table(spark, folder, "documents"))
    input_dtypes, stage_outputs = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, folder))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(docs_df.select("doc_id", "text").collect())

    redacted = CLEAN_DOCS | {400: PII_DOCS[400].replace("kim@example.org", "[EMAIL]")}
    expected = [
        CLEAN_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | CONTAMINATED_DOCS | PII_DOCS,
        CLEAN_DOCS | PII_DOCS,
        redacted,
    ]
    assert list(map(dict, stage_outputs)) == expected
    assert list(map(len, stage_outputs)) == [
        len(expected[0]) + 1,
        *map(len, expected[1:]),
    ]
    assert docs_df.filter(
        "n_chars <> length(text) OR score <> 'own' OR kept <> 'own'"
    ).isEmpty()

    reference = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder).select("doc_id", "ids")
    assert dict(tokens_df.collect()) == {
        doc_id: reference.encode(text or "").ids for doc_id, text in redacted.items()
    }


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "ids", "decoded_sha256"],
        [],
    )
