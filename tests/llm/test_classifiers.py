"""Test the quality and language classifiers for held-out accuracy and data leakage."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from jobaugur.llm import queries
from jobaugur.llm.fitting import fit_calibration, logistic, sample_texts
from jobaugur.llm.language import fit_language_model, fit_svm, identify_language
from jobaugur.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    create_documents_df,
    create_documents_df_with_ids,
    prose,
    with_conflicting_columns,
    words,
)

# Synthetic languages. The two in each family share most of their syllables.
SYLLABLES = {
    "da": "ka lo mi ne ru sa ød",
    "sv": "ka lo mi ne ru sa öt",
    "es": "pe qui do ba fu chi ña",
    "pt": "pe qui do ba fu chi ão",
    "xx": "жа ко ли мы",
}


def junk(count: int, seed: int) -> str:
    return " ".join(f"{word.upper()}!!!" for word in words(count, seed))


def join_ground_truth(result_df, data_dir: str, table_name: str) -> pd.DataFrame:
    return result_df.toPandas().merge(
        pd.read_parquet(Path(data_dir, f"{table_name}.parquet")),
        how="left",
        on="doc_id",
    )


def assign_folds(doc_ids: pd.Series, count: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % count)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=20_000), np.ones(20_000)])
    is_positive = rng.random(20_000) < logistic(features @ [2.0, -1.0])
    assert fit_calibration(features, is_positive) == pytest.approx([2, -1], abs=0.1)
    assert np.isfinite(fit_calibration(features, features[:, 0] > 0)).all()


def test_svm_maximizes_margin():
    features = np.array([[2.0, 0], [5, 3], [-2, 0], [-4, 7]])
    assert fit_svm(features, features[:, 0] > 0, cost=100) == pytest.approx(
        [0.5, 0], abs=0.01
    )


def test_sample_is_capped_per_label_and_independent_of_partitioning(spark):
    rows = (
        [("many", prose(50, seed)) for seed in range(500)]
        + [("few", "a")] * 3
        + [(None, "b"), ("few", None)]
    )
    labeled_df = make_df(spark, rows, "label string, text string")
    (first_df, counts), (second_df, _) = (
        sample_texts(labeled_df.repartition(n), 20, 100) for n in (1, 5)
    )
    sample = sorted(first_df.collect())
    assert counts == {"many": 500, "few": 3}
    assert sample == sorted(second_df.collect())
    assert (sample[0], len(sample), {len(row.text) for row in sample[1:]}) == (
        ("few", 1, "a"),
        21,
        {100},
    )


def test_quality_score_reflects_entire_text(spark):
    rows = [(seed, (prose if seed % 3 else junk)(150, seed)) for seed in range(150)] + [
        (None, "x"),
        (200, None),
    ]
    labels = [(seed, int(seed % 3 > 0)) for seed in range(150)] * 2 + [
        (0, 1),
        (None, 0),
        (1, None),
        (200, 0),
        (999, 1),
    ]
    model = fit_quality_model(
        with_conflicting_columns(create_documents_df_with_ids(spark, rows)),
        make_df(spark, labels, TABLE_SCHEMAS["labels"]),
    )

    accepted = [prose(40, 900), prose(100_000, 901), None, ""]
    rejected = [junk(40, 902), f"{prose(2_000, 903)} {junk(50_000, 904)}"]
    docs_df = with_conflicting_columns(create_documents_df(spark, accepted + rejected))
    assert filter_by_quality(docs_df, model).select("text", "score").collect() == [
        (text, "own") for text in accepted
    ]
    scores = [
        row.score
        for row in score_quality(
            create_documents_df(spark, EDGE_CASE_TEXTS), model
        ).collect()
    ]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1.0), ([(0, 0)], 0.0), ([(0, 0), (1, 1), (2, 1), (3, 1)], 0.75)],
)
def test_falls_back_to_constant_score_with_too_few_labels(spark, labels, score):
    docs_df = create_documents_df(spark, ["one", "two", "three", "four"])
    model = fit_quality_model(docs_df, make_df(spark, labels, TABLE_SCHEMAS["labels"]))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx([score] * 4)
    assert filter_by_quality(docs_df.limit(0), model).collect() == []


def test_predicts_held_out_quality_without_label_leakage(spark, tables, tmp_path):
    scored = join_ground_truth(queries.quality_scores(spark, tables), tables, "labels")
    assert scored.held_out.equals(assign_folds(scored.doc_id, 4) == 2)
    assert (scored.predicted == (scored.score >= 0.7)).all()
    holdout = scored[scored.held_out].dropna(subset="quality")
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() > 0.85
    assert ((holdout.score - holdout.quality) ** 2).mean() < 0.03

    labels = pd.read_parquet(Path(tables, "labels.parquet"))
    labels.loc[assign_folds(labels.doc_id, 4) == 2, "quality"] = 0
    labels.to_parquet(tmp_path / "labels.parquet")
    docs = pd.read_parquet(Path(tables, "documents.parquet"))
    docs.assign(lang="", source="").to_parquet(tmp_path / "documents.parquet")
    assert (
        queries.quality_scores(spark, str(tmp_path))
        .toPandas()
        .score.equals(scored.score)
    )


def test_distinguishes_languages_within_same_family(spark):
    def make_text(language: str, count: int, seed: int) -> str:
        return " ".join(words(count, seed, SYLLABLES[language]))

    rows = [
        (make_text(language, 60, seed), language)
        for language in SYLLABLES
        for seed in range(40)
    ]
    rows += [(None, "da"), ("123", "zz"), ("unlabelled", None), *rows[:5]]
    model = fit_language_model(
        with_conflicting_columns(make_df(spark, rows, "text string, lang string"))
    )
    assert {
        family: classifier.entrants for family, classifier in model.languages.items()
    } == {
        "germanic": ("da", "sv"),
        "romance": ("es", "pt"),
        "xx": ("xx",),
    }

    holdout = [
        (make_text(language, 30, seed).upper(), language)
        for language in SYLLABLES
        for seed in range(100, 105)
    ]
    holdout += [(f"{make_text('da', 2_000, 1)} {make_text('pt', 100_000, 2)}", "pt")]
    holdout += [(None, "und"), ("", "und"), ("1 + ½ …", "und")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [text for text, _ in holdout])
    )
    predictions = identify_language(docs_df, model).collect()
    assert [row.lang_pred for row in predictions] == [
        language for _, language in holdout
    ]
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.5 < row.score <= 1
        for row in predictions
    )
    edge_case_df = identify_language(create_documents_df(spark, EDGE_CASE_TEXTS), model)
    assert edge_case_df.where("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_TEXTS)
    assert identify_language(docs_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("hej", "sv")], ("sv", 1))]
)
def test_prediction_is_constant_with_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(make_df(spark, rows, "text string, lang string"))
    assert (
        identify_language(create_documents_df(spark, ["text"]), model).first()[2:]
        == expected
    )


def test_predicts_held_out_languages_without_label_leakage(spark, tables, tmp_path):
    docs = pd.read_parquet(Path(tables, "documents.parquet"))
    docs.assign(
        lang=docs.lang.mask(assign_folds(docs.doc_id, 5) == 0, "wrong")
    ).to_parquet(tmp_path / "documents.parquet")
    predictions = join_ground_truth(
        queries.document_languages(spark, str(tmp_path)), tables, "documents"
    )
    assert predictions.held_out.equals(assign_folds(predictions.doc_id, 5) == 0)
    assert "wrong" not in set(predictions.lang_pred)
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.97
