"""Test that the rules and tagger detect PII and ignore other text. All addresses and numbers are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobaugur.llm import queries, tagger
from jobaugur.llm.pii import (
    find_pii,
    fit_pii_tagger,
    generate_training_spans,
    redact_pii,
)
from jobaugur.llm.pii_examples import inject_synthetic_examples
from jobaugur.llm.pii_rules import KINDS, find_rule_spans
from jobaugur.llm.tagger_training import initial_weights, loss_and_gradients
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    prose,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"@.+-_ ()é01a",
    "255.",
    "256.",
    "0007.",
    "x@y.z",
    "4111111111111111",
    "+1 555",
    "\U0001f600",
    "٣",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def score_tag_path(
    scores: np.ndarray, transitions: np.ndarray, tags: tuple[int, ...]
) -> float:
    transition_score = sum(
        transitions[tag_pair] for tag_pair in pairwise((0, *tags, 0))
    )
    return transition_score + sum(
        scores[position, tag] for position, tag in enumerate(tags)
    )


@pytest.fixture(scope="module")
def corpus(tables) -> dict[int, str]:
    table = pq.read_table(Path(tables, "documents.parquet"))
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


@pytest.fixture(scope="module")
def weights(spark, tables):
    return fit_pii_tagger(
        generate_training_spans(queries.read_corpus_table(spark, tables, "documents"))
    )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_rule_spans_match_reference_patterns(text):
    assert find_rule_spans(text) == find_reference_spans(text)


def test_long_non_matching_runs_scan_in_linear_time():
    assert find_rule_spans(
        f"{'a' * 500_000} @ {'7' * 500_000} {'0' * 5_000}1.2.3.4"
    ) == [("ip", 1_000_004, 1_005_011)]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    base_weights = initial_weights(3, 3, rng)
    codes = rng.integers(4, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    for name, gradient in (
        loss_and_gradients(base_weights, codes, tags)[1]._asdict().items()
    ):
        step = rng.normal(size=gradient.shape) * 1e-6
        weights_plus, weights_minus = (
            base_weights._replace(**{name: getattr(base_weights, name) + sign * step})
            for sign in (1, -1)
        )
        loss_delta = (
            loss_and_gradients(weights_plus, codes, tags)[0]
            - loss_and_gradients(weights_minus, codes, tags)[0]
        )
        assert loss_delta == pytest.approx(2 * np.sum(gradient * step), rel=1e-4), name


def test_tag_path_probabilities_sum_to_one():
    base_weights = initial_weights(3, 3, np.random.default_rng(2))
    codes = np.array([[1], [2], [3]])
    losses = [
        loss_and_gradients(base_weights, codes, np.array(tags)[:, None])[0]
        for tags in product(range(3), repeat=3)
    ]
    assert np.exp(np.negative(losses)).sum() == pytest.approx(1)


def test_viterbi_finds_best_path_for_each_sequence():
    rng = np.random.default_rng(3)
    start_offsets = np.array([0, 1, 6, 9])
    scores = rng.normal(size=(15, 3))
    transitions = rng.normal(size=(3, 3))
    decoded_paths = np.split(
        tagger.viterbi(scores, start_offsets, transitions), start_offsets[1:]
    )
    for sequence_scores, tags in zip(
        np.split(scores, start_offsets[1:]), decoded_paths, strict=True
    ):
        best_score = max(
            score_tag_path(sequence_scores, transitions, path)
            for path in product(range(3), repeat=len(sequence_scores))
        )
        assert score_tag_path(
            sequence_scores, transitions, tuple(tags)
        ) == pytest.approx(best_score)


@pytest.mark.parametrize("seed", range(5))
def test_skipping_unambiguous_positions_matches_full_viterbi(seed):
    rng = np.random.default_rng(seed)
    text = prose(60, seed)[:400]
    base_weights = initial_weights(4, 4, rng)
    noisy_weights = base_weights._replace(
        output=base_weights.output * 15,
        transitions=base_weights.transitions / 2 + rng.normal(0, 0.3, (4, 4)),
    )
    codes = np.zeros((tagger.WINDOW_CHARS, 1), np.uint8)
    text_slice = slice(tagger.CONTEXT_CHARS, tagger.CONTEXT_CHARS + len(text))
    codes[text_slice, 0] = tagger.character_codes(text)
    scores = tagger.tag_scores(
        noisy_weights, tagger.unroll(noisy_weights, codes), codes.shape
    )[text_slice, :, 0]
    predicted_tags = np.zeros(len(text), int)
    for start, end, tag in tagger.tag_texts(noisy_weights, ["another text", text, ""])[
        1
    ]:
        predicted_tags[start:end] = tag
    assert (
        predicted_tags.tolist()
        == tagger.viterbi(scores, np.array([0]), noisy_weights.transitions).tolist()
    )
    assert predicted_tags.any()


def test_detects_full_span_across_window_boundaries(weights, corpus):
    address = "anna.berg [at] mail [dot] example [dot] org"
    background = re.sub("[^a-z ]", "", " ".join(corpus.values()))
    texts = [
        f"{background[:length]} {address} {background[:50]}"
        for length in range(380, 520, 7)
    ]
    for text, spans in zip(texts, tagger.tag_texts(weights, texts), strict=True):
        assert [text[start:end] for start, end, _ in spans] == [address]


def test_tagger_detects_held_out_spans_missed_by_rules(spark, weights, corpus):
    examples = [
        inject_synthetic_examples(text[-500:], seed)
        for seed, text in enumerate(list(corpus.values())[:200])
    ]
    rows = find_pii(
        create_documents_df(spark, [text for text, _ in examples]), weights
    ).collect()
    missed_by_rules = {
        (doc_id, *span)
        for doc_id, (text, spans) in enumerate(examples)
        for span in spans
        if span not in find_rule_spans(text)
    }
    tagger_spans = {
        (row.doc_id, *span[:3])
        for row in rows
        for span in row.spans
        if not span.by_rule
    }
    assert len(tagger_spans & missed_by_rules) > 0.85 * len(missed_by_rules) > 300
    assert len(tagger_spans & missed_by_rules) > 0.98 * len(tagger_spans)


def test_redaction_replaces_only_pii(spark, weights):
    long_text = prose(50_000, 1)
    expected = {
        "é\U0001f600 mail a.b@example.com, or 10.0.0.1!": "é\U0001f600 mail [EMAIL], or [IP]!",
        "call on +1 (202) 555-0100 or on (202) 555-0199 today": "call on [PHONE] or on [PHONE] today",
        "4111111111111111@example.com": "[EMAIL]",
        "1.2.3.4 4111111111111111": "[IP] [CARD]",
        f"{long_text} 4111 1111 1111 1111": f"{long_text} [CARD]",
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        "order 4111111111111112 of 2024-05-06, version 1.2.3, at 300.1.1.1 or example.com",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*expected, *clean_texts])
    )
    redacted_df = redact_pii(docs_df, weights)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in redacted_df.collect()] == [
        *expected.values(),
        *clean_texts,
    ]


def test_falls_back_to_rules_without_training_text(spark):
    assert (
        fit_pii_tagger(generate_training_spans(create_documents_df(spark, [None])))
        is None
    )
    pii_df = find_pii(
        with_conflicting_columns(create_documents_df(spark, [None, "a@b.c"])), None
    )
    assert [row.spans for row in pii_df.collect()] == [[], [("email", 0, 5, True)]]
    assert redact_pii(create_documents_df(spark, []), None).collect() == []


def test_training_skips_invalid_labels(spark):
    spans = [None, ("email", None, 3), ("name", 0, 2), ("ip", 2, 999)]
    schema = "text string, spans array<struct<kind: string, start: long, end: long>>"
    labeled_df = make_df(
        spark, [("x" * 300, spans), (None, spans), ("plain", None)], schema
    )
    assert all(
        np.isfinite(values).all() for values in fit_pii_tagger(labeled_df, steps=2)
    )


def test_pii_job_preserves_all_rule_spans(spark, tables, corpus, weights, monkeypatch):
    monkeypatch.setattr(queries, "fit_pii_tagger", lambda labeled_df: weights)
    rows = queries.personal_data(spark, tables).collect()
    n_docs_with_extra_spans = 0
    assert len(rows) == len(corpus)
    for row in rows:
        spans = find_reference_spans(corpus[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in KINDS
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans
        n_docs_with_extra_spans += row.spans != ",".join(serialized_spans)
    assert n_docs_with_extra_spans < 5
