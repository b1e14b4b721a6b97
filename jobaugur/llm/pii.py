"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Regex rules match the standard formats. A character-level tagger (see :mod:`jobaugur.llm.tagger`) scans each text in
full and adds what the rules miss: obfuscated addresses such as ``name [at] host``, phone numbers without a country
code, IPv6 addresses, and adjacent numbers that a regex would treat as one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.llm.batches import add_columns_in_batches, sanitize_text
from jobaugur.llm.fitting import sample_texts
from jobaugur.llm.pii_examples import inject_synthetic_examples
from jobaugur.llm.pii_rules import (
    KINDS,
    Span,
    sort_spans,
    is_plausible,
    find_rule_spans,
)
from jobaugur.llm.tagger import OUTSIDE, PADDING, Weights, character_codes, tag_texts
from jobaugur.llm.tagger_training import fit_tagger
from jobaugur.workspace import checkpoint

_TRAINING_WINDOW_CHARS = 80
_SPAN_FIELDS = "kind: string, start: long, end: long"


def generate_training_spans(
    docs: DataFrame, n_texts: int = 2_000, max_chars: int = 600
) -> DataFrame:
    """Generate ``text`` and ``spans`` training data from a bounded sample of an unlabelled corpus.

    Each excerpt is labelled with its rule matches and augmented with synthetic values in a variety of formats.
    """
    sample, _ = sample_texts(
        docs.select(F.lit(0).alias("label"), "text"), n_texts, max_chars
    )

    def augment_batch(texts: pa.Array) -> list:
        examples = (
            inject_synthetic_examples(text, xxhash.xxh3_64_intdigest(text.encode()))
            for text in texts.to_pylist()
        )
        return list(zip(*examples, strict=True))

    columns = f"text string, spans array<struct<{_SPAN_FIELDS}>>"
    return checkpoint(
        add_columns_in_batches(
            sample.select("text"), F.col("text"), augment_batch, columns
        )
    )


def fit_pii_tagger(
    labelled: DataFrame,
    *,
    max_windows: int = 30_000,
    hidden: int = 8,
    steps: int = 600,
    seed: int = 0,
) -> Weights | None:
    """Train the tagger on ``text`` and ``spans`` (``kind``, ``start``, ``end``). Return None if there is no text.

    Texts are split into short windows on the executors. Training uses up to ``max_windows`` distinct windows, sampled
    by hash. Null texts are skipped, as are spans that are null, incomplete or of an unknown kind.
    """

    def extract_windows(rows: pa.Array) -> list:
        return [
            [
                list(_training_windows(row["text"], row["spans"] or []))
                for row in rows.to_pylist()
            ]
        ]

    source = F.struct(sanitize_text().alias("text"), "spans")
    windows = add_columns_in_batches(
        labelled, source, extract_windows, "windows array<binary>"
    ).select(F.explode("windows").alias("window"))
    sample = windows.distinct().orderBy(F.xxhash64("window")).take(max_windows)
    if not sample:
        return None
    examples = np.frombuffer(b"".join(row.window for row in sample), np.uint8).reshape(
        len(sample), 2, -1
    )
    return fit_tagger(
        examples[:, 0],
        examples[:, 1],
        len(KINDS) + 1,
        hidden=hidden,
        steps=steps,
        seed=seed,
    )


def find_pii(docs: DataFrame, tagger: Weights | None) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``by_rule`` flag of each PII span in ``text``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by kind. All rule matches are kept,
    even if they overlap a match of another kind. A tagger span is added only if it overlaps no rule match and passes
    validation, such as the Luhn check for card numbers. If ``tagger`` is None, only the rules are applied.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently, so duplicate
    rows are preserved and empty input returns no rows. An existing ``spans`` column is replaced; all others are kept.
    """

    def detect_batch(texts: pa.Array) -> list:
        detections = _detect_spans(texts.to_pylist(), tagger)
        return [
            [
                [
                    (*span, span not in tagger_spans)
                    for span in sort_spans([*rule_spans, *tagger_spans])
                ]
                for rule_spans, tagger_spans in detections
            ]
        ]

    return add_columns_in_batches(
        docs,
        sanitize_text(),
        detect_batch,
        f"spans array<struct<{_SPAN_FIELDS}, by_rule: boolean>>",
    )


def redact_pii(docs: DataFrame, tagger: Weights | None) -> DataFrame:
    """Replace each span that :func:`find_pii` detects in ``text`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged into one placeholder. Texts without PII, null texts and other columns are unchanged.
    """

    def redact_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        detections = _detect_spans([text or "" for text in texts], tagger)
        return [
            [
                _redact_text(text, [*rule_spans, *tagger_spans])
                for text, (rule_spans, tagger_spans) in zip(
                    texts, detections, strict=True
                )
            ]
        ]

    return add_columns_in_batches(
        docs,
        F.make_valid_utf8(F.col("text").cast("string")),
        redact_batch,
        "text string",
    )


def _detect_spans(
    texts: Sequence[str], tagger: Weights | None
) -> Iterator[tuple[list[Span], set[Span]]]:
    """Yield the rule spans and the additional tagger spans for each text."""
    predictions = tag_texts(tagger, texts) if tagger else [[]] * len(texts)
    for text, predicted_spans in zip(texts, predictions, strict=True):
        rule_spans = find_rule_spans(text)
        tagger_spans = set()
        if predicted_spans:
            is_covered = np.zeros(len(text), bool)
            for span in rule_spans:
                is_covered[span.start : span.end] = True
            for start, end, tag in predicted_spans:
                if not is_covered[start:end].any() and (
                    span := _align_and_validate_span(text, start, end, KINDS[tag - 1])
                ):
                    tagger_spans |= (
                        set() if is_covered[span.start : span.end].any() else {span}
                    )
                    is_covered[span.start : span.end] = True
        yield rule_spans, tagger_spans


def _align_and_validate_span(text: str, start: int, end: int, kind: str) -> Span | None:
    """Align a predicted span to word boundaries and return it, or None if it fails validation."""
    while start < end and not (text[start].isalnum() or text[start] in "+("):
        start += 1
    while start < end and not text[end - 1].isalnum():
        end -= 1
    while (
        0 < start < end
        and text[start - 1 : start + 1].isalnum()
        and end - start < _TRAINING_WINDOW_CHARS
    ):
        start -= 1
    while (
        start < end < len(text)
        and text[end].isalnum()
        and end - start < _TRAINING_WINDOW_CHARS
    ):
        end += 1
    return Span(kind, start, end) if is_plausible(kind, text[start:end]) else None


def _redact_text(text: str | None, spans: list[Span]) -> str | None:
    """Replace spans with placeholders. Redaction can expose an adjacent match, so repeat until no rule matches."""
    while spans:
        parts, cursor = [], 0
        for span in sort_spans(spans):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        text = "".join(parts) + text[cursor:]
        spans = find_rule_spans(text)
    return text


def _training_windows(text: str, spans: Sequence[dict | None]) -> Iterator[bytes]:
    """Yield consecutive windows as character codes followed by tags. Windows end early to avoid splitting a span."""
    codes = character_codes(text)
    tags = np.full(len(text) + 1, OUTSIDE, np.uint8)
    for span in spans:
        if span and span["kind"] in KINDS and None not in (span["start"], span["end"]):
            tags[:-1][span["start"] : span["end"]] = KINDS.index(span["kind"]) + 1
    start = 0
    while start < len(text):
        split_points = np.flatnonzero(
            tags[start + 1 : start + _TRAINING_WINDOW_CHARS + 1] == OUTSIDE
        )
        length = split_points[-1] + 1 if len(split_points) else _TRAINING_WINDOW_CHARS
        window = np.array([[PADDING], [OUTSIDE]], np.uint8).repeat(
            _TRAINING_WINDOW_CHARS, axis=1
        )
        window[:, :length] = codes[start : start + length], tags[start : start + length]
        yield window.tobytes()
        start += length
