"""Test suffix-array decontamination against a brute-force search."""

from __future__ import annotations

import random
import re
from os.path import commonprefix

import numpy as np
import pytest

from jobaugur.llm import decontamination, queries, queries_sql, suffix_array
from jobaugur.llm.decontamination import (
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.builders import make_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TABLE_SCHEMAS,
    create_documents_df,
    create_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)

WINDOW_SIZE = 6


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def generate_repetitive_texts(count: int, length_limit: int, seed: int) -> list[str]:
    """Generate texts from a three-word vocabulary with varied case and punctuation, so matches overlap, repeat and tie."""
    rng = random.Random(seed)
    fragments = ["a ", "A, ", "b ", "b_", "é\n"]
    return [
        "".join(rng.choices(fragments, k=rng.randrange(3, length_limit)))
        for _ in range(count)
    ]


TEXTS = [*EDGE_CASE_TEXTS, *generate_repetitive_texts(60, 40, 1), "a " * 300]
BENCHMARK_ITEMS = [
    *enumerate(generate_repetitive_texts(12, 16, 2)),
    (20, "SAME row"),
    (20, "SAME row"),
    (21, None),
    (22, "?"),
    (None, "a test"),
]


def brute_force(text: str | None) -> tuple:
    doc_words = words_of(text)
    hits = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = words_of(item_text)
        for start in range(len(doc_words)):
            for offset in range(len(item_words)):
                if (
                    length := len(
                        commonprefix([doc_words[start:], item_words[offset:]])
                    )
                ) >= min(WINDOW_SIZE, len(item_words)):
                    hits.update(range(start, start + length))
                    item_ids.add(item_id)
                    longest_match = max(longest_match, length)
    starts = [i for i in sorted(hits) if i - 1 not in hits]
    ends = [i + 1 for i in sorted(hits) if i + 1 not in hits]
    return (
        len(doc_words),
        len(hits),
        longest_match,
        list(zip(starts, ends, strict=True)),
        sorted(item_ids - {None}),
    )


@pytest.mark.parametrize("alphabet", [1, 2, 50])
def test_suffixes_are_sorted(alphabet):
    symbols = [
        *np.random.default_rng(0).integers(alphabet, size=500).tolist(),
        alphabet,
    ]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array.sort_suffixes(np.array(symbols)).tolist() == expected


def test_sorts_shard_too_long_for_packed_keys():
    symbols = np.random.default_rng(0).permutation(1 << 21)
    assert (np.diff(symbols[suffix_array.sort_suffixes(symbols)]) == 1).all()


@pytest.mark.parametrize(
    "broadcast_bytes", [1 << 20, -1], ids=["broadcast", "streamed"]
)
def test_contamination_equals_brute_force(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(decontamination, "_ITEMS_PER_READ", 5)
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS).repartition(3))
    result_df = find_contamination(
        docs_df,
        make_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"]),
        WINDOW_SIZE,
    )
    assert [row.contamination for row in result_df.orderBy("doc_id").collect()] == list(
        map(brute_force, TEXTS)
    )


def test_longest_matches_across_shards_equal_brute_force(spark):
    items = BENCHMARK_ITEMS[:12]
    corpus = list(map(words_of, TEXTS))
    expected = []
    for item_id, item_text in items:
        for offset in range(len(item_words := words_of(item_text))):
            matches = sorted(
                (
                    -len(
                        commonprefix(
                            [doc_words[start : start + 20], item_words[offset:]]
                        )
                    ),
                    doc_id,
                    start,
                )
                for doc_id, doc_words in enumerate(corpus)
                for start in range(len(doc_words))
            )
            if (length := -matches[0][0]) >= 2:
                n_longest = sum(match[0] == -length for match in matches)
                expected.append((item_id, offset, length, n_longest, *matches[0][1:]))
    result_df = find_longest_matches(
        create_documents_df(spark, TEXTS).repartition(4),
        make_df(spark, items, TABLE_SCHEMAS["benchmark"]),
        2,
    )
    assert sorted(result_df.collect()) == expected


def test_removes_only_contaminated_documents(spark):
    item_words = prose(30, 1).split()
    clean_rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[9:18])),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    contaminated_rows = [
        (4, f"{prose(200_000, 2)} {', '.join(item_words[5:15]).upper()}"),
        (None, " ".join(item_words)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(spark, clean_rows + contaminated_rows).coalesce(1)
    )
    result_df = decontaminate(
        docs_df,
        make_df(spark, [("q1", " ".join(item_words))], "item_id string, text string"),
    )
    assert result_df.columns == docs_df.columns
    assert result_df.select("doc_id", "text", "contamination").collect() == [
        (*row, "own") for row in clean_rows
    ]


def test_handles_empty_tables(spark):
    benchmark_df = make_df(spark, BENCHMARK_ITEMS, TABLE_SCHEMAS["benchmark"])
    assert decontaminate(create_documents_df(spark, []), benchmark_df).collect() == []
    assert (
        find_longest_matches(create_documents_df(spark, [None]), benchmark_df).collect()
        == []
    )
    assert decontaminate(
        create_documents_df(spark, TEXTS), benchmark_df.limit(0)
    ).count() == len(TEXTS)


def test_contamination_query_matches_reference_sql(spark, tables):
    assert_matches_sql(
        queries.benchmark_contamination(spark, tables),
        tables,
        queries_sql.BENCHMARK_CONTAMINATION,
    )
