"""Test that near-duplicate groups match a brute-force pairwise comparison of shingle sets."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError
from jobaugur.llm import near_duplicates, queries, queries_sql
from jobaugur.llm.components import connected_components
from jobaugur.llm.minhash import (
    SequentialTest,
    SimilarityConfig,
    link_posterior,
    compute_sketches,
)
from jobaugur.llm.near_duplicates import deduplicate, near_duplicate_groups
from tests.builders import make_df
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    prose,
    with_conflicting_columns,
    words,
)


def shingles(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def find_component_roots(nodes: range, edges: list[tuple[int, int]]) -> list[int]:
    roots = list(nodes)
    for left, right in edges:
        low, high = sorted((roots[left], roots[right]))
        roots = [low if root == high else root for root in roots]
    return roots


def apply_random_edits(
    original: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(original)), n_edits))
    return [
        f"edit{rng.random()}" if position in positions else word
        for position, word in enumerate(original)
    ]


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate texts by randomly editing earlier ones, with similarities spread around the threshold."""
    rng, variants = random.Random(5), [words(150, 0)]
    for _ in range(150):
        variants.append(
            apply_random_edits(
                rng.choice(variants[:40]), rng.choice([0, 1, 1, 2, 3, 4, 5]), rng
            )
        )
    boundary_words = words(14, 1)
    texts = [
        *map(
            " ".join,
            [*variants, boundary_words, boundary_words[:12], boundary_words[:10]],
        ),
        *EDGE_CASE_TEXTS,
        "SAME\trow",
        "É",
        "é",
    ]
    texts += [f"{prose(60, 2)} {prose(30, seed)}" for seed in range(10, 40)]
    rng.shuffle(texts)
    return texts


def test_minhash_signatures_estimate_jaccard_similarity():
    rng, original = random.Random(0), words(400, 3)
    texts = [
        " ".join(apply_random_edits(original, n_edits, rng))
        for n_edits in (0, 4, 10, 30, 80)
    ]
    sizes, _, signatures, _ = compute_sketches(
        pa.array(texts), SimilarityConfig(hashes=2_048)
    )
    shingle_sets = list(map(shingles, texts))
    assert sizes == list(map(len, shingle_sets))
    for signature, shingle_set in zip(signatures, shingle_sets, strict=True):
        match_rate = np.mean(
            np.frombuffer(signature, np.uint8) == np.frombuffer(signatures[0], np.uint8)
        )
        assert match_rate == pytest.approx(
            len(shingle_set & shingle_sets[0]) / len(shingle_set | shingle_sets[0]),
            abs=0.04,
        )


def test_posterior_matches_beta_distribution():
    samples = np.random.default_rng(0).beta(24 + 1, 32 - 24 + 1, 200_000)
    assert link_posterior(32, 80)[24] == pytest.approx(
        np.mean(samples >= 0.8), abs=0.01
    )


@pytest.mark.parametrize(("similarity", "surviving"), [(0.8, 1.0), (0.5, 0.0)])
def test_sequential_test_keeps_similar_and_prunes_dissimilar_pairs(
    similarity, surviving
):
    signatures = (np.random.default_rng(0).random((20_001, 256)) > similarity).astype(
        np.uint8
    )
    signatures[0] = 0
    candidates = np.arange(1, len(signatures))
    retained, _ = SequentialTest(SimilarityConfig()).survivors(
        signatures, np.zeros_like(candidates), candidates
    )
    assert len(retained) / len(candidates) == surviving


def test_higher_miss_probability_prunes_earlier():
    conservative_thresholds, aggressive_thresholds = (
        SequentialTest(SimilarityConfig(miss_probability=probability)).fewest_matches
        for probability in (1e-6, 1e-2)
    )
    assert all(
        low < high
        for low, high in zip(
            conservative_thresholds, aggressive_thresholds, strict=True
        )
    )
    with pytest.raises(SettingsError):
        SimilarityConfig(hashes=100)


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    rng = random.Random(1)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:], strict=False),
        *[(node, 99) for node in range(50, 99)],
        (45, 45),
        (51, 99),
    ]
    expected = {
        node: root
        for node, root in enumerate(find_component_roots(range(100), edges))
        if node != root
    }
    assert (
        dict(
            connected_components(
                make_df(spark, edges, "node long, root long")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("slice_documents", [1_000, 8])
def test_groups_match_brute_force_with_bounded_tile_size(
    spark, monkeypatch, slice_documents
):
    texts = generate_near_duplicate_texts()
    original_links = near_duplicates._links

    def links_with_size_check(tiles_df, *args):
        sizes_df = tiles_df.groupBy(
            "cell", F.least("slice", "partner"), F.greatest("slice", "partner")
        ).count()
        assert sizes_df.agg(F.max("count")).first()[0] < 5 * slice_documents
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_with_size_check)
    shingle_sets = list(map(shingles, texts))
    edges = [
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if shingle_sets[left]
        and 100 * len(shingle_sets[left] & shingle_sets[right])
        >= 80 * len(shingle_sets[left] | shingle_sets[right])
    ]
    roots = find_component_roots(range(len(texts)), edges)
    docs_df = with_conflicting_columns(create_documents_df(spark, texts))
    actual = near_duplicate_groups(docs_df, slice_documents=slice_documents).collect()
    assert sorted(actual) == [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root, 1)
        for doc_id, root in enumerate(roots)
    ]


def test_shared_passage_does_not_trigger_pairwise_comparison(spark, monkeypatch):
    texts = [f"{prose(100, 0)} {prose(20, seed)}" for seed in range(1, 601)]
    original_links = near_duplicates._links
    tile_row_counts = []

    def links_spy(tiles_df, *args):
        tile_row_counts.append(tiles_df.count())
        return original_links(tiles_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    groups_df = near_duplicate_groups(
        create_documents_df(spark, texts), slice_documents=32
    )
    assert groups_df.filter("kept").count() == len(texts)
    assert tile_row_counts[0] > len(texts) and tile_row_counts[1] == 0


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    long_text = prose(100_000, 4)
    expected = [
        (1, long_text),
        (3, "twice"),
        (5, None),
        (6, None),
        (7, ""),
        (8, long_text[:300_000]),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(
            spark, [*expected, (2, f"new {long_text}"), (3, "twice"), (4, "TWICE")]
        )
    )
    deduplicated_df = deduplicate(docs_df)
    assert deduplicated_df.schema == docs_df.schema
    assert sorted(
        deduplicated_df.select("doc_id", "text", "kept").collect(), key=str
    ) == [(*row, "own") for row in expected]


def test_deduplicate_handles_empty_input(spark):
    assert deduplicate(create_documents_df(spark, [])).collect() == []


def test_near_duplicates_job_matches_sql(spark, tables):
    assert_matches_sql(
        queries.near_duplicates(spark, tables), tables, queries_sql.NEAR_DUPLICATES
    )
