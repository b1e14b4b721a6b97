"""Test that Merkle trees match a reference implementation and can be used to locate edits."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest
import xxhash
from pyspark.sql import functions as F

from jobaugur.llm.fingerprints import (
    PARAGRAPHS_PER_SECTION,
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    locate_sentence_edits,
    merkle_tree,
)
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)

PARAGRAPHS = [prose(12, seed) for seed in range(100)]


def sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def spark_xxhash64(text: str) -> int:
    return int.from_bytes(xxhash.xxh64_digest(text.encode(), seed=42), signed=True)


def build_reference_paragraph_node(paragraph: str) -> tuple:
    sentences = re.findall(r".*?(?:[.!?] |[。！？\n])", paragraph + "\n")
    leaves = [
        (spark_xxhash64(sentence.replace("\n", " ")), len(sentence))
        for sentence in sentences
    ]
    return sha256_hex(f"paragraph:{paragraph}"), len(paragraph) + 1, leaves


def plain_tree(text: str | None) -> tuple:
    paragraphs, sections, nodes = (text or "").split("\n"), [], []
    for number, paragraph in enumerate(paragraphs, 1):
        nodes.append(build_reference_paragraph_node(paragraph))
        is_boundary = zlib.crc32(nodes[-1][0].encode()) % PARAGRAPHS_PER_SECTION == 0
        if is_boundary or not paragraph or number == len(paragraphs):
            sections.append(
                (
                    sha256_hex("section:" + "".join(node[0] for node in nodes)),
                    number - len(nodes),
                    nodes,
                )
            )
            nodes = []
    return (
        sha256_hex("document:" + "".join(section[0] for section in sections)),
        sections,
    )


def test_trees_match_reference_without_python_udfs(spark, capsys):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n",
        "a\r\n",
        "\n".join(PARAGRAPHS),
        "\n".join(map(str, range(50_000))),
    ]
    texts += [
        "One. Two! 3.5? ",
        "一。二！三",
        ". . ",
        ". ".join(map(str, range(20_000))),
    ]
    trees_df = fingerprint_documents(
        with_conflicting_columns(create_documents_df(spark, texts).repartition(2))
    )
    rows = sorted(trees_df.collect())
    assert [row.tree for row in rows] == list(map(plain_tree, texts))
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})
    trees_df.explain()
    assert "Python" not in capsys.readouterr().out
    assert fingerprint_documents(create_documents_df(spark, [])).collect() == []


def test_insertion_preserves_other_section_hashes(spark):
    trees_df = fingerprint_documents(
        create_documents_df(spark, map("\n".join, [PARAGRAPHS, ["new", *PARAGRAPHS]]))
    )
    before, after = (
        set(hashes) for (hashes,) in trees_df.select("tree.sections.hash").collect()
    )
    assert len(before) > 5 and len(before - after) <= 1


def test_similarity_is_fraction_of_shared_sentences(spark):
    numbers = [f"{number:06}" for number in range(60_000)]
    cases = [
        ("aaa\nb", "aaa\nb", 1),
        (None, "", 1),
        ("aaa\nb", "aaa\nccccc", 0.5),
        ("a\na\nb", "a\nc", 0.5),
        ("One line. Its close", "One line. Other end", 0.5),
        (". ".join(numbers[:40_000]) + ".", ". ".join(numbers[20_000:]) + ".", 0.5),
        ("a", "b", 0),
        ("a", None, 0),
        ("\n".join(numbers[:40_000]), "\n".join(numbers[20_000:]), 0.5),
    ]
    pairs_df = make_df(spark, [case[:2] for case in cases], "one string, other string")
    trees_df = pairs_df.select(
        merkle_tree("one").alias("one"), merkle_tree("other").alias("other")
    )
    rows = trees_df.select(tree_similarity(F.col("one"), F.col("other"))).collect()
    assert [similarity for (similarity,) in rows] == pytest.approx(
        [case[2] for case in cases]
    )


def test_locates_paragraph_edits(spark):
    edited = [
        *PARAGRAPHS[:10],
        "inserted",
        *PARAGRAPHS[10:40],
        "rewritten",
        *PARAGRAPHS[41:70],
        *PARAGRAPHS[71:],
    ]
    before = [
        (1, "\n".join(PARAGRAPHS)),
        (2, "same"),
        (2, "same"),
        (3, "a\nb"),
        (4, "gone"),
        (5, "x\nx"),
        (7, None),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "same"),
        (3, "b\na"),
        (5, "x\nx\nx"),
        (6, "new"),
        (7, ""),
        (None, "no id"),
    ]
    versions = [
        fingerprint_documents(
            with_conflicting_columns(create_documents_df_with_ids(spark, rows))
        )
        for rows in (before, after)
    ]
    edits = locate_edits(*versions).collect()
    assert {(row.doc_id, row.change, row.paragraph) for row in edits} == {
        (1, "added", 10),
        (1, "removed", 40),
        (1, "added", 41),
        (1, "removed", 70),
        (3, "reordered", None),
        (4, "removed", 0),
        (5, "added", 2),
        (6, "added", 0),
    }
    (inserted,) = (row for row in edits if row.paragraph == 10)
    _, section_start, nodes = plain_tree("\n".join(edited))[1][inserted.section]
    assert nodes[10 - section_start][:2] == (
        build_reference_paragraph_node("inserted")[0],
        inserted.n_chars,
    )
    assert locate_edits(versions[0].limit(0), versions[1].limit(0)).collect() == []


def test_locates_sentence_edits_within_paragraph(spark):
    edited = [*PARAGRAPHS[:40], "rewritten", *PARAGRAPHS[41:]]
    before = [
        (1, "title\n" + ". ".join(PARAGRAPHS)),
        (2, "a. b. c"),
        (3, "same"),
        (3, "same"),
        (4, None),
        (5, "x. y"),
    ]
    after = [
        (1, "title\n" + ". ".join(edited)),
        (2, "b. a. c"),
        (3, "same"),
        (4, ""),
        (5, "x. x. y"),
        (None, "no id"),
    ]
    versions = [
        fingerprint_documents(
            with_conflicting_columns(create_documents_df_with_ids(spark, rows))
        )
        for rows in (before, after)
    ]
    assert set(locate_sentence_edits(*versions).drop("section").collect()) == {
        (1, "removed", 1, 40, len(PARAGRAPHS[40]) + 2),
        (1, "added", 1, 40, len("rewritten. ")),
        (2, "reordered", None, None, None),
        (5, "added", 0, 1, 3),
    }
    assert (
        locate_sentence_edits(versions[0].limit(0), versions[1].limit(0)).collect()
        == []
    )
