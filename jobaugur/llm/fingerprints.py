"""Merkle trees over the paragraphs and sections of a text, using only built-in Spark functions.

Paragraphs are delimited by line feeds and grouped into sections by content-defined chunking: a section ends at an empty
paragraph or at one whose hash meets the boundary condition. Boundaries do not depend on position, so an insertion
changes one section and leaves later ones unchanged. Equal roots mean equal texts, and differing branches locate edits.
Each paragraph also lists its sentences, so that edits can be measured and located even in a text without line feeds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.llm.batches import sanitize_text

PARAGRAPHS_PER_SECTION = 8

# A sentence ends after terminal punctuation followed by a space, or after full-width terminal punctuation.
_SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")


def merkle_tree(
    text: Column | str, paragraphs_per_section: int = PARAGRAPHS_PER_SECTION
) -> Column:
    """Build a text's Merkle tree: a ``root`` and ``sections`` of about ``paragraphs_per_section`` paragraphs each.

    A section has a ``hash``, the zero-based index of its ``first`` paragraph, and ``paragraphs``. A paragraph has a
    ``hash``, ``n_chars`` and ``sentences``, each with its own ``hash`` and ``n_chars``. Paragraph lengths always count
    a trailing line feed. Hashes are SHA-256 with a per-level prefix, except that sentences use the much cheaper
    xxHash64 because document equality does not depend on them. Null is treated as an empty string.
    """

    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            F.xxhash64(sentence).alias("hash"), F.length(sentence).alias("n_chars")
        )

    def build_paragraph(line: Column) -> Column:
        sentences = F.transform(_split_sentences(line), build_leaf).alias("sentences")
        return F.struct(
            _hash("paragraph", line).alias("hash"),
            (F.length(line) + 1).alias("n_chars"),
            sentences,
        )

    def split_sections(nodes: Column) -> Column:
        def get_section_end(paragraph: Column, index: Column) -> Column:
            is_boundary = F.crc32(paragraph["hash"]) % paragraphs_per_section == 0
            return F.when(
                is_boundary
                | (paragraph["n_chars"] == 1)
                | (index + 1 == F.size(nodes)),
                index + 1,
            )

        def build_section(start: Column, end: Column) -> Column:
            paragraphs = F.slice(nodes, start + 1, end - start)
            digest = _hash("section", F.array_join(paragraphs["hash"], ""))
            return F.struct(
                digest.alias("hash"),
                start.alias("first"),
                paragraphs.alias("paragraphs"),
            )

        return _let(
            F.array_compact(F.transform(nodes, get_section_end)),
            lambda ends: F.transform(
                ends,
                lambda end, k: build_section(
                    F.coalesce(F.get(ends, k - 1), F.lit(0)), end
                ),
            ),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            _hash("document", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        )

    return _let(
        _let(
            F.transform(F.split(sanitize_text(text), "\n"), build_paragraph),
            split_sections,
        ),
        build_tree,
    )


def fingerprint_documents(
    docs: DataFrame, paragraphs_per_section: int = PARAGRAPHS_PER_SECTION
) -> DataFrame:
    """Add ``tree``, the :func:`merkle_tree` of the full ``text``, and its root hash as ``fingerprint``.

    Null and empty texts have the same fingerprint, as do duplicate rows. Texts are never truncated, and empty input
    yields empty output. Existing columns with these names are overwritten; all others are preserved.
    """
    trees = docs.withColumn("tree", merkle_tree("text", paragraphs_per_section))
    return trees.withColumn("fingerprint", F.col("tree.root"))


def tree_similarity(left: Column, right: Column) -> Column:
    """Compute the Dice similarity (0 to 1) of two trees' distinct sentences, weighted by character count."""

    def sum_chars(sentences: Column) -> Column:
        def add_length(acc: Column, sentence: Column) -> Column:
            return acc + F.substring_index(sentence, ":", 1).cast("long")

        return F.aggregate(sentences, F.lit(0).cast("long"), add_length)

    def dice(pair: Column) -> Column:
        return (
            2
            * sum_chars(F.array_intersect(pair[0], pair[1]))
            / (sum_chars(pair[0]) + sum_chars(pair[1]))
        )

    return F.when(left["root"] == right["root"], 1.0).otherwise(
        _let(F.array(_leaves(left), _leaves(right)), dice)
    )


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two corpus versions by paragraph. Both come from :func:`fingerprint_documents`; ``text`` is not needed.

    Only documents with different roots are compared, and within them only sections missing from the other version.
    Returns one row per edit: ``doc_id``, ``change``, and the ``section``, ``paragraph`` and ``n_chars`` in the version
    that contains it. ``change`` is ``removed`` or ``added``, so a rewritten paragraph produces one of each. A document
    whose paragraphs were only reordered gets a single ``reordered`` row with a null position.

    A document present in only one version is reported as entirely removed or added. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the smallest fingerprint. Other columns are ignored.
    """
    changed = _changed_documents(before, after)
    edits = _changed_paragraphs(changed).select(
        "doc_id", "change", "section", "paragraph", "node.n_chars"
    )
    return _fill_reordered_changes(changed, edits)


def locate_sentence_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two corpus versions by sentence, handling edge cases the same way as :func:`locate_edits`.

    Returns one row per sentence missing from the other version's changed paragraphs: ``doc_id``, ``change``,
    ``section``, ``paragraph``, the zero-based ``sentence`` index within the paragraph, and ``n_chars``.
    """
    changed = _changed_documents(before, after)
    key_cols = ("doc_id", "change", "section", "paragraph")
    sentences = _changed_paragraphs(changed).select(
        *key_cols, F.posexplode("node.sentences").alias("sentence", "node")
    )
    edits = _unmatched_nodes(
        sentences.withColumn("position", F.struct("paragraph", "sentence"))
    )
    return _fill_reordered_changes(
        changed, edits.select(*key_cols, "sentence", "node.n_chars")
    )


def _changed_documents(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each ``doc_id`` whose roots differ, with its old tree as ``removed`` and its new tree as ``added``."""

    def deduplicate(df: DataFrame, tree_col: str) -> DataFrame:
        trees = df.select("doc_id", "tree").dropna(subset="doc_id")
        return trees.groupBy("doc_id").agg(
            F.min_by("tree", "tree.root").alias(tree_col)
        )

    versions = deduplicate(before, "removed").join(
        deduplicate(after, "added"), "doc_id", "full"
    )
    return versions.filter(~F.col("removed.root").eqNullSafe(F.col("added.root")))


def _changed_paragraphs(changed: DataFrame) -> DataFrame:
    """Return the ``node`` of each added or removed paragraph, comparing only the sections that differ."""
    trees = changed.unpivot("doc_id", ["removed", "added"], "change", "tree")
    sections = _unmatched_nodes(
        trees.select(
            "doc_id", "change", F.posexplode("tree.sections").alias("position", "node")
        )
    )
    paragraphs = sections.select(
        "doc_id",
        "change",
        F.col("position").alias("section"),
        F.col("node.first").alias("first"),
        F.posexplode("node.paragraphs").alias("offset", "node"),
    ).withColumn("position", F.col("first") + F.col("offset"))
    return _unmatched_nodes(paragraphs).withColumnRenamed("position", "paragraph")


def _fill_reordered_changes(changed: DataFrame, edits: DataFrame) -> DataFrame:
    return (
        changed.select("doc_id")
        .join(edits, "doc_id", "left")
        .fillna({"change": "reordered"})
    )


def _unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes left unmatched after pairing the n-th occurrence of each hash across the two versions."""
    by_hash = Window.partitionBy("doc_id", "hash")
    n_added = F.count_if(F.col("change") == "added").over(by_hash)
    n_opposite = F.when(
        F.col("change") == "added", F.count("*").over(by_hash) - n_added
    ).otherwise(n_added)
    with_counts = nodes.withColumn("hash", F.col("node.hash")).withColumn(
        "n_opposite", n_opposite
    )
    occurrence = F.row_number().over(
        Window.partitionBy("doc_id", "hash", "change").orderBy("position")
    )
    return with_counts.withColumn("occurrence", occurrence).filter(
        F.col("occurrence") > F.col("n_opposite")
    )


def _leaves(tree: Column) -> Column:
    """Return distinct sentences as ``n_chars:hash``. Set operations take linear time on strings, but not on structs."""
    sentences = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.array_distinct(
        F.transform(
            sentences, lambda leaf: F.concat_ws(":", leaf["n_chars"], leaf["hash"])
        )
    )


def _split_sentences(paragraph: Column) -> Column:
    """Split into sentences, with a space in place of the line feed so that a sentence hashes the same in any position.

    Boundaries are marked with literal replacements, which is much faster than a regex lookbehind at every character.
    """
    for terminator in _SENTENCE_ENDS:
        paragraph = F.replace(paragraph, F.lit(terminator), F.lit(f"{terminator}\n"))
    return F.split(F.concat(paragraph, F.lit(" ")), "\n")


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it inside a loop."""
    return F.transform(F.array(value), body)[0]
