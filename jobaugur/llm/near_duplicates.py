"""Exact and near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

1. Compute one sketch per text. Texts with identical shingle sets are collapsed to a single representative.
2. Treat texts that share an LSH bucket as candidates. Buckets with the same minimum document ID are merged into one
   *cell*, so a group of near-duplicates is compared roughly once rather than once per band.
3. Partition each cell into *tiles* of bounded size. Within a tile, prune candidate pairs with the Bayesian test and
   verify the rest on their full shingle sets. A tile emits only edges that merge two groups, so it always has fewer
   edges than documents.
4. In the first pass, assign each document to one tile per cell, along with the cell's minimum-ID document. This fully
   resolves small cells and connects most of a large cell in linear time.
5. In large cells, filter out documents that share too few shingles with all other groups combined to gain another
   edge. This count filter resolves cells caused by shared boilerplate.
6. In the second pass, compare the remaining documents outside a cell's largest group with the rest of the cell. A
   candidate pair is therefore skipped only if its documents are already connected or provably below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobaugur.llm.batches import (
    add_columns_in_batches,
    arrow_schema,
    bounded_slices,
    lengths_to_offsets,
    record_batch,
    utf8_bytes,
    sanitize_text,
)
from jobaugur.llm.components import connected_components
from jobaugur.llm.minhash import (
    SequentialTest,
    SimilarityConfig,
    exact_shingle_sets,
    hashed_shingle_sets,
    compute_sketches,
)
from jobaugur.llm.storage import materialize
from jobaugur.operators.joins import SkewAwareLookup

DEFAULT_SIMILARITY = SimilarityConfig()
SLICE_DOCUMENTS = 128

# Long texts are weighted as multiple documents so that tile size is also bounded in bytes.
_BYTES_PER_DOCUMENT = 16_384
_MASK_BITS = 64


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    slice_documents: int = SLICE_DOCUMENTS,
) -> DataFrame:
    """Return one row per integer ``doc_id`` with ``n_shingles``, ``component_id``, ``kept`` and ``n_rows``.

    ``component_id`` is the minimum ID in the connected component, and ``kept`` is true for that document. A tile
    holds up to two slices of about ``slice_documents`` documents each; this affects performance but not the result.

    Null, empty and blank texts have no shingles and never match. Long texts are not truncated. Rows with a null ID
    are dropped. Rows that share an ID are treated as one document and counted in ``n_rows``; if their texts differ,
    the text with the smallest hash is used. Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    ).dropna()
    sketches = _materialize_sketches(texts, similarity)
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    by_digest = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("n_copies")
    )
    canonical_ids = SkewAwareLookup(
        by_digest.filter(F.col("n_copies") > 1).drop("n_copies"), ["digest"]
    )
    with_nodes = canonical_ids.attach(sketches).withColumn(
        "node", F.coalesce("original", "doc_id")
    )

    distinct_sketches = with_nodes.filter(
        (F.col("n_shingles") > 0) & (F.col("node") == F.col("doc_id"))
    )
    roots = _find_component_roots(distinct_sketches, texts, similarity, slice_documents)
    component = F.coalesce("root", "node")
    return roots.attach(
        with_nodes.select("doc_id", "n_shingles", "n_rows", "node")
    ).select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        (component == F.col("doc_id")).alias("kept"),
        "n_rows",
    )


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`near_duplicate_groups` group. Rows with a null ID are all kept."""
    groups = near_duplicate_groups(docs, similarity)
    duplicates = SkewAwareLookup(
        groups.filter(~F.col("kept") | (F.col("n_rows") > 1)).select("doc_id", "kept"),
        ["doc_id"],
    )
    # Wrap the input columns in a struct to avoid name collisions with helper columns.
    rows = duplicates.attach(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
        )
    )
    deduplicated = rows.filter(F.col("kept").isNull())
    if not duplicates.table.filter("kept").isEmpty():
        window = Window.partitionBy("doc_id").orderBy(
            F.xxhash64(sanitize_text("row.text")), F.col("row").cast("string")
        )
        ranked = rows.filter("kept").withColumn("rank", F.row_number().over(window))
        deduplicated = deduplicated.unionByName(ranked.filter("rank = 1").drop("rank"))
    return deduplicated.select("row.*")


def _materialize_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute and materialize one sketch row per ``doc_id``."""
    columns = "n_shingles long, digest binary, signature binary, bands array<long>"
    with_sketches = add_columns_in_batches(
        texts, F.col("text"), lambda batch: compute_sketches(batch, similarity), columns
    )
    weight = F.greatest(F.octet_length("text") / _BYTES_PER_DOCUMENT, F.lit(1.0))
    sketches = with_sketches.withColumns(
        {"text_hash": F.xxhash64("text"), "weight": weight}
    ).drop("text")
    canonical_sketch = F.min_by(F.struct(*sketches.drop("doc_id").columns), "text_hash")
    per_id = sketches.groupBy("doc_id").agg(
        canonical_sketch.alias("chosen"), F.count("*").alias("n_rows")
    )
    return materialize(per_id.select("doc_id", "n_rows", "chosen.*"))


def _find_component_roots(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    slice_documents: int,
) -> SkewAwareLookup:
    """Return a ``node`` to ``root`` lookup for the distinct texts that are connected to a text with a smaller ID."""
    members = _cell_members(sketches)
    candidates = SkewAwareLookup(members.select("doc_id").distinct(), ["doc_id"])
    signatures = candidates.matching(
        sketches.select("doc_id", "text_hash", "signature")
    )
    candidate_texts = (
        candidates.matching(texts)
        .distinct()
        .withColumn("text_hash", F.xxhash64("text"))
    )
    contents = materialize(
        candidate_texts.join(signatures, ["doc_id", "text_hash"]).drop("text_hash")
    )

    cell_sizes = members.groupBy("cell").agg(
        _n_slices(F.col("weight"), slice_documents).alias("n_slices")
    )
    large_cells = SkewAwareLookup(cell_sizes.filter(F.col("n_slices") > 1), ["cell"])
    roots = SkewAwareLookup(
        connected_components(
            _links(_first_pass_tiles(members, large_cells), contents, similarity)
        ),
        ["node"],
    )
    if large_cells.table.isEmpty():
        return roots
    grouped = roots.attach(large_cells.matching(members), ["doc_id"]).withColumn(
        "group", F.coalesce("root", "doc_id")
    )
    tiles = _second_pass_tiles(
        _filter_link_candidates(materialize(grouped), contents, similarity),
        slice_documents,
    )
    return SkewAwareLookup(
        connected_components(
            roots.table.unionByName(_links(tiles, contents, similarity))
        ),
        ["node"],
    )


def _cell_members(sketches: DataFrame) -> DataFrame:
    """Return each ``cell``'s documents, with a ``bands`` bitmask of the bands shared with its minimum-ID document."""
    band_rows = sketches.select(
        "doc_id", "n_shingles", "weight", F.posexplode("bands").alias("band", "bucket")
    )
    buckets = band_rows.groupBy("bucket").agg(
        F.min("doc_id").alias("cell"), F.max("doc_id").alias("last")
    )
    shared_buckets = SkewAwareLookup(
        buckets.filter(F.col("cell") < F.col("last")).drop("last"), ["bucket"]
    )
    band_bit = F.expr(f"shiftleft(1L, band % {_MASK_BITS})")
    members = shared_buckets.attach(band_rows).dropna(subset="cell")
    return materialize(
        members.groupBy("cell", "doc_id", "n_shingles", "weight").agg(
            F.bit_or(band_bit).alias("bands")
        )
    )


def _first_pass_tiles(members: DataFrame, large_cells: SkewAwareLookup) -> DataFrame:
    """Build one tile per slice of a cell, replicating the cell's minimum-ID document to every tile."""
    n_slices = F.coalesce("n_slices", F.lit(1))
    slices = F.when(F.col("doc_id") == F.col("cell"), _index_range(n_slices)).otherwise(
        F.array(_slice_index(n_slices))
    )
    sliced = large_cells.attach(members).withColumn("slice", F.explode(slices))
    return sliced.withColumns({"partner": F.col("slice"), "group": F.col("doc_id")})


def _filter_link_candidates(
    members: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other groups to possibly meet the similarity threshold.

    A match requires ``(100 + percent) * overlap >= percent * (size + other size)``. The overlap with all other groups
    combined is an upper bound on any pairwise overlap, and the cell's minimum size is a lower bound on the other size.
    """
    mixed_cells = (
        members.groupBy("cell")
        .agg((F.min("group") < F.max("group")).alias("is_mixed"))
        .filter("is_mixed")
    )
    unresolved = SkewAwareLookup(mixed_cells, ["cell"]).matching(members)
    texts = unresolved.select("doc_id", "group").distinct().join(contents, "doc_id")
    with_counts = unresolved.join(
        _count_exclusive_shingles(texts, similarity.shingle_words), "doc_id", "left"
    )

    size = F.col("n_shingles")
    percent = similarity.percent
    max_overlap = size - F.coalesce("n_private", F.lit(0))
    candidates = materialize(with_counts.filter(100 * max_overlap >= percent * size))
    min_sizes = SkewAwareLookup(
        candidates.groupBy("cell").agg(F.min(size).alias("smallest")), ["cell"]
    )
    return min_sizes.attach(candidates).filter(
        (100 + percent) * max_overlap >= percent * (size + F.col("smallest"))
    )


def _count_exclusive_shingles(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Count each document's shingles that occur in no other ``group`` as ``n_private``, omitting zero counts.

    Each batch is pre-aggregated by shingle. Near-duplicates share most shingles, so this greatly reduces the shuffle.
    """
    columns = "shingle long, low long, high long, doc_ids array<long>"
    schema = arrow_schema(columns)

    def aggregate_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(bounded_slices, batches)):
            shingle_sets = list(hashed_shingle_sets(batch["text"], shingle_words))
            doc_rows = batch.drop_columns("text").take(
                np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))
            )
            table = pa.table(
                doc_rows.append_column(
                    "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
                )
            )
            aggregates = [("group", "min"), ("group", "max"), ("doc_id", "list")]
            for aggregated in (
                table.group_by("shingle", use_threads=False)
                .aggregate(aggregates)
                .to_batches()
            ):
                yield record_batch(schema, aggregated.columns)

    in_one_group = F.col("low") == F.col("high")
    partial_aggregates = texts.select("doc_id", "group", "text").mapInArrow(
        aggregate_shingles, columns
    )
    shingles = materialize(
        partial_aggregates.withColumn("doc_ids", F.when(in_one_group, F.col("doc_ids")))
    )
    group_ranges = shingles.groupBy("shingle").agg(
        F.min("low").alias("low"), F.max("high").alias("high")
    )
    shared = SkewAwareLookup(
        group_ranges.filter(~in_one_group).select("shingle"), ["shingle"]
    )
    exclusive = shared.not_matching(shingles.filter(in_one_group)).select(
        F.explode("doc_ids").alias("doc_id")
    )
    return exclusive.groupBy("doc_id").agg(F.count("*").alias("n_private"))


def _second_pass_tiles(members: DataFrame, slice_documents: int) -> DataFrame:
    """Pair each slice of the documents outside a cell's largest group with every slice of that cell."""
    cell_totals = (
        members.groupBy("cell", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("cell")
        .agg(
            F.max(F.struct("weight", "group")).alias("bulk"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("n"),
        )
    )
    unresolved_cells = cell_totals.filter(F.col("n") > 1).select(
        "cell",
        F.col("bulk.group").alias("bulk"),
        F.ceil((F.col("weight") - F.col("bulk.weight")) / slice_documents)
        .cast("int")
        .alias("n_outside"),
        F.ceil(F.col("bulk.weight") / slice_documents).cast("int").alias("n_inside"),
    )
    is_outside = F.col("group") != F.col("bulk")
    n_outside = F.col("n_outside")
    n_inside = F.col("n_inside")
    slice_index = F.when(is_outside, _slice_index(n_outside)).otherwise(
        n_outside + _slice_index(n_inside)
    )
    partner_slices = _index_range(
        F.when(is_outside, n_outside + n_inside).otherwise(n_outside)
    )
    unresolved_members = (
        SkewAwareLookup(unresolved_cells, ["cell"])
        .attach(members)
        .dropna(subset="bulk")
    )
    return unresolved_members.withColumn("slice", slice_index).withColumn(
        "partner", F.explode(partner_slices)
    )


def _links(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the verified edges from all tiles. A tile is keyed by a cell and an unordered pair of its slices."""
    pruner = SequentialTest(similarity)

    def find_edges(tile: pa.Table) -> pa.Table:
        edges = np.array(
            _spanning_links(tile.sort_by("doc_id"), pruner, similarity), np.int64
        ).reshape(-1, 2)
        return pa.table({"node": edges[:, 0], "root": edges[:, 1]})

    slice_pair = {
        "low": F.least("slice", "partner"),
        "high": F.greatest("slice", "partner"),
    }
    tile_rows = tiles.withColumns(slice_pair).select(
        "cell", *slice_pair, "slice", "doc_id", "group", "bands"
    )
    return (
        tile_rows.join(contents, "doc_id")
        .groupBy("cell", *slice_pair)
        .applyInArrow(find_edges, "node long, root long")
    )


def _spanning_links(
    tile: pa.Table, pruner: SequentialTest, similarity: SimilarityConfig
) -> list[tuple[int, int]]:
    """Return verified edges as pairs of group IDs, skipping edges between groups that are already connected."""
    groups, bands, slices = (
        tile[name].to_numpy() for name in ("group", "bands", "slice")
    )
    is_candidate = (bands[:, None] & bands != 0) & (groups[:, None] != groups)
    if tile["low"][0] != tile["high"][0]:
        is_candidate &= slices[:, None] != slices
    signatures = utf8_bytes(tile["signature"].combine_chunks())[0].reshape(
        len(tile), -1
    )
    left, right = pruner.survivors(signatures, *np.nonzero(np.triu(is_candidate)))
    if not len(left):
        return []

    candidate_rows = np.union1d(left, right)
    shingles, n_distinct = exact_shingle_sets(
        tile["text"].take(candidate_rows).combine_chunks(), similarity.shingle_words
    )
    shingles_by_row = dict(zip(candidate_rows.tolist(), shingles, strict=True))
    groups, edges, shingle_mask = groups.copy(), [], np.zeros(n_distinct, bool)
    for row in np.unique(left).tolist():
        other_rows = right[left == row]
        if len(other_rows := other_rows[groups[other_rows] != groups[row]]):
            other_sets = [
                shingles_by_row[other_row] for other_row in other_rows.tolist()
            ]
            offsets = lengths_to_offsets(
                [len(shingle_set) for shingle_set in other_sets]
            )
            shingle_mask[shingles_by_row[row]] = True
            intersection_sizes = np.add.reduceat(
                shingle_mask[np.concatenate(other_sets)], offsets[:-1], dtype=np.int64
            )
            shingle_mask[shingles_by_row[row]] = False
            union_sizes = (
                len(shingles_by_row[row]) + np.diff(offsets) - intersection_sizes
            )
            matched_groups = np.unique(
                groups[
                    other_rows[
                        100 * intersection_sizes >= similarity.percent * union_sizes
                    ]
                ]
            )
            edges += [(group, groups[row]) for group in matched_groups]
            groups[np.isin(groups, matched_groups)] = groups[row]
    return edges


def _n_slices(weight: Column, slice_documents: int) -> Column:
    return F.ceil(F.sum(weight) / slice_documents).cast("int")


def _slice_index(n_slices: Column) -> Column:
    return F.pmod(F.xxhash64("cell", "doc_id"), n_slices).cast("int")


def _index_range(n: Column) -> Column:
    return F.sequence(F.lit(0), n - 1)
