"""Detect benchmark contamination in training documents with suffix arrays, and drop the contaminated documents.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and binary-searches it
for every suffix of every benchmark item. Documents are never shuffled. Texts are tokenized into words: runs of digits,
letters and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobaugur.errors import SettingsError
from jobaugur.llm.batches import (
    add_columns_in_batches,
    arrow_schema,
    bounded_slices,
    cache_per_worker,
    record_batch,
    temp_column_name,
    sanitize_text,
)
from jobaugur.llm.storage import new_scratch_path, open_for_reading
from jobaugur.llm.suffix_array import SuffixArray
from jobaugur.llm.words import Words, split_words
from jobaugur.sources.files import StoragePath

WORD_BYTE = rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 16 << 20

_BYTES_PER_ITEM = 32
_ITEMS_PER_READ = 4_096


class _ItemBlock(NamedTuple):
    """A block of benchmark items."""

    ids: pa.Array
    words: Words

    def item_of(self, suffixes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.bounds, suffixes, side="right") - 1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    output: str = "contamination",
) -> DataFrame:
    """Add a struct column ``output`` describing where each ``text`` overlaps the ``benchmark`` (``item_id``, ``text``).

    A match must cover ``window`` consecutive words of an item, or all of a shorter item. The struct fields are:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a match;
    - ``longest_match``: the longest match in words, 0 if nothing matches;
    - ``spans``: the maximal runs of matched words, as word offsets from ``start`` to ``end`` (exclusive);
    - ``item_ids``: the ids of the matched items, sorted and deduplicated.

    Null or empty documents and items have no words, and long texts are not truncated. An item with a null id still
    matches but is omitted from ``item_ids``. Rows are processed independently, so duplicates are preserved. An empty
    benchmark matches nothing. An existing ``output`` column is overwritten and all other columns are preserved.
    """
    if window < 1:
        raise SettingsError(f"a window needs at least one word, not {window}")
    load_blocks = _make_item_block_loader(benchmark)
    fields_ddl = (
        "n_words long, n_hit long, longest_match long, spans array<struct<start: long, end: long>>,"
        f" item_ids array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    )
    schema = arrow_schema(fields_ddl)

    def scan_batch(texts: pa.Array) -> list[pa.Array]:
        shard = SuffixArray(split_words(texts, WORD_BYTE))
        match_lengths = np.zeros(len(shard.order), np.int64)
        item_ids = [set() for _ in range(len(texts))]
        for items in load_blocks():
            for doc_idx, item_id in _mark_matches(shard, items, window, match_lengths):
                item_ids[doc_idx].add(item_id)
        sorted_item_ids = [sorted(ids - {None}) for ids in item_ids]
        return [
            record_batch(
                schema, [*_coverage(shard, match_lengths), sorted_item_ids]
            ).to_struct_array()
        ]

    return add_columns_in_batches(
        docs, sanitize_text(), scan_batch, f"`{output}` struct<{fields_ddl}>"
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows in which :func:`find_contamination` finds no match, with all columns unchanged."""
    temp_col = temp_column_name()
    return (
        find_contamination(docs, benchmark, window, temp_col)
        .filter(F.col(temp_col)["n_hit"] == 0)
        .drop(temp_col)
    )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find the longest exact match in the corpus for each suffix of each benchmark item.

    Returns one row per ``item_id`` and ``item_word`` (the suffix offset) with a match of at least ``min_words`` words:
    its ``length``, its ``n_occurrences``, and the first occurrence as ``doc_id`` and ``doc_word``. Ties are broken by
    smallest ``doc_id`` (nulls first), then by word offset. Items with the same id, including null, are aggregated
    together. Null and empty texts match nothing, and other columns are ignored.
    """
    load_blocks = _make_item_block_loader(benchmark)
    schema_ddl = (
        f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, item_word long, length long,"
        f" n_occurrences long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, doc_word long"
    )
    schema = arrow_schema(schema_ddl)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chain.from_iterable(map(bounded_slices, batches)):
            ordered = chunk.sort_by("doc_id", null_placement="at_start")
            shard = SuffixArray(split_words(ordered["text"], WORD_BYTE))
            for items in load_blocks():
                suffixes, lengths, counts, first_pos = _longest_in_shard(
                    shard, items, min_words
                )
                item_idx = items.item_of(suffixes)
                doc_idx = shard.text_of(first_pos)
                cols = [
                    items.ids.take(item_idx),
                    suffixes - items.words.bounds[item_idx],
                    lengths,
                    counts,
                ]
                yield record_batch(
                    schema,
                    [
                        *cols,
                        ordered["doc_id"].take(doc_idx),
                        first_pos - shard.starts[doc_idx],
                    ],
                )

    by_shard = docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        search_partition, schema_ddl
    )
    by_length = by_shard.groupBy("item_id", "item_word", "length").agg(
        F.sum("n_occurrences").alias("n_occurrences"),
        F.min(F.struct("doc_id", "doc_word")).alias("first"),
    )
    longest = F.max(
        F.struct("length", "n_occurrences", "first.doc_id", "first.doc_word")
    )
    return (
        by_length.groupBy("item_id", "item_word")
        .agg(longest.alias("best"))
        .select("item_id", "item_word", "best.*")
    )


def _make_item_block_loader(benchmark: DataFrame) -> Callable[[], Iterable[_ItemBlock]]:
    """Return a benchmark loader for tasks: broadcast if the measured size is small, else stream from shared storage."""
    spark = benchmark.sparkSession
    items = benchmark.select("item_id", sanitize_text().alias("text")).distinct()
    id_bytes = F.coalesce(F.octet_length(F.col("item_id").cast("string")), F.lit(0))
    n_bytes = (
        benchmark.agg(
            F.sum(F.octet_length(sanitize_text()) + id_bytes + _BYTES_PER_ITEM)
        ).first()[0]
        or 0
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_ItemBlock]:
        for chunk in chain.from_iterable(map(bounded_slices, batches)):
            yield _ItemBlock(chunk["item_id"], split_words(chunk["text"], WORD_BYTE))

    if n_bytes <= MAX_BROADCAST_BYTES:
        table = items.toArrow().combine_chunks()
        return cache_per_worker(
            spark, lambda: list(tokenize_batches(table.to_batches()))
        )

    folder = new_scratch_path(spark)
    items.write.parquet(folder)
    paths = [
        f"{folder}/{name}"
        for name in StoragePath(spark, folder).children()
        if name.startswith("part-")
    ]

    def stream_blocks() -> Iterator[_ItemBlock]:
        for path in paths:
            with open_for_reading(path) as file:
                yield from tokenize_batches(
                    ParquetFile(file).iter_batches(_ITEMS_PER_READ)
                )

    return stream_blocks


def _mark_matches(
    shard: SuffixArray, items: _ItemBlock, window: int, match_lengths: np.ndarray
) -> Iterator[tuple]:
    """Update ``match_lengths`` with the longest match starting at each position; yield (document index, item id)."""
    item_lens = np.diff(items.words.bounds)
    min_lengths = np.repeat(np.minimum(item_lens, window), item_lens)
    for length, suffixes, low, high in shard.search(items.words):
        is_match = min_lengths[suffixes] <= length
        if not is_match.any():
            continue
        # Identical passages share a suffix array range. Deduplicate so that each range is expanded only once.
        positions = shard.positions(np.unique(low[is_match]), np.unique(high[is_match]))
        match_lengths[positions] = np.maximum(match_lengths[positions], length)

        is_new = min_lengths[suffixes] == length
        if is_new.any():
            item_idx, low, high = np.unique(
                [items.item_of(suffixes[is_new]), low[is_new], high[is_new]], axis=1
            )
            pair_keys = shard.text_of(shard.positions(low, high)) * len(
                item_lens
            ) + np.repeat(item_idx, high - low)
            doc_idx, item_idx = np.divmod(np.unique(pair_keys), len(item_lens))
            yield from zip(
                doc_idx.tolist(), items.ids.take(item_idx).to_pylist(), strict=True
            )


def _coverage(shard: SuffixArray, match_lengths: np.ndarray) -> list:
    """Compute each document's word count, matched word count, longest match and matched spans."""
    matched = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(matched + match_lengths[matched])
    is_boundary = np.concatenate([[True], matched[1:] > max_ends[:-1], [True]])[
        : len(matched) + 1
    ]
    starts = matched[is_boundary[:-1]]
    ends = max_ends[is_boundary[1:]]
    doc_idx = shard.text_of(starts)
    spans = pa.StructArray.from_arrays(
        [starts - shard.starts[doc_idx], ends - shard.starts[doc_idx]], ["start", "end"]
    )
    return [
        np.diff(shard.starts) - 1,
        np.bincount(doc_idx, ends - starts, len(shard.starts) - 1).astype(np.int64),
        np.maximum.reduceat(match_lengths, shard.starts[:-1]),
        pa.ListArray.from_arrays(np.searchsorted(starts, shard.starts), spans),
    ]


def _longest_in_shard(
    shard: SuffixArray, items: _ItemBlock, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return the suffixes matching at least ``min_words`` words, with each match's length, count and first position."""
    lengths, lows, highs = np.zeros((3, len(items.words.codes)), np.int64)
    for length, suffixes, low, high in shard.search(items.words):
        lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high
    suffixes = np.flatnonzero(lengths >= max(1, min_words))
    ranges, range_idx = np.unique(
        [lows[suffixes], highs[suffixes]], axis=1, return_inverse=True
    )
    first_pos = np.array(
        [shard.order[low:high].min() for low, high in ranges.T], np.int64
    )
    return (
        suffixes,
        lengths[suffixes],
        (highs - lows)[suffixes],
        first_pos[range_idx.ravel()],
    )
