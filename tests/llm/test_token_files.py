"""Test that token files round-trip the token IDs from the tokenizers library, ordered by document ID."""

from __future__ import annotations

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobaugur.errors import IncompleteOutputError, SettingsError
from jobaugur.llm import queries
from jobaugur.llm.batches import lengths_to_offsets
from jobaugur.llm.id_ranges import IdRanges
from jobaugur.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from jobaugur.llm.pieces import PieceEncoder, build_library_encoder, tokenizer_path
from jobaugur.llm.token_files import (
    TokenFileReader,
    TokenFileWriter,
    read_token_files,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_documents_df_with_ids,
    prose,
    with_conflicting_columns,
)

BYTE_TOKENIZER_PATH = tokenizer_path(queries.BYTE_TOKENIZER)
REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
ENCODER = build_library_encoder(REFERENCE_TOKENIZER.to_str())
FRAGMENTS = [*" \n\t'.,<|>sté1  世", "  ", "'ll", "the", " word", "<|endoftext|>"]
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


def library_ids(
    text: str | None, library: Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return library.encode(text or "", add_special_tokens=False).ids


def encode_to_lists(encoder: PieceEncoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("percentile", [1, 50, 90, 100])
@pytest.mark.parametrize("bits", range(33))
def test_blocks_round_trip_at_every_bit_width(bits, percentile):
    rng = np.random.default_rng(bits)
    values = rng.integers(0, 1 << bits, 1_000, dtype=np.uint64)
    values[rng.integers(0, 700, 20)] = rng.choice([2**32 - 1, 2**20, 300], 20)
    data, sizes = encode_blocks(values, percentile)
    assert (
        decode_blocks(data, lengths_to_offsets(sizes)[:-1])[: len(values)].tolist()
        == values.tolist()
    )


def test_block_encoding_subtracts_minimum_and_patches_outlier():
    values = 1_000_000 + np.arange(BLOCK_VALUES) % 4
    values[5] += 1 << 17
    data, _ = encode_blocks(values)
    header = data[:7].tobytes()
    packed = data[7:-3]
    exception = data[-3:].tobytes()
    assert header == (1_000_000).to_bytes(4, "little") + bytes([2, 1, 2])
    assert packed.tolist() == [0b11100100] * 32
    assert exception == bytes([5]) + (1 << 15).to_bytes(2, "little")


def test_block_index_supports_random_access_reads():
    ids = np.random.default_rng(0).integers(0, 50_000, 1_000).astype(np.uint32)
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, 90)
    writer.add(pa.array([None, 7]), ids[:50], np.array([20, 30]))
    writer.add(pa.array([9]), ids[50:], np.array([950]))
    writer.finish()
    content = stream.getvalue()
    reader = TokenFileReader(pa.BufferReader(content))
    assert (reader.doc_ids.to_pylist(), reader.bounds.tolist()) == (
        [None, 7, 9],
        [0, 20, 50, 1_000],
    )
    for start, end in [(0, 1_000), (127, 129), (128, 256), (999, 1_000), (256, 256)]:
        assert reader.tokens(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(IncompleteOutputError):
        TokenFileReader(pa.BufferReader(content[:-1]))


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_piece_encoder_matches_reference_tokenizer(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(library_ids, texts))


def test_piece_cache_avoids_reencoding_and_stays_correct_when_full():
    seen = []

    def encode(texts):
        seen.extend(texts)
        return map(library_ids, texts)

    encoder = PieceEncoder(encode, [], cache_bytes=2_000)
    texts = [prose(300, seed) for seed in range(3)]
    encode_to_lists(encoder, ["start again again again", "start again"])
    assert seen.count(" again") == 1
    assert [encode_to_lists(encoder, [text])[0] for text in texts] == list(
        map(library_ids, texts)
    )


def test_context_sensitive_tokenizer_receives_unsplit_texts():
    tokenizer = Tokenizer.from_file(BYTE_TOKENIZER_PATH)
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=True)
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert encode_to_lists(build_library_encoder(tokenizer.to_str()), texts) == [
        library_ids(text, tokenizer) for text in texts
    ]


def test_id_ranges_are_balanced_and_start_at_existing_ids(spark):
    ids_df = spark.range(4_000).select(
        (F.col("id") * F.col("id") + 2**62).alias("doc_id")
    )
    ranges = IdRanges(ids_df)
    range_stats = (
        ids_df.groupBy(ranges.range_of(F.col("doc_id")))
        .agg(F.min("doc_id"), F.count("*"))
        .collect()
    )
    assert [min_id for _, min_id, _ in sorted(range_stats)] == ranges.first_ids
    assert len(ranges) == 8 and max(size for _, _, size in range_stats) < 700


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = [
        (5 - index, text)
        for index, text in enumerate([*EDGE_CASE_TEXTS, prose(30_000, 1)])
    ]
    rows += [(None, "no id"), (3, "same id"), (3, "same id"), (2**63 - 1, "last")]
    docs_df = with_conflicting_columns(
        create_documents_df_with_ids(spark, rows).repartition(3)
    )
    manifest_df = write_token_files(
        docs_df, str(tmp_path / "my tokens"), BYTE_TOKENIZER_PATH, 2, tokens_per_file=10
    )

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*library_ids(text), 2]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        read_token_files(spark, str(tmp_path / "my tokens")).orderBy("start").collect()
        == expected
    )
    sizes = {
        file.name: file.stat().st_size
        for file in (tmp_path / "my tokens").glob("*.pfor")
    }
    assert dict(manifest_df.select("file", "n_bytes").collect()) == sizes


def test_empty_input_and_orphaned_task_files_yield_no_rows(spark, tmp_path):
    with pytest.raises(IncompleteOutputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        create_documents_df(spark, []), str(tmp_path), BYTE_TOKENIZER_PATH, 2
    )
    (tmp_path / "tokens-00000000-000000-lost.pfor").write_bytes(b"half a file")
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(SettingsError, match="not empty"):
        write_token_files(
            create_documents_df(spark, ["a"]), str(tmp_path), BYTE_TOKENIZER_PATH, 2
        )


def test_job_reports_offset_and_checksum_per_document(spark, tables):
    table = pq.read_table(Path(tables, "documents.parquet")).sort_by("doc_id")
    encodings = REFERENCE_TOKENIZER.encode_batch_fast(
        table["text"].to_pylist(), add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]
    offsets = lengths_to_offsets(list(map(len, ids))).tolist()
    expected = list(
        zip(
            table["doc_id"].to_pylist(),
            offsets,
            map(len, ids),
            map(zlib.crc32, ids),
            strict=False,
        )
    )
    assert sorted(queries.stored_token_ids(spark, tables).collect()) == expected
