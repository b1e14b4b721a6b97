"""Store a tokenized corpus in compressed, random-access binary files, sorted by ascending ``doc_id``.

An output directory contains ``.pfor`` files and ``manifest``, a Parquet table with one row per file. File layout:

- the concatenated token ids of its documents, in patched frame-of-reference blocks (see :mod:`jobaugur.llm.pfor`);
- the block index: the start byte offset of each block, plus the end offset of the last block;
- the document index: ``doc_id``, its null flag, and the token count;
- the footer: block count, document count and format identifier.

Each task attempt writes to unique file names, and only files listed in the manifest are considered committed. Losing
an executor therefore only leaves orphaned files behind.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobaugur.errors import IncompleteOutputError, SettingsError
from jobaugur.llm.batches import (
    arrow_schema,
    bounded_slices,
    lengths_to_offsets,
    limit_arrow_batches,
    cache_per_worker,
    record_batch,
    strings_from_utf8_bytes,
    sanitize_text,
)
from jobaugur.llm.id_ranges import IdRanges
from jobaugur.llm.pfor import BLOCK_VALUES, decode_blocks, encode_blocks
from jobaugur.llm.pieces import PieceEncoder, build_library_encoder
from jobaugur.llm.storage import (
    open_for_reading,
    open_for_writing,
    qualify_path,
    require_empty_folder,
)
from jobaugur.operators.ordered import with_cumulative_aggregates, running_sum
from jobaugur.sources.files import StoragePath
from jobaugur.workspace import checkpoint

TOKENS_PER_FILE = 1 << 28

_TOKENS_PER_READ = 1 << 19
_FORMAT = b"PFORTOK1"
_FOOTER = "<qq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER)
_OFFSET = np.dtype("<i8")
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("id_is_null", "?"), ("n_tokens", "<i8")])
_FILE_COLUMNS = "file string, n_documents long, n_tokens long, n_bytes long"


class TokenFileWriter:
    """Streaming writer for one token file. Only the indexes and the current partial block are held in memory."""

    def __init__(self, stream: pa.NativeFile, percentile: float) -> None:
        self._stream = stream
        self._percentile = percentile
        self._unwritten = np.empty(0, np.uint32)
        self._block_sizes: list[np.ndarray] = []
        self._documents: list[np.ndarray] = []
        self.n_tokens = self.n_documents = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, n_tokens: np.ndarray
    ) -> None:
        """Append a batch of documents, given their concatenated ``token_ids``."""
        is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
        self._documents.append(
            np.rec.fromarrays(
                [doc_ids.fill_null(0).to_numpy(), is_null, n_tokens], _DOCUMENT
            )
        )
        self.n_tokens += len(token_ids)
        self.n_documents += len(doc_ids)
        pending = np.concatenate([self._unwritten, token_ids])
        full_blocks, self._unwritten = np.split(
            pending, [len(pending) - len(pending) % BLOCK_VALUES]
        )
        self._write_blocks(full_blocks)

    def finish(self) -> None:
        """Flush the last block, then write both indexes and the footer."""
        self._write_blocks(self._unwritten)
        offsets = lengths_to_offsets(np.concatenate(self._block_sizes)).astype(_OFFSET)
        for index in (offsets, *self._documents):
            self._stream.write(index.tobytes())
        self._stream.write(
            struct.pack(_FOOTER, len(offsets) - 1, self.n_documents, _FORMAT)
        )

    def _write_blocks(self, values: np.ndarray) -> None:
        data, sizes = encode_blocks(values, self._percentile)
        self._stream.write(data)
        self._block_sizes.append(sizes)


class TokenFileReader:
    """Random-access reader for one token file.

    Attributes:
        doc_ids: The document ids, in file order.
        bounds: Token offsets. Document ``i`` spans the positions ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_offset = max(0, file.size() - _FOOTER_BYTES)
        footer = file.read_at(_FOOTER_BYTES, footer_offset)
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_FORMAT):
            raise IncompleteOutputError(
                "a token file is cut short or has another format"
            )
        n_blocks, n_documents, _ = struct.unpack(_FOOTER, footer)
        index_size = (
            n_blocks + 1
        ) * _OFFSET.itemsize + n_documents * _DOCUMENT.itemsize
        index_data = file.read_at(index_size, footer_offset - index_size)
        self._offsets = np.frombuffer(index_data, _OFFSET, n_blocks + 1)
        doc_index = np.frombuffer(
            index_data, _DOCUMENT, n_documents, self._offsets.nbytes
        )
        self.doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["id_is_null"].copy()
        )
        self.bounds = lengths_to_offsets(doc_index["n_tokens"])

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)``, reading only the blocks that contain them."""
        first_block, n_skipped = divmod(start, BLOCK_VALUES)
        offsets = self._offsets[first_block : -(-end // BLOCK_VALUES) + 1]
        data = np.frombuffer(
            self._file.read_at(offsets[-1] - offsets[0], offsets[0]), np.uint8
        )
        return decode_blocks(data, offsets[:-1] - offsets[0])[
            n_skipped : n_skipped + end - start
        ]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    percentile: float = 90,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, write the token files and return the manifest.

    ``tokenizer_file`` is a tokenizer definition for the ``tokenizers`` library. ``output_dir`` must be new or empty.
    ``percentile`` is the percentage of a block's token ids that must fit in its bit width. A file is closed after the
    batch of documents that brings it to ``tokens_per_file``; documents are never split or truncated.

    A null or empty text is stored as a single EOS token. Rows with a null ``doc_id`` sort first. Rows with a duplicate
    ``doc_id`` are all kept, ordered by text. Empty input produces an empty manifest. Other columns are ignored.
    """
    if not 0 < percentile <= 100 or not 0 <= eos_token_id < 1 << 31:
        raise SettingsError(
            "percentile must lie in (0, 100], and end_id must be a token id"
        )
    spark = docs_df.sparkSession
    require_empty_folder(spark, output_dir)
    limit_arrow_batches(spark)
    base_path = qualify_path(spark, output_dir)
    get_encoder = _make_encoder_getter(spark, tokenizer_file)
    schema = arrow_schema(_FILE_COLUMNS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = chain.from_iterable(map(bounded_slices, batches))
        for file_index, first_chunk in enumerate(chunks):
            file_name = f"tokens-{first_chunk['range'][0].as_py():08d}-{file_index:06d}-{uuid.uuid4().hex}.pfor"
            with open_for_writing(f"{base_path}/{file_name}") as stream:
                writer = TokenFileWriter(stream, percentile)
                for chunk in chain([first_chunk], chunks):
                    ids, offsets = get_encoder().encode(chunk["text"])
                    writer.add(
                        chunk["doc_id"],
                        np.insert(ids, offsets[1:], eos_token_id).view(np.uint32),
                        np.diff(offsets) + 1,
                    )
                    if writer.n_tokens >= tokens_per_file:
                        break
                writer.finish()
                n_bytes = stream.tell()
            yield record_batch(
                schema,
                [[file_name], [writer.n_documents], [writer.n_tokens], [n_bytes]],
            )

    id_ranges = IdRanges(docs_df)
    text_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )
    partitioned_df = text_df.withColumn(
        "range", id_ranges.range_of(F.col("doc_id"))
    ).repartitionById(len(id_ranges), "range")
    files_df = checkpoint(
        partitioned_df.sortWithinPartitions("doc_id", "text").mapInArrow(
            write_partition, _FILE_COLUMNS
        )
    )
    cumulative_df = with_cumulative_aggregates(
        files_df, [], ["file"], end=running_sum("n_tokens")
    )
    manifest_df = cumulative_df.select(
        *files_df.columns, (F.col("end") - F.col("n_tokens")).alias("start")
    )
    manifest_df.write.parquet(f"{base_path}/manifest")
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per ``file``: ``n_documents``, ``n_tokens``, ``n_bytes`` and ``start`` (global token offset)."""
    manifest_path = StoragePath(spark, input_dir) / "manifest"
    if not manifest_path.exists() or (manifest_path / "_temporary").exists():
        raise IncompleteOutputError(f"{input_dir} holds no finished token files")
    return spark.read.schema(f"{_FILE_COLUMNS}, start long").parquet(str(manifest_path))


def read_token_files(
    spark: SparkSession, input_dir: str, *, as_bytes: bool = False
) -> DataFrame:
    """Return one row per stored document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    With ``as_bytes``, ``ids`` is a binary column of little-endian uint32 values instead of an array, so it can be
    loaded directly into a tensor.
    """
    base_path = qualify_path(spark, input_dir)
    schema_ddl = f"doc_id long, start long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    schema = arrow_schema(schema_ddl)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_for_reading(f"{base_path}/{entry['file']}") as file:
                reader = TokenFileReader(file)
                _, chunk_starts = np.unique(
                    reader.bounds[:-1] // _TOKENS_PER_READ, return_index=True
                )
                for start_doc, end_doc in pairwise(
                    [*chunk_starts, len(reader.doc_ids)]
                ):
                    offsets = reader.bounds[start_doc : end_doc + 1]
                    ids = _id_column(
                        reader.tokens(offsets[0], offsets[-1]),
                        offsets - offsets[0],
                        as_bytes,
                    )
                    starts = entry["start"] + offsets[:-1]
                    yield record_batch(
                        schema,
                        [
                            reader.doc_ids[start_doc:end_doc],
                            starts,
                            np.diff(offsets),
                            ids,
                        ],
                    )

    manifest_df = read_manifest(spark, input_dir)
    return manifest_df.repartitionByRange(
        max(1, manifest_df.count()), "file"
    ).mapInArrow(read_partition, schema_ddl)


def _id_column(ids: np.ndarray, offsets: np.ndarray, as_bytes: bool) -> pa.Array:
    if as_bytes:
        return strings_from_utf8_bytes(
            ids.astype("<u4", copy=False).view(np.uint8), 4 * offsets
        ).view(pa.large_binary())
    return pa.ListArray.from_arrays(offsets, ids.view(np.int32))


def _make_encoder_getter(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], PieceEncoder]:
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    return cache_per_worker(spark, lambda: build_library_encoder(tokenizer_json))
