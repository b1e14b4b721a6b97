"""Byte-pair encoding and decoding of a corpus with a compiled tokenization automaton."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobaugur.errors import SettingsError
from jobaugur.llm.batches import add_columns_in_batches, cache_per_worker, sanitize_text
from jobaugur.llm.pieces import PieceEncoder
from jobaugur.llm.token_automaton import TokenAutomaton

# Tokenizer options that affect the output but are not implemented by the automaton.
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class CompiledTokenizer(NamedTuple):
    """A tokenizer definition with its merges compiled into an automaton.

    Attributes:
        splitter: The tokenizer JSON without its vocabulary, used only for normalization and pre-tokenization.
        labels: The decoded value of each id, or null for unknown ids. The last entry is a null sentinel.
        restores_bytes: Whether the labels are raw text bytes rather than the token strings from the tokenizer file.
    """

    automaton: TokenAutomaton
    splitter: str
    special_ids: dict[str, int]
    labels: pa.Array
    restores_bytes: bool


def compile_tokenizer(tokenizer_json: str) -> CompiledTokenizer:
    """Compile a byte-level BPE tokenizer from the ``tokenizers`` library's JSON format."""
    config = json.loads(tokenizer_json)
    _require_supported(config)
    model = config["model"]
    restores_bytes = config["decoder"] is not None
    merges = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    labels = {
        token_id: text for text, token_id in (model["vocab"] | special_ids).items()
    }
    decoded_labels = _labels_to_bytes(labels) if restores_bytes else labels
    return CompiledTokenizer(
        TokenAutomaton(model["vocab"], merges, model.get("end_of_word_suffix") or ""),
        json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}}),
        special_ids,
        pa.array(
            [decoded_labels.get(token_id) for token_id in range(max(labels) + 2)],
            pa.binary(),
        ),
        restores_bytes,
    )


class AutomatonTokenizer:
    """Encodes and decodes batches with a compiled tokenizer, caching previously encoded words."""

    def __init__(self, compiled: CompiledTokenizer) -> None:
        self._pieces = PieceEncoder(
            partial(map, _build_text_encoder(compiled)), list(compiled.special_ids)
        )
        self._labels = compiled.labels
        self._restores_bytes = compiled.restores_bytes
        self._is_label = self._labels.is_valid().to_numpy(zero_copy_only=False)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids. Special tokens in the text are recognized, but none are added."""
        ids, offsets = self._pieces.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list by concatenating token bytes, or by joining tokens with spaces if there is no decoder."""
        flat_ids = np.minimum(
            ids.flatten().to_numpy().view(np.uint32), len(self._labels) - 1
        )
        unknown_indices = np.flatnonzero(~self._is_label[flat_ids])
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        labels = self._labels.take(np.delete(flat_ids, unknown_indices))
        label_lists = pa.ListArray.from_arrays(
            offsets - np.searchsorted(unknown_indices, offsets), labels
        )
        if not self._restores_bytes:
            return pc.binary_join(label_lists, b" ").view(pa.string())
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(label_lists, b"").to_pylist()
            ],
            pa.string(),
        )


def encode_documents(
    docs: DataFrame, tokenizer_file: str, *, with_decoded: bool = False
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. If ``with_decoded`` is set, also add the decoded text as ``decoded``.

    For texts of any length, the ids match the ``tokenizers`` library with no added special tokens, truncation or
    padding. Null and empty texts produce no ids. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. Existing columns with the same names are replaced; all others are kept.
    """
    get_tokenizer = _make_tokenizer_getter(docs.sparkSession, tokenizer_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_tokenizer().encode(texts)
        return [ids, get_tokenizer().decode(ids)] if with_decoded else [ids]

    return add_columns_in_batches(
        docs,
        sanitize_text(),
        encode_batch,
        "ids array<int>, decoded string" if with_decoded else "ids array<int>",
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``ids``, keeping special tokens, and add or replace the ``decoded`` column.

    Null and unknown ids are skipped. A null or empty list decodes to an empty string.
    """
    get_tokenizer = _make_tokenizer_getter(encoded_df.sparkSession, tokenizer_file)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>")
    return add_columns_in_batches(
        encoded_df, ids, lambda batch: [get_tokenizer().decode(batch)], "decoded string"
    )


def _make_tokenizer_getter(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], AutomatonTokenizer]:
    compiled = compile_tokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    return cache_per_worker(spark, lambda: AutomatonTokenizer(compiled))


def _build_text_encoder(compiled: CompiledTokenizer) -> Callable[[str], list[int]]:
    """Build an encoder that splits on special tokens, then normalizes, pre-tokenizes and encodes the remaining text."""
    automaton = compiled.automaton
    splitter = Tokenizer.from_str(compiled.splitter)
    special_ids = compiled.special_ids
    normalize = splitter.normalizer.normalize_str if splitter.normalizer else str
    pre_tokenize = splitter.pre_tokenizer.pre_tokenize_str
    special_tokens = sorted(special_ids, key=len, reverse=True)
    split_on_special_tokens = re.compile(
        f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
    ).split

    def encode(text: str) -> list[int]:
        ids = []
        for part in split_on_special_tokens(text):
            if part in special_ids:
                ids.append(special_ids[part])
            else:
                for word, _ in pre_tokenize(normalize(part)):
                    ids += automaton.encode(word)
        return ids

    return encode


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"] or {"type": "ByteLevel"}
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in config["added_tokens"]
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if (
        model["type"] != "BPE"
        or decoder["type"] != "ByteLevel"
        or "ByteLevel" not in str(config["pre_tokenizer"])
    ):
        raise SettingsError("only byte-level BPE tokenizers can be compiled")
    if unsupported:
        raise SettingsError(
            f"tokenizers that set {sorted(set(unsupported))} cannot be compiled"
        )


def _labels_to_bytes(labels: dict[int, str]) -> dict[int, bytes]:
    """Convert token strings from the byte-level alphabet to raw bytes.

    In that alphabet, printable bytes map to themselves and the rest map to code points starting at U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    char_to_byte = dict(
        zip(alphabet, printable + sorted(set(range(256)) - set(printable)), strict=True)
    )
    return {
        token_id: (
            bytes(map(char_to_byte.get, text))
            if char_to_byte.keys() >= set(text)
            else text.encode()
        )
        for token_id, text in labels.items()
    }
