"""Cached tokenization that avoids re-encoding repeated words.

Word-based tokenizers encode each word independently, and most words in a corpus are repeats. Texts are therefore split
into pieces at boundaries that no token can span, and only pieces missing from the worker's cache are encoded.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Callable, Iterable, Sequence
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from jobaugur.errors import SettingsError
from jobaugur.llm.batches import lengths_to_offsets, strings_from_utf8_bytes, utf8_bytes

CACHE_BYTES = 24 << 20

# The cache is a pair of Arrow arrays, which uses a quarter of the memory of a dict. When it is full, the entries with
# the fewest hits per byte are evicted until it fits in _CACHE_RETAIN_FRACTION of its capacity.
_CACHE = pa.schema({"piece": pa.large_string(), "ids": pa.large_binary()})
_ENTRY_BYTES = 16
_CACHE_RETAIN_FRACTION = 0.75
_PIECES_PER_BATCH = 4_096
_WORDS_PER_CALL = 256
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
# Covers every kind of split point, in contexts that tokenizers handle differently.
_PROBE_TEXT = " It's  a test,\n\nof cuts... (don't\tstop!) \n x.y\r\nend 12 345 é, New York.\nThe end  "

_SPACE, _SOLID, _LETTER, _MARK = 1, 2, 4, 8

EncodeTexts = Callable[[list[str]], Iterable[Sequence[int]]]


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
        raise SettingsError(
            "name the folder of the tokenizer files, or set TOKENIZER_DIR"
        )
    return os.path.join(directory, name)


class PieceEncoder:
    """Produces the same token IDs as ``encode_texts`` on whole texts, but calls it only for uncached pieces.

    Texts are split before the last whitespace character preceding a word, and between an ASCII letter and punctuation,
    but never inside or next to one of the ``special_tokens``. If splitting changes the tokenizer's output on a probe
    text, the encoder falls back to encoding whole texts.
    """

    def __init__(
        self,
        encode_texts: EncodeTexts,
        special_tokens: Sequence[str],
        cache_bytes: int = CACHE_BYTES,
    ) -> None:
        self._encode_texts = encode_texts
        self._cache_bytes = cache_bytes
        self._known = pa.record_batch([[], []], schema=_CACHE)
        self._uses = np.zeros(0, np.int32)
        self._classes = _byte_classes(special_tokens)
        probe = _PROBE_TEXT.join(["", *special_tokens, ""])
        if self.encode(pa.array([probe]))[0].tolist() != list(*encode_texts([probe])):
            self._classes = bytes(256)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and each text's offsets into them."""
        data, text_offsets = utf8_bytes(texts)
        split_points = self._cuts(data, text_offsets)
        pieces = strings_from_utf8_bytes(data, split_points).dictionary_encode()
        id_bytes, piece_offsets = utf8_bytes(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return (
            id_bytes.view(np.int32),
            piece_offsets[np.searchsorted(split_points, text_offsets)] // 4,
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        classes = np.frombuffer(data.tobytes().translate(self._classes), np.uint8)
        before = classes[:-2]
        current = classes[1:-1]
        after = classes[2:]
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-2] = ((current == _SPACE) & (after & _SOLID > 0)) | (
            (before & _LETTER > 0) & (current & _MARK > 0)
        )
        # Do not split at a text's last byte, since the lookahead byte belongs to the next text.
        is_split[text_offsets - 1] = False
        is_split[text_offsets] = True
        return np.flatnonzero(is_split)

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token IDs of distinct pieces as bytes, encoding and caching any cache misses."""
        piece_indices = (
            pc.index_in(self._known["piece"], value_set=pieces).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(pieces), -1)
        cache_indices[piece_indices[piece_indices >= 0]] = np.flatnonzero(
            piece_indices >= 0
        )
        misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))

        batches = (
            misses[start : start + _PIECES_PER_BATCH]
            for start in range(0, len(misses), _PIECES_PER_BATCH)
        )
        encoded = [
            array("i", ids).tobytes()
            for batch in batches
            for ids in self._encode_texts(batch.to_pylist())
        ]
        cache = pa.concat_batches(
            [self._known, pa.record_batch([misses, encoded], schema=_CACHE)]
        )
        hit_counts = np.append(
            self._uses + (piece_indices >= 0), np.zeros(len(misses), np.int32)
        )
        self._known, self._uses = cache, hit_counts
        if cache.nbytes > self._cache_bytes:
            sizes = (
                pc.add(
                    pc.binary_length(cache["piece"]), pc.binary_length(cache["ids"])
                ).to_numpy()
                + _ENTRY_BYTES
            )
            by_priority = np.argsort(sizes / (hit_counts + 1))
            retained = by_priority[
                np.cumsum(sizes[by_priority])
                <= self._cache_bytes * _CACHE_RETAIN_FRACTION
            ]
            self._known, self._uses = cache.take(retained), hit_counts[retained]
        return cache["ids"].take(cache_indices)


def build_library_encoder(tokenizer_json: str) -> PieceEncoder:
    """Build an encoder backed by the ``tokenizers`` library, without added special tokens, truncation or padding."""
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]

    def encode_separately(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer or not (
        isinstance(pre_tokenizer, ByteLevel) and pre_tokenizer.use_regex
    ):
        return PieceEncoder(encode_separately, special_tokens)
    token_lengths = np.array(
        [
            len(tokenizer.id_to_token(token_id) or "")
            for token_id in range(tokenizer.get_vocab_size())
        ]
    )

    def encode_concatenated(texts: list[str]) -> list[list[int]]:
        """Concatenate plain words to amortize per-call overhead, then split their token IDs by byte length."""
        is_word = [text[:1] == " " and text[1:].isalpha() for text in texts]
        words = list(compress(texts, is_word))
        chunks = [
            "".join(words[start : start + _WORDS_PER_CALL])
            for start in range(0, len(words), _WORDS_PER_CALL)
        ]
        ids = list(chain.from_iterable(encode_separately(chunks)))
        token_offsets = lengths_to_offsets(token_lengths[ids])
        word_offsets = lengths_to_offsets([len(word.encode()) for word in words])
        if token_offsets[-1] != word_offsets[-1]:
            return encode_separately(texts)
        word_ids = (
            ids[start:end]
            for start, end in pairwise(
                np.searchsorted(token_offsets, word_offsets).tolist()
            )
        )
        other_ids = iter(
            encode_separately(
                [
                    text
                    for text, is_plain in zip(texts, is_word, strict=True)
                    if not is_plain
                ]
            )
        )
        return [next(word_ids if is_plain else other_ids) for is_plain in is_word]

    return PieceEncoder(encode_concatenated, special_tokens)


def _byte_classes(special_tokens: Sequence[str]) -> bytes:
    """Build a lookup table from byte value to the character class flags used to find split points."""
    special_symbols = set("".join(special_tokens).encode()) - set(
        string.ascii_letters.encode()
    )
    special_lead_bytes = {token.encode()[0] for token in special_tokens}
    bytes_by_class = {
        _SPACE: set(b" \t\n\r"),
        _SOLID: set(range(0x21, 0x100))
        - set(_UNICODE_SPACE_LEAD_BYTES)
        - special_lead_bytes,
        _LETTER: set(string.ascii_letters.encode()),
        _MARK: set(string.punctuation.encode()) - special_symbols,
    }
    return bytes(
        sum(flag for flag, values in bytes_by_class.items() if byte in values)
        for byte in range(256)
    )
