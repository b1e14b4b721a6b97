"""Vectorized word tokenization that operates on bytes and avoids creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from jobaugur.llm.batches import strings_from_utf8_bytes, utf8_bytes


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts.

    Attributes:
        vocabulary: The distinct words.
        codes: The vocabulary index of each word, in text order.
        bounds: Offsets into ``codes``. Text ``i`` has the words ``codes[bounds[i]:bounds[i + 1]]``.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, char_class: bytes) -> Words:
    """Lowercase ASCII letters and split texts into maximal runs of bytes that match the regex ``char_class``."""
    pattern = re.compile(char_class)
    lookup_table = bytes(
        bool(pattern.fullmatch(bytes([value]))) for value in range(256)
    )
    data, text_offsets = utf8_bytes(pc.ascii_lower(texts))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)

    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - word_starts

    words = strings_from_utf8_bytes(
        data[is_word_byte], np.append(0, np.cumsum(word_lengths))
    ).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(word_starts, text_offsets),
    )
