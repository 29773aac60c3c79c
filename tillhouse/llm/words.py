"""Vectorized 64-bit word and n-gram hashing that avoids creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    get_ragged_indices,
    splitmix64,
)

# An odd multiplier for combining hashes: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_ASCII_SYMBOLS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SYMBOL_PATTERN = r"[^\x00-\x7f\p{L}\p{M}\p{N}]"


def encode_utf8(texts: pa.Array) -> list[bytes]:
    """Encode each text as UTF-8. Nulls become empty byte strings."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def hash_whitespace_words(texts: pa.Array) -> RaggedArray:
    """Split on ASCII whitespace and hash each word, lowercasing ASCII letters only."""
    return _hash_words(texts, string.whitespace.encode())


def hash_alphanumeric_words(texts: pa.Array) -> RaggedArray:
    """Lowercase the texts and hash each run of Unicode letters and digits."""
    lowercased = pc.utf8_lower(
        pc.replace_substring_regex(texts, _NON_ASCII_SYMBOL_PATTERN, " ")
    )
    return _hash_words(lowercased, _ASCII_SYMBOLS)


def iter_ngram_hashes(words: RaggedArray, order: int) -> Iterator[np.ndarray]:
    """For n from 1 to `order`, yield the hashes of the n-grams ending at each word.

    N-grams near the start of a text are truncated to the words available.
    """
    first_word_indices = words.bounds[:-1][words.lengths > 0]
    ngram_hashes = words.values
    yield ngram_hashes
    for _ in range(order - 1):
        prefix_hashes = np.roll(ngram_hashes, 1)
        prefix_hashes[first_word_indices] = 0
        ngram_hashes = prefix_hashes * HASH_MULTIPLIER + words.values
        yield ngram_hashes


def _hash_words(texts: pa.Array, separators: bytes) -> RaggedArray:
    """Hash each word by summing the hashes of its 8-byte chunks, each mixed with its position."""
    encoded = encode_utf8(texts)
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table.lower())
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_chunks(chunk_starts: np.ndarray, word_ends: np.ndarray) -> np.ndarray:
        remaining = (word_ends - chunk_starts).view(np.uint64)
        chunks = uint64_windows[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
        return splitmix64(chunks + remaining * HASH_MULTIPLIER)

    hashes = hash_chunks(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    extra_chunk_counts = (ends[long_words] - starts[long_words] - 1) >> 3
    word_idx, chunk_idx = get_ragged_indices(extra_chunk_counts)
    extra_hashes = hash_chunks(
        starts[long_words][word_idx] + 8 * (chunk_idx + 1), ends[long_words][word_idx]
    )
    np.add.at(hashes, long_words[word_idx], extra_hashes)

    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return RaggedArray(hashes, np.searchsorted(starts, text_starts))
