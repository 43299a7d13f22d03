"""Tokenize and hash batches of text without allocating a string per word."""

from typing import NamedTuple

import numpy as np

from sitetally.llm.arrays import (
    lengths_to_offsets,
    eight_byte_windows,
    concat_ranges,
    sum_runs,
    scramble,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Equivalent whitespace tokenization as a Spark regular expression.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd constant that spreads small numbers over all 64 bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Each word's start offset in the byte buffer, its 64-bit hash, and the per-text offsets into both arrays."""

    starts: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(
    data: np.ndarray,
    offsets: np.ndarray,
    separators: bytes = WHITE_SPACE,
    prefix_bytes: int | None = None,
) -> Words:
    """Split texts into hashed words. If `prefix_bytes` is set, hash only that many leading bytes of each word."""
    starts, lengths = locate_words(data, offsets, separators)
    return Words(
        starts,
        hash_spans(data, starts, lengths.clip(max=prefix_bytes)),
        np.searchsorted(starts, offsets),
    )


def locate_words(
    data: np.ndarray, offsets: np.ndarray, separators: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of non-separator bytes. Runs never cross text boundaries."""
    in_word = np.concatenate([[False], ~is_one_of(data, separators), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    return starts, np.flatnonzero(is_boundary & in_word[:-1]) - starts


def is_one_of(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def extract_word_ngrams(
    words: Words, offsets: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first-word indices, hashes and per-text boundaries of the n-grams within each text.

    `offsets` lists relative word positions: (0, 1, 2) gives trigrams, and (0, 2) gives bigrams that skip one word.
    """
    counts = np.maximum(np.diff(words.bounds) - offsets[-1], 0)
    start_indices = concat_ranges(words.bounds[:-1], counts)
    combined = np.zeros(max(len(words.hashes) - offsets[-1], 0), np.uint64)
    for offset in offsets:
        combined = (
            combined * HASH_MULTIPLIER + words.hashes[offset : offset + len(combined)]
        )
    return start_indices, scramble(combined[start_indices]), lengths_to_offsets(counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each 8-byte chunk together with its span's remaining length, then sum the hashes per span."""
    chunk_counts = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    remaining_bytes = (np.repeat(lengths, chunk_counts) - chunk_offsets).astype(
        np.uint64
    )
    chunks = eight_byte_windows(data, len(data))[
        np.repeat(starts, chunk_counts) + chunk_offsets
    ]
    chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
    return sum_runs(
        scramble(chunks + remaining_bytes * HASH_MULTIPLIER),
        lengths_to_offsets(chunk_counts),
    )
