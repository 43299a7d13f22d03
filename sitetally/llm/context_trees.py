"""In-memory context trees for prediction by partial matching (PPM; Cleary and Witten 1984).

A byte is encoded in the longest context in which it was observed. Each longer context emits an escape,
whose count is its number of distinct bytes (method C, Moffat 1990), and excludes those bytes from
lower-order contexts. The trees are static: they do not adapt to the text being encoded.

A *gram* is a context plus the next byte. Grams and contexts are packed into integers: a sentinel 1 bit, then the bytes.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from sitetally.llm.arrays import eight_byte_windows, find_run_offsets, sum_runs

UNITS_PER_BIT = 1 << 22

# Occurrence count per language id and gram.
GRAM_COUNT = np.dtype([("language", "<i4"), ("gram", "<i8"), ("count", "<i8")])


class ContextTree(NamedTuple):
    """Gram counts and per-context statistics.

    Each context has a total count, a number of distinct bytes, and `shadow`, the total count of
    those bytes in the parent (next shorter) context.
    """

    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    distinct: np.ndarray
    shadow: np.ndarray


def build_context_trees(counts: np.ndarray, num_languages: int) -> list[ContextTree]:
    """Build one tree per language from GRAM_COUNT records, which must cover complete contexts and all their suffixes."""
    counts = counts[np.lexsort([counts["gram"], counts["language"]])]
    end_offsets = np.searchsorted(
        counts["language"], np.arange(num_languages), side="right"
    )
    return [
        _build_tree(group["gram"].copy(), group["count"].copy())
        for group in np.split(counts, end_offsets)[:-1]
    ]


def compute_code_units(grams: np.ndarray, tree: ContextTree, order: int) -> np.ndarray:
    """Return the code length of each gram's last byte, including escapes, in fixed point for order-independent sums."""
    bits, excluded_count, excluded_bytes = np.zeros((3, len(grams)))
    is_pending = np.ones(len(grams), bool)
    for length in range(order + 1, 0, -1):
        rows = np.flatnonzero(is_pending & (grams >= 1 << 8 * length))
        context_idx = tree.contexts.get_indexer(_suffix(grams[rows], length) >> 8)
        rows = rows[context_idx >= 0]
        context_idx = context_idx[context_idx >= 0]
        gram_idx = tree.grams.get_indexer(_suffix(grams[rows], length))
        escapes = tree.distinct[context_idx] - excluded_bytes[rows]
        total = tree.totals[context_idx] - excluded_count[rows] + escapes
        # If all of a context's bytes are excluded, both counts are 0 and the escape costs no bits.
        bits[rows] += np.log2(
            np.maximum(total, 1)
            / np.maximum(np.where(gram_idx >= 0, tree.counts[gram_idx], escapes), 1)
        )
        excluded_count[rows], excluded_bytes[rows] = (
            tree.shadow[context_idx],
            tree.distinct[context_idx],
        )
        is_pending[rows] = gram_idx < 0
    bits[is_pending] += np.log2(256 - excluded_bytes[is_pending])
    return np.rint(bits * UNITS_PER_BIT).astype(np.int64)


def find_branch_roots(
    grams: np.ndarray, trunk_contexts: pd.Index, order: int
) -> np.ndarray:
    """Return each gram's shortest context missing from `trunk_contexts`, or 0 if none is missing."""
    roots = np.zeros(len(grams), np.int64)
    contexts = grams >> 8
    missing_rows = np.flatnonzero(trunk_contexts.get_indexer(contexts) < 0)
    for length in range(order, -1, -1):
        rows = missing_rows[contexts[missing_rows] >= 1 << 8 * length]
        suffixes = _suffix(contexts[rows], length)
        is_missing = trunk_contexts.get_indexer(suffixes) < 0
        roots[rows[is_missing]] = suffixes[is_missing]
    return roots


def extract_byte_ngrams(
    data: np.ndarray, offsets: np.ndarray, order: int
) -> np.ndarray:
    """Return the n-gram ending at each byte, with up to `order` bytes of context from the same text."""
    grams = _suffix(
        eight_byte_windows(data[::-1], len(data)).view(np.int64)[::-1], order + 1
    )
    for position in range(order):
        indices = offsets[:-1][np.diff(offsets) > position] + position
        grams[indices] = _suffix(grams[indices], position + 1)
    return grams


def _build_tree(grams: np.ndarray, counts: np.ndarray) -> ContextTree:
    index = pd.Index(grams)
    context_offsets = find_run_offsets(grams >> 8)
    lengths = np.searchsorted(1 << 8 * np.arange(1, 8), grams, side="right")
    parent_counts = np.where(
        lengths > 1, counts[index.get_indexer(_suffix(grams, lengths - 1))], 0
    )
    totals = sum_runs(counts, context_offsets)
    exclusion_totals = sum_runs(parent_counts, context_offsets)
    return ContextTree(
        index,
        counts,
        pd.Index(grams[context_offsets[:-1]] >> 8),
        totals,
        np.diff(context_offsets),
        exclusion_totals,
    )


def _suffix(grams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    sentinel_bit = 1 << 8 * length
    return grams & (sentinel_bit - 1) | sentinel_bit
