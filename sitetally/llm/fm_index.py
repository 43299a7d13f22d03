"""A bidirectional FM-index over a delimited vocabulary (Lam et al. 2009), with vectorized batch search.

The words are concatenated into a cyclic text, each preceded by a delimiter. A pattern is represented
by two suffix array intervals of equal size, one for the text and one for its reverse. Both are
updated in constant time when the pattern is extended by a symbol at either end (Pockrandt et al.
2017). A pattern with a delimiter at both ends is a whole word.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from sitetally.llm.arrays import lengths_to_offsets

LEFT, RIGHT = -1, 1

_DELIMITER = 0
_SEARCH_BATCH_SIZE = 8192
_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class Matches(NamedTuple):
    """Partial matches, each with a query index (`search`), the query's next text position (`at`) and two intervals.

    `first` is the start of the interval for the direction of extension, and `mirrored` for the opposite direction.
    """

    search: np.ndarray
    at: np.ndarray
    first: np.ndarray
    mirrored: np.ndarray
    size: np.ndarray

    def only(self, selector: np.ndarray | slice) -> "Matches":
        return self._make(column[selector] for column in self)


class _BurrowsWheelerTransform:
    """The Burrows-Wheeler transform of a cyclic text, as one bit vector per symbol that marks all smaller symbols."""

    def __init__(self, text: np.ndarray, alphabet_size: int) -> None:
        self.suffixes = _build_suffix_array(text)
        bwt = np.pad(text[self.suffixes - 1], (0, 64 - len(text) % 64))
        bit_vectors = [
            np.packbits(bwt < symbol, bitorder="little").view("<u8")
            for symbol in range(alphabet_size + 1)
        ]
        self._bits = np.column_stack(bit_vectors)
        popcounts = np.bitwise_count(self._bits)
        self._before_block = np.cumsum(popcounts, axis=0, dtype=np.int32) - popcounts

    def smaller(self, rank: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Count the suffixes below `rank` that are preceded by a symbol smaller than `symbol`."""
        block = rank >> 6
        return self._before_block[block, symbol] + np.bitwise_count(
            self._bits[block, symbol] & _LOW_BITS[rank & 63]
        )

    def smaller_than_each(self, rank: np.ndarray) -> np.ndarray:
        """Compute `smaller` for all symbols, with one column per symbol."""
        return self._before_block[rank >> 6] + np.bitwise_count(
            self._bits[rank >> 6] & _LOW_BITS[rank & 63, None]
        )


class WordIndex:
    """An index of distinct, non-empty words. It takes 3 bits per code point for each symbol in the alphabet."""

    def __init__(self, words: Sequence[str]) -> None:
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        alphabet, symbols = np.unique(code_points, return_inverse=True)
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        # The cyclic text with its first delimiter repeated at the end, and the position of each word's delimiter.
        self._text = np.insert(symbols + 1, offsets, _DELIMITER)
        self._starts = offsets + np.arange(len(offsets))
        text = self._text[:-1]
        alphabet_size = len(alphabet) + 1
        self._first_rank = lengths_to_offsets(np.bincount(text))
        self._towards = {
            LEFT: _BurrowsWheelerTransform(text, alphabet_size),
            RIGHT: _BurrowsWheelerTransform(text[::-1], alphabet_size),
        }

    def near(
        self, words: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word index pairs: a query from `words` and a match one substitution or deletion away.

        The edit position is in the range [`low`, `high`). The longer part outside this range is matched
        first, from the range outwards. No pair is returned twice, even by searches over different ranges.
        """
        word_starts = self._starts[words] + 1
        lengths = np.diff(self._starts)[words] - 1
        search_right = low >= lengths - high
        for step, mask, start, end in (
            (RIGHT, search_right, low, high),
            (LEFT, ~search_right, high - 1, low - 1),
        ):
            query_ids = np.flatnonzero(mask)
            for offset in range(0, len(query_ids), _SEARCH_BATCH_SIZE):
                batch = query_ids[offset : offset + _SEARCH_BATCH_SIZE]
                matches = self._search(
                    word_starts[batch] + start[batch],
                    word_starts[batch] + end[batch],
                    step,
                )
                positions = self._towards[LEFT].suffixes[
                    matches.first if step == LEFT else matches.mirrored
                ]
                yield words[batch[matches.search]], np.searchsorted(
                    self._starts, positions
                )

    def _search(self, start: np.ndarray, end: np.ndarray, step: int) -> Matches:
        """Match the part behind `start` exactly, then reverse direction and allow one edit before `end`."""
        zeros = np.zeros_like(start)
        initial = Matches(
            np.arange(len(start)),
            start - step,
            zeros,
            zeros,
            zeros + len(self._text) - 1,
        )
        seeds = self._to_delimiter(initial, -step)
        exact = Matches(
            seeds.search, start[seeds.search], seeds.mirrored, seeds.first, seeds.size
        )
        inexact = []
        while len(exact.at):
            query_symbols = self._text[exact.at]
            rows, symbols = self._continuations(exact, step)
            is_substitution = (symbols != query_symbols[rows]) & (symbols != _DELIMITER)
            inexact.append(
                self._extend(
                    exact.only(rows[is_substitution]), symbols[is_substitution], step
                )
            )
            # Deleting any symbol in a run of repeats gives the same word, so only the first is tried.
            inexact.append(
                exact._replace(at=exact.at + step).only(
                    query_symbols != self._text[exact.at - 1]
                )
            )
            exact = self._extend(exact, query_symbols, step)
            exact = exact.only(exact.at != end[exact.search])
        return self._to_delimiter(_concat_matches(inexact), step)

    def _to_delimiter(self, matches: Matches, step: int) -> Matches:
        """Extend `matches` along their query words through the next delimiter, dropping those that mismatch."""
        complete = [matches.only(slice(0))]
        while len(matches.at):
            symbols = self._text[matches.at]
            matches = self._extend(matches, symbols, step)
            complete.append(matches.only((matches.size > 0) & (symbols == _DELIMITER)))
            matches = matches.only((matches.size > 0) & (symbols != _DELIMITER))
        return _concat_matches(complete)

    def _extend(self, matches: Matches, symbols: np.ndarray, step: int) -> Matches:
        bwt = self._towards[step]
        bounds = np.stack([matches.first, matches.first + matches.size])
        n_smaller = bwt.smaller(bounds, symbols)
        n_equal = bwt.smaller(bounds, symbols + 1) - n_smaller
        start = self._first_rank[symbols] + n_equal[0]
        reverse_start = matches.mirrored + n_smaller[1] - n_smaller[0]
        return Matches(
            matches.search,
            matches.at + step,
            start,
            reverse_start,
            n_equal[1] - n_equal[0],
        )

    def _continuations(
        self, matches: Matches, step: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and symbol of every one-symbol extension of `matches` found in the vocabulary."""
        count_smaller = self._towards[step].smaller_than_each
        return np.nonzero(
            np.diff(
                count_smaller(matches.first + matches.size)
                - count_smaller(matches.first)
            )
        )


def _concat_matches(batches: Sequence[Matches]) -> Matches:
    return Matches._make(map(np.concatenate, zip(*batches)))


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The words are distinct, so all cyclic suffixes are unique."""
    ranks = text
    n_distinct = text.max() + 1
    prefix_length = 1
    while n_distinct < len(text):
        pairs, ranks = np.unique(
            ranks * n_distinct + np.roll(ranks, -prefix_length), return_inverse=True
        )
        n_distinct = len(pairs)
        prefix_length = 2 * prefix_length
    return np.argsort(ranks)
