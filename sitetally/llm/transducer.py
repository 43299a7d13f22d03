"""Count words, uppercase letters, code points and symbols in one finite-state pass over UTF-8 bytes.

A transition table maps each (state, byte) pair to the next state and a set of output flags. The
state is always determined by the last three bytes, so the input is split into lanes with a
three-byte overlap, and transitions are vectorized across all lanes.

The word-start and word-end flags define word spans, which are inserted into an open-addressing hash
table. A span is a duplicate only if its bytes equal those of the span occupying the slot, so the
distinct word count is exact even with hash collisions.
"""

import string

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from sitetally.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    offsets_to_run_ids,
    sum_runs,
    scramble,
)
from sitetally.llm.words import HASH_MULTIPLIER, WHITE_SPACE, hash_spans

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_capitals",
    "n_code_points",
    "n_symbols",
)

# States: between words or inside a word. The states after _IN_WORD expect 1, 2 and 3 more continuation bytes.
_BETWEEN, _IN_WORD, _STATES = 0, 1, 5
_CODE_POINT, _CAPITAL, _SYMBOL, _WORD_START, _WORD_END = (1 << bit for bit in range(5))
_SPACE, _LANE_BYTES, _LEAD_IN = ord(" "), 64, 3


class Transducer:
    """Finite-state transducer for a set of ASCII `symbols`. In invalid UTF-8, an unexpected continuation byte is one code point."""

    def __init__(self, symbols: str) -> None:
        if not symbols.isascii():
            raise ValueError("symbols must be ASCII")
        transitions = (
            _transition(state, byte, symbols)
            for state in range(_STATES)
            for byte in range(256)
        )
        self._table = np.array(
            [state << 8 | flags for state, flags in transitions], np.uint16
        )

    def count(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the COUNT_COLUMNS metrics over each full text."""
        data, offsets = flatten_bytes(texts)
        # Append a space to each text to terminate its last word and reset the state.
        data, offsets = np.insert(data, offsets[1:], _SPACE), offsets + np.arange(
            len(offsets)
        )
        flags = self._run(data)
        starts, ends, capitals, symbols = (
            np.flatnonzero(flags & flag != 0)
            for flag in (_WORD_START, _WORD_END, _CAPITAL, _SYMBOL)
        )

        def count_per_text(positions: np.ndarray) -> np.ndarray:
            return np.diff(np.searchsorted(positions, offsets))

        text_ids = offsets_to_run_ids(np.searchsorted(starts, offsets))
        distinct = np.bincount(
            text_ids[_insert_spans(data, starts, ends - starts, text_ids)],
            minlength=len(texts),
        )
        code_points = (
            np.diff(offsets)
            - 1
            - count_per_text(np.flatnonzero(flags & _CODE_POINT == 0))
        )
        return dict(
            zip(
                COUNT_COLUMNS,
                (
                    count_per_text(starts),
                    distinct,
                    count_per_text(capitals),
                    code_points,
                    count_per_text(symbols),
                ),
            )
        )

    def _run(self, data: np.ndarray) -> np.ndarray:
        padded = np.pad(
            data,
            (_LEAD_IN, _LANE_BYTES - len(data) % _LANE_BYTES),
            constant_values=_SPACE,
        )
        lanes = sliding_window_view(padded, _LEAD_IN + _LANE_BYTES)[::_LANE_BYTES].T
        flags = np.empty(lanes.shape, np.uint8)
        entries = np.zeros(lanes.shape[1], np.uint16)
        for position, column in enumerate(lanes):
            entries = self._table.take(entries & 0xFF00 | column)
            flags[position] = entries
        return flags[_LEAD_IN:].T.ravel()[: len(data)]


def _transition(state: int, byte: int, symbols: str) -> tuple[int, int]:
    if state > _IN_WORD and byte >> 6 == 0b10:
        return state - 1, 0
    flags = (
        _CODE_POINT
        | _CAPITAL * (chr(byte) in string.ascii_uppercase)
        | _SYMBOL * (chr(byte) in symbols)
    )
    if byte in WHITE_SPACE:
        return _BETWEEN, flags | _WORD_END * (state != _BETWEEN)
    continuation_bytes = (byte >= 0xC0) + (byte >= 0xE0) + (byte >= 0xF0)
    return _IN_WORD + continuation_bytes, flags | _WORD_START * (state == _BETWEEN)


def _insert_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Insert spans into a linear-probing hash table and return the span indices of each text's distinct words."""
    hashes = scramble(
        hash_spans(data, starts, lengths) + text_ids.view(np.uint64) * HASH_MULTIPLIER
    ).view(np.int64)
    table = np.full(1 << (2 * len(starts)).bit_length(), -1, np.int32)
    pending = np.arange(len(starts))
    slots = hashes & len(table) - 1
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        occupants = table[slots]
        is_resolved = occupants == pending
        hash_matches = np.flatnonzero(
            ~is_resolved & (hashes[occupants] == hashes[pending])
        )
        incoming = pending[hash_matches]
        existing = occupants[hash_matches]
        is_candidate = (text_ids[incoming] == text_ids[existing]) & (
            lengths[incoming] == lengths[existing]
        )
        sizes = lengths[incoming] * is_candidate
        mismatches = (
            data[concat_ranges(starts[incoming], sizes)]
            != data[concat_ranges(starts[existing], sizes)]
        )
        is_resolved[hash_matches] = is_candidate & (
            sum_runs(mismatches, lengths_to_offsets(sizes)) == 0
        )
        pending = pending[~is_resolved]
        slots = slots[~is_resolved] + 1 & len(table) - 1
    return table[table >= 0]
