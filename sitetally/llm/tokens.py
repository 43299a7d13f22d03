"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import string
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sitetally.llm.arrays import lengths_to_offsets, flatten_bytes, concat_ranges
from sitetally.llm.words import WHITE_SPACE, hash_spans, is_one_of, locate_words

TOKEN_DTYPE = np.dtype("<u4")

# Punctuation that is split from a preceding letter.
_PUNCTUATION = b".,;:!?#$%&*"
# UTF-8 lead and continuation bytes of the accented Latin-1 letters, excluding the non-letters U+00D7 and U+00F7.
_LATIN_LEAD = 0xC3
_LATIN_LETTERS = bytes(set(range(0x80, 0xC0)) - {0x97, 0xB7})

# Encoding this text word by word gives different ids unless the tokenizer meets the assumptions of `wordwise`.
_PROBE_TEXT = "It's  A\tTest of\n\nwhite Space , 12 34 .\r\n" + " ".join(
    f"Word{mark} é{mark}" for mark in _PUNCTUATION.decode()
)


class Encoder:
    """A picklable tokenizer that is read on the driver and can be sent to the executors.

    With `wordwise`, a worker tokenises each word once and stores the result in a cache of `slots` entries,
    which is many times faster. The ids are the same provided that the tokenizer drops whitespace
    and splits letters from punctuation; one that fails this check on a probe text is rejected.
    """

    def __init__(
        self, path: str | Path, *, wordwise: bool = False, slots: int = 1 << 22
    ) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._wordwise = wordwise
        self._slots = slots
        if wordwise and not np.array_equal(
            self.encode(pa.array([_PROBE_TEXT]))[0], self._ids(_PROBE_TEXT)
        ):
            raise ValueError(
                f"{path} heeds white space, so it cannot be applied word by word"
            )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_memory")
        }

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts, without truncation or added special tokens, and the per-text offsets."""
        data, offsets = flatten_bytes(texts)
        if not self._wordwise:
            ids, counts = self._encode_spans(data, offsets[:-1], np.diff(offsets))
            return ids, lengths_to_offsets(counts)

        starts, lengths = locate_words(
            data, np.append(offsets, _find_punctuation_after_letters(data)), WHITE_SPACE
        )
        hashes = hash_spans(data, starts, lengths)
        entries = self._memory.recall(hashes)
        misses = np.flatnonzero(entries["hash"] != hashes)
        new_hashes, first_indices, inverse = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        encoded = self._encode_spans(
            data, starts[misses[first_indices]], lengths[misses[first_indices]]
        )
        entries[misses] = self._memory.remember(new_hashes, *encoded)[inverse]
        ids = self._memory.ids[concat_ranges(entries["start"], entries["count"])]
        return (
            ids,
            lengths_to_offsets(entries["count"])[np.searchsorted(starts, offsets)],
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory(self._slots)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_spans(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        view = memoryview(data)
        spans = zip(starts.tolist(), (starts + lengths).tolist())
        ids_per_span = [
            self._ids(str(view[start:end], "utf-8", "replace")) for start, end in spans
        ]
        return np.fromiter(chain.from_iterable(ids_per_span), TOKEN_DTYPE), np.fromiter(
            map(len, ids_per_span), np.int64
        )


class _WordMemory:
    """Direct-mapped cache from a word's hash to its token range in `ids`. A slot collision evicts the older entry."""

    _ENTRY = np.dtype([("hash", np.uint64), ("start", np.int32), ("count", np.int32)])

    def __init__(self, slots: int) -> None:
        self._entries = np.zeros(slots, self._ENTRY)
        self.ids = np.zeros(4 * slots, TOKEN_DTYPE)
        self._used = 0

    def recall(self, hashes: np.ndarray) -> np.ndarray:
        """Return the entries in the slots of `hashes`, valid until the next call. A full cache is cleared first."""
        if self._used > 3 * len(self._entries):
            self._entries[:], self._used = 0, 0
        return self._entries.take(self._slot(hashes))

    def remember(
        self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        start, self._used = self._used, self._used + len(ids)
        if self._used > len(self.ids):
            self.ids = np.resize(self.ids, self._used)
        self.ids[start : self._used] = ids
        entries = np.rec.fromarrays(
            [hashes, start + lengths_to_offsets(counts)[:-1], counts], self._ENTRY
        )
        self._entries[self._slot(hashes)] = entries
        return entries

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._entries)).view(np.int64)


def _find_punctuation_after_letters(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(is_one_of(data[2:], _PUNCTUATION)) + 2
    follows_accented = (data[positions - 2] == _LATIN_LEAD) & is_one_of(
        data[positions - 1], _LATIN_LETTERS
    )
    return positions[
        follows_accented | is_one_of(data[positions - 1], string.ascii_letters.encode())
    ]
