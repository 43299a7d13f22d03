"""Document fingerprints using one-permutation MinHash, implemented as native Spark SQL expressions.

Each shingle is hashed once and assigned to a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang 2012). Empty bins are filled from non-empty ones by optimal densification (Shrivastava
2017). Only the lowest bits of each bin are stored, and the estimate is corrected for the resulting
random collisions (Li and König 2010). No shuffle is needed, and the cost per text depends only
on its length.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_repeat,
    bit_count,
    coalesce,
    concat,
    flatten,
    get,
    greatest,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from sitetally.llm.words import WORD_PATTERN

# After this many probes hit empty bins, the outcome of all further probes is sampled in one step.
_PROBES = 16


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Fingerprints are comparable only if they were built with the same settings.

    The default takes 128 bytes and estimates similarity with a standard error of at most 0.035.
    """

    shingle_words: int = 5
    bins: int = 256
    bits: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.bits not in (1, 2, 4, 8, 16, 32):
            raise ValueError(
                "a shingle needs a word, and bits must be 1, 2, 4, 8, 16 or 32"
            )
        if self.bins.bit_count() != 1 or self.bins * self.bits < 64:
            raise ValueError("bins must be a power of two and fill at least 64 bits")

    def fingerprint(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text, with the bins packed into an array of longs.

        Shingles are lowercased word n-grams. A text with too few words forms a single shingle, so null,
        empty and blank texts share one fingerprint, which is dissimilar to all others.
        """
        words = regexp_extract_all(coalesce(lower(text), lit("")), lit(WORD_PATTERN), 0)
        hashes = _evaluate_once(
            transform(words, lambda word: xxhash64(word)), self._shingle_hashes
        )
        minima = _evaluate_once(sort_array(hashes), self._bin_minima)
        return _evaluate_once(_evaluate_once(minima, self._densified), self._packed)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two fingerprints' shingle sets; null if either is null."""
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatched_bins(left_packed: Column, right_packed: Column) -> Column:
            diff = left_packed.bitwiseXOR(right_packed)
            if self.bits == 1:
                return bit_count(diff)
            folded = reduce(
                Column.bitwiseOR,
                (shiftrightunsigned(diff, shift) for shift in range(self.bits)),
            )
            return bit_count(folded.bitwiseAND(low_bit_mask))

        mismatches = aggregate(
            zip_with(left, right, count_mismatched_bins), lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 0.5**self.bits))
        return when(estimate < 0, 0.0).otherwise(estimate)

    def _shingle_hashes(self, word_hashes: Column) -> Column:
        starts = sequence(
            lit(1), greatest(size(word_hashes) - self.shingle_words + 1, lit(1))
        )
        return transform(
            starts,
            lambda i: xxhash64(
                lit(self.seed), F.slice(word_hashes, i, self.shingle_words)
            ),
        )

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index from the highest bits, so that sorting hashes also sorts them by bin."""
        return (
            shiftright(hash_value, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda h, i: ~self._bin(h).eqNullSafe(self._bin(get(sorted_hashes, i - 1))),
        )

    def _densified(self, minima: Column) -> Column:
        """Return a value for every bin. Each empty bin uses its own probe sequence, which is the same for all texts."""
        null_hash = lit(None).cast("long")

        def pad_empty_bins(minimum: Column, i: Column) -> Column:
            gap = self._bin(minimum) - coalesce(
                self._bin(get(minima, i - 1)) + 1, lit(0)
            )
            return concat(array_repeat(null_hash, gap), array(minimum))

        def fill_bin(slots: Column, bin_id: Column) -> Column:
            probes = (
                get(slots, self._bin(xxhash64(bin_id, lit(attempt))))
                for attempt in range(_PROBES)
            )
            fallbacks = transform(
                minima, lambda h: array(xxhash64(bin_id, self._bin(h) + _PROBES), h)
            )
            donor_hash = coalesce(*probes, array_min(fallbacks)[1])
            # Rehash per bin, or random collisions would be correlated across bins that share a donor.
            return coalesce(get(slots, bin_id), xxhash64(donor_hash, bin_id))

        bin_ids = sequence(lit(0), lit(self.bins - 1))
        padded_bins = flatten(transform(minima, pad_empty_bins))
        return _evaluate_once(
            padded_bins,
            lambda slots: transform(bin_ids, lambda bin_id: fill_bin(slots, bin_id)),
        )

    def _packed(self, values: Column) -> Column:
        bins_per_long = 64 // self.bits

        def shift_in(packed: Column, value: Column) -> Column:
            return shiftleft(packed, self.bits).bitwiseOR(
                value.bitwiseAND((1 << self.bits) - 1)
            )

        starts = sequence(lit(1), lit(self.bins), lit(bins_per_long))
        zero = lit(0).cast("long")
        return transform(
            starts,
            lambda i: aggregate(F.slice(values, i, bins_per_long), zero, shift_in),
        )


def with_fingerprints(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add a non-null `fingerprint` to every row, including duplicates. Equal texts get equal fingerprints.

    Empty input yields empty output. No shuffle is needed.
    """
    return docs.withColumn("fingerprint", minhash.fingerprint("text"))


def as_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a fixed-length lowercase hex string."""
    return lower(
        array_join(
            transform(fingerprint, lambda packed: lpad(F.hex(packed), 16, "0")), ""
        )
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inlined in a lambda, it would be evaluated per element."""
    return transform(array(value), lambda bound: func(bound))[0]
