"""Quality rules that reject text whose compression ratio is far from that of prose.

Repetitive and templated text compresses too well, while encoded data and noise barely compress. Short
texts compress worse than long ones, so the band of acceptable ratios depends on length. It also
depends on language and script; use `estimate_bands` to calibrate the bands for a different corpus.
Fixed-size chunks are checked too, because the overall ratio can mask a low-quality section.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, log2, rint, when

from sitetally.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    chunk_batches,
    concat_ranges,
    offsets_to_run_ids,
    sum_runs,
)
from sitetally.llm.frames import measure_texts
from sitetally.llm.words import (
    HASH_MULTIPLIER,
    WHITE_SPACE,
    hash_spans,
    is_one_of,
    split_words,
    extract_word_ngrams,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOLS = b"#*$%&|<>"
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))
_COUNT_BATCH_BYTES = 256 << 10

Bands = tuple[tuple[float, float, float], ...]

# (length, min ratio, max ratio), computed by `estimate_bands` on the sample corpus of Latin-script prose.
PROSE_BANDS: Bands = (
    (1, 1.284, 10.0),
    (16, 1.284, 1.688),
    (32, 1.215, 1.372),
    (64, 0.975, 1.301),
    (96, 0.655, 1.208),
    (128, 0.592, 1.102),
    (256, 0.548, 0.840),
    (512, 0.529, 0.733),
    (1_024, 0.483, 0.606),
    (1_536, 0.471, 0.559),
    (2_048, 0.462, 0.536),
    (4_096, 0.442, 0.491),
    (8_192, 0.420, 0.476),
    (16_384, 0.383, 0.482),
    (65_536, 0.343, 0.472),
)

# Fallback bands, wide enough for any Latin-script prose. Used to extend the limits to lengths with too few texts.
_WIDE_BANDS: Bands = (
    (1, 0.50, 10.0),
    (16, 0.50, 2.00),
    (64, 0.50, 1.30),
    (256, 0.36, 0.88),
    (1_024, 0.27, 0.72),
    (4_096, 0.20, 0.66),
    (16_384, 0.16, 0.63),
    (65_536, 0.12, 0.62),
)
_BINS_PER_DOUBLING, _RATIO_STEPS = 4, 1_024
_LEAST_TEXTS, _LEAST_SPREAD = 30, 0.005
# Converts the median absolute deviation (MAD) to a standard deviation, assuming a normal distribution.
_MAD_SCALE = 1.4826


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `evaluate_quality`.

    `bands` lists the minimum and maximum acceptable ratio of compressed to uncompressed size by text or
    chunk length in bytes. Limits are interpolated on log length and held constant outside the listed
    range. `estimate_bands` places them `spreads_below` and `spreads_above` robust standard deviations
    from the median at each length. The defaults are asymmetric because prose ratios are right-skewed.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    bands: Bands = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 1_024
    most_odd_chunk_share: float = 0.3
    spreads_below: float = 3.5
    spreads_above: float = 5.0


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add full-text quality metrics and a pass/fail result to `docs`, without a shuffle.

    - `n_words`: number of words.
    - `word_chars`: number of code points in words.
    - `n_symbols`: number of characters among #*$%&|<>.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs at least twice.
    - `compression_ratio`: compressed size divided by uncompressed size.
    - `odd_chunk_share`: fraction of bytes in chunks whose ratio is outside their band.
    - `base_failed`: whether the text has too few words or too many repeated words.
    - `reject_reason`: the first of too_short, repeated_words, repetitive, incompressible and
      odd_chunks that applies, otherwise null.
    - `kept`: whether `reject_reason` is null.

    Values exactly at a threshold pass. Null text is treated as empty: all counts are 0, the ratio and
    share are null, and it is rejected as too_short. Results depend only on the text and `rules`, so
    duplicate rows get the same result regardless of table size. Empty input returns an empty DataFrame.
    """
    counts = measure_texts(
        _count, ", ".join(f"{name} long" for name in COUNT_COLUMNS), _COUNT_BATCH_BYTES
    )
    compression = measure_texts(
        lambda texts: _compute_compression_metrics(texts, rules),
        "ratio double, side long, odd_share double",
    )
    too_short, too_many_repeats = _check_base_rules(counts, rules)
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(compression["side"] < 0, "repetitive")
        .when(compression["side"] > 0, "incompressible")
        .when(compression["odd_share"] > rules.most_odd_chunk_share, "odd_chunks")
    )
    return docs.withColumns(
        {name: counts[name] for name in COUNT_COLUMNS}
        | {
            "compression_ratio": compression["ratio"],
            "odd_chunk_share": compression["odd_share"],
        }
        | {
            "base_failed": too_short | too_many_repeats,
            "reject_reason": reason,
            "kept": reason.isNull(),
        }
    )


def estimate_bands(docs: DataFrame, rules: QualityRules = QualityRules()) -> Bands:
    """Estimate bands around the median compression ratio at each length.

    Uses all texts that pass the base rules, plus their chunks; most of those texts must be prose.
    Languages that compress very differently, such as those in different scripts, should be calibrated
    and evaluated separately. Texts and chunks are deduplicated, which shuffles one narrow row for each.
    At lengths with too few texts, the limits follow the fallback bands, shifted to match the estimates.
    Raises ValueError if no length bin has enough texts.
    """
    schema = "hash long, size long, ratio double, new_text boolean"
    samples = (
        docs.select("text")
        .mapInArrow(lambda batches: _collect_ratio_samples(batches, rules), schema)
        .distinct()
    )
    length_bin = floor(log2("size") * _BINS_PER_DOUBLING)
    ratio_bin = rint(col("ratio") * _RATIO_STEPS)
    grouped = samples.groupBy(
        length_bin.alias("bin"), (ratio_bin / _RATIO_STEPS).alias("step")
    )
    aggregations = (
        count("*").alias("samples"),
        count_if("new_text").alias("texts"),
        F.sum("size").alias("bytes"),
    )
    histogram = grouped.agg(*aggregations).toArrow().to_pandas()
    bin_stats = [
        _summarize_bin(group)
        for _, group in histogram.groupby("bin")
        if group["texts"].sum() >= _LEAST_TEXTS
    ]
    if not bin_stats:
        raise ValueError(
            f"bands are measured on at least {_LEAST_TEXTS} texts of about one length"
        )
    sizes, medians, spreads = np.transpose(bin_stats)
    medians = _rolling_median(medians)
    spreads = _rolling_median(spreads).clip(min=_LEAST_SPREAD)
    adjustments = (
        medians
        + np.outer([-rules.spreads_below, rules.spreads_above], spreads)
        - _interpolate_limits(sizes, _WIDE_BANDS)
    )
    lengths = np.union1d(sizes, [length for length, _, _ in _WIDE_BANDS])
    limits = _interpolate_limits(lengths, _WIDE_BANDS) + _interpolate_limits(
        lengths, tuple(zip(sizes, *adjustments))
    )
    return tuple(zip(lengths.tolist(), *limits.tolist()))


def _check_base_rules(
    counts: Column | dict[str, np.ndarray], rules: QualityRules
) -> tuple:
    """Return two failure flags per text: too few words, and too many repeated words."""
    n_words = counts["n_words"]
    return (
        n_words < rules.least_words,
        100 * counts["n_repeat_words"] > rules.most_repeated_percent * n_words,
    )


def _collect_ratio_samples(
    batches: Iterable[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches, _COUNT_BATCH_BYTES):
        too_short, too_many_repeats = _check_base_rules(_count(batch["text"]), rules)
        data, offsets = flatten_bytes(
            batch["text"].filter(~(too_short | too_many_repeats))
        )
        chunk_counts, chunk_offsets = _split_into_chunks(offsets, rules)
        # A text's full-size chunks share a length bin, so only the first counts towards that bin's text count.
        is_new_text = (np.diff(chunk_offsets) < rules.chunk_bytes) | np.isin(
            chunk_offsets[:-1], offsets
        )
        for span_offsets, is_new in (
            (offsets, np.ones(len(chunk_counts), bool)),
            (chunk_offsets, is_new_text),
        ):
            hashes = hash_spans(data, span_offsets[:-1], np.diff(span_offsets)).view(
                np.int64
            )
            ratios = _compute_compression_ratios(data, span_offsets, rules)
            yield pa.record_batch(
                {
                    "hash": hashes,
                    "size": np.diff(span_offsets),
                    "ratio": ratios,
                    "new_text": is_new,
                }
            )


def _summarize_bin(histogram: pd.DataFrame) -> tuple[float, float, float]:
    """Return the mean size, median ratio and scaled MAD of the ratios for one length bin."""

    def weighted_median(values: pd.Series) -> float:
        return np.quantile(
            values.to_numpy(),
            0.5,
            weights=histogram["samples"].to_numpy(),
            method="inverted_cdf",
        )

    median_ratio = weighted_median(histogram["step"])
    spread = _MAD_SCALE * weighted_median((histogram["step"] - median_ratio).abs())
    return histogram["bytes"].sum() / histogram["samples"].sum(), median_ratio, spread


def _rolling_median(values: np.ndarray) -> np.ndarray:
    """Smooth with a five-bin rolling median so that near-duplicates of one text cannot dominate the band at their length."""
    return np.median(
        np.lib.stride_tricks.sliding_window_view(np.pad(values, 2, mode="edge"), 5),
        axis=1,
    )


def _compute_compression_metrics(
    texts: pa.Array, rules: QualityRules
) -> dict[str, np.ndarray | pa.Array]:
    data, offsets = flatten_bytes(texts)
    sizes = np.diff(offsets)
    chunk_counts, chunk_offsets = _split_into_chunks(offsets, rules)
    ratio, side = _compare_to_band(data, offsets, rules)
    _, chunk_side = _compare_to_band(data, chunk_offsets, rules)
    outlier_fraction = sum_runs(
        np.diff(chunk_offsets) * (chunk_side != 0), lengths_to_offsets(chunk_counts)
    ) / np.maximum(sizes, 1)
    return {
        "ratio": pa.array(ratio, mask=sizes == 0),
        "side": side,
        "odd_share": pa.array(outlier_fraction, mask=sizes == 0),
    }


def _split_into_chunks(
    offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk count per text and the byte offsets of all chunks."""
    chunk_counts = -(-np.diff(offsets) // rules.chunk_bytes)
    starts = np.repeat(offsets[:-1], chunk_counts) + rules.chunk_bytes * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return chunk_counts, np.append(starts, offsets[-1])


def _compare_to_band(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's compression ratio, and -1, 0 or 1 for below, within or above the band for its length."""
    ratio = _compute_compression_ratios(data, offsets, rules)
    min_ratio, max_ratio = _interpolate_limits(
        np.maximum(np.diff(offsets), 1), rules.bands
    )
    return ratio, (ratio > max_ratio).astype(np.int64) - (ratio < min_ratio)


def _compute_compression_ratios(
    data: np.ndarray, offsets: np.ndarray, rules: QualityRules
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    view = memoryview(data)
    sizes = np.maximum(np.diff(offsets), 1)
    return (
        np.array(
            [
                len(compress(view[start:end]))
                for start, end in pairwise(offsets.tolist())
            ]
        )
        / sizes
    )


def _interpolate_limits(sizes: np.ndarray, bands: Bands) -> np.ndarray:
    lengths, *limits = np.transpose(bands)
    return np.stack(
        [np.interp(np.log(sizes), np.log(lengths), limit) for limit in limits]
    )


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    words = split_words(data, offsets)
    lines = split_words(data, offsets, b"\n")
    has_word = (
        np.diff(np.searchsorted(words.starts, np.append(lines.starts, len(data)))) > 0
    )
    trigram_starts, trigram_hashes, trigram_offsets = extract_word_ngrams(
        words, (0, 1, 2)
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[
        trigram_starts[
            _salt_hashes_by_text(trigram_hashes, trigram_offsets).duplicated(
                keep=False
            ),
            None,
        ]
        + np.arange(3)
    ] = True
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": sum_runs(
            ~is_one_of(data, WHITE_SPACE + _UTF8_CONTINUATIONS), offsets
        ),
        "n_symbols": sum_runs(is_one_of(data, _SYMBOLS), offsets),
        "n_dup_lines": sum_runs(
            _salt_hashes_by_text(lines.hashes, lines.bounds).duplicated() & has_word,
            lines.bounds,
        ),
        "n_repeat_words": sum_runs(is_repeated, words.bounds),
    }


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> pd.Index:
    """Salt each hash with its text's index so that duplicates are only detected within a text."""
    return pd.Index(
        hashes + offsets_to_run_ids(offsets).astype(np.uint64) * HASH_MULTIPLIER
    )
