"""Logistic regression toxicity classifier trained with FTRL-proximal (McMahan et al. 2013).

Features are presence indicators for hashed words, stems, bigrams and skip-grams. Each coordinate
has its own learning rate, and L1 regularization keeps a weight at exactly zero until its
accumulated gradient exceeds the L1 threshold.

Each epoch reshuffles the examples across a fixed number of learners (one task each), which all
start from the same state. Their accumulator updates are then merged. Updates to rare coordinates
are summed, so that gradients spread across learners can jointly exceed the L1 threshold. Updates to
frequent coordinates are averaged, since each learner has already applied the full correction.
Weights are derived only from the merged state and do not depend on the cluster or input partitioning.

The state is sharded. Learners receive only the *active* coordinates, whose accumulated gradient
exceeds the L1 threshold or is within their gradients' L2 norm of it. All others have zero weight.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from sitetally.llm.arrays import (
    flatten_bytes,
    chunk_batches,
    decode_runs,
    offsets_to_run_ids,
    sum_runs,
)
from sitetally.llm.cells import compress_array, decompress_array
from sitetally.llm.frames import measure_texts, share, store
from sitetally.llm.words import split_words, extract_word_ngrams
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope
from sitetally.sinks.tables import create_empty_df

_SEPARATORS = bytes(
    byte for byte in range(128) if chr(byte) not in string.ascii_letters + string.digits
)
_OTHER_SEPARATORS = r"[^\x00-\x7F\pL\pN\pM]"
_PORTION_BYTES = 256 << 10
_SHARD_COORDINATES = 1 << 18

# Per-coordinate FTRL accumulators: `evidence` is z (gradient sum with proximal adjustment), `squares` is n (sum of squared gradients).
_STATE_DTYPE = np.dtype(
    [("coordinate", "<i4"), ("evidence", "<f4"), ("squares", "<f4")]
)
# One learner's accumulator deltas and the number of examples that contributed to them.
_UPDATE_DTYPE = np.dtype([*_STATE_DTYPE.descr, ("examples", "<u2")])
_SHARD_SCHEMA = "shard long, state binary, live binary"


class Feature(NamedTuple):
    """An n-gram pattern of word offsets, hashed into its own 2 ** bits coordinates and set to `value` when present.

    With `stem_bytes`, words are truncated to that many bytes so that unseen inflections still match.
    """

    offsets: tuple[int, ...]
    bits: int
    value: float
    stem_bytes: int | None = None


@dataclass(frozen=True)
class FtrlConfig:
    """Training hyperparameters. The per-coordinate learning rate is alpha / (beta + sqrt(sum of squared gradients)).

    Learner updates are summed for coordinates seen in at most `rare` examples. Above that, the sum is
    scaled down to the equivalent of `rare` examples, but never below the mean across learners.
    """

    features: tuple[Feature, ...] = (
        Feature((0,), 23, 1.0),
        Feature((0,), 22, 1.0, stem_bytes=4),
        Feature((0, 1), 20, 0.5),
        Feature((0, 2), 20, 0.5),
    )
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 0.0
    epochs: int = 6
    learners: int = 8
    rare: int = 8

    def weights(self, z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        thresholded_z = z - np.clip(z, -self.l1, self.l1)
        return -thresholded_z / ((self.beta + sqrt_n) / self.alpha + self.l2)


class ToxicityModel(NamedTuple):
    """The non-zero weights, premultiplied by their feature values. Coordinate 0 is the intercept."""

    features: tuple[Feature, ...]
    coordinates: pd.Index
    weights: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    most_examples: int = 100_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> ToxicityModel:
    """Train on the full texts of at most `most_examples` labelled ids, sampled by id hash.

    `labels` has `doc_id` and `toxic` (0 or 1). Labels with a null in either column are ignored, and an id
    with conflicting labels is treated as toxic. Duplicate rows count once, and null text is treated as empty.
    The model has at most one weight per coordinate of `ftrl.features`, and none if there are no examples.
    """
    spark = docs.sparkSession
    with scratch_scope(spark):
        valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
        doc_labels = store(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        # Downsample first so that the per-task candidates for the limit do not add up to the full label set.
        sample_key = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
        candidate_labels = doc_labels.where(
            sample_key * doc_labels.count() < 2 * most_examples + 100
        )
        sampled_labels = broadcast(
            candidate_labels.orderBy(sample_key).limit(most_examples)
        )
        examples = store(
            docs.select("doc_id", "text").join(sampled_labels, "doc_id").distinct()
        )
        state = _collect_active_state(_train_epochs(ftrl.epochs, examples, ftrl))
    state = state[np.abs(state["evidence"]) > ftrl.l1]
    values = _values(ftrl.features)[
        np.searchsorted(_feature_offsets(ftrl.features), state["coordinate"], "right")
    ]
    weights = ftrl.weights(state["evidence"], np.sqrt(state["squares"])) * values
    return ToxicityModel(
        ftrl.features,
        pd.Index(state["coordinate"].astype(np.int64)),
        weights.astype(np.float64),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (the probability that the text is toxic) and `predicted` (1 if score >= 0.5, else 0) to `docs`.

    The score depends only on the full text, so duplicate rows score the same. Words are lowercased
    runs of letters and digits. Null or empty text gets the intercept-only score, and a model without
    weights scores 0.5. Empty input yields empty output. No shuffle is required.
    """
    broadcast_model = share(docs.sparkSession, model)
    score = measure_texts(
        lambda texts: {"score": _score(texts, broadcast_model.value)},
        "score double",
        _PORTION_BYTES,
    )["score"]
    return docs.withColumns({"score": score, "predicted": (score >= 0.5).cast("int")})


def _score(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    coordinates, offsets = _extract_features(texts, model.features)
    weights = np.append(model.weights, 0.0)[model.coordinates.get_indexer(coordinates)]
    return _sigmoid(sum_runs(weights, offsets))


def _train_epochs(epochs: int, examples: DataFrame, ftrl: FtrlConfig) -> DataFrame:
    """Train and return the state shards, with active coordinates copied to `live`. Intermediate states are freed."""
    spark = examples.sparkSession
    if not epochs:
        return create_empty_df(spark, _SHARD_SCHEMA)
    output_dir = create_scratch_folder(spark)
    with scratch_scope(spark):
        previous_shards = _train_epochs(epochs - 1, examples, ftrl)
        active_state = share(spark, _collect_active_state(previous_shards))
        hashed = examples.select(
            "text", "toxic", xxhash64("doc_id", "text", lit(epochs - 1)).alias("turn")
        )
        partitioned = hashed.repartitionById(
            ftrl.learners, pmod("turn", lit(ftrl.learners)).cast("int")
        )
        updates = partitioned.sortWithinPartitions("turn").mapInArrow(
            lambda batches: _train_partition(batches, active_state.value, ftrl),
            "shard long, changes binary",
        )
        cogrouped = (
            previous_shards.drop("live")
            .groupBy("shard")
            .cogroup(updates.groupBy("shard"))
        )
        return store(
            cogrouped.applyInArrow(
                lambda shard, cells: _merge_updates(shard, cells, ftrl), _SHARD_SCHEMA
            ),
            output_dir,
        )


def _collect_active_state(shards: DataFrame) -> np.ndarray:
    return decode_runs(
        shards.select("shard", "live").toArrow().sort_by("shard")["live"], _STATE_DTYPE
    )[0]


def _train_partition(
    batches: Iterable[pa.RecordBatch], state: np.ndarray, ftrl: FtrlConfig
) -> Iterator[pa.RecordBatch]:
    """Run one learner for one epoch. Examples are streamed, so memory scales with the feature space, not the data."""
    feature_offsets = _feature_offsets(ftrl.features)
    values = _values(ftrl.features)
    z, n, example_counts = np.zeros((3, feature_offsets[-1]), np.float32)
    z[state["coordinate"]], n[state["coordinate"]] = state["evidence"], state["squares"]
    for batch in chunk_batches(batches, _PORTION_BYTES):
        coordinates, offsets = _extract_features(batch["text"], ftrl.features)
        np.add.at(example_counts, coordinates, np.float32(1))
        row_values = np.split(
            values[np.searchsorted(feature_offsets, coordinates, "right")],
            offsets[1:-1],
        )
        for indices, x, label in zip(
            np.split(coordinates, offsets[1:-1]), row_values, batch["toxic"].to_pylist()
        ):
            old_z, old_n = z[indices], n[indices]
            weights = ftrl.weights(old_z, sqrt_n := np.sqrt(old_n))
            gradient = (_sigmoid((weights * x).sum()) - label) * x
            n[indices] = new_n = old_n + gradient**2
            z[indices] = (
                old_z + gradient - (np.sqrt(new_n) - sqrt_n) / ftrl.alpha * weights
            )
    z[state["coordinate"]] -= state["evidence"]
    n[state["coordinate"]] -= state["squares"]
    for shard, start in enumerate(range(0, len(example_counts), _SHARD_COORDINATES)):
        if len(
            seen := start
            + np.flatnonzero(example_counts[start : start + _SHARD_COORDINATES] > 0)
        ):
            updates = np.rec.fromarrays(
                [seen, z[seen], n[seen], example_counts[seen].clip(max=0xFFFF)],
                _UPDATE_DTYPE,
            )
            yield pa.record_batch(
                {"shard": [shard], "changes": [compress_array(np.asarray(updates))]}
            )


def _merge_updates(shard: pa.Table, cells: pa.Table, ftrl: FtrlConfig) -> pa.Table:
    updates = np.concatenate(
        [decompress_array(cell, _UPDATE_DTYPE) for cell in cells["changes"].to_pylist()]
    )
    start = updates["coordinate"].min()
    z, n, example_counts = (
        np.bincount(updates["coordinate"] - start, updates[field])
        for field in _UPDATE_DTYPE.names[1:]
    )
    seen = np.flatnonzero(example_counts > 0)
    divisor = np.clip(example_counts[seen] / ftrl.rare, 1, ftrl.learners)
    state = np.asarray(
        np.rec.fromarrays(
            [start + seen, z[seen] / divisor, n[seen] / divisor], _STATE_DTYPE
        )
    )
    # Every epoch sees the same coordinates, so the old and new state arrays are aligned.
    for previous_state in (
        decompress_array(compressed, _STATE_DTYPE)
        for compressed in shard["state"].to_pylist()
    ):
        state["evidence"] += previous_state["evidence"]
        state["squares"] += previous_state["squares"]
    active_state = state[
        np.abs(state["evidence"]) + np.sqrt(state["squares"]) > ftrl.l1
    ]
    return pa.table(
        {
            "shard": cells["shard"][:1],
            "state": [compress_array(state)],
            "live": [active_state.tobytes()],
        }
    )


def _extract_features(
    texts: pa.Array, features: tuple[Feature, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct coordinates, including the intercept, and the per-text offsets into them."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _OTHER_SEPARATORS, " ")
    )
    words = {
        size: split_words(*flatten_bytes(normalized), _SEPARATORS, size)
        for size in {f.stem_bytes for f in features}
    }
    pair_chunks = [np.arange(len(texts)) << 32]
    for feature, start in zip(features, _feature_offsets(features)):
        _, hashes, offsets = extract_word_ngrams(
            words[feature.stem_bytes], feature.offsets
        )
        pair_chunks.append(
            (offsets_to_run_ids(offsets) << 32)
            + start
            + (hashes >> (64 - feature.bits)).astype(np.int64)
        )
    pairs = np.sort(np.concatenate(pair_chunks))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])]
    return pairs & 0xFFFFFFFF, np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)


def _feature_offsets(features: tuple[Feature, ...]) -> np.ndarray:
    """Return each feature's first coordinate, followed by the total coordinate count."""
    return np.cumsum([1, *(1 << feature.bits for feature in features)])


def _values(features: tuple[Feature, ...]) -> np.ndarray:
    """Return the intercept's input value, followed by each feature's value."""
    return np.array([1.0, *(feature.value for feature in features)], np.float32)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
