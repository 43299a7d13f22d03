import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import array, lit, xxhash64

from sitetally.llm.toxicity import Feature, FtrlConfig, score_toxicity, train_toxicity
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows, settings

LABELS_SCHEMA = "doc_id long, toxic int"

# Synthetic phrases: one word that is toxic on its own, and two that are toxic only as a bigram or one-gap skip-gram.
TOXIC_PHRASES = ["«GRONK»,", "blip zarg", "blip {} zarg"]


def generate_labeled_example(doc_id: int) -> tuple[int, str, int]:
    rng = random.Random(doc_id)
    words = [*generate_text(doc_id, rng.randint(20, 80)).split(), "blip"]
    is_toxic = doc_id % 3 == 0
    if is_toxic:
        words.insert(
            rng.randrange(len(words)), rng.choice(TOXIC_PHRASES).format(doc_id)
        )
    return doc_id, " ".join(["zarg", *words]), int(is_toxic)


def test_distributed_training_learns_unigrams_bigrams_and_skip_grams(spark):
    examples = [generate_labeled_example(doc_id) for doc_id in range(1800)]
    labels = [(doc_id, label) for doc_id, _, label in examples[:1500]] + [
        (None, 1),
        (1, None),
        (0, 0),
        (-1, 1),
    ]
    rows = [row[:2] for row in examples]
    model = train_toxicity(
        create_documents_df(spark, rows + rows[:9]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert len(model.weights) < 1000

    held_out = [
        *examples[1500:],
        (None, f"{generate_text(0, 60)} " * 1000 + "gronk", 1),
        *((7, text, 0) for text in EDGE_CASE_TEXTS),
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, [row[:2] for row in held_out]), model
    )
    assert_keeps_columns(scored_df)
    predictions = {
        text: (score, predicted)
        for text, score, predicted in collect_sorted_rows(
            scored_df, "text", "score", "predicted"
        )
    }
    assert [predictions[text][1] for _, text, _ in held_out] == [
        label for *_, label in held_out
    ]
    assert predictions[None] == predictions[""] and 0 < predictions[None][0] < 0.5


def test_weight_updates_match_published_ftrl_algorithm(spark):
    """With a single one-word example, the word weight and the intercept receive identical updates."""
    ftrl = FtrlConfig(
        features=(Feature((0,), 10, 1.0),),
        alpha=0.7,
        beta=0.9,
        l1=0.6,
        l2=0.2,
        epochs=9,
    )
    z = n = 0.0
    for _ in range(ftrl.epochs + 1):
        thresholded_z = z - math.copysign(ftrl.l1, z) if abs(z) > ftrl.l1 else 0
        weight = -thresholded_z / ((ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2)
        gradient = 1 / (1 + math.exp(-2 * weight)) - 1
        z += (
            gradient - (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.alpha * weight
        )
        n += gradient**2
    docs_df = create_documents_df(spark, [(1, "gronk"), (2, "gronk")])
    labels_df = create_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    assert train_toxicity(
        docs_df, labels_df, most_examples=1, ftrl=ftrl
    ).weights == pytest.approx([weight] * 2, rel=1e-5)


def reference_features(text: str) -> dict[tuple, float]:
    words = text.split()
    base_features = [
        ("intercept",),
        *(("word", word) for word in words),
        *(("stem", word[:4]) for word in words),
    ]
    pair_features = [(gap, *pair) for gap in (1, 2) for pair in zip(words, words[gap:])]
    return dict.fromkeys(base_features, 1.0) | dict.fromkeys(pair_features, 0.5)


def reference_weight(z: float, n: float, ftrl: FtrlConfig) -> float:
    thresholded_z = z - math.copysign(ftrl.l1, z) if abs(z) > ftrl.l1 else 0
    return -thresholded_z / ((ftrl.beta + math.sqrt(n)) / ftrl.alpha + ftrl.l2)


def reference_score(text: str, z: dict, n: dict, ftrl: FtrlConfig) -> float:
    margin = sum(
        value * reference_weight(z[feature], n[feature], ftrl)
        for feature, value in reference_features(text).items()
    )
    return 1 / (1 + math.exp(-margin))


def reference_ftrl_state(
    examples: list[tuple[str, int, list[int]]], ftrl: FtrlConfig
) -> tuple[dict, dict]:
    """Return the FTRL accumulators `z` and `n` after training on (text, label, per-epoch shuffle keys) examples."""
    z, n = defaultdict(float), defaultdict(float)
    doc_frequencies = Counter(
        feature for text, *_ in examples for feature in reference_features(text)
    )
    for epoch in range(ftrl.epochs):
        active_features = [
            feature
            for feature in z
            if abs(z[feature]) + math.sqrt(n[feature]) > ftrl.l1
        ]
        initial_z, initial_n = (
            defaultdict(float, {feature: sums[feature] for feature in active_features})
            for sums in (z, n)
        )
        learners = [(initial_z.copy(), initial_n.copy()) for _ in range(ftrl.learners)]
        for text, label, shuffle_keys in sorted(
            examples, key=lambda example: example[2][epoch]
        ):
            local_z, local_n = learners[shuffle_keys[epoch] % ftrl.learners]
            error = reference_score(text, local_z, local_n, ftrl) - label
            for feature, value in reference_features(text).items():
                updated_n = local_n[feature] + (error * value) ** 2
                sigma = (
                    math.sqrt(updated_n) - math.sqrt(local_n[feature])
                ) / ftrl.alpha
                local_z[feature] += error * value - sigma * reference_weight(
                    local_z[feature], local_n[feature], ftrl
                )
                local_n[feature] = updated_n
        for feature, count in doc_frequencies.items():
            divisor = min(max(count / ftrl.rare, 1), ftrl.learners)
            z[feature] += (
                sum(local_z[feature] - initial_z[feature] for local_z, _ in learners)
                / divisor
            )
            n[feature] += (
                sum(local_n[feature] - initial_n[feature] for _, local_n in learners)
                / divisor
            )
    return z, n


@pytest.mark.parametrize(
    ("partitions", "overrides"),
    [(1, {"spark.sql.shuffle.partitions": "1"}), (8, AT_SCALE_CONF)],
)
def test_scores_match_reference_regardless_of_partitioning(
    spark, partitions, overrides
):
    ftrl = FtrlConfig(alpha=0.5, l1=1.0, l2=0.1, epochs=3)
    rng = random.Random(0)
    words = generate_text(0, 14).split()
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(120)]
    rows = [
        (doc_id, " ".join(rng.sample(words, 6) + ["gronk"] * label))
        for doc_id, label in labels
    ]
    docs_df = create_documents_df(spark, rows, partitions)
    shuffle_keys_col = array(
        *(xxhash64("doc_id", "text", lit(epoch)) for epoch in range(ftrl.epochs))
    ).alias("turns")
    keyed_rows = collect_sorted_rows(docs_df.select("doc_id", "text", shuffle_keys_col))
    z, n = reference_ftrl_state(
        [
            (text, labels[doc_id][1], shuffle_keys)
            for doc_id, text, shuffle_keys in keyed_rows[:100]
        ],
        ftrl,
    )
    with settings(spark, overrides):
        scored_df = score_toxicity(
            docs_df,
            train_toxicity(
                docs_df, create_df(spark, labels[:100], LABELS_SCHEMA), ftrl=ftrl
            ),
        )
    expected = [
        (doc_id, pytest.approx(reference_score(text, z, n, ftrl), abs=1e-4))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(scored_df, "doc_id", "score") == expected


def test_gradients_summed_across_learners_exceed_l1_threshold(spark):
    """Each of the six examples has a gradient magnitude of about 0.5, and no learner gets the five needed to exceed L1."""
    ftrl = FtrlConfig(features=(Feature((0,), 10, 1.0),), l1=2.4, epochs=1)
    docs_df = create_documents_df(spark, [(n, "gronk") for n in range(6)])
    labels_df = create_df(spark, [(n, 1) for n in range(6)], LABELS_SCHEMA)
    weight = reference_weight(-6 * 0.5, 6 * 0.25, ftrl)
    assert train_toxicity(docs_df, labels_df, ftrl=ftrl).weights == pytest.approx(
        [weight] * 2, rel=1e-5
    )


def test_empty_tables(spark):
    model = train_toxicity(
        create_documents_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_sorted_rows(
        score_toxicity(create_documents_df(spark, [(1, "any text")]), model), "score"
    ) == [(0.5,)]
    assert (
        collect_sorted_rows(score_toxicity(create_documents_df(spark, []), model)) == []
    )
