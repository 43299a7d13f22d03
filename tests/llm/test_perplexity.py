import math
import random
import re
from collections import Counter, defaultdict

import pytest

from sitetally.llm import kneser_ney, perplexity
from sitetally.llm.kneser_ney import train_trigrams
from sitetally.llm.perplexity import apply_perplexity_threshold, score_perplexity
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows, settings

EDGE, UNKNOWN = " edge ", " unknown "


class ReferenceKneserNey:
    """Dictionary-based reference implementation of the published Kneser-Ney recursion."""

    def __init__(self, texts: list[str | None]) -> None:
        self.known = {word for text in texts for word in words_of(text)}
        self.followers = defaultdict(Counter)
        self.discounts = {}
        ngram_counts = Counter(
            ngram for text in texts if words_of(text) for ngram in self.trigrams(text)
        )
        for context_length in (2, 1, 0):
            for ngram, count in ngram_counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            scale = n[1] / (n[1] + 2 * n[2])
            self.discounts[context_length] = [
                0,
                *(k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            if min(self.discounts[context_length][1:]) <= 0:
                self.discounts[context_length] = [0, 0.5, 1, 1.5]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def trigrams(self, text: str) -> list[tuple]:
        words = [
            EDGE,
            EDGE,
            *(word if word in self.known else UNKNOWN for word in words_of(text)),
            EDGE,
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, context: tuple, word: str) -> float:
        lower_order_prob = (
            self.probability(context[1:], word)
            if context
            else 1 / (len(self.known) + 2)
        )
        counts = self.followers.get(context)
        discounts = self.discounts[len(context)]
        if not counts:
            return lower_order_prob
        backoff_mass = sum(discounts[min(count, 3)] for count in counts.values())
        return (
            counts[word]
            - discounts[min(counts[word], 3)]
            + backoff_mass * lower_order_prob
        ) / counts.total()

    def perplexity(self, text: str | None) -> float | None:
        if not words_of(text):
            return None
        ngram_counts = Counter(self.trigrams(text))
        probs = {ngram: self.probability(ngram[:2], ngram[2]) for ngram in ngram_counts}
        return math.exp(
            -sum(
                count * math.log(probs[ngram]) for ngram, count in ngram_counts.items()
            )
            / ngram_counts.total()
        )


def generate_zipf_text(seed: object, n_words: int) -> str:
    rng = random.Random(f"{seed}")
    return " ".join(f"w{int(rng.paretovariate(0.4))}" for _ in range(n_words))


@pytest.mark.parametrize("broadcast_words", [500_000, 40, 0])
def test_perplexities_match_reference(spark, monkeypatch, broadcast_words):
    monkeypatch.setattr(kneser_ney, "_SHARD_TOKENS", 500)
    monkeypatch.setattr(perplexity, "_LANE_BYTES", 5000)
    training_texts = [
        *(generate_zipf_text(n, 5 * n) for n in range(50)),
        *EDGE_CASE_TEXTS,
        "x",
        generate_zipf_text(9, 45),
    ]
    reference_model = ReferenceKneserNey(training_texts)
    texts = [
        *training_texts[:9],
        *EDGE_CASE_TEXTS,
        *(generate_zipf_text(-n, n) for n in range(30)),
        "w1 w2 W3 " * 30_000,
    ]
    rows = [*enumerate(texts), (5, texts[5]), (5, "same id"), (None, "no id")]
    with settings(
        spark, AT_SCALE_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    ):
        model = train_trigrams(
            create_documents_df(spark, enumerate(training_texts)),
            broadcast_words=broadcast_words,
        )
        scored_df = score_perplexity(create_documents_df(spark, rows), model, passes=2)
    expected_df = create_df(
        spark,
        [(doc_id, reference_model.perplexity(text)) for doc_id, text in rows],
        "doc_id long, value double",
    )
    assert model.shard_count > 8
    assert (
        len(reference_model.known) > 40 and len(model.lexicon.words) <= broadcast_words
    )
    assert collect_sorted_rows(scored_df, "doc_id", "perplexity") == [
        pytest.approx(row) for row in collect_sorted_rows(expected_df)
    ]
    assert_keeps_columns(apply_perplexity_threshold(scored_df))


@pytest.mark.parametrize("lane_bytes", [32 << 20, 3000])
def test_scoring_pass_shuffles_positions_and_sums_but_not_model(
    spark, monkeypatch, lane_bytes
):
    plans, original_score = [], perplexity._score

    def score_and_capture_plan(*args):
        (scored_df := original_score(*args)).collect()
        plans.append(
            scored_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .split("== Initial Plan ==")[0]
        )
        return scored_df

    monkeypatch.setattr(kneser_ney, "_SHARD_TOKENS", 20_000)
    monkeypatch.setattr(perplexity, "_LANE_BYTES", lane_bytes)
    monkeypatch.setattr(perplexity, "_score", score_and_capture_plan)
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 100)) for n in range(99)]
    )
    score_perplexity(docs_df, train_trigrams(docs_df), passes=1)
    (plan,) = plans
    # The shuffle on doc_id comes from repartitioning the test input.
    assert sorted(re.findall(r"Exchange hashpartitioning\((\w+)", plan)) == [
        "block",
        "doc_id",
        "shard",
    ]
    assert "Bucketed: true" in plan
    assert not spark.catalog.listTables()


def test_duplicate_and_blank_blocks_do_not_affect_perplexity(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 60)) for n in range(6)]
    ).coalesce(1)
    model = train_trigrams(docs_df.filter("doc_id < 4"))
    baseline = collect_sorted_rows(
        score_perplexity(docs_df, model, passes=1), "doc_id", "perplexity"
    )
    blank_df = create_documents_df(spark, [(8, None), (9, " ")]).coalesce(1)
    with settings(spark, {"spark.sql.unionOutputPartitioning": "false"}):
        scored_df = score_perplexity(
            docs_df.union(docs_df).union(docs_df.filter("doc_id = 0")).union(blank_df),
            model,
            passes=1,
        )
    assert collect_sorted_rows(scored_df, "doc_id", "perplexity") == [
        *sorted(2 * baseline + baseline[:1]),
        (8, None),
        (9, None),
    ]


def test_large_vocabulary_model_distinguishes_singleton_from_unseen_phrases(spark):
    training_rows = [
        (n, " ".join(f"w{n}.{pos}" for pos in range(1000))) for n in range(1100)
    ]
    phrase = words_of(training_rows[7][1])[:50]
    texts = [
        " ".join(words) for words in (phrase, reversed(phrase), map(str.upper, phrase))
    ]
    scored_df = score_perplexity(
        create_documents_df(spark, enumerate(texts)),
        train_trigrams(create_documents_df(spark, training_rows)),
        passes=1,
    )
    (_, seen_ppl), (_, reversed_ppl), (_, unseen_ppl) = collect_sorted_rows(
        scored_df, "doc_id", "perplexity"
    )
    assert seen_ppl < 2 and min(reversed_ppl, unseen_ppl) > 1_000_000


def test_corrupted_text_has_higher_perplexity_than_unseen_prose_in_same_language(spark):
    languages = ("north", "east")
    model = train_trigrams(
        create_documents_df(
            spark,
            [(n, generate_text(n, 300, languages[n % 9 == 0])) for n in range(90)],
        )
    )
    clean_rows = [
        (n, generate_text(("unseen", n), 80, lang), lang)
        for lang in languages
        for n in range(18)
    ]
    # Synthetic data: deliberately corrupted prose.
    corrupted_rows = [
        (-1, corrupt(generate_text(0, 80, lang)), lang)
        for lang in languages
        for corrupt in (str.upper, "#".join)
    ]
    result_df = apply_perplexity_threshold(
        score_perplexity(
            create_documents_df(spark, clean_rows + corrupted_rows), model, passes=1
        ),
        quantile=0.9,
    )
    assert collect_sorted_rows(result_df.filter("NOT kept"), "doc_id") == [(-1,)] * 4


def test_thresholds_are_quantiles_per_language_and_keep_ties(spark):
    perplexities_by_lang = {
        "a": [10, 20, 30, 40],
        "b": [5, 7, 7, 7, 900],
        None: [100, 200, None],
        "silent": [None],
    }
    rows = [
        (lang, value)
        for lang, values in perplexities_by_lang.items()
        for value in values
    ]
    result_df = apply_perplexity_threshold(
        create_df(spark, rows, "lang string, perplexity double"), quantile=0.5
    )
    assert set(collect_sorted_rows(result_df, "lang", "threshold")) == {
        ("a", 20),
        ("b", 7),
        (None, 100),
        ("silent", None),
    }
    assert [
        value
        for (value,) in collect_sorted_rows(result_df.filter("kept"), "perplexity")
    ] == [5, 7, 7, 7, 10, 20, 100]


def test_handles_empty_inputs(spark):
    model = train_trigrams(create_documents_df(spark, []))
    assert collect_sorted_rows(
        score_perplexity(
            create_documents_df(spark, [(1, "any text")]), model, passes=1
        ),
        "perplexity",
    ) == [(2.0,)]
    assert (
        collect_sorted_rows(
            apply_perplexity_threshold(
                score_perplexity(create_documents_df(spark, []), model, passes=1)
            )
        )
        == []
    )
