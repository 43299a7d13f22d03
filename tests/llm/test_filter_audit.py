import random
import re
from collections import Counter
from itertools import permutations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings
from pyspark.sql.functions import col

from sitetally.llm import queries, transducer
from sitetally.llm.filter_audit import (
    FAILURE_COLUMNS,
    apply_filters,
    audit_filter_orders,
)
from sitetally.llm.transducer import Transducer
from sitetally.statements import build_statement
from tests.llm.corpus import (
    AT_SCALE_CONF,
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import assert_results_equal, create_df, collect_sorted_rows, settings

SYMBOLS = "#$%&*|"


def reference_counts(text: str | None) -> tuple[int, ...]:
    text, words = text or "", words_of(text)
    return (
        len(words),
        len(set(words)),
        len(re.findall("[A-Z]", text)),
        len(text),
        sum(map(text.count, SYMBOLS)),
    )


def count_with_transducer(texts: list) -> list[tuple]:
    return list(zip(*Transducer(SYMBOLS).count(pa.array(texts, pa.string())).values()))


@hypothesis_settings(deadline=None)
@given(
    strategies.lists(
        strategies.none()
        | strategies.text("aZ#é€🦔\x00\x85\xa0 \t\n\v\f\r\x1c", max_size=200)
    )
)
def test_transducer_counts_match_reference_implementation(texts):
    assert count_with_transducer(texts) == [reference_counts(text) for text in texts]


def test_distinct_word_count_is_exact_when_all_hashes_collide(monkeypatch):
    monkeypatch.setattr(transducer, "scramble", np.zeros_like)
    texts = [
        generate_text(0, 150),
        generate_text(0, 150),
        "ab a abc ab b",
        *EDGE_CASE_TEXTS,
    ]
    assert count_with_transducer(texts) == [reference_counts(text) for text in texts]


def test_invalid_utf8_does_not_affect_next_text():
    # Synthetic input: a truncated multi-byte sequence, then continuation bytes without a leading byte.
    counts = Transducer(SYMBOLS).count(pa.array([b"a \xf0\x9f", b"\x80\x80 A"]))
    assert [
        counts[name].tolist() for name in ("n_words", "n_code_points", "n_capitals")
    ] == [[2, 2], [3, 4], [0, 1]]


@pytest.mark.parametrize("overrides", [{}, AT_SCALE_CONF])
def test_filters_handle_boundary_values_and_edge_case_rows(spark, overrides):
    words = [f"w{i:03d}" for i in range(200)]
    valid_text = " ".join(words) + " "
    long_text = " ".join(map(str, range(150_000)))
    cases = [
        (1, valid_text, ""),
        (2, " ".join(words[1:]), "A"),
        (3, " ".join(words[:100] * 2), ""),
        (4, " ".join(words[:100] * 2 + words[:1]), "B"),
        (5, valid_text.replace("w", "W", 20), ""),
        (6, valid_text.replace("w", "W", 21), "C"),
        (7, valid_text.replace("w", "É"), ""),
        (8, f"{long_text} |", "D"),
        (9, long_text, ""),
        (9, long_text, ""),
        (10, f"{long_text} |", "DE"),
        (11, None, "A"),
        (12, "", "AE"),
        (None, valid_text, ""),
        *((n, valid_text, "E") for n in range(100, 400)),
    ]
    with settings(spark, overrides):
        flagged_df = apply_filters(
            create_documents_df(spark, [case[:2] for case in cases])
        )
        rows = collect_sorted_rows(flagged_df, "doc_id", *FAILURE_COLUMNS)
    actual = [
        (doc_id, "".join(name * failed for name, failed in zip("ABCDE", flags)))
        for doc_id, *flags in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, failed_filters) for doc_id, _, failed_filters in cases
    )
    assert_keeps_columns(flagged_df)


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["x", "y", None]), *rng.choices([True, False, False, None], k=5))
        for _ in range(300)
    ]
    rows += [("spotless", *[False] * 5)]
    steps, shapley = [], Counter()
    for group in {row[0] for row in rows}:
        docs = [
            ({name for name, failed in zip("abcd", row[1:]) if failed}, row[5])
            for row in rows
            if row[0] == group
        ]
        for order in permutations("abcd"):
            remaining = docs
            for step, name in enumerate(order, 1):
                dropped, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                total_failures = sum(name in doc[0] for doc in docs)
                exclusive_failures = sum(doc[0] == {name} for doc in docs)
                metrics = (
                    len(remaining),
                    len(dropped),
                    total_failures - len(dropped),
                    exclusive_failures,
                    sum(bool(is_good) for _, is_good in dropped),
                )
                steps.append((group, "".join(order), step, *metrics))
                shapley[group, name] += len(dropped)
    flags_df = create_df(
        spark,
        rows,
        "failed string, a boolean, b boolean, c boolean, d boolean, own boolean",
    )
    audit_df = audit_filter_orders(
        flags_df,
        {name: col(name) for name in "abcd"},
        col("failed"),
        {"lost": col("own")},
    )
    assert Counter(collect_sorted_rows(audit_df)) == Counter(
        (*row, shapley[row[0], row[1][row[2] - 1]]) for row in steps
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            audit_filter_orders(
                apply_filters(create_documents_df(spark, [])),
                {"A": col("is_copy")},
                col("source"),
            )
        )
        == []
    )


def test_query_matches_duckdb_sql(spark, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "labels"):
            connection.read_parquet(
                str(data_dir / f"sf0.01/{name}.parquet")
            ).create_view(name)
        expected = connection.sql(
            build_statement("filter_interactions")
        ).to_arrow_table()
    assert_results_equal(
        queries.filter_interactions(spark, str(data_dir / "sf0.01")), expected
    )
    assert expected.num_rows == 20 * 600
