import statistics
import struct

import pytest
import xxhash

from sitetally.llm.fingerprints import MinHashConfig, as_hex, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_keeps_columns,
    create_documents_df,
    generate_text,
    words_of,
)
from tests.support import create_df, collect_sorted_rows


def spark_hash(*parts: bytes) -> int:
    seed = 42
    for part in parts:
        seed = xxhash.xxh64_intdigest(part, seed)
    return seed - (seed >> 63 << 64)


def reference_fingerprint(text: str | None) -> str:
    """Compute the default MinHash fingerprint in plain Python."""
    pack_int = struct.Struct("<i").pack
    pack_long = struct.Struct("<q").pack
    word_hashes = [
        pack_long(spark_hash(word.encode())) for word in words_of(text and text.lower())
    ]
    min_hashes = {}
    for start in range(max(len(word_hashes) - 4, 1)):
        hashed = spark_hash(pack_int(0), *word_hashes[start : start + 5])
        min_hashes[(hashed >> 56) + 128] = min(
            hashed, min_hashes.get((hashed >> 56) + 128, hashed)
        )
    hex_digits = ""
    for bin_id in range(256):
        probes = [
            (spark_hash(pack_int(bin_id), pack_int(attempt)) >> 56) + 128
            for attempt in range(16)
        ]
        probes += sorted(
            min_hashes,
            key=lambda candidate: spark_hash(
                pack_int(bin_id), pack_int(candidate + 16)
            ),
        )
        source_bin = next(candidate for candidate in probes if candidate in min_hashes)
        hex_digits += f"{min_hashes.get(bin_id, spark_hash(pack_long(min_hashes[source_bin]), pack_int(bin_id))) & 15:x}"
    return hex_digits


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(size, size) for size in (4, 5, 6, 30, 300, 60_000)),
        generate_text(30, 30).upper(),
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    result_df = with_fingerprints(create_documents_df(spark, rows))
    assert_keeps_columns(result_df)
    actual = collect_sorted_rows(result_df.select("text", as_hex("fingerprint")))
    assert len(actual) == len(rows)
    assert all(
        fingerprint == reference_fingerprint(text) for text, fingerprint in actual
    )


@pytest.mark.parametrize(
    "minhash",
    [
        MinHashConfig(),
        MinHashConfig(bits=1, bins=512),
        MinHashConfig(bits=32, bins=128),
    ],
)
@pytest.mark.parametrize("words", [14, 1004])
def test_jaccard_estimate_is_unbiased(spark, minhash, words):
    """Cover short texts, where densification fills most bins, and 1-bit hashes, where half the bins match by chance."""
    rows = []
    for overlap_ratio in (0, 0.5, 0.8, 1):
        prefix_length = round(4 + overlap_ratio * (words - 4))
        for seed in range(40):
            prefix = generate_text(seed, prefix_length)
            suffixes = (
                generate_text((side, seed), words - prefix_length) for side in "ab"
            )
            rows.append(
                (
                    overlap_ratio / (2 - overlap_ratio),
                    *(f"{prefix} {suffix}" for suffix in suffixes),
                )
            )
    pairs_df = create_df(spark, rows, "jaccard double, a string, b string").repartition(
        4
    )
    estimates = collect_sorted_rows(
        pairs_df.select(
            "jaccard",
            minhash.likeness(minhash.fingerprint("a"), minhash.fingerprint("b")),
        )
    )
    for jaccard in {row[0] for row in rows}:
        errors = [
            estimate - jaccard
            for true_jaccard, estimate in estimates
            if true_jaccard == jaccard
        ]
        assert abs(statistics.mean(errors)) < 0.03 and max(map(abs, errors)) < (
            0.18 if jaccard < 1 else 1e-12
        )


def test_plan_has_no_python_udf_or_shuffle_and_empty_input_returns_no_rows(spark):
    result_df = with_fingerprints(spark.range(3).selectExpr("string(id) AS text"))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))
    assert collect_sorted_rows(with_fingerprints(create_documents_df(spark, []))) == []


def test_rejects_invalid_minhash_config():
    for kwargs in ({"bits": 3}, {"bins": 100}, {"bins": 8}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            MinHashConfig(**kwargs)
