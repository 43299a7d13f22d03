"""Group spelling variants by mapping each word to a much more frequent word at edit distance one.

A single substitution or deletion leaves one half of a word unchanged. Words are therefore bucketed
by length and by each half, and whole buckets are assigned to shards. Each shard builds a
bidirectional FM-index of its words, in which every word matches that half exactly and extends
across the other half with one edit (Kucherov et al. 2016). An insertion is found as a deletion in
the opposite direction.

The cost of a bucket scales with its words and their matches, not with all pairs. A bucket that is too
large for one task is split recursively: the edit must be in one half of the remaining range.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    pmod,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from sitetally.llm.fm_index import WordIndex
from sitetally.llm.frames import choose_partition_count, store, total
from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.sinks.scratch import create_scratch_folder, scratch_scope

LATIN_LETTERS = r"[A-Za-z\u00C0-\u00FF]"

_BUCKET_WORDS, _SHARD_LETTERS = 20_000, 250_000


def count_words(
    docs: DataFrame,
    *,
    letter: str = LATIN_LETTERS,
    least_length: int = 5,
    least_n: int = 3,
) -> DataFrame:
    """Return each `word` in the full texts that meets the minimum length and frequency, with its count `n`.

    A word is a maximal run of the character class `letter`, with A-Z lowercased. Null and empty texts
    have no words, duplicate rows are each counted, and other columns are ignored. Empty input gives
    an empty result.
    """
    tokens = regexp_extract_all("text", lit(f"{letter}{{{max(least_length, 1)},}}"), 0)
    token_counts = docs.select(explode(tokens).alias("run")).groupBy("run").count()
    word = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return (
        token_counts.groupBy(word.alias("word"))
        .agg(F.sum("count").alias("n"))
        .where(col("n") >= least_n)
    )


def group_spellings(vocabulary: DataFrame, *, factor: int = 2) -> DataFrame:
    """Return `form`, `root`, `n`, `n_near` and `form_n` for each `word` of a vocabulary with counts `n`.

    `n_near` counts the words that differ by one inserted, deleted or substituted code point. The most
    frequent of them, with ties broken by code point order, is the word's preferred `form` if its count
    `form_n` is at least `factor` times the word's; otherwise both are null. Following forms transitively
    leads to the `root`, which identifies the group.

    Rows with a null or empty word or without a positive count are ignored, as are other columns.
    Counts of duplicate words are summed. Empty input gives an empty result.
    """
    if factor <= 1:
        raise ValueError("a form must be more frequent than its variants")
    output_dir = create_scratch_folder(vocabulary.sparkSession)
    with scratch_scope(vocabulary.sparkSession):
        words = _aggregate_vocabulary(vocabulary)
        best_match = F.min(
            when(isnotnull("near"), struct(-col("near_n"), "near", "near_n"))
        ).alias("best")
        match_stats = (
            union_by_name(words, _find_similar_pairs(words))
            .groupBy("word", "n")
            .agg(count("near").alias("n_near"), best_match)
        )
        form = when(col("best.near_n") >= factor * col("n"), col("best"))
        with_forms = match_stats.withColumns(
            {"form": form["near"], "form_n": form["near_n"]}
        ).drop("best")
        resolved = _with_roots(
            store(with_forms.withColumn("root", coalesce("form", "word")))
        )
        return store(
            resolved.select("word", "form", "root", "n", "n_near", "form_n"), output_dir
        )


def find_similar_words(vocabulary: DataFrame) -> DataFrame:
    """Return `word`, `n`, `near` and `near_n` for every pair that `group_spellings` matches, in both directions."""
    return _find_similar_pairs(_aggregate_vocabulary(vocabulary))


def _aggregate_vocabulary(vocabulary: DataFrame) -> DataFrame:
    return store(
        vocabulary.where("word != '' AND n > 0")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("n"))
    )


def _find_similar_pairs(words: DataFrame) -> DataFrame:
    num_shards = choose_partition_count(
        words, total(words, length("word")), _SHARD_LETTERS
    )
    sharded = _bucket_by_length(words).withColumn(
        "shard", pmod("bucket", lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(
        _search_shard, "word string, n long, near string, near_n long"
    )


def _bucket_by_length(words: DataFrame) -> DataFrame:
    """Bucket each word at its own `length`, where it is a query, and at length + 1, where it is only a candidate."""
    with_lengths = words.selectExpr(
        "word", "n", "explode(array(length(word), length(word) + 1)) AS length"
    )
    pending = with_lengths.selectExpr("*", "0 AS low", "length AS high")
    finished = []
    while True:
        bisected = _bisect_buckets(pending)
        bucket_sizes = bisected.where("high - low > 1").groupBy("bucket").count()
        oversized = store(bucket_sizes.where(col("count") > _BUCKET_WORDS))
        if oversized.isEmpty():
            return union_by_name(bisected, *finished)
        flagged = store(lookup(bisected, oversized, "bucket", salt=Salt("word")))
        finished.append(flagged.where("count IS NULL").drop("count"))
        pending = flagged.where("count IS NOT NULL")


def _bisect_buckets(rows: DataFrame) -> DataFrame:
    """Emit each row once per half of the range [`low`, `high`). Words in a bucket are identical outside that half."""
    halves = "stack(2, low, int((low + high) div 2), int((low + high) div 2), high) AS (low, high)"
    bucket = expr(
        "xxhash64(length, low, high, left(word, low), right(word, length - high))"
    )
    return (
        rows.selectExpr("word", "n", "length", halves)
        .where("low < high")
        .withColumn("bucket", bucket)
    )


def _search_shard(shard: pa.Table) -> pa.Table:
    rows = shard.drop_columns("word").to_pandas()
    rows["searches"] = pc.utf8_length(shard["word"]).to_numpy() == rows["length"]
    buckets = rows.groupby("bucket")["searches"]
    rows = rows[(buckets.transform("size") > 1) & buckets.transform("any")]
    encoded = (
        shard["word"].take(rows.index.to_numpy()).combine_chunks().dictionary_encode()
    )
    words = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    counts = np.zeros(len(words), np.int64)
    lengths = pc.utf8_length(words).to_numpy()
    counts[word_ids] = rows["n"]

    pairs = [np.zeros((2, 0), np.int64)]
    is_query = rows["searches"].to_numpy()
    if len(words):
        edit_bounds = (rows[bound].to_numpy()[is_query] for bound in ("low", "high"))
        for query_ids, match_ids in WordIndex(words.to_pylist()).near(
            word_ids[is_query], *edit_bounds
        ):
            # A query never matches a longer word, so add the reverse pair when the match is shorter.
            pairs += [
                np.stack([query_ids, match_ids]),
                np.stack([match_ids, query_ids])[
                    :, lengths[match_ids] < lengths[query_ids]
                ],
            ]
    query_ids, match_ids = np.hstack(pairs)
    return pa.table(
        {
            "word": words.take(query_ids),
            "n": counts[query_ids],
            "near": words.take(match_ids),
            "near_n": counts[match_ids],
        }
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Resolve roots by pointer jumping. Counts grow geometrically along a chain of forms, so few rounds are needed."""
    while True:
        pointers = words.where("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = store(lookup(words, pointers, "root", salt=Salt("word")))
        if joined.where("further IS NOT NULL").isEmpty():
            return words
        words = joined.withColumn("root", coalesce("further", "root")).drop("further")
