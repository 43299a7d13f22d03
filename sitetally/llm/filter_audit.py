"""Audit how document filters interact: removals under every ordering, unique failures and losses.

A document's outcome under any ordering is determined by the set of filters it fails. The texts are
therefore scanned once and counted by part and failure set, which gives at most 32 rows per part for
five filters. The metrics for all orderings are derived from those counts.
"""

import json
import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    lit,
    sha2,
    unhex,
    when,
)

from sitetally.llm.frames import (
    measure_texts,
    store,
    unwrap_rows,
    wrap_rows_without_text,
)
from sitetally.llm.transducer import COUNT_COLUMNS, Transducer
from sitetally.operators.joins import Salt, lookup

# Boolean columns added by `apply_filters`, each true if the document fails that filter.
FAILURE_COLUMNS = (
    "too_short",
    "few_distinct_words",
    "many_capitals",
    "has_symbol",
    "is_copy",
)

_MAX_FILTERS = 7
_PORTION_BYTES = 256 << 10


@dataclass(frozen=True)
class FilterThresholds:
    """Thresholds for `apply_filters`. Distinct words are a percentage of all words, and capitals of code points."""

    least_words: int = 200
    least_distinct_percent: int = 50
    most_capitals_percent: int = 2
    symbols: str = "#$%&*|"


def apply_filters(
    docs: DataFrame, thresholds: FilterThresholds = FilterThresholds()
) -> DataFrame:
    """Return `docs` with `text` replaced by COUNT_COLUMNS and FAILURE_COLUMNS, computed over the full text.

    Words are case-sensitive, capitals are A-Z, and a value equal to a threshold passes. A row is a duplicate
    if its text has the same SHA-256 as a row with a smaller `doc_id`, even one that fails other filters. So
    identical rows get the same flags, and a null id is neither a duplicate nor an original. Null text is
    treated as empty. Empty input yields empty output. The text is never shuffled.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    counts = measure_texts(Transducer(thresholds.symbols).count, schema, _PORTION_BYTES)
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    doc_stats = store(
        wrap_rows_without_text(
            docs, "doc_id", counts.alias("counts"), digest.alias("digest")
        )
    )
    digest_groups = doc_stats.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("rows")
    )
    rows = lookup(
        doc_stats,
        store(digest_groups.filter("`rows` > 1")),
        "digest",
        salt=Salt("doc_id"),
    )

    words, distinct, capitals, code_points, symbols = counts = [
        col("counts")[name] for name in COUNT_COLUMNS
    ]
    failures = (
        words < thresholds.least_words,
        100 * distinct < thresholds.least_distinct_percent * words,
        100 * capitals > thresholds.most_capitals_percent * code_points,
        symbols > 0,
        expr("(doc_id > original) IS TRUE"),
    )
    return unwrap_rows(
        rows, dict(zip((*COUNT_COLUMNS, *FAILURE_COLUMNS), (*counts, *failures)))
    )


def audit_filter_orders(
    rows: DataFrame,
    filters: Mapping[str, Column],
    group_key: Column,
    losses: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return filter metrics with one row per `part` (the value of `group_key`), `filter_order` and `step`.

    `filters` maps a letter to a failure condition. Within each part, `kept` counts the rows remaining after
    the step and `removed` those it drops. `redundant` rows fail its filter but were removed earlier, and
    `unique_fails` rows fail only this filter. Each entry in `losses` counts the removed rows matching its
    condition. `shapley` is the filter's total removals over all orderings: its Shapley value times their number.

    Null conditions are false, a null key is its own part, and duplicate rows all count. Empty input yields empty output.
    """
    if not 0 < len(filters) <= _MAX_FILTERS or any(
        len(letter) != 1 for letter in filters
    ):
        raise ValueError(
            f"needs 1 to {_MAX_FILTERS} filters, each named by one character"
        )
    losses, steps_by_mask = losses or {}, _index_steps_by_mask("".join(filters))
    failure_mask = sum(
        when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())
    )
    loss_counts = array(*map(count_if, losses.values())).alias("at_stake")
    mask_counts = rows.groupBy(
        group_key.alias("part"), failure_mask.alias("failed")
    ).agg(count("*").alias("rows"), loss_counts)

    # A step's metrics depend only on its filter and the set of preceding filters, not on their order.
    step_masks = [
        {"situation": i, "own": bit, "earlier": prior_mask}
        for i, (bit, prior_mask) in enumerate(steps_by_mask)
    ]
    exploded = mask_counts.select(
        "*",
        inline(
            _json_literal(
                step_masks, "array<struct<situation int, own int, earlier int>>"
            )
        ),
    )
    fails = expr("failed & own != 0")
    already_removed = expr("failed & earlier != 0")

    def sum_if(name: str, condition: Column, value: Column = col("rows")) -> Column:
        return F.sum(when(condition, value).otherwise(0)).alias(name)

    metrics = exploded.groupBy("part", "situation").agg(
        sum_if("kept", ~fails & ~already_removed),
        sum_if("removed", fails & ~already_removed),
        sum_if("redundant", fails & already_removed),
        sum_if("unique_fails", expr("failed = own")),
        *(
            sum_if(name, fails & ~already_removed, col("at_stake")[i])
            for i, name in enumerate(losses)
        ),
        # Among the filters that a row fails, each comes first in the same number of orderings.
        sum_if(
            "shapley",
            fails,
            expr(f"`rows` * ({math.factorial(len(filters))} div bit_count(failed))"),
        ),
    )
    steps = _json_literal(
        list(steps_by_mask.values()),
        "array<array<struct<filter_order string, step int>>>",
    )
    return metrics.select("part", inline(steps[col("situation")]), *metrics.columns[2:])


def _index_steps_by_mask(letters: str) -> dict[tuple[int, int], list[dict]]:
    """Group the steps of all orderings by their filter's bit and the bitmask of the preceding filters."""
    steps_by_mask = defaultdict(list)
    for order in permutations(letters):
        bits = [1 << letters.index(letter) for letter in order]
        for step, bit in enumerate(bits):
            steps_by_mask[bit, sum(bits[:step])].append(
                {"filter_order": "".join(order), "step": step + 1}
            )
    return steps_by_mask


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)
