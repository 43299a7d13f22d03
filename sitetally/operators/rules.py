"""Classify rows using ranked rules stored in a DataFrame.

To avoid evaluating rules on every row, the input is reduced to its *cases*: the distinct combinations
of the attributes that the rules use. An equi-join selects the candidate rules for each case, and
the resulting labels are joined back to the rows. There is no limit on the number of rules or cases.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    contains,
    explode,
    lit,
    lower,
    min_by,
    regexp_like,
    split,
    substring,
)

from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.sinks.scratch import materialize


@dataclass(frozen=True)
class RuleSet:
    """Rules with a `rule_rank` and a `label`. The matching rule with the lowest rank takes precedence.

    A rule matches a case if its join key `anchor` is in the case's `probes` (an array without duplicates)
    and `condition` holds. Column names in `rules` must not collide with `attributes`.
    """

    rules: DataFrame
    attributes: tuple[str, ...]
    anchor: Column
    probes: Column
    condition: Column

    def matches(self, cases: DataFrame) -> DataFrame:
        """Return one row per case and matching rule, with the case's columns, `rule_rank` and `label`."""
        exploded_cases = cases.withColumn("_anchor", explode(self.probes))
        candidates = lookup(
            exploded_cases,
            self.rules.withColumn("_anchor", self.anchor),
            "_anchor",
            "inner",
        )
        return candidates.filter(self.condition).select(
            *cases.columns, "rule_rank", "label"
        )

    def classify(
        self, rows: DataFrame, output_column: str, salt: Salt | None = None
    ) -> DataFrame:
        """Add `output_column` with the label of the highest-priority matching rule, or null if none matches."""
        matches = self.matches(rows.select(*self.attributes).distinct())
        case_labels = matches.groupBy(*self.attributes).agg(
            min_by("label", "rule_rank").alias(output_column)
        )
        # Materialize the labels so their size is known; the rows are shuffled only if the labels are too large to broadcast.
        return lookup(
            rows, materialize(case_labels), self.attributes, salt=salt, nulls_match=True
        )


def build_keyword_rule_set(rules: DataFrame, text_column: str) -> RuleSet:
    """Build rules that match when any of their `keywords` is a literal substring of the lowercased `text_column`.

    A rule also matches if the regex in its optional `pattern` column is found in that text. Regex rules are
    evaluated against every distinct text, so put long word lists in `keywords`. Null text never matches.
    """
    lowercase_text = lower(text_column)
    pattern = (
        col("pattern") if "pattern" in rules.columns else lit(None).cast("string")
    ).alias("pattern")
    keyword_rules = rules.select(
        "rule_rank", "label", explode("keywords").alias("keyword")
    )
    pattern_rules = rules.select(
        "rule_rank", "label", lit("").alias("keyword"), pattern
    ).filter("pattern != ''")
    return RuleSet(
        rules=union_by_name(keyword_rules, pattern_rules),
        attributes=(text_column,),
        anchor=substring("keyword", 1, 1),
        probes=array_distinct(array_append(split(lowercase_text, ""), "")),
        condition=coalesce(
            regexp_like(lowercase_text, col("pattern")),
            contains(lowercase_text, col("keyword")),
        ),
    )
