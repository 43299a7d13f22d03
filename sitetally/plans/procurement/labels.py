"""Rule-based assignment of procurement lines to the responsible unit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lower, struct, transform, trim

from sitetally.functions.numbers import stable_sum
from sitetally.operators.joins import lookup
from sitetally.operators.rules import RuleSet
from sitetally.sinks.scratch import materialize

# Columns used for rule matching. `rule_division` is the division, or the first one if several are listed.
ATTRIBUTES = (
    "contractor_name",
    "site_name",
    "procurement_plan_type",
    "construction_name",
    "rule_division",
)

# A rule's contractor and site can each be null (a wildcard), so a line has up to four join keys.
_LOOKUP_KEYS_SQL = """
    array_distinct(array(
        named_struct('contractor', contractor_name, 'site', site_name),
        named_struct('contractor', contractor_name, 'site', NULL),
        named_struct('contractor', NULL, 'site', site_name),
        named_struct('contractor', NULL, 'site', NULL)))
"""

_RESIDUAL_CONDITIONS_SQL = """
    (plan_types IS NULL OR array_contains(plan_types, procurement_plan_type))
    AND (objects IS NULL OR if(construction_name IS NULL, object_null_ok, array_contains(objects, construction_name)))
    AND (divisions IS NULL OR if(rule_division IS NULL, division_null_ok, array_contains(divisions, rule_division)))
    AND (division_not IS NULL OR division_not != rule_division)
"""


def build_rule_book(rules: DataFrame) -> RuleSet:
    """Build a RuleSet in which a rule matches when all its non-null conditions hold. String comparisons are exact."""
    return RuleSet(
        rules,
        ATTRIBUTES,
        struct("contractor", "site"),
        expr(_LOOKUP_KEYS_SQL),
        expr(_RESIDUAL_CONDITIONS_SQL),
    )


def classify_ignoring_case(
    lines: DataFrame, rules: DataFrame, label_column: str
) -> DataFrame:
    """Label each line, ignoring case and leading or trailing spaces as many source databases do."""
    string_columns = {
        column: _folded(column) for column in ("contractor", "site", "division_not")
    }
    array_columns = {
        column: transform(column, _folded)
        for column in ("plan_types", "objects", "divisions")
    }
    normalized = lines.withColumns(
        {"written": struct(*ATTRIBUTES)}
        | {column: _folded(column) for column in ATTRIBUTES}
    )
    labelled = build_rule_book(
        rules.withColumns(string_columns | array_columns)
    ).classify(normalized, label_column)
    return (
        labelled.drop(*ATTRIBUTES)
        .select("*", "written.*")
        .select(*lines.columns, label_column)
    )


def compute_rule_coverage(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the lines each rule in a set matches and labels, and mark the rule as active, unused or shadowed."""
    matches = build_rule_book(rules).matches(
        lines.groupBy(*ATTRIBUTES).agg(count("*").alias("lines"))
    )
    best_ranks = matches.groupBy(*ATTRIBUTES).agg(F.min("rule_rank").alias("winner"))
    counts = (
        lookup(matches, best_ranks, ATTRIBUTES, nulls_match=True)
        .groupBy("rule_rank")
        .agg(
            F.sum("lines").alias("matched"),
            expr("sum(lines) FILTER (WHERE rule_rank = winner) AS won"),
        )
    )
    return rules.join(counts, "rule_rank", "left").selectExpr(
        "rule_rank",
        "rule_set",
        "label",
        "coalesce(matched, 0) AS matched_lines",
        "coalesce(won, 0) AS won_lines",
        "CASE WHEN matched IS NULL THEN 'unused' WHEN won IS NULL THEN 'shadowed' ELSE 'active' END AS rule_state",
    )


def unlabelled_spend(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the line count and cost for each attribute combination that the rule set leaves unlabelled.

    `near_label` is set when a rule would match if case and leading or trailing spaces were ignored.
    """
    aggregations = (
        count("*").alias("lines"),
        stable_sum("cost", decimals=2).alias("cost"),
    )
    combinations = materialize(lines.groupBy(*ATTRIBUTES).agg(*aggregations))
    unlabelled = (
        build_rule_book(rules)
        .classify(combinations, "exact_label")
        .filter("exact_label IS NULL")
        .select(*combinations.columns)
    )
    return classify_ignoring_case(unlabelled, rules, "near_label")


def _folded(text: Column | str) -> Column:
    return lower(trim(text))
