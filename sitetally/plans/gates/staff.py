"""Classify free-text job titles into staff groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lower, min_by

from sitetally.operators.joins import lookup
from sitetally.operators.rules import build_keyword_rule_set
from sitetally.sources.raw import Sources


def read_title_directory(sources: Sources, title: Column) -> DataFrame:
    """Map each `title`, an expression over `name`, to its `directory_group`. Duplicate titles use the oldest entry."""
    professions = sources.with_parent_names().filter("kind = 'profession'")
    return professions.groupBy(title.alias("title")).agg(
        min_by("parent_name", "entry_id").alias("directory_group")
    )


def with_staff_groups(df: DataFrame, sources: Sources) -> DataFrame:
    """Add `staff_group` for `position_name`, using `directory_group` and falling back to `keyword_group`."""
    with_keyword_group = build_keyword_rule_set(
        sources.rules("staff"), "position_name"
    ).classify(df, "keyword_group")
    with_title = with_keyword_group.withColumn("title", lower("position_name"))
    with_directory_group = lookup(
        with_title, read_title_directory(sources, col("name")), "title"
    ).drop("title")
    return with_directory_group.withColumn(
        "staff_group", expr("coalesce(nullif(directory_group, ''), keyword_group)")
    )
