"""Audit the foreign keys in the raw tables.

The loads resolve ids with left joins, so an invalid reference silently produces a null or incorrect
name. This audit detects those rows before loading. Each table is first aggregated to its distinct ids,
so a hot key is validated only once; a second scan then retrieves the rows for the few invalid ids.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from sitetally.operators.joins import Salt, lookup, union_by_name
from sitetally.sinks.folders import Folder
from sitetally.sinks.reports import JSON_OPTIONS
from sitetally.sinks.scratch import materialize, scratch_scope
from sitetally.sinks.tables import Table, create_empty_df
from sitetally.sources.raw import Sources

NULL, UNKNOWN, WRONG_KIND, SOUND = VERDICTS = "null", "unknown", "wrong_kind", "sound"


class ForeignKey(NamedTuple):
    """A column that references the first column of `referent`. Dictionary entries must also match `expected_kind`, if set."""

    source_table: str
    source_column: str
    referent: str = "ref_entries"
    expected_kind: str | None = None


_LINE_KINDS = {
    "organization_id": "contractor",
    "site_id": "site",
    "construction_object_id": "object",
    "nomenclature_id": "item_group",
    "measure_unit_id": "measure",
    "month_id": "month",
}

FOREIGN_KEYS = (
    *(
        ForeignKey(table, column, expected_kind=kind)
        for table in ("enlarged_plan_lines", "order_plan_lines", "order_fact_lines")
        for column, kind in _LINE_KINDS.items()
    ),
    ForeignKey("enlarged_plan_lines", "period_id", expected_kind="period"),
    ForeignKey("order_plan_lines", "inventory_item_type_id", expected_kind="item_type"),
    ForeignKey("employees", "position_id", expected_kind="position"),
    ForeignKey("gate_events", "transaction_type", expected_kind="transaction_type"),
    ForeignKey("gate_events", "master_system_id", expected_kind="system"),
    ForeignKey("gate_events", "territory_id", expected_kind="territory"),
    ForeignKey("gate_events", "person_id", "badge_holders"),
    ForeignKey("badge_holders", "org_id", "org_units"),
    *(
        ForeignKey(table, "employee_id", "employees")
        for table in ("badge_holders", "watch_assignments", "watch_readings")
    ),
    *(ForeignKey(table, "parent_id", table) for table in ("ref_entries", "org_units")),
)

_AUDIT_KEY = ["source_table", "source_column"]

AUDIT = Table(
    "source_link_audit",
    "source_table string, source_column string, null_rows bigint, unknown_rows bigint, wrong_kind_rows bigint, "
    "sound_rows bigint, unknown_ids bigint, top_unknown_id bigint",
)

QUARANTINE = Table(
    "source_link_quarantine",
    "source_table string, source_column string, id bigint, reason string, found_kind string, source_row string",
    partition="source_table",
)


def audit_foreign_keys(
    sources: Sources, target: Folder, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> None:
    """Overwrite QUARANTINE, then AUDIT. Neither is updated unless their invalid row counts match."""
    with scratch_scope(sources.spark):
        validated_ids = materialize(validate_ids(sources, foreign_keys))
        summary = materialize(summarize_validation(validated_ids, foreign_keys))
        count_rows = summary.selectExpr(
            *_AUDIT_KEY, "unknown_rows + wrong_kind_rows"
        ).collect()
        invalid_counts = {
            (table, column): row_count for table, column, row_count in count_rows
        }
        violated_keys = [
            fk
            for fk in foreign_keys
            if invalid_counts[fk.source_table, fk.source_column]
        ]
        QUARANTINE.replace(
            target,
            find_invalid_rows(sources, validated_ids, violated_keys),
            source_rows=sum(invalid_counts.values()),
        )
        AUDIT.replace(target, summary)


def validate_ids(
    sources: Sources, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return each distinct `id` per foreign key, including null, with its count (`rows`), `verdict` and `found_kind`."""
    tables = dict.fromkeys(fk.source_table for fk in foreign_keys)
    references = union_by_name(
        *(
            sources.read(table).select(_explode_foreign_keys(foreign_keys, table))
            for table in tables
        )
    )
    id_counts = references.groupBy("link", "id").agg(count("*").alias("rows"))
    with_metadata = id_counts.select(
        "id", "rows", inline(array(_foreign_key_metadata(foreign_keys)[col("link")]))
    )
    known_ids = union_by_name(
        *(
            _read_referenced_ids(sources, table)
            for table in dict.fromkeys(fk.referent for fk in foreign_keys)
        )
    )
    verdict = (
        when(isnull("id"), NULL)
        .when(isnull("is_known"), UNKNOWN)
        .when(
            isnotnull("expected_kind")
            & ~col("expected_kind").eqNullSafe(col("found_kind")),
            WRONG_KIND,
        )
        .otherwise(SOUND)
    )
    joined = lookup(with_metadata, known_ids, ["referent", "id"])
    return joined.select(
        *_AUDIT_KEY, "id", "rows", verdict.alias("verdict"), "found_kind"
    )


def summarize_validation(
    validated_ids: DataFrame, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return one AUDIT row per foreign key, even for empty tables. Ties for `top_unknown_id` go to the lowest id."""
    all_keys = validated_ids.sparkSession.range(1).select(
        inline(_foreign_key_metadata(foreign_keys))
    )
    is_unknown = col("verdict") == UNKNOWN
    row_counts = (
        expr(f"sum(if(verdict = '{verdict}', `rows`, 0)) AS {verdict}_rows")
        for verdict in VERDICTS
    )
    top_unknown_id = F.min(when(is_unknown, struct(-col("rows"), "id")))["id"]
    grouped = union_by_name(validated_ids, all_keys).groupBy(*_AUDIT_KEY)
    return grouped.agg(
        *row_counts,
        count_if(is_unknown).alias("unknown_ids"),
        top_unknown_id.alias("top_unknown_id"),
    )


def find_invalid_rows(
    sources: Sources, validated_ids: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the QUARANTINE rows: each invalid source row as JSON, once per foreign key it violates."""
    invalid_ids = materialize(
        validated_ids.withColumnRenamed("verdict", "reason").filter(
            col("reason").isin(UNKNOWN, WRONG_KIND)
        )
    )
    result = create_empty_df(sources.spark, QUARANTINE.schema)
    for table in dict.fromkeys(fk.source_table for fk in foreign_keys):
        references = sources.read(table).select(
            struct("*").alias("row"), _explode_foreign_keys(foreign_keys, table)
        )
        with_metadata = references.withColumns(
            {
                name: _foreign_key_metadata(foreign_keys)[col("link")][name]
                for name in _AUDIT_KEY
            }
        )
        invalid_rows = lookup(
            with_metadata, invalid_ids, [*_AUDIT_KEY, "id"], "inner", salt=Salt("row")
        )
        result = union_by_name(
            result,
            invalid_rows.withColumn("source_row", to_json("row", JSON_OPTIONS)).select(
                *result.columns
            ),
        )
    return result


def _explode_foreign_keys(foreign_keys: Sequence[ForeignKey], table: str) -> Column:
    """Build a `stack` expression that emits one row per foreign key of `table`: its index as `link` and value as `id`."""
    fk_columns = [
        (index, fk.source_column)
        for index, fk in enumerate(foreign_keys)
        if fk.source_table == table
    ]
    return expr(
        f"stack({len(fk_columns)}, {', '.join(f'{index}, {column}' for index, column in fk_columns)}) AS (link, id)"
    )


def _foreign_key_metadata(foreign_keys: Sequence[ForeignKey]) -> Column:
    """Build a constant array with one metadata struct per foreign key."""
    fields = ", ".join(f"{name} string" for name in ForeignKey._fields)
    return from_json(
        lit(json.dumps([fk._asdict() for fk in foreign_keys])),
        f"array<struct<{fields}>>",
    )


def _read_referenced_ids(sources: Sources, table: str) -> DataFrame:
    df = sources.read(table)
    key_column = df.columns[0]
    kind_expr = "kind" if "kind" in df.columns else "string(NULL)"
    return df.selectExpr(
        f"'{table}' AS referent",
        f"{key_column} AS id",
        f"{kind_expr} AS found_kind",
        "true AS is_known",
    )
