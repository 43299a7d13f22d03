"""The three daily loads: resolve dictionary ids, label every line and refresh the target table."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from sitetally.functions.numbers import nan_to_null
from sitetally.operators.joins import Salt, resolve_names
from sitetally.plans.procurement.labels import build_rule_book
from sitetally.sinks.folders import Folder
from sitetally.sinks.tables import Table, conform_to_schema
from sitetally.sources.raw import Sources


@dataclass(frozen=True)
class Load:
    """Configuration for a load. `names` maps id columns to name columns; `derived` maps derived columns to SQL.

    `year_column` is the source's numeric year column, if it has one.
    If `incomplete` is set, lines with a missing site or month are also recorded in that table.
    """

    name: str
    source_table: str
    rule_set: str
    names: Mapping[str, str]
    derived: Mapping[str, str]
    table: Table
    incomplete: Table | None = None
    year_column: str | None = None


_SHARED_NAME_COLUMNS = {
    "organization_id": "contractor_name",
    "site_id": "site_name",
    "construction_object_id": "construction_name",
    "nomenclature_id": "enlarged_nomenclature",
    "measure_unit_id": "measure",
    "month_id": "month_name",
}

_INCOMPLETE_SCHEMA = "line_id bigint, site_missing boolean, month_missing boolean"

BUDGET = Load(
    name="enlarged",
    source_table="enlarged_plan_lines",
    rule_set="enlarged",
    names=_SHARED_NAME_COLUMNS | {"period_id": "period_name"},
    derived={
        "year_text": "replace(period_name, ' г.', '')",
        "rule_division": "substring_index(division, ';', 1)",
    },
    table=Table(
        "procurement_enlarged",
        "line_id bigint, contractor_name string, site_name string, doc_date date, procurement_plan_type string, "
        "construction_name string, enlarged_nomenclature string, measure string, month_name string, division string, "
        "year_text string, quantity double, cost double, directory_label string",
    ),
    incomplete=Table("procurement_enlarged_incomplete", _INCOMPLETE_SCHEMA),
)

ORDERS = Load(
    name="plan",
    source_table="order_plan_lines",
    rule_set="order",
    names=_SHARED_NAME_COLUMNS | {"inventory_item_type_id": "item_type"},
    derived={
        "year_text": "string(report_period_year)",
        "rule_division": "division",
        "reserve_document": "internal_order",
    },
    table=Table(
        "procurement_plan",
        "line_id bigint, contractor_name string, site_name string, procurement_plan_type string, "
        "construction_name string, enlarged_nomenclature string, measure string, nomenclature string, "
        "reserve_document string, month_name string, doc_date date, division string, item_type string, "
        "previous_period_fact_exists string, planned smallint, year_text string, quantity double, cost double, "
        "directory_label string",
    ),
    incomplete=Table("procurement_plan_incomplete", _INCOMPLETE_SCHEMA),
    year_column="report_period_year",
)

DELIVERIES = Load(
    name="fact",
    source_table="order_fact_lines",
    rule_set="order",
    names=_SHARED_NAME_COLUMNS,
    derived={"year_text": "string(provision_year)", "rule_division": "division"},
    table=Table(
        "procurement_fact",
        "line_id bigint, contractor_name string, site_name string, procurement_plan_type string, "
        "construction_name string, enlarged_nomenclature string, nomenclature string, measure string, "
        "reserve_document string, month_name string, doc_date date, division string, year_text string, "
        "quantity double, cost double, directory_label string",
    ),
    year_column="provision_year",
)

LOADS = (BUDGET, ORDERS, DELIVERIES)


def read_enriched_lines(
    sources: Sources, load: Load, only: Collection[str] | None = None
) -> DataFrame:
    """Read the source lines, resolve ids to names, add derived columns and replace NaN with null.

    Each name column needs a join; use `only` to resolve a subset. The period is always resolved because it provides the year.
    """
    requested_names = load.names.values() if only is None else {*only, "period_name"}
    name_columns = {
        id_column: name
        for id_column, name in load.names.items()
        if name in requested_names
    }
    lines = resolve_names(
        sources.read(load.source_table), sources.names(), name_columns
    )
    derived_columns = {name: expr(sql) for name, sql in load.derived.items()}
    return lines.withColumns(
        derived_columns
        | {"quantity": nan_to_null("quantity"), "cost": nan_to_null("cost")}
    )


def labelled_lines(sources: Sources, load: Load, year: int | None = None) -> DataFrame:
    """Return exactly one labelled row per source line in the target schema, optionally filtered by `year`."""
    rule_set = build_rule_book(sources.rules(load.rule_set))
    lines = read_enriched_lines(sources, load)
    if year is not None:
        lines = lines.filter(
            col(load.year_column) == year
            if load.year_column
            else col("year_text") == str(year)
        )
    return conform_to_schema(
        rule_set.classify(lines, "directory_label", Salt("line_id")), load.table.schema
    )


def find_incomplete_lines(lines: DataFrame) -> DataFrame:
    """Return lines with a missing site or month, which per-site or per-month totals omit."""
    flagged = lines.selectExpr(
        "line_id",
        "site_name IS NULL AS site_missing",
        "month_name IS NULL AS month_missing",
    )
    return flagged.filter("site_missing OR month_missing")


def refresh_load(sources: Sources, target: Folder, load: Load) -> None:
    """Overwrite the load's target table, provided the new row count matches the source."""
    load.table.replace(
        target,
        labelled_lines(sources, load),
        source_rows=sources.read(load.source_table).count(),
    )
    if load.incomplete:
        load.incomplete.replace(target, find_incomplete_lines(load.table.read(target)))
