"""Parse spreadsheet cells into typed tables.

The input has one row per stored cell, with `workbook`, `sheet`, the zero-based `row_no` and
`col_no`, and `cell_text`. The largest group collected is a single sheet row, which the file format
limits to 16,384 cells, so workbooks of any length can be distributed across the cluster.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_entries,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from sitetally.functions.numbers import is_number, parse_number
from sitetally.operators.joins import Salt, lookup

SHEET_KEY = ["workbook", "sheet"]

# Output schema of `inspect_sheet_headers`. `headers` maps each header in the layout to its sorted column indexes.
INSPECTION_SCHEMA = (
    "workbook string, sheet string, headers map<string, array<int>>, "
    "report_stamp string, missing_headers string, accepted boolean, stamp_missing boolean"
)


@dataclass(frozen=True)
class Field:
    """An output column, located by column index or by the `occurrence`-th header with a given text."""

    name: str
    place: int | str
    numeric: bool
    occurrence: int = 1

    @property
    def by_header(self) -> bool:
        return isinstance(self.place, str)


def text(name: str, index_or_header: int | str, occurrence: int = 1) -> Field:
    return Field(name, index_or_header, False, occurrence)


def number(name: str, index_or_header: int | str, occurrence: int = 1) -> Field:
    return Field(name, index_or_header, True, occurrence)


@dataclass(frozen=True)
class Layout:
    """Parsing configuration for all sheets with a given name.

    `stamp` is the (row, column) of the cell containing the reporting period. A sheet with a missing
    header yields no rows, unless the layout is `lenient`, in which case only that column is null.
    """

    sheet: str
    header_row: int
    fields: tuple[Field, ...]
    stamp: tuple[int, int] | None = None
    lenient: bool = False

    @property
    def headers(self) -> Counter:
        """The required number of occurrences of each header."""
        required_counts = Counter()
        for field in self.fields:
            if field.by_header:
                required_counts[field.place] = max(
                    required_counts[field.place], field.occurrence
                )
        return required_counts

    @property
    def schema(self) -> str:
        columns = [
            f"{field.name} {'double' if field.numeric else 'string'}"
            for field in self.fields
        ]
        return ", ".join(
            ["workbook string", "row_no int", *columns]
            + (["report_stamp string"] if self.stamp else [])
        )


def read_sheet(
    cells: DataFrame, layout: Layout, inspected: DataFrame | None = None
) -> DataFrame:
    """Return one row of `layout.schema` for each sheet row below the header that has a non-null cell.

    Text is preserved as is, and unparseable values in numeric columns become null.
    Pass `inspected` to reuse an existing `inspect_sheet_headers` result for this layout.
    """
    data_cells = _filter_data_cells(cells, [layout])
    # Deduplicate identical cells. Conflicting values for a cell fail the job rather than mix two versions.
    cell_map = map_from_entries(collect_set(struct("col_no", "cell_text")))
    rows = data_cells.groupBy("workbook", "row_no").agg(cell_map.alias("cells"))

    if layout.headers or layout.stamp:
        inspected = (
            _inspect_header_rows(cells, layout) if inspected is None else inspected
        )
        positions = [
            _field_position(field).alias(f"{field.name}_at")
            for field in layout.fields
            if field.by_header
        ]
        header_metadata = inspected.select(
            "workbook", "accepted", "report_stamp", *positions
        )
        rows = lookup(
            rows, header_metadata, "workbook", salt=Salt("row_no", keys_in=data_cells)
        )
    if layout.headers and not layout.lenient:
        rows = rows.filter("accepted")

    output_columns = []
    for field in layout.fields:
        cell = col("cells")[col(f"{field.name}_at") if field.by_header else field.place]
        output_columns.append(
            (parse_number(cell) if field.numeric else cell).alias(field.name)
        )
    return rows.select(
        "workbook",
        "row_no",
        *output_columns,
        *(["report_stamp"] if layout.stamp else []),
    )


def inspect_sheet_headers(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Validate headers and period stamps in a single pass, returning one INSPECTION_SCHEMA row per sheet."""
    header = when(
        _layout_value_by_sheet(layouts, _is_header), struct("col_no", "cell_text")
    )
    stamp = when(_layout_value_by_sheet(layouts, _is_period_cell), col("cell_text"))
    # All other cells deduplicate to one row of nulls per sheet, so every sheet appears in the result.
    header_cells = (
        _filter_by_layouts(cells, layouts)
        .select(*SHEET_KEY, header.alias("header"), stamp.alias("stamp"))
        .distinct()
    )
    names_sql = "array_distinct(found.cell_text)"
    positions_sql = f"transform({names_sql}, text -> filter(found, cell -> cell.cell_text = text).col_no)"
    needs_stamp = col("sheet").isin(
        [layout.sheet for layout in layouts if layout.stamp]
    )
    return (
        header_cells.groupBy(*SHEET_KEY)
        .agg(
            sort_array(collect_list("header")).alias("found"),
            F.max("stamp").alias("report_stamp"),
        )
        .selectExpr(
            *SHEET_KEY,
            f"map_from_arrays({names_sql}, {positions_sql}) AS headers",
            "report_stamp",
        )
        .withColumn(
            "missing_headers", _layout_value_by_sheet(layouts, _missing_headers)
        )
        .withColumn("accepted", col("missing_headers") == "")
        .withColumn("stamp_missing", needs_stamp & isnull("report_stamp"))
    )


def count_data_rows(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return the `data_rows` count per sheet, omitting sheets with no data."""
    return (
        _filter_data_cells(cells, layouts)
        .groupBy(*SHEET_KEY)
        .agg(count_distinct("row_no").alias("data_rows"))
    )


def find_unparseable_numbers(
    cells: DataFrame, layouts: Sequence[Layout], inspected: DataFrame
) -> DataFrame:
    """Return the non-null cells that `read_sheet` cannot parse as numbers, with their `column_name`."""
    numeric_columns = inspected.filter("accepted").select(
        *SHEET_KEY, inline(_layout_value_by_sheet(layouts, _numeric_columns))
    )
    non_numeric_cells = _filter_data_cells(cells, layouts).filter(
        ~is_number(col("cell_text"))
    )
    invalid_cells = lookup(
        non_numeric_cells,
        numeric_columns,
        [*SHEET_KEY, "col_no"],
        "inner",
        salt=Salt("row_no"),
    )
    return invalid_cells.select(
        *SHEET_KEY, "row_no", "col_no", "column_name", "cell_text"
    )


def normalize_header_names(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Return a normalized `header_name` for every column up to each sheet's last populated column.

    Blank headers get names like 'Unnamed: 7'; duplicates of 'Date' become 'Date.1', 'Date.2'.
    """
    row = col("row_no")
    header_row = _header_row(layouts)
    populated_cells = (
        _filter_by_layouts(cells, layouts)
        .filter(row >= header_row)
        .filter("col_no >= 0 AND cell_text IS NOT NULL")
    )
    columns = populated_cells.groupBy(*SHEET_KEY).agg(
        explode(sequence(lit(0), F.max("col_no"))).alias("col_no")
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(*SHEET_KEY, "cell_text").orderBy("col_no"))
        - 1
    )
    headers = populated_cells.filter(row == header_row).withColumn(
        "repeat", duplicate_index
    )
    header_name = (
        when(coalesce("cell_text", lit("")) == "", concat(lit("Unnamed: "), "col_no"))
        .when(col("repeat") == 0, col("cell_text"))
        .otherwise(concat_ws(".", "cell_text", "repeat"))
    )
    column_headers = columns.join(headers, [*SHEET_KEY, "col_no"], "left")
    return column_headers.select(
        *SHEET_KEY,
        "col_no",
        col("cell_text").alias("raw_header"),
        header_name.alias("header_name"),
    )


def _inspect_header_rows(cells: DataFrame, layout: Layout) -> DataFrame:
    """Run `inspect_sheet_headers` on the header and stamp rows only. Sheets with neither row are omitted."""
    row_numbers = [layout.header_row, *(layout.stamp or ())[:1]]
    return inspect_sheet_headers(
        cells.filter(col("row_no").isin(row_numbers)), [layout]
    )


def _filter_by_layouts(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return cells.filter(col("sheet").isin([layout.sheet for layout in layouts]))


def _filter_data_cells(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    return _filter_by_layouts(cells, layouts).filter(
        (col("row_no") > _header_row(layouts)) & isnotnull("cell_text")
    )


def _layout_value_by_sheet(
    layouts: Sequence[Layout], value_fn: Callable[[Layout], Column]
) -> Column:
    """Select `value_fn(layout)` for the layout matching each row's sheet. Every sheet must be in `layouts`."""
    if len(layouts) == 1:
        return value_fn(layouts[0])
    return coalesce(
        *(when(col("sheet") == layout.sheet, value_fn(layout)) for layout in layouts)
    )


def _header_row(layouts: Sequence[Layout]) -> Column:
    return _layout_value_by_sheet(layouts, lambda layout: lit(layout.header_row))


def _is_header(layout: Layout) -> Column:
    return (col("row_no") == layout.header_row) & col("cell_text").isin(
        list(layout.headers)
    )


def _is_period_cell(layout: Layout) -> Column:
    row, column = layout.stamp or (None, None)
    return (col("row_no") == row) & (col("col_no") == column)


def _field_position(field: Field) -> Column:
    """Return the field's column index in an inspected sheet, or null if its header is missing."""
    return (
        _header_position(field.place, field.occurrence)
        if field.by_header
        else lit(field.place)
    )


def _header_position(header: str, occurrence: int) -> Column:
    return get(col("headers")[header], occurrence - 1)


def _missing_headers(layout: Layout) -> Column:
    required_counts = sorted(layout.headers.items())
    return concat_ws(
        "|",
        *(
            when(_header_position(header, count).isNull(), header)
            for header, count in required_counts
        ),
    )


def _numeric_columns(layout: Layout) -> Column:
    positions = [
        struct(_field_position(field), lit(field.name))
        for field in layout.fields
        if field.numeric
    ]
    return array(*positions).cast("array<struct<col_no: int, column_name: string>>")
