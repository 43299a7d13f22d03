"""Ingest a folder of Excel workbooks into the cell table used by all sheet loads."""

import sys
from collections.abc import Callable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sitetally.operators.joins import Salt, lookup
from sitetally.operators.sizes import get_shuffle_partitions
from sitetally.sinks.folders import Folder
from sitetally.sinks.scratch import materialize
from sitetally.sinks.tables import Table
from sitetally.sources import xlsx
from sitetally.sources.schemas import SCHEMAS

CELLS = Table("sheet_cells", SCHEMAS["sheet_cells"], sort_by="sheet")
UNREADABLE_WORKBOOKS = Table("unreadable_workbooks", "workbook string, problem string")

_CHUNK_SCHEMA = (
    "sheet string, above int, xml binary, date_styles array<string>, from_1904 boolean"
)
_DECODED_CELL_SCHEMA = (
    "sheet string, row_no int, col_no int, cell_text string, string_no int"
)

_WORKBOOK_GLOB = "*.[xX][lL][sS][xXmM]"
_PIECES_PER_BATCH, _CELLS_PER_BATCH = 16, 10_000

# Pickle the parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode_workbooks(folder: Folder) -> DataFrame:
    """Parse all xlsx and xlsm files under `folder` into cells; `workbook` is each file's relative path.

    Every file, regardless of size, is split into chunks that are parsed across the cluster, and its
    shared strings are resolved by a join. Corrupt files yield rows with `problem` set alongside any
    parsed cells. As usual in Spark, names starting with a dot or an underscore are ignored.
    """
    fs, path = folder.hadoop()
    root = fs.makeQualified(path).toString().rstrip("/") + "/"
    files = folder.spark.read.load(
        folder.path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=_WORKBOOK_GLOB,
    )
    workbooks = files.select(
        substr("path", lit(len(root) + 1)).alias("workbook"), "content"
    )
    chunks = _flat_map_rows(
        workbooks, xlsx.split_file, _CHUNK_SCHEMA, _PIECES_PER_BATCH
    )
    repartitioned_chunks = chunks.repartition(
        get_shuffle_partitions(files), "workbook", "sheet", "above"
    )
    decoded = materialize(
        _flat_map_rows(
            repartitioned_chunks,
            _parse_chunk_cells,
            _DECODED_CELL_SCHEMA,
            _CELLS_PER_BATCH,
        )
    )

    is_shared_string = "sheet IS NULL AND problem IS NULL"
    shared_strings = decoded.where(is_shared_string).selectExpr(
        "workbook", "string_no", "cell_text AS shared"
    )
    cells = lookup(
        decoded.where(f"NOT ({is_shared_string})"),
        shared_strings,
        ["workbook", "string_no"],
        salt=Salt("row_no"),
    )
    return cells.where("shared IS DISTINCT FROM ''").selectExpr(
        "workbook",
        "sheet",
        "row_no",
        "col_no",
        "coalesce(shared, cell_text) AS cell_text",
        "coalesce(problem, if(shared IS NULL, 'no shared string ' || string_no, NULL)) AS problem",
    )


def ingest_workbooks(folder: Folder, target: Folder) -> None:
    """Overwrite CELLS with the cells of all readable workbooks, and record failed files in UNREADABLE_WORKBOOKS."""
    decoded = materialize(decode_workbooks(folder))
    errors = (
        decoded.where("problem IS NOT NULL")
        .groupBy("workbook")
        .agg(F.min("problem").alias("problem"))
    )
    UNREADABLE_WORKBOOKS.replace(target, errors)
    CELLS.replace(
        target,
        lookup(
            decoded,
            UNREADABLE_WORKBOOKS.read(target),
            "workbook",
            "left_anti",
            salt=Salt("row_no"),
        ),
    )


def _flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterator[tuple]],
    columns_ddl: str,
    batch_size: int,
) -> DataFrame:
    """Flat-map `func` over the rows, passing `workbook` through and capturing errors in `problem`.

    The other columns are passed to `func` as keyword arguments.
    """
    schema = StructType.fromDDL(f"workbook string, {columns_ddl}, problem string")
    arrow_schema = to_arrow_schema(schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            workbook = row.pop("workbook")
            problem = row.pop("problem", None)
            # Corrupt files raise many exception types: from the archive, the XML or a single value.
            try:
                for records in batched(() if problem else func(**row), batch_size):
                    yield pa.record_batch(
                        [
                            [workbook] * len(records),
                            *zip(*records),
                            [None] * len(records),
                        ],
                        schema=arrow_schema,
                    )
            except MemoryError:
                raise
            except Exception as error:
                problem = repr(error)
            if problem:
                yield pa.RecordBatch.from_pylist(
                    [{"workbook": workbook, "problem": problem}], arrow_schema
                )

    return df.mapInArrow(flat_map_batches, schema)


def _parse_chunk_cells(sheet: str | None, **piece) -> Iterator[tuple]:
    return ((sheet, *cell) for cell in xlsx.parse_chunk(sheet, **piece))
