import io
import uuid
import zipfile
from datetime import date

import pytest
from sitetally.sinks.folders import Folder
from sitetally.sources import workbooks, xlsx
from sitetally.sources.jdbc import SETTINGS_PREFIX, Database, JdbcPartitioning
from sitetally.sources.schemas import SCHEMAS
from tests.support import create_df, collect_sorted_rows, settings

MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def build_workbook(rows_xml: str, sheet_name: str = "Лист 1", after: str = "") -> bytes:
    """Build an XLSX file with a typical archive layout, shared strings and a few cell styles."""
    parts = {
        "workbook.xml": (
            f'<workbook {MAIN_XMLNS} xmlns:r="{RELATIONSHIPS_NAMESPACE}"><sheets><sheet name="{sheet_name}" r:id="a"/></sheets></workbook>'
        ),
        "_rels/workbook.xml.rels": (
            f'<Relationships><Relationship Id="a" Type="{RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/s.xml"/>'
            f'<Relationship Id="b" Type="{RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="strings.xml"/>'
            f'<Relationship Id="c" Type="{RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>'
        ),
        "strings.xml": (
            f'<sst {MAIN_XMLNS}><si><t xml:space="preserve"> 007 &amp; "ёж"_x000D_\n</t></si><si><t/></si>'
            "<si><r><t>bold</t></r><r><t>plain</t></r><rPh><t>hint</t></rPh></si></sst>"
        ),
        "styles.xml": (
            f'<styleSheet {MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd\\.mm\\.yyyy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>'
            '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
            "</styleSheet>"
        ),
        "worksheets/s.xml": f"<worksheet {MAIN_XMLNS}><sheetData>{rows_xml}</sheetData>{after}</worksheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for part, xml in parts.items():
            archive.writestr(f"xl/{part}", xml)
    return buffer.getvalue()


@pytest.fixture
def decoded(spark, tmp_path):
    def decode_cells(content: bytes) -> list[tuple]:
        (tmp_path / "book.xlsm").write_bytes(content)
        return collect_sorted_rows(
            workbooks.decode_workbooks(Folder(spark, str(tmp_path))),
            "row_no",
            "col_no",
            "cell_text",
        )

    return decode_cells


@pytest.mark.parametrize("piece_bytes", [7, 10_000])
def test_decodes_all_cell_types_at_correct_positions(decoded, monkeypatch, piece_bytes):
    monkeypatch.setattr(xlsx, "_PIECE_BYTES", piece_bytes)
    rows_xml = (
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c r="F3" s="1"/>'
        '<c r="AB3" t="inlineStr"><is><t>_x005F_x0041_</t></is></c></row>'
        '<row><c><f>1+1</f><v>2.50</v></c><c t="b"><v>1</v></c><c t="e"><v>#REF!</v></c>'
        '<c s="1"><v>46036</v></c><c s="2"><v>46036.5</v></c><c s="3"><v>12</v></c></row>'
    )
    assert {
        (row, column): text for row, column, text in decoded(build_workbook(rows_xml))
    } == {
        (2, 1): ' 007 & "ёж"\r\n',
        (2, 3): "boldplain",
        (2, 27): "_x0041_",
        (3, 0): "2.50",
        (3, 1): "TRUE",
        (3, 2): "#REF!",
        (3, 3): "2026-01-14 00:00:00",
        (3, 4): "2026-01-14 12:00:00",
        (3, 5): "12",
    }


@pytest.mark.parametrize("piece_bytes", [7, 90, 10_000])
def test_chunked_parsing_preserves_all_cells(monkeypatch, piece_bytes):
    monkeypatch.setattr(xlsx, "_PIECE_BYTES", piece_bytes)
    cell_xml = '<c t="inlineStr"><is><t>&lt;row r="1"&gt; ёж</t></is></c>'
    content = build_workbook(
        "".join(
            f'<row spans="1:1" r="{n}">{cell_xml}</row><row/><row>{cell_xml}</row>'
            for n in range(2, 200, 9)
        )
    )
    parsed_chunks = [
        list(xlsx.parse_chunk(*chunk)) for chunk in xlsx.split_file(content) if chunk[0]
    ]
    assert sum(parsed_chunks, []) == [
        (row, 0, '<row r="1"> ёж', None)
        for n in range(2, 200, 9)
        for row in (n - 1, n + 1)
    ]
    assert max(map(len, parsed_chunks)) < 44 or piece_bytes > len(content)


@pytest.mark.parametrize("count", [0, 100, 60_000])
def test_form_button_anchor_is_not_parsed_as_row(decoded, count):
    anchor_xml = "<from><xdr:row>1</xdr:row></from><to><xdr:row>3</xdr:row></to>"
    button_xml = (
        f'<controls xmlns:xdr="urn:drawing"><anchor>{anchor_xml}</anchor></controls>'
    )
    content = build_workbook(
        "".join(f"<row><c><v>{n}</v></c></row>" for n in range(count)), after=button_xml
    )
    assert decoded(content) == [(n, 0, str(n)) for n in range(count)]


def test_large_workbook_is_decoded_by_multiple_tasks(spark, tmp_path):
    (tmp_path / "long.xlsx").write_bytes(
        build_workbook("".join(f"<row><c><v>{n}</v></c></row>" for n in range(120_000)))
    )
    cells_df = workbooks.decode_workbooks(Folder(spark, str(tmp_path)))
    assert collect_sorted_rows(cells_df, "row_no", "cell_text") == [
        (n, str(n)) for n in range(120_000)
    ]
    cells_per_task_df = (
        spark.read.parquet(*cells_df.inputFiles())
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(collect_sorted_rows(cells_per_task_df, "count")) < (60_000,)


def test_unreadable_files_are_reported_and_produce_no_cells(spark, tmp_path, target):
    row_xml = "<row><c><v>1</v></c></row>"
    # The corrupt files are synthetic; one fails to parse only after many valid cells.
    files = {
        "depot 1/октябрь 100%.XLSX": build_workbook(row_xml),
        "macro.xlsm": build_workbook(row_xml, "other"),
        "no archive.xlsx": b"plain text",
        "late damage.xlsx": build_workbook(
            row_xml * 25_000 + '<row><c t="s"><v>99</v></c></row>'
        ),
        "notes.txt": b"not a workbook",
    }
    for name, content in files.items():
        (tmp_path / "in box" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in box" / name).write_bytes(content)
    workbooks.ingest_workbooks(Folder(spark, str(tmp_path / "in box")), target)
    assert collect_sorted_rows(workbooks.CELLS.read(target)) == [
        ("depot 1/октябрь 100%.XLSX", "Лист 1", 0, 0, "1"),
        ("macro.xlsm", "other", 0, 0, "1"),
    ]
    assert collect_sorted_rows(
        workbooks.UNREADABLE_WORKBOOKS.read(target), "workbook"
    ) == [("late damage.xlsx",), ("no archive.xlsx",)]


@pytest.fixture(scope="module")
def database(spark, tmp_path_factory):
    """Create an in-memory database in the driver JVM using Derby, which ships with Spark."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path_factory.mktemp("derby") / "derby.log")
    )
    days = [
        None,
        date(1999, 1, 1),
        date(2025, 1, 1),
        date(2025, 7, 2),
        date(2026, 1, 1),
        date(2040, 1, 1),
    ]
    texts = [None, "", "ёж ", "a\nb", "x" * 40_000, "'"]
    lines = [
        {"line_id": n, "doc_date": day, "site_id": n, "division": text, "cost": 0.1}
        for n, (day, text) in enumerate(zip(days, texts))
    ]
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    for table_name, rows in {
        "ref_entries": [(1, "site", "North", None)],
        "order_fact_lines": lines,
    }.items():
        df = create_df(spark, rows, SCHEMAS[table_name])
        df.toDF(*map(str.upper, df.columns)).coalesce(1).write.jdbc(url, table_name)
    with settings(spark, {f"{SETTINGS_PREFIX}.orders.url": url}):
        return Database.configured(spark, "orders"), lines


def test_jdbc_read_uses_requested_partition_count(database):
    df = database[0].read(
        "SELECT line_id FROM order_fact_lines",
        "line_id bigint",
        JdbcPartitioning("line_id", 0, 6, 3),
    )
    assert df.rdd.getNumPartitions() == 3


def test_connection_settings_are_required_and_hidden_from_repr(spark, database):
    assert "derby" not in repr(database[0])
    with pytest.raises(KeyError, match="nowhere.url"):
        Database.configured(spark, "nowhere")
