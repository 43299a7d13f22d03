"""Split xlsx and xlsm files into XML chunks and parse them. Runs on the executors."""

import posixpath
import re
from collections.abc import Collection, Iterator
from datetime import datetime, timedelta
from io import BytesIO
from typing import BinaryIO
from xml.etree.ElementTree import Element, iterparse, parse
from zipfile import ZipFile

# IDs of the built-in ECMA-376 date formats.
_DATE_FORMAT_IDS = {"14", "15", "16", "17", "22"}

_PIECE_BYTES = 256 * 1024
_ITEM_START_PATTERN = (
    rb"""<(?P<prefix>(?:\w+:)?)%b(?=[\s/>])(?:[^>]*?\sr\s*=\s*["'](?P<number>\d+))?"""
)
_LIST_END_PATTERN = rb"</(?:\w+:)?%b\s*>|<(?:\w+:)?%b(?:\s[^>]*)?/>"


def split_file(content: bytes) -> Iterator[tuple]:
    """Yield the `parse_chunk` arguments for each chunk, decompressing the file in a single streaming pass."""
    with ZipFile(BytesIO(content)) as archive:
        workbook = parse(archive.open("xl/workbook.xml"))
        relationships = parse(archive.open("xl/_rels/workbook.xml.rels")).getroot()
        path_by_id = {
            rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.get("Target")))[
                1:
            ]
            for rel in relationships
        }
        path_by_type = {
            posixpath.basename(rel.get("Type")): path_by_id[rel.get("Id")]
            for rel in relationships
        }
        date_styles = (
            _find_date_styles(parse(archive.open(path_by_type["styles"])).getroot())
            if "styles" in path_by_type
            else set()
        )
        from_1904 = any(
            properties.get("date1904") in ("1", "true")
            for properties in workbook.iterfind("{*}workbookPr")
        )

        parts = (
            [(None, path_by_type["sharedStrings"], b"si", b"sst")]
            if "sharedStrings" in path_by_type
            else []
        )
        for sheet in workbook.iterfind("{*}sheets/{*}sheet"):
            (part_path,) = (
                path_by_id[value]
                for attribute, value in sheet.items()
                if attribute.endswith("}id")
            )
            parts.append(
                (
                    _unescape_text(sheet.get("name")),
                    part_path,
                    b"row",
                    b"sheetData",
                    b"worksheet",
                )
            )
        for sheet_name, part_path, *tags in parts:
            for offset, xml in _pieces(archive.open(part_path), *tags):
                yield sheet_name, offset, xml, sorted(date_styles), from_1904


def parse_chunk(
    sheet: str | None, above: int, xml: bytes, date_styles: Collection, from_1904: bool
) -> Iterator[tuple]:
    """Yield each non-empty cell's zero-based row and column, with either its text or its shared string index.

    If `sheet` is None, the chunk contains shared strings, which have text and an index but no position.
    `above` is the chunk's offset: the number of rows or shared strings that precede it.
    Numbers keep their stored digits, formulas yield their cached result, and date-formatted
    numbers are rendered as 'yyyy-MM-dd HH:mm:ss'.
    """
    if sheet is None:
        yield from (
            (None, None, _extract_rich_text(item), index)
            for index, item in enumerate(_iter_elements(BytesIO(xml), "si"), above)
        )
        return
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)
    for row_no, col_no, cell in _iter_cells_with_position(above, BytesIO(xml)):
        if (text := _extract_cell_text(cell)) and cell.get("t") == "s":
            yield row_no, col_no, None, int(text)
        elif text:
            is_date = cell.get("t", "n") == "n" and cell.get("s", "0") in date_styles
            yield row_no, col_no, (
                _format_serial_date(text, epoch) if is_date else text
            ), None


def _pieces(
    document: BinaryIO, item: bytes, *parents: bytes
) -> Iterator[tuple[int, bytes]]:
    """Split a list of `item` elements into small XML documents, yielding each with its item offset.

    Splitting stops at the end of the list, because later elements, such as a button's anchor, may reuse the tag.
    """
    item_start_re = re.compile(_ITEM_START_PATTERN % item)
    list_end_re = re.compile(_LIST_END_PATTERN % (parents[0], parents[0]))
    header = b""
    buffer = b""
    offset = 0
    end_match = None
    while not end_match and (block := document.read(_PIECE_BYTES)):
        buffer += block
        end_match = list_end_re.search(buffer)
        item_matches = [] if end_match else list(item_start_re.finditer(buffer))
        if len(item_matches) > 1:
            start, end, prefix = (
                item_matches[0].start(),
                item_matches[-1].start(),
                item_matches[0]["prefix"],
            )
            header = header or buffer[:start]
            yield offset, header + buffer[start:end] + b"".join(
                b"</%b%b>" % (prefix, parent) for parent in parents
            )
            for match in item_matches[:-1]:
                offset = int(match["number"] or offset + 1)
            buffer = buffer[end:]
    yield offset, header + buffer + document.read()


def _iter_elements(document: BinaryIO, tag: str) -> Iterator[Element]:
    """Yield the elements matching `tag`, with namespaces stripped, without loading the whole document."""
    for _, element in iterparse(document):
        element.tag = element.tag.rpartition("}")[2]
        if element.tag == tag:
            yield element
            element.clear()


def _iter_cells_with_position(
    row_number: int, document: BinaryIO
) -> Iterator[tuple[int, int, Element]]:
    """Yield each cell with its zero-based position. A row or cell without an address follows the previous one."""
    for row in _iter_elements(document, "row"):
        row_number = int(row.get("r", row_number + 1))
        col_no = -1
        for cell in row.findall("c"):
            col_no = (
                _parse_column_index(address)
                if (address := cell.get("r"))
                else col_no + 1
            )
            yield row_number - 1, col_no, cell


def _parse_column_index(address: str) -> int:
    column_number = 0
    for letter in address.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _extract_cell_text(cell: Element) -> str | None:
    cell_type = cell.get("t")
    value = cell.findtext("v")
    if cell_type == "inlineStr":
        return "".join(map(_extract_rich_text, cell.findall("is")))
    if value and cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    return value


def _extract_rich_text(item: Element) -> str:
    """Concatenate the item's plain text and rich text runs, ignoring phonetic hints."""
    return _unescape_text(
        "".join(run.findtext("t", "") for run in (item, *item.findall("r")))
    )


def _unescape_text(text: str) -> str:
    """Decode OOXML escapes such as _x000D_, used for characters that XML cannot represent."""
    return (
        re.sub("_x([0-9A-Fa-f]{4})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _find_date_styles(styles: Element) -> set[str]:
    """Return the indexes of the cell styles whose number format includes a day or a year."""
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^\]]*\]|\\.', "", custom_format.get("formatCode")
        )
        if re.search("[dDyY]", without_literals):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


def _format_serial_date(days: str, epoch: datetime) -> str:
    try:
        return (epoch + timedelta(seconds=round(float(days) * 86400))).isoformat(" ")
    except (OverflowError, ValueError):
        return days
