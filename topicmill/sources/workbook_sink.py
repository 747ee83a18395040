"""Review workbook (.xlsx) sink. Spark tasks build and write the files in the layout that ``workbooks`` reads."""

import io
import re
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from string import ascii_uppercase
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame

from topicmill.operators.tasks import batch_udf
from topicmill.sources.workbooks import (
    CATALOGUE_HEADERS,
    CATALOGUE_SHEET,
    REVIEW_HEADERS,
    REVIEW_SHEET,
)
from topicmill.storage import create_files, replacing

MAX_SHEET_ROWS = 1_048_576

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'

# Office Open XML namespaces and content types.
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_CONTENT_TYPE = "application/vnd.openxmlformats-package.relationships+xml"
_WORKBOOK_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"
)
_SHEET_CONTENT_TYPE = (
    "application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"
)

# Matches characters that XML forbids or normalizes, and underscores that would be parsed as starting an escape sequence.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})")


def _build_cell_xml(cell_ref: str, value: object) -> str:
    """Build the XML for a cell. Values are written as strings because spreadsheet numbers lack the precision for IDs."""
    text = escape(
        _NEEDS_ESCAPE.sub(lambda match: f"_x{ord(match[0]):04X}_", str(value))
    )
    return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'


def _row(row_number: int, values: Iterable) -> str:
    cells = (
        _build_cell_xml(f"{column}{row_number}", value)
        for column, value in zip(ascii_uppercase, values)
        if value is not None
    )
    return f'<row r="{row_number}">{"".join(cells)}</row>'


def _build_relationships_xml(rel_type: str, targets: Iterable[str]) -> str:
    rels = (
        f'<Relationship Id="r{i}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for i, target in enumerate(targets, 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{"".join(rels)}</Relationships>'


def to_xlsx_bytes(sheets: Mapping[str, Iterable[Iterable]]) -> bytes:
    """Serialize ``{sheet name: rows}`` to .xlsx bytes. The last byte is a line feed, stored as the ZIP comment."""
    sheet_paths = [f"worksheets/sheet{i}.xml" for i, _ in enumerate(sheets, 1)]
    content_types = {"workbook.xml": _WORKBOOK_CONTENT_TYPE} | dict.fromkeys(
        sheet_paths, _SHEET_CONTENT_TYPE
    )
    types_xml = (
        f'<Default Extension="rels" ContentType="{_RELATIONSHIPS_CONTENT_TYPE}"/>'
    )
    types_xml += "".join(
        f'<Override PartName="/xl/{path}" ContentType="{content_type}"/>'
        for path, content_type in content_types.items()
    )
    sheets_xml = "".join(
        f'<sheet name="{sheet_name}" sheetId="{i}" r:id="r{i}"/>'
        for i, sheet_name in enumerate(sheets, 1)
    )
    parts = {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NS}/content-types">{types_xml}</Types>',
        "_rels/.rels": _build_relationships_xml("officeDocument", ["xl/workbook.xml"]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _build_relationships_xml(
            "worksheet", sheet_paths
        ),
    }
    for path, rows in zip(sheet_paths, sheets.values()):
        rows_xml = "".join(_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        archive.comment = b"\n"
        for path, part_xml in parts.items():
            archive.writestr(
                zipfile.ZipInfo(path), _XML_DECLARATION + part_xml, zipfile.ZIP_DEFLATED
            )
    return buffer.getvalue()


def write_workbooks(
    workbooks_df: DataFrame, catalogue: Sequence[str], folder: str
) -> None:
    """Overwrite the folder with one workbook per row, each named by ``file_name`` and listing the catalogue labels.

    The ``rows`` column holds the review sheet's rows in order, as structs with any subset of its columns.
    Missing columns are left empty.
    """
    header = [*REVIEW_HEADERS.values()]
    columns = [*REVIEW_HEADERS]
    catalogue_rows = [[*CATALOGUE_HEADERS.values()], *zip(catalogue)]

    def build_workbook(rows: list[dict]) -> bytes:
        review_rows = [
            header,
            *([row.get(column) for column in columns] for row in rows),
        ]
        return to_xlsx_bytes(
            {REVIEW_SHEET: review_rows, CATALOGUE_SHEET: catalogue_rows}
        )

    def serialize_batch(sheets: pa.Array) -> pa.Array:
        # Spark's text writer passes arbitrary bytes through unchanged and appends the trailing line feed itself.
        return pa.array(
            (build_workbook(rows.as_py()).removesuffix(b"\n") for rows in sheets),
            pa.binary(),
        )

    files_df = workbooks_df.select(
        "file_name",
        batch_udf(serialize_batch, pa.binary())("rows").cast("string").alias("content"),
    )
    with replacing(files_df.limit(0), folder) as writer:
        writer.partitionBy("file_name").text(folder)
    create_files(files_df, "file_name", folder, format="text", compression="none")
