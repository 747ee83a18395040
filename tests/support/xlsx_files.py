"""Write small .xlsx files and read them back with a reference parser that shares no code with the library."""

import io
import re
import zipfile
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import escape

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _relationships_xml(relationships: dict[str, tuple[str, str]]) -> str:
    items = (
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{"".join(items)}</Relationships>'


def _text_runs_xml(text: str) -> str:
    def render_text(part: str) -> str:
        return '<t xml:space="preserve">' + escape(part, {"\r": "&#13;"}) + "</t>"

    return (
        render_text(text)
        if len(text) < 6
        else f"<r>{render_text(text[:2])}</r><r><rPr><b/></rPr>{render_text(text[2:])}</r>"
    )


def build_xlsx_archive(sheets: dict[str, str], shared_strings_xml: str = "") -> bytes:
    """Build a workbook from each sheet's row XML. Worksheet files are numbered in reverse sheet order."""
    sheet_ids = {name: len(sheets) - i for i, name in enumerate(sheets)}
    entries = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="rId{n}"/>'
        for name, n in sheet_ids.items()
    )
    relationships = {
        f"rId{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids.values()
    }
    parts = {
        "_rels/.rels": _relationships_xml(
            {"rId1": ("officeDocument", "xl/workbook.xml")}
        ),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{entries}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            relationships | {"rId0": ("sharedStrings", "/xl/sharedStrings.xml")}
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    for name, n in sheet_ids.items():
        sheet_xml = f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheets[name]}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{n}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def workbook(sheets: dict[str, list[list]], inline: bool = False) -> bytes:
    """Build a workbook from rows of strings and integers, omitting cells that are ``None``."""
    shared_strings: dict[str, int] = {}

    def render_cell(address: str, value: str | int) -> str:
        if isinstance(value, int):
            return f'<c r="{address}"><v>{value}</v></c>'
        if inline:
            return (
                f'<c r="{address}" t="inlineStr"><is>{_text_runs_xml(value)}</is></c>'
            )
        return f'<c r="{address}" t="s"><v>{shared_strings.setdefault(value, len(shared_strings))}</v></c>'

    def render_row(row_number: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(65 + i)}{row_number}", value)
            for i, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_number}">{"".join(cells)}</row>'

    xml_by_sheet = {
        name: "".join(render_row(*numbered_row) for numbered_row in enumerate(rows, 1))
        for name, rows in sheets.items()
    }
    return build_xlsx_archive(
        xml_by_sheet,
        "".join(f"<si>{_text_runs_xml(text)}</si>" for text in shared_strings),
    )


def _extract_text(node: minidom.Element, tag: str) -> str:
    return "".join(
        child.data
        for element in node.getElementsByTagName(tag)
        for child in element.childNodes
    )


def read_columns(
    content: bytes, sheet_name: str, headers: list[str]
) -> tuple[str, list[tuple]]:
    """Return the workbook's parse status, plus the row number and requested cells of each non-empty row."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        parts = {
            name: minidom.parseString(archive.read(name)) for name in archive.namelist()
        }
    except (zipfile.BadZipFile, ExpatError):
        return "unreadable", []

    def find_elements(part: str, tag: str) -> list[minidom.Element]:
        return parts[part].getElementsByTagName(tag) if part in parts else []

    rel_ids = [
        s.getAttribute("r:id")
        for s in find_elements("xl/workbook.xml", "sheet")
        if s.getAttribute("name") == sheet_name
    ]
    if not rel_ids:
        return "no_sheet", []
    (relationship,) = (
        r
        for r in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
        if r.getAttribute("Id") in rel_ids
    )
    shared_strings = [
        _extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells_by_row: dict[int, dict[str, str]] = {1: {}}
    for cell in find_elements("xl/" + relationship.getAttribute("Target"), "c"):
        column_letters, row_number = re.fullmatch(
            r"([A-Z]+)(\d+)", cell.getAttribute("r")
        ).groups()
        value = _extract_text(cell, "v") + _extract_text(cell, "t")
        cells_by_row.setdefault(int(row_number), {})[column_letters] = (
            shared_strings[int(value)] if cell.getAttribute("t") == "s" else value
        )
    columns = {
        name: column_letters for column_letters, name in cells_by_row.pop(1).items()
    }
    if any(header not in columns for header in headers):
        return "missing_column", []
    rows = [
        (row_number, *(cells.get(columns[header]) or None for header in headers))
        for row_number, cells in cells_by_row.items()
    ]
    return "ok", [row for row in rows if any(row[1:])]
