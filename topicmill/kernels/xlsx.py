"""Read selected columns from one sheet of an .xlsx file as text."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

OK = "ok"
UNREADABLE = "unreadable"
NO_SHEET = "no_sheet"
MISSING_COLUMN = "missing_column"

# Raised for truncated archives, other file formats, encrypted files and missing or malformed parts.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    OSError,
    RuntimeError,
    LookupError,
    ValueError,
    ArithmeticError,
)

# OOXML escape for characters that XML cannot represent. Excludes surrogates, which are not valid characters.
_ESCAPE_PATTERN = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


def _iter_elements(
    archive: zipfile.ZipFile, part: str, local_name: str
) -> Iterator[tuple[Element, str]]:
    """Yield ``(element, namespace)`` for each matching element in a part, clearing it after use."""
    suffix = "}" + local_name
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.endswith(suffix):
                yield element, element.tag.removesuffix(local_name)
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship targets, keyed by both relationship id and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join("/", folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _extract_text(item: Element, namespace: str) -> str:
    """Extract the text of a plain or rich-text string item, ignoring phonetic hints."""
    runs = (run.findtext(namespace + "t", "") for run in item.findall(namespace + "r"))
    text = item.findtext(namespace + "t", "") + "".join(runs)
    return (
        _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _value(cell: Element, namespace: str, shared_strings: list[str]) -> str:
    cell_type = cell.get("t", "n")
    if cell_type == "inlineStr":
        return "".join(
            _extract_text(item, namespace) for item in cell.findall(namespace + "is")
        )
    value = cell.findtext(namespace + "v", "")
    if value and cell_type == "s":
        return shared_strings[int(value)]
    if value and cell_type == "b":
        return "TRUE" if value == "1" else "FALSE"
    if value and cell_type == "n" and not value.isdigit() and float(value).is_integer():
        return str(int(Decimal(value)))
    return value


def _parse_column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _iter_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each row's number and values by column. A row or cell without an address follows the previous one."""
    row_number = 0
    for row, namespace in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        column, values = 0, {}
        for cell in row.findall(namespace + "c"):
            address = cell.get("r")
            column = _parse_column_number(address) if address else column + 1
            values[column] = _value(cell, namespace, shared_strings)
        yield row_number, values


def _read_sheet(
    archive: zipfile.ZipFile, sheet_name: str, headers: Sequence[str]
) -> tuple[str, list[tuple]]:
    if archive.testzip() is not None:
        return UNREADABLE, []
    workbook = _read_relationships(archive, "")["officeDocument"]
    rels = _read_relationships(archive, workbook)
    sheet_rel_ids = {
        entry.get("name"): value
        for entry, _ in _iter_elements(archive, workbook, "sheet")
        for key, value in entry.items()
        if key.endswith("}id")
    }
    if sheet_name not in sheet_rel_ids:
        return NO_SHEET, []
    string_items = (
        _iter_elements(archive, rels["sharedStrings"], "si")
        if "sharedStrings" in rels
        else ()
    )
    rows = _iter_rows(
        archive,
        rels[sheet_rel_ids[sheet_name]],
        [_extract_text(*item) for item in string_items],
    )
    row_number, header = next(rows, (1, {}))
    first_column_by_name = {
        name: column for column, name in sorted(header.items(), reverse=True)
    }
    if row_number != 1 or not first_column_by_name.keys() >= set(headers):
        return MISSING_COLUMN, []
    columns = [first_column_by_name[name] for name in headers]
    projected_rows = (
        (row_number, [values.get(column) or None for column in columns])
        for row_number, values in rows
    )
    return OK, [
        (row_number, *cells) for row_number, cells in projected_rows if any(cells)
    ]


def read_sheet(
    content: bytes, sheet_name: str, headers: Sequence[str]
) -> tuple[str, list[tuple]]:
    """Read the ``headers`` columns and return a status and ``(row_number, *cells)`` for each non-empty data row.

    The format limits a sheet to 1,048,576 rows, which bounds memory usage.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return _read_sheet(archive, sheet_name, headers)
    except _CORRUPT_FILE_ERRORS:
        return UNREADABLE, []
