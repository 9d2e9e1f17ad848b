"""Parse the cell values of a single XLSX sheet. Runs on executors, one workbook at a time."""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

# Exceptions raised when reading a truncated, encrypted or corrupt workbook.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Characters that are invalid in XML are escaped as _xHHHH_, as is an underscore that would start such a sequence.
_ESCAPE = re.compile("_x(00[0-9A-Fa-f]{2})_")


class Sheet(NamedTuple):
    name: str
    dates_from_1904: bool
    # One-based row numbers, each with its non-empty cells keyed by zero-based column index.
    rows: Iterator[tuple[int, dict[int, str | float]]]


def open_sheet(content: bytes, sheet_index: int) -> Sheet:
    """Open a sheet by its index in tab order, regardless of its part name in the archive."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_part = _read_relationships(archive, "")["officeDocument"]
    workbook = fromstring(archive.read(workbook_part))
    parts = _read_relationships(archive, workbook_part)
    sheet_attrs = {
        _local_name(key): value
        for key, value in workbook.findall("{*}sheets/{*}sheet")[sheet_index].items()
    }
    string_items = (
        _iter_elements(archive, parts["sharedStrings"], "si")
        if "sharedStrings" in parts
        else ()
    )
    shared_strings = [_extract_text(item) for item in string_items]
    dates_from_1904 = any(
        item.get("date1904") in ("1", "true")
        for item in workbook.findall("{*}workbookPr")
    )
    return Sheet(
        sheet_attrs["name"],
        dates_from_1904,
        _parse_rows(
            _iter_elements(archive, parts[sheet_attrs["id"]], "row"), shared_strings
        ),
    )


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the parts referenced by ``part``, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    parts = {}
    for relationship in fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, relationship.attrib["Target"])
        ).lstrip("/")
        parts[relationship.attrib["Id"]] = parts[
            posixpath.basename(relationship.attrib["Type"])
        ] = target
    return parts


def _iter_elements(archive: zipfile.ZipFile, part: str, name: str) -> Iterator[Element]:
    with archive.open(part) as stream:
        for _, element in iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _parse_rows(
    rows: Iterator[Element], shared_strings: list[str]
) -> Iterator[tuple[int, dict[int, str | float]]]:
    row_number = 0
    for row in rows:
        row_number = int(row.get("r", row_number + 1))
        column_index = -1
        cells = {}
        for cell in row:
            column_index = (
                _column_number(cell.get("r"))
                if "r" in cell.attrib
                else column_index + 1
            )
            if (value := _parse_cell_value(cell, shared_strings)) != "":
                cells[column_index] = value
        yield row_number, cells


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> str | float:
    cell_type = cell.get("t", "n")
    for child in cell:
        name = _local_name(child.tag)
        if name == "is":
            return _extract_text(child)
        if name == "v" and child.text:
            if cell_type == "s":
                return shared_strings[int(child.text)]
            if cell_type == "b":
                return str(child.text == "1")
            if cell_type == "d":
                return (
                    child.text.replace("T", " ").removesuffix("Z").removesuffix(".000")
                )
            return float(child.text) if cell_type == "n" else child.text
    return ""


def _extract_text(item: Element) -> str:
    """Concatenate the plain text and rich text runs of a string item, excluding phonetic hints."""
    nodes = [
        node
        for child in item
        for node in (child if _local_name(child.tag) == "r" else [child])
    ]
    text = "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    return _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)


def _column_number(address: str) -> int:
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number - 1


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]
