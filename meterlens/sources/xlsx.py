"""Cell parser for a single .xlsx file (ECMA-376), used by the workbook reader."""

import io
import math
import posixpath
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from xml.etree import ElementTree

# Exceptions that a corrupt archive or XML part can raise.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)
# Excel worksheet size limits.
_MAX_ROWS = 1_048_576
_MAX_COLUMNS = 16_384

Cell = tuple[int, float | None, str | None]


class Sheet(NamedTuple):
    """A sheet's column headings and non-empty (col_no, number, text) cells by row, or its parse error."""

    name: str | None
    headings: list[str]
    rows: dict[int, list[Cell]]
    problem: str | None = None


def read_sheets(content: bytes | None) -> Iterator[Sheet]:
    """Yield a workbook's sheets one at a time. An unreadable file yields one unnamed sheet with the error."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        sheet_paths, shared_strings = _read_workbook_metadata(archive)
    except _CORRUPT_FILE_ERRORS as error:
        yield Sheet(None, [], {}, repr(error))
        return
    for name, sheet_path in sheet_paths.items():
        try:
            rows = _read_rows(archive, sheet_path, shared_strings)
        except _CORRUPT_FILE_ERRORS as error:
            yield Sheet(name, [], {}, repr(error))
        else:
            num_columns = max(
                (cell[0] for cells in rows.values() for cell in cells), default=0
            )
            yield Sheet(name, _build_headings(rows.pop(1, []), num_columns), rows)


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    part_dir, name = posixpath.split(part_path)
    relationships = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(part_dir, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(part_dir, rel.attrib["Target"])
        ).lstrip("/")
        relationships[rel.attrib["Id"]] = relationships[
            posixpath.basename(rel.get("Type", ""))
        ] = target
    return relationships


def _read_workbook_metadata(
    archive: zipfile.ZipFile,
) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to part paths, and the workbook's shared strings."""
    workbook_path = (
        _read_relationships(archive, "")["officeDocument"]
        if "_rels/.rels" in archive.namelist()
        else "xl/workbook.xml"
    )
    relationships = _read_relationships(archive, workbook_path)
    sheet_paths = {}
    for sheet in ElementTree.fromstring(archive.read(workbook_path)).iterfind(
        "{*}sheets/{*}sheet"
    ):
        rel_id = next(
            (value for key, value in sheet.items() if key.endswith("}id")), None
        )
        sheet_paths[sheet.attrib["name"]] = relationships.get(rel_id, "")
    strings_path = relationships.get("sharedStrings", "xl/sharedStrings.xml")
    if strings_path not in archive.namelist():
        return sheet_paths, []
    return sheet_paths, [
        _join_text_runs(item)
        for item in ElementTree.fromstring(archive.read(strings_path)).iterfind("{*}si")
    ]


def _join_text_runs(element: ElementTree.Element) -> str:
    """Concatenate an element's rich text runs, excluding phonetic hints."""
    return "".join(
        (child.text or "") if child.tag.endswith("}t") else _join_text_runs(child)
        for child in element
        if child.tag.endswith(("}t", "}r", "}is"))
    )


def _read_rows(
    archive: zipfile.ZipFile, sheet_path: str, shared_strings: list[str]
) -> dict[int, list[Cell]]:
    rows, row_no = {}, 0
    with archive.open(sheet_path) as xml_file:
        for _, element in ElementTree.iterparse(xml_file):
            if element.tag.endswith("}row"):
                row_no = int(element.get("r", row_no + 1))
                if not 1 <= row_no <= _MAX_ROWS:
                    raise ValueError(f"row {row_no} is outside the grid")
                if cells := list(_parse_non_empty_cells(element, shared_strings)):
                    rows[row_no] = cells
                element.clear()
    return rows


def _parse_non_empty_cells(
    row: ElementTree.Element, shared_strings: list[str]
) -> Iterator[Cell]:
    namespace, col_no = row.tag.removesuffix("row"), 0
    value_tag = f"{namespace}v"
    for cell in row.findall(f"{namespace}c"):
        col_no = _parse_column_number(cell.get("r", "")) or col_no + 1
        cell_type = cell.get("t", "n")
        raw_value = (
            _join_text_runs(cell)
            if cell_type == "inlineStr"
            else cell.findtext(value_tag)
        )
        if not raw_value:
            continue
        if cell_type in ("n", "b"):
            if math.isfinite(number := float(raw_value)):
                yield col_no, number, None
        elif text := shared_strings[int(raw_value)] if cell_type == "s" else raw_value:
            yield col_no, None, text


def _parse_column_number(address: str) -> int:
    col_no = 0
    for letter in address.rstrip("0123456789"):
        col_no = col_no * 26 + ord(letter) - ord("@")
    if not 0 <= col_no <= _MAX_COLUMNS:
        raise ValueError(f"cell {address} is outside the grid")
    return col_no


def _build_headings(header_row: list[Cell], num_columns: int) -> list[str]:
    """Build a heading for every column, naming blank ones by position and suffixing duplicates."""
    text_by_col = {col_no: text for col_no, _, text in header_row}
    headings, counts = [], Counter()
    for position in range(num_columns):
        heading = text_by_col.get(position + 1) or f"Unnamed: {position}"
        headings.append(f"{heading}.{counts[heading]}" if counts[heading] else heading)
        counts[heading] += 1
    return headings
