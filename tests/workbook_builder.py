"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def _column_letters(col_index):
    return (_column_letters(col_index // 26 - 1) if col_index >= 26 else "") + chr(
        ord("A") + col_index % 26
    )


def _cell_xml(address, value):
    if value is None:
        return ""
    if isinstance(value, str):
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
    return f'<c r="{address}"><v>{value!r}</v></c>'


def _sheet_xml(rows):
    if not isinstance(rows, str):
        rows = "".join(
            f'<row r="{row_no}">'
            + "".join(
                _cell_xml(f"{_column_letters(col_index)}{row_no}", value)
                for col_index, value in enumerate(row)
            )
            + "</row>"
            for row_no, row in enumerate(rows, 1)
        )
    return (
        f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>'
    )


def build_workbook(sheets, shared_strings=()):
    """Return .xlsx bytes built from a mapping of sheet names to row lists or raw row XML."""
    indexed_sheets = list(enumerate(sheets.items(), 1))
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} sheetId="{n}" r:id="rId{n}"/>'
        for n, (name, _) in indexed_sheets
    )
    rels_xml = "".join(
        f'<Relationship Id="rId{n}" Type="{DOCUMENT_RELS_NS}/worksheet" Target="/xl/worksheets/part{len(sheets) - n}.xml"/>'
        for n, _ in indexed_sheets
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        workbook_xml = f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><sheets>{sheets_xml}</sheets></workbook>'
        archive.writestr("xl/workbook.xml", workbook_xml)
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{PACKAGE_RELS_NS}">{rels_xml}</Relationships>',
        )
        if shared_strings:
            shared_strings_xml = "".join(f"<si>{item}</si>" for item in shared_strings)
            archive.writestr(
                "xl/sharedStrings.xml",
                f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
            )
        for n, (_, rows) in indexed_sheets:
            archive.writestr(
                f"xl/worksheets/part{len(sheets) - n}.xml", _sheet_xml(rows)
            )
    return buffer.getvalue()
