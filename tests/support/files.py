"""Builders for synthetic XLSX workbooks, ZIP archives and budget CSV files."""

import csv
import io
import zipfile
from collections.abc import Mapping, Sequence
from xml.sax.saxutils import escape

from tendermill.schema import BUDGET_HEADERS, SHEET_HEADERS

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_OFFICE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/package/2006/relationships"
)

# Columns D and I of the portal's sheet are blank.
SHEET_LETTERS = "BCEFGHJKLMNO"

# Cell styles of the test workbooks, in index order: general, built-in date, custom date, custom number.
_STYLES_XML = (
    f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


def build_archive(
    members: Mapping[str, bytes | str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def _build_relationships_xml(*relationships: tuple[str, str]) -> str:
    entries = "".join(
        f'<Relationship Id="r{index}" Type="{_OFFICE_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    )
    return (
        f'<Relationships xmlns="{_PACKAGE_RELATIONSHIPS_NS}">{entries}</Relationships>'
    )


def build_workbook(
    rows_xml: str, shared_strings_xml: str = "", date1904: bool = False
) -> bytes:
    """Build a workbook with the rows in its first sheet, plus an empty sheet that sorts first by name and ID."""
    return build_archive(
        {
            "_rels/.rels": _build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": (
                f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_OFFICE_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/><sheets>'
                '<sheet name="Lines" sheetId="2" r:id="r1"/><sheet name="About" sheetId="1" r:id="r0"/>'
                "</sheets></workbook>"
            ),
            "xl/_rels/workbook.xml.rels": _build_relationships_xml(
                ("worksheet", "worksheets/sheet1.xml"),
                ("worksheet", "/xl/worksheets/sheet2.xml"),
                ("styles", "styles.xml"),
                ("sharedStrings", "sharedStrings.xml"),
            ),
            "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
            "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            "xl/styles.xml": _STYLES_XML,
            "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
        }
    )


def build_text_row(row_number: int, text_by_column: Mapping[str, str | None]) -> str:
    """Build the XML for a row of inline strings, keyed by column letter."""
    cells = "".join(
        f'<c r="{letter}{row_number}" t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        for letter, text in sorted(text_by_column.items())
        if text is not None
    )
    return f'<row r="{row_number}">{cells}</row>'


def build_header_row(headers: Sequence[str] = tuple(SHEET_HEADERS)) -> str:
    return build_text_row(8, dict(zip(SHEET_LETTERS, headers)))


def build_lines_zip(
    lines: Sequence[dict], headers: Sequence[str] = tuple(SHEET_HEADERS)
) -> bytes:
    """Build a portal ZIP export from raw tender lines, with columns in ``headers`` order."""
    rows = [
        build_text_row(
            line["sheet_row"],
            {
                col: line.get(SHEET_HEADERS[name])
                for col, name in zip(SHEET_LETTERS, headers)
            },
        )
        for line in sorted(lines, key=lambda line: line["sheet_row"])
    ]
    preamble = build_text_row(2, {"B": "Llamados vigentes"})
    return build_archive(
        {
            "lines.xlsx": build_workbook(
                preamble + build_header_row(headers) + "".join(rows)
            )
        }
    )


def build_budget_csv(
    records: Sequence[dict], headers: Sequence[str] = tuple(BUDGET_HEADERS)
) -> bytes:
    """Build a portal CSV export from raw budget records."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, delimiter=";")
    writer.writerow(headers)
    for record in sorted(records, key=lambda record: record["csv_row"]):
        writer.writerow(record[BUDGET_HEADERS[header]] for header in headers)
    return buffer.getvalue().encode()


def build_export_row(
    run: dict, lines: Sequence[dict], budgets: Sequence[dict] = ()
) -> dict:
    """Build a run's ``landed_exports`` row from the lines and budgets matching its ``snapshot_id``."""
    run_lines = [line for line in lines if line["snapshot_id"] == run["snapshot_id"]]
    run_budgets = [
        budget for budget in budgets if budget["snapshot_id"] == run["snapshot_id"]
    ]
    return {
        **run,
        "zip_bytes": build_lines_zip(run_lines),
        "csv_bytes": build_budget_csv(run_budgets),
    }
