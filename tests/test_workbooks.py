"""Tests for parsing workbooks and building the daily table from them."""

import csv
from datetime import UTC, date, datetime

import pytest

from meterlens.jobs import ingest
from meterlens.operators.closings import filter_closing_rows
from meterlens.operators.daily_cells import discover_catalog
from meterlens.plans import ingestion
from meterlens.session import create_small_dataframe
from meterlens.sources.daily_csv import scan_daily_files
from meterlens.sources.tables import SCHEMAS, load_table
from meterlens.sources.workbooks import (
    to_sheet_rows,
    read_closing_rows,
    read_workbooks,
    scan_workbook_files,
    workbook_cells,
)
from meterlens.sources.xlsx import read_sheets
from tests import brute_force
from tests.compare import assert_rows, read_json_records, to_tuples
from tests.workbook_builder import build_workbook

DAILY_CELLS_SCHEMA = (
    "plant_id long, reading_date date, sheet string, metric string, cell_number double"
)


def make_workbooks_df(spark, sheets):
    return create_small_dataframe(
        spark,
        [(1, 1, "Totalizadores.xlsx", datetime.now(UTC), build_workbook(sheets))],
        SCHEMAS["workbooks"],
    )


def test_parses_all_cell_types():
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1"><v>7</v></c><c r="C1" t="s"><v>0</v></c></row>
        <row r="4">
          <c r="A4" t="s"><v>1</v></c><c r="B4"><f>1+1</f><v>2</v></c><c r="C4" t="e"><v>#REF!</v></c>
          <c r="D4" t="str"><f>A1</f><v> x </v></c><c r="E4" s="1"/><c r="F4" t="s"><v>2</v></c>
          <c r="G4"><f>A1</f></c><c r="AB4" t="b"><v>1</v></c>
        </row>
        <row><c/><c t="inlineStr"><is><r><t>a</t></r><r><t>&amp;b</t></r></is></c></row>"""
    rich_text_xml = '<r><t xml:space="preserve">Sala </t></r><r><rPr/><t>Maq</t></r><rPh><t>no</t></rPh>'
    shared_strings = ["<t>Hl</t>", rich_text_xml, "<t/>"]
    (sheet,) = read_sheets(build_workbook({"A & B": rows_xml}, shared_strings))
    assert (sheet.name, sheet.problem) == ("A & B", None)
    assert sheet.headings[:4] == ["Hl", "Unnamed: 1", "Hl.1", "Unnamed: 3"]
    assert sheet.rows == {
        4: [
            (1, None, "Sala Maq"),
            (2, 2.0, None),
            (3, None, "#REF!"),
            (4, None, " x "),
            (28, 1.0, None),
        ],
        5: [(2, None, "a&b")],
    }


# The sheet XML is intentionally malformed.
@pytest.mark.parametrize(
    "damage",
    [
        "<row><c",
        "<row><c><v>x</v></c></row>",
        '<row><c t="s"><v>9</v></c></row>',
        '<row r="9999999999"/>',
        '<row><c r="ZZZZZZZZ1"><v>1</v></c></row>',
    ],
)
def test_malformed_sheet_yields_no_rows_without_affecting_other_sheets(damage):
    content = build_workbook(
        {"broken": '<row r="2"><c><v>1</v></c></row>' + damage, "sound": [["a"], [1]]}
    )
    malformed_sheet, valid_sheet = read_sheets(content)
    assert malformed_sheet.problem and not malformed_sheet.rows
    assert valid_sheet.rows == {2: [(1, 1.0, None)]}


def test_sheet_exceeding_batch_size_is_read_in_full(spark):
    content = build_workbook({"long": [["n"], *([n] for n in range(12000))]})
    workbooks_df = create_small_dataframe(
        spark,
        [(1, 1, "Totalizadores.xlsx", datetime.now(UTC), content)],
        SCHEMAS["workbooks"],
    )
    cells_df = workbook_cells(read_workbooks(workbooks_df))
    assert_rows(
        cells_df.select("row_no", "cell_number"),
        [(n + 2, float(n)) for n in range(12000)],
    )


def test_cells_match_brute_force(spark, any_dir):
    expected = [
        (
            workbook["workbook_id"],
            workbook["plant_id"],
            sheet,
            row_no,
            col_no,
            headers[col_no],
        )
        + brute_force.split_number_and_text(value)
        for workbook, sheet, headers, rows in brute_force.sheets(any_dir)
        for row_no, row in (rows or {}).items()
        for col_no, value in row.items()
    ]
    assert_rows(ingestion.read_workbook_cells(spark, any_dir), expected)


def test_meter_rows_match_brute_force(spark, any_dir):
    expected = [
        (
            workbook["workbook_id"],
            workbook["plant_id"],
            workbook["file_name"],
            sheet,
            row_no,
            dia,
            hora,
            workbook["uploaded_at"],
        )
        + (header, *brute_force.split_number_and_text(value))
        for workbook, sheet, headers, rows in brute_force.sheets(any_dir)
        for row_no, dia, hora, cells in brute_force.parse_meter_rows(headers, rows)
        for header, value in cells.items() or [(None, None)]
    ]
    assert_rows(ingestion.workbook_meter_rows(spark, any_dir), expected)


def test_sheet_audit_matches_brute_force(spark, any_dir):
    expected = []
    for workbook, sheet, headers, rows in brute_force.sheets(any_dir):
        dates = [day for _, day, _ in brute_force.closing_rows(headers, rows)]
        valid_dates = [day for day in dates if day]
        if rows is None:
            status = "bad_sheet" if sheet else "bad_file"
        else:
            status = (
                "ok"
                if valid_dates
                else (
                    "no_closing"
                    if brute_force.is_meter_sheet(headers)
                    else "not_meter_sheet"
                )
            )
        date_range = min(valid_dates, default=None), max(valid_dates, default=None)
        expected.append(
            (
                workbook["workbook_id"],
                sheet,
                workbook["plant_id"],
                status,
                len(valid_dates),
                dates.count(None),
                *date_range,
            )
        )
    assert {row[3] for row in expected} >= {
        "ok",
        "bad_file",
        "bad_sheet",
        "not_meter_sheet",
    }
    assert_rows(ingestion.workbook_sheet_audit(spark, any_dir), expected)


def test_daily_table_matches_brute_force(spark, any_dir):
    assert_rows(
        ingestion.build_daily_table(spark, any_dir), brute_force.daily_table(any_dir)
    )


def test_ingest_writes_csv_checksum_and_reports_and_overwrites_on_rerun(
    spark, odd_dir, tiny_dir, tmp_path
):
    ingest.build_daily_table(load_table(spark, tiny_dir, "workbooks"), str(tmp_path))
    (first_summary,) = read_json_records(tmp_path / "checksum")
    cells = to_tuples(
        ingest.build_daily_table(load_table(spark, odd_dir, "workbooks"), str(tmp_path))
    )

    part_files = (tmp_path / "daily_csv").glob("plant_id=*/part-*")
    records = [
        (path.parent.name, record)
        for path in part_files
        for record in csv.DictReader(path.open(newline=""))
    ]
    written_cells = {
        (int(partition_dir.removeprefix("plant_id=")), record["Date"], name): text
        for partition_dir, record in records
        for name, text in list(record.items())[1:]
        if text
    }
    assert written_cells == {
        (plant_id, str(day), metric): text or str(number)
        for plant_id, day, _, metric, number, text in cells
    }
    assert not any(None in (*record, *record.values()) for _, record in records)
    (summary,) = read_json_records(tmp_path / "checksum")
    assert (summary["row_count"], summary["column_count"]) == (
        len(records),
        len({cell[3] for cell in cells}),
    )
    assert summary["checksum"] != first_summary["checksum"]
    unreadable = sorted(
        str(error["sheet"]) for error in read_json_records(tmp_path / "unreadable")
    )
    assert unreadable == ["None"] * 4 + ["Rota"] * 6
    assert "Total" in {row["dia"] for row in read_json_records(tmp_path / "undated")}


def test_scan_discovers_workbooks_in_plant_partition_directories(spark, tmp_path):
    for name in (
        "plant_id=5000000001/2023/Totalizadores ñ 1.xlsx",
        "Totalizadores.xlsx",
        "notes.txt",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(build_workbook({"s": [["a"], [1]]}))
    workbooks_df = scan_workbook_files(spark, str(tmp_path))
    expected = [(5000000001, "Totalizadores ñ 1.xlsx"), (0, "Totalizadores.xlsx")]
    assert_rows(workbooks_df.select("plant_id", "file_name"), expected)
    assert workbook_cells(read_workbooks(workbooks_df)).count() == 2


def test_ingest_scan_emits_only_closing_rows(spark, any_dir):
    workbooks_df = load_table(spark, any_dir, "workbooks")
    closing_rows_df = read_closing_rows(workbooks_df)
    all_rows_df = to_sheet_rows(read_workbooks(workbooks_df))
    expected = to_tuples(filter_closing_rows(all_rows_df))
    assert_rows(to_sheet_rows(closing_rows_df), expected)
    assert (
        closing_rows_df.where("row_no IS NOT NULL AND headings IS NULL").count()
        == len(expected)
        < all_rows_df.count()
    )


def test_daily_csv_round_trips_1500_meters_and_special_characters(spark, tmp_path):
    headers = ['say "hi", ñ\nagain', " padded\\ ", *(f"M{n}" for n in range(1498))]
    first_row, second_row = ['a,"b"\n\nc', " #REF! ", *range(1, 1499)], [
        None,
        0.1,
        *range(2, 1400),
    ]
    workbooks_df = make_workbooks_df(
        spark,
        {
            "s": [
                ["DIA", "HORA", *headers],
                [45000, "23:59", *first_row],
                [45001, "23:59", *second_row],
            ]
        },
    )
    cells_df = ingest.build_daily_table(workbooks_df, str(tmp_path / "a"))
    imported_df = ingest.import_daily_files(
        scan_daily_files(spark, str(tmp_path / "a/daily_csv")), str(tmp_path / "b")
    )
    assert cells_df.select("metric").distinct().count() == 1500
    assert_rows(
        imported_df.dropna(subset=["metric"]).dropna(
            "all", subset=["cell_number", "cell_text"]
        ),
        to_tuples(cells_df),
    )


def test_headers_colliding_after_suffixing_are_renamed_and_reported(spark, tmp_path):
    workbooks_df = make_workbooks_df(
        spark,
        {
            "s": [
                ["DIA", "HORA", "A", "A", "A.1", "A.1.1"],
                ["2023-01-01", "23:59", 1, 2, 3, 4],
            ]
        },
    )
    cells_df = ingest.build_daily_table(workbooks_df, str(tmp_path)).select(
        "metric", "cell_number"
    )
    assert_rows(
        cells_df, [("s_A", 1.0), ("s_A.1", 2.0), ("s_A.1.1.1", 3.0), ("s_A.1.1", 4.0)]
    )
    assert [record["sheet"] for record in read_json_records(tmp_path / "renamed")] == [
        "s"
    ]


def test_column_name_depends_on_exact_header_and_not_on_other_meters(spark):
    def build_catalog(*metrics):
        readings = [(1, date(2023, 1, 1), "s", name, 1.0) for name in metrics]
        return discover_catalog(
            create_small_dataframe(spark, readings, DAILY_CELLS_SCHEMA)
        )

    uppercase_meter, mixed_case_meter = build_catalog("s_Frio (Kw)", "s_FRIO (KW)")
    assert (
        uppercase_meter.column != mixed_case_meter.column
        and mixed_case_meter.column.startswith("m_s_frio_kw_")
    )
    assert mixed_case_meter in build_catalog("s_Aire (Kw)", "s_Frio (Kw)")
