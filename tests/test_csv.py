"""Tests for parsing plant CSV exports and writing CSV job output."""

import csv
import io
import random

from meterlens.jobs import exports, ingest
from meterlens.plans import ingestion
from meterlens.sources.catalog import load_catalog
from meterlens.sources.daily_csv import (
    explode_csv_cells,
    parse_csv_records,
    scan_daily_files,
)
from meterlens.sources.experiment_log import (
    Trial,
    append_runs,
    log_experiments,
    read_experiment_log,
)
from meterlens.sources.tables import load_table
from tests.brute_force import parse_iso_date, plain
from tests.compare import assert_rows, read_json_records, read_records
from tests.odd_tables import write_tables

csv.field_size_limit(10**7)


def parse_csv_file(file):
    """Return the header, the valid records keyed by record number, and the rejected record numbers."""
    text = (file["csv_text"] or "").removeprefix("\ufeff")
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    valid = {
        n: record
        for n, record in enumerate(records, 1)
        if parse_iso_date(record[0]) and len(record) <= len(header)
    }
    return header, valid, [n for n in range(1, len(records) + 1) if n not in valid]


def expected_cells(data_dir):
    for file in read_records(data_dir, "daily_files"):
        header, valid, _ = parse_csv_file(file)
        for record_no, record in valid.items():
            for col_no, (name, field) in enumerate(zip(header, record), 1):
                if col_no > 1 and field:
                    cell_key = file["file_id"], record_no, col_no
                    yield *cell_key, file["plant_id"], parse_iso_date(
                        record[0]
                    ), name, field, plain(field)


def test_cells_match_stdlib_csv_reader(spark, any_dir):
    assert_rows(ingestion.read_daily_csv(spark, any_dir), expected_cells(any_dir))


def test_fuzzed_input_parses_like_stdlib_csv_reader(spark, tmp_path):
    # The input is deliberately malformed, with stray and unclosed quotes.
    rng = random.Random(3)
    tokens = (
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\r\n",
        "\n2023-01-01,",
        "\n2023-01-01,",
        "1",
        " ",
        "x",
    )
    texts = [
        "Date,a,b,c,d" + "".join(rng.choices(tokens, k=rng.randint(0, 30)))
        for _ in range(2000)
    ]
    folder = write_tables(
        tmp_path, daily_files=[(n, 1, "f.csv", text) for n, text in enumerate(texts)]
    )
    assert_rows(ingestion.read_daily_csv(spark, folder), expected_cells(folder))


def test_overview_matches_brute_force(spark, any_dir):
    expected = []
    for file in read_records(any_dir, "daily_files"):
        header, valid, rejected = parse_csv_file(file)
        days, meters = [parse_iso_date(record[0]) for record in valid.values()], header[
            1:
        ]
        non_empty_cells = [
            (n, field)
            for record in valid.values()
            for n, field in enumerate(record)
            if n and field
        ]
        text_columns = {n for n, field in non_empty_cells if plain(field) is None}
        target = next(
            (name for name in meters if "Frio" in name and "(Kw)" in name), None
        )
        record_stats = (
            len(valid),
            len(rejected),
            min(days, default=None),
            max(days, default=None),
        )
        column_counts = len(meters), len(meters) - len(text_columns), len(text_columns)
        expected.append(
            (file["file_id"], file["plant_id"], *record_stats, *column_counts, target)
        )
    assert_rows(ingestion.dataset_overview(spark, any_dir), expected)


def test_import_keeps_last_record_per_plant_and_date(spark, data_dir):
    latest_records = {}
    for file in sorted(
        read_records(data_dir, "daily_files"),
        key=lambda file: (file["file_name"], file["file_id"]),
    ):
        header, valid, _ = parse_csv_file(file)
        latest_records |= {
            (file["plant_id"], parse_iso_date(record[0])): dict(zip(header, record))
            for record in valid.values()
        }
    expected = [
        (*key, metric, plain(field), field if field and plain(field) is None else None)
        for key, fields in latest_records.items()
        for metric, field in list(fields.items())[1:]
    ]
    assert {row[2] for row in expected} > {
        meter.metric for meter in load_catalog(spark, data_dir)
    }
    assert_rows(ingestion.import_daily_files(spark, data_dir).drop("sheet"), expected)


def test_import_keeps_blank_days_and_first_duplicate_column(spark, tiny_dir, tmp_path):
    header = "Date,Consolidado EE_Frio (Kw),Consolidado EE_Frio (Kw)\n"
    files = [
        (
            2,
            1,
            "a.csv",
            header
            + "2023-01-01,1,9\n2023-01-02,2,9\n2023-01-03,3,9\n2023-01-04,4,9\n2023-01-04,#REF!,9",
        ),
        (1, 1, "b.csv", header + "2023-01-02,\n2023-01-03,30,9,too long"),
        (3, 1, "c.csv", None),
    ]
    folder = write_tables(
        tmp_path, daily_files=files, meters=read_records(tiny_dir, "meters")
    )
    imported = ingestion.import_daily_files(spark, folder).selectExpr(
        "day(reading_date)", "cell_number"
    )
    assert_rows(imported, [(1, 1.0), (2, None), (3, 3.0), (4, None)])


def test_invalid_records_are_quarantined_with_reason(spark, odd_dir, tmp_path):
    ingest.load_daily_files(load_table(spark, odd_dir, "daily_files"), str(tmp_path))
    quarantined = read_json_records(tmp_path / "quarantine")
    expected = [
        (file["file_name"], n)
        for file in read_records(odd_dir, "daily_files")
        for n in parse_csv_file(file)[2]
    ]
    assert sorted(
        (record["file_name"], record["record_no"]) for record in quarantined
    ) == sorted(expected)
    assert {record["rejection"] for record in quarantined} == {
        "invalid date",
        "more fields than the header",
    }


def test_reads_files_from_directory(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\ufeffDate,Cámara\n2023-01-01,2\n", encoding="utf-8"
    )
    cells = explode_csv_cells(parse_csv_records(scan_daily_files(spark, str(tmp_path))))
    assert_rows(cells.select("metric", "cell_number"), [("Cámara", 2.0)])


def test_export_uses_spreadsheet_names_and_overwrites_existing_files(
    spark, tiny_dir, tmp_path
):
    days = load_table(spark, tiny_dir, "plant_days")
    catalog = load_catalog(spark, tiny_dir)
    exports.export_daily_csv(days.repartition(3), catalog, str(tmp_path))
    assert (
        exports.export_daily_csv(days, catalog, str(tmp_path)).count() == days.count()
    )
    for part in (tmp_path / "daily_csv").glob("*.csv"):
        assert next(csv.reader(part.open())) == [
            "plant_id",
            "Date",
            *(meter.metric for meter in catalog),
        ]


def test_experiment_log_is_append_only_and_skips_duplicate_runs(
    spark, odd_dir, tmp_path
):
    def snapshot_files():
        return {part: part.read_bytes() for part in tmp_path.rglob("*.csv")}

    path = str(tmp_path / "log")
    runs = load_table(spark, odd_dir, "experiment_log")
    assert read_experiment_log(spark, path).isEmpty()
    append_runs(runs.where("mae IS NULL"), path)
    first_snapshot = snapshot_files()
    append_runs(runs, path)
    second_snapshot = snapshot_files()
    append_runs(runs, path)
    assert first_snapshot.items() < second_snapshot.items() == snapshot_files().items()
    assert all(
        content.startswith(b"run_id,plant_id,model_name,")
        for content in second_snapshot.values()
    )

    log_experiments(spark, [Trial("Lasso", {"alpha": 0.5}, 1.0, 2.0, None)], path)
    log_df = read_experiment_log(spark, path)
    assert log_df.count() == runs.distinct().count() + 1
    assert_rows(
        log_df.where("plant_id IS NULL").select("params", "mae", "r2"),
        [("{'alpha': 0.5}", 1.0, None)],
    )
