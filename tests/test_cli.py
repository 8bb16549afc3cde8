"""End-to-end tests for each CLI job, from input files to forecasts."""

import csv
import math
import shutil
from datetime import date, timedelta

import pandas as pd
import pytest

from meterlens.cli import main
from meterlens.jobs.daily_data import DailyData
from meterlens.plans import preparation_sql, streams_sql
from meterlens.sources.csv_tables import read_table_csv
from meterlens.sources.workbooks import (
    to_sheet_rows,
    read_workbooks,
    scan_workbook_files,
)
from meterlens.streaming.features import RollingFeatures
from meterlens.streaming.forecasts import NextDayForecast
from tests.compare import assert_matches_sql, assert_rows, read_json_records, to_tuples
from tests.workbook_builder import build_workbook

FIRST_DAY = date(2022, 9, 1)
DAY_COUNT = 150
DAYS = [FIRST_DAY + timedelta(offset) for offset in range(DAY_COUNT)]
PLANTS = range(7, 17)
PLANT_SPECIFIC_METER = "Anexo_Bodega Sur (Kw)"


def run(*args):
    return main([str(arg) for arg in args])


def synthetic_cooling(day):
    return 20000 + 3000 * math.sin((day - FIRST_DAY).days / 5)


def write_workbooks(folder, **extra_sheets):
    """Write synthetic workbooks for ten plants, where the machine room meter predicts next-day refrigeration exactly.

    The first plant has an additional cellar meter on a separate sheet.
    """
    energy_rows = [
        [
            str(day),
            "23:59:00",
            synthetic_cooling(day),
            synthetic_cooling(day + timedelta(1)) / 2,
            day.day,
        ]
        for day in DAYS
    ]
    production_rows = [
        [str(day), "23:59", 9 + day.month] for day in DAYS if day.day != 15
    ]
    sheets = {
        "Consolidado EE": [
            ["DIA", "HORA", "Frio (Kw)", "Sala Maq (Kw)", "Bodega (Kw)"],
            *energy_rows,
        ],
        "Produccion": [["DIA", "HORA", "Hl Linea 1. y 2"], *production_rows],
    }
    for plant in PLANTS:
        plant_sheets = (
            {"Anexo": make_constant_sheet("Bodega Sur (Kw)", 500)}
            if plant == PLANTS[0]
            else {}
        )
        (folder / f"plant_id={plant}").mkdir(parents=True)
        (folder / f"plant_id={plant}" / "Totalizadores 2022.xlsx").write_bytes(
            build_workbook(sheets | plant_sheets | extra_sheets)
        )
    return folder


def make_constant_sheet(heading, reading):
    return [["DIA", "HORA", heading], *([str(day), "23:59", reading] for day in DAYS)]


def read_forecasts(folder):
    records = [
        record
        for part in (folder / "forecasts").glob("*.csv")
        for record in csv.DictReader(part.open())
    ]
    return sorted(records, key=lambda record: (record["plant_id"], record["fecha"]))


@pytest.fixture(scope="module")
def workbooks(tmp_path_factory):
    """Return a directory of synthetic workbooks."""
    return write_workbooks(tmp_path_factory.mktemp("workbooks"))


@pytest.fixture(scope="module")
def ingested(spark, workbooks, tmp_path_factory):
    """Run the ingest job and return its output directory."""
    output_dir = tmp_path_factory.mktemp("ingested")
    assert run("ingest", workbooks, output_dir) == 0
    return output_dir


@pytest.fixture(scope="module")
def trained(workbooks, ingested, tmp_path_factory):
    """Run the prepare, train and forecast jobs and return their output directories."""
    prepared_dir, models_dir, scored_dir = map(
        tmp_path_factory.mktemp, ("prepared", "models", "scored")
    )
    assert run("prepare", ingested, prepared_dir) == 0
    assert (
        run("train", prepared_dir / "dataset", models_dir, "--as-version", "v2.1") == 0
    )
    assert (
        run(
            "forecast",
            workbooks,
            ingested,
            models_dir,
            scored_dir,
            "--prepared",
            prepared_dir,
        )
        == 0
    )
    return prepared_dir, models_dir, scored_dir


def test_chained_jobs_produce_accurate_forecasts(trained):
    forecasts = read_forecasts(trained[2])
    assert len(forecasts) == len(PLANTS) * (DAY_COUNT - 29)
    assert {
        (int(record["plant_id"]), record["model_version"]) for record in forecasts
    } == {(n, "v2.1") for n in PLANTS}
    for record in forecasts:
        expected = synthetic_cooling(date.fromisoformat(record["forecast_date"]))
        assert float(record["prediccion_frio_kw"]) == pytest.approx(expected, rel=0.005)


def test_area_total_includes_plant_specific_meter_in_training_and_scoring(
    ingested, trained
):
    prepared_dir, _, scored_dir = trained
    for table in map(
        pd.read_parquet, (prepared_dir / "feature_table", scored_dir / "examples")
    ):
        extra_kw = 500 * (table.plant_id == PLANTS[0])
        assert (
            extra_kw.any()
            and (
                table.bodega_total
                == pd.to_datetime(table.reading_date).dt.day + extra_kw
            ).all()
        )
    assert read_json_records(ingested / "unmodelled") == [
        {"sheet": "Anexo", "metric": PLANT_SPECIFIC_METER, "missing_share": 0.9}
    ]


def test_final_dataset_is_also_written_as_csv(spark, trained):
    dataset = spark.read.parquet(str(trained[0] / "dataset"))
    assert_rows(
        read_table_csv(spark, str(trained[0] / "dataset_csv"), dataset.schema),
        to_tuples(dataset),
    )


def test_new_meter_does_not_change_stored_model_forecasts(trained, tmp_path):
    prepared_dir, models_dir, scored_dir = trained
    workbooks = write_workbooks(
        tmp_path / "workbooks", Aire=make_constant_sheet("Aire (Kw)", 3)
    )
    assert run("ingest", workbooks, tmp_path / "ingested") == 0
    assert (
        run(
            "forecast",
            workbooks,
            tmp_path / "ingested",
            models_dir,
            tmp_path,
            "--prepared",
            prepared_dir,
        )
        == 0
    )
    assert read_forecasts(tmp_path) == read_forecasts(
        scored_dir
    ) and not read_json_records(tmp_path / "zero_filled")


def test_scores_single_workbook_and_preserves_output_on_unknown_version(
    workbooks, ingested, trained, tmp_path
):
    shutil.copyfile(
        workbooks / f"plant_id={PLANTS[0]}/Totalizadores 2022.xlsx",
        tmp_path / "today.xlsx",
    )
    args = (
        "forecast",
        tmp_path / "today.xlsx",
        ingested,
        trained[1],
        tmp_path / "scored",
    )
    assert (run(*args), run(*args, "--version", "v9.9.9")) == (0, 1)
    assert len(read_forecasts(tmp_path / "scored")) == DAY_COUNT - 29


def test_streaming_forecasts_match_batch_job(
    spark, workbooks, ingested, trained, tmp_path
):
    prepared_dir, models_dir, scored_dir = trained
    data_dir = tmp_path / "data"
    job_dir = tmp_path / "job"
    shutil.copytree(ingested / "meters.parquet", data_dir / "meters.parquet")
    sheet_rows = to_sheet_rows(
        read_workbooks(scan_workbook_files(spark, str(workbooks)))
    )
    for sheet_filter in ("sheet = 'Anexo'", "sheet != 'Anexo'"):
        sheet_rows.where(sheet_filter).write.mode("append").parquet(
            str(data_dir / "sheet_rows.parquet")
        )
        assert (
            run(
                "stream",
                "next-day-forecast",
                data_dir,
                job_dir,
                "--models",
                models_dir,
                "--prepared",
                prepared_dir,
            )
            == 0
        )
    stream = NextDayForecast.for_tables(
        spark, str(job_dir), str(data_dir), str(models_dir)
    )
    latest = [
        record
        for record in read_forecasts(scored_dir)
        if record["fecha"] == str(DAYS[-1])
    ]
    expected = [
        (int(record["plant_id"]), float(record["prediccion_frio_kw"]))
        for record in latest
    ]
    assert_rows(stream.result().select("plant_id", "prediccion_frio_kw"), expected)
    assert_rows(
        stream.daily.read().drop("merge_action"),
        to_tuples(DailyData.load(spark, str(ingested)).days),
    )


def test_daily_table_round_trips_through_csv(spark, ingested, tmp_path):
    assert run("export", ingested, tmp_path) == 0
    assert run("import-csv", tmp_path / "daily_csv", tmp_path / "imported") == 0
    imported = DailyData.load(spark, str(tmp_path / "imported"))
    original = DailyData.load(spark, str(ingested))
    for actual, expected in (
        (imported, original),
        (imported.with_every_meter(), original.with_every_meter()),
    ):
        assert actual.catalog == expected.catalog
        assert_rows(actual.days, to_tuples(expected.days))
    assert PLANT_SPECIFIC_METER in {meter.metric for meter in actual.catalog}


def test_explore_writes_non_empty_table_for_every_chart(ingested, tmp_path):
    assert run("explore", ingested, tmp_path) == 0
    counts = {
        folder.name: len(pd.read_parquet(folder)) for folder in tmp_path.iterdir()
    }
    assert len(counts) == 17 and all(counts.values())
    assert (counts["profile"], counts["correlation_matrix"], counts["trend"]) == (
        10 * 4 + 1,
        5 * 5,
        10 * DAY_COUNT,
    )
    profile = (
        pd.read_parquet(tmp_path / "profile")
        .set_index(["plant_id", "metric"])
        .loc[PLANTS[0]]
    )
    assert (
        profile.mean_value[PLANT_SPECIFIC_METER] == 500
        and profile.missing_cells["Produccion_Hl Linea 1. y 2"] == 5
    )
    assert profile.target_corr["Consolidado EE_Frio (Kw)"] == pytest.approx(1)


def test_query_writes_and_previews_result(spark, tiny_dir, tmp_path, capsys):
    assert run("--preview", "query", "area_totals", tiny_dir, tmp_path) == 0
    assert "bodega_total" in capsys.readouterr().out
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "area_totals")),
        preparation_sql.AREA_TOTALS,
        tiny_dir,
    )


def test_stream_processes_available_files_in_landing_directory(
    spark, tiny_dir, tmp_path
):
    (tmp_path / "data/plant_days.parquet").mkdir(parents=True)
    shutil.copyfile(
        f"{tiny_dir}/plant_days.parquet",
        tmp_path / "data/plant_days.parquet/first.parquet",
    )
    assert run("stream", "rolling-features", tmp_path / "data", tmp_path / "job") == 0
    result_df = RollingFeatures(spark, str(tmp_path / "job")).result()
    assert_matches_sql(result_df, streams_sql.STREAM_ROLLING_FEATURES, tiny_dir)


def test_job_logs_error_and_fails_on_missing_input(
    workbooks, ingested, tmp_path, caplog
):
    assert (
        run(
            "forecast", workbooks, ingested, tmp_path / "no-models", tmp_path / "scored"
        )
        == 1
    )
    assert "there is no model registry" in caplog.text
