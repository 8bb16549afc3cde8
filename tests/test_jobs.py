"""Tests for batch job outputs, error handling and recovery."""

from datetime import date

import numpy as np
import pytest

from meterlens.errors import ModelNotFoundError, NoClosingRowsError
from meterlens.jobs import end_to_end, exports, forecast, prepare
from meterlens.models.store import ModelStore, load_registry
from meterlens.models.trees import Forest
from meterlens.operators import provenance
from meterlens.plans import modelling, operations
from meterlens.plans.operations_sql import REGISTER_MODEL_VERSIONS
from meterlens.plans.preparation_sql import FEATURE_TABLE
from meterlens.sources.catalog import load_catalog
from meterlens.sources.tables import FEATURES, load_table
from tests import brute_force
from tests.compare import assert_rows, read_json_records, run_sql, to_tuples
from tests.odd_tables import PLANTS

SMALL_FOREST = Forest(trees=4, depth=4)


def test_prepared_features_are_scaled_with_training_statistics(spark, odd_dir):
    table = (
        run_sql(FEATURE_TABLE, odd_dir)
        .to_pandas()
        .query("split_name != 'unused'")
        .dropna(axis=1)
    )
    actual = modelling.prepare_training_data(spark, odd_dir).toArrow()
    selected_features = set(actual["feature"].to_pylist())
    assert 15 <= len(selected_features) <= 30 and selected_features <= set(
        table.columns[4:-1]
    )
    expected = []
    for name in selected_features:
        q1, median, q3 = table.query("split_name == 'train'")[name].quantile(
            [0.25, 0.5, 0.75]
        )
        scaled = (table[name] - median) / (q3 - q1 or 1)
        values = table.assign(
            feature=name, raw_value=table[name] * 1.0, scaled_value=scaled
        )
        expected += values[actual.column_names].itertuples(index=False)
    assert_rows(actual, expected)


def test_prepare_writes_all_artifacts_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    days = load_table(spark, odd_dir, "plant_days")
    prepare.prepare_training_data(days, str(tmp_path), forest=SMALL_FOREST)
    before = {
        record["part"]: record["checksum"]
        for record in read_json_records(tmp_path / "checksums")
    }
    train_days = days.where(days.reading_date < date(2023, 1, 1))
    prepared = prepare.prepare_training_data(
        train_days, str(tmp_path), forest=SMALL_FOREST
    )
    after = {
        record["part"]: record["checksum"]
        for record in read_json_records(tmp_path / "checksums")
    }

    assert (
        set(after) == {"x_train", "y_train", "x_test", "y_test"}
        and after["x_test"] != before["x_test"]
    )
    assert prepared.split("test").isEmpty()
    assert prepared.cleaning().dropped_meters == ["unnamed_11", "mycom_7_kw", "obra_kw"]
    lineage = next(
        record
        for record in read_json_records(tmp_path / "lineage")
        if record["split_name"] == "train"
    )
    assert (
        lineage["features"].split(",")
        == prepared.scaler().features
        == prepared.dataset().columns[3:-1]
    )
    assert lineage["shape"] == [
        prepared.split("train").count(),
        len(prepared.scaler().features),
    ]
    assert sorted(lineage["output_files"]) == sorted(map(str, tmp_path.iterdir()))


def test_checksums_change_only_for_modified_split_and_part(spark, odd_dir):
    def get_changed_checksums(df):
        manifest = provenance.lineage_manifest(df, FEATURES).collect()
        return [
            (new.split_name, part)
            for new, old in zip(manifest, baseline)
            for part in "xy"
            if new[f"{part}_checksum"] != old[f"{part}_checksum"]
        ]

    def perturb_column(column, day):
        expression = f"if(reading_date = '{day}', {column} * (1 + 3e-16), {column})"
        return examples.selectExpr(f"* EXCEPT ({column})", f"{expression} AS {column}")

    examples = load_table(spark, odd_dir, "model_rows")
    baseline = modelling.lineage_manifest(spark, odd_dir).collect()
    expected_stats = run_sql(
        "SELECT count(*), count(DISTINCT plant_id), min(reading_date), max(reading_date) FROM model_rows "
        "WHERE year(reading_date) <= 2023 GROUP BY year(reading_date) = 2023 ORDER BY 3",
        odd_dir,
    )
    assert [row[2:6] for row in baseline] == to_tuples(expected_stats)
    assert [row[:2] for row in baseline] == [
        ("train", "year <= 2022"),
        ("test", "year = 2023"),
    ]
    assert (
        get_changed_checksums(perturb_column("lag_7", "2024-01-15").repartition(5))
        == []
    )
    assert get_changed_checksums(perturb_column("lag_7", "2022-10-20")) == [
        ("train", "x")
    ]
    assert get_changed_checksums(perturb_column("next_frio_kw", "2023-01-10")) == [
        ("test", "y")
    ]


def test_fingerprints_are_written_with_utc_timestamp(spark, tiny_dir, tmp_path):
    fingerprints = exports.write_fingerprints(
        load_table(spark, tiny_dir, "plant_days"), str(tmp_path)
    )
    records = read_json_records(tmp_path / "fingerprints")
    assert len(records) == fingerprints.count() > 0 and all(
        record["taken_at"].endswith("Z") for record in records
    )


def test_registration_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    entries = load_table(spark, odd_dir, "model_registry")
    store = ModelStore(spark, str(tmp_path))
    after_cutoff = "unix_micros(train_date) > 1672531200000000"
    for batch in (
        entries.where(after_cutoff),
        entries.where(f"NOT {after_cutoff}"),
        entries.where(after_cutoff),
    ):
        store.register(batch)
    expected = run_sql(REGISTER_MODEL_VERSIONS, odd_dir).drop(["has_file"])
    assert_rows(
        store.registry.read().select(expected.column_names), to_tuples(expected)
    )
    assert store.quarantine.read().count() == entries.count() - sum(
        expected["registrations"].to_pylist()
    )


def test_resolves_requested_version_instead_of_latest(spark, odd_dir):
    resolved = operations.resolve_latest_model(spark, odd_dir, "v1.9.0").collect()
    entries = (
        load_table(spark, odd_dir, "model_registry")
        .where("model_version = 'v1.9.0'")
        .collect()
    )
    assert {row.plant_id for row in resolved if row.model_status != "no_version"} == {
        row.plant_id for row in entries
    }
    assert {row.model_version for row in resolved} == {"v1.9.0", None}


def test_forecasts_match_brute_force(spark, any_dir):
    expected = list(brute_force.forecasts(any_dir))
    assert expected
    assert_rows(operations.forecast_next_day(spark, any_dir), expected)


def test_forecast_reports_skipped_plants_and_zero_filled_features(
    spark, odd_dir, tmp_path, caplog
):
    workbooks = load_table(spark, odd_dir, "workbooks")
    file_name_expr = f"if(plant_id = {PLANTS[1]}, 'other.xlsx', file_name) AS file_name"
    renamed = workbooks.selectExpr("* EXCEPT (file_name)", file_name_expr)
    forecast.forecast_next_day(
        renamed,
        load_catalog(spark, odd_dir),
        *load_registry(spark, odd_dir),
        str(tmp_path),
    )
    skipped = {
        record["plant_id"]: record["reason"]
        for record in read_json_records(tmp_path / "skipped_plants")
    }
    assert (
        set(skipped) == set(PLANTS[1:4]) and skipped[PLANTS[1]] == "fewer than 30 days"
    )
    zero_filled = {
        record["feature"] for record in read_json_records(tmp_path / "zero_filled")
    }
    assert {
        "LAG_7",
        "next_frio_kw",
        "agua_cond",
    } <= zero_filled and "lag_7" not in zero_filled
    assert "filled with 0" in caplog.text
    assert (
        next((tmp_path / "forecasts").glob("*.csv"))
        .read_text()
        .startswith("plant_id,fecha,hora,")
    )


def test_forecast_raises_without_registry_or_closing_rows(spark, empty_dir, tmp_path):
    with pytest.raises(ModelNotFoundError):
        operations.forecast_next_day(spark, str(tmp_path))
    with pytest.raises(NoClosingRowsError):
        operations.forecast_next_day(spark, empty_dir)


def test_model_trained_from_workbooks_beats_mean_baseline_on_holdout_years(
    spark, data_dir
):
    target = ("Consolidado EE", "Frio (Kw)")
    plants = brute_force.get_closing_values(data_dir).items()
    readings = {
        (plant, day): brute_force.plain(cells.get(target))
        for plant, days in plants
        for day, cells in days.items()
    }
    actuals = {
        key: value
        for key, value in readings.items()
        if value is not None and value < 40000
    }
    train_mean = np.mean(
        [value for (_, day), value in actuals.items() if day.year <= 2022]
    )
    holdout_rows = (
        modelling.workbooks_to_forecasts(spark, data_dir)
        .where("year(fecha) > 2022")
        .collect()
    )
    predictions = [
        ((row.plant_id, row.forecast_date), row.prediccion_frio_kw)
        for row in holdout_rows
    ]
    pairs = [
        (actuals[key], prediction) for key, prediction in predictions if key in actuals
    ]
    actual, predicted = np.array(pairs).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - train_mean).mean()


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    workbooks = load_table(spark, odd_dir, "workbooks")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, "train_forecaster", raise_interrupted)
        end_to_end.run_forecast_pipeline(workbooks, str(tmp_path), forest=SMALL_FOREST)
    monkeypatch.setattr(end_to_end, "build_daily_table", raise_interrupted)
    monkeypatch.setattr(end_to_end, "prepare_training_data", raise_interrupted)
    forecasts = end_to_end.run_forecast_pipeline(
        workbooks, str(tmp_path), forest=SMALL_FOREST
    )
    assert {row.plant_id for row in forecasts.dropna().collect()} == set(PLANTS[:2])
    with pytest.raises(InterruptedError):
        end_to_end.run_forecast_pipeline(
            workbooks.where("file_bytes IS NOT NULL"),
            str(tmp_path),
            forest=SMALL_FOREST,
        )
