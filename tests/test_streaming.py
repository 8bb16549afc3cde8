"""Streaming jobs match their batch equivalents, even after recovering from a mid-batch failure."""

from datetime import UTC, date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from meterlens.errors import MissingCheckpointError
from meterlens.models.store import load_registry
from meterlens.operators.features import history_features
from meterlens.operators.registry import resolve_models
from meterlens.operators.series import next_day_target
from meterlens.plans import streams, streams_sql
from meterlens.plans.sheets_sql import DAILY_CLOSING_ROWS
from meterlens.session import create_small_dataframe
from meterlens.sources.catalog import load_catalog
from meterlens.sources.tables import SCHEMAS, load_table, table_path
from meterlens.streaming import closings
from meterlens.streaming.base import IncrementalJob
from meterlens.streaming.closings import DailyClosings, WorkbookArrivals
from meterlens.streaming.features import RollingFeatures
from meterlens.streaming.feeds import read_table_stream, follow_table, replay_table
from meterlens.streaming.forecasts import ForecastErrors, NextDayForecast
from meterlens.streaming.quality import FeedQuality
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows, to_tuples
from tests.odd_tables import PLANTS

NOW = datetime(2023, 6, 1, tzinfo=UTC)


@pytest.fixture
def with_a_stop(monkeypatch):
    """Return a runner that fails a job after the first table write of its second micro-batch, then restarts it."""

    def run_with_restart(job, stream):
        original_advance = IncrementalJob._advance

        def fail_mid_batch(self, version, *changes):
            original_advance(self, version, *(changes[:1] if version == 1 else changes))
            if version == 1:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(IncrementalJob, "_advance", fail_mid_batch)
            job.catch_up(stream)
        return job.catch_up(stream)

    return run_with_restart


def make_forecast_job(spark, data_dir, job_dir):
    models = resolve_models(*load_registry(spark, data_dir))
    return NextDayForecast(spark, str(job_dir), load_catalog(spark, data_dir), models)


def get_reading_and_lineage(candidates):
    _, workbook_id, _, cells = candidates[-1]
    return (
        brute_force.plain(cells.get("Frio (Kw)")),
        workbook_id,
        len({candidate[1] for candidate in candidates}),
    )


def expected_series(data_dir):
    return [
        (plant_id, day, *get_reading_and_lineage(candidates))
        for (plant_id, sheet, day), candidates in brute_force.candidates(
            data_dir
        ).items()
        if sheet == "Consolidado EE"
    ]


def test_daily_closings_recover_from_failure_and_quarantine_undated_rows(
    spark, odd_dir, tmp_path, with_a_stop
):
    job = DailyClosings(spark, str(tmp_path))
    result_df = with_a_stop(job, replay_table(spark, odd_dir, "sheet_rows"))
    assert_matches_sql(result_df, streams_sql.STREAM_DAILY_CLOSINGS, odd_dir)
    undated_sql = f"SELECT plant_id, row_no FROM ({DAILY_CLOSING_ROWS}) WHERE reading_date IS NULL"
    assert_matches_sql(
        job.quarantine.read().select("plant_id", "row_no"), undated_sql, odd_dir
    )


def test_feed_quality_recovers_from_failure(spark, odd_dir, tmp_path, with_a_stop):
    result_df = with_a_stop(
        FeedQuality(spark, str(tmp_path)), replay_table(spark, odd_dir, "sheet_rows")
    )
    assert_matches_sql(result_df, streams_sql.STREAM_FEED_QUALITY, odd_dir)


def test_rolling_features_recover_from_failure(spark, odd_dir, tmp_path, with_a_stop):
    job = RollingFeatures(spark, str(tmp_path))
    result_df = with_a_stop(
        job, job.subscribe(partial(replay_table, spark, odd_dir, batches=9))
    )
    assert_matches_sql(result_df, streams_sql.STREAM_ROLLING_FEATURES, odd_dir)


def test_next_day_forecast_recovers_from_failure(spark, odd_dir, tmp_path, with_a_stop):
    result_df = with_a_stop(
        make_forecast_job(spark, odd_dir, tmp_path),
        replay_table(spark, odd_dir, "sheet_rows", batches=2),
    )
    assert_matches_sql(result_df, streams_sql.STREAM_NEXT_DAY_FORECAST, odd_dir)


def test_forecast_errors_recover_from_failure(spark, odd_dir, tmp_path, with_a_stop):
    job = ForecastErrors(spark, str(tmp_path))
    forecasts = replay_table(spark, odd_dir, "forecast_log")
    events = job.events(
        forecasts, replay_table(spark, odd_dir, "plant_days", batches=2)
    )
    assert_matches_sql(
        with_a_stop(job, events), streams_sql.STREAM_FORECAST_ERRORS, odd_dir
    )


def test_workbook_arrivals_match_brute_force(spark, any_dir):
    assert_rows(
        streams.stream_workbook_arrivals(spark, any_dir), expected_series(any_dir)
    )


def test_restart_parses_only_new_workbooks(spark, odd_dir, tmp_path, monkeypatch):
    parsed_ids = []
    original_read_closing_rows = closings.read_closing_rows

    def spy_read_closing_rows(batch_df, **options):
        parsed_ids.extend(
            row.workbook_id for row in batch_df.select("workbook_id").collect()
        )
        return original_read_closing_rows(batch_df, **options)

    monkeypatch.setattr(closings, "read_closing_rows", spy_read_closing_rows)
    workbooks_df = load_table(spark, odd_dir, "workbooks")
    landing_dir = str(tmp_path / "landing")
    for condition in (
        "file_name > 'Totalizadores b'",
        "file_name <= 'Totalizadores b'",
    ):
        workbooks_df.where(condition).write.mode("append").parquet(landing_dir)
        job = WorkbookArrivals(spark, str(tmp_path / "job"))
        result_df = job.catch_up(read_table_stream(spark, landing_dir, "workbooks"))
    assert_rows(result_df, expected_series(odd_dir))
    assert_rows(
        workbooks_df.select("workbook_id"),
        [(workbook_id,) for workbook_id in parsed_ids],
    )
    unreadable = [
        (workbook["workbook_id"], sheet)
        for workbook, sheet, _, rows in brute_force.sheets(odd_dir)
        if rows is None
    ]
    assert {sheet for _, sheet in unreadable} == {"", "Rota"}
    assert_rows(
        job.unreadable.read().select("workbook_id", "sheet").fillna(""), unreadable
    )


def test_existing_output_without_checkpoint_raises(spark, odd_dir, tmp_path):
    job = FeedQuality(spark, str(tmp_path))
    job.apply(load_table(spark, odd_dir, "sheet_rows"), 0)
    with pytest.raises(MissingCheckpointError):
        job.catch_up(replay_table(spark, odd_dir, "sheet_rows"))


def test_corrected_reading_can_retract_forecast(spark, odd_dir, tmp_path):
    def make_closing_row(file_name, offset, reading):
        day = str(date(2023, 1, 1) + timedelta(offset))
        return (
            PLANTS[0],
            file_name,
            "Consolidado EE",
            offset + 2,
            day,
            "23:59",
            [("Frio (Kw)", reading, None)],
            NOW,
        )

    job = make_forecast_job(spark, odd_dir, tmp_path)
    job.apply(
        create_small_dataframe(
            spark,
            [make_closing_row("a", offset, 100.0) for offset in range(30)],
            SCHEMAS["sheet_rows"],
        ),
        0,
    )
    assert_rows(job.result().select("fecha", "history_days"), [(date(2023, 1, 30), 30)])
    job.apply(
        create_small_dataframe(
            spark, [make_closing_row("b", 3, 40000.0)], SCHEMAS["sheet_rows"]
        ),
        1,
    )
    assert job.result().isEmpty()


def test_reissued_null_forecast_retracts_monthly_errors(spark, tmp_path):
    def make_batch(forecast_id, prediction, readings):
        forecast = (forecast_id, 1, "v1", date(2023, 1, 31), "23:59", prediction, NOW)
        forecast_df = create_small_dataframe(spark, [forecast], SCHEMAS["forecast_log"])
        return job.events(
            forecast_df,
            create_small_dataframe(
                spark, readings, "plant_id long, reading_date date, frio_kw double"
            ),
        )

    job = ForecastErrors(spark, str(tmp_path))
    job.apply(make_batch(1, 90.0, [(1, date(2023, 2, 1), 100.0)]), 0)
    assert_rows(job.result(), [(1, "v1", date(2023, 2, 1), 1, 10.0, 10.0, 10.0)])
    job.apply(make_batch(2, None, []), 1)
    assert job.result().isEmpty()


def make_daily_readings(spark, offsets):
    """Build daily readings for one plant, each equal to its offset in days from 2023-01-01."""
    rows = [
        (1, date(2023, 1, 1) + timedelta(offset), float(offset)) for offset in offsets
    ]
    return create_small_dataframe(
        spark, rows, "plant_id long, reading_date date, frio_kw double"
    )


def run_rolling_features(spark, base_dir, *offset_batches):
    """Append each batch of daily readings, restart the rolling features job after each, and return the job."""
    for offsets in offset_batches:
        make_daily_readings(spark, offsets).write.mode("append").parquet(
            table_path(str(base_dir), "plant_days")
        )
        job = RollingFeatures(spark, str(base_dir / "job"))
        job.catch_up(job.subscribe(partial(follow_table, spark, str(base_dir))))
    return job


def test_late_reading_rewrites_only_affected_rows(spark, tmp_path):
    job = run_rolling_features(spark, tmp_path, set(range(200)) - {100}, [100])
    rewritten_df = spark.read.parquet(f"{job.features.path}/version=2")
    assert_rows(
        rewritten_df.select("frio_kw"), [(float(offset),) for offset in range(99, 130)]
    )


def test_late_reading_updates_features_across_years_in_sparse_series(spark, tmp_path):
    offsets = range(0, 9000, 35)
    late_offsets = [0, 5250]
    job = run_rolling_features(
        spark, tmp_path, set(offsets) - set(late_offsets), late_offsets
    )
    assert_rows(
        job.result(),
        to_tuples(
            next_day_target(history_features(make_daily_readings(spark, offsets)))
        ),
    )
