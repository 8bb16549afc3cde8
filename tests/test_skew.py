"""Test that sharding skewed groups across tasks preserves results. Thresholds are set low to force sharding."""

import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import avg, col, when

from meterlens.config import DEFAULT_SPLIT
from meterlens.models.store import load_registry
from meterlens.operators import (
    closings,
    correlation,
    distributions,
    evaluation,
    scoring,
    skew,
)
from meterlens.plans import operations_sql, sheets, sheets_sql
from meterlens.session import create_small_dataframe
from meterlens.sources.tables import FEATURES, load_table
from tests.compare import assert_matches_sql, assert_rows
from tests.odd_tables import write_tables

NOW = datetime(2023, 6, 1, tzinfo=UTC)


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame with one hot key holding a third of the rows, plus many small groups."""
    return spark.range(3000).select(
        when(col("id") < 1000, 0).otherwise(col("id") % 500 + 1).alias("key"), "id"
    )


def test_sharding_splits_only_hot_keys_and_preserves_rows(hot_rows):
    shards = skew.Shards(hot_rows, ["key"], rows_per_shard=100)
    shard_sizes = (
        shards.assign(hot_rows, ["id"]).groupBy("key", "shard").count().collect()
    )
    assert {row.shard for row in shard_sizes if row.key == 0} == set(range(10))
    assert {row.shard for row in shard_sizes if row.key != 0} == {0}
    assert max(row["count"] for row in shard_sizes) < 150
    joined = shards.join(hot_rows, hot_rows.groupBy("key").count(), ["id"])
    assert_rows(
        joined,
        [(key, row_id, 4 if key else 1000) for key, row_id in hot_rows.collect()],
    )


def test_rank_and_lag_continue_across_range_partitions(hot_rows):
    rows = hot_rows.collect()
    ranks = [
        (key, row_id, row_id // 500 - 1 if key else row_id + 1) for key, row_id in rows
    ]
    assert_rows(skew.rank_in_large_groups(hot_rows, ["key"], ["id"], "rank"), ranks)
    previous = [
        (row_id, None if rank == 1 else row_id - (500 if key else 1))
        for key, row_id, rank in ranks
    ]
    assert_rows(
        skew.with_previous_row(hot_rows, ["key"], "id").select("id", "previous.id"),
        previous,
    )


def test_blockwise_meter_correlations_match_sql(spark, odd_dir):
    closing_values = closings.extract_closing_values(
        closings.deduplicate_closings(load_table(spark, odd_dir, "sheet_rows"))
    )
    actual = correlation.correlate_meters(closing_values, meters_per_block=5)
    assert_matches_sql(actual, sheets_sql.PLANT_METER_CORRELATIONS, odd_dir)


def test_models_are_ranked_across_shards(spark, odd_dir):
    test_df = load_table(spark, odd_dir, "model_rows").where(DEFAULT_SPLIT.is_test)
    actual = scoring.compare_stored_models(
        test_df, *load_registry(spark, odd_dir), FEATURES, models_per_shard=2
    )
    assert_matches_sql(actual, operations_sql.COMPARE_MODEL_VERSIONS, odd_dir)


def test_residuals_are_binned_across_shards(spark, odd_dir):
    pairs = evaluation.join_forecasts_to_actuals(
        evaluation.get_issued_forecasts(load_table(spark, odd_dir, "forecast_log")),
        evaluation.get_actual_readings(load_table(spark, odd_dir, "plant_days")),
    )
    residuals = evaluation.with_residuals(pairs)
    actual = distributions.histogram(
        residuals,
        "residual",
        ["plant_id"],
        rows_per_shard=7,
        mean_prediction=avg("prediction"),
    )
    assert_matches_sql(
        actual.withColumnRenamed("value_count", "pair_count"),
        operations_sql.RESIDUAL_HISTOGRAM,
        odd_dir,
    )


@pytest.mark.parametrize("rows_per_batch", [1, 7, 10_000])
def test_totalizer_faults_for_skewed_day_are_independent_of_batch_size(
    spark, session_settings, tmp_path, rows_per_batch
):
    rng = random.Random(5)

    def make_cells(row_no):
        rising = None if rng.random() < 0.3 else float(row_no)
        readings = {
            "rising": rising,
            "reset once": float(row_no % 90),
            "noise": float(rng.randint(0, 9)),
        }
        return [
            (heading, value, None)
            for heading, value in rng.sample(list(readings.items()), 3)
        ]

    rows = [
        (1, "a.xlsx", "s", n, "2023-01-01", f"{n // 40:02}:00", make_cells(n), NOW)
        for n in range(2, 150)
    ]
    rows += [rows[60]] * 75 + [
        (1, "a.xlsx", "s", 200, "2023-01-01", "01:00", None, NOW)
    ]
    data_dir = write_tables(tmp_path, sheet_rows=rng.sample(rows, len(rows)))
    session_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch})
    actual = sheets.totalizer_faults(spark, data_dir)
    assert_matches_sql(actual, sheets_sql.TOTALIZER_FAULTS, data_dir)
    assert_rows(
        actual.where("heading != 'noise'").select("heading", "readings", "drops"),
        [("reset once", 148, 1)],
    )


def test_histogram_of_constant_values_uses_unit_range(spark):
    df = create_small_dataframe(spark, [(1, 5.0)] * 3, "key int, value double")
    actual = distributions.histogram(df, "value", ["key"], bins=2, rows_per_shard=1)
    assert_rows(actual, [(1, 0, 4.5, 5.0, 0), (1, 1, 5.0, 5.5, 3)])
