"""Test the physical plan properties needed for scalability, and query behaviour on empty tables."""

import re

import pytest

from meterlens.errors import NoClosingRowsError
from meterlens.plans import (
    exploration,
    ingestion,
    modelling,
    named_queries,
    operations,
    preparation,
    sheets,
)
from meterlens.sources.experiment_log import filter_runs_by_year
from meterlens.sources.tables import load_table
from meterlens.sources.workspace import materialize, get_shared_dir

# Queries that run entirely in the JVM, mapped to the maximum number of shuffles allowed.
EXPECTED_SHUFFLES = {
    preparation.area_totals: 0,
    preparation.efficiency_features: 0,
    preparation.interaction_features: 1,
    preparation.lag_rolling_features: 1,
    preparation.calendar_lag_features: 1,
    preparation.next_day_labels: 1,
    preparation.column_pruning: 1,
    exploration.numeric_summary: 1,
    exploration.missing_report: 1,
    exploration.iqr_outlier_counts: 1,
    exploration.seasonal_box_stats: 1,
    exploration.cooling_histogram: 1,
    exploration.cooling_qq_points: 1,
    exploration.cooling_trend_series: 1,
    exploration.top_correlations: 1,
    operations.naive_baseline_errors: 1,
    sheets.latest_closing_values: 1,
    sheets.join_sheets_wide: 2,
    sheets.error_token_counts: 2,
    sheets.missing_closing_runs: 2,
}

# These queries summarise columns or datasets, so they return rows even when the input tables are empty.
EMPTY_INPUT_ROW_COUNTS = {
    "numeric_summary": 23,
    "correlation_matrix": 729,
    "lineage_manifest": 2,
    "variance_inflation": 24,
    "error_token_counts": 1,
}


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as text."""

    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("query", EXPECTED_SHUFFLES)
def test_plan_stays_within_shuffle_limit_and_avoids_expensive_operators(
    spark, tiny_dir, plan_of, query
):
    plan = plan_of(query(spark, tiny_dir))
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= EXPECTED_SHUFFLES[query]
    )
    assert not re.search(
        "SinglePartition|Python|Arrow|CartesianProduct|NestedLoopJoin", plan
    )


def test_filters_and_projections_are_pushed_down(spark, tiny_dir, plan_of):
    labels_plan = plan_of(preparation.next_day_labels(spark, tiny_dir))
    assert "LessThan(frio_kw,40000.0)" in labels_plan
    assert (
        "ReadSchema: struct<plant_id:bigint,reading_date:date,frio_kw:double>"
        in labels_plan
    )
    assert "StringContains(hora,23:59)" in plan_of(
        sheets.latest_closing_values(spark, tiny_dir)
    )
    assert "cells:array<struct<heading:string>>" in plan_of(
        sheets.meter_roles(spark, tiny_dir)
    )
    assert "StringStartsWith(file_name,Totalizadores)" in plan_of(
        ingestion.workbook_sheet_audit(spark, tiny_dir)
    )
    assert "GreaterThanOrEqual(reading_date,2023-01-01)" in plan_of(
        modelling.fit_ridge(spark, tiny_dir)
    )


def test_experiment_log_year_filter_is_pushed_down_as_range(spark, tiny_dir, plan_of):
    plan = plan_of(
        filter_runs_by_year(load_table(spark, tiny_dir, "experiment_log"), 2023)
    )
    assert "GreaterThanOrEqual(logged_at," in plan and "LessThan(logged_at," in plan


def test_error_token_counts_returns_total_row_for_empty_input(spark, empty_dir):
    assert sheets.error_token_counts(spark, empty_dir).collect() == [
        ("total", "", "", 0, 0)
    ]


def test_top_driver_pairs_reuses_exchange(spark, tiny_dir, plan_of):
    pairs = exploration.top_driver_pairs(spark, tiny_dir)
    pairs.collect()
    assert "ReusedExchange" in plan_of(pairs)


def test_materialize_truncates_lineage_and_checkpoints_to_shared_dir(spark, plan_of):
    checkpointed = materialize(spark.range(5))
    assert "ExistingRDD" in plan_of(checkpointed) and checkpointed.count() == 5
    assert get_shared_dir(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("name", named_queries())
def test_empty_input_returns_expected_row_count_or_raises(spark, empty_dir, name):
    query = named_queries()[name]
    if query in (operations.forecast_next_day, modelling.workbooks_to_forecasts):
        with pytest.raises(NoClosingRowsError):
            query(spark, empty_dir)
    else:
        assert len(query(spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )
