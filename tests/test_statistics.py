"""Test quantiles, sketches and correlations against NumPy."""

import math
from collections import defaultdict
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from meterlens.operators import quantiles
from meterlens.operators.correlation import (
    correlation_matrix,
    merge_moments,
    compute_pairwise_moments,
)
from meterlens.operators.quantiles import QUARTILES, exact_quantiles
from meterlens.plans import exploration, modelling, sheets
from meterlens.sources.tables import FEATURES, NUMERIC_METERS
from tests.compare import assert_rows, read_records


def assert_close_in_rank(estimates, probabilities, values):
    """Assert that quantile estimates are non-decreasing and within a relative rank error of 0.001."""
    values, n = sorted(values), len(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low = max(math.floor((probability - 0.001) * n), 1)
        high = min(math.ceil((probability + 0.001) * n) + 1, n)
        assert values[low - 1] <= estimate <= values[high - 1]


def valid_cooling_by_plant(data_dir):
    by_plant = defaultdict(list)
    for record in read_records(data_dir, "plant_days"):
        if record["frio_kw"] is not None and record["frio_kw"] < 40000:
            by_plant[record["plant_id"]].append(record["frio_kw"])
    return by_plant


@pytest.mark.parametrize("max_sorted_values", [10, 2_000_000])
def test_exact_quantiles_on_edge_case_distributions(spark, max_sorted_values):
    rng, n = np.random.default_rng(1), 60_002
    columns = {
        "heavy.tails": rng.standard_cauchy(n),
        "a_third_equal": np.where(rng.random(n) < 1 / 3, 0.1, rng.normal(size=n)),
        "two_halves": np.repeat([-1e300, 1e300], n // 2),
        "constant": np.full(n, 0.1),
        "sorted": np.arange(n, dtype=float),
        "three_values": np.where(np.arange(n) < 3, rng.normal(size=n), np.nan),
        "one_value": np.where(np.arange(n) < 1, 5.0, np.nan),
    }
    table = pa.table(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )
    df = (
        spark.createDataFrame(table)
        .repartition(7)
        .selectExpr("*", "double(NULL) AS empty")
    )
    probabilities = (0, 0.001, *QUARTILES, 1)
    actual = exact_quantiles(df, [*columns, "empty"], probabilities, max_sorted_values)
    assert list(actual) == list(columns)
    for name, values in columns.items():
        assert actual[name].count == np.isfinite(values).sum()
        assert actual[name].values == pytest.approx(
            np.nanquantile(values, probabilities), rel=1e-12, abs=0
        )


def test_exact_quantiles_retry_when_sketch_is_inaccurate(spark, monkeypatch):
    original_sketch = quantiles.quantile_sketch
    offsets = [0.0, -300.0, 300.0]
    monkeypatch.setattr(
        quantiles,
        "quantile_sketch",
        lambda name: original_sketch(col(name) + offsets.pop()),
    )
    assert exact_quantiles(spark.range(1001), ["id"]) == {"id": (1001, (250, 500, 750))}
    assert not offsets


def test_approximate_quantiles_bound_rank_error_on_large_partitioned_input(spark):
    probabilities = [percent / 100 for percent in range(1, 100)]
    n = 2_000_000
    permuted_df = spark.range(n, numPartitions=40).select(
        (col("id") * 1_234_567 % n).alias("x")
    )
    actual = quantiles.approx_quantiles(permuted_df, ["x"], probabilities)["x"]
    assert actual.count == n
    assert_close_in_rank(actual.values, probabilities, range(n))


def test_qq_points(spark, any_dir):
    expected = [
        (
            plant,
            rank,
            value,
            z := NormalDist().inv_cdf(rank / (len(values) + 1)),
            np.mean(values) + np.std(values) * z,
        )
        for plant, values in valid_cooling_by_plant(any_dir).items()
        for rank, value in enumerate(sorted(values), 1)
    ]
    assert_rows(exploration.cooling_qq_points(spark, any_dir), expected)


def test_approximate_qq_grid(spark, any_dir):
    values = [
        value
        for plant_values in valid_cooling_by_plant(any_dir).values()
        for value in plant_values
    ]
    percents, counts, estimates, z_scores, qq_line = zip(
        *sorted(exploration.approx_qq_grid(spark, any_dir).collect())
    )
    assert (percents, set(counts)) == (tuple(range(1, 100)), {len(values)})
    assert_close_in_rank(estimates, [percent / 100 for percent in percents], values)
    assert z_scores == pytest.approx(
        [NormalDist().inv_cdf(percent / 100) for percent in percents], rel=1e-12, abs=0
    )
    assert qq_line == pytest.approx(
        np.mean(values) + np.std(values) * np.array(z_scores)
    )


def test_approximate_fleet_outliers(spark, any_dir):
    records = read_records(any_dir, "plant_days")
    actual = exploration.approx_fleet_outliers(spark, any_dir).collect()
    assert sorted(row.metric for row in actual) == sorted(NUMERIC_METERS)
    for row in actual:
        values = [
            record[row.metric] for record in records if record[row.metric] is not None
        ]
        assert_close_in_rank((row.q1, row.median_value, row.q3), QUARTILES, values)
        low, high = row.q1 - 1.5 * (row.q3 - row.q1), row.q3 + 1.5 * (row.q3 - row.q1)
        outliers = sum(not low <= value <= high for value in values)
        assert (row.value_count, row.lower_fence, row.upper_fence, row.outliers) == (
            len(values),
            low,
            high,
            outliers,
        )


def test_approximate_scaler(spark, any_dir):
    train_rows = [
        row
        for row in read_records(any_dir, "model_rows")
        if row["reading_date"].year <= 2022
    ]
    actual = modelling.approx_robust_scaler(spark, any_dir).collect()
    assert sorted(row.feature for row in actual) == sorted(FEATURES)
    for row in actual:
        assert_close_in_rank(
            (row.q1, row.center, row.q3),
            QUARTILES,
            [example[row.feature] for example in train_rows],
        )
        assert (row.train_rows, row.spread) == (len(train_rows), row.q3 - row.q1 or 1)


def test_approximate_reading_profile(spark, any_dir):
    rows_by_key = {
        (r["plant_id"], r["file_name"], r["sheet"], r["row_no"]): r
        for r in read_records(any_dir, "sheet_rows")
    }
    readings = defaultdict(list)
    for row in rows_by_key.values():
        for cell in row["cells"] or []:
            if cell["cell_number"] is not None:
                readings[row["sheet"], cell["heading"]].append(cell["cell_number"])
    actual = sheets.approx_reading_profile(spark, any_dir).collect()
    assert sorted((row.sheet, row.heading) for row in actual) == sorted(readings)
    for row in actual:
        values = readings[row.sheet, row.heading]
        assert row[2:6] == (len(values), values.count(0), min(values), max(values))
        assert_close_in_rank((row.q1, row.median_value, row.q3), QUARTILES, values)
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.1, abs=2)


def test_reading_profile_scales_partitions_with_row_count(
    spark, tiny_dir, monkeypatch, capsys
):
    monkeypatch.setattr(
        "meterlens.operators.skew._TASK_ROWS",
        len(read_records(tiny_dir, "sheet_rows")) / 3999.5,
    )
    sheets.approx_reading_profile(spark, tiny_dir).explain()
    *_, first_shuffle = capsys.readouterr().out.split("Exchange")
    assert (
        ", 1000), REPARTITION_BY_NUM" in first_shuffle
        and "Aggregate" not in first_shuffle
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    arrays(
        float,
        st.tuples(st.integers(2, 12), st.just(3)),
        elements=st.sampled_from([np.nan, 0.1, 0.3, -7.0, 1e9, 1e9 + 1]),
    ),
    st.integers(1, 11),
)
def test_merged_moments_equal_two_pass_moments(rows, split_idx):
    split_idx = min(split_idx, len(rows) - 1)
    moments = merge_moments(
        compute_pairwise_moments(rows[:split_idx], rows[:split_idx]),
        compute_pairwise_moments(rows[split_idx:], rows[split_idx:]),
    )
    for i, j in np.ndindex(3, 3):
        x, y = rows[~np.isnan(rows[:, i] + rows[:, j])][:, [i, j]].T
        assert moments[0, i, j] == len(x)
        assert (moments[3, i, j] == 0, moments[4, i, j] == 0) == (
            len(set(x)) < 2,
            len(set(y)) < 2,
        )
        if len(set(x)) > 1 and len(set(y)) > 1:
            r = moments[5, i, j] / math.sqrt(moments[3, i, j] * moments[4, i, j])
            assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-6)


def test_correlations_use_pairwise_complete_rows_across_partitions(spark):
    columns = {
        "a.1": [1.0, 2.0, 3.0, None, 7.0] * 20,
        "b": [2.0, None, 5.0, 9.0, 6.0] * 20,
        "stuck": [0.1] * 100,
    }
    table = pa.table(columns)
    matrix = correlation_matrix(
        spark.createDataFrame(table).repartition(40), table.column_names
    )
    expected = [
        ("b", "a.1", 60, 0.8910421112136306),
        ("b", "b", 80, 1.0),
        ("b", "stuck", 80, None),
    ]
    assert_rows(matrix.where("metric_a = 'b'"), expected)
