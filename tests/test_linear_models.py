"""Test linear models, feature selection and training jobs against row-level NumPy reference implementations."""

import math
from dataclasses import dataclass
from datetime import date

import numpy as np
import pandas as pd
import pytest

from meterlens.errors import ModelNotFoundError
from meterlens.jobs import experiments, train
from meterlens.models import selection
from meterlens.models.design import Design
from meterlens.models.linear import Lasso
from meterlens.models.scaler import RobustScaler
from meterlens.models.store import ModelStore
from meterlens.plans import exploration, modelling
from meterlens.session import create_small_dataframe
from meterlens.sources.experiment_log import read_experiment_log
from meterlens.sources.tables import FEATURES, NUMERIC_METERS, load_table
from tests.compare import assert_rows, read_records


@dataclass
class ScaledDataset:
    """A dataset whose features are scaled using the median and IQR of `scaled_by`."""

    rows: pd.DataFrame
    scaled_by: pd.DataFrame

    @property
    def x(self):
        q1, center, q3 = np.quantile(
            self.scaled_by[list(FEATURES)], [0.25, 0.5, 0.75], axis=0
        )
        return (self.rows[list(FEATURES)].to_numpy() - center) / np.where(
            q3 > q1, q3 - q1, 1
        )

    @property
    def y(self):
        return self.rows.next_frio_kw.to_numpy()

    def errors(self, model):
        return self.y - model[0] - self.x @ model[1]


def split(rows):
    years = pd.to_datetime(rows.reading_date).dt.year
    train_pdf = rows[years <= 2022]
    return (
        ScaledDataset(train_pdf, train_pdf),
        ScaledDataset(rows[years == 2023], train_pdf),
        ScaledDataset(rows[years <= 2023], train_pdf),
    )


def fit_reference_ridge(dataset):
    x = dataset.x - dataset.x.mean(axis=0)
    y = dataset.y
    weights = np.linalg.solve(x.T @ x + np.eye(x.shape[1]), x.T @ y)
    return y.mean() - dataset.x.mean(axis=0) @ weights, weights


def lasso_bounds(x, y, weights, alpha):
    """Return the Lasso objective at `weights` and a dual lower bound on its minimum."""
    x, y, n = x - x.mean(axis=0), y - y.mean(), len(y)
    residual = y - x @ weights
    dual = residual / max(1.0, np.abs(x.T @ residual).max() / (n * alpha))
    return (
        residual @ residual / (2 * n) + alpha * np.abs(weights).sum(),
        (dual @ y - dual @ dual / 2) / n,
    )


def lasso(dataset, alpha=1.0):
    """Fit a reference Lasso by accelerated proximal gradient descent and return ((intercept, weights), objective)."""
    uncentered_x, y = dataset.x, dataset.y
    x = uncentered_x - uncentered_x.mean(axis=0)
    gram, xy_cov = x.T @ x / len(y), x.T @ y / len(y)
    step_size = 1 / np.linalg.eigvalsh(gram)[-1]
    weights = lookahead = np.zeros(len(xy_cov))
    for k in range(20_000):
        updated = lookahead + step_size * (xy_cov - gram @ lookahead)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * alpha, 0
        )
        weights, lookahead = thresholded, thresholded + k / (k + 3) * (
            thresholded - weights
        )
    return (y.mean() - uncentered_x.mean(axis=0) @ weights, weights), lasso_bounds(
        x, y, weights, alpha
    )[0]


def mae_and_rmse(errors):
    return np.abs(errors).mean(), math.sqrt(np.square(errors).mean())


@pytest.fixture(scope="module")
def rows(any_dir):
    return pd.DataFrame(read_records(any_dir, "model_rows"))


@pytest.mark.parametrize("row_count", [1, 2, 3, 7, 20, 25, 300])
@pytest.mark.parametrize("alpha", [0.1, 1.0, 1000.0])
def test_lasso_converges_with_collinear_features_and_few_rows(row_count, alpha):
    feature_names = [f"f{n}" for n in range(24)]
    for seed in range(20):
        rng = np.random.default_rng(seed)
        x = rng.normal(size=(row_count, 1)) + 0.05 * rng.normal(size=(row_count, 24))
        x[:, 0], x[:, 1], x[:, 2] = 0.1, x[:, 3], x[:, 4] + x[:, 5]
        y = 20000 + 3000 * x[:, 6] + rng.normal(scale=500, size=row_count)
        design = Design.of_matrix([*feature_names, "y"], np.column_stack([x, y]))
        model = Lasso(alpha).solve(design, RobustScaler.identity(feature_names))
        objective, lower_bound = lasso_bounds(
            x, y, np.array([term.coef for term in model.terms]), alpha
        )
        assert Lasso(alpha).objective(model, design) == pytest.approx(
            objective, rel=1e-9, abs=1e-9
        )
        assert objective <= lower_bound * 1.0001 + 1e-9
        assert model.terms[0].coef == 0


def test_scaler_treats_zero_iqr_as_one_and_round_trips(spark, tmp_path):
    df = create_small_dataframe(
        spark, [(value, 1.0) for value in (5, 5, 5, 5, 5, 9)], "z double, a double"
    )
    scaler = RobustScaler.fit(df, ["z", "a"])
    assert_rows(scaler.transform(df), [(0.0, 0.0)] * 5 + [(4.0, 0.0)])
    scaler.save(spark, str(tmp_path / "scaler"))
    assert RobustScaler.load(spark, str(tmp_path / "scaler")) == scaler


def test_ridge_matches_closed_form_solution(spark, any_dir, rows):
    train_set, test_set, _ = split(rows)
    expected = zip(
        test_set.rows.plant_id,
        test_set.rows.reading_date,
        test_set.y,
        test_set.y - test_set.errors(fit_reference_ridge(train_set)),
    )
    assert_rows(modelling.fit_ridge(spark, any_dir), expected)


def test_lasso_residuals(spark, any_dir, rows):
    train_set, test_set, _ = split(rows)
    actual = modelling.lasso_residuals(spark, any_dir)
    expected = zip(
        test_set.rows.plant_id,
        test_set.rows.reading_date,
        test_set.y,
        test_set.y - test_set.errors(lasso(train_set)[0]),
    )
    assert_rows(actual.drop("residual"), expected, tolerance=1e-4)
    assert actual.where("residual != next_frio_kw - prediction").isEmpty()


def test_top_coefficients_come_from_refitted_model(spark, any_dir, rows):
    refit_set = split(rows)[2]
    actual = sorted(
        modelling.top_coefficients(spark, any_dir).collect(),
        key=lambda row: (-abs(row.coef), row.feature),
    )
    assert [(row.coef_rank, row.top_ten) for row in actual] == [
        (rank, rank <= 10) for rank in range(1, 25)
    ]
    weights = np.array(
        [next(row.coef for row in actual if row.feature == name) for name in FEATURES]
    )
    objective, lower_bound = lasso_bounds(refit_set.x, refit_set.y, weights, 1.0)
    assert objective <= lower_bound * 1.000001
    assert refit_set.errors((actual[0].intercept, weights)).mean() == pytest.approx(
        0, abs=1e-6
    )


def test_backtest_refits_before_every_month(spark, any_dir, rows):
    train_set, test_set, _ = split(rows)
    expected = []
    for month_start, month_pdf in test_set.rows.groupby(
        test_set.rows.reading_date.map(lambda day: day.replace(day=1))
    ):
        history_pdf = rows[rows.reading_date < month_start]
        errors = ScaledDataset(month_pdf, train_set.rows).errors(
            fit_reference_ridge(ScaledDataset(history_pdf, train_set.rows))
        )
        expected.append(
            (month_start, len(history_pdf), len(month_pdf), *mae_and_rmse(errors))
        )
    assert_rows(modelling.rolling_origin_backtest(spark, any_dir), expected)


def test_penalty_search_validates_on_latest_dates_and_logs_runs(
    spark, any_dir, rows, tmp_path
):
    tuning_pdf = split(rows)[0].rows
    dates = sorted(set(tuning_pdf.reading_date))
    is_val = tuning_pdf.reading_date >= dates[-math.ceil(len(dates) / 5)]
    train_set = ScaledDataset(tuning_pdf[~is_val], tuning_pdf[~is_val])
    val_set = ScaledDataset(tuning_pdf[is_val], tuning_pdf[~is_val])
    examples = load_table(spark, any_dir, "model_rows")
    log_path = str(tmp_path / "log")
    actual = sorted(
        experiments.tune_lasso_penalty(examples, FEATURES, log_path).collect()
    )
    assert [row[:4] for row in actual] == [
        (n + 1, 10.0 ** (n - 1), len(train_set.y), len(val_set.y)) for n in range(5)
    ]
    for row in actual:
        model, objective = lasso(train_set, row.alpha)
        assert row.objective == pytest.approx(objective, rel=1e-6)
        assert row.mae == pytest.approx(
            mae_and_rmse(val_set.errors(model))[0], rel=1e-3
        )
        assert row.nonzero_weights == np.count_nonzero(model[1])
    assert [row for row in actual if row.best] == [
        min(actual, key=lambda row: (row.mae, -row.alpha))
    ]
    assert_rows(
        read_experiment_log(spark, log_path).select("mae"),
        [(row.mae,) for row in actual],
    )


def reference_vif(pdf):
    """Yield (name, variance inflation factor, verdict) for each column by regressing it on the other columns."""
    x = pdf.to_numpy(float)
    x = x / np.maximum(np.abs(x).max(axis=0), 1e-300)
    for index, name in enumerate(pdf.columns):
        target = x[:, index]
        predictors = np.delete(x, index, axis=1)
        rss = np.square(
            target - predictors @ np.linalg.lstsq(predictors, target)[0]
        ).sum()
        if not target.any() or rss <= 1e-9 * (target @ target):
            yield name, None, "dependent" if target.any() else "zero"
        else:
            yield name, target @ target / rss, (
                "high" if target @ target / rss > 10 else "ok"
            )


def test_variance_inflation(spark, any_dir, rows):
    assert_rows(
        modelling.variance_inflation(spark, any_dir),
        reference_vif(rows[list(FEATURES)]),
    )


def test_variance_inflation_per_plant_excludes_meters_with_nulls(spark, any_dir):
    expected = [
        (plant_id, name, len(plant_pdf), *vif_result)
        for plant_id, plant_pdf in pd.DataFrame(
            read_records(any_dir, "plant_days")
        ).groupby("plant_id")
        for name, *vif_result in reference_vif(
            plant_pdf[list(NUMERIC_METERS)].dropna(axis=1)
        )
    ]
    assert_rows(exploration.plant_variance_inflation(spark, any_dir), expected)


def test_centering_removes_variance_inflation_caused_by_means(spark):
    df = create_small_dataframe(
        spark, [(100, 100), (101, 100), (100, 101), (101, 101)], "a double, b double"
    )
    assert {
        row.verdict for row in selection.variance_inflation(df, ["a", "b"]).collect()
    } == {"high"}
    assert_rows(
        selection.variance_inflation(df, ["a", "b"], center=True),
        [("a", 1.0, "ok"), ("b", 1.0, "ok")],
    )


def reference_feature_elimination(train_pdf):
    """Return (name, selected, elimination step) for each feature, refitting least squares at every step."""
    remaining = sorted(FEATURES)
    removed = {}
    y = train_pdf.next_frio_kw.to_numpy()
    while len(remaining) > 15:
        x = train_pdf[remaining].to_numpy() - train_pdf[remaining].to_numpy()[0]
        weights = np.linalg.lstsq(x - x.mean(axis=0), y - y.mean(), rcond=1e-14)[
            0
        ] * x.any(axis=0)
        removed[remaining.pop(np.abs(weights).argmin())] = len(removed) + 1
    return [(name, name in remaining, removed.get(name)) for name in FEATURES]


def test_recursive_elimination(spark, any_dir, rows):
    assert_rows(
        modelling.recursive_elimination(spark, any_dir),
        reference_feature_elimination(split(rows)[0].rows),
    )


def test_recursive_elimination_per_plant(spark, any_dir, rows):
    plant_groups = split(rows)[0].rows.groupby("plant_id")
    expected = [
        (plant_id, *result)
        for plant_id, train_pdf in plant_groups
        for result in reference_feature_elimination(train_pdf)
    ]
    assert_rows(modelling.plant_feature_elimination(spark, any_dir), expected)


def test_elimination_breaks_ties_by_name_and_can_standardize():
    strong, weak = np.random.default_rng(0).normal(size=(2, 50))
    columns = {
        "twin_b": weak,
        "twin_a": weak,
        "large": 1e6 * strong,
        "y": 9 * strong + weak,
    }
    design = Design.of_matrix(list(columns), np.column_stack(list(columns.values())))
    assert selection.recursive_elimination(design, keep=1) == ["large", "twin_a"]
    assert selection.recursive_elimination(design, keep=1, standardize=True) == [
        "twin_a",
        "twin_b",
    ]


def test_training_reports_fit_metrics(spark, any_dir, rows):
    train_set, test_set, _ = split(rows)
    model, objective = lasso(train_set)
    expected = (
        "v1.0.0",
        len(train_set.y),
        len(test_set.y),
        objective,
        mae_and_rmse(test_set.errors(model))[0],
    )
    assert_rows(modelling.train_forecaster(spark, any_dir), [expected], tolerance=1e-4)


def test_retraining_upserts_registry_entry_and_ignores_test_rows(
    spark, odd_dir, tmp_path
):
    examples = load_table(spark, odd_dir, "model_rows")
    store = ModelStore(spark, str(tmp_path))
    with pytest.raises(ModelNotFoundError, match="no model registry"):
        store.load()
    train.train_forecaster(examples, FEATURES, store.folder, "v1.10.0")
    train.train_forecaster(examples, FEATURES, store.folder, "v1.9.0", Lasso(500))
    version, original_model = store.load()
    without_test_rows = examples.where(examples.reading_date < date(2023, 1, 1))
    summary = train.train_forecaster(without_test_rows, FEATURES, store.folder, version)
    assert (version, summary.first().test_rows, summary.first().mae) == (
        "v1.10.0",
        0,
        None,
    )
    assert store.load(version) == (version, original_model) != store.load("v1.9.0")
    assert_rows(
        store.registry.read().select("model_version", "alpha"),
        [("v1.10.0", 1.0), ("v1.9.0", 500.0)],
    )
    with pytest.raises(ModelNotFoundError, match="v3.0.0"):
        store.load("v3.0.0")


def test_release_refits_on_all_rows_and_registers_holdout_metrics(
    spark, any_dir, rows, tmp_path
):
    train_set, test_set, refit_set = split(rows)
    mae, rmse = mae_and_rmse(test_set.errors(lasso(train_set)[0]))
    metrics, (refit_model, objective) = (
        mae,
        rmse,
        1 - rmse**2 / test_set.y.var(),
    ), lasso(refit_set)
    actual = train.refit_and_register(
        load_table(spark, any_dir, "model_rows"), FEATURES, str(tmp_path)
    )
    expected = (
        "v1.0.0",
        "Lasso",
        1.0,
        len(refit_set.y),
        objective,
        *metrics,
        mae_and_rmse(test_set.errors(refit_model))[0],
    )
    assert_rows(actual, [expected], tolerance=1e-4)
    registry = ModelStore(spark, str(tmp_path)).registry.read()
    assert_rows(
        registry.select("mae_val", "rmse_val", "r2_val"), [metrics], tolerance=1e-4
    )

    reports = {
        report_dir.name: pd.read_parquet(report_dir)
        for report_dir in (tmp_path / "reports/v1.0.0").iterdir()
    }
    counts = reports["residual_histogram"].sort_values("bin_no").pair_count
    assert (
        counts.tolist() == np.histogram(reports["residuals"].residual, 30)[0].tolist()
    )
    assert (len(reports["residuals"]), len(reports["top_coefficients"])) == (
        len(test_set.y),
        10,
    )


def test_trains_and_registers_one_lasso_per_plant(spark, any_dir, rows, tmp_path):
    actual = train.train_per_plant(
        load_table(spark, any_dir, "model_rows"), FEATURES, str(tmp_path)
    )
    store = ModelStore(spark, str(tmp_path))
    saved_models = (
        store.registry.read().join(store.files.read(), "model_path").collect()
    )
    assert sorted(model.plant_id for model in saved_models) == sorted(
        set(split(rows)[0].rows.plant_id)
    )
    expected = []
    for model in saved_models:
        train_set, test_set, _ = split(rows[rows.plant_id == model.plant_id])
        weights = np.array([term.coef for term in model.terms])
        objective, lower_bound = lasso_bounds(train_set.x, train_set.y, weights, 1.0)
        assert objective <= lower_bound * 1.0001 + 1e-9
        metrics = (
            mae_and_rmse(test_set.errors((model.intercept, weights)))
            if len(test_set.y)
            else (None, None)
        )
        expected.append(
            (model.plant_id, len(train_set.y), len(test_set.y), objective, *metrics)
        )
    assert_rows(actual, expected)
