"""Tests for tree models, including holdout accuracy, and for tree-based feature selection jobs."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel

from meterlens.config import DEFAULT_SPLIT
from meterlens.jobs import experiments
from meterlens.models import forest_nodes, trees
from meterlens.models.linear import Ridge
from meterlens.models.selection import select_features
from meterlens.models.trees import Boosting, Forest
from meterlens.plans import modelling
from meterlens.session import run_in_parallel
from meterlens.sources.experiment_log import read_experiment_log
from meterlens.sources.tables import FEATURES, load_table
from tests.compare import assert_rows, read_records, to_tuples

SYNTHETIC_FEATURES = ["step.1", "noise", "constant"]


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label is a noisy step function of the first feature."""
    step, noise = np.random.default_rng(0).normal(size=(2, 400))
    columns = [step, noise, np.full(400, 0.1), 100.0 * (np.abs(step) > 1) + noise]
    return spark.createDataFrame(
        pa.table(columns, [*SYNTHETIC_FEATURES, "next_frio_kw"])
    )


@pytest.mark.parametrize(
    "query",
    [modelling.fit_forest, modelling.fit_boosted_leafwise, modelling.fit_boosted_deep],
)
def test_tree_models_outperform_mean_baseline_on_holdout_year(spark, odd_dir, query):
    examples_pdf = pd.DataFrame(read_records(odd_dir, "model_rows"))
    years = pd.to_datetime(examples_pdf.reading_date).dt.year
    train_labels = examples_pdf.next_frio_kw[years <= 2022]
    result = query(spark, odd_dir).toArrow()
    assert_rows(
        result.drop(["prediction"]),
        examples_pdf[years == 2023][result.column_names[:3]].itertuples(index=False),
    )
    actual = result["next_frio_kw"].to_numpy()
    predicted = result["prediction"].to_numpy()
    assert (
        np.square(actual - predicted).mean()
        < 0.25 * np.square(actual - train_labels.mean()).mean()
    )
    if query is modelling.fit_forest:
        assert (
            train_labels.min() <= predicted.min()
            and predicted.max() <= train_labels.max()
        )


@pytest.mark.parametrize(
    "method", [Forest(trees=11, depth=4), Boosting(0.3, depth=2, trees=4)]
)
def test_predictions_are_unchanged_by_repartitioning_and_model_reload(
    spark, planted, method, tmp_path
):
    def predict(model):
        return model.transform(planted).select("next_frio_kw", "prediction")

    method.fit(planted.repartition(5), SYNTHETIC_FEATURES).save(str(tmp_path / "model"))
    reloaded = PipelineModel.load(str(tmp_path / "model"))
    assert_rows(
        predict(reloaded), to_tuples(predict(method.fit(planted, SYNTHETIC_FEATURES)))
    )


def reference_tree_predictions(bins, labels, weights, depth):
    """Fit a regression tree by exhaustive split search and return its predictions for the training rows."""

    def weighted_sse(mask):
        return weights[mask] @ np.square(
            labels[mask] - np.average(labels[mask], weights=weights[mask])
        )

    predicted = np.full(len(labels), np.average(labels, weights=weights))
    split_masks = [
        feature_bins <= threshold
        for feature_bins in bins
        for threshold in np.unique(feature_bins[weights > 0])[:-1]
    ]
    if depth and split_masks:
        left_mask = min(
            split_masks,
            key=lambda mask: round(weighted_sse(mask) + weighted_sse(~mask), 4),
        )
        for mask in (left_mask, ~left_mask):
            predicted[mask] = reference_tree_predictions(
                bins[:, mask], labels[mask], weights[mask], depth - 1
            )
    return predicted


def test_forest_matches_mean_of_reference_trees_on_bootstrap_samples(planted):
    train_df = planted.selectExpr(
        "round(100 * next_frio_kw) + 5000 AS next_frio_kw", "`step.1` AS step", "noise"
    )
    result_df = (
        Forest(trees=11, depth=3).fit(train_df, ["step", "noise"]).transform(train_df)
    )
    assert result_df.columns == [*train_df.columns, "prediction"]
    labels, *features, predicted = np.array(sorted(result_df.collect())).T
    bins = np.array(
        list(
            map(np.searchsorted, forest_nodes.compute_bin_edges(train_df)[1], features)
        )
    )
    row_indices, expected = np.arange(len(labels)), []
    for tree in range(11):
        _, sampled_indices, sample_counts = forest_nodes._Rows(
            bins, row_indices, row_indices.astype(np.uint64)
        ).drawn(42, tree)
        assert len(sampled_indices) / len(labels) == pytest.approx(
            1 - 1 / np.e, abs=0.1
        )
        expected.append(
            reference_tree_predictions(
                bins,
                labels,
                np.bincount(sampled_indices, sample_counts, len(labels)),
                3,
            )
        )
    np.testing.assert_allclose(predicted, np.mean(expected, axis=0))


def test_full_size_models_outperform_weekly_mean_with_at_least_10k_rows(
    spark, data_root
):
    examples_df = load_table(spark, str(data_root / "sf0.1"), "model_rows")
    train_df = examples_df.where(DEFAULT_SPLIT.is_train)
    test_df = examples_df.where(DEFAULT_SPLIT.is_test)
    assert train_df.count() >= 10_000
    methods = [
        experiments.CANDIDATES[name]
        for name in ("RandomForest", "BoostedLeafwise", "BoostedDeep")
    ]
    forest, *boosted = models = run_in_parallel(
        spark, *(partial(method.fit, train_df, FEATURES) for method in methods)
    )
    mse_exprs = [
        f"avg(pow({prediction_col} - next_frio_kw, 2))"
        for prediction_col in ("prediction", "rolling_7")
    ]
    for model in models:
        model_mse, baseline_mse = model.transform(test_df).selectExpr(mse_exprs).first()
        assert model_mse < baseline_mse

    subforests = forest.stages[1:-1]
    assert sum(subforest.getNumTrees for subforest in subforests) == 300 and {
        subforest.getMaxDepth() for subforest in subforests
    } == {10}
    boosters = [model.stages[-1] for model in boosted]
    hyperparams = [
        (len(booster.treeWeights), booster.getMaxDepth(), 2 * booster.treeWeights[1])
        for booster in boosters
    ]
    assert hyperparams == [(100, 5, 0.1), (100, 6, 0.3)]
    assert trees.SELECTION_FOREST == Forest(trees=100, depth=15, seed=42)


def test_subforest_sizes_and_seeds_are_independent_of_partition_count(
    planted, monkeypatch
):
    def get_subforest_params(num_partitions):
        monkeypatch.setattr(trees, "_partition_count", lambda *_: num_partitions)
        stages = Forest(trees=11, depth=1).fit(planted, SYNTHETIC_FEATURES).stages
        return [
            (subforest.getNumTrees, subforest.getSeed()) for subforest in stages[1:-1]
        ]

    assert get_subforest_params(1) == get_subforest_params(20)


def test_partition_count_is_capped_at_default_parallelism(spark, planted):
    assert trees._partition_count(planted, 1, tasks_per_core=1) == min(
        400, spark.sparkContext.defaultParallelism
    )


def test_importances_are_independent_of_subtree_row_threshold(planted, monkeypatch):
    train_df = planted.selectExpr(
        "* EXCEPT (next_frio_kw)", "round(10 * next_frio_kw) AS next_frio_kw"
    )
    monkeypatch.setattr(trees, "_FOREST_PARTITION_ROWS", 150)
    expected = Forest(trees=12, depth=4).importances(train_df, SYNTHETIC_FEATURES)
    monkeypatch.setattr(forest_nodes, "_BRANCH_ROWS", 60)
    assert Forest(trees=12, depth=4).importances(
        train_df, SYNTHETIC_FEATURES
    ) == pytest.approx(expected, rel=1e-12)


@pytest.fixture(scope="module")
def sloped(spark):
    """Return noisy data whose label is linear in the first feature, so trees choose different split thresholds."""
    slope, noise, error = np.random.default_rng(0).random((3, 4000))
    columns = [slope, noise, np.round(1000 * slope + 500 * error)]
    return spark.createDataFrame(pa.table(columns, ["slope", "noise", "next_frio_kw"]))


@pytest.fixture
def rows_sent(monkeypatch):
    """Record the number of rows shuffled to subtrees for each forest trained in a test."""
    shuffled_row_counts = []
    original_grow_small = forest_nodes._grow_small

    def spy_grow_small(blocks_df, groups, *args):
        grouped_rows = forest_nodes._rows_by_group(
            blocks_df.toArrow().to_batches(), groups
        )
        shuffled_row_counts.append(sum(len(rows.labels) for _, rows in grouped_rows))
        return original_grow_small(blocks_df, groups, *args)

    monkeypatch.setattr(forest_nodes, "_grow_small", spy_grow_small)
    monkeypatch.setattr(forest_nodes, "_BRANCH_ROWS", 750)
    return shuffled_row_counts


def test_selection_shares_shuffled_rows_across_trees_with_different_upper_splits(
    sloped, rows_sent
):
    assert select_features(
        sloped, ["slope", "noise"], 1, Forest(trees=10, depth=5)
    ).features == ["slope"]
    assert 4000 <= sum(rows_sent) < 2.5 * 4000


def test_grouping_trees_reduces_shuffle_without_changing_importances(
    sloped, rows_sent, monkeypatch
):
    grouped_importances = Forest(trees=10, depth=6).importances(
        sloped, ["slope", "noise"]
    )
    monkeypatch.setattr(forest_nodes, "_TREES_PER_GROUP", 1)
    assert (
        Forest(trees=10, depth=6).importances(sloped, ["slope", "noise"])
        == grouped_importances
    )
    assert 4 * rows_sent[0] < rows_sent[1] == 10 * 4000


def test_histogram_subtraction_builds_same_subtree_scanning_fewer_rows(monkeypatch):
    rng = np.random.default_rng(0)
    scanned_row_counts = []
    original_histograms = forest_nodes._histograms
    bins = rng.integers(forest_nodes.BINS, size=(3, 40_000), dtype=np.uint8)
    rows = forest_nodes._Rows(
        bins,
        rng.normal(bins[0] * np.sqrt(bins[1]), 9),
        np.arange(40_000, dtype=np.uint64),
    )

    def spy_histograms(slots, *args):
        scanned_row_counts[-1] += len(slots)
        return original_histograms(slots, *args)

    def build_subtree():
        scanned_row_counts.append(0)
        return pa.concat_tables(
            forest_nodes._grow_subtree(rows, (), tree=0, depth=7, seed=42)
        ).to_pandas()

    monkeypatch.setattr(forest_nodes, "_histograms", spy_histograms)
    subtree_with_subtraction = build_subtree()
    monkeypatch.setattr(forest_nodes, "_THICK_ROWS", np.inf)
    pd.testing.assert_frame_equal(subtree_with_subtraction, build_subtree(), rtol=1e-9)
    assert scanned_row_counts[0] < 0.6 * scanned_row_counts[1]


def test_importances_identify_informative_feature(planted):
    importances = Forest(trees=10, depth=5).importances(planted, SYNTHETIC_FEATURES)
    assert importances["step.1"] > 0.9 and importances["constant"] == 0
    assert sum(importances.values()) == pytest.approx(1)


def count_spark_jobs(spark, job_group, action):
    """Run an action and return the number of Spark jobs it triggers."""
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


def test_deep_forest_adds_at_most_one_spark_job(spark, planted):
    shallow_jobs, deep_jobs = (
        count_spark_jobs(
            spark,
            f"depth {depth}",
            partial(Forest(2, depth).importances, planted, SYNTHETIC_FEATURES),
        )
        for depth in (2, 15)
    )
    assert 0 < deep_jobs <= shallow_jobs + 1


def test_constant_label_yields_zero_importances(planted):
    constant_label_df = planted.selectExpr(
        "* EXCEPT (next_frio_kw)", "1D AS next_frio_kw"
    )
    assert set(
        Forest(trees=2, depth=3)
        .importances(constant_label_df, SYNTHETIC_FEATURES)
        .values()
    ) == {0}


def test_selection_with_deep_trees_adds_at_most_one_spark_job(spark, planted):
    shallow_jobs, deep_jobs = (
        count_spark_jobs(
            spark,
            f"selection {depth}",
            partial(select_features, planted, SYNTHETIC_FEATURES, 1, Forest(2, depth)),
        )
        for depth in (2, 15)
    )
    assert 0 < deep_jobs <= shallow_jobs + 1


def test_selection_is_the_union_of_both_selectors(spark, odd_dir):
    importances = modelling.forest_importance(spark, odd_dir).collect()
    ranking = sorted(importances, key=lambda row: (-row.importance, row.feature))
    assert [(row.importance_rank, row.selected) for row in ranking] == [
        (rank, rank <= 15) for rank in range(1, 25)
    ]
    examples_pdf = pd.DataFrame(read_records(odd_dir, "model_rows"))
    train_pdf = examples_pdf[pd.to_datetime(examples_pdf.reading_date).dt.year <= 2022]
    correlations = (
        train_pdf[[*FEATURES, "next_frio_kw"]].corr().next_frio_kw.abs()[list(FEATURES)]
    )
    assert correlations[ranking[0].feature] >= correlations.max() / 2
    forest_features = {row.feature for row in ranking[:15]}
    rfe_features = {
        row.feature
        for row in modelling.recursive_elimination(spark, odd_dir).collect()
        if row.selected
    }
    positions = {
        name: position
        for position, name in enumerate(sorted(forest_features | rfe_features), 1)
    }
    expected = [
        (
            name,
            name in rfe_features,
            name in forest_features,
            name in positions,
            positions.get(name),
        )
        for name in FEATURES
    ]
    assert_rows(modelling.combine_selections(spark, odd_dir), expected)


def test_all_candidate_models_are_ranked_and_outperform_mean_baseline(spark, data_dir):
    ranking = sorted(
        modelling.compare_models(spark, data_dir).collect(), key=lambda row: row.mae
    )
    assert [row.mae_rank for row in ranking] == [1, 2, 3, 4, 5]
    assert {row.model_name for row in ranking} == set(experiments.CANDIDATES)
    assert all(row.r2 > 0.5 and row.mae <= row.rmse for row in ranking)
    lasso = next(row for row in ranking if row.model_name == "Lasso")
    metrics_df = modelling.train_forecaster(spark, data_dir)
    assert_rows(
        metrics_df.select("train_rows", "test_rows", "mae"),
        [lasso[1:4]],
        tolerance=1e-6,
    )


def test_compare_models_appends_to_experiment_log(spark, odd_dir, tmp_path):
    examples_df = load_table(spark, odd_dir, "model_rows")
    log_path = str(tmp_path / "log")
    experiments.compare_models(examples_df, FEATURES, log_path, {"Ridge": Ridge(2.0)})
    experiments.compare_models(
        examples_df, FEATURES, log_path, {"Stumps": Forest(trees=2, depth=1)}
    )
    log_df = read_experiment_log(spark, log_path).dropna(
        subset=["mae", "rmse", "r2", "logged_at"]
    )
    expected = [
        ("Ridge", "{'alpha': 2.0}"),
        ("Stumps", "{'trees': 2, 'depth': 1, 'seed': 42}"),
    ]
    assert_rows(log_df.select("model_name", "params"), expected)
