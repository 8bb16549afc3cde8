"""Queries that scale, select, fit and compare. Each gives no rows when there are none to train on."""

import functools
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlens.config import (
    DAY_KEY,
    DEFAULT_SPLIT,
    FEATURES_PER_SELECTOR,
    LABEL,
    PREDICTION,
    SPLIT,
)
from meterlens.errors import NoTrainingRows
from meterlens.jobs import end_to_end, experiments, prepare, train
from meterlens.models import per_plant, selection
from meterlens.models.design import Design
from meterlens.models.linear import Lasso, Ridge
from meterlens.models.scaler import SCALER_SCHEMA, RobustScaler
from meterlens.models.trees import (
    BOOSTED_DEEP,
    BOOSTED_LEAFWISE,
    SELECTION_FOREST,
    Boosting,
    Forest,
)
from meterlens.operators import provenance
from meterlens.operators.columns import (
    at_position,
    stack_columns,
    select_training_columns,
)
from meterlens.operators.evaluation import with_residuals
from meterlens.operators.rows import union_by_name
from meterlens.operators.scoring import FORECAST_SCHEMA
from meterlens.plans import Query
from meterlens.session import create_small_dataframe, spread
from meterlens.sources.tables import FEATURES, fields, load_table
from meterlens.sources.workspace import new_run_dir, store

log = logging.getLogger(__name__)

_DAY_KEY_SCHEMA = "plant_id long, reading_date date"
_PREDICTIONS_SCHEMA = f"{_DAY_KEY_SCHEMA}, {LABEL} double, {PREDICTION} double"
_IMPORTANCES_SCHEMA = (
    "feature string, importance double, importance_rank int, selected boolean"
)


def _empty_if_no_training_rows(schema: str) -> Callable[[Query], Query]:
    def decorate(query: Query) -> Query:
        @functools.wraps(query)
        def run(spark: SparkSession, data_dir: str) -> DataFrame:
            try:
                return query(spark, data_dir)
            except NoTrainingRows as reason:
                log.warning("%s gives no rows: %s", query.__name__, reason)
                return create_small_dataframe(spark, [], schema)

        return run

    return decorate


def _load_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "model_rows")


def _load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_examples(spark, data_dir).where(DEFAULT_SPLIT.is_train)


def _fit_predict_trees(
    spark: SparkSession, data_dir: str, method: Forest | Boosting
) -> DataFrame:
    model = method.fit(_load_training_rows(spark, data_dir), FEATURES)
    test = spread(_load_examples(spark, data_dir).where(DEFAULT_SPLIT.is_test))
    # Days with a similar load take the same branches, which then stay in the processor's cache.
    return model.transform(test.sortWithinPartitions("rolling_7")).select(
        *DAY_KEY, LABEL, PREDICTION
    )


def lineage_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule, shape, dates, features and checksums of the train and the test set."""
    manifest = provenance.lineage_manifest(_load_examples(spark, data_dir), FEATURES)
    provenance.write_lineage(
        manifest, new_run_dir(spark, "lineage"), "lineage_manifest"
    )
    return manifest


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that the others nearly or fully explain."""
    return selection.variance_inflation(_load_examples(spark, data_dir), FEATURES)


@_empty_if_no_training_rows(SCALER_SCHEMA)
def fit_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feature's exact quartiles over the training years, as saved for later scoring."""
    scaler = RobustScaler.fit(_load_training_rows(spark, data_dir), FEATURES)
    return scaler.save(spark, new_run_dir(spark, "scaler")).drop("feature_no")


@_empty_if_no_training_rows(SCALER_SCHEMA)
def approx_robust_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaler learned from sketched quartiles, in a single pass."""
    scaler = RobustScaler.fit(
        _load_training_rows(spark, data_dir), FEATURES, approximate=True
    )
    return scaler.save(spark, new_run_dir(spark, "scaler")).drop("feature_no")


@_empty_if_no_training_rows(
    f"{_DAY_KEY_SCHEMA}, {SPLIT} string, {fields([*FEATURES, LABEL], 'double')}"
)
def store_scaled_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled train and test sets, each loaded again by name after being stored."""
    stored = prepare.write_scaled_splits(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "splits")
    )
    return select_training_columns(
        union_by_name(stored.split("train"), stored.split("test")), FEATURES
    )


@_empty_if_no_training_rows(_IMPORTANCES_SCHEMA)
def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features ranked by how much a random forest relies on them."""
    shares = SELECTION_FOREST.importances(
        _load_training_rows(spark, data_dir), FEATURES
    )
    ranking = enumerate(selection.rank_by_score(shares), 1)
    rows = [
        (name, shares[name], rank, rank <= FEATURES_PER_SELECTOR)
        for rank, name in ranking
    ]
    return create_small_dataframe(spark, rows, _IMPORTANCES_SCHEMA)


@_empty_if_no_training_rows(selection.ELIMINATION_SCHEMA)
def recursive_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features left after dropping the weakest of a linear fit again and again, and when the others went."""
    steps = selection.get_elimination_steps(
        Design.of(_load_training_rows(spark, data_dir), FEATURES)
    )
    return create_small_dataframe(spark, steps, selection.ELIMINATION_SCHEMA)


def plant_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that recursive elimination keeps for each plant alone, and when the others went."""
    return per_plant.eliminate_features_per_plant(
        _load_training_rows(spark, data_dir), FEATURES
    )


@_empty_if_no_training_rows(selection.SELECTION_SCHEMA)
def combine_selections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved feature list: all that the forest or the elimination chose."""
    chosen = selection.select_features(_load_training_rows(spark, data_dir), FEATURES)
    return store(chosen.to_frame(spark).coalesce(1), new_run_dir(spark, "selection"))


@_empty_if_no_training_rows(
    f"{_DAY_KEY_SCHEMA}, feature string, {SPLIT} string, raw_value double, scaled_value double, {LABEL} double"
)
def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The selected features of every train and test day, raw and scaled, prepared from the raw daily table."""
    prepared = prepare.prepare_training_data(
        load_table(spark, data_dir, "plant_days"), new_run_dir(spark, "prepared")
    )
    scales = prepared.scaler().scales
    features, centers, spreads = zip(
        *((scale.feature, scale.center, scale.spread) for scale in scales)
    )
    cells = stack_columns(
        prepared.dataset().where(DEFAULT_SPLIT.is_used),
        features,
        keep=[*DAY_KEY, SPLIT, LABEL],
    )
    return cells.select(
        *DAY_KEY,
        at_position(features).alias("feature"),
        SPLIT,
        col("value").alias("raw_value"),
        ((col("value") - at_position(centers)) / at_position(spreads)).alias(
            "scaled_value"
        ),
        LABEL,
    )


@_empty_if_no_training_rows(_PREDICTIONS_SCHEMA)
def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out predictions of a ridge regression."""
    hold_out = train.HoldOut.of(_load_examples(spark, data_dir), FEATURES)
    return hold_out.predictions(hold_out.fit(Ridge()))


@_empty_if_no_training_rows(f"{_PREDICTIONS_SCHEMA}, residual double")
def lasso_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Lasso's hold-out predictions and what they miss by."""
    hold_out = train.HoldOut.of(_load_examples(spark, data_dir), FEATURES)
    return with_residuals(hold_out.predictions(hold_out.fit(Lasso())))


@_empty_if_no_training_rows(train.COEFFICIENTS_SCHEMA)
def top_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weights of the Lasso fitted on training and test rows, strongest first."""
    hold_out = train.HoldOut.of(_load_examples(spark, data_dir), FEATURES)
    return train.rank_coefficients(spark, hold_out.refit_on_all(Lasso()))


@_empty_if_no_training_rows(_PREDICTIONS_SCHEMA)
def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out predictions of a random forest."""
    return _fit_predict_trees(spark, data_dir, Forest())


@_empty_if_no_training_rows(_PREDICTIONS_SCHEMA)
def fit_boosted_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out predictions of slowly learning boosted trees with a minimum leaf size."""
    return _fit_predict_trees(spark, data_dir, BOOSTED_LEAFWISE)


@_empty_if_no_training_rows(_PREDICTIONS_SCHEMA)
def fit_boosted_deep(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out predictions of fast-learning, deeper boosted trees."""
    return _fit_predict_trees(spark, data_dir, BOOSTED_DEEP)


@_empty_if_no_training_rows(experiments.COMPARISON_SCHEMA)
def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five regressors ranked by their error on the hold-out year; every trial is logged."""
    return experiments.compare_models(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "experiment-log")
    )


@_empty_if_no_training_rows(experiments.SEARCH_SCHEMA)
def lasso_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five Lasso penalties tried on the latest training dates; every trial is logged."""
    return experiments.tune_lasso_penalty(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "experiment-log")
    )


@_empty_if_no_training_rows(experiments.BACKTEST_SCHEMA)
def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The errors that monthly retraining would have made through the hold-out year."""
    return experiments.rolling_origin_backtest(
        _load_examples(spark, data_dir), FEATURES
    )


@_empty_if_no_training_rows(train.TRAINING_SCHEMA)
def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, measure, save and register the fleet's Lasso."""
    return train.train_forecaster(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "models")
    )


@_empty_if_no_training_rows(train.RELEASE_SCHEMA)
def refit_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the Lasso refitted on training and test rows, under the hold-out scores of the first fit."""
    return train.refit_and_register(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "models")
    )


def per_plant_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, measure, save and register a Lasso of its own for every plant."""
    return train.train_per_plant(
        _load_examples(spark, data_dir), FEATURES, new_run_dir(spark, "models")
    )


@_empty_if_no_training_rows(FORECAST_SCHEMA)
def workbooks_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecasts of a model that is prepared and trained from the workbooks alone."""
    return end_to_end.run_forecast_pipeline(
        load_table(spark, data_dir, "workbooks"), new_run_dir(spark, "end-to-end")
    )
