"""Model comparison, hyperparameter tuning and retraining backtests, run before a model is released."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    posexplode,
    sort_array,
    when,
)

from meterlens.config import DATE, DEFAULT_SPLIT, LABEL, MONTH, PREDICTION, Split
from meterlens.errors import NoTrainingRows
from meterlens.models.design import Design
from meterlens.models.linear import DEFAULT_LASSO, Lasso, PenalisedRegression, Ridge
from meterlens.models.scaler import RobustScaler
from meterlens.models.trees import BOOSTED_DEEP, BOOSTED_LEAFWISE, Boosting, Forest
from meterlens.operators.evaluation import (
    compute_holdout_errors,
    compute_regression_metrics,
)
from meterlens.operators.rows import with_month
from meterlens.operators.scoring import predict
from meterlens.session import run_in_parallel, create_small_dataframe, spread
from meterlens.sources.experiment_log import Trial, log_experiments
from meterlens.sources.tables import TERMS_TYPE

Regressor = PenalisedRegression | Forest | Boosting

RIDGE = Ridge()
CANDIDATES: Mapping[str, Regressor] = {
    "Ridge": RIDGE,
    "Lasso": DEFAULT_LASSO,
    "RandomForest": Forest(),
    "BoostedLeafwise": BOOSTED_LEAFWISE,
    "BoostedDeep": BOOSTED_DEEP,
}
PENALTIES = (0.1, 1.0, 10.0, 100.0, 1000.0)
# The most recent 1/VALIDATION_DIVISOR of the training dates form the validation set for penalty tuning.
VALIDATION_DIVISOR = 5

COMPARISON_SCHEMA = "model_name string, train_rows long, test_rows long, mae double, rmse double, r2 double, mae_rank int"
SEARCH_SCHEMA = (
    "trial_no int, alpha double, fit_rows long, validation_rows long, objective double, mae double, "
    "nonzero_weights int, best boolean"
)
BACKTEST_SCHEMA = (
    f"{MONTH} date, train_rows long, test_rows long, mae double, rmse double"
)


def _build_trial(name: str, estimator: Regressor, metrics: Row) -> Trial:
    """Build an experiment log record from an estimator's hyperparameters and evaluation metrics."""
    hyperparams = {
        field.name: getattr(estimator, field.name)
        for field in fields(estimator)
        if field.compare
    }
    return Trial(name, hyperparams, metrics.mae, metrics.rmse, metrics.r2)


def compare_models(
    examples: DataFrame,
    features: Sequence[str],
    log_path: str,
    candidates: Mapping[str, Regressor] = CANDIDATES,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit all candidates in parallel on the same split, log every trial and rank them by hold-out MAE."""
    spark = examples.sparkSession
    train_df = examples.where(split.is_train)
    test_df = examples.where(split.is_test)
    if test_df.isEmpty():
        return create_small_dataframe(spark, [], COMPARISON_SCHEMA)
    scaler = RobustScaler.fit(train_df, features)
    scaled_train_df = scaler.transform(train_df)
    scaled_test_df = scaler.transform(spread(test_df))

    def fit_and_evaluate(estimator: Regressor) -> Row:
        return compute_regression_metrics(
            estimator.fit(scaled_train_df, features).transform(scaled_test_df)
        ).first()

    results = run_in_parallel(
        spark,
        *(partial(fit_and_evaluate, estimator) for estimator in candidates.values()),
    )
    metrics_by_model = dict(zip(candidates, results, strict=True))
    trials = [
        _build_trial(name, candidates[name], metrics)
        for name, metrics in metrics_by_model.items()
    ]
    log_experiments(spark, trials, log_path)
    ranking = [
        (
            name,
            scaler.scales[0].train_rows,
            metrics_by_model[name].pair_count,
            mae,
            rmse,
            r2,
            rank,
        )
        for rank, (name, _, mae, rmse, r2) in enumerate(
            sorted(trials, key=lambda t: (t.mae, t.model_name)), 1
        )
    ]
    return create_small_dataframe(spark, ranking, COMPARISON_SCHEMA)


def tune_lasso_penalty(
    examples: DataFrame,
    features: Sequence[str],
    log_path: str,
    penalties: Sequence[float] = PENALTIES,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Grid search the Lasso penalty, validating on the latest training dates without using the hold-out year.

    All trials share one set of sufficient statistics and one validation pass. Ties go to the stronger penalty.
    """
    spark = examples.sparkSession
    train_df = examples.where(split.is_train)
    dates = train_df.agg(sort_array(collect_set(DATE))).first()[0]
    if len(dates) < 2:
        raise NoTrainingRows(
            "a penalty search needs training rows on at least two dates"
        )
    is_validation = col(DATE) >= dates[-math.ceil(len(dates) / VALIDATION_DIVISOR)]
    scaler, design = run_in_parallel(
        spark,
        lambda: RobustScaler.fit(train_df.where(~is_validation), features),
        lambda: Design.of(train_df.where(~is_validation), features),
    )
    estimators = [Lasso(alpha) for alpha in penalties]
    models = [lasso.solve(design, scaler) for lasso in estimators]
    predictions = posexplode(array([model.prediction for model in models])).alias(
        "trial", PREDICTION
    )
    scored_df = train_df.where(is_validation).select(LABEL, predictions)
    trial_metrics = sorted(
        compute_regression_metrics(scored_df, ["trial"]).collect(),
        key=lambda row: row.trial,
    )
    best_metrics = min(trial_metrics, key=lambda row: (row.mae, -penalties[row.trial]))

    trials, rows = [], []
    for lasso, model, metrics in zip(estimators, models, trial_metrics, strict=True):
        trials.append(_build_trial("Lasso", lasso, metrics))
        nonzero_count = sum(term.coef != 0 for term in model.terms)
        trial_result = (
            lasso.objective(model, design),
            metrics.mae,
            nonzero_count,
            metrics is best_metrics,
        )
        rows.append(
            (
                metrics.trial + 1,
                lasso.alpha,
                design.rows,
                metrics.pair_count,
                *trial_result,
            )
        )
    log_experiments(spark, trials, log_path)
    return create_small_dataframe(spark, rows, SEARCH_SCHEMA)


def rolling_origin_backtest(
    examples: DataFrame,
    features: Sequence[str],
    estimator: PenalisedRegression = RIDGE,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """For each month of the hold-out year, evaluate a model fitted on all earlier rows.

    Sufficient statistics are aggregated by month in one pass; each model is fitted on their cumulative sum.
    """
    spark = examples.sparkSession
    history_df = examples.where(col(DATE) <= date(split.test_year, 12, 31))
    scaler, designs_by_month = run_in_parallel(
        spark,
        lambda: RobustScaler.fit(examples.where(split.is_train), features),
        lambda: Design.by_group(
            history_df,
            [*features, LABEL],
            when(split.is_test, F.month(DATE)).otherwise(0),
        ),
    )
    cumulative_design = designs_by_month.pop(0)
    model_rows = []
    for month, design in sorted(designs_by_month.items()):
        model = estimator.solve(cumulative_design, scaler)
        model_rows.append(
            (
                date(split.test_year, month, 1),
                cumulative_design.rows,
                model.intercept,
                model.terms,
            )
        )
        cumulative_design += design
    models_df = create_small_dataframe(
        spark,
        model_rows,
        f"{MONTH} date, train_rows long, intercept double, terms {TERMS_TYPE}",
    )
    scored_df = predict(
        with_month(examples.where(split.is_test)),
        broadcast(models_df),
        features,
        on=[MONTH],
    )
    return compute_holdout_errors(scored_df, [MONTH, "train_rows"])
