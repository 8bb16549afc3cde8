"""Train, release and register the production Lasso model."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from meterlens.config import (
    DAY_KEY,
    DEFAULT_SPLIT,
    FIRST_VERSION,
    LABEL,
    PLANT,
    PREDICTION,
    TOP_COEFFICIENTS,
    Split,
)
from meterlens.errors import MeterlensError
from meterlens.models.design import Design
from meterlens.models.linear import (
    DEFAULT_LASSO,
    Lasso,
    LinearModel,
    PenalisedRegression,
)
from meterlens.models.per_plant import fit_per_plant
from meterlens.models.scaler import RobustScaler
from meterlens.models.selection import rank_by_score
from meterlens.models.store import ModelStore
from meterlens.operators.evaluation import (
    compute_regression_metrics,
    residual_histogram,
    with_residuals,
)
from meterlens.session import run_in_parallel, create_small_dataframe
from meterlens.sources.tables import TERMS_TYPE
from meterlens.sources.workspace import materialize, store

COEFFICIENTS_SCHEMA = (
    "feature string, coef double, intercept double, coef_rank int, top_ten boolean"
)
TRAINING_SCHEMA = "model_version string, train_rows long, test_rows long, objective double, mae double"
RELEASE_SCHEMA = (
    "model_version string, model_name string, alpha double, fit_rows long, objective double, "
    "mae_val double, rmse_val double, r2_val double, mae_refit double"
)


@dataclass(frozen=True)
class HoldOut:
    """A temporal split with summary statistics for fitting linear models without rescanning the data."""

    scaler: RobustScaler
    train: Design
    train_and_test: Design
    test_rows: DataFrame

    @classmethod
    def of(
        cls, examples: DataFrame, features: Sequence[str], split: Split = DEFAULT_SPLIT
    ) -> "HoldOut":
        """Fit the scaler on the training rows and, in parallel, summarise the train and test sets."""
        scaler, designs = run_in_parallel(
            examples.sparkSession,
            lambda: RobustScaler.fit(examples.where(split.is_train), features),
            lambda: Design.by_group(
                examples.where(split.is_used), [*features, LABEL], split.is_test
            ),
        )
        train_and_test = designs[0] + designs[1] if 1 in designs else designs[0]
        return cls(scaler, designs[0], train_and_test, examples.where(split.is_test))

    def fit(self, estimator: PenalisedRegression) -> LinearModel:
        """Fit a model on the training rows."""
        return estimator.solve(self.train, self.scaler)

    def refit_on_all(self, estimator: PenalisedRegression) -> LinearModel:
        """Fit a model on the training and test rows, reusing the scaler fitted on the training rows."""
        return estimator.solve(self.train_and_test, self.scaler)

    def predictions(self, model: LinearModel) -> DataFrame:
        """Return labels and predictions for the test rows."""
        return model.transform(self.test_rows).select(*DAY_KEY, LABEL, PREDICTION)

    def scores(self, model: LinearModel) -> Row:
        """Compute the model's regression metrics on the test rows."""
        return compute_regression_metrics(self.predictions(model)).first()


def rank_coefficients(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Rank features by the absolute value of their coefficient on the scaled input."""
    weights = {term.feature: term.coef for term in model.terms}
    ranking = enumerate(
        rank_by_score({name: abs(weight) for name, weight in weights.items()}), 1
    )
    rows = [
        (name, weights[name], model.intercept, rank, rank <= TOP_COEFFICIENTS)
        for rank, name in ranking
    ]
    return create_small_dataframe(spark, rows, COEFFICIENTS_SCHEMA)


def _register_and_verify_model(
    model_store: ModelStore, model: LinearModel, scores: Row, version: str, lasso: Lasso
) -> None:
    """Register the fleet model and verify that scoring will load the same model."""
    record = (None, model.intercept, model.terms, scores.mae, scores.rmse, scores.r2)
    schema = f"{PLANT} long, intercept double, terms {TERMS_TYPE}, mae double, rmse double, r2 double"
    model_store.publish(
        create_small_dataframe(model_store.spark, [record], schema),
        version,
        "Lasso",
        lasso.alpha,
    )
    if model_store.load(version) != (version, model):
        raise MeterlensError(
            f"version {version} in {model_store.folder} does not load as the model just saved"
        )


def train_forecaster(
    examples: DataFrame,
    features: Sequence[str],
    model_dir: str,
    version: str = FIRST_VERSION,
    lasso: Lasso = DEFAULT_LASSO,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit on the training years, evaluate on the hold-out year, then save and register the model."""
    spark = examples.sparkSession
    hold_out = HoldOut.of(examples, features, split)
    model = hold_out.fit(lasso)
    scores = hold_out.scores(model)
    _register_and_verify_model(
        ModelStore(spark, model_dir), model, scores, version, lasso
    )
    summary = (
        version,
        hold_out.train.rows,
        scores.pair_count,
        lasso.objective(model, hold_out.train),
        scores.mae,
    )
    return create_small_dataframe(spark, [summary], TRAINING_SCHEMA)


def refit_and_register(
    examples: DataFrame,
    features: Sequence[str],
    model_dir: str,
    version: str = FIRST_VERSION,
    lasso: Lasso = DEFAULT_LASSO,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Refit on the training and test rows, register the model, and write its residuals and top coefficients.

    The registered metrics come from the model fitted on the training rows only.
    """
    spark = examples.sparkSession
    report_dir = f"{model_dir}/reports/{version}"
    hold_out = HoldOut.of(examples, features, split)
    model = hold_out.refit_on_all(lasso)
    scores, residuals = run_in_parallel(
        spark,
        lambda: hold_out.scores(hold_out.fit(lasso)),
        lambda: store(
            with_residuals(hold_out.predictions(model)), f"{report_dir}/residuals"
        ),
    )
    versioned_residuals = residuals.withColumn("model_version", lit(version))
    refit_scores, *_ = run_in_parallel(
        spark,
        lambda: compute_regression_metrics(residuals).first(),
        lambda: _register_and_verify_model(
            ModelStore(spark, model_dir), model, scores, version, lasso
        ),
        lambda: store(
            residual_histogram(versioned_residuals, ["model_version"]),
            f"{report_dir}/residual_histogram",
        ),
        lambda: store(
            rank_coefficients(spark, model).where("top_ten").coalesce(1),
            f"{report_dir}/top_coefficients",
        ),
    )
    summary = (
        version,
        "Lasso",
        lasso.alpha,
        hold_out.train_and_test.rows,
        lasso.objective(model, hold_out.train_and_test),
        scores.mae,
        scores.rmse,
        scores.r2,
        refit_scores.mae,
    )
    return create_small_dataframe(spark, [summary], RELEASE_SCHEMA)


def train_per_plant(
    examples: DataFrame,
    features: Sequence[str],
    model_dir: str,
    version: str = FIRST_VERSION,
    lasso: Lasso = DEFAULT_LASSO,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit, evaluate, save and register a separate model for each plant."""
    models = materialize(fit_per_plant(examples, features, lasso, split))
    ModelStore(examples.sparkSession, model_dir).publish(
        models, version, "Lasso", lasso.alpha
    )
    return models.select(PLANT, "train_rows", "test_rows", "objective", "mae", "rmse")
