"""Per-plant linear models, all fitted in a single shuffle. Each plant's rows form one daily series."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from meterlens.config import DATE, DAY_KEY, DEFAULT_SPLIT, LABEL, PLANT, Split
from meterlens.functions.quoting import quote_identifiers
from meterlens.models.design import Design
from meterlens.models.linear import DEFAULT_LASSO, Lasso, LinearModel
from meterlens.models.scaler import RobustScaler, FeatureScale
from meterlens.models.selection import (
    ELIMINATION_SCHEMA,
    get_elimination_steps,
    compute_vif,
)
from meterlens.operators.quantiles import QUARTILES
from meterlens.session import to_arrow_table
from meterlens.sources.tables import TERMS_TYPE

_FITTED_SCHEMA = (
    "train_rows long, test_rows long, objective double, mae double, rmse double, r2 double, "
    f"intercept double, terms {TERMS_TYPE}"
)


def _apply_per_plant(
    daily_df: DataFrame,
    columns: Sequence[str],
    func: Callable[[np.ndarray], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each plant's columns as a date-sorted matrix (nulls become NaN) and combine the output rows."""
    output_schema = StructType.fromDDL(f"{PLANT} long, {schema}")

    def process(group: pa.Table) -> pa.Table:
        group = group.sort_by(DATE)
        matrix = np.column_stack([group[name].to_numpy() for name in columns]).astype(
            float
        )
        plant_id = group[PLANT][0].as_py()
        return to_arrow_table([(plant_id, *row) for row in func(matrix)], output_schema)

    return (
        daily_df.select(*DAY_KEY, *quote_identifiers(columns))
        .groupBy(PLANT)
        .applyInArrow(process, output_schema)
    )


def fit_per_plant(
    examples: DataFrame,
    features: Sequence[str],
    lasso: Lasso = DEFAULT_LASSO,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Fit a scaler and Lasso model for each plant with training rows, and evaluate on that plant's test rows."""
    columns = [*features, LABEL]

    def fit_plant(rows: np.ndarray) -> Iterator[tuple]:
        is_train = rows[:, -1] == 1
        train = rows[is_train, :-1]
        test = rows[~is_train, :-1]
        if len(train):
            quartiles = np.quantile(train, QUARTILES, axis=0).T.tolist()
            scaler = RobustScaler(
                tuple(
                    FeatureScale(name, len(train), *q)
                    for name, q in zip(features, quartiles)
                )
            )
            design = Design.of_matrix(columns, train)
            model = lasso.solve(design, scaler)
            objective = lasso.objective(model, design)
            yield len(train), len(test), objective, *_evaluate_model(
                model, test
            ), model.intercept, model.terms

    split_df = examples.where(split.is_used).withColumn("is_train", split.is_train)
    return _apply_per_plant(split_df, [*columns, "is_train"], fit_plant, _FITTED_SCHEMA)


def _evaluate_model(
    model: LinearModel, test: np.ndarray
) -> tuple[float | None, float | None, float | None]:
    """Return the MAE, RMSE and R-squared on a test matrix whose last column is the label."""
    if not len(test):
        return None, None, None
    labels = test[:, -1]
    errors = labels - model.predict(test[:, :-1])
    mae = np.abs(errors).mean()
    mse = np.square(errors).mean()
    return (
        mae,
        max(np.sqrt(mse), mae),
        1 - mse / labels.var() if np.ptp(labels) else None,
    )


def eliminate_features_per_plant(
    train: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Run recursive feature elimination per plant to show which plants need different features from the fleet."""
    columns = [*features, LABEL]
    return _apply_per_plant(
        train,
        columns,
        lambda rows: get_elimination_steps(Design.of_matrix(columns, rows)),
        ELIMINATION_SCHEMA,
    )


def compute_vif_per_plant(daily_df: DataFrame, meters: Sequence[str]) -> DataFrame:
    """Compute variance inflation factors for each plant, using only its meters with no missing values."""

    def compute_plant_vif(rows: np.ndarray) -> Iterator[tuple]:
        complete_indices = np.flatnonzero(~np.isnan(rows).any(axis=0))
        names = [meters[idx] for idx in complete_indices]
        design = Design.of_matrix(names, rows[:, complete_indices])
        for name, result in zip(names, compute_vif(design.uncentred), strict=True):
            yield name, len(rows), *result

    return _apply_per_plant(
        daily_df,
        meters,
        compute_plant_vif,
        "metric string, day_count long, vif double, verdict string",
    )
