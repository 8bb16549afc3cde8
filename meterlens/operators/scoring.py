"""Scoring with stored linear models, each a row with an `intercept` and its `terms`.

There are as many models as plants, so they are joined to the examples like any other table.
A model feature that is missing or null in the examples is filled with 0 before scaling.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    coalesce,
    col,
    count,
    date_add,
    get,
    inline,
    lit,
    posexplode,
    transform,
)

from meterlens.config import (
    CLOSING_TIME,
    DATE,
    DAY_KEY,
    LABEL,
    PLANT,
    PREDICTION,
    SERIES,
    TOP_COEFFICIENTS,
)
from meterlens.functions.literals import array_literal
from meterlens.functions.quoting import quote_identifiers
from meterlens.operators.rows import rank_within
from meterlens.operators.skew import Shards, rank_in_large_groups

FORECAST_SCHEMA = f"{PLANT} long, fecha date, hora string, forecast_date date, model_version string, prediccion_frio_kw double"

_MODELS_PER_SHARD = 1024
_MODEL_ERRORS_SCHEMA = (
    f"{PLANT} long, model_path string, test_rows long, mae double, rmse double"
)


def _with_feature_indices(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each term's index into `inputs` as `slot`, once per model. Unknown features get index 0."""
    feature_names = array_literal(features)

    def with_index(term: Column) -> Column:
        return term.withField(
            "slot", array_position(feature_names, term["feature"]).cast("int")
        )

    return models.withColumn("terms", transform("terms", with_index))


def _with_input_array(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Assemble the features into the `inputs` array, with a leading 0 as the default for unknown features."""
    zero = lit(0.0)
    return examples.withColumn(
        "inputs",
        array(zero, *(coalesce(name, zero) for name in quote_identifiers(features))),
    )


def predict(
    examples: DataFrame,
    models: DataFrame,
    features: Sequence[str],
    on: Sequence[str] = SERIES,
) -> DataFrame:
    """Join each row to its model by the `on` columns and add `prediction`. Rows without a model are dropped."""

    def add_term(acc: Column, term: Column) -> Column:
        return (
            acc
            + term["coef"]
            * (get("inputs", term["slot"]) - term["center"])
            / term["spread"]
        )

    joined = _with_input_array(examples, features).join(
        _with_feature_indices(models, features), list(on)
    )
    scored = joined.withColumn(PREDICTION, aggregate("terms", "intercept", add_term))
    return scored.drop("inputs", "intercept", "terms")


def format_forecasts(scored: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert predictions to the output schema delivered to plants, with the input and forecast dates."""
    return scored.select(
        PLANT,
        col(DATE).alias("fecha"),
        lit(CLOSING_TIME).alias("hora"),
        date_add(DATE, 1).alias("forecast_date"),
        *extra_columns,
        "model_version",
        col(PREDICTION).alias("prediccion_frio_kw"),
    )


def align_features(
    examples: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per example and term of its plant's model, numbered in the model's input order."""
    joined = _with_input_array(examples, features).join(
        _with_feature_indices(models, features), list(SERIES)
    )
    return joined.select("*", posexplode("terms").alias("position", "term")).select(
        *DAY_KEY,
        (col("position") + 1).alias("term_no"),
        "term.feature",
        get("inputs", "term.slot").alias("feature_value"),
        (col("term.slot") == 0).alias("zero_filled"),
    )


def count_zero_filled_features(
    examples: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return each plant's zero-filled model features with the number of affected rows."""
    non_null_counts = array(
        lit(0), *(count(name) for name in quote_identifiers(features))
    )
    plant_counts = examples.groupBy(*SERIES).agg(
        count("*").alias("rows"), non_null_counts.alias("present")
    )
    terms = (
        _with_feature_indices(models, features)
        .join(plant_counts, list(SERIES))
        .select("*", inline("terms"))
    )
    filled_rows = col("rows") - get("present", "slot")
    return terms.select(PLANT, "feature", filled_rows.alias("filled_rows")).where(
        "filled_rows > 0"
    )


def get_top_coefficients(models: DataFrame, top: int = TOP_COEFFICIENTS) -> DataFrame:
    """Return the features with the largest absolute coefficients in each plant's model."""
    terms = models.select(PLANT, "model_version", inline("terms"))
    ranked = rank_within(
        terms, SERIES, [F.abs("coef").desc(), "feature"], "coef_rank", top
    )
    return ranked.select(PLANT, "model_version", "feature", "coef_rank", "coef")


def compare_stored_models(
    examples: DataFrame,
    registry: DataFrame,
    model_files: DataFrame,
    features: Sequence[str],
    models_per_shard: int = _MODELS_PER_SHARD,
) -> DataFrame:
    """Rank each plant's registered models by MAE on that plant's examples.

    All models in a shard are scored with one matrix multiplication, which avoids materializing a row
    per model-example pair. Plants with very many models are split across several shards.
    """
    paths = registry.select(PLANT, "model_path").distinct()
    shards = Shards(paths, SERIES, models_per_shard)
    models = shards.assign(
        paths.join(_with_feature_indices(model_files, features), "model_path"),
        ["model_path"],
    )
    replicated_examples = shards.replicate(
        _with_input_array(examples, features).select(PLANT, "inputs", LABEL)
    )
    metrics = (
        models.groupBy(PLANT, "shard")
        .cogroup(replicated_examples.groupBy(PLANT, "shard"))
        .applyInArrow(_evaluate_shard, _MODEL_ERRORS_SCHEMA)
    )
    rank_fn = rank_in_large_groups if shards.splits_a_group else rank_within
    return rank_fn(
        metrics.where("test_rows > 0"),
        SERIES,
        [F.round("mae", 6), "model_path"],
        "mae_rank",
    )


def _evaluate_shard(models: pa.Table, rows: pa.Table) -> pa.Table:
    mae = np.zeros(len(models))
    mse = np.zeros(len(models))
    if len(models) and len(rows):
        inputs = pc.list_flatten(rows["inputs"]).to_numpy().reshape(len(rows), -1)
        terms = models["terms"].combine_chunks()
        model_idx = pc.list_parent_indices(terms).to_numpy()
        flat_terms = terms.flatten()
        center, scale, coef, feature_idx = (
            flat_terms.field(name).to_numpy()
            for name in ("center", "spread", "coef", "slot")
        )
        weights = np.zeros((inputs.shape[1], len(models)))
        weights[feature_idx, model_idx] = coef / scale
        offsets = models["intercept"].to_numpy() - np.bincount(
            model_idx, coef * center / scale, len(models)
        )
        residuals = rows[LABEL].to_numpy()[:, None] - (inputs @ weights + offsets)
        mae = np.abs(residuals).mean(axis=0)
        mse = np.square(residuals).mean(axis=0)
    return pa.table(
        {
            PLANT: models[PLANT],
            "model_path": models["model_path"],
            "test_rows": np.full(len(models), len(rows), np.int64),
            "mae": mae,
            "rmse": np.sqrt(mse),
        }
    )
