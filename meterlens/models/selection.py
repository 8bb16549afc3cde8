"""Multicollinearity diagnostics and feature selection."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterlens.config import FEATURES_PER_SELECTOR
from meterlens.models.design import Design, normalize_columns
from meterlens.models.trees import SELECTION_FOREST, Forest
from meterlens.session import run_in_parallel, create_small_dataframe

HIGH_VIF_THRESHOLD = 10.0
ELIMINATION_SCHEMA = "feature string, selected boolean, removed_in_round int"
SELECTION_SCHEMA = "feature string, by_elimination boolean, by_forest boolean, selected boolean, feature_no int"

# A feature is linearly dependent if the others leave at most this fraction of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-9
# With unit-norm columns, singular values below this fraction of the largest are rounding noise.
_RANK_TOLERANCE = 1e-11
# Weights within this relative tolerance, such as those of duplicate columns, are tied.
_TIE_TOLERANCE = 1e-9


def compute_vif(matrix: np.ndarray) -> Iterator[tuple[float | None, str]]:
    """Yield each column's variance inflation factor (VIF) and status: zero, dependent, high or ok."""
    matrix, _ = normalize_columns(matrix)
    for idx, column in enumerate(matrix.T):
        predictors = np.delete(matrix, idx, axis=1)
        rss = np.square(
            column
            - predictors @ np.linalg.lstsq(predictors, column, _RANK_TOLERANCE)[0]
        ).sum()
        if not column.any():
            yield None, "zero"
        elif rss <= _COLLINEARITY_TOLERANCE:
            yield None, "dependent"
        else:
            vif = max(1 / rss, 1.0)
            yield vif, "high" if vif > HIGH_VIF_THRESHOLD else "ok"


def variance_inflation(
    df: DataFrame, features: Sequence[str], center: bool = False
) -> DataFrame:
    """Compute each feature's VIF. The regressions include an intercept only if `center` is set."""
    matrix = np.zeros((1, len(features)))
    if design := Design.by_group(df, features).get(0):
        matrix = design.centred if center else design.uncentred
    rows = [
        (name, *result)
        for name, result in zip(features, compute_vif(matrix), strict=True)
    ]
    return create_small_dataframe(
        df.sparkSession, rows, "feature string, vif double, verdict string"
    )


def _solve_min_norm(inputs: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Return the minimum-norm least squares weights.

    Rank is determined on unit-norm columns so that meters with small values are not mistaken for dependent ones.
    """
    is_nonzero = inputs.any(axis=0)
    weights = np.zeros(len(is_nonzero))
    if is_nonzero.any():
        normalized, norms = normalize_columns(inputs[:, is_nonzero])
        u, singular_values, vt = np.linalg.svd(normalized, full_matrices=False)
        above_cutoff = singular_values > _RANK_TOLERANCE * singular_values[0]
        solution = (
            vt[above_cutoff].T
            @ (u[:, above_cutoff].T @ label / singular_values[above_cutoff])
            / norms
        )
        null_basis, _ = np.linalg.qr(vt[~above_cutoff].T / norms[:, None])
        weights[is_nonzero] = solution - null_basis @ (null_basis.T @ solution)
    return weights


def recursive_elimination(
    design: Design, keep: int = FEATURES_PER_SELECTOR, standardize: bool = False
) -> list[str]:
    """Return the eliminated features in order. Each step drops the smallest absolute least squares weight.

    Every refit reuses the same `Design`, so the data is read only once. Weights are those of the
    unscaled features unless `standardize` is set.
    """
    features = design.columns[:-1]
    label = design.centred[:, -1]
    inputs = (
        normalize_columns(design.centred[:, :-1])[0]
        if standardize
        else design.centred[:, :-1]
    )
    remaining = sorted(range(len(features)), key=features.__getitem__)
    removed = []
    while len(remaining) > keep:
        abs_weights = np.abs(_solve_min_norm(inputs[:, remaining], label))
        min_idx = np.flatnonzero(
            abs_weights <= abs_weights.min() * (1 + _TIE_TOLERANCE)
        )[0]
        removed.append(features[remaining.pop(min_idx)])
    return removed


def get_elimination_steps(design: Design) -> list[tuple[str, bool, int | None]]:
    """Run recursive feature elimination and return (name, selected, removal step or None) for each feature."""
    steps = {name: step for step, name in enumerate(recursive_elimination(design), 1)}
    return [(name, name not in steps, steps.get(name)) for name in design.columns[:-1]]


def rank_by_score(scores: Mapping[str, float]) -> list[str]:
    """Return the names sorted by descending score, breaking ties by name."""
    return sorted(scores, key=lambda name: (-scores[name], name))


@dataclass(frozen=True)
class FeatureSelection:
    """Features selected by a random forest, which captures non-linear effects, and by linear recursive elimination."""

    candidates: Sequence[str]
    by_forest: Collection[str]
    by_elimination: Collection[str]

    @property
    def features(self) -> list[str]:
        """The union of both selections, sorted by name."""
        return sorted({*self.by_forest, *self.by_elimination})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per candidate with its selection flags and its position among the selected features."""
        positions = {name: position for position, name in enumerate(self.features, 1)}
        rows = [
            (
                name,
                name in self.by_elimination,
                name in self.by_forest,
                name in positions,
                positions.get(name),
            )
            for name in self.candidates
        ]
        return create_small_dataframe(spark, rows, SELECTION_SCHEMA)


def select_features(
    train: DataFrame,
    candidates: Sequence[str],
    keep: int = FEATURES_PER_SELECTOR,
    forest: Forest = SELECTION_FOREST,
) -> FeatureSelection:
    """Run both selectors in parallel on the unscaled candidates, selecting `keep` features with each."""
    importances, removed = run_in_parallel(
        train.sparkSession,
        lambda: forest.importances(train, candidates),
        lambda: recursive_elimination(Design.of(train, candidates), keep),
    )
    return FeatureSelection(
        candidates,
        rank_by_score(importances)[:keep],
        [name for name in candidates if name not in removed],
    )
