"""Ridge and Lasso regression with an unpenalised intercept.

Both are solved exactly from the sufficient statistics in a `Design`, so one pass over the data
supports any number of penalties, refits and backtest months.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from meterlens.config import PREDICTION
from meterlens.functions.quoting import col
from meterlens.models.design import Design, normalize_columns
from meterlens.models.scaler import RobustScaler

# Keeps the active set's equations solvable when its features are linearly dependent.
_DAMPING = 1e-12
_MAX_STEPS_PER_FEATURE = 50


class Term(NamedTuple):
    """One feature's contribution to a prediction: coef * (x - center) / spread."""

    feature: str
    center: float
    spread: float
    coef: float


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with its scaling parameters and feature order. Expects unscaled features."""

    intercept: float
    terms: tuple[Term, ...]

    @property
    def prediction(self) -> Column:
        """The column expression that computes the prediction from the feature columns."""
        exprs = (
            (col(term.feature) - term.center) * (term.coef / term.spread)
            for term in self.terms
            if term.coef
        )
        return sum(exprs, lit(self.intercept))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the `prediction` column."""
        return df.withColumn(PREDICTION, self.prediction)

    def predict(self, inputs: np.ndarray) -> np.ndarray:
        """Return predictions for an in-memory feature matrix with one column per term."""
        centers, spreads, weights = np.array(
            [(term.center, term.spread, term.coef) for term in self.terms]
        ).T
        return self.intercept + ((inputs - centers) / spreads) @ weights


@dataclass(frozen=True)
class PenalisedRegression(ABC):
    """Least squares with a penalty of strength `alpha` on the weights of the scaled features."""

    alpha: float = 1.0

    def fit(self, train: DataFrame, features: Sequence[str]) -> LinearModel:
        """Fit a model without scaling the features."""
        return self.solve(Design.of(train, features), RobustScaler.identity(features))

    def solve(self, design: Design, scaler: RobustScaler) -> LinearModel:
        """Fit a model from an unscaled `design`. Equivalent to applying `scaler` to the rows before fitting."""
        centers, spreads = np.array(
            [(scale.center, scale.spread) for scale in scaler.scales]
        ).T
        weights = self._weights(
            design.centred[:, :-1] / spreads, design.centred[:, -1], design.rows
        )
        intercept = design.means[-1] - weights @ (
            (design.means[:-1] - centers) / spreads
        )
        terms = zip(
            scaler.features,
            centers.tolist(),
            spreads.tolist(),
            weights.tolist(),
            strict=True,
        )
        return LinearModel(float(intercept), tuple(Term(*term) for term in terms))

    @abstractmethod
    def _weights(
        self, inputs: np.ndarray, label: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the optimal weights for centred inputs and label."""


class Ridge(PenalisedRegression):
    """Minimises the residual sum of squares plus alpha times the sum of squared weights."""

    def _weights(
        self, inputs: np.ndarray, label: np.ndarray, num_rows: int
    ) -> np.ndarray:
        num_features = inputs.shape[1]
        augmented, norms = normalize_columns(
            np.vstack([inputs, np.sqrt(self.alpha) * np.eye(num_features)])
        )
        return np.linalg.lstsq(augmented, np.pad(label, (0, num_features)))[0] / norms


class Lasso(PenalisedRegression):
    """Minimises half the mean squared error plus alpha times the sum of absolute weights."""

    def objective(self, model: LinearModel, design: Design) -> float:
        """Evaluate the Lasso objective for `model` on the data summarised by `design`."""
        spreads, weights = np.array(
            [(term.spread, term.coef) for term in model.terms]
        ).T
        residual = design.centred @ np.append(-weights / spreads, 1.0)
        offset = design.means[-1] - model.predict(design.means[:-1])
        return float(
            (residual @ residual / design.rows + offset**2) / 2
            + self.alpha * np.abs(weights).sum()
        )

    def _weights(
        self, inputs: np.ndarray, label: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Solve for the weights with an active-set method (Osborne, Presnell and Turlach, 2000).

        Coordinate descent converges slowly on strongly correlated meters and on plants with fewer rows
        than features. This method reaches the minimum in about one iteration per feature.
        """
        inputs, norms = normalize_columns(inputs)
        gram = inputs.T @ inputs + _DAMPING * np.eye(len(norms))
        xty = inputs.T @ label
        penalties = self.alpha * num_rows / norms
        weights = np.zeros(len(norms))
        for _ in range(_MAX_STEPS_PER_FEATURE * len(norms)):
            neg_gradient = xty - gram @ weights
            kkt_violations = np.where(
                weights == 0, np.abs(neg_gradient) - penalties, 0.0
            )
            entering_idx = kkt_violations.argmax()
            if kkt_violations[entering_idx] <= 1e-11 * np.linalg.norm(label):
                break
            signs = np.sign(weights)
            signs[entering_idx] = np.sign(neg_gradient[entering_idx])
            weights = _solve_active_set(gram, xty - penalties * signs, weights, signs)
        return weights / norms


DEFAULT_LASSO = Lasso()


def _solve_active_set(
    gram: np.ndarray, rhs: np.ndarray, weights: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Solve for weights with the given signs, dropping any weight that reaches 0 from the active set."""
    active = np.flatnonzero(signs)
    while True:
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(gram[np.ix_(active, active)], rhs[active])
        sign_flips = np.flatnonzero(solution * signs < 0)
        if not len(sign_flips):
            return solution
        step_sizes = weights[sign_flips] / (weights[sign_flips] - solution[sign_flips])
        weights = weights + step_sizes.min() * (solution - weights)
        leaving_idx = sign_flips[step_sizes.argmin()]
        weights[leaving_idx], active = 0.0, active[active != leaving_idx]
