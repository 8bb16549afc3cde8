"""Compute sufficient statistics for linear models in a single distributed pass.

Each task reduces its [1, features, label] rows to the triangular R factor of a QR decomposition,
and stacked factors are reduced the same way (tall-and-skinny QR; Demmel et al., 2012). Any least
squares problem has the same solution and residual on the R factor as on the original rows. Unlike a
Gram matrix, it does not square the condition number. This matters because meter scales differ by
many orders of magnitude and totals are sums of other columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from meterlens.config import LABEL
from meterlens.errors import NoTrainingRows
from meterlens.operators.summaries import tree_aggregate


def _qr_r_factor(rows: np.ndarray) -> np.ndarray:
    r_factor = np.linalg.qr(rows, mode="r")
    return np.pad(r_factor, ((0, rows.shape[1] - len(r_factor)), (0, 0)))


def _summarize(rows: np.ndarray) -> np.ndarray:
    """Prepend an intercept column and return the column sums, minima and maxima stacked above the R factor."""
    rows = np.column_stack([np.ones(len(rows)), rows])
    if not np.isfinite(rows).all():
        raise ValueError(
            "a linear fit needs a finite value in every cell; clean the table first"
        )
    return np.vstack(
        [rows.sum(axis=0), rows.min(axis=0), rows.max(axis=0), _qr_r_factor(rows)]
    )


def _merge_summaries(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    bounds = np.minimum(first[1], second[1]), np.maximum(first[2], second[2])
    return np.vstack(
        [
            first[0] + second[0],
            *bounds,
            _qr_r_factor(np.vstack([first[3:], second[3:]])),
        ]
    )


@dataclass(frozen=True)
class Design:
    """A summary of numeric columns whose size is independent of the row count. Merge summaries with `+`."""

    columns: tuple[str, ...]
    summary: np.ndarray

    @classmethod
    def by_group(
        cls, df: DataFrame, columns: Sequence[str], group: Column | None = None
    ) -> dict[int, "Design"]:
        """Summarize each group in a single pass, grouping by a low-cardinality integer expression."""
        summaries = tree_aggregate(df, columns, _summarize, _merge_summaries, group)
        return {key: cls(tuple(columns), summary) for key, summary in summaries.items()}

    @classmethod
    def of(cls, df: DataFrame, features: Sequence[str]) -> "Design":
        """Summarize an entire DataFrame, with the label as the last column."""
        designs = cls.by_group(df, [*features, LABEL])
        if not designs:
            raise NoTrainingRows("there are no rows to fit")
        return designs[0]

    @classmethod
    def of_matrix(cls, columns: Sequence[str], rows: np.ndarray) -> "Design":
        """Summarize an in-memory matrix."""
        return cls(tuple(columns), _summarize(rows))

    def __add__(self, other: "Design") -> "Design":
        return Design(self.columns, _merge_summaries(self.summary, other.summary))

    @property
    def rows(self) -> int:
        """The number of rows summarized."""
        return int(self.summary[0, 0])

    @property
    def means(self) -> np.ndarray:
        """The mean of each column."""
        return self.summary[0, 1:] / self.rows

    @property
    def uncentred(self) -> np.ndarray:
        """A compact matrix with the same column inner products as the original data."""
        return self.summary[3:, 1:]

    @property
    def centred(self) -> np.ndarray:
        """The equivalent of `uncentred` for mean-centred data. Constant columns are exactly 0."""
        is_nonconstant = self.summary[1, 1:] < self.summary[2, 1:]
        return np.where(is_nonconstant, self.summary[4:, 1:], 0.0)


def normalize_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Scale columns to unit L2 norm and return the scaled matrix and divisors. Zero columns are left unchanged."""
    norms = np.linalg.norm(matrix, axis=0)
    norms[norms == 0] = 1.0
    return matrix / norms, norms
