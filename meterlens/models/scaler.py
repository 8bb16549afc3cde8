"""Feature scaling by median and interquartile range, which are robust to outliers in the training data.

MLlib's RobustScaler takes quartiles from a sketch without interpolating, and maps every value of a
feature whose interquartile range is 0 to 0, which would erase its rare non-median values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from meterlens.errors import NoTrainingRows
from meterlens.functions.quoting import col
from meterlens.operators.quantiles import approx_quantiles, exact_quantiles
from meterlens.session import create_small_dataframe
from meterlens.sources.workspace import store

SCALER_SCHEMA = "feature string, train_rows long, q1 double, center double, q3 double, spread double"
_STORED_SCHEMA = f"feature_no int, {SCALER_SCHEMA}"


class FeatureScale(NamedTuple):
    """One feature's quartiles over the training rows."""

    feature: str
    train_rows: int
    q1: float
    center: float
    q3: float

    @property
    def spread(self) -> float:
        """The interquartile range, or 1 if the range is 0."""
        return self.q3 - self.q1 or 1.0

    @property
    def scaled(self) -> Column:
        """The column expression for the scaled feature."""
        return (col(self.feature) - self.center) / self.spread


@dataclass(frozen=True)
class RobustScaler:
    """Scaling parameters for a model's features, in input order."""

    scales: tuple[FeatureScale, ...]

    @classmethod
    def fit(
        cls, train: DataFrame, features: Sequence[str], approximate: bool = False
    ) -> "RobustScaler":
        """Fit the scaler using exact quartiles, or a single-pass sketch if `approximate` is set."""
        quartiles = (approx_quantiles if approximate else exact_quantiles)(
            train, features
        )
        if missing_features := [name for name in features if name not in quartiles]:
            raise NoTrainingRows(f"no training row has a value for {missing_features}")
        return cls(
            tuple(
                FeatureScale(name, quartiles[name].count, *quartiles[name].values)
                for name in features
            )
        )

    @classmethod
    def identity(cls, features: Sequence[str]) -> "RobustScaler":
        """Return a no-op scaler."""
        return cls(tuple(FeatureScale(name, 0, 0.0, 0.0, 0.0) for name in features))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RobustScaler":
        """Load a saved scaler from `path`."""
        rows = sorted(spark.read.schema(_STORED_SCHEMA).parquet(path).collect())
        return cls(
            tuple(
                FeatureScale(*(row[name] for name in FeatureScale._fields))
                for row in rows
            )
        )

    @property
    def features(self) -> list[str]:
        """The feature names in input order."""
        return [scale.feature for scale in self.scales]

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each feature column with its scaled values."""
        return df.withColumns({scale.feature: scale.scaled for scale in self.scales})

    def save(self, spark: SparkSession, path: str) -> DataFrame:
        """Save the scaler with its feature order and return the saved table."""
        rows = [
            (feature_no, *scale, scale.spread)
            for feature_no, scale in enumerate(self.scales, 1)
        ]
        return store(
            create_small_dataframe(spark, rows, _STORED_SCHEMA).coalesce(1), path
        )
