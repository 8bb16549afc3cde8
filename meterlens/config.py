"""Column names, thresholds and the train/test split shared by all jobs."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

PLANT = "plant_id"
DATE = "reading_date"
MONTH = "month_start"
SERIES = (PLANT,)
DAY_KEY = (PLANT, DATE)

TARGET = "frio_kw"
LABEL = "next_frio_kw"
PREDICTION = "prediction"
SPLIT = "split_name"

# Meters accumulate from midnight, so the reading taken at this time is the day's total.
CLOSING_TIME = "23:59"

# No plant can draw this much for refrigeration in a day; such a reading is a meter fault.
TARGET_LIMIT_KW = 40000.0

# A column is dropped when its fraction of missing values is strictly above these thresholds.
INGEST_MAX_MISSING = 0.5
TRAINING_MAX_MISSING = 0.8

# Lag offsets and rolling window sizes, in rows per plant. A day is usable only with enough history for the longest.
LAGS = (1, 7)
ROLLING_WINDOWS = (7, 30)
HISTORY_ROWS = max(ROLLING_WINDOWS)

# Added to ratio denominators so that a day with zero production gives a very large value instead of null.
RATIO_EPSILON = 1e-6

FEATURES_PER_SELECTOR = 15
TOP_COEFFICIENTS = 10
SEED = 42
FIRST_VERSION = "v1.0.0"


@dataclass(frozen=True)
class Split:
    """A temporal hold-out: train on everything through one year, test on a later one."""

    train_through: int = 2022
    test_year: int = 2023

    def __post_init__(self) -> None:
        if self.test_year <= self.train_through:
            raise ValueError("the test year must come after the training years")

    @property
    def is_train(self) -> Column:
        """Predicate for training rows. Date ranges, unlike year(), are pushed down to the Parquet scan."""
        return col(DATE) <= date(self.train_through, 12, 31)

    @property
    def is_test(self) -> Column:
        """Predicate for hold-out rows."""
        return col(DATE).between(
            date(self.test_year, 1, 1), date(self.test_year, 12, 31)
        )

    @property
    def is_used(self) -> Column:
        """Predicate for rows in either the train or the test split."""
        return self.is_train | self.is_test

    @property
    def rules(self) -> dict[str, str]:
        """Human-readable filter for each split, for lineage records."""
        return {
            "train": f"year <= {self.train_through}",
            "test": f"year = {self.test_year}",
        }

    def name_of(self, date_col: str = DATE) -> Column:
        """Return the split name for the date in `date_col`: 'train', 'test' or 'unused'."""
        year = F.year(date_col)
        return (
            when(year <= self.train_through, "train")
            .when(year == self.test_year, "test")
            .otherwise("unused")
        )


DEFAULT_SPLIT = Split()
