"""Build scaled, versioned train and test sets of selected features from the raw daily table."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlens.config import (
    DAY_KEY,
    DEFAULT_SPLIT,
    LABEL,
    SPLIT,
    TARGET_LIMIT_KW,
    Split,
)
from meterlens.models.scaler import RobustScaler
from meterlens.models.selection import select_features
from meterlens.models.trees import SELECTION_FOREST, Forest
from meterlens.operators.cleaning import CleaningParams
from meterlens.operators.columns import select_training_columns, get_value_columns
from meterlens.operators.features import build_training_examples
from meterlens.operators.provenance import lineage_manifest, write_lineage
from meterlens.operators.roles import STANDARD_ROLES, MeterRoles
from meterlens.operators.rows import temporal_split
from meterlens.session import run_in_parallel, create_small_dataframe
from meterlens.sources.csv_tables import write_table_csv
from meterlens.sources.splits import load_split, write_splits
from meterlens.sources.workspace import store, write_json

_CLEANING_SCHEMA = (
    "kept_days long, removed_days long, kept_meters array<string>, dropped_meters array<string>, "
    "medians map<string, double>"
)
_OUTPUTS = (
    "feature_table",
    "cleaning",
    "selection",
    "dataset",
    "dataset_csv",
    "splits",
    "scaler",
)


@dataclass(frozen=True)
class PreparedData:
    """Accessors for the stored outputs of the preparation job."""

    spark: SparkSession
    folder: str

    def dataset(self) -> DataFrame:
        """Load the selected features, unscaled, with dates and labels."""
        return self.spark.read.parquet(f"{self.folder}/dataset")

    def split(self, name: str) -> DataFrame:
        """Load the scaled 'train' or 'test' set."""
        return load_split(self.spark, f"{self.folder}/splits", name)

    def scaler(self) -> RobustScaler:
        """Load the scaler, which also holds the ordered feature list."""
        return RobustScaler.load(self.spark, f"{self.folder}/scaler")

    def cleaning(self) -> CleaningParams:
        """Load the cleaning parameters, including the removed day count, dropped meters and medians."""
        return CleaningParams(
            *self.spark.read.schema(_CLEANING_SCHEMA)
            .json(f"{self.folder}/cleaning")
            .first()
        )


def write_feature_table(
    days: DataFrame,
    output_dir: str,
    roles: MeterRoles = STANDARD_ROLES,
    split: Split = DEFAULT_SPLIT,
    all_medians: bool = False,
) -> DataFrame:
    """Write all unscaled candidate features to `feature_table` and the cleaning parameters to `cleaning`."""
    spark = days.sparkSession
    examples, cleaning = build_training_examples(days, roles, split, all_medians)
    table, _ = run_in_parallel(
        spark,
        lambda: store(examples, f"{output_dir}/feature_table"),
        lambda: write_json(
            create_small_dataframe(spark, [astuple(cleaning)], _CLEANING_SCHEMA),
            f"{output_dir}/cleaning",
        ),
    )
    return table


def write_scaled_splits(
    examples: DataFrame,
    features: Sequence[str],
    output_dir: str,
    split: Split = DEFAULT_SPLIT,
) -> PreparedData:
    """Fit a scaler on the training rows only, then write the scaled `splits` and the `scaler`."""
    spark = examples.sparkSession
    scaler = RobustScaler.fit(examples.where(split.is_train), features)
    unscaled = select_training_columns(
        temporal_split(examples.where(split.is_used), split), features, exclude=()
    )
    run_in_parallel(
        spark,
        lambda: write_splits(scaler.transform(unscaled), f"{output_dir}/splits"),
        lambda: scaler.save(spark, f"{output_dir}/scaler"),
    )
    return PreparedData(spark, output_dir)


def prepare_training_data(
    days: DataFrame,
    output_dir: str,
    roles: MeterRoles = STANDARD_ROLES,
    split: Split = DEFAULT_SPLIT,
    forest: Forest = SELECTION_FOREST,
) -> PreparedData:
    """Clean the data, then derive, select, scale and save features. Lineage, with checksums, is written last."""
    spark = days.sparkSession
    table = write_feature_table(days, output_dir, roles, split, all_medians=True)
    candidates = get_value_columns(table, (*DAY_KEY, SPLIT, LABEL, roles.target))
    selection = select_features(table.where(split.is_train), candidates, forest=forest)
    prepared, *_ = run_in_parallel(
        spark,
        lambda: write_scaled_splits(table, selection.features, output_dir, split),
        lambda: store(
            select_training_columns(table, selection.features), f"{output_dir}/dataset"
        ),
        lambda: write_table_csv(
            select_training_columns(table, selection.features),
            f"{output_dir}/dataset_csv",
        ),
        lambda: store(selection.to_frame(spark).coalesce(1), f"{output_dir}/selection"),
    )
    steps = {
        "day_filter": f"{roles.target} < {TARGET_LIMIT_KW:g}",
        "imputation": "previous value, else next value, else fleet median",
        "selection": f"union of {forest} and recursive elimination, of {len(candidates)} candidates",
    }
    manifest = lineage_manifest(
        spark.read.parquet(f"{output_dir}/splits"), selection.features, split
    )
    write_lineage(
        manifest,
        output_dir,
        "prepare_training_data",
        [f"{output_dir}/{name}" for name in _OUTPUTS],
        steps,
    )
    return prepared
