"""Model storage and version registry."""

import re
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, xxhash64

from meterlens.config import PLANT
from meterlens.errors import ModelNotFoundError
from meterlens.functions.versions import VERSION_PATTERN, is_valid_version
from meterlens.models.linear import LinearModel, Term
from meterlens.operators.registry import (
    LATEST,
    VERSION_KEY,
    get_latest_registrations,
    resolve_models,
)
from meterlens.session import run_in_parallel
from meterlens.sources.keyed_table import KeyedTable
from meterlens.sources.tables import SCHEMAS, load_table, table_path
from meterlens.sources.workspace import exists


def load_registry(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Load the registry and model files tables from a folder of input tables or from a `ModelStore`."""
    if exists(spark, table_path(folder, "model_registry")):
        return load_table(spark, folder, "model_registry"), load_table(
            spark, folder, "model_files"
        )
    model_store = ModelStore(spark, folder)
    if not model_store.registry.version():
        raise ModelNotFoundError(f"there is no model registry in {folder}")
    return model_store.registry.read(), model_store.files.read()


@dataclass(frozen=True)
class ModelStore:
    """A file-based store with one registry record per plant and version. A null plant marks a fleet-wide model."""

    spark: SparkSession
    folder: str

    @property
    def files(self) -> KeyedTable:
        """The table of saved models, each with its scaler and feature order."""
        return KeyedTable(
            self.spark, f"{self.folder}/files", SCHEMAS["model_files"], ["model_path"]
        )

    @property
    def registry(self) -> KeyedTable:
        """The table holding the latest registration for each plant and version."""
        schema = f"{SCHEMAS['model_registry']}, registrations long"
        return KeyedTable(self.spark, f"{self.folder}/registry", schema, VERSION_KEY)

    @property
    def history(self) -> KeyedTable:
        """The table of all accepted entries."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/history",
            SCHEMAS["model_registry"],
            ["entry_id"],
        )

    @property
    def quarantine(self) -> KeyedTable:
        """The table of entries rejected for an invalid version."""
        return KeyedTable(
            self.spark,
            f"{self.folder}/quarantine",
            SCHEMAS["model_registry"],
            ["entry_id"],
        )

    def register(self, entries: DataFrame) -> None:
        """Upsert registrations, quarantining invalid versions. Idempotent and order-independent."""
        is_valid = is_valid_version(col("model_version"))
        run_in_parallel(
            self.spark,
            lambda: self.quarantine.upsert(entries.where(~is_valid)),
            lambda: self._accept(entries.where(is_valid)),
        )

    def publish(
        self, models: DataFrame, version: str, model_name: str, alpha: float
    ) -> None:
        """Save and register fitted models, given as rows of plant_id, intercept, terms and hold-out mae, rmse and r2.

        Model files are content-addressed and written first, so a registry record never references a
        missing or modified model.
        """
        if not re.fullmatch(VERSION_PATTERN, version):
            raise ValueError(f"{version!r} is not a version such as 'v1.0.0'")
        path_prefix = coalesce(col(PLANT).cast("string"), lit("fleet"))
        path = concat_ws(
            "/", path_prefix, lit(version), F.hex(xxhash64("intercept", "terms"))
        )
        entries = models.withColumnsRenamed(
            {"mae": "mae_val", "rmse": "rmse_val", "r2": "r2_val"}
        ).withColumns(
            {
                "entry_id": xxhash64(path),
                "model_version": lit(version),
                "model_name": lit(model_name),
                "model_path": path,
                "alpha": lit(float(alpha)),
                "train_date": lit(datetime.now(UTC)),
            }
        )
        self.files.upsert(entries)
        self._accept(entries)

    def load(self, version: str = LATEST) -> tuple[str, LinearModel]:
        """Load the fleet-wide model for `version` and return (resolved version, model)."""
        registry, files = load_registry(self.spark, self.folder)
        record = resolve_models(
            registry.where(f"{PLANT} IS NULL"), files, version
        ).first()
        if record is None or record.model_status == "no_version":
            raise ModelNotFoundError(
                f"version {version} of the fleet's model is not registered in {self.folder}"
            )
        if record.model_status == "no_file":
            raise ModelNotFoundError(
                f"the model file {record.model_path} is missing from {self.folder}"
            )
        return record.model_version, LinearModel(
            record.intercept, tuple(Term(*term) for term in record.terms)
        )

    def _accept(self, entries: DataFrame) -> None:
        self.history.upsert(entries)
        self.registry.upsert(
            get_latest_registrations(
                self.history.read(among=entries.select(*VERSION_KEY))
            )
        )
