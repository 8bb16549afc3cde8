"""Model version resolution from the registry."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, when, xxhash64

from meterlens.config import PLANT
from meterlens.functions.versions import is_valid_version, version_sort_key
from meterlens.operators.rows import dedup_keep_last

LATEST = "latest"
VERSION_KEY = (PLANT, "model_version")
_REGISTRATION_ORDER = ("train_date", "entry_id")


def get_latest_registrations(entries: DataFrame) -> DataFrame:
    """Return the latest entry per plant and version, with that version's entry count as `registrations`."""
    return dedup_keep_last(
        entries, VERSION_KEY, _REGISTRATION_ORDER, registrations=count("*")
    )


def with_model_files(entries: DataFrame, model_files: DataFrame) -> DataFrame:
    """Add each entry's `intercept` and `terms`, and a `has_file` flag for whether its model file was found."""
    # Null paths never match; salt them so that they do not all hash to one partition and skew the join.
    salt = when(isnull("model_path"), xxhash64(PLANT, "entry_id")).otherwise(0)
    file_lookup = model_files.withColumns(
        {"has_file": lit(True), "salt": lit(0).cast("long")}
    )
    joined = entries.withColumn("salt", salt).join(
        file_lookup, ["model_path", "salt"], "left"
    )
    return joined.drop("salt").fillna({"has_file": False})


def resolve_models(
    registry: DataFrame, model_files: DataFrame, version: str = LATEST
) -> DataFrame:
    """Select each plant's numerically highest model version, or the requested one, with a `model_status`.

    The status is 'no_version', 'no_file' or 'ok'. A missing file never causes a fallback to an older version.
    """
    version_col = col("model_version")
    is_eligible = (
        is_valid_version(version_col)
        if version == LATEST
        else is_valid_version(version_col) & (version_col == version)
    )
    entry = struct(
        version_sort_key(version_col).alias("rank"),
        *_REGISTRATION_ORDER,
        "model_version",
        "model_path"
    )
    selected = registry.groupBy(PLANT).agg(
        F.max(when(is_eligible, entry)).alias("entry")
    )
    status = (
        when(isnull("entry_id"), "no_version")
        .when(col("has_file"), "ok")
        .otherwise("no_file")
    )
    return with_model_files(selected.select(PLANT, "entry.*"), model_files).select(
        PLANT,
        status.alias("model_status"),
        "entry_id",
        "model_version",
        "model_path",
        "intercept",
        "terms",
    )


def with_fleet_fallback(resolved: DataFrame, plants: DataFrame) -> DataFrame:
    """Fall back to the fleet model, registered with a null plant, for plants with no registry entries."""
    fleet = resolved.where(isnull(PLANT))
    if fleet.isEmpty():
        return resolved
    fleet_model = fleet.drop(PLANT).select(struct("*")).scalar()
    unregistered_plants = (
        plants.select(PLANT).distinct().join(resolved, PLANT, "left_anti")
    )
    return resolved.unionByName(
        unregistered_plants.withColumn("model", fleet_model).select(PLANT, "model.*")
    )


def filter_usable_models(resolved: DataFrame) -> DataFrame:
    """Keep the resolved models whose status is 'ok'."""
    return resolved.where("model_status = 'ok'").select(
        PLANT, "model_version", "intercept", "terms"
    )
