"""The fleet's input tables and their declared schemas."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterlens.config import LABEL

# Meter columns of the daily table, in schema order.
NUMERIC_METERS = (
    "frio_kw",
    "sala_maq_kw",
    "planta_kw",
    "elaboracion_kw",
    "envasado_kw",
    "bodega_kw",
    "cocina_kw",
    "servicios_kw",
    "resto_serv_kw",
    "unnamed_11",
    "mycom_7_kw",
    "cond_5_6_9_kw",
    "laboratorio_kw",
    "bombas_bodega_kw",
    "envasado_latas_kw",
    "reserva_kw",
    "obra_kw",
    "hl_envasado",
    "hl_filtrado",
    "hl_mosto",
    "meta_frio",
    "agua_cond",
    "agua_pozo",
)
TEXT_METERS = ("vapor_kg", "kpi_ee_planta", "kpi_agua_planta", "kpi_et_bodega")
METERS = NUMERIC_METERS + TEXT_METERS

# Feature columns of the prepared examples, in schema order.
FEATURES = (
    "sala_maq_kw",
    "planta_kw",
    "elaboracion_kw",
    "envasado_kw",
    "bodega_kw",
    "servicios_kw",
    "mycom_7_kw",
    "cond_5_6_9_kw",
    "laboratorio_kw",
    "reserva_kw",
    "hl_envasado",
    "hl_filtrado",
    "hl_mosto",
    "agua_cond",
    "kpi_ee_planta",
    "kpi_agua_planta",
    "kpi_et_bodega",
    "day_of_week",
    "lag_7",
    "rolling_7",
    "rolling_30",
    "hl_total",
    "eficiencia_frio",
    "inter_agua_cond_x_frio",
)

CELLS_TYPE = "array<struct<heading: string, cell_number: double, cell_text: string>>"
TERMS_TYPE = (
    "array<struct<feature: string, center: double, spread: double, coef: double>>"
)


def fields(columns: Iterable[str], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in columns)


SCHEMAS = {
    "workbooks": "workbook_id long, plant_id long, file_name string, uploaded_at timestamp, file_bytes binary",
    "sheet_rows": (
        "plant_id long, file_name string, sheet string, row_no int, dia string, hora string, "
        f"cells {CELLS_TYPE}, received_at timestamp"
    ),
    "daily_files": "file_id long, plant_id long, file_name string, csv_text string",
    "plant_days": (
        f"plant_id long, reading_date date, {fields(NUMERIC_METERS, 'double')}, {fields(TEXT_METERS, 'string')}"
    ),
    "meters": "meter_column string, sheet string, heading string",
    "model_rows": f"plant_id long, reading_date date, {fields((*FEATURES, LABEL), 'double')}",
    "model_registry": (
        "entry_id long, plant_id long, model_version string, model_name string, model_path string, "
        "mae_val double, rmse_val double, r2_val double, alpha double, train_date timestamp"
    ),
    "model_files": f"model_path string, intercept double, terms {TERMS_TYPE}",
    "experiment_log": (
        "run_id long, plant_id long, model_name string, params string, mae double, rmse double, r2 double, "
        "logged_at timestamp"
    ),
    "forecast_log": (
        "forecast_id long, plant_id long, model_version string, fecha date, hora string, "
        "prediccion_frio_kw double, issued_at timestamp"
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to `<table_name>.parquet`, which may be a file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet with the declared schema of an input table."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load an input table by name from `data_dir`."""
    return read_table(spark, table_path(data_dir, table_name), table_name)
