"""End-to-end pipeline from raw workbooks to a trained model and forecasts. Resumes after the last completed stage."""

import hashlib
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlens.config import DEFAULT_SPLIT, Split
from meterlens.jobs.daily_data import DailyData
from meterlens.jobs.forecast import resolve_and_save_models, score_examples
from meterlens.jobs.ingest import build_daily_table
from meterlens.jobs.prepare import PreparedData, prepare_training_data
from meterlens.jobs.train import train_forecaster
from meterlens.models.store import load_registry
from meterlens.models.trees import SELECTION_FOREST, Forest
from meterlens.operators.features import get_model_input_columns, build_scoring_examples
from meterlens.operators.provenance import checksum
from meterlens.operators.scoring import FORECAST_SCHEMA
from meterlens.sources.csv_tables import read_table_csv
from meterlens.sources.workbooks import FILE_PREFIX
from meterlens.sources.workspace import is_complete, store, write_json

log = logging.getLogger(__name__)


def run_forecast_pipeline(
    workbooks: DataFrame,
    work_dir: str,
    split: Split = DEFAULT_SPLIT,
    forest: Forest = SELECTION_FOREST,
    prefix: str = FILE_PREFIX,
) -> DataFrame:
    """Ingest and prepare the data, train and register one model for the fleet, and generate forecasts.

    Meters and their roles are inferred from the names in the workbooks. The output directory is keyed by
    a hash of the input metadata and settings, so an identical call resumes and a changed one starts a new run.
    """
    spark = workbooks.sparkSession
    input_checksum = workbooks.agg(
        checksum(["workbook_id", "plant_id", "file_name", "uploaded_at"])
    ).first()[0]
    run_id = hashlib.sha256(
        f"{input_checksum} {split} {forest} {prefix}".encode()
    ).hexdigest()[:16]
    run = _PipelineRun(workbooks, f"{work_dir}/run-{run_id}", split, forest, prefix)
    for stage in (run.ingest, run.prepare, run.train, run.score):
        marker_path = f"{run.folder}/finished/{stage.__name__}"
        if is_complete(spark, marker_path):
            log.info("stage %s is already finished", stage.__name__)
            continue
        stage()
        write_json(spark.sql("SELECT current_timestamp() AS finished_at"), marker_path)
    return read_table_csv(spark, f"{run.folder}/forecasts", FORECAST_SCHEMA)


@dataclass(frozen=True)
class _PipelineRun:
    """The stages of a pipeline run. Data passes between stages only through persisted outputs."""

    workbooks: DataFrame
    folder: str
    split: Split
    forest: Forest
    prefix: str

    @property
    def spark(self) -> SparkSession:
        return self.workbooks.sparkSession

    @property
    def prepared(self) -> PreparedData:
        return PreparedData(self.spark, f"{self.folder}/prepared")

    def ingest(self) -> None:
        cells = build_daily_table(
            self.workbooks, f"{self.folder}/ingested", self.prefix
        )
        DailyData.publish(cells, f"{self.folder}/ingested")

    def prepare(self) -> None:
        data = DailyData.load(self.spark, f"{self.folder}/ingested")
        prepare_training_data(
            data.days, self.prepared.folder, data.roles, self.split, self.forest
        )

    def train(self) -> None:
        features = self.prepared.scaler().features
        train_forecaster(
            self.prepared.dataset(),
            features,
            f"{self.folder}/registry",
            split=self.split,
        )

    def score(self) -> None:
        data = DailyData.load(self.spark, f"{self.folder}/ingested")
        examples = store(
            build_scoring_examples(data.days, data.roles, self.prepared.cleaning()),
            f"{self.folder}/examples",
        )
        models = resolve_and_save_models(
            *load_registry(self.spark, f"{self.folder}/registry"), self.folder
        )
        score_examples(
            examples,
            models,
            get_model_input_columns(examples),
            self.folder,
            plants=self.workbooks,
        )
