"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.samples import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of every intermediate table written during a test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans
