"""Tests for upserts into versioned, keyed tables."""

import random
import re
from datetime import date, timedelta

from pyspark.sql.functions import lit

from meterlens.jobs.merge import DailyTable
from meterlens.plans.ingestion_sql import MERGE_CLOSINGS_INTO_DAILY
from meterlens.plans.sheets_sql import DAILY_CLOSING_ROWS
from meterlens.session import create_small_dataframe
from meterlens.sources.catalog import load_catalog
from meterlens.sources.keyed_table import KeyedTable, build_date_range_filter
from meterlens.sources.tables import load_table
from tests.compare import assert_matches_sql, assert_rows

SCHEMA = "key int, value string"


def test_upserts_match_dict_semantics_across_compacted_versions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    rng = random.Random(0)
    snapshots = [{}]
    for version in range(1, 18):
        keys = rng.sample([None, *range(20)], rng.randint(0, 4))
        changes = {key: rng.choice((None, f"v{version}")) for key in keys}
        table.upsert(create_small_dataframe(spark, changes.items(), SCHEMA))
        snapshots.append(snapshots[-1] | changes)
    for version in (0, 1, 7, 8, 9, 16, 17):
        assert_rows(table.read(version), snapshots[version].items())
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "version=8",
        "version=16",
        "version=17",
    }
    lookup_keys_df = create_small_dataframe(spark, [(None,), (3,), (3,)], "key int")
    assert_rows(
        table.read(among=lookup_keys_df),
        [item for item in snapshots[-1].items() if item[0] in (None, 3)],
    )


def test_uncommitted_version_is_ignored_and_committed_version_is_immutable(
    spark, tmp_path
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_small_dataframe(spark, [(1, "first")], SCHEMA))
    (tmp_path / "version=2").mkdir()
    # Simulate a partial file left by an interrupted write.
    (tmp_path / "version=2/part-0.parquet").write_bytes(b"PAR1")
    assert_rows(table.read(), [(1, "first")])
    table.upsert(create_small_dataframe(spark, [(1, "second")], SCHEMA))
    table.upsert(create_small_dataframe(spark, [(1, "replayed")], SCHEMA), version=2)
    assert_rows(table.read(), [(1, "second")])


def test_upserts_commit_when_success_markers_are_disabled(
    spark, session_settings, tmp_path
):
    session_settings({"mapreduce.fileoutputcommitter.marksuccessfuljobs": False})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_small_dataframe(spark, [(1, "first")], SCHEMA))
    table.upsert(create_small_dataframe(spark, [(2, "second")], SCHEMA))
    assert_rows(table.read(), [(1, "first"), (2, "second")])


def test_date_range_filter_covers_input_dates_and_skips_gaps(spark):
    days_df = create_small_dataframe(
        spark,
        [(date(2023, 1, 1) + timedelta(offset),) for offset in range(365)],
        "day date",
    )
    condition = build_date_range_filter(
        days_df.where("dayofyear(day) IN (1, 3, 4, 300)"), "day"
    )
    assert_rows(
        days_df.where(condition).selectExpr("dayofyear(day)"),
        [(1,), (3,), (4,), (300,)],
    )
    assert days_df.where(build_date_range_filter(days_df.limit(0), "day")).isEmpty()

    sparse_df = days_df.where("dayofyear(day) % 2 = 0 AND month(day) != 6")
    filtered_df = days_df.where(build_date_range_filter(sparse_df, "day"))
    assert (
        sparse_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.where("month(day) = 6").isEmpty()
    )


def test_change_detection_returns_only_new_keys_and_newer_rows(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    match_all = lit(True)
    table.upsert(
        create_small_dataframe(spark, [(1, "a"), (2, "m"), (None, "m")], SCHEMA)
    )
    table.upsert(create_small_dataframe(spark, [(1, "m")], SCHEMA))
    incoming_df = create_small_dataframe(
        spark, [(1, "b"), (2, "z"), (3, "a"), (None, "m")], SCHEMA
    )
    assert_rows(table.news(incoming_df, 2, match_all), [(3, "a")])
    assert_rows(
        table.news(incoming_df, 2, match_all, later_by=["value"]), [(2, "z"), (3, "a")]
    )
    assert_rows(
        table.news(incoming_df, 1, match_all, later_by=["value"]),
        [(1, "b"), (2, "z"), (3, "a")],
    )


def test_merge_handles_out_of_order_batches_and_is_idempotent(spark, odd_dir, tmp_path):
    rows_df = load_table(spark, odd_dir, "sheet_rows")
    for batch_df in (
        rows_df.where("file_name > 'b' OR sheet = 'Produccion'"),
        rows_df.where("file_name <= 'b'"),
        rows_df,
    ):
        table = DailyTable(spark, str(tmp_path), load_catalog(spark, odd_dir))
        table.seed(load_table(spark, odd_dir, "plant_days"))
        table.merge(batch_df)
    assert_matches_sql(table.read(), MERGE_CLOSINGS_INTO_DAILY, odd_dir)
    assert (
        spark.read.schema(table.days.schema)
        .parquet(f"{table.days.path}/version=4")
        .isEmpty()
    )
    in_catalog_sql = f"({DAILY_CLOSING_ROWS}) SEMI JOIN meters USING (sheet)"
    undated_sql = (
        f"SELECT plant_id, row_no FROM {in_catalog_sql} WHERE reading_date IS NULL"
    )
    assert_matches_sql(
        table.quarantine.read().select("plant_id", "row_no"), undated_sql, odd_dir
    )


def test_single_plant_lookup_prunes_other_buckets(spark, tmp_path, capsys):
    table = KeyedTable(
        spark, str(tmp_path), "id long, reading long", ["id"], bucketed_by="id"
    )
    table.upsert(spark.range(0).selectExpr("id", "id AS reading"))
    table.upsert(spark.range(640).selectExpr("id", "id AS reading"))
    table.upsert(spark.range(7, 9).selectExpr("id", "-id AS reading"))
    plant_df = spark.range(7, 8)
    assert table.read(where=table.in_buckets_of(plant_df)).count() < 40
    result_df = table.read(where=table.in_buckets_of(plant_df), among=plant_df)
    assert result_df.collect() == [(7, -7)]
    result_df.explain("formatted")
    assert re.search(r"PartitionFilters: .*bucket#\d+ = \d+", capsys.readouterr().out)
