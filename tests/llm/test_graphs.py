"""Test salted joins, connected components and pairwise matching within buckets."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from meterlens.llm.buckets import find_linked_components
from meterlens.llm.components import connected_components
from meterlens.llm.frames import Scratch, deduplicate_documents
from meterlens.llm.joins import (
    prefilter_by_bitmap,
    filter_by_keys,
    with_group_aggregates,
)
from meterlens.sources.workspace import exists
from tests.llm.samples import documents, find_connected_components


@pytest.fixture
def scratch(spark):
    with Scratch(spark, "test") as tables:
        yield tables


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark, "test") as tables:
        file, *_ = tables.table(spark.range(3)).inputFiles()
        assert exists(spark, file)
    assert not exists(spark, file)


def test_hot_key_is_distributed_across_tasks(spark, session_settings):
    session_settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") < 8000, -1).otherwise(col("id"))
    )
    joined_df = with_group_aggregates(skewed_df, "key", "id", count("*").alias("size"))
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.size for row in rows) == {8000: 8000, 1: 1000}
    assert max(Counter(row.task for row in rows).values()) < 2500


def test_bitmap_filter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 50)
    assert 2000 <= prefilter_by_bitmap(df, keys_df, "id").count() < 2100
    assert sorted(filter_by_keys(df, keys_df, "id").collect()) == keys_df.collect()


def test_connected_components_with_long_path_clique_and_degenerate_edges(
    spark, scratch
):
    path = random.Random(1).sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *combinations(range(100, 110), 2),
        (201, 200),
        (200, 201),
    ]
    actual_df = connected_components(
        documents(spark, [*edges, (300, 300), (None, 301)], "a long, b long"), scratch
    )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(actual_df.collect()) == sorted(expected.items())


def test_linked_components_match_brute_force_within_buckets(spark, scratch):
    rng = random.Random(2)
    rows = [
        (item, rng.randrange(900), [rng.randrange(1, 20), 0][: 1 + item % 3])
        for item in range(150)
    ]
    edges = [
        (a[0], b[0])
        for a, b in combinations(rows, 2)
        if set(a[2]) & set(b[2]) and abs(a[1] - b[1]) <= 8
    ]

    def find_edges(tiles):
        pairs = (
            tiles.where(tiles.left)
            .alias("a")
            .join(tiles.where(tiles.right).alias("b"), ["bucket", "tile"])
        )
        return pairs.where(
            "a.rank < b.rank AND abs(a.content - b.sketch) <= 8"
        ).selectExpr("a.node a", "b.node b")

    items_df = documents(
        spark, rows, "item long, sketch long, buckets array<long>"
    ).withColumn("load", lit(0.07))
    actual_df = find_linked_components(
        items_df,
        lambda df: df.selectExpr("item", "sketch AS content"),
        find_edges,
        scratch,
    )
    assert dict(actual_df.collect()) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_deduplicate_documents_keeps_one_row_per_id_and_text(spark):
    rows = [
        (1, "a", "y"),
        (1, "a", "x"),
        (1, "b", "z"),
        (None, "a", None),
        (None, "a", None),
    ]
    deduplicated_df = deduplicate_documents(
        documents(spark, rows, "doc_id long, text string, text_hash string")
    )
    assert Counter(map(tuple, deduplicated_df.collect())) == Counter(rows[1:4])
