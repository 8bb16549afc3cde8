"""Test embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np

from meterlens.llm import queries
from meterlens.llm.embedding_dedup import CellIndex, embedding_duplicates
from tests.llm.samples import documents, find_connected_components, read_table_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    return cosine * vectors + math.sqrt(1 - cosine**2) * normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )


def brute_force_dedup(vectors):
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    component_ids = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (n, int(degree) - 1, component_ids[n], component_ids[n] == n)
        for n, degree in enumerate(adjacency.sum(axis=1))
    ]


def result(df):
    return list(
        map(
            tuple,
            df.select("vec_id", "n_links", "component_id", "kept")
            .orderBy("vec_id")
            .collect(),
        )
    )


def test_dense_cluster_spanning_many_tiles_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((200, 32)))
    cluster = make_vectors_at_cosine(np.repeat(originals[:1], 150, axis=0), 0.945, rng)
    below_threshold = make_vectors_at_cosine(originals[30:60], 0.8999, rng)
    vectors = rng.permutation(
        np.vstack(
            [originals, cluster, cluster[:20], 3 * originals[1:30], below_threshold]
        )
    )
    df = documents(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    assert result(
        embedding_duplicates(df, index=CellIndex(probes=16, tile_rows=24))
    ) == brute_force_dedup(vectors)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(2)
    originals = normalize_rows(rng.standard_normal((2500, 64)))
    vectors = np.vstack([originals, make_vectors_at_cosine(originals, 0.901, rng)])
    actual = result(
        embedding_duplicates(
            documents(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
        )
    )
    expected = brute_force_dedup(vectors)
    assert all(
        row[1] <= expected_row[1]
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(
        expected_row[1] for expected_row in expected
    )


def test_handles_edge_case_rows(spark):
    invalid = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]
    rows = [
        *enumerate(invalid + invalid),
        (20, [1.0, 1.0]),
        (20, [1.0, 1.0]),
        (21, [1e300] * 2),
        (22, [1e-300] * 2),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    df = documents(
        spark,
        [(*row, "a", "b") for row in rows],
        f"{VECTORS_SCHEMA}, item string, n_links string",
    )
    expected = [(n, 0, n, True) for n in [None, *range(12), 23, 24]] + [
        (n, 3, 20, n == 20) for n in (20, 20, 21, 22)
    ]
    assert Counter(result(embedding_duplicates(df))) == Counter(expected)


def test_handles_empty_input(spark):
    assert embedding_duplicates(documents(spark, [], VECTORS_SCHEMA)).collect() == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    ids, vectors = zip(
        *sorted(read_table_rows(data_dir, "embeddings", "vec_id", "embedding"))
    )
    expected = [
        (ids[n], degree, ids[component], kept)
        for n, degree, component, kept in brute_force_dedup(np.array(vectors))
    ]
    assert result(queries.near_duplicate_embeddings(spark, data_dir)) == expected
