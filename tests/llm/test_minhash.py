"""Test near-duplicate document detection against brute-force all-pairs Jaccard similarity."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa

from meterlens.llm import queries, queries_sql
from meterlens.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    near_duplicates,
    compute_signatures,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    replace_words,
    find_connected_components,
    split_ascii_words,
    random_words,
    with_conflicting_columns,
)


def extract_shingles(text):
    words = tuple(split_ascii_words(text))
    return {
        words[start : start + 5]
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def brute_force_dedup(docs):
    shingle_sets = [(doc_id, extract_shingles(text)) for doc_id, text in docs]
    nodes = [
        ((doc_id, n), shingles)
        for n, (doc_id, shingles) in enumerate(shingle_sets)
        if doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(nodes, 2)
        if x
        and 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y))
        and 100 * len(x & y) >= 85 * len(x | y)
    ]
    roots = {
        n: root_id
        for (_, n), (root_id, _) in find_connected_components(
            dict(nodes), edges
        ).items()
    }
    return Counter(
        (doc_id, len(shingles), roots.get(n), roots.get(n) == doc_id)
        for n, (doc_id, shingles) in enumerate(shingle_sets)
    )


def result(df):
    return Counter(
        map(tuple, df.select("doc_id", "n_shingles", "component_id", "kept").collect())
    )


def test_transitive_chains_large_clusters_and_threshold_boundary(spark):
    chain = random_words(1, 100)
    hub = random_words(2, 120)
    boundary = random_words(3, 104)
    texts = [
        replace_words(chain, *range(10, 10 + 10 * n_edits, 10))
        for n_edits in (4, 0, 6, 2, 7, 1, 3, 5)
    ]
    # Star-shaped cluster: the variants match the hub document, which comes last, but rarely match each other.
    texts += [replace_words(hub, 0, 5 + n, 119, mark=f"m{n}x") for n in range(90)] + [
        hub
    ]
    texts += [boundary, boundary[:89], boundary[16:]]
    docs = [(n, " ".join(words)) for n, words in enumerate(texts + texts[:3])]
    expected = brute_force_dedup(docs)
    assert sorted(doc_id for doc_id, _, _, is_kept in expected if is_kept) == [
        0,
        8,
        99,
        101,
    ]
    assert (
        result(near_duplicates(documents(spark, docs), MinHashConfig(tile_rows=16)))
        == expected
    )


def test_edge_case_rows(spark):
    long_doc_words = random_words(4, 150_000)
    duplicate_text = " ".join(random_words(5, 50))
    docs = [
        *enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS),
        (50, "TWO words"),
        (51, " ".join(long_doc_words)),
        (52, " ".join(replace_words(long_doc_words, 7, 149_999))),
        (53, " ".join(long_doc_words[:100_000])),
        (60, duplicate_text),
        (60, duplicate_text),
        (61, duplicate_text),
        (61, "one"),
        (None, duplicate_text),
    ]
    df = with_conflicting_columns(documents(spark, docs), "kept", "item")
    expected = brute_force_dedup(docs)
    assert result(near_duplicates(df)) == expected
    deduped = drop_near_duplicates(df)
    assert deduped.columns == df.columns
    assert Counter(row.doc_id for row in deduped.collect()) == Counter(
        row[0] for row in expected if row[-1]
    )


def test_empty_input(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(spark):
    config = MinHashConfig()
    texts = [
        " ".join(random_words(seed, 104)[:length])
        for length in (104, 89, 54)
        for seed in range(1000)
    ]
    signatures = compute_signatures(pa.array(texts), config).to_pylist()
    originals = signatures[:1000]
    at_threshold = signatures[1000:2000]
    assert all(
        set(a["buckets"]) & set(b["buckets"]) for a, b in zip(originals, at_threshold)
    )
    sketches = np.array([row["sketch"] for row in signatures])
    indices = np.arange(1000)
    assert [
        len(config.survivors(sketches, indices, indices + offset)[0])
        for offset in (1000, 2000)
    ] == [1000, 0]


def test_higher_miss_probability_prunes_more():
    conservative, aggressive = (
        MinHashConfig(miss_probability=p).least_matches[0] for p in (1e-9, 0.01)
    )
    assert conservative < aggressive < 0.85 * 64


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_corpus_sql(
        queries.near_duplicate_documents(spark, data_dir),
        queries_sql.NEAR_DUPLICATE_DOCUMENTS,
        data_dir,
    )
