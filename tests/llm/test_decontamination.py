"""Test winnowing-based decontamination against a brute-force comparison of every window."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from meterlens.llm import queries, queries_sql
from meterlens.llm.decontamination import drop_contaminated, find_contamination, winnow
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    assert_matches_corpus_sql,
    documents,
    get_physical_plan,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_tokenize(text):
    return tuple(
        re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
        )
    )


def brute_force_contamination(docs, items, span=10):
    window_index = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - span + 1, min(len(words), 1))):
            window_index[words[start : start + span]].add(item_id)
    lengths = set(map(len, window_index))
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hits = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in window_index:
                    hits.update(range(start, start + length))
                    item_ids |= window_index[words[start : start + length]]
        yield doc_id, len(words), tuple(sorted(hits)), tuple(sorted(item_ids - {None}))


def assert_matches_brute_force(actual_df, docs, items, span=10):
    rows = actual_df.drop("text").collect()
    positions = [
        tuple(i for start, end in row.hit_spans for i in range(start, end))
        for row in rows
    ]
    assert Counter(
        (row.doc_id, row.n_words, hits, tuple(row.item_ids))
        for row, hits in zip(rows, positions)
    ) == Counter(brute_force_contamination(docs, items, span))
    assert all(
        row.n_hit == len(hits) and row.contaminated == bool(hits)
        for row, hits in zip(rows, positions)
    )
    assert all(
        prev.end < curr.start
        for row in rows
        for prev, curr in zip(row.hit_spans, row.hit_spans[1:])
    )


@pytest.mark.parametrize("span, gram", [(10, 5), (10, 10), (9, 1)])
def test_finds_all_shared_windows_with_many_duplicate_hashes(spark, span, gram):
    docs = [
        (n, " ".join(random_words(n, n % 70, vocabulary=2))) for n in range(300)
    ] + [(300, "w0 " * 40)]
    items = [
        (n, " ".join(random_words(-n, 8 + n, vocabulary=2))) for n in range(1, 8)
    ] + [(8, "w0 " * 25)]
    actual_df = find_contamination(
        documents(spark, docs), documents(spark, items, ITEMS_SCHEMA), span, gram
    )
    assert_matches_brute_force(actual_df, docs, items, span)


def test_winnowing_selects_about_two_sevenths_of_ngrams(spark):
    fingerprints_df = winnow(
        documents(spark, [(random_words(5, 7000),)], "words array<string>"), 10, 5
    )
    assert 1800 < fingerprints_df.count() < 2200


def test_handles_edge_case_documents_and_items(spark, stored_plans):
    passage = random_words(1, 30)
    text = " ".join(passage)
    items = [(10, text), (10, text), (2, " ".join(passage[5:20]))]
    items += [(None, "nameless item"), (3, "École"), (4, None), (5, "?!")]
    docs = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (1, " ".join(random_words(2, 200_000) + passage[:10])),
        (2, " ".join(passage[:9])),
        (3, ",\n_".join(passage).upper()),
        (3, "the same id, but clean"),
        (4, "a Nameless-ITEM and École"),
        (4, "a Nameless-ITEM and École"),
        (None, f"{text} gap {text}"),
    ]
    random.Random(0).shuffle(docs)
    docs_df = with_conflicting_columns(
        documents(spark, docs), "words", "n_hit", "text_hash"
    )
    actual_df = find_contamination(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert_matches_brute_force(actual_df, docs, items)
    clean_df = drop_contaminated(docs_df, documents(spark, items, ITEMS_SCHEMA))
    assert clean_df.columns == docs_df.columns
    expected_ids = [
        doc_id
        for doc_id, _, hits, _ in brute_force_contamination(docs, items)
        if not hits
    ]
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(expected_ids)
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(actual_df)]),
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "some text")])
    items_df = documents(spark, [(1, "some text")], ITEMS_SCHEMA)
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert [
        row.contaminated
        for row in find_contamination(docs_df, items_df.limit(0)).collect()
    ] == [False]


def test_query_returns_digest_of_matched_item_ids(spark, data_dir):
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    items = read_table_rows(data_dir, "benchmark", "item_id", "text")

    def compute_digest(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    expected = [
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            compute_digest(item_ids),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in brute_force_contamination(docs, items)
    ]
    assert sorted(
        map(tuple, queries.benchmark_contamination(spark, data_dir).collect())
    ) == sorted(expected)


def test_query_matches_reference_sql(spark, tiny_dir):
    assert_matches_corpus_sql(
        queries.benchmark_contamination(spark, tiny_dir),
        queries_sql.BENCHMARK_CONTAMINATION,
        tiny_dir,
    )
