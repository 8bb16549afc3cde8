"""Test the sharded Katz backoff model against an in-memory reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterlens.llm import arrays, katz, packets, queries, vocabulary
from meterlens.llm.katz import KatzConfig
from meterlens.llm.katz_tables import good_turing_discounts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_ascii_words,
    read_table_rows,
    with_conflicting_columns,
)

BEGIN, END = "<begin >", "<end >"


def extract_ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + split_ascii_words(text) + [END]
    return [tuple(tokens[i : i + order]) for i in range(len(tokens) - order + 1)]


def fit_reference_model(texts, order):
    """Fit a Katz model and return a function mapping text to (n_tokens, n_known, train_tokens, base_score, score)."""
    next_counts, discounts = defaultdict(dict), {}
    for n in range(1, order + 1):
        counts = Counter(ngram for text in texts for ngram in extract_ngrams(text, n))
        count_of_counts = Counter(counts.values())
        discounts[n - 1] = dict(
            enumerate(good_turing_discounts([count_of_counts[r] for r in range(7)]))
        )
        for ngram, count in counts.items():
            next_counts[ngram[:-1]][ngram[-1]] = count

    @cache
    def observed_probs(context):
        discounted = {
            word: count - discounts[len(context)].get(count, 0)
            for word, count in next_counts[context].items()
        }
        total = sum(next_counts[context].values()) + (
            discounted == next_counts[context]
        )
        return {word: count / total for word, count in discounted.items()}

    @cache
    def backoff_weight(context):
        lower_order_mass = (
            sum(probability(word, context[1:]) for word in observed_probs(context))
            if context
            else 0
        )
        return (1 - sum(observed_probs(context).values())) / (1 - lower_order_mass)

    def probability(word, context):
        return observed_probs(context).get(word) or backoff_weight(context) * (
            probability(word, context[1:]) if context else 1
        )

    unigrams = next_counts[()]
    train_tokens = sum(unigrams.values())

    def score_text(text):
        ngrams = extract_ngrams(text, order)
        base_score = sum(
            math.log10(
                (unigrams.get(ngram[-1], 0) + 0.1)
                / (train_tokens + 0.1 * (len(unigrams) + 1))
            )
            for ngram in ngrams
        )
        score = sum(math.log10(probability(ngram[-1], ngram[:-1])) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1] in unigrams for ngram in ngrams),
            train_tokens,
            base_score,
            score,
        )

    return score_text


def assert_matches_reference_model(scores_df, docs, is_training_doc, order):
    score_text = fit_reference_model(
        [text for doc_id, text in docs if is_training_doc(doc_id)], order
    )
    expected = sorted(
        (-1 if doc_id is None else doc_id, *score_text(text)) for doc_id, text in docs
    )
    columns = "doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    actual = sorted(scores_df.fillna(-1, "doc_id").select(*columns).collect())
    np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-7)


def make_zipf_documents(n_docs):
    rng = random.Random(1)
    words = [f"w{n}" for n in range(1500)]
    weights = [1 / (n + 1) ** 1.2 for n in range(1500)]
    return [
        (n, "read this first " * 5 + " ".join(rng.choices(words, weights, k=n % 60)))
        for n in range(n_docs)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *(st.integers(0, bound) for bound in (2**40, 3, 2**40)),
            st.integers(-(2**50), 2**50),
        )
    )
)
def test_pack_round_trip_and_sum_by_key_across_value_ranges(rows):
    table = np.array(rows + rows, np.int64).reshape(-1, 4).T
    assert np.array_equal(packets.unpack(packets.pack(table)), table)
    sums = Counter()
    for *key, weight in rows:
        sums[tuple(key)] += 2 * weight
    assert packets.sum_by_key(table, 3).T.tolist() == [
        [*key, weight] for key, weight in sorted(sums.items())
    ]


def test_packets_unpack_to_narrow_dtypes_and_sum_without_overflow():
    rows = np.array([[70_000, 2, 2], [5, 2**40, 2**40], [100, 100, 100]])
    unpacked = packets._unpack_all(pa.chunked_array([[packets.pack(rows)] * 400]))
    assert [column.itemsize for column in unpacked] == [4, 8, 1]
    assert np.array_equal(packets.row_hashes(unpacked)[:3], packets.row_hashes(rows))
    assert packets.sum_by_key(unpacked, 2).T.tolist() == [
        [2, 2**40, 80_000],
        [70_000, 5, 40_000],
    ]


def test_pack_round_trip_at_dtype_boundaries():
    bounds = [
        0,
        *(
            sign * 2**bits + off
            for sign in (1, -1)
            for bits in (7, 8, 15, 16, 31, 32)
            for off in (-1, 0, 1)
        ),
    ]
    rows = np.array([(a, b) for a in bounds for b in bounds])
    narrow_columns = packets.unpack_narrow(packets.pack(rows))
    assert np.array_equal(packets.unpack(packets.pack(narrow_columns)), rows)


def test_partitions_words_evenly_without_per_word_hash_calls(monkeypatch):
    def assign_slots(words):
        partitions = vocabulary._partition_words(
            None, pa.array(words, pa.string()), np.arange(len(words)), 8
        ).to_pylist()
        return {word: row["slot"] for row in partitions for word in row["words"]}

    monkeypatch.setattr(arrays, "xxhash", None)
    words = ["", "é", *(f"{'same' * (n % 7)}{n}{'end' * (n % 5)}" for n in range(8000))]
    slots = assign_slots(words)
    assert (
        slots == assign_slots(words[::-1])
        and assign_slots([]) == {}
        and assign_slots([""]) == {"": slots[""]}
    )
    assert all(850 < size < 1150 for size in Counter(slots.values()).values())


@pytest.mark.parametrize("ids", [[], [8], [0, 8, 2], list(range(9)) * 2])
def test_looks_up_counts_for_frequent_and_rare_word_ids(ids):
    unigrams = vocabulary.WordCounts(np.array([9, 4, 1]), np.array([1, 2, 4]))
    assert unigrams.of(np.array(ids, np.int64)).tolist() == [
        [0, 0, 9, 4, 4, 1, 1, 1, 1][n] for n in ids
    ]


def test_total_discount_equals_singleton_count():
    count_of_counts = [0, 10_000, 3000, 1500, 900, 600, 420]
    discounts = good_turing_discounts(count_of_counts)
    assert discounts @ count_of_counts == pytest.approx(10_000)
    assert 1 - discounts[1] == pytest.approx((0.6 - 0.252) / (1 - 0.252))
    assert len(good_turing_discounts([0, 10_000, 3000, 1500, 900, 0, 420])) == 5
    assert list(good_turing_discounts([0, 3, 50])) == [0, 0.5, 0]


def test_scores_match_reference_with_hot_ngrams_small_shards_and_relays(spark):
    docs = make_zipf_documents(300)
    config = KatzConfig(order=4, shard_tokens=400, block_bytes=8000, fan_out=8)
    scores_df = katz.fit_and_score(
        documents(spark, docs), col("doc_id") % 4 != 0, config
    )
    assert_matches_reference_model(scores_df, docs, lambda doc_id: doc_id % 4, 4)


def test_relay_avoids_small_packets_just_above_fan_out_limit(spark):
    def generate_rows(record):
        keys = np.random.default_rng(record["id"].as_py()).integers(0, 2**40, 650)
        return [keys, np.ones_like(keys)]

    exchange = packets.Exchange(1, 65, lambda rows: rows[0] % 65, waves=1, fan_out=64)
    sent = exchange._send(spark.range(64, numPartitions=2), generate_rows, 0).collect()
    received = [(row.slot, packets.unpack(row.packet)[0]) for row in sent]
    assert all((keys % 65 == slot).all() for slot, keys in received)
    assert sum(len(keys) for _, keys in received) == 64 * 650
    assert len(received) <= 9 * 65


def test_counts_words_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(vocabulary, "_SLOT_WORDS", 20)
    docs = make_zipf_documents(100)
    blocks = vocabulary.build_word_blocks(
        documents(spark, docs), col("doc_id") % 4 != 0, 2000
    )
    expected = Counter(
        word
        for n, text in docs
        if n % 4
        for word in [*split_ascii_words(text), vocabulary.END_WORD]
    )
    assert sorted(map(tuple, vocabulary.count_words(blocks).collect())) == sorted(
        expected.items()
    )


def test_saved_model_conditional_probabilities_sum_to_one(spark, tmp_path):
    """Recover each word's probability from a text's probability by dividing out factors derived from other texts."""
    docs = [
        (n, text.removeprefix("read this first " * 5) + " stop")
        for n, text in make_zipf_documents(200)
    ]
    config = KatzConfig(order=2, waves=1)
    katz.fit_and_score(documents(spark, docs), lit(True), config, str(tmp_path))
    words = sorted({word for _, text in docs for word in text.split()}) + ["unseen"]
    texts = [
        "",
        *words,
        *(f"w0 {word}" for word in words),
        *(f"unseen {word}" for word in words),
    ]
    model = katz.load_model(spark, str(tmp_path), config)
    scores_df = katz.score_documents(documents(spark, list(enumerate(texts))), model)
    p = {texts[row.doc_id]: 10**row.score for row in scores_df.collect()}
    # The model backs off to unigrams after an out-of-vocabulary word.
    counts = Counter(word for _, text in docs for word in [*text.split(), END])
    discounts = dict(
        enumerate(
            good_turing_discounts([Counter(counts.values())[r] for r in range(7)])
        )
    )
    p_unigram = {
        word: (count - discounts.get(count, 0)) / counts.total()
        for word, count in counts.items()
    }
    p_unigram["unseen"] = 1 - sum(p_unigram.values())
    p_end = {
        word: p[f"unseen {word}"] / p["unseen"] * p_unigram[END] / p_unigram[word]
        for word in words
    }
    assert p[""] + sum(p[word] / p_end[word] for word in words) == pytest.approx(
        1, abs=1e-8
    )
    p_first = p["w0"] / p_end["w0"]
    assert p_end["w0"] + sum(
        p[f"w0 {word}"] / p_first / p_end[word] for word in words
    ) == pytest.approx(1, abs=1e-8)


def test_handles_edge_case_rows(spark):
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "long text " * 100_000),
        *[(21, "twice over")] * 2,
        (None, "long unheard of"),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs), "number", "score")
    scores_df = katz.fit_and_score(docs_df, col("doc_id") != 5, KatzConfig(waves=1))
    assert_matches_reference_model(
        scores_df, docs, lambda doc_id: doc_id not in (5, None), 3
    )


@pytest.mark.parametrize("docs", [[], [(1, "nothing was learned")]])
def test_handles_empty_training_set(spark, docs):
    scores_df = katz.fit_and_score(
        documents(spark, docs), lit(False), KatzConfig(order=2, waves=1)
    )
    assert list(map(tuple, scores_df.collect())) == [
        (1, False, 4, 0, 0, 0.0, 0.0)
    ] * len(docs)


def test_query_holds_out_ten_percent_of_documents(spark, tiny_dir):
    def is_training_doc(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 10 != 0

    scores_df = queries.language_model_scores(spark, tiny_dir)
    assert_matches_reference_model(
        scores_df,
        read_table_rows(tiny_dir, "documents", "doc_id", "text"),
        is_training_doc,
        3,
    )
    assert all(
        row.held_out != is_training_doc(row.doc_id) for row in scores_df.collect()
    )
