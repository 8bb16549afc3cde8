"""Test the toxicity classifier with gradient checks and held-out accuracy. The toxic phrases here are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meterlens.llm import queries, text_cnn, toxicity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    random_words,
    read_table_rows,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def examples(count, first=0):
    """Generate labelled texts that all contain both words of a toxic phrase, adjacent only in the toxic examples."""
    texts = []
    for n in range(first, first + count):
        words = random_words(n, 40, vocabulary=300)
        words[n % 17], words[n % 17 + (1 if n % 3 == 0 else 12)] = "soggy", "turnip"
        texts.append(" ".join(words))
    return pa.array(texts), np.arange(first, first + count) % 3 == 0


@pytest.fixture(scope="module")
def network():
    texts, labels = examples(900)
    return text_cnn.train_cnn(pa.chunked_array([texts]), labels)


def test_conv_filters_learn_multiword_phrase(network):
    texts, labels = examples(300, first=5000)
    assert ((network.score(texts) >= 0.5) == labels).mean() >= 0.97


def test_training_uses_each_example_once_per_epoch(monkeypatch):
    length_counts = Counter()
    original_gradients = text_cnn.gradients

    def gradients_spy(network, batch, labels):
        length_counts.update(map(len, batch))
        return original_gradients(network, batch, labels)

    monkeypatch.setattr(text_cnn, "gradients", gradients_spy)
    sizes = range(10, 1511)
    texts = pa.chunked_array([[" ".join(random_words(size, size)) for size in sizes]])
    text_cnn.train_cnn(texts, np.array(sizes) % 3 == 0)
    assert length_counts == dict.fromkeys(sizes, text_cnn.TrainingConfig().epochs)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = [
        rng.standard_normal(shape) * 0.3 for shape in [(9, 4), (3, 5, 4), 5, 5, 1]
    ]
    weights[0][0] = 0
    model = text_cnn.TextCnn(np.arange(9), *weights)
    batch = [rng.integers(1, 9, (length, 2)) for length in (1, 4, 9)]
    labels = np.array([True, False, True])

    def compute_loss():
        pooled = [
            model.convolve(model.embeddings[indices].sum(axis=1)).max(axis=1)
            for indices in batch
        ]
        return -np.log(np.abs(model.output(np.array(pooled))[1] - ~labels)).mean()

    dense_grads, indices, sparse_grads = text_cnn.gradients(model, batch, labels)
    embedding_grads = np.zeros_like(model.embeddings)
    np.add.at(embedding_grads, indices, sparse_grads)
    for param, grad in zip(
        [weights[0][1:], *weights[1:]], [embedding_grads[1:], *dense_grads]
    ):
        loss_before = compute_loss()
        step = 1e-7 * rng.standard_normal(param.shape)
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (grad * step).sum(), rel=1e-3
        )


def test_scores_long_texts_without_truncation(network):
    filler = random_words(1, 100_000, vocabulary=300)
    texts = [
        " ".join([*filler[:pos], "Soggy,", "TURNIP!", *filler[pos:]])
        for pos in (0, 2**15 - 1, 100_000)
    ]
    *toxic_scores, clean_score = network.score(pa.array([*texts, " ".join(filler)]))
    assert min(toxic_scores) > 0.5 > clean_score


def test_edge_case_rows(spark, network):
    rows = [
        (None, text, None, "clash")
        for text in [*EDGE_CASE_TEXTS, "you soggy turnip", "you soggy turnip"]
    ]
    docs = documents(spark, rows, "doc_id long, text string, lang string, score string")
    scored = toxicity.score_toxicity(docs, network)
    scores = [row.score for row in scored.collect()]
    assert "Exchange" not in get_physical_plan(scored)
    assert (
        scores[0] == scores[1]
        and all(0 <= score < 0.5 for score in scores[:-2])
        and scores[-1] == scores[-2] > 0.5
    )
    empty_thresholds = toxicity.calibrate_thresholds(
        scored, documents(spark, [], LABELS_SCHEMA)
    )
    assert (
        list(map(tuple, toxicity.drop_toxic(docs, network, empty_thresholds).collect()))
        == rows[:-2]
    )
    assert toxicity.drop_toxic(docs.limit(0), network, empty_thresholds).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1), (1, 0), (2, None), (None, 0), (9, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "one text"), (2, "another")])
    model = toxicity.fit_toxicity(docs, documents(spark, labels, LABELS_SCHEMA))
    assert list(model.score(pa.array(["one text", ""]))) == [0, 0]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity,
        "train_cnn",
        lambda texts, labels, _: (texts.to_pylist(), int(labels.sum())),
    )
    docs = documents(spark, [(n, f"{n:010}") for n in range(200)])
    labels = documents(spark, [(n, int(n < 50)) for n in range(200)], LABELS_SCHEMA)
    texts, n_toxic = toxicity.fit_toxicity(docs, labels, examples_per_label=20)
    assert (len(texts), n_toxic) == (40, 20)
    assert (
        toxicity.fit_toxicity(
            docs.repartition(5), labels, examples_per_label=20, sample_bytes=125
        )[0]
        == texts[:12]
    )


def test_calibrates_thresholds_per_language(spark):
    scores_by_lang = {
        "low": (0.05, 0.205),
        "high": (0.795, 0.95),
        "even": (0.1, 1.0),
        None: (0.0, 0.305),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in [0, 1] * 6
    ]
    rows = [(n, *row) for n, row in enumerate([*rows, ("rare", 0.1, 1)])]
    df = documents(spark, rows, "doc_id long, lang string, score double, toxic int")
    predictions = toxicity.apply_thresholds(
        df, toxicity.calibrate_thresholds(df, df)
    ).collect()
    assert {row.lang: row.threshold for row in predictions} == {
        "low": 0.2,
        "high": 0.8,
        "even": 0.5,
        None: 0.3,
        "rare": 0.5,
    }
    assert [row.lang for row in predictions if row.rejected != row.toxic] == ["rare"]


def test_query_meets_minimum_f1_on_held_out_labels(spark, data_root):
    # Smaller scale factors have too few held-out toxic examples for a meaningful metric.
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert len(rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    outcomes = [
        row.predicted + labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert 2 * outcomes.count(2) / sum(outcomes) >= 0.9
