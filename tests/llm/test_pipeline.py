"""Test the corpus pipeline on a synthetic corpus with one injected case per stage. The toxic phrase is also synthetic."""

import pytest

import corpus_pipeline
from meterlens.llm.queries import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    random_words,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = (
    "score",
    "threshold",
    "kept",
    "line",
    "item",
    "text_hash",
    "words",
    "contaminated",
    "piece_ids",
)
TOXIC, COPY, FOOTED, NEAR_COPY, LEAK, REPEATED, LONG = range(1000, 1007)
FOOTER = " ".join(random_words(-1, 60))
ITEM = " ".join(random_words(9001, 12))


def clean(doc_id):
    return random_words(doc_id + 10, 200)


def write_corpus(spark, corpus_dir, docs, labels):
    rows = [
        (doc_id, text, "en" if text else None, None, len(text or ""))
        for doc_id, text in docs
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, rows, SCHEMA), *CONFLICTING_COLUMNS
        ),
        "labels": documents(spark, labels, "doc_id long, toxic int"),
        "benchmark": documents(
            spark, [(1, ITEM), (None, None)], "item_id long, text string"
        ),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


@pytest.fixture
def outputs(monkeypatch):
    """Capture the table written by each pipeline stage."""
    tables = []
    original_write_table = corpus_pipeline.write_table

    def write_table_spy(df, path):
        tables.append(original_write_table(df, path))
        return tables[-1]

    monkeypatch.setattr(corpus_pipeline, "write_table", write_table_spy)
    return tables


def test_each_stage_removes_only_its_target_documents(spark, tmp_path, outputs):
    toxic_ids = {*range(0, 200, 4), TOXIC}
    docs = [
        (n, " ".join(clean(n) + ["you", "turnip"] * (n in toxic_ids)))
        for n in [*range(200), TOXIC]
    ]
    docs += [
        *enumerate(EDGE_CASE_TEXTS, 500),
        (600, FOOTER),
        (None, "a row without an id"),
    ]
    docs += [
        (COPY, " ".join(clean(1))),
        (FOOTED, f"its own line\n{FOOTER.upper()}"),
        (
            NEAR_COPY,
            " ".join(replace_words(clean(2), 5)[:100])
            + "\n"
            + " ".join(clean(2)[100:]),
        ),
        (LEAK, " ".join([*clean(LEAK), ITEM])),
        *[(REPEATED, " ".join(clean(REPEATED)))] * 2,
        (LONG, " ".join(random_words(7000, 100_000))),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, docs, [(n, int(n in toxic_ids)) for n in range(200)]
    )
    encoded = {
        row.doc_id: row for row in corpus_pipeline.run(spark, corpus_dir).collect()
    }

    tables = [read_corpus_table(spark, corpus_dir, "documents"), *outputs]
    ids = [{row.doc_id for row in table.select("doc_id").collect()} for table in tables]
    assert [before - after for before, after in zip(ids, ids[1:])] == [
        toxic_ids,
        {COPY},
        {NEAR_COPY},
        {LEAK},
        set(),
    ]
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-1])
    assert tables[-1].count() == len(encoded)
    assert (encoded[FOOTED].text, encoded[FOOTED].n_chars) == ("its own line", 12)
    assert all(
        row.round_trip and bool(row.piece_ids) == bool(row.text)
        for row in encoded.values()
    )


def test_dedup_stages_remove_near_duplicate_with_edited_short_lines(spark, tmp_path):
    lines = [random_words(n, 80 if n % 2 else 5 + n % 7) for n in range(40)]
    edited_lines = [
        words if n % 2 else replace_words(words, 2) for n, words in enumerate(lines)
    ]
    original, near_duplicate = (
        "\n".join(map(" ".join, doc_lines)) for doc_lines in (lines, edited_lines)
    )
    docs = documents(spark, [(1, original), (2, near_duplicate)])
    for name in ("line_dedup", "minhash_near_dedup"):
        docs = dict(corpus_pipeline.STAGES)[name](spark, docs, str(tmp_path))
    assert list(map(tuple, docs.collect())) == [(1, original)]


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
