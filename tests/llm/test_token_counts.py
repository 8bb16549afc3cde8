"""Test token counts against the Hugging Face tokenizers library."""

import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterlens.llm import queries
from meterlens.llm.token_counts import (
    TokenCounter,
    count_merges,
    count_tokens,
    read_tokenizer_config,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_table_rows,
)

WORD_BPE = queries.COUNTING_TOKENIZER


def reference_token_counts(tokenizer_name, texts):
    tokenizer = Tokenizer.from_file(queries.resolve_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_counts_match_reference_on_edge_case_texts(name):
    rng = random.Random(3)
    fragments = [
        *"    \n\t.!'7éΣİ́  \x85\x1c汉😀",
        "the",
        "ING",
        "'s",
        "'LL",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = EDGE_CASE_TEXTS[1:] + [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)
    ]
    counter = TokenCounter(
        **read_tokenizer_config(queries.resolve_tokenizer_path(name))
    )
    assert counter.count_texts(pa.array(texts)).to_pylist() == reference_token_counts(
        name, texts
    )


def test_edge_case_rows_and_very_long_word(spark):
    texts = [*EDGE_CASE_TEXTS, "ab" * 100_000, "same", "same"]
    docs = documents(
        spark,
        [(None, text, "clash") for text in texts],
        "doc_id long, text string, n_tokens string",
    )
    counts_df = count_tokens(docs, queries.resolve_tokenizer_path(WORD_BPE))
    assert counts_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        counts_df
    )
    assert [row.n_tokens for row in counts_df.collect()] == reference_token_counts(
        WORD_BPE, texts
    )
    assert (
        count_tokens(docs.limit(0), queries.resolve_tokenizer_path(WORD_BPE)).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_type(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"model": {"type": "WordPiece"}, "added_tokens": []})
    )
    with pytest.raises(ValueError, match="not a byte-level BPE"):
        read_tokenizer_config(str(tmp_path / "other.json"))


def test_query_counts_tokens_without_truncation(spark, tiny_dir):
    ids, texts = zip(*read_table_rows(tiny_dir, "documents", "doc_id", "text"))
    expected = [
        (i, len(text.encode()), n, n > 2048)
        for i, text, n in zip(ids, texts, reference_token_counts(WORD_BPE, texts))
    ]
    assert sorted(
        map(tuple, queries.document_token_counts(spark, tiny_dir).collect())
    ) == sorted(expected)
