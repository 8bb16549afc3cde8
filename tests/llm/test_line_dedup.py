"""Test fuzzy line deduplication against a brute-force all-pairs comparison."""

import random
import re
from collections import Counter
from itertools import combinations, product

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    col,
    lit,
    raise_error,
    split,
    transform,
    xxhash64,
)

from meterlens.llm import buckets, line_dedup, queries
from meterlens.llm.frames import Scratch
from meterlens.llm.gram_keys import build_prefix_keys
from meterlens.llm.line_dedup import SimHashConfig, dedup_lines, drop_repeated_lines
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    find_connected_components,
    get_physical_plan,
    random_words,
    read_table_rows,
    with_conflicting_columns,
)


def reference_tokenize(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def similar(a, b):
    max_len = max(len(a), len(b))
    if (
        5 * min(len(a), len(b)) < 4 * max_len
        or 5 * (Counter(a) & Counter(b)).total() < 4 * max_len
    ):
        return False
    costs = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, word_b in enumerate(b):
            costs.append(
                min(
                    costs[j] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (word_a != word_b),
                )
            )
    return 5 * costs[-1] <= max_len


def find_duplicate_line_positions(docs, fuzzy=True):
    """Return the (doc_id, line number) of every line except the first in each duplicate group."""
    lines = (
        ((doc_id, n), line)
        for doc_id, text in sorted(docs)
        for n, line in enumerate(text.split("\n"))
    )
    words_by_pos = {
        pos: words for pos, line in lines if (words := reference_tokenize(line))
    }
    first_pos = {words: pos for pos, words in reversed(words_by_pos.items())}
    edges = (
        [
            (first_pos[a], first_pos[b])
            for a, b in combinations(first_pos, 2)
            if similar(a, b)
        ]
        if fuzzy
        else []
    )
    roots = find_connected_components(first_pos.values(), edges)
    return {
        pos for pos, words in words_by_pos.items() if roots[first_pos[words]] != pos
    }


def removed(df):
    return {
        (row.doc_id, n)
        for row in df.select("doc_id", "removed_lines").collect()
        for n in row.removed_lines
    }


def evaluate_edit_similarity(spark, pairs):
    df = documents(
        spark, [(" ".join(a), " ".join(b)) for a, b in pairs], "a string, b string"
    )
    encoded = df.withColumns(
        {name: line_dedup.encode_words_as_symbols(col(name)) for name in "ab"}
    )
    return [
        is_similar
        for (is_similar,) in encoded.select(
            line_dedup.is_edit_similar(encoded.a, encoded.b, 0.8)
        ).collect()
    ]


def test_normalisation_collapses_separators_to_one_space(spark):
    lines = [
        "".join(chars)
        for size in range(6)
        for chars in product("A1 ,é\U00020000\U0001f600", repeat=size)
    ]
    lines += ["я " * 100_000, "a" + " " * 100_001 + "b", "aé" * 100_000]
    df = documents(spark, list(enumerate(lines))).select(
        "doc_id", line_dedup.normalise_line(col("text"))
    )
    assert dict(df.collect()) == {
        n: " ".join(reference_tokenize(line)) for n, line in enumerate(lines)
    }


def test_simhash_bits_are_majority_vote_of_distinct_words(spark):
    lines = [
        (n, " ".join(random_words(n, size, vocabulary=10**6) * 2))
        for n, size in enumerate([1, 2, 3, 40, 301, 16_000])
    ]
    df = documents(spark, lines, "item long, line string")
    hashes = transform(
        array_distinct(split("line", " ")),
        lambda word: xxhash64(xxhash64(word), lit(1)),
    )
    blocks = {
        row.item: row.blocks[1]
        for row in line_dedup.simhash(df, SimHashConfig(block_bits=56)).collect()
    }
    bit_positions = np.arange(60).reshape(4, 15)[:, :14].ravel()
    for item, word_hashes in df.select("item", hashes).collect():
        votes = (np.array(word_hashes)[:, None] >> bit_positions & 1).sum(axis=0)
        assert list(blocks[item] >> bit_positions & 1) == list(
            2 * votes > len(word_hashes)
        )


def test_detects_all_single_word_substitutions(spark):
    originals = [random_words(n, 30 if n < 300 else 60) for n in range(600)]
    docs = [
        (n, f"{' '.join(words)}\n{' '.join(replace_words(words, n % 30))}")
        for n, words in enumerate(originals)
    ]
    removed_counts = Counter(
        (len(originals[n]), line)
        for n, line in removed(dedup_lines(documents(spark, docs)))
    )
    assert removed_counts == {(30, 1): 300, (60, 1): 300}


def test_matches_brute_force_at_and_beyond_edit_threshold(spark):
    rng, docs = random.Random(0), []
    for n in range(300):
        words = random_words(n, 3 + n % 43, vocabulary=5000 if n % 3 else 4)
        edited = list(words)
        for edit in range(len(words) // 5 + n % 2):
            pos, (n_deleted, n_inserted) = rng.randrange(len(edited)), rng.choice(
                [(0, 1), (1, 0), (1, 1)]
            )
            edited[pos : pos + n_deleted] = [f"new{edit}"] * n_inserted
        docs.append((n, f"{' '.join(words)}\n{' '.join(edited)}"))
    # Evenly spaced edits leave the fewest word trigrams intact.
    for size in (5, 10, 15, 60, 200):
        for offset in range(5):
            words, other_words = (
                random_words(f"{size} {offset} {kind}", size) for kind in "ab"
            )
            shortened = [
                word for pos, word in enumerate(other_words) if pos % 5 != offset
            ]
            lines = (
                words,
                replace_words(words, *range(offset, size, 5)),
                other_words,
                shortened,
            )
            docs.append((len(docs), "\n".join(map(" ".join, lines))))
    assert removed(
        dedup_lines(documents(spark, docs))
    ) == find_duplicate_line_positions(docs)


@pytest.mark.parametrize(
    ("min_similarity", "edits"), [(0.5, (0, 2, 4, 6, 8)), (0.6, (1, 4, 7, 9))]
)
def test_supports_lower_similarity_thresholds(spark, min_similarity, edits):
    words = random_words(1, 10)
    lines = (
        words,
        replace_words(words, *edits),
        replace_words(words, 3, *edits, mark="other"),
    )
    docs = documents(spark, list(enumerate(map(" ".join, lines))))
    assert removed(dedup_lines(docs, SimHashConfig(min_similarity))) == {(1, 0)}


def test_lines_sharing_only_common_phrases_are_not_candidates(spark):
    """Half of each line's word trigrams occur in other lines, but any two lines share at most one phrase."""
    lines = [
        [f"w{pos}x{(a + pos // 4 * b) % 11}" for pos in range(40)]
        for a in range(11)
        for b in range(11)
    ]
    boilerplate = random_words(1, 40)
    copies = [replace_words(boilerplate, n % 40, mark=f"copy{n}") for n in range(800)]
    df = documents(
        spark, list(enumerate(map(" ".join, lines + copies))), "item long, line string"
    )
    with Scratch(spark, "keys") as scratch:
        candidate_ids = {
            row.item for row in build_prefix_keys(df, 0.8, scratch).collect()
        }
    assert candidate_ids == set(range(len(lines), len(lines) + len(copies)))


def test_short_lines_sharing_only_leading_words_are_not_candidates(spark):
    lines = [f"posted by user u{n} t{n}" for n in range(200)] + [
        "posted by guest u7 t7"
    ]
    df = documents(spark, list(enumerate(lines)), "item long, line string")
    with Scratch(spark, "keys") as scratch:
        assert {row.item for row in build_prefix_keys(df, 0.8, scratch).collect()} == {
            7,
            200,
        }


def test_similar_lines_share_a_key_regardless_of_edit_position(spark):
    pairs = []
    for size, n_edits in [(4, 1), (5, 1), (9, 1), (8, 2), (9, 2), (10, 2), (11, 2)]:
        for edits in combinations(
            product(range(size + 1), [(0, 1), (1, 0), (1, 1)]), n_edits
        ):
            words = [f"p{len(pairs)}w{pos}" for pos in range(size)]
            edited = list(words)
            for pos, (n_deleted, n_inserted) in reversed(edits):
                edited[pos : pos + n_deleted] = ["new"] * n_inserted
            if words != edited and similar(words, edited):
                pairs.append((" ".join(words), " ".join(edited)))
    df = documents(
        spark,
        list(enumerate(line for pair in pairs for line in pair)),
        "item long, line string",
    )
    with Scratch(spark, "keys") as scratch:
        keys = dict(build_prefix_keys(df, 0.8, scratch).collect())
    assert len(pairs) > 1000 and all(
        set(keys[2 * n]) & set(keys[2 * n + 1]) for n in range(len(pairs))
    )


def test_ngrams_repeated_only_within_one_line_are_not_materialised(spark, monkeypatch):
    row_counts, original_table = [], Scratch.table

    def table_spy(scratch, df):
        result = original_table(scratch, df)
        if {"at", "key"} <= set(result.columns):
            row_counts.append(result.count())
        return result

    monkeypatch.setattr(Scratch, "table", table_spy)
    repetitive_lines = [[f"r{n}w{pos}" for pos in range(6)] * 2 for n in range(50)]
    boilerplate = [f"w{pos}" for pos in range(20)]
    lines = [boilerplate, replace_words(boilerplate, 7), *repetitive_lines]
    lines_df = documents(
        spark, list(enumerate(map(" ".join, lines))), "item long, line string"
    )
    with Scratch(spark, "keys") as scratch:
        assert {
            row.item for row in build_prefix_keys(lines_df, 0.8, scratch).collect()
        } == {0, 1}
    assert sum(row_counts) == 2 * (20 - 4)


def test_ngrams_shared_by_the_same_lines_collapse_to_one_key(spark):
    words = [f"w{pos}" for pos in range(200)]
    lines = [replace_words(words, pos) for pos in (20, 80, 140)] + [
        words[:100],
        words[100:],
    ]
    lines_df = documents(
        spark, list(enumerate(map(" ".join, lines))), "item long, line string"
    )
    with Scratch(spark, "keys") as scratch:
        tables, original_table = [], scratch.table
        scratch.table = lambda df: tables.append(original_table(df)) or tables[-1]
        keys = dict(build_prefix_keys(lines_df, 0.8, scratch).collect())
        assert max(len(row.keys) for table in tables for row in table.collect()) <= 5
    assert all(set(keys[a]) & set(keys[b]) for a, b in combinations(range(3), 2))


def test_lines_exceeding_ngram_position_limit_share_a_key(spark):
    words = [f"w{pos}" for pos in range(70_000)]
    edited = [f"new{pos}" if pos % 5 == 0 else word for pos, word in enumerate(words)]
    df = documents(
        spark, list(enumerate(map(" ".join, (words, edited)))), "item long, line string"
    )
    with Scratch(spark, "keys") as scratch:
        keys = dict(build_prefix_keys(df, 0.8, scratch).collect())
    assert set(keys[0]) & set(keys[1])


def test_lines_sharing_many_buckets_are_compared_once(spark):
    tiles = documents(spark, list(product((1, 2), range(50))), "item long, bucket long")
    rows = buckets._with_earlier_buckets(
        tiles, tiles.select("item").distinct()
    ).collect()
    earlier_buckets = {(row.item, row.bucket): set(row.earlier) for row in rows}
    assert (
        sum(
            earlier_buckets[1, bucket].isdisjoint(earlier_buckets[2, bucket])
            for bucket in range(50)
        )
        == 1
    )


def test_edit_similarity_is_word_level(spark):
    pairs = [
        (
            random_words(n, 5 + n % 12, vocabulary=2),
            random_words(-n, 5 + n % 11, vocabulary=2),
        )
        for n in range(1, 500)
    ]
    expected = [similar(a, b) for a, b in pairs]
    assert evaluate_edit_similarity(spark, pairs) == expected and any(expected)


def test_low_word_overlap_skips_levenshtein(spark, monkeypatch):
    def fail_on_levenshtein(name, *columns, original=call_function):
        return (
            raise_error("a distance was computed").cast("int")
            if name == "levenshtein"
            else original(name, *columns)
        )

    def make_pair(n_shared, n_repeats):
        return (
            random_words(1, n_shared) + ["buy", "now"] * n_repeats,
            random_words(1, n_shared) + ["read", "more"] * n_repeats,
        )

    assert (
        evaluate_edit_similarity(
            spark,
            [
                make_pair(160, 20),
                make_pair(159, 20),
                make_pair(1600, 200),
                make_pair(1599, 200),
            ],
        )
        == [True, False] * 2
    )
    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    assert evaluate_edit_similarity(
        spark, [make_pair(159, 20), make_pair(1599, 200)]
    ) == [False, False]


def test_near_duplicates_are_compared_in_chunks(spark, monkeypatch):
    def fail_on_levenshtein(name, *columns, original=call_function):
        return (
            raise_error("whole lines were compared").cast("int")
            if name == "levenshtein"
            else original(name, *columns)
        )

    monkeypatch.setattr(F, "call_function", fail_on_levenshtein)
    words = random_words(1, 500)
    assert evaluate_edit_similarity(
        spark, [(words, replace_words(words, 3, 250, 499)), (words, words[2:])]
    ) == [True, True]


def test_very_long_lines_use_distance_bounds_with_exact_fallback(spark):
    huge_line = random_words(1, 200_000)
    long_line = random_words(2, 4000)
    pairs = [
        (huge_line, ["first", *replace_words(huge_line, 7, 150_000)]),
        (huge_line, random_words(3, 200_000)),
    ]
    pairs += [(long_line, long_line[800:]), (long_line, long_line[801:])]
    assert evaluate_edit_similarity(spark, pairs) == [True, False, True, False]


def test_removes_near_duplicates_but_keeps_lines_with_reordered_words(
    spark, stored_plans
):
    boilerplate = random_words(1, 400)
    doc_lines = (
        (
            random_words(n + 10, 30),
            replace_words(boilerplate, n),
            ["All rights reserved."],
        )
        for n in range(40)
    )
    docs = [(n, "\n".join(map(" ".join, lines))) for n, lines in enumerate(doc_lines)]
    docs += [
        (40, " ".join(reversed(boilerplate))),
        (41, "ALL   rights — reserved!\r\n\n---\nkept\nkept"),
    ]
    deduped = dedup_lines(documents(spark, docs[::-1]))
    assert removed(deduped) == {(n, line) for n in range(1, 40) for line in (1, 2)} | {
        (41, 0),
        (41, 4),
    }
    texts = {row.doc_id: row.text for row in deduped.collect()}
    assert (texts[0], texts[7], texts[41]) == (
        docs[0][1],
        docs[7][1].split("\n")[0],
        "\n---\nkept",
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        "".join([*stored_plans, get_physical_plan(deduped)]),
    )


def test_edge_case_rows(spark):
    many_lines = "\n".join(f"line {n % 100}" for n in range(50_000))
    long_line = " ".join(f"u{n}" for n in range(70_000))
    docs = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, many_lines),
        (21, long_line),
        (22, long_line + "!"),
        *[(30, "twice")] * 2,
    ]
    docs += [(30, "same id"), (None, "twice\nnameless")]
    df = with_conflicting_columns(documents(spark, docs), "line", "n_lines")
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "\n".join(many_lines.split("\n")[:100])),
        (21, long_line),
        (30, "twice"),
    ]
    expected += [(30, "same id"), (None, "nameless")]
    rows = dedup_lines(df).collect()
    assert Counter(row[:2] for row in rows) == Counter([*expected, (22, "")])
    assert {row.doc_id: row.n_lines for row in rows}.items() >= {
        0: 0,
        1: 0,
        2: 1,
        3: 3,
        20: 50_000,
    }.items()
    deduped_rows = drop_repeated_lines(df).collect()
    assert Counter(map(tuple, deduped_rows)) == Counter(
        (*doc, "line", "n_lines") for doc in expected
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_query_matches_brute_force_dedup(spark, tiny_dir):
    docs = read_table_rows(tiny_dir, "documents", "doc_id", "text")
    deduped = queries.deduplicated_lines(spark, tiny_dir)
    removed_positions = removed(deduped)
    assert (
        find_duplicate_line_positions(docs, fuzzy=False)
        < removed_positions
        == find_duplicate_line_positions(docs)
    )
    assert {row.doc_id: row.text for row in deduped.collect()} == {
        doc_id: "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in removed_positions
        )
        for doc_id, text in docs
    }
