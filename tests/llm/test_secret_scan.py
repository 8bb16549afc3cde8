"""Test secret scanning. All passwords, tokens and keys in this file are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterlens.llm import queries
from meterlens.llm.secret_scan import (
    PATTERN_KINDS,
    find_secrets,
    name_sensitivity,
    scan_text,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    read_table_rows,
)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
FRAGMENTS = [
    *"\"'`:= \n+(\\$😀",
    "ToKen",
    "api_key",
    "ſecret",
    "AKIA",
    "ABCDEFG0",
    "0123abcd",
]


def find_pattern_spans(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.ASCII)
        if len(m[2]) >= 12
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def find_assigned_secrets(text):
    return [
        (hit.kind, text[hit.start : hit.end], hit.name)
        for hit in scan_text(text)
        if hit.kind not in PATTERN_KINDS
    ]


@pytest.mark.parametrize(
    "text, name",
    [
        ('db_password = "made-Up#9 x"', "db_password"),
        ('pwd: str = "made-Up#9 x"  # typed', "pwd"),
        ('{"user": "ann-marie-01", "clientSecret": "made-Up#9 x"}', "clientSecret"),
        ("const API_KEY = `made-Up#9 x`;", "API_KEY"),
        ("$cfg['auth'] = 'made-Up#9 x';", "auth"),
        ("array('passphrase' => 'made-Up#9 x')", "passphrase"),
        ('token := "made-Up#9 x"', "token"),
        ('connect(host="db.example.org", passwd=b"made-Up#9 x")', "passwd"),
        ('😀 self.secret_value = (\n    "made-Up#9 x"\n)', "self.secret_value"),
    ],
)
def test_detects_literals_across_assignment_syntaxes(text, name):
    assert find_assigned_secrets(text) == [("literal", "made-Up#9 x", name)]


def test_detects_unquoted_config_values():
    assert find_assigned_secrets(
        "db:\n  pass: m4de!up@Value\nexport DB_PWD=0ther-made-up"
    ) == [
        ("literal", "m4de!up@Value", "pass"),
        ("literal", "0ther-made-up", "DB_PWD"),
    ]


def test_propagates_constants_through_aliases_and_concatenation():
    text = 'a = "first-made-up"\nb = a\nb += "second-made-up"\nunused = "third-made-up"\npassword = b + "last-made-up"'
    assert find_assigned_secrets(text) == [
        ("constant", "first-made-up", "password"),
        ("constant", "second-made-up", "password"),
        ("literal", "last-made-up", "password"),
    ]
    assert find_assigned_secrets('X=made-up-4711\nTOKEN="${X}"') == [
        ("constant", "made-up-4711", "TOKEN")
    ]


def test_variable_resolves_to_most_recent_assignment():
    text = 'x = "older-made-up"\nx = "newer-made-up"\npwd = x\nx = "later-made-up"'
    assert find_assigned_secrets(text) == [("constant", "newer-made-up", "pwd")]


def test_chained_concatenation_avoids_exponential_blowup():
    assignments = "".join(f"v{n + 1} = v{n} + v{n}\n" for n in range(5000))
    assert find_assigned_secrets(
        f'v0 = "deeply-made-up"\n{assignments}secret = v5000'
    ) == [("constant", "deeply-made-up", "secret")]


@pytest.mark.parametrize(
    "text",
    [
        'token_url = "https://example.org/oauth2"',
        "password = read_password_v2(prompt)",
        'if password == "compared-not-set":',
        'pwd = "${FROM_ENVIRONMENT}"',
        'pwd = "xxxxxxxxxxxxxxxx"',
        'pwd = ""',
        "The secret: nobody knows.",
        'password: "Please enter it again below"',
    ],
)
def test_ignores_non_secret_assignments(text):
    assert find_assigned_secrets(text) == []


def test_name_sensitivity_depends_on_trailing_words():
    assert (
        name_sensitivity("AWSSecretKey")
        > name_sensitivity("sort_key")
        > name_sensitivity("bypass")
        == 0
    )


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30))
def test_pattern_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    assert [
        hit[:3] for hit in scan_text(text) if hit.kind in PATTERN_KINDS
    ] == find_pattern_spans(text)


def test_edge_case_rows_and_secret_at_end_of_long_text(spark):
    long_text = "filler " * 300_000 + "pwd='made-up-at-the-end'"
    rows = [(None, text, "clash") for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    docs = documents(spark, rows, "doc_id long, text string, secrets string")
    scanned = find_secrets(docs)
    assert scanned.columns == docs.columns and "Exchange" not in get_physical_plan(
        scanned
    )
    assert [
        [long_text[hit.start : hit.end] for hit in row.secrets]
        for row in scanned.select("secrets").collect()
    ] == [
        *[[]] * len(EDGE_CASE_TEXTS),
        *[["made-up-at-the-end"]] * 2,
    ]
    assert find_secrets(docs.limit(0)).collect() == []


def test_query_counts_and_hashes_pattern_matches(spark, data_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        spans, row = find_pattern_spans(text), rows_by_id.pop(doc_id)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:4]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span.startswith(PATTERN_KINDS)
        ] == formatted_spans
    assert not rows_by_id
