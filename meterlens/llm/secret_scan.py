"""Detect credentials in text using regex patterns and assignment data-flow analysis.

Three regex patterns match known key formats. A lexer for the assignment syntax common to programming
languages, JSON, YAML, INI files and shells then parses `name = value` pairs, resolves variables to
their literals, and scores each literal by the most sensitive name it flows into:

    part = "..."                  # not a sensitive name,
    db_password = part + "..."    # but both literals flow into a password
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from meterlens.llm.frames import spread, text_or_empty

# (kind, regex, minimum length). The minimum applies to the last group, or to the whole match if there is none.
PATTERNS = (
    (
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 18),
    ("hex", r"[0-9a-f]{16,}", 16),
)
PATTERN_KINDS = tuple(kind for kind, _, _ in PATTERNS)
# A "literal" is assigned directly to a sensitive name; a "constant" flows into one through other variables.
KINDS = (*PATTERN_KINDS, "literal", "constant")

# Confidence that a name with the given suffix holds a secret.
SENSITIVE_ENDINGS = {
    "password": 1.0,
    "passwd": 1.0,
    "passphrase": 1.0,
    "secret": 1.0,
    "apikey": 1.0,
    "privatekey": 1.0,
    "secretkey": 1.0,
    "accesskey": 1.0,
    "token": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "authorization": 0.9,
    "pwd": 0.8,
    "pass": 0.7,
    "auth": 0.7,
    "key": 0.6,
}
# Suffixes that are ignored when scoring a name, such as `value` in `password_value`.
NEUTRAL_ENDINGS = frozenset(
    {"value", "str", "string", "hex", "prod", "dev", "old", "new"}
)

_PLACEHOLDER_RE = re.compile(
    r"(?i)\$\{?\w+\}?|\{\{.*\}\}|<.*>|%\(\w+\)s|(your|example|dummy)[-_ ].*|change[-_]?me|none|null|true|false"
)
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_ASSIGNMENT_LINE_RE = re.compile(r"(?m)^[^\n:=]*+[:=](?:[^\n]*[+\\(][ \t\r]*\n)*[^\n]*")
_TOKEN_RE = re.compile(r"""(?x)
      (?<!\w)[bru]?(?P<string> "(?:[^"\\\n]|\\.)*+" | '(?:[^'\\\n]|\\.)*+' | `[^`\n]*+` )
    | \$\{(?P<braced>\w+)\} | \$(?P<variable>\w+)
    | (?P<compare> [=!<>]=+ | :: | :// )
    | (?P<append> \+= )
    | (?P<assign> := | => | [:=] )
    | (?P<word> [\w/@!*%^~-] (?: [\w./@$\#*%^~-] | !(?!=) )*+ )
    | (?P<plus> \+ )
    | (?P<opening> [(\[] )
    | \\. | \] | \\
    | (?P<other> \S )
    """)
_OPERAND_KINDS = frozenset({"string", "braced", "variable", "word"})
_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("name", pa.string()),
        ("score", pa.float64()),
    ]
)


class Finding(NamedTuple):
    """A detected secret: its span in code points (end exclusive) and the name it is assigned to, if any."""

    kind: str
    start: int
    end: int
    name: str | None
    score: float


class _Token(NamedTuple):
    kind: str
    text: str
    start: int


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Scan the full text and add a `secrets` array of (kind, start, end, name, score) structs.

    Findings are sorted by start, then kind. Regex matches score 1 and are always included, even when
    they overlap other findings. Null and empty texts have no findings. Rows are scanned independently,
    so null or duplicate ids have no effect and no shuffle is needed.
    """
    prefilter_pattern = "|".join(["[:=]", *(pattern for _, pattern, _ in PATTERNS[1:])])

    @arrow_udf(
        "array<struct<kind: string, start: int, end: int, name: string, score: double>>"
    )
    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[Finding]] = [[]] * len(texts)
        for row_idx in np.flatnonzero(
            pc.match_substring_regex(texts, prefilter_pattern)
        ):
            findings[row_idx] = scan_text(texts[row_idx].as_py(), min_score)
        return pa.array(findings, pa.list_(_FINDING_TYPE))

    return spread(docs).withColumn("secrets", scan_batch(text_or_empty()))


def scan_text(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text, sorted by start, then kind."""
    findings = [
        *_find_pattern_matches(text),
        *(f for f in _find_sensitive_literals(text) if f.score >= min_score),
    ]
    return sorted(findings, key=lambda f: (f.start, KINDS.index(f.kind)))


def _find_pattern_matches(text: str) -> Iterator[Finding]:
    for kind, pattern, min_length in PATTERNS:
        for match in re.finditer(pattern, text, re.ASCII):
            if len(match[match.re.groups]) >= min_length:
                yield Finding(
                    kind, *match.span(), match[1] if match.re.groups else None, 1.0
                )


def _tokenize(text: str, start: int, end: int) -> list[_Token]:
    tokens = []
    for match in _TOKEN_RE.finditer(text, start, end):
        if kind := match.lastgroup:
            is_quoted = kind == "string"
            token_start = match.start(kind) + is_quoted
            token_end = match.end(kind) - is_quoted
            tokens.append(_Token(kind, text[token_start:token_end], token_start))
    return tokens


def _parse_assignments(text: str) -> Iterator[tuple[str, list[_Token]]]:
    """Yield each assignment's target name and the operands concatenated into its value, in source order."""
    for line in _ASSIGNMENT_LINE_RE.finditer(text):
        tokens = _tokenize(text, *line.span()) + [_Token("other", "", 0)] * 4
        for i, (target, operator) in enumerate(zip(tokens, tokens[1:])):
            if (
                operator.kind not in ("assign", "append")
                or target.kind not in _OPERAND_KINDS
            ):
                continue
            has_type = (
                operator.text == ":"
                and tokens[i + 3].text == "="
                and text[tokens[i + 3].start - 1] == " "
            )
            i += 4 if has_type else 2
            i += tokens[i].kind == "opening"
            operands = (
                [target._replace(kind="variable")] if operator.kind == "append" else []
            )
            while tokens[i].kind in _OPERAND_KINDS and tokens[i + 1].kind != "opening":
                operands.append(tokens[i])
                if tokens[i + 1].kind != "plus":
                    break
                i += 2
            yield target.text, operands


def _find_sensitive_literals(text: str) -> list[Finding]:
    """Find literals that flow into a sensitive name, scoring each by the most sensitive such name.

    A forward pass binds each name to its latest assignment. A backward pass propagates sensitive names
    to the assignments they depend on, so chains of any length resolve in linear time.
    """
    latest_assignment: dict[str, int] = {}
    sinks: list[tuple[float, bool, str]] = []
    assignments: list[tuple[list[int], list[_Token]]] = []
    for name, operands in _parse_assignments(text):
        sources, literals = [], []
        for operand in operands:
            is_plain_string = operand.kind == "string" and not operand.text.startswith(
                "$"
            )
            if (
                not is_plain_string
                and (source := latest_assignment.get(operand.text.strip("${}")))
                is not None
            ):
                sources.append(source)
            elif (
                operand.kind == "string"
                or operand.kind == "word"
                and re.search(r"[\d@!$#*%^~]", operand.text)
            ):
                literals.append(operand)
        latest_assignment[name] = len(assignments)
        assignments.append((sources, literals))
        sinks.append((name_sensitivity(name), True, name))

    findings = []
    for i in reversed(range(len(assignments))):
        (sensitivity, is_direct, name), (sources, literals) = sinks[i], assignments[i]
        if sensitivity:
            for source in sources:
                sinks[source] = max(sinks[source], (sensitivity, False, name))
            kind = "literal" if is_direct else "constant"
            findings += [
                Finding(
                    kind,
                    start,
                    start + len(value),
                    name,
                    sensitivity * _secret_likelihood(value),
                )
                for _, value, start in literals
            ]
    return findings


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name is to hold a secret. Only the suffix counts, so `token_url` scores 0."""
    words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
    while words and words[-1] in NEUTRAL_ENDINGS:
        words.pop()
    return max(SENSITIVE_ENDINGS.get("".join(words[-count:]), 0.0) for count in (1, 2))


def _secret_likelihood(value: str) -> float:
    """Score a value from 0 to 1 by total Shannon entropy. Placeholders score 0, and prose is discounted by about half."""
    if not value or _PLACEHOLDER_RE.fullmatch(value):
        return 0.0
    entropy_bits = -sum(
        count * math.log2(count / len(value)) for count in Counter(value).values()
    )
    return min(1.0, entropy_bits / 32) * (0.45 if value.count(" ") > 3 else 1.0)
