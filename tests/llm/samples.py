"""Small test corpora and shared helpers. All texts are synthetic."""

import random
import re
from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from meterlens.session import create_small_dataframe
from tests.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "  two\t\tWORDS \r\n",
    "ÉCOLE école ΟΔΟΣ İstanbul straße é K ſ",
    "no break   wide　space \x85 next\x1cline \x00 zero \x0b\x0c",
    "汉字没有空格" * 40,
    "emoji 😀😀 👩‍👩‍👧 \U00010400 � ￿",
    "it's we'll THEY'RE 12345 3.14 a_b --- ▁marker▁",
    "x" * 700,
]


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Create a DataFrame coalesced to three partitions, so that groups span tasks."""
    return create_small_dataframe(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df, *names):
    """Add columns that collide with an operator's internal column names, each set to its own name."""
    return df.withColumns({name: lit(name) for name in names})


def assert_matches_corpus_sql(actual_df, sql, data_dir):
    """Assert that a DataFrame matches the columns and rows of a SQL query on the corpus tables."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())


def read_table_rows(data_dir, table_name, *columns):
    """Read the given columns of a sample table as a list of row tuples."""
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def random_words(seed, n_words, vocabulary=5000):
    """Generate reproducible random words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def replace_words(words, *positions, mark="new"):
    """Replace the word at each given position with `mark` followed by its index."""
    return [f"{mark}{i}" if i in positions else word for i, word in enumerate(words)]


def split_ascii_words(text):
    """Split text on ASCII whitespace, lowercasing only ASCII letters."""
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component using depth-first search."""
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
