"""Test that every query with a SQL definition returns the same result as that SQL."""

import importlib

import pytest

from tests.compare import assert_matches_sql

TOPICS = (
    "ingestion",
    "sheets",
    "exploration",
    "preparation",
    "modelling",
    "operations",
    "streams",
)


def discover_queries():
    for topic in TOPICS:
        query_module = importlib.import_module(f"meterlens.plans.{topic}")
        sql_definitions = vars(importlib.import_module(f"meterlens.plans.{topic}_sql"))
        for name, query in vars(query_module).items():
            if (
                getattr(query, "__module__", None) == query_module.__name__
                and name.upper() in sql_definitions
            ):
                yield pytest.param(query, sql_definitions[name.upper()], id=name)


@pytest.mark.parametrize(("query", "sql"), list(discover_queries()))
def test_query_matches_sql_definition(spark, any_dir, query, sql):
    assert_matches_sql(query(spark, any_dir), sql, any_dir)
