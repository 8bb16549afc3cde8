"""Edge-case tests for column expressions. The malformed strings are synthetic."""

from datetime import UTC, date, datetime
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from meterlens.functions import cells, dates, names
from meterlens.functions.literals import array_literal
from meterlens.functions.quoting import col
from meterlens.functions.stats import normal_quantile
from meterlens.functions.versions import version_sort_key
from meterlens.session import create_small_dataframe

CASES = {
    "plain": (
        cells.plain_number,
        "string",
        {
            " 1e3 ": 1000.0,
            "-.5": -0.5,
            "7.": 7.0,
            "1,5": None,
            "12d": None,
            "NaN": None,
            "inf": None,
            "1e999": None,
            "１２": None,
            "1\n": None,
            "": None,
            ".": None,
            None: None,
            "9" * 50000 + "x": None,
        },
    ),
    "locale": (
        cells.locale_number,
        "string",
        {"1.234,5": 1234.5, "12.5": 125.0, "1,2,3": None, "abc": None},
    ),
    "mixed": (cells.mixed_number, "string", {"1.234,5": 1234.5, "12.5": 12.5}),
    "errors": (
        cells.has_error_token,
        "string",
        {"x #REF!": True, "#NAME?": True, "#NAM": False, "#n/a": False},
    ),
    "leading date": (
        dates.leading_date,
        "string",
        {
            "2024-02-29 00:00:00": date(2024, 2, 29),
            "2023-02-29": None,
            " 2023-01-01": None,
            "2023-1-1": None,
            "0000-01-01": None,
        },
    ),
    "exact date": (
        dates.exact_date,
        "string",
        {"2023-01-01": date(2023, 1, 1), "2023-01-01 ": None},
    ),
    "serial date": (
        dates.serial_date,
        "double",
        {
            61.0: date(1900, 3, 1),
            44013.99: date(2020, 7, 1),
            2958465.0: date(9999, 12, 31),
            60.9: None,
            1e300: None,
        },
    ),
    "serial clock": (
        dates.serial_clock,
        "double",
        {
            0.999305555555555: "23:59:00",
            44013.5: "12:00:00",
            0.9999999: "00:00:00",
            -0.25: "18:00:00",
            1e300: "00:00:00",
        },
    ),
    "clock": (
        dates.clock_time,
        "string",
        {" 06:30 ": "06:30:00", "23:59:59": "23:59:59", "24:00": None, "6:30": None},
    ),
    "closing": (
        dates.is_closing_time,
        "string",
        {" 23:59 ": True, "10:23:59": True, "23.59": False},
    ),
    "exact closing": (
        lambda text: dates.is_closing_time(text, exact=True),
        "string",
        {
            " 23:59 ": True,
            "1900-01-01 23:59:00": True,
            "10:23:59": False,
            "23:59:0": False,
        },
    ),
    "utc date": (
        dates.utc_date,
        "timestamp",
        {
            datetime(2023, 1, 1, tzinfo=UTC): date(2023, 1, 1),
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC): date(1969, 12, 31),
        },
    ),
}


def evaluate(spark, function, data_type, inputs):
    df = create_small_dataframe(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


@pytest.mark.parametrize(
    ("function", "data_type", "expected"), CASES.values(), ids=CASES
)
def test_expression(spark, function, data_type, expected):
    assert evaluate(spark, function, data_type, expected) == list(expected.values())


def test_normal_quantile_is_accurate_to_double_precision(spark):
    probabilities = [1e-300, 1e-20, 1e-11, 1e-7, 0.075, 0.925, 1 - 1e-13] + [
        n / 200 for n in range(1, 200)
    ]
    actual = evaluate(spark, normal_quantile, "double", probabilities)
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(p) for p in probabilities], rel=1e-14, abs=0
    )


def test_versions_sort_numerically(spark):
    expected = [
        "v0",
        "v1.2.3",
        "v1.9.7",
        "v1.10",
        "v1.010.0",
        "v1.100",
        "v2",
        "v99999999999999999999999",
    ]
    df = create_small_dataframe(
        spark, [(version,) for version in sorted(expected)], "x string"
    )
    assert [
        row.x for row in df.orderBy(version_sort_key(F.col("x"))).collect()
    ] == expected


@pytest.mark.parametrize(
    ("rule", "expected"),
    [
        (
            names.VOLUME,
            {
                "P_Hl Envasado": True,
                "P_Hl de Mosto": False,
                "K_EE / Hl": False,
                "P_HL Envasado": False,
            },
        ),
        (
            names.GOAL,
            {
                "P_OBJETIVO Planta": True,
                "KPI_ET Bodega": False,
                "Meta\nFrio": True,
                "\u212aPI frio": False,
            },
        ),
        (
            names.REFRIGERATION,
            {"EE_Frio (Kw)": True, "EE_Frio Kw": False, "EE_Frío (Kw)": False},
        ),
    ],
)
def test_name_rules_agree_in_python_and_spark(spark, rule, expected):
    assert [rule.matches(name) for name in expected] == list(expected.values())
    assert evaluate(spark, rule.on, "string", expected) == list(expected.values())


def test_array_literal_preserves_strings_and_doubles_exactly(spark):
    strings = ["it's", "a\\'b\\", "${spark.app.name}", "%_\n", '"ñ\U0001f37a"']
    doubles = [0.1 + 0.2, -1e-320, float("-inf"), float("inf")]
    assert list(
        spark.range(1).select(array_literal(strings), array_literal(doubles)).first()
    ) == [strings, doubles]


def test_col_resolves_names_with_special_characters(spark):
    column_names = [
        "KW Cond 5. 6 y 9",
        "it's `quoted`",
        "a\\b",
        "${spark.app.name}",
        "%_\n",
    ]
    df = spark.range(1).select(
        [lit(index).alias(name) for index, name in enumerate(column_names)]
    )
    assert list(df.select([col(name) for name in column_names]).first()) == [
        0,
        1,
        2,
        3,
        4,
    ]
