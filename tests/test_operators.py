"""Test DataFrame operators on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import count

from meterlens.config import Split
from meterlens.functions.names import NameRule
from meterlens.operators import (
    cleaning,
    closings,
    columns,
    features,
    profiling,
    provenance,
    rows,
    series,
)
from meterlens.operators.roles import STANDARD_ROLES, MeterRoles
from meterlens.plans import preparation
from meterlens.session import create_small_dataframe
from meterlens.sources.catalog import load_catalog
from meterlens.sources.tables import METERS, TEXT_METERS, load_table
from tests.compare import assert_rows, read_records, to_tuples

SPECIAL_CHARS_NAME = "EE_KW Cond 5. 6 y `9` / it's"
MONDAY = date(2024, 1, 1)


def daily(spark, values, plant=1, offsets=None):
    """Build a DataFrame for one plant from a mapping of column names to daily values."""
    records = list(zip(*values.values()))
    dtypes = [
        "string" if any(isinstance(v, str) for v in column) else "double"
        for column in values.values()
    ]
    schema = "plant_id long, reading_date date, " + ", ".join(
        f"c{n} {dtype}" for n, dtype in enumerate(dtypes)
    )
    data = [
        (plant, MONDAY + timedelta(n), *record)
        for n, record in zip(offsets or range(len(records)), records)
    ]
    return create_small_dataframe(spark, data[::-1], schema).toDF(
        "plant_id", "reading_date", *values
    )


def collect_by_date(df, col_name):
    return [row[col_name] for row in df.orderBy("plant_id", "reading_date").collect()]


def test_filter_below_is_exclusive_and_drops_nulls(spark):
    df = daily(spark, {"frio_kw": [39999, 40000, None, -5, 0]})
    assert collect_by_date(rows.filter_below(df), "frio_kw") == [39999, -5, 0]


@pytest.mark.parametrize(
    ("fill", "expected"),
    [
        (series.forward_fill, [None, 2, 2, 4, 4, None]),
        (series.backward_fill, [2, 2, 4, 4, None, None]),
        (series.fill_gaps, [2, 2, 2, 4, 4, None]),
        (cleaning.median_fill, [3, 2, 3, 4, 3, 3]),
    ],
)
def test_fills_are_idempotent_and_only_median_imputes_across_plants(
    spark, fill, expected
):
    df = daily(spark, {SPECIAL_CHARS_NAME: [None, 2, None, 4, None]}).union(
        daily(spark, {SPECIAL_CHARS_NAME: [None]}, plant=2)
    )
    filled = fill(df, [SPECIAL_CHARS_NAME])
    assert collect_by_date(filled, SPECIAL_CHARS_NAME) == expected
    assert (
        collect_by_date(fill(filled, [SPECIAL_CHARS_NAME]), SPECIAL_CHARS_NAME)
        == expected
    )


def test_thirty_one_days_produce_one_labelled_example(spark):
    examples = features.build_labelled_series(daily(spark, {"frio_kw": range(1, 32)}))
    actual = examples.select(
        "frio_kw", "lag_7", "rolling_7", "rolling_30", "next_frio_kw"
    )
    assert_rows(actual, [(30, 23, 27, 15.5, 31)])


def test_next_day_target_skips_date_gaps_unless_in_calendar_mode(spark):
    df = daily(spark, {"frio_kw": [1, 3]}, offsets=[0, 2])
    assert collect_by_date(series.next_day_target(df), "next_frio_kw") == [3, None]
    assert collect_by_date(
        series.next_day_target(df, calendar=True), "next_frio_kw"
    ) == [None, None]
    assert collect_by_date(
        series.next_day_target(df, horizon=2, calendar=True), "next_frio_kw"
    ) == [3, None]


def test_split_years_are_configurable(spark):
    df = daily(spark, {"x": [1, 2, 3]}, offsets=[-366, -365, 0])
    assert collect_by_date(rows.temporal_split(df), "split_name") == [
        "train",
        "test",
        "unused",
    ]
    assert collect_by_date(
        rows.temporal_split(df, Split(2022, 2024)), "split_name"
    ) == ["train", "unused", "test"]
    with pytest.raises(ValueError):
        Split(2023, 2023)


def test_uninformative_columns_are_dropped(spark):
    df = daily(
        spark,
        {
            SPECIAL_CHARS_NAME: [0] * 10,
            "zero_or_null": [0] * 9 + [None],
            "eight_missing": [1] * 2 + [None] * 8,
            "nine_missing": [1] + [None] * 9,
            "s_UNNAMED: 3": ["0"] * 10,
        },
    )
    assert set(df.columns) - set(columns.drop_zero_columns(df).columns) == {
        SPECIAL_CHARS_NAME
    }
    assert set(df.columns) - set(columns.drop_sparse_columns(df).columns) == {
        "nine_missing"
    }
    assert set(df.columns) - set(columns.drop_unnamed_columns(df).columns) == {
        "s_UNNAMED: 3"
    }
    assert set(df.columns) - set(columns.select_numeric(df).columns) == {"s_UNNAMED: 3"}
    rule = NameRule(all_of=("MISSING",), ignore_case=True)
    assert columns.select_by_name(df, rule).columns[2:] == [
        "eight_missing",
        "nine_missing",
    ]
    assert columns.select_by_name(df, rule, first=True).columns[2:] == ["eight_missing"]
    assert rows.drop_incomplete_rows(df).count() == 1


def test_pruned_daily_table_matches_brute_force(spark, any_dir):
    error_tokens = ("#VALUE!", "#DIV/0!", "#REF!", "#N/A", "#NAME?", "#NUM!", "#NULL!")
    records = read_records(any_dir, "plant_days")
    for record in records:
        record |= {
            name: None
            for name in TEXT_METERS
            if any(token in (record[name] or "") for token in error_tokens)
        }
    values = {
        name: [record[name] for record in records]
        for name in METERS
        if name != "unnamed_11"
    }
    expected_cols = [
        name
        for name, column in values.items()
        if set(column) != {0} and 2 * column.count(None) <= len(records)
    ]
    pruned = preparation.pruned_daily_table(spark, any_dir)
    assert pruned.columns == ["plant_id", "reading_date", *expected_cols]
    assert_rows(
        pruned, [[record[name] for name in pruned.columns] for record in records]
    )


def test_locale_parsing_leaves_numeric_columns_unchanged(spark):
    parsed = cleaning.parse_locale_number(
        daily(spark, {SPECIAL_CHARS_NAME: ["1.234,5"], "number": [12.5]})
    )
    assert_rows(parsed, [(1, MONDAY, 1234.5, 12.5)])


def test_training_columns_exclude_same_day_target_and_alignment_zero_fills(spark):
    df = rows.temporal_split(
        daily(spark, {"frio_kw": [1], "a": [2], "next_frio_kw": [3]})
    )
    assert columns.select_training_columns(df).columns == [
        "plant_id",
        "reading_date",
        "split_name",
        "a",
        "next_frio_kw",
    ]
    assert_rows(columns.align_columns(df, ["absent", "a"]), [(1, MONDAY, 0.0, 2.0)])


def test_require_non_null_raises_on_null(spark):
    with pytest.raises(PySparkException, match="x still has a null"):
        cleaning.require_non_null(daily(spark, {"x": [1, None]}), ["x"]).collect()


def test_sheets_are_joined_by_date_with_prefixed_columns(spark):
    sheets = {
        "A": daily(spark, {"x.1": [1, 2]}),
        "B": daily(spark, {"x.1": [5, 6]}, offsets=[1, 2]),
    }
    joined = closings.join_sheets(sheets)
    assert (collect_by_date(joined, "A_x.1"), collect_by_date(joined, "B_x.1")) == (
        [1, 2, None],
        [None, 5, 6],
    )


def test_deduplication_keeps_last_row_including_nulls(spark):
    first_df = daily(spark, {"file": ["a"], "x": [5], "y": [1]})
    second_df = daily(spark, {"y": [2], "file": ["b"]})
    unioned = rows.union_by_name(first_df, second_df)
    deduplicated = rows.dedup_keep_last(
        unioned, ["plant_id", "reading_date"], ["file"], n=count("*")
    )
    assert_rows(deduplicated, [(1, MONDAY, "b", None, 2.0, 2)])


def test_roles_inferred_from_names_match_standard_roles(spark, tiny_dir):
    metrics = {meter.column: meter.metric for meter in load_catalog(spark, tiny_dir)}
    assert MeterRoles.from_names(metrics) == STANDARD_ROLES
    with pytest.raises(ValueError, match="nothing to forecast"):
        MeterRoles.from_names({"a": "Produccion_Hl Envasado"})


def test_features_support_spreadsheet_column_names_and_fallbacks(spark):
    readings = {
        "Consolidado EE_Frio (Kw)": [20000],
        "Consolidado EE_Sala Maq (Kw)": [2],
        "T. 1_Bodega (Kw)": [7],
    }
    df = daily(spark, readings)
    roles = MeterRoles.from_names({name: name for name in df.columns})
    row = (
        features.with_same_day_features(
            features.area_totals(df, roles), roles, fallback=True
        )
        .first()
        .asDict()
    )
    assert (
        row["bodega_total"],
        row["hl_total"],
        row["eficiencia_frio"],
        row["inter_fallback"],
    ) == (7, 0, 2e10, 40000)
    assert not {"cocina_total", "meta_frio_promedio", "inter_agua_cond_x_frio"} & set(
        row
    )
    assert features.efficiency_ratio(df, roles.target).first().eficiencia_frio == 1


def test_training_and_scoring_derive_the_same_features(spark, odd_dir):
    df = load_table(spark, odd_dir, "plant_days")
    training_df, fitted_cleaning = features.build_training_examples(
        df, all_medians=True
    )
    training_df = training_df.drop("next_frio_kw", "split_name")
    scoring_df = features.build_scoring_examples(df, cleaning=fitted_cleaning).select(
        training_df.columns
    )
    assert set(to_tuples(training_df)) < set(to_tuples(scoring_df))


def test_iqr_fences_use_interpolated_quartiles(spark):
    actual = profiling.count_iqr_outliers(
        daily(spark, {SPECIAL_CHARS_NAME: [1, 2, 3, 10]})
    )
    assert_rows(actual, [(1, SPECIAL_CHARS_NAME, 1, 1, 4, -2.75, 9.25)])


def test_daily_missing_map_equals_null_mask(spark):
    actual = profiling.missing_map(daily(spark, {"x": [1, None]}), period="day")
    assert_rows(
        actual.select("day_start", "missing_share"),
        [(MONDAY, 0.0), (MONDAY + timedelta(1), 1.0)],
    )


def test_fingerprint_depends_only_on_content(spark):
    def compute_fingerprint(values, plant=1, partitions=1):
        return (
            provenance.compute_table_fingerprint(
                daily(spark, values, plant).repartition(partitions)
            )
            .first()
            .fingerprint
        )

    original = compute_fingerprint({"x": [0.0, 1e40, None], "t": ["a", "b", None]})
    assert (
        compute_fingerprint(
            {"x": [-4e-7, 1e40, None], "t": ["a", "b", None]}, plant=2, partitions=3
        )
        == original
    )
    assert (
        compute_fingerprint({"x": [0.0, 2e40, None], "t": ["a", "b", None]}) != original
    )
    assert (
        compute_fingerprint({"x": [0.0, 1e40, None], "t": ["a", "b ", None]})
        != original
    )
