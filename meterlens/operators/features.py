"""Forecast feature engineering shared by training, batch scoring and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    datediff,
    isnotnull,
    lit,
    month,
    try_divide,
    when,
)

from meterlens.config import (
    DATE,
    DAY_KEY,
    DEFAULT_SPLIT,
    HISTORY_ROWS,
    LABEL,
    RATIO_EPSILON,
    SPLIT,
    TARGET,
    Split,
)
from meterlens.functions import names
from meterlens.functions.quoting import col, quote_identifiers
from meterlens.operators.cleaning import (
    CleaningParams,
    nullify_sparse_meters,
    clean_daily,
)
from meterlens.operators.closings import extract_closing_values
from meterlens.operators.columns import drop_unnamed_columns, get_value_columns
from meterlens.operators.roles import STANDARD_ROLES, MeterRoles
from meterlens.operators.rows import drop_incomplete_rows, filter_below, temporal_split
from meterlens.operators.series import (
    fill_gaps,
    with_lag_features,
    next_day_target,
    with_rolling_means,
    expanding_window,
    full_series_window,
)


def area_column(area: str) -> str:
    """Return the column name for an area's energy total."""
    return f"{area.lower()}_total"


# All derived columns, in feature table order.
DERIVED_FEATURES = (
    *map(area_column, names.AREAS),
    "day_of_week",
    "month_no",
    "is_weekend",
    "lag_1",
    "lag_7",
    "rolling_7",
    "rolling_30",
    "hl_total",
    "ee_frio_por_hl",
    "meta_frio_promedio",
    "eficiencia_frio",
    "inter_resto_x_mycom7",
    "inter_agua_cond_x_frio",
)


def _row_sum(columns: Sequence[str]) -> Column:
    zero = lit(0.0)
    return sum((coalesce(name, zero) for name in quote_identifiers(columns)), zero)


def _ratio(numerator: str, denominator: str) -> Column:
    return try_divide(col(numerator), col(denominator) + RATIO_EPSILON)


def calendar_features(df: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0), the month and a weekend flag."""
    weekday = F.weekday(DATE)
    return df.withColumns(
        {
            "day_of_week": weekday,
            "month_no": month(DATE),
            "is_weekend": (weekday >= 5).cast("int"),
        }
    )


def area_totals(df: DataFrame, roles: MeterRoles = STANDARD_ROLES) -> DataFrame:
    """Add an energy total for each area that has meters, treating nulls as 0."""
    return df.withColumns(
        {area_column(area): _row_sum(meters) for area, meters in roles.areas.items()}
    )


def production_total(df: DataFrame, roles: MeterRoles = STANDARD_ROLES) -> DataFrame:
    """Add `hl_total`, the daily production volume in hectolitres, treating nulls as 0."""
    return df.withColumn("hl_total", _row_sum(roles.volumes))


def energy_intensity(df: DataFrame, energy: str = TARGET) -> DataFrame:
    """Add `ee_frio_por_hl`, the refrigeration energy per hectolitre of `hl_total`."""
    return df.withColumn("ee_frio_por_hl", _ratio(energy, "hl_total"))


def goal_mean(df: DataFrame, roles: MeterRoles = STANDARD_ROLES) -> DataFrame:
    """Add `meta_frio_promedio`, the row-wise mean of the non-null goals, if the table has goal columns."""
    if not roles.goals:
        return df
    non_null_count = sum(
        isnotnull(name).cast("int") for name in quote_identifiers(roles.goals)
    )
    return df.withColumn(
        "meta_frio_promedio", try_divide(_row_sum(roles.goals), non_null_count)
    )


def efficiency_ratio(df: DataFrame, energy: str = TARGET) -> DataFrame:
    """Add `eficiencia_frio`, the goal-to-consumption ratio, falling back to energy per hectolitre, then to 1."""
    ratio = F.col("ee_frio_por_hl") if "ee_frio_por_hl" in df.columns else lit(1.0)
    if "meta_frio_promedio" in df.columns:
        ratio = when(
            isnotnull("meta_frio_promedio"), _ratio("meta_frio_promedio", energy)
        ).otherwise(ratio)
    return df.withColumn("eficiencia_frio", ratio)


def efficiency_features(df: DataFrame, roles: MeterRoles = STANDARD_ROLES) -> DataFrame:
    """Add production volume, energy per hectolitre, mean goal and efficiency ratio."""
    return (
        df.transform(production_total, roles)
        .transform(energy_intensity, roles.target)
        .transform(goal_mean, roles)
        .transform(efficiency_ratio, roles.target)
    )


def interaction_features(
    df: DataFrame, roles: MeterRoles = STANDARD_ROLES, fallback: bool = False
) -> DataFrame:
    """Add an interaction term for each pair of related meters present in the table.

    With `fallback`, plants that have neither pair get the product of the machine room and refrigeration meters.
    """

    def is_missing(meter: str | None) -> Column:
        return count(col(meter)).over(full_series_window()) == 0 if meter else lit(True)

    pairs = {
        "inter_resto_x_mycom7": (roles.other_services, roles.compressor),
        "inter_agua_cond_x_frio": (roles.condenser_water, roles.target),
    }
    interactions = {
        name: col(first) * col(second)
        for name, (first, second) in pairs.items()
        if first and second
    }
    if fallback and roles.machine_room:
        needs_fallback = is_missing(roles.condenser_water) & (
            is_missing(roles.other_services) | is_missing(roles.compressor)
        )
        interactions["inter_fallback"] = when(
            needs_fallback, col(roles.machine_room) * col(roles.target)
        )
    return df.withColumns(interactions)


def history_features(
    df: DataFrame, target: str = TARGET, calendar: bool = False
) -> DataFrame:
    """Add lags and rolling means of the target."""
    return with_rolling_means(
        with_lag_features(df, target, calendar=calendar), target, calendar=calendar
    )


def with_same_day_features(
    cleaned: DataFrame, roles: MeterRoles = STANDARD_ROLES, fallback: bool = False
) -> DataFrame:
    """Add the features derived from each row's date and cleaned meter readings."""
    roles = roles.among(cleaned.columns)
    return (
        cleaned.transform(calendar_features)
        .transform(efficiency_features, roles)
        .transform(interaction_features, roles, fallback)
    )


def build_labelled_series(
    daily_df: DataFrame, target: str = TARGET, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Build complete examples from the target alone, flagging labels that cross a date gap or split boundary."""
    examples = (
        filter_below(daily_df, target)
        .select(*DAY_KEY, col(target))
        .transform(history_features, target)
        .transform(next_day_target, target)
        .transform(next_day_target, DATE, "label_date")
        .transform(drop_incomplete_rows)
    )
    return examples.withColumns(
        {
            "label_gap_days": datediff("label_date", DATE),
            SPLIT: split.name_of(),
            "crosses_split": split.name_of("label_date") != split.name_of(),
        }
    )


def build_training_examples(
    daily_df: DataFrame,
    roles: MeterRoles = STANDARD_ROLES,
    split: Split = DEFAULT_SPLIT,
    all_medians: bool = False,
) -> tuple[DataFrame, CleaningParams]:
    """Build complete, labelled examples with all candidate features from the raw daily table, in one shuffle.

    Area totals are computed before imputation, so they only include observed readings.
    """

    def add_pre_imputation_columns(df: DataFrame) -> DataFrame:
        return next_day_target(
            history_features(area_totals(df, roles), roles.target), roles.target
        )

    cleaned, cleaning = clean_daily(
        daily_df,
        roles.target,
        all_medians=all_medians,
        before_filling=add_pre_imputation_columns,
    )
    examples = with_same_day_features(cleaned, roles)
    derived_cols = [
        name for name in (*DERIVED_FEATURES, LABEL) if name in examples.columns
    ]
    meter_cols = [name for name in cleaning.kept_meters if name not in derived_cols]
    complete = drop_incomplete_rows(examples, derived_cols).select(
        *DAY_KEY, *quote_identifiers(meter_cols), *derived_cols
    )
    return temporal_split(complete, split), cleaning


def build_scoring_examples(
    daily_df: DataFrame,
    roles: MeterRoles = STANDARD_ROLES,
    cleaning: CleaningParams | None = None,
) -> DataFrame:
    """Build features for each day below the physical limit that has enough history, counted in `history_days`.

    If `cleaning` is given, meters are preprocessed with the parameters saved at training time.
    Otherwise, each plant's sparse meters are set to null and its missing values are imputed from its own data.
    """
    with_totals = area_totals(daily_df, roles.among(daily_df.columns))
    if cleaning is None:
        meter_cols = get_value_columns(drop_unnamed_columns(daily_df))
        valid_df = filter_below(drop_unnamed_columns(with_totals), roles.target)
        cleaned = fill_gaps(nullify_sparse_meters(valid_df, meter_cols), meter_cols)
    else:
        cleaned = cleaning.apply(with_totals, roles.target)
    features = with_same_day_features(
        history_features(cleaned, roles.target), roles, fallback=True
    )
    return features.withColumn(
        "history_days", count("*").over(expanding_window())
    ).where(F.col("history_days") >= HISTORY_ROWS)


def get_model_input_columns(examples: DataFrame) -> list[str]:
    """Return the columns of the scoring examples that can be used as model inputs."""
    return get_value_columns(examples, (*DAY_KEY, "history_days"))


def build_named_meter_features(closing_rows: DataFrame) -> DataFrame:
    """Build efficiency features directly from each plant's closing rows, matching meters by name."""
    sheet = F.col("sheet")
    heading = F.col("heading")
    metric = F.col("metric")
    value = F.col("value")
    closing_values = extract_closing_values(closing_rows).withColumn(
        "metric", names.metric_name(sheet, heading)
    )
    daily_df = closing_values.groupBy(*DAY_KEY).agg(
        F.max(
            when(
                (sheet == names.ENERGY_SHEET) & (heading == names.TARGET_HEADING), value
            )
        ).alias(TARGET),
        F.sum(when(names.VOLUME.on(metric), value).otherwise(0.0)).alias("hl_total"),
        avg(when(names.GOAL.on(metric), value)).alias("meta_frio_promedio"),
    )
    return efficiency_ratio(energy_intensity(filter_below(daily_df)))
