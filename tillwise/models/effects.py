"""Regressions for the campaign and price analyses. All standard errors are clustered by household."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.models.regression import (
    RegressionFit,
    fit_clustered,
    dummy_terms,
    interaction_terms,
    collect_levels,
)
from tillwise.operators.campaigns import CAMPAIGN_TYPES
from tillwise.operators.lift import CONTEXT_COLUMNS
from tillwise.operators.merge import union_by_name
from tillwise.operators.pricing import filter_complete_rows
from tillwise.sources.scratch import materialize

# Reference level for each categorical variable.
UPLIFT_BASE_LEVELS = {
    "campaign_type": "TypeA",
    "rfm_segment": "Other",
    "clv_tier": "Mid Value",
}


def fit_uplift(df: DataFrame) -> RegressionFit:
    """Regress clipped percent lift on campaign type and segments, controlling for inflation, weather and duration."""
    controls = [*CONTEXT_COLUMNS, "campaign_days"]
    known_types_df = df.filter(F.col("campaign_type").isin(*CAMPAIGN_TYPES))
    complete_df = materialize(
        known_types_df.select(
            "household_key", "d_spend_pct_w", *controls, *UPLIFT_BASE_LEVELS
        ).dropna()
    )
    regressors = {name: F.col(name) for name in controls}
    for column, levels in collect_levels(complete_df, list(UPLIFT_BASE_LEVELS)).items():
        regressors |= dummy_terms(column, levels, UPLIFT_BASE_LEVELS[column])
    return fit_clustered(complete_df, "d_spend_pct_w", regressors)


def with_external_flag(coefficients: DataFrame) -> DataFrame:
    """Insert an `is_external` column after `p_value` that flags the inflation and weather controls."""
    columns = coefficients.columns
    insert_at = columns.index("p_value") + 1
    is_external = F.col("term").isin(*CONTEXT_COLUMNS).alias("is_external")
    return coefficients.select(*columns[:insert_at], is_external, *columns[insert_at:])


def _fit_budget_share(
    df: DataFrame, column: str, levels: list[str], base: str | None, interact: bool
) -> DataFrame:
    dummies = dummy_terms(column, levels, base)
    regressors = {
        "ppd_index": F.col("ppd_index"),
        "week_trend": F.col("week_trend"),
        **dummies,
    }
    if interact:
        regressors |= interaction_terms("ppd_index", dummies)
    numeric_df = df.withColumn("ppd_index", F.col("ppd_index").cast("double"))
    return fit_clustered(numeric_df, "budget_share", regressors).coefficient_table(
        df.sparkSession
    )


def trade_down_regression(panel: DataFrame) -> DataFrame:
    """Regress Budget share on inflation, trend and demographic group (`main`), plus per-group slopes (`interact`)."""
    complete_df = filter_complete_rows(panel)
    levels = collect_levels(complete_df, ["c3_group"])["c3_group"]

    def fit_model(model_name: str) -> DataFrame:
        coefficients = _fit_budget_share(
            complete_df, "c3_group", levels, "Mid", interact=model_name == "interact"
        )
        return coefficients.select(F.lit(model_name).alias("model"), "*")

    return union_by_name(
        map_concurrently(complete_df.sparkSession, fit_model, ["main", "interact"])
    )


def trade_down_by_level(
    panel: DataFrame, attribute: str = "classification_3", min_rows: int = 500
) -> DataFrame:
    """Estimate the effect of inflation on Budget share for each level, relative to the first level.

    Levels with fewer than `min_rows` panel rows are excluded. The result is empty if fewer than two levels remain.
    """
    complete_df = filter_complete_rows(panel)
    level_counts = complete_df.groupBy(attribute).agg(
        F.count("*").alias("n_level_rows")
    )
    frequent_levels_df = materialize(
        level_counts.filter(F.col("n_level_rows") >= min_rows)
    )
    levels = collect_levels(frequent_levels_df, [attribute])[attribute]
    base = levels[0] if levels else None
    coefficients = _fit_budget_share(
        complete_df.filter(F.col(attribute).isin(levels)),
        attribute,
        levels,
        base,
        interact=True,
    )
    join_condition = F.col("term") == F.concat(
        F.lit(f"ppd_index:{attribute}="), F.col(attribute)
    )
    return frequent_levels_df.join(coefficients, join_condition).select(
        F.col(attribute).alias("level_value"),
        F.lit(base).cast("string").alias("base_level"),
        "n_level_rows",
        "coef",
        "std_err",
        "p_value",
    )
