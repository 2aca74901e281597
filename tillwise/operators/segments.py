"""Rule-based buyer segmentation: recency-frequency-monetary (RFM) scores and value tiers."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import first_match
from tillwise.functions.exact import to_cents, mean, percent, rounded_mean
from tillwise.operators.ordering import (
    even_runs,
    rank_quantiles,
    with_bins,
    with_row_number,
)

RFM_SEGMENTS = ("Champions", "Loyal", "Potential", "At Risk", "New", "Other")
NO_ACTIVITY = "No activity"
VALUE_TIERS = HIGH_VALUE, MID_VALUE, LOW_VALUE = (
    "High Value",
    "Mid Value",
    "Low Value",
)
AT_RISK, ACTIVE = "At Risk", "Active"
LAPSE_DAYS = 30

# Baseline percentage of buyers per segment, from an earlier study of the retail chain.
EXPECTED_SHARES = {
    "Champions": 21.5,
    "Loyal": 12.1,
    "Potential": 13.2,
    "At Risk": 7.3,
    "New": 0.2,
    "Other": 45.7,
}

_SCORE_LEVELS = 5


def risk_label(is_at_risk: Column) -> Column:
    """Map `is_at_risk` to `At Risk` or `Active`, preserving nulls."""
    return first_match({AT_RISK: is_at_risk, ACTIVE: ~is_at_risk})


def has_lapsed(days: int = LAPSE_DAYS) -> Column:
    return F.col("days_since_last_purchase") >= days


def rfm_segments(buyers: DataFrame) -> DataFrame:
    """Add `r_score`, `f_score` and `m_score` from exact rank quintiles, plus `rfm_code` and `rfm_segment`."""
    return _assign_segments_from_bins(
        with_bins(
            buyers, _rfm_measures(), _SCORE_LEVELS, rank_quantiles, ["household_key"]
        )
    )


def compute_approx_rfm_segments(
    buyers: DataFrame, relative_error: float = 0.0001
) -> DataFrame:
    """Compute `rfm_segments` from approximate quantiles, which avoids a sort and gives equal values the same score.

    Each cut point's rank error is at most `relative_error` times the number of buyers. Scans `buyers` twice.
    """
    probabilities = [level / _SCORE_LEVELS for level in range(1, _SCORE_LEVELS)]
    measures = _rfm_measures()
    quantile_aggs = [
        F.percentile_approx(value, probabilities, round(1 / relative_error))
        for value in measures.values()
    ]
    bins = {
        name: sum(
            ((value > cut_point).cast("int") for cut_point in cut_points or []),
            F.lit(1),
        )
        for (name, value), cut_points in zip(
            measures.items(), buyers.agg(*quantile_aggs).first()
        )
    }
    return _assign_segments_from_bins(buyers.withColumns(bins))


def _rfm_measures() -> dict[str, Column]:
    return {
        "absence_bin": F.col("days_since_last_purchase"),
        "f_score": F.col("total_trips"),
        "m_score": to_cents("lifetime_spend"),
    }


def _assign_segments_from_bins(binned: DataFrame) -> DataFrame:
    scored = binned.withColumn(
        "r_score", _SCORE_LEVELS + 1 - F.col("absence_bin")
    ).drop("absence_bin")
    return with_segment_name(scored)


def with_segment_name(scored: DataFrame) -> DataFrame:
    """Add the three-digit `rfm_code` and the `rfm_segment` of the first matching rule."""
    recency = F.col("r_score")
    frequency = F.col("f_score")
    monetary = F.col("m_score")
    rules = {
        "Champions": (recency >= 4) & (frequency >= 4) & (monetary >= 4),
        "Loyal": (recency >= 3) & (frequency >= 4),
        "Potential": (recency >= 3) & (frequency >= 2) & (monetary >= 3),
        "At Risk": (recency <= 2) & (frequency >= 3),
        "New": (recency >= 4) & (frequency <= 2),
    }
    code = (recency * 100 + frequency * 10 + monetary).cast("string")
    return scored.withColumns(
        {"rfm_code": code, "rfm_segment": first_match(rules, "Other")}
    )


def compute_segment_drift(
    rfm: DataFrame,
    expected: Mapping[str, float] = EXPECTED_SHARES,
    tolerance: float = 5,
) -> DataFrame:
    """Compute each expected segment's share of buyers, flagging drift of more than `tolerance` percentage points."""
    segment_structs = [
        F.struct(
            F.lit(segment).alias("rfm_segment"),
            F.count_if(F.col("rfm_segment") == segment).alias("n_households"),
            F.lit(Decimal(str(share))).alias("expected"),
        )
        for segment, share in expected.items()
    ]
    counts = rfm.agg(
        F.array(*segment_structs).alias("segments"),
        F.greatest(F.count("*"), F.lit(1)).alias("n_buyers"),
    )
    n_households = F.col("n_households")
    n_buyers = F.col("n_buyers")
    expected_pct = F.col("expected")
    # Cross-multiply instead of dividing, so that rounding error never flags a gap exactly equal to the tolerance.
    is_drifted = (
        F.abs(n_households * 100 - expected_pct * n_buyers)
        > F.lit(Decimal(str(tolerance))) * n_buyers
    )
    return counts.select(F.inline("segments"), "n_buyers").select(
        "rfm_segment",
        "n_households",
        percent(n_households, n_buyers).alias("share_pct"),
        expected_pct.cast("double").alias("expected_pct"),
        (percent(n_households, n_buyers) - expected_pct).alias("gap_points"),
        is_drifted.alias("is_drifted"),
    )


def value_tiers(buyers: DataFrame) -> DataFrame:
    """Add `spend_rank`, by descending lifetime spend, and `clv_tier`, the tercile of that rank."""
    ranked, n_buyers = with_row_number(
        buyers, [F.desc("lifetime_spend"), "household_key"], "spend_rank"
    )
    tercile = even_runs(F.col("spend_rank"), F.lit(n_buyers), len(VALUE_TIERS))
    return ranked.withColumn("clv_tier", F.get(F.lit(list(VALUE_TIERS)), tercile - 1))


def value_risk_matrix(buyers: DataFrame, lapse_days: int = LAPSE_DAYS) -> DataFrame:
    """Summarize buyers by value tier and lapse status to show where revenue is at risk."""
    grouped = value_tiers(buyers).groupBy(
        "clv_tier", risk_label(has_lapsed(lapse_days)).alias("risk_status")
    )
    return grouped.agg(
        F.count("*").alias("n_households"),
        rounded_mean("lifetime_spend", 0).cast("double").alias("avg_lifetime_spend"),
        rounded_mean("total_trips", 1).cast("double").alias("avg_trips"),
        rounded_mean("avg_basket_value", 2).alias("avg_basket"),
        rounded_mean("days_since_last_purchase", 1)
        .cast("double")
        .alias("avg_days_absent"),
    )


def priority_retention_list(
    buyers: DataFrame, lapse_days: int = LAPSE_DAYS
) -> DataFrame:
    """Return lapsed buyers in the top two value tiers, with a `call_order` by descending lifetime spend."""
    lapsed = value_tiers(buyers).filter(
        (F.col("clv_tier") != LOW_VALUE) & has_lapsed(lapse_days)
    )
    ranked, _ = with_row_number(lapsed, ["spend_rank"], "call_order")
    return ranked.select(
        "household_key",
        "clv_tier",
        "lifetime_spend",
        "total_trips",
        "days_since_last_purchase",
        "call_order",
    )


def summarize_segments(profiles: DataFrame) -> DataFrame:
    """Summarize size, spend, shopping behavior, scores and campaign exposure per segment.

    Non-buyers are grouped under `No activity`.
    """
    by_segment = profiles.groupBy(
        F.coalesce("rfm_segment", F.lit(NO_ACTIVITY)).alias("rfm_segment")
    )
    metrics = {
        "avg_spend": "financial_metrics.lifetime_spend",
        "avg_trips": "financial_metrics.total_trips",
        "avg_days_absent": "financial_metrics.days_since_last_purchase",
        "avg_basket": "financial_metrics.avg_basket_value",
        "avg_r": "rfm_scores.r_score",
        "avg_f": "rfm_scores.f_score",
        "avg_m": "rfm_scores.m_score",
        "avg_campaigns": F.coalesce(F.array_size("active_campaigns"), F.lit(0)),
    }
    summary = by_segment.agg(
        F.count("*").alias("n_households"),
        *[mean(column).alias(name) for name, column in metrics.items()],
    )
    global_window = Window.partitionBy()
    n_scored = F.when(F.col("rfm_segment") != NO_ACTIVITY, F.col("n_households"))
    return summary.select(
        "rfm_segment",
        "n_households",
        percent("n_households", F.sum("n_households").over(global_window)).alias(
            "pct_of_all"
        ),
        percent(n_scored, F.sum(n_scored).over(global_window)).alias("pct_of_scored"),
        *metrics,
    )
