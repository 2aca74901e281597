"""Retention audiences: valuable buyers who are at risk of churning."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.exact import decimal_constant
from tillwise.operators.ordering import top_rows
from tillwise.operators.segments import HIGH_VALUE, MID_VALUE

RISK_THRESHOLDS = (Decimal("0.5"), Decimal("0.6"))
PRIORITY_SEGMENTS = ("Champions", "Loyal", "Potential")
AUDIENCES = ("high_value_at_risk", "mid_value_at_risk", "priority_retention")


def build_retention_audiences(
    scored: DataFrame, thresholds: Sequence[Decimal] = RISK_THRESHOLDS
) -> DataFrame:
    """Flag each buyer's audience membership at each threshold, based on churn score, value tier and RFM segment."""
    threshold = F.explode(F.array(*map(decimal_constant, thresholds))).alias(
        "threshold"
    )
    exploded = scored.select(
        threshold, "household_key", "churn_risk_score", "clv_tier", "rfm_segment"
    )
    return with_audience_flags(
        exploded, F.col("churn_risk_score") >= F.col("threshold"), F.col("clv_tier")
    )


def with_audience_flags(
    buyers: DataFrame, is_at_risk: Column, tier: Column
) -> DataFrame:
    """Add a boolean column per audience. `buyers` must have an `rfm_segment` column."""
    criteria = (
        tier == HIGH_VALUE,
        tier == MID_VALUE,
        F.col("rfm_segment").isin(*PRIORITY_SEGMENTS),
    )
    return buyers.withColumns(
        {
            name: is_at_risk & is_eligible
            for name, is_eligible in zip(AUDIENCES, criteria)
        }
    )


def compute_audience_sizes(audiences: DataFrame) -> DataFrame:
    """Count the members of each audience at each threshold."""
    return audiences.groupBy("threshold").agg(
        *[F.count_if(name).alias(name) for name in AUDIENCES]
    )


def get_highest_risk_members(
    audiences: DataFrame, audience: str, n: int = 10
) -> DataFrame:
    """Return the `n` members of `audience` with the highest churn risk scores."""
    members = audiences.filter(audience).drop(*AUDIENCES)
    top_members = top_rows(members, [F.desc("churn_risk_score"), "household_key"], n)
    return top_members.withColumn("audience", F.lit(audience))
