"""Queries for campaign exposure, lift and treatment effects."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import run_concurrently
from tillwise.dataset import Dataset
from tillwise.models import effects, propensity
from tillwise.operators import controls, exposure, households, lift, segments
from tillwise.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _compute_windows_and_segments(data: Dataset) -> list[DataFrame]:
    """Compute campaign windows and RFM segments concurrently, as they scan the transaction lines independently."""
    return run_concurrently(
        data.spark, lambda: materialize(data.campaign_windows), lambda: data.rfm
    )


def campaign_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns each household received, with campaign type and date range."""
    return Dataset(spark, data_dir).events


def campaign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each household's trips and spend during a campaign with the preceding 28 days."""
    return Dataset(spark, data_dir).campaign_windows


def lift_by_campaign_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed spend and trip lift across campaign types."""
    return lift.lift_by_campaign_type(Dataset(spark, data_dir).campaign_windows)


def lift_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift per segment and campaign type."""
    return lift.lift_by_segment(
        *_compute_windows_and_segments(Dataset(spark, data_dir))
    )


def robust_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lift medians and quartiles per segment and campaign type."""
    return lift.robust_lift(*_compute_windows_and_segments(Dataset(spark, data_dir)))


def campaign_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank campaign types by median percentage lift, overall and in the "Other" segment."""
    return lift.campaign_leaderboard(
        *_compute_windows_and_segments(Dataset(spark, data_dir))
    )


def campaign_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise inflation and weather during each campaign."""
    data = Dataset(spark, data_dir)
    return lift.campaign_context(data.campaigns, data.daily_context)


def uplift_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dataset of lift, segments, inflation and weather per household and campaign."""
    data = Dataset(spark, data_dir)
    windows, context, segment_labels = run_concurrently(
        spark,
        lambda: materialize(data.campaign_windows),
        lambda: materialize(lift.campaign_context(data.campaigns, data.daily_context)),
        lambda: segments.value_tiers(data.rfm).select(
            "household_key", "rfm_segment", "clv_tier"
        ),
    )
    return lift.uplift_dataset(windows, context, segment_labels)


def uplift_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress lift on campaign type and segment, controlling for inflation, weather and campaign duration."""
    fit = effects.fit_uplift(uplift_dataset(spark, data_dir))
    diagnostics = fit.diagnostics(spark).collect()
    significant_terms = [row.term for row in diagnostics if row.is_significant]
    logger.info(
        "Joint p-value %s, rank %d, condition number %g",
        diagnostics[0].f_p_value,
        fit.rank,
        fit.condition_number,
    )
    logger.info("Terms with p < 0.05: %s", significant_terms)
    return effects.with_external_flag(fit.coefficient_table(spark))


def uplift_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return uplift regression diagnostics: joint F-test, rank, condition number, significance and collinearity."""
    return effects.fit_uplift(uplift_dataset(spark, data_dir)).diagnostics(spark)


def campaign_control_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each campaign's effect per segment by difference-in-differences against registered non-recipients."""
    data = Dataset(spark, data_dir)
    changes, rfm = run_concurrently(
        spark,
        lambda: controls.household_changes(data.lines, data.campaigns),
        lambda: data.rfm,
    )
    return controls.control_effect(
        changes, data.events, rfm.join(data.households, "household_key", "left_semi")
    )


def propensity_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each campaign recipient's spend with that of a non-recipient matched on propensity score."""
    data = Dataset(spark, data_dir)
    rfm, encoding = run_concurrently(spark, lambda: data.rfm, lambda: data.encoding)
    recipients = data.events.select(
        "household_key", F.lit(True).alias("is_exposed")
    ).distinct()
    buyers = rfm.join(data.households, "household_key", "left_semi").join(
        recipients, "household_key", "left"
    )
    scored = propensity.with_propensity(
        buyers.fillna(False, ["is_exposed"]), data.demographics, encoding
    )
    return propensity.match_on_propensity(scored)


def exposure_by_spend_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise campaign exposure by spend quintile to show whether targeting favours high spenders."""
    data = Dataset(spark, data_dir)
    return exposure.exposure_by_spend_quintile(data.spend, data.assignments)


def segment_promotion_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise campaign exposure, coupon redemption and point-of-sale discounts per segment."""
    data = Dataset(spark, data_dir)
    buyers = exposure.with_membership_flags(
        data.rfm, exposed=data.assignments, redeemed=data.redemptions
    )
    return exposure.promotion_usage(buyers, households.discount_totals(data.lines))


def within_segment_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare exposed with unexposed buyers, and redeemers with non-redeemers, within each segment."""
    data = Dataset(spark, data_dir)
    buyers = exposure.with_membership_flags(
        data.rfm, exposed=data.assignments, redeemed=data.redemptions
    )
    return exposure.within_segment_effect(buyers)
