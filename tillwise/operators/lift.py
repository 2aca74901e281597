"""Campaign lift: a household's trips and spend during a campaign compared with the preceding baseline weeks.

There is no control group and the two windows differ in length, so lift is descriptive rather than causal.
Analyses that winsorize or compute quantiles scan `windows` more than once, so materialize it first.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import all_matches
from tillwise.functions.exact import (
    to_cents,
    mean,
    from_cents,
    percent,
    rounded_double,
    rounded_mean,
    rounded_percent,
    rounded_ratio,
)
from tillwise.operators.campaigns import duration_days
from tillwise.operators.context import weather_and_inflation_aggs
from tillwise.operators.households import filter_loyalty_lines
from tillwise.operators.quantiles import QUARTILES, compute_quantiles, winsorize

BASELINE_DAYS = 28
CAMPAIGN_KEY = ("campaign_id", "campaign_type")
EVENT_KEY = ("household_key", *CAMPAIGN_KEY)
WINDOW_TOTALS = ("pre_trips", "dur_trips", "pre_cents", "dur_cents")
CONTEXT_COLUMNS = (
    "avg_ppd_during_campaign",
    "avg_temp_campaign",
    "rain_days_campaign",
    "heat_days_campaign",
    "cold_days_campaign",
)


def daily_activity(lines: DataFrame) -> DataFrame:
    """Aggregate baskets and cents by household, `day` and `previous_day` (the basket's previous day, if any).

    A basket may span days but must count once per window. Counting it only on the day whose `previous_day` is null or
    before the window turns a distinct count into a sum. The row count of even the busiest household is then bounded
    by the calendar, so each row can safely be joined to all of that household's campaigns.
    """
    dated_lines = filter_loyalty_lines(lines).filter(F.col("day").isNotNull())
    basket_days = dated_lines.groupBy("household_key", "basket_id", "day").agg(
        F.sum(to_cents("sales_value")).alias("cents")
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("basket_id", "household_key").orderBy("day")
    )
    return (
        basket_days.withColumn("previous_day", previous_day)
        .groupBy("household_key", "day", "previous_day")
        .agg(F.count("*").alias("baskets"), F.sum("cents").alias("cents"))
    )


def window_totals(
    activity: DataFrame,
    events: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    on: str = "household_key",
) -> DataFrame:
    """Sum trips and cents before and during each event that has any `daily_activity`.

    If windows overlap, a day counts in each of them. To measure all households rather than only recipients, pass each
    campaign's days as `events` and use day as the join key `on`.
    """
    day, start_day = F.col("day"), F.col("start_day")
    baseline_start = start_day.cast("long") - baseline_days
    in_baseline = (day >= baseline_start) & (day < start_day)
    in_campaign = day.between(start_day, F.col("end_day"))
    is_first_in_window = F.coalesce(
        F.col("previous_day")
        < F.when(in_baseline, baseline_start).otherwise(start_day),
        F.lit(True),
    )
    trips = F.when(is_first_in_window, F.col("baskets")).otherwise(0)
    event_activity = activity.join(events, on).filter(in_baseline | in_campaign)
    return event_activity.groupBy(*EVENT_KEY).agg(
        F.sum(F.when(in_baseline, trips).otherwise(0)).alias("pre_trips"),
        F.sum(F.when(in_campaign, trips).otherwise(0)).alias("dur_trips"),
        F.sum(F.when(in_baseline, F.col("cents")).otherwise(0)).alias("pre_cents"),
        F.sum(F.when(in_campaign, F.col("cents")).otherwise(0)).alias("dur_cents"),
    )


def campaign_windows(
    lines: DataFrame,
    events: DataFrame,
    baseline_days: int = BASELINE_DAYS,
    min_pre_trips: int = 1,
) -> DataFrame:
    """Return trips, spend and their deltas for each event with at least `min_pre_trips` baseline trips."""
    totals = window_totals(daily_activity(lines), events, baseline_days)
    if min_pre_trips < 1:
        event_keys = events.select(*EVENT_KEY)
        totals = event_keys.join(
            totals.drop("campaign_type"), list(EVENT_KEY[:2]), "left"
        ).fillna(0, WINDOW_TOTALS)
    delta_cents = F.col("dur_cents") - F.col("pre_cents")
    return totals.filter(F.col("pre_trips") >= min_pre_trips).select(
        *EVENT_KEY,
        "pre_trips",
        "dur_trips",
        from_cents("pre_cents").alias("pre_spend"),
        from_cents("dur_cents").alias("dur_spend"),
        from_cents(delta_cents).alias("d_spend"),
        (F.col("dur_trips") - F.col("pre_trips")).alias("d_trips"),
        F.when(F.col("pre_cents") > 0, percent(delta_cents, "pre_cents")).alias(
            "d_spend_pct"
        ),
    )


def lift_by_campaign_type(windows: DataFrame) -> DataFrame:
    """Compute mean lift per campaign type. `avg_pct_lift` is a mean of per-event percentages, not a ratio of means."""
    return windows.groupBy("campaign_type").agg(
        F.count("*").alias("n_events"),
        rounded_mean("pre_spend", 2).alias("avg_pre_spend"),
        rounded_mean("dur_spend", 2).alias("avg_dur_spend"),
        rounded_mean("d_spend", 2).alias("avg_spend_lift"),
        rounded_double(F.avg("d_spend_pct"), 1).alias("avg_pct_lift"),
        rounded_mean("d_trips", 1).cast("double").alias("avg_trip_lift"),
    )


def campaign_totals(totals: DataFrame) -> DataFrame:
    """Count and sum the `window_totals` rows with at least one baseline trip, per campaign."""
    by_campaign = totals.filter(F.col("pre_trips") >= 1).groupBy(*CAMPAIGN_KEY)
    return by_campaign.agg(
        F.count("*").alias("n_events"),
        *[F.sum(name).alias(name) for name in WINDOW_TOTALS],
    )


def lift_by_campaign(totals: DataFrame) -> DataFrame:
    """Compute each campaign's trips, spend and mean lift from `campaign_totals`."""
    spend_columns = [
        from_cents("pre_cents").alias("pre_spend"),
        from_cents("dur_cents").alias("dur_spend"),
    ]
    campaigns = totals.select(
        *CAMPAIGN_KEY, "n_events", "pre_trips", "dur_trips", *spend_columns
    )
    return campaigns.withColumn(
        "avg_spend_lift",
        rounded_ratio(F.col("dur_spend") - F.col("pre_spend"), "n_events", 2),
    )


def _with_segment(windows: DataFrame, rfm: DataFrame) -> DataFrame:
    segmented = windows.join(
        rfm.select("household_key", "rfm_segment"), "household_key", "left"
    )
    return segmented.fillna("Unknown", ["rfm_segment"])


def lift_by_segment(windows: DataFrame, rfm: DataFrame) -> DataFrame:
    """Compute mean spend lift per segment and campaign type for events with positive baseline spend."""
    eligible_events = windows.filter(
        (F.col("pre_spend") > 0) & F.col("campaign_type").isNotNull()
    )
    return (
        _with_segment(eligible_events, rfm)
        .groupBy("rfm_segment", "campaign_type")
        .agg(F.count("*").alias("n_events"), mean("d_spend").alias("avg_spend_lift"))
    )


def robust_lift(
    windows: DataFrame, rfm: DataFrame, min_pre_spend: float = 1
) -> DataFrame:
    """Compute lift quartiles per segment and campaign type, winsorizing percentages at the 1st and 99th percentiles."""
    eligible_events = _with_segment(
        windows.filter(F.col("pre_spend") >= min_pre_spend), rfm
    )
    return _lift_quartiles(
        eligible_events, ["rfm_segment", "campaign_type"], clip_within=[]
    )


def campaign_leaderboard(
    windows: DataFrame, rfm: DataFrame, segment: str = "Other", min_pre_spend: float = 1
) -> DataFrame:
    """Rank campaign types by median percentage lift in the `All` and `segment` cohorts, winsorizing each separately."""
    eligible_events = _with_segment(
        windows.filter(F.col("pre_spend") >= min_pre_spend), rfm
    )
    cohort_labels = all_matches(
        {"All": F.lit(True), segment: F.col("rfm_segment") == segment}
    )
    cohorts = eligible_events.withColumn("cohort", F.explode(cohort_labels))
    # Treat medians that differ only by floating-point noise as ties.
    rank_window = Window.partitionBy("cohort").orderBy(
        F.round("d_spend_pct_median", 9).desc(), "campaign_type"
    )
    return _lift_quartiles(
        cohorts, ["cohort", "campaign_type"], clip_within=["cohort"]
    ).select(
        "cohort",
        "campaign_type",
        "n_events",
        "n_households",
        *[f"d_spend_{label}" for label in QUARTILES],
        "d_spend_pct_median",
        "d_trips_median",
        F.row_number().over(rank_window).alias("type_rank"),
    )


def _lift_quartiles(
    events: DataFrame, group_columns: list[str], clip_within: Sequence[str]
) -> DataFrame:
    """Compute lift quartiles per group.

    Events with a null campaign type contribute to the winsorization bounds but are excluded from the output.
    """
    measures = ["d_spend", "d_spend_pct", "d_trips"]
    winsorized = winsorize(events, "d_spend_pct", "d_spend_pct", by=clip_within).filter(
        F.col("campaign_type").isNotNull()
    )
    group_counts = events.groupBy(*group_columns).agg(
        F.count("*").alias("n_events"),
        F.count_distinct("household_key").alias("n_households"),
    )
    return group_counts.join(
        compute_quantiles(winsorized, measures, QUARTILES, group_columns), group_columns
    )


def campaign_context(campaigns: DataFrame, daily_context: DataFrame) -> DataFrame:
    """Aggregate inflation and weather over the calendar days on which each campaign ran."""
    calendar_days = daily_context.agg(F.collect_list("day")).scalar()
    active_days = F.filter(
        "_calendar_days", lambda day: day.between(F.col("start_day"), F.col("end_day"))
    )
    campaign_days = campaigns.withColumn("_calendar_days", calendar_days).select(
        "campaign_id",
        duration_days().alias("campaign_days"),
        F.explode_outer(active_days).alias("day"),
    )
    enriched = campaign_days.join(F.broadcast(daily_context), "day", "left")
    return enriched.groupBy("campaign_id", "campaign_days").agg(
        *weather_and_inflation_aggs(*CONTEXT_COLUMNS)
    )


def uplift_dataset(
    windows: DataFrame, context: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join each event's lift with its `campaign_context` and all columns of `labels`, a table keyed by household.

    `d_spend_pct_w` is the rounded percentage winsorized at the 1st and 99th percentiles.
    """
    lift_pct = F.when(
        F.col("pre_spend") > 0, rounded_percent("d_spend", "pre_spend", 2)
    )
    lifts = windows.select(
        *EVENT_KEY, "d_spend", "d_trips", lift_pct.alias("d_spend_pct")
    )
    winsorized = winsorize(lifts, "d_spend_pct", "d_spend_pct_w")
    joined = winsorized.join(context, "campaign_id", "left").join(
        labels, "household_key", "left"
    )
    return joined.select(
        *winsorized.columns,
        *[name for name in joined.columns if name not in winsorized.columns],
    )
