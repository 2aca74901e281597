"""Streaming aggregations over purchase lines. Results match the batch analysis regardless of batching or arrival order.

Each micro-batch is converted to increments: amounts pass through, while baskets, households and days are deduplicated
before counting. The increments are upserted into a table of running totals. Weekly and campaign results are published
from those totals after every batch; household results are derived on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.functions.days import DEFAULT_CALENDAR, Calendar, week_of
from tillwise.functions.exact import to_cents, from_cents
from tillwise.operators import households, lift, trends
from tillwise.operators.merge import find_matching_rows, union_by_name
from tillwise.sources.scratch import materialize, materialized
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import (
    upsert_running_totals,
    add_up,
    append_batch_once,
    deduplicate_keys,
    find_new_members,
    start,
)

WEEKLY_SPEND = "live_weekly_spend"
HOUSEHOLD_METRICS = "live_household_metrics"
CAMPAIGN_LIFT = "live_campaign_lift"
HOUSEHOLD_TOTALS = f"{HOUSEHOLD_METRICS}_totals"
EVENT_TOTALS = f"{CAMPAIGN_LIFT}_totals"
SEEN_BASKETS = f"{HOUSEHOLD_METRICS}_baskets"
SEEN_DAYS = f"{HOUSEHOLD_METRICS}_days"
_WEEK_TOTALS = f"{WEEKLY_SPEND}_totals"
_CAMPAIGN_TOTALS = f"{CAMPAIGN_LIFT}_sums"


def _distinct_count_increments(
    lines: DataFrame, group_col: str, member_col: str, output_col: str
) -> DataFrame:
    """Emit an increment of 1 in `output_col` for each new non-null `member_col` value in a group."""
    return deduplicate_keys(
        lines.dropna(subset=member_col), [group_col, member_col]
    ).select(group_col, F.lit(1).alias(output_col))


def start_weekly_spend(
    lines: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
    calendar: Calendar = DEFAULT_CALENDAR,
) -> StreamingQuery:
    """Start a stream that maintains weekly spend and line, basket and household counts."""
    dated_lines = lines.filter(calendar.covers()).withColumn("week_num", week_of())
    count_cols = ("n_lines", "baskets", "active_households")
    increments = union_by_name(
        [
            dated_lines.select(
                "week_num",
                F.lit(1).alias("n_lines"),
                to_cents("sales_value").alias("cents"),
            ),
            _distinct_count_increments(dated_lines, "week_num", "basket_id", "baskets"),
            _distinct_count_increments(
                dated_lines, "week_num", "household_key", "active_households"
            ),
        ]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        combiners = dict.fromkeys([*count_cols, "cents"], add_up)
        upsert_running_totals(
            warehouse, _WEEK_TOTALS, batch_df, ["week_num"], combiners, batch_id
        )
        weekly_totals = warehouse.read(_WEEK_TOTALS).select(
            "week_num", *count_cols, from_cents("cents").alias("total_spend")
        )
        warehouse.replace(
            WEEKLY_SPEND,
            weekly_totals.withColumn("spend_per_hh", trends.spend_per_household()),
        )

    return start(increments, WEEKLY_SPEND, process_batch, warehouse, trigger_interval)


def start_household_metrics(
    lines: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains the per-household totals used by `read_household_metrics`."""
    combiners = {
        "cents": add_up,
        "total_trips": add_up,
        "distinct_days": add_up,
        "first_day": F.min,
        "last_day": F.max,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        loyalty_lines = households.filter_loyalty_lines(batch_df)
        day = F.col("day")
        # Lines without a loyalty card also get a totals row, since they may contain the latest day.
        amounts = batch_df.select(
            "household_key",
            to_cents("sales_value").alias("cents"),
            day.alias("first_day"),
            day.alias("last_day"),
        )
        with (
            materialized(
                find_new_members(
                    warehouse, SEEN_BASKETS, loyalty_lines, "household_key", "basket_id"
                )
            ) as new_baskets,
            materialized(
                find_new_members(
                    warehouse, SEEN_DAYS, loyalty_lines, "household_key", "day"
                )
            ) as new_days,
        ):
            new_rows_by_metric = {"total_trips": new_baskets, "distinct_days": new_days}
            counts = [
                df.select("household_key", F.lit(1).alias(name))
                for name, df in new_rows_by_metric.items()
            ]
            # Write the totals first: a replay must treat these baskets and days as new until the totals include them.
            upsert_running_totals(
                warehouse,
                HOUSEHOLD_TOTALS,
                union_by_name([amounts, *counts]),
                ["household_key"],
                combiners,
                batch_id,
            )
            append_batch_once(warehouse, SEEN_BASKETS, new_baskets, batch_id)
            append_batch_once(warehouse, SEEN_DAYS, new_days, batch_id)

    return start(lines, HOUSEHOLD_METRICS, process_batch, warehouse, trigger_interval)


def read_household_metrics(warehouse: Warehouse) -> DataFrame:
    """Return current financial metrics per buyer. Recency is derived on read, as it also changes for inactive buyers."""
    totals = warehouse.read(HOUSEHOLD_TOTALS)
    buyers = households.filter_loyalty_lines(totals).select(
        "household_key",
        from_cents("cents").alias("lifetime_spend"),
        *totals.drop("household_key", "cents").columns,
    )
    return buyers.withColumns(
        {
            "avg_basket_value": households.basket_value(),
            "avg_inter_purchase_days": households.purchase_interval(),
            "days_since_last_purchase": households.recency_days(
                totals.agg(F.max("last_day")).scalar()
            ),
        }
    )


def _compute_activity_increments(lines: DataFrame) -> DataFrame:
    """Compute increments to the rows of `lift.daily_activity`.

    A late-arriving line can add a day to a basket, changing `previous_day` for its other days. The state store tracks
    each basket's days. When they change, the basket's previous visits are retracted and its current visits are added.
    """
    dated_lines = households.filter_loyalty_lines(lines).filter(
        F.col("day").isNotNull()
    )
    timestamped_lines = dated_lines.withColumn(
        "sighting", F.struct("day", F.current_timestamp().alias("seen"))
    )
    baskets = timestamped_lines.groupBy("household_key", "basket_id").agg(
        F.collect_set("sighting").alias("sightings")
    )

    def build_basket_version(entries: Column, sign: int) -> Column:
        return F.struct(
            F.sort_array(F.array_distinct(entries["day"])).alias("days"),
            F.lit(sign).alias("baskets"),
        )

    previous_entries = F.filter(
        "sightings", lambda entry: entry["seen"] != F.col("now")
    )
    versions = baskets.withColumn("now", F.current_timestamp()).select(
        "household_key",
        F.inline(
            F.array(
                build_basket_version(previous_entries, -1),
                build_basket_version(F.col("sightings"), 1),
            )
        ),
    )
    visits = versions.select("*", F.posexplode("days").alias("position", "day")).select(
        "household_key",
        "day",
        F.get("days", F.col("position") - 1).alias("previous_day"),
        "baskets",
    )
    return union_by_name(
        [
            visits,
            dated_lines.select(
                "household_key", "day", to_cents("sales_value").alias("cents")
            ),
        ]
    )


def _compute_campaign_increments(
    event_increments: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Compute per-campaign increments as the changed events' updated contribution minus their previous contribution."""
    if not warehouse.exists(EVENT_TOTALS):
        return lift.campaign_totals(event_increments)
    previous_totals = find_matching_rows(
        warehouse.read(EVENT_TOTALS), event_increments, lift.EVENT_KEY
    )
    sum_exprs = [add_up(name).alias(name) for name in lift.WINDOW_TOTALS]
    updated_totals = (
        event_increments.unionByName(previous_totals)
        .groupBy(*lift.EVENT_KEY)
        .agg(*sum_exprs)
    )
    negated_cols = {name: -F.col(name) for name in ("n_events", *lift.WINDOW_TOTALS)}
    return lift.campaign_totals(updated_totals).unionByName(
        lift.campaign_totals(previous_totals).withColumns(negated_cols)
    )


def start_campaign_lift(
    lines: DataFrame,
    events: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains trips and spend before and during each campaign. `events` is read once at startup."""
    static_events = materialize(events)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by household and day to avoid join skew from high-volume loyalty cards.
        activity = batch_df.groupBy("household_key", "day", "previous_day").agg(
            add_up("baskets").alias("baskets"), add_up("cents").alias("cents")
        )
        with (
            materialized(activity) as daily_activity,
            materialized(
                lift.window_totals(daily_activity, static_events)
            ) as event_increments,
        ):
            # Write campaign totals first: a replay needs the previous event totals until that write has committed.
            event_combiners = dict.fromkeys(lift.WINDOW_TOTALS, add_up)
            campaign_increments = _compute_campaign_increments(
                event_increments, warehouse
            )
            campaign_combiners = {"n_events": add_up, **event_combiners}
            upsert_running_totals(
                warehouse,
                _CAMPAIGN_TOTALS,
                campaign_increments,
                lift.CAMPAIGN_KEY,
                campaign_combiners,
                batch_id,
            )
            upsert_running_totals(
                warehouse,
                EVENT_TOTALS,
                event_increments,
                lift.EVENT_KEY,
                event_combiners,
                batch_id,
            )
        warehouse.replace(
            CAMPAIGN_LIFT, lift.lift_by_campaign(warehouse.read(_CAMPAIGN_TOTALS))
        )

    return start(
        _compute_activity_increments(lines),
        CAMPAIGN_LIFT,
        process_batch,
        warehouse,
        trigger_interval,
    )
