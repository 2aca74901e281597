"""Lookups, rankings and marketing audiences over nested profiles.

Selections return whole profiles, with a rank or count added; `profiles.flatten` turns them into report columns. Those
that both list and count read the profiles more than once, so pass them a stored table.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, first_match
from tillwise.functions.exact import mean, percent, sum_money
from tillwise.functions.geo import HOME_MARKET, METRES_PER_MILE, Area
from tillwise.operators.ordering import row_count, top_rows, with_top_flag
from tillwise.operators.quantiles import MEDIAN, compute_quantiles
from tillwise.operators.segments import AT_RISK, HIGH_VALUE, LAPSE_DAYS

# Each recency bucket runs from one of these days of absence up to, but not including, the next.
RECENCY_EDGES = (0, 7, 14, 30, 60, 90, 9999)

_SPEND = "financial_metrics.lifetime_spend"
_TRIPS = "financial_metrics.total_trips"
_BASKET = "financial_metrics.avg_basket_value"
_RECENCY = "financial_metrics.days_since_last_purchase"


def _top_n_with_total(
    matches: DataFrame, first: ColumnOrName, count: int, total: str = "n_matching"
) -> DataFrame:
    """The `count` best matches, each also saying how many matches there are in all."""
    return top_rows(matches, [first, "household_key"], count).withColumn(
        total, row_count(matches)
    )


def lookup_profiles(
    profiles: DataFrame, keys: DataFrame, entries: int = 3
) -> DataFrame:
    """The profile of each distinct requested household, with its purchase lists cut short, and `is_found`."""
    short = profiles.withColumns(
        {
            "is_found": F.lit(True),
            "preferred_categories": F.slice("preferred_categories", 1, entries),
            "recent_transactions": F.slice("recent_transactions", 1, entries),
        }
    )
    requested = keys.select("household_key").dropna().distinct()
    return requested.join(short, "household_key", "left").fillna(False, ["is_found"])


def overdue(profiles: DataFrame, days: int = LAPSE_DAYS, count: int = 10) -> DataFrame:
    """The longest absent of the households not seen for `days`, and their number as `n_overdue`."""
    return _top_n_with_total(
        profiles.filter(F.col(_RECENCY) >= days), F.desc(_RECENCY), count, "n_overdue"
    )


def high_value_at_risk(profiles: DataFrame, count: int = 10) -> DataFrame:
    """The riskiest of the households that the models call both High Value and At Risk."""
    is_match = (F.col("ml_scores.churn_label") == AT_RISK) & (
        F.col("ml_scores.clv_segment") == HIGH_VALUE
    )
    return _top_n_with_total(
        profiles.filter(is_match), F.desc("ml_scores.churn_risk_score"), count
    )


def top_spenders(profiles: DataFrame, count: int = 10) -> DataFrame:
    """The households with the highest positive lifetime spend."""
    return top_rows(
        profiles.filter(F.col(_SPEND) > 0), [F.desc(_SPEND), "household_key"], count
    )


def lapsed_high_spenders(
    profiles: DataFrame,
    days: int = LAPSE_DAYS,
    min_spend: float = 3000,
    count: int = 20,
    segment: str = "Other",
    segment_count: int = 10,
) -> DataFrame:
    """The biggest lapsed spenders, in the cohort `All` and within one segment."""
    lapsed = profiles.filter((F.col(_RECENCY) >= days) & (F.col(_SPEND) >= min_spend))
    overall = _top_n_with_total(lapsed, F.desc(_SPEND), count)
    within = _top_n_with_total(
        lapsed.filter(F.col("rfm_segment") == segment), F.desc(_SPEND), segment_count
    )
    return overall.withColumn("cohort", F.lit("All")).unionByName(
        within.withColumn("cohort", F.lit(segment))
    )


def label_counts(profiles: DataFrame) -> DataFrame:
    """The number of households that carry each label."""
    labels = profiles.select(
        F.explode(F.array_distinct("segments")).alias("segment_label")
    )
    return labels.groupBy("segment_label").agg(F.count("*").alias("n_households"))


def label_members(profiles: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Every household that carries any of the labels, and their number as `n_members`."""
    members = profiles.filter(F.arrays_overlap("segments", F.lit(list(labels))))
    return members.withColumn("n_members", row_count(members))


def recency_buckets(
    profiles: DataFrame, edges: Sequence[int] = RECENCY_EDGES, buyers_only: bool = False
) -> DataFrame:
    """Households and revenue by days since the last purchase.

    A profile without purchases shows 0 days and so counts as freshest, unless `buyers_only` leaves it out.
    """
    buckets = {
        f"{low}+ days" if high == edges[-1] else f"{low}-{high - 1} days": F.col(
            _RECENCY
        ).between(low, high - 1)
        for low, high in zip(edges, edges[1:])
    }
    counted = profiles.filter(F.col(_TRIPS) > 0) if buyers_only else profiles
    totals = counted.groupBy(
        first_match(buckets, "Unknown").alias("recency_bucket")
    ).agg(
        F.count("*").alias("n_households"),
        mean(_SPEND).alias("avg_spend"),
        mean(_TRIPS).alias("avg_trips"),
        sum_money(_SPEND).alias("total_spend"),
    )
    share = percent("total_spend", F.sum("total_spend").over(Window.partitionBy()))
    return totals.withColumn("revenue_pct", F.coalesce(share, F.lit(0.0)))


def popular_categories(profiles: DataFrame, count: int = 15) -> DataFrame:
    """The categories that most households have among their preferred ones."""
    categories = (
        profiles.select(F.inline("preferred_categories"))
        .groupBy("department", "commodity")
        .agg(
            F.count("*").alias("household_count"),
            F.avg("spend_share").alias("avg_spend_share"),
        )
    )
    order = [
        F.desc("household_count"),
        F.asc_nulls_last("department"),
        F.asc_nulls_last("commodity"),
    ]
    return top_rows(categories, order, count).select("list_rank", *categories.columns)


def store_catchment(profiles: DataFrame, count: int = 10) -> DataFrame:
    """The stores that are home to the most households, with their mean spend and their Champions."""
    stores = profiles.groupBy("nearest_store.store_id").agg(
        F.count("*").alias("n_households"),
        mean(_SPEND).alias("avg_lifetime_spend"),
        F.count_if(F.col("rfm_segment") == "Champions").alias("champions"),
    )
    ranked = top_rows(stores, [F.desc("n_households"), "store_id"], count)
    return ranked.select("store_id", "list_rank", *stores.columns[1:])


def _distance_metres(area: Area) -> Column:
    point = F.col("nearest_store.location.coordinates")
    return area.metres_from_centre(F.get(point, 0), F.get(point, 1))


def filter_within_area(profiles: DataFrame, area: Area = HOME_MARKET) -> DataFrame:
    """The households whose home store lies in the area, with `distance_metres` and `distance_miles` to its centre."""
    placed = profiles.withColumn("distance_metres", _distance_metres(area))
    inside = placed.filter(F.col("distance_metres") <= area.radius_metres)
    return inside.withColumn(
        "distance_miles", F.round(F.col("distance_metres") / METRES_PER_MILE, 2)
    )


def nearest_households(
    profiles: DataFrame, area: Area = HOME_MARKET, count: int = 10
) -> DataFrame:
    """All of `within_area`, with the closest ones flagged `is_nearest` and the number of all as `n_within`."""
    inside = filter_within_area(profiles, area)
    flagged = with_top_flag(
        inside,
        ["distance_metres", "household_key"],
        count,
        "household_key",
        "is_nearest",
    )
    return flagged.withColumn("n_within", row_count(inside))


def local_overdue(
    profiles: DataFrame,
    area: Area = HOME_MARKET,
    days: int = 20,
    spend_above: float = 500,
    count: int = 10,
) -> DataFrame:
    """The nearest of the good customers in the area who have stayed away for `days`."""
    away = profiles.filter((F.col(_RECENCY) >= days) & (F.col(_SPEND) > spend_above))
    return _top_n_with_total(filter_within_area(away, area), "distance_metres", count)


def standard_audiences(
    profiles: DataFrame, area: Area = HOME_MARKET
) -> dict[str, Column]:
    """The four ready-made audiences as conditions on a profile. This computes the buyers' median spend."""
    buyers = profiles.filter(F.col(_TRIPS) > 0).select(_SPEND)
    (median_spend,) = compute_quantiles(buyers, ["lifetime_spend"], MEDIAN).first()
    segment = F.col("rfm_segment")
    absence = F.col(_RECENCY)
    is_local = _distance_metres(area) <= area.radius_metres
    return {
        "Win-back": (segment == "At Risk") & is_local & (absence >= 30),
        "Loyalty Reward": (segment == "Champions")
        & is_local
        & (F.col(_SPEND) >= median_spend),
        "Basket Upsell": (segment == "Potential")
        & (absence <= 14)
        & (F.col(_BASKET) < 20),
        "Lapsed Loyal": (segment == "Loyal") & (absence >= 14),
    }


def audience_stats(profiles: DataFrame, audiences: Mapping[str, Column]) -> DataFrame:
    """Size and mean behaviour of each audience, empty ones included, in one pass over the profiles."""
    means = {"avg_spend": _SPEND, "avg_days_absent": _RECENCY, "avg_trips": _TRIPS}
    flagged = profiles.select(
        "financial_metrics", F.array(*audiences.values()).alias("is_member")
    )
    rows = [
        F.struct(
            F.lit(audience).alias("audience"),
            F.count_if(F.col("is_member")[index]).alias("n_households"),
            *[
                mean(F.when(F.col("is_member")[index], F.col(field))).alias(name)
                for name, field in means.items()
            ],
        )
        for index, audience in enumerate(audiences)
    ]
    return flagged.agg(F.array(*rows).alias("audiences")).select(F.inline("audiences"))
