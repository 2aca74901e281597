"""Parsing and cleaning of the four campaign files, and joins between the cleaned tables.

An *assignment* records that a household was sent a campaign. An *event* adds the campaign's type and window to it.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import alias_columns
from tillwise.functions.exact import percent
from tillwise.functions.parsing import coupon_code, whole_number
from tillwise.operators.integrity import filter_valid_rows
from tillwise.operators.merge import first_per_key
from tillwise.operators.ordering import row_count

CAMPAIGN_TYPES = ("TypeA", "TypeB", "TypeC")


def _parse_integer(raw: DataFrame, name: str, data_type: str = "long") -> Column:
    """Parse a string column as an integer, or cast it if it is already typed."""
    return (
        whole_number(name, data_type)
        if dict(raw.dtypes)[name] == "string"
        else F.col(name).cast(data_type)
    )


@dataclass(frozen=True)
class KeyFile:
    """A source file containing only key columns, and the cleaned table of the same name."""

    name: str
    columns: tuple[str, ...]

    def values(self, raw: DataFrame) -> dict[str, Column]:
        """Map each output column to its parsing expression over `raw`. Unparseable values become null."""
        return {name: self._value(raw, name) for name in self.columns}

    def own_parents(self, parents: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return {key: parent for key, parent in parents.items() if key in self.columns}

    def clean(self, raw: DataFrame, **parents: DataFrame) -> DataFrame:
        """Return distinct parseable rows with valid foreign keys. `parents` maps key columns to parent tables."""
        return filter_valid_rows(
            raw.select(*alias_columns(self.values(raw))), self.own_parents(parents)
        )

    @staticmethod
    def _value(raw: DataFrame, name: str) -> Column:
        if name == "coupon_upc":
            return coupon_code(name)
        return _parse_integer(
            raw,
            "campaign" if name == "campaign_id" else name,
            "int" if name == "day" else "long",
        )


ASSIGNMENTS = KeyFile("campaign_table", ("household_key", "campaign_id"))
COUPONS = KeyFile("coupon", ("campaign_id", "coupon_upc", "product_id"))
REDEMPTIONS = KeyFile(
    "coupon_redempt", ("household_key", "day", "coupon_upc", "campaign_id")
)

_COUPON_KEY = ["campaign_id", "coupon_upc"]


def parse_campaigns(raw: DataFrame, *extra_cols: Column) -> DataFrame:
    """Rename and cast the raw campaign columns without dropping rows, and append any `extra_cols`."""
    return raw.select(
        _parse_integer(raw, "campaign").alias("campaign_id"),
        F.col("description").alias("campaign_type"),
        _parse_integer(raw, "start_day", "int").alias("start_day"),
        _parse_integer(raw, "end_day", "int").alias("end_day"),
        _parse_integer(raw, "line_no").alias("line_no"),
        *extra_cols,
    )


def clean_campaigns(raw: DataFrame) -> DataFrame:
    """Deduplicate campaigns, keeping the first line per ID. Unexpected types and invalid windows are left unchanged."""
    parsed = parse_campaigns(raw).filter(F.col("campaign_id").isNotNull())
    return first_per_key(parsed, ["campaign_id"], ["line_no"]).drop("line_no")


def duration_days() -> Column:
    """Return the campaign duration, including both the start and end day."""
    return F.col("end_day") - F.col("start_day") + 1


def build_campaign_events(assignments: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Enrich each household assignment with its campaign's type and window."""
    return assignments.join(campaigns, "campaign_id").select(
        "household_key",
        "campaign_id",
        "campaign_type",
        "start_day",
        "end_day",
        duration_days().alias("campaign_duration_days"),
    )


def build_redemption_fact(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Expand each redemption to one row per eligible product, or one row with a null product if there are none.

    The point-of-sale data does not record the product bought or the discount applied, so `coupon_disc` is null.
    """
    expanded = redemptions.join(coupons, _COUPON_KEY, "left")
    return expanded.select(
        *REDEMPTIONS.columns,
        "product_id",
        F.lit(None).cast("decimal(10,2)").alias("coupon_disc"),
    )


def with_product_count(redemptions: DataFrame, coupons: DataFrame) -> DataFrame:
    """Add `n_products` (products eligible for the coupon) and `n_fact_rows` (rows the redemption expands to).

    A coupon can cover thousands of products, so this counts fact rows without the join fan-out.
    """
    product_counts = coupons.groupBy(*_COUPON_KEY).agg(F.count("*").alias("n_products"))
    with_counts = redemptions.join(product_counts, _COUPON_KEY, "left").fillna(
        0, ["n_products"]
    )
    return with_counts.withColumn("n_fact_rows", F.greatest("n_products", F.lit(1)))


def redemption_counts(
    redemptions: DataFrame, coupons: DataFrame | None = None
) -> DataFrame:
    """Compute `n_redemptions` per household, counting fact rows if `coupons` is given and redemptions otherwise."""
    if coupons is None:
        return redemptions.groupBy("household_key").agg(
            F.count("*").alias("n_redemptions")
        )
    with_counts = with_product_count(redemptions, coupons)
    return with_counts.groupBy("household_key").agg(
        F.sum("n_fact_rows").alias("n_redemptions")
    )


def find_unexpanded_redemptions(
    redemptions: DataFrame, coupons: DataFrame, fact: DataFrame
) -> DataFrame:
    """Return redemptions missing from `fact`, or whose stored product count differs from the coupon's current one."""
    join_keys = list(REDEMPTIONS.columns)
    stored_counts = fact.groupBy(*join_keys).agg(
        F.count("product_id").alias("n_stored")
    )
    joined = with_product_count(redemptions, coupons).join(
        stored_counts, join_keys, "left"
    )
    return joined.filter(~F.col("n_stored").eqNullSafe(F.col("n_products"))).select(
        *join_keys
    )


def redemption_details(
    fact: DataFrame, campaigns: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich the redemption fact table with campaign type, campaign window and product category."""
    return (
        fact.join(campaigns, "campaign_id")
        .join(products, "product_id", "left")
        .select(
            *REDEMPTIONS.columns,
            "product_id",
            "campaign_type",
            F.col("start_day").alias("campaign_start"),
            F.col("end_day").alias("campaign_end"),
            "department",
            "commodity",
        )
    )


def redemption_summary(redemptions: DataFrame, fact: DataFrame) -> DataFrame:
    """Count redemptions, redeeming households, fact rows and redemptions with no matching product per campaign."""
    redemption_totals = redemptions.groupBy("campaign_id").agg(
        F.count("*").alias("n_redemptions"),
        F.count_distinct("household_key").alias("n_households"),
    )
    fact_totals = fact.groupBy("campaign_id").agg(
        F.count("*").alias("n_fact_rows"),
        F.count_if(F.col("product_id").isNull()).alias("n_without_product"),
    )
    return redemption_totals.join(fact_totals, "campaign_id")


def find_unregistered_households(
    households: DataFrame, *sources: DataFrame
) -> DataFrame:
    """Return the household keys that appear in any source but are missing from `households`."""
    source_keys = households.select("household_key").limit(0)
    for source in sources:
        source_keys = source_keys.union(
            source.select(_parse_integer(source, "household_key"))
        )
    return (
        source_keys.dropna().distinct().join(households, "household_key", "left_anti")
    )


def count_campaigns_sent(raw_assignments: DataFrame) -> DataFrame:
    """Compute `n_campaigns` per household from the raw assignments, without validating foreign keys."""
    return (
        ASSIGNMENTS.clean(raw_assignments)
        .groupBy("household_key")
        .agg(F.count("*").alias("n_campaigns"))
    )


def load_summary(
    campaigns: DataFrame,
    assignments: DataFrame,
    coupons: DataFrame,
    redemptions: DataFrame,
    households: DataFrame,
) -> DataFrame:
    """Summarize campaigns, reach, coupons and redemptions per campaign type, with the overall exposure rate."""
    # Wrap the campaign type in a struct to make the join key null-safe.
    keyed_campaigns = campaigns.withColumn("_type", F.struct("campaign_type"))
    summary = keyed_campaigns.groupBy("_type").agg(
        F.count("*").alias("n_campaigns"),
        F.min("start_day").alias("first_start_day"),
        F.max("end_day").alias("last_end_day"),
    )
    n_distinct = F.count_distinct
    for table, count_exprs in (
        (
            assignments,
            {
                "n_campaigns_sent": n_distinct("campaign_id"),
                "n_households": n_distinct("household_key"),
            },
        ),
        (
            coupons,
            {
                "n_coupons": n_distinct("coupon_upc"),
                "n_products": n_distinct("product_id"),
            },
        ),
        (
            redemptions,
            {"n_redeemers": n_distinct("household_key"), "n_redemptions": F.count("*")},
        ),
    ):
        type_counts = (
            table.join(keyed_campaigns, "campaign_id")
            .groupBy("_type")
            .agg(*alias_columns(count_exprs))
        )
        summary = summary.join(type_counts, "_type", "left").fillna(
            0, list(count_exprs)
        )
    exposure = percent(
        row_count(assignments.select("household_key").distinct()), row_count(households)
    )
    return summary.select(
        "_type.campaign_type", *summary.columns[1:], exposure.alias("exposure_pct")
    )
