"""Input tables for one retail chain, and the derived tables shared across analyses."""

import logging
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.concurrency import run_concurrently
from tillwise.functions.days import DEFAULT_CALENDAR, Calendar
from tillwise.models import encoding, features, split
from tillwise.operators import (
    campaigns,
    context,
    households,
    inflation,
    lift,
    pricing,
    profiles,
    segments,
    weather,
)
from tillwise.sources.files import InputFolder
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import INPUT_SCHEMAS
from tillwise.sources.scratch import materialize

logger = logging.getLogger(__name__)

# Optional so that a chain with no campaigns or household labels can still be analysed.
OPTIONAL_TABLES = (
    "household_labels",
    "campaign_desc",
    "campaign_table",
    "coupon",
    "coupon_redempt",
)
PROFILE_SECTIONS = (
    "demographics",
    "metrics",
    "labels",
    "categories",
    "recent",
    "campaigns",
    "store",
)


class Dataset:
    """Provides the tables in an input folder and the tables derived from them.

    Tables are loaded lazily. Frequently reused derived tables are materialized in the scratch folder on first access,
    so analyses that share a Dataset do not recompute them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        calendar: Calendar = DEFAULT_CALENDAR,
    ) -> None:
        self.spark = spark
        self.inputs = InputFolder(spark, path, file_format)
        self.calendar = calendar
        # Reference day for recency. None means the latest day in `lines`.
        self.as_of_day: Column | None = None
        self._given: dict[str, DataFrame | Column] = {}

    @classmethod
    def of(
        cls, inputs: InputFolder, calendar: Calendar = DEFAULT_CALENDAR
    ) -> "Dataset":
        """Create a Dataset from a preconfigured InputFolder."""
        dataset = cls(inputs.spark, inputs.path, calendar=calendar)
        dataset.inputs = inputs
        return dataset

    def __getitem__(self, table: str) -> DataFrame:
        """Read a raw input table. A missing optional table is treated as empty."""
        if table in OPTIONAL_TABLES and not self.inputs.exists(table):
            logger.warning(
                "%s is absent and counts as empty", self.inputs.path_of(table)
            )
            return create_local_dataframe(self.spark, [], INPUT_SCHEMAS[table])
        return self.inputs.read(table)

    def replacing(self, **overrides: DataFrame | Column) -> "Dataset":
        """Return a new Dataset on the same folder with attributes overridden. Derived tables use the overrides."""
        dataset = Dataset.of(self.inputs, self.calendar)
        dataset._given = {**self._given, **overrides}
        vars(dataset).update(dataset._given)
        return dataset

    def narrowed_to(self, keys_df: DataFrame) -> "Dataset":
        """Return a Dataset filtered to the given households, for building their profiles. Not valid for rankings."""
        subset_df = materialize(
            self.households.join(
                keys_df.select("household_key").distinct(), "household_key"
            )
        )
        lines_df = households.filter_lines_by_household(self.lines, subset_df)
        return self.replacing(
            households=subset_df,
            lines=lines_df,
            as_of_day=households.latest_day(self.lines),
        )

    def known_on(self, day: int) -> "Dataset":
        """Return a point-in-time Dataset: purchases and redemptions made, and campaigns started, on or before `day`."""
        lines_df, redemptions_df = (
            df.filter(F.col("day") <= day) for df in (self.lines, self.redemptions)
        )
        return self.replacing(
            lines=lines_df,
            redemptions=redemptions_df,
            events=self.events.filter(F.col("start_day") <= day),
        )

    @cached_property
    def lines(self) -> DataFrame:
        return self.inputs.read_columnar("fact_transactions")

    @cached_property
    def households(self) -> DataFrame:
        return self["dim_households"]

    @cached_property
    def demographics(self) -> DataFrame:
        return self["dim_demographics"]

    @cached_property
    def products(self) -> DataFrame:
        return self["dim_products"]

    @cached_property
    def stores(self) -> DataFrame:
        return self["dim_stores"]

    @cached_property
    def campaigns(self) -> DataFrame:
        return campaigns.clean_campaigns(self["campaign_desc"])

    @cached_property
    def assignments(self) -> DataFrame:
        raw_df = self["campaign_table"]
        return campaigns.ASSIGNMENTS.clean(
            raw_df, campaign_id=self.campaigns, household_key=self.households
        )

    @cached_property
    def coupons(self) -> DataFrame:
        return campaigns.COUPONS.clean(
            self["coupon"], campaign_id=self.campaigns, product_id=self.products
        )

    @cached_property
    def redemptions(self) -> DataFrame:
        raw_df = self["coupon_redempt"]
        return campaigns.REDEMPTIONS.clean(
            raw_df, campaign_id=self.campaigns, household_key=self.households
        )

    @cached_property
    def events(self) -> DataFrame:
        return campaigns.build_campaign_events(self.assignments, self.campaigns)

    @cached_property
    def redemption_counts(self) -> DataFrame:
        return campaigns.redemption_counts(self.redemptions, self.coupons)

    @cached_property
    def campaign_windows(self) -> DataFrame:
        return lift.campaign_windows(self.lines, self.events)

    @cached_property
    def spend(self) -> DataFrame:
        return households.lifetime_spend(self.lines)

    @cached_property
    def buyers(self) -> DataFrame:
        return households.buyer_totals(self.lines, self.as_of_day)

    @cached_property
    def _bounded_metrics(self) -> DataFrame:
        return households.household_metrics(
            self.lines, self.redemption_counts, self.as_of_day, households.RECENT_LINES
        )

    @cached_property
    def metrics(self) -> DataFrame:
        return self._bounded_metrics.drop(
            households.recent_cutoff_column(households.RECENT_LINES)
        )

    def _recent_lines(self) -> DataFrame:
        """Return recent transactions, using already materialized metrics, if any, to prune lines before ranking."""
        totals_df = (
            vars(self).get("_bounded_metrics") if self.as_of_day is None else None
        )
        return households.recent_transactions(
            self.lines, households.RECENT_LINES, totals_df
        )

    @cached_property
    def top_categories(self) -> DataFrame:
        return households.top_categories(self.lines, self.products)

    @cached_property
    def rfm(self) -> DataFrame:
        """`buyers` with their RFM scores and segment."""
        return segments.rfm_segments(self.buyers)

    @cached_property
    def calendar_table(self) -> DataFrame:
        return self.calendar.table(self.spark)

    @cached_property
    def weekly_inflation(self) -> DataFrame:
        series_df = inflation.price_series(self["feed_payloads"])
        return inflation.weekly_indexes(
            inflation.daily_indexes(series_df, self.calendar_table)
        )

    @cached_property
    def weather(self) -> DataFrame:
        return weather.build_daily_weather(self["feed_payloads"], self.calendar)

    @cached_property
    def daily_context(self) -> DataFrame:
        return context.daily_context(
            self.calendar_table, self.weekly_inflation, self.weather
        )

    @cached_property
    def trailing_context(self) -> DataFrame:
        return context.trailing_context(self.lines, self.daily_context)

    @cached_property
    def commodity_sales(self) -> DataFrame:
        return pricing.commodity_sales(self.lines, self.products)

    def tiered_lines(self, method: pricing.TierMethod) -> DataFrame:
        tiers_df = pricing.price_tiers(self.commodity_sales, method)
        return pricing.tiered_lines(self.lines, self.products, tiers_df, self.calendar)

    @cached_property
    def panel(self) -> DataFrame:
        """The household-by-week panel with its covariates."""
        panel_df = pricing.household_week_panel(
            self.tiered_lines(pricing.BY_LINES), self.calendar
        )
        return pricing.with_covariates(
            panel_df, self.weekly_inflation, self.demographics
        )

    @cached_property
    def encoding(self) -> DataFrame:
        source_df = vars(self).get("_bounded_metrics", self.lines)
        buyer_keys_df = (
            households.filter_loyalty_lines(source_df)
            .select("household_key")
            .distinct()
        )
        return materialize(encoding.fit_encoding(buyer_keys_df, self.demographics))

    @cached_property
    def features(self) -> DataFrame:
        def build_rfm_and_encoding() -> list[DataFrame]:
            # Compute the metrics first so the encoding can reuse their buyer keys instead of rescanning the lines.
            metrics_df = self.metrics
            return run_concurrently(
                self.spark,
                lambda: segments.rfm_segments(metrics_df),
                lambda: self.encoding,
            )

        (rfm_df, encoding_df), context_df, events_df = run_concurrently(
            self.spark,
            build_rfm_and_encoding,
            lambda: materialize(self.trailing_context),
            lambda: materialize(self.events.select("household_key", "campaign_type")),
        )
        return materialize(
            features.household_features(
                rfm_df, events_df, context_df, self.demographics, encoding_df
            )
        )

    def coded_as(self, encoding_df: DataFrame) -> DataFrame:
        """Return `features` using a fitted model's demographic encoding. Reuses metrics if already computed."""
        if vars(self).get("encoding") is encoding_df:
            return self.features
        cached_tables = {"metrics": self.metrics} if "metrics" in vars(self) else {}
        return self.replacing(encoding=encoding_df, **cached_tables).features

    @cached_property
    def split(self) -> DataFrame:
        """`features` with a stratified train/test split."""
        return split.stratified_split(self.features)

    def profiles(self, *sections: str) -> DataFrame:
        """Build profiles for registered households, computing only the requested sections.

        In addition to `PROFILE_SECTIONS`, there are two cheaper alternatives to "metrics": "totals" includes spend,
        trips, basket value and recency, and "rfm" adds the RFM segment to those.
        """
        transforms = {
            "demographics": lambda df: profiles.with_demographics(
                df, self.demographics
            ),
            "metrics": lambda df: profiles.with_financial_metrics(df, self.metrics),
            "totals": lambda df: profiles.with_financial_metrics(df, self.buyers),
            "rfm": lambda df: profiles.with_rfm(
                profiles.with_financial_metrics(df, self.rfm), self.rfm
            ),
            "labels": lambda df: profiles.with_labels(df, self["household_labels"]),
            "categories": lambda df: profiles.with_categories(df, self.top_categories),
            "recent": lambda df: profiles.with_recent_transactions(
                df, self._recent_lines()
            ),
            "campaigns": lambda df: profiles.with_campaigns(df, self.events),
            "store": lambda df: profiles.with_store(df, self.lines, self.stores),
        }
        profiles_df = self.households
        for section in sections:
            profiles_df = transforms[section](profiles_df)
        return profiles_df
