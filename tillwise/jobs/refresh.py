"""Run all loads, the profile build and the metric store update as a resumable full refresh."""

import logging
from dataclasses import dataclass, replace
from datetime import datetime
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.jobs import (
    campaign_tables,
    context_tables,
    metric_store,
    profile_store,
    star_schema,
)
from tillwise.jobs.loaded_data import with_warehouse_tables
from tillwise.operators.quality import row_counts
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

STAGE_LOG_TABLE = "refresh_stages"
INPUTS = (*star_schema.INPUTS, *campaign_tables.INPUTS, "feed_payloads")

# Stages within a group run concurrently and depend only on stages in earlier groups.
STAGE_GROUPS = (
    ("warehouse_load",),
    ("campaign_ingest",),
    ("calendar_load", "macro_weekly_load", "weather_daily_load", "profile_build"),
    ("profile_rfm_writeback", "metrics_mart_refresh"),
)
STAGES = tuple(stage for group in STAGE_GROUPS for stage in group)
_STAGES_USING_BUYER_TOTALS = {
    "profile_build",
    "profile_rfm_writeback",
    "metrics_mart_refresh",
}

_STAGE_LOG_LOCK = Lock()


@dataclass(frozen=True)
class Refresh:
    """A warehouse refresh from one input batch. Profiles and metrics cover all data loaded so far.

    Completed stages are logged under `run_id`. Rerunning with the same ID resumes from the first incomplete stage;
    a new ID, such as the batch date, runs every stage. All stages are safe to retry, so an interrupted stage is
    simply rerun. Each stage method returns the DataFrame whose row count is recorded in the stage log.
    """

    data: Dataset
    warehouse: Warehouse
    as_of: datetime
    run_id: str = "initial"

    def run(self, stop_after: str | None = None) -> DataFrame:
        """Run the pending stages, stopping after the group that contains `stop_after` if given.

        Returns `n_rows` and `times_run` for each stage completed under this `run_id`.
        """
        self.data.inputs.require(*INPUTS)
        completed_stages = (
            {row.stage for row in self._log().collect()}
            if self.warehouse.exists(STAGE_LOG_TABLE)
            else set()
        )
        with scratch_scope(self.data.spark):
            runner = self
            for group in STAGE_GROUPS:
                pending_stages = [
                    stage for stage in group if stage not in completed_stages
                ]
                if runner is self and _STAGES_USING_BUYER_TOTALS.intersection(
                    pending_stages
                ):
                    runner = self._with_buyer_totals()
                map_concurrently(self.data.spark, runner._run_stage, pending_stages)
                if stop_after in group:
                    break
        tables = {name: self.warehouse.read(name) for name in self.warehouse.tables()}
        for table, n_rows in row_counts(tables).collect():
            logger.info("%s holds %d rows", table, n_rows)
        return (
            self._log()
            .groupBy("stage")
            .agg(
                F.max("n_rows").alias("n_rows"),
                F.count("*").cast("int").alias("times_run"),
            )
        )

    def warehouse_load(self) -> DataFrame:
        star_schema.load_star_schema(
            self.data.inputs, self.warehouse, self.data.calendar
        )
        return self.warehouse.read(star_schema.FACT)

    def campaign_ingest(self) -> DataFrame:
        campaign_tables.load_campaign_files(self.data.inputs, self.warehouse)
        return self.warehouse.read(campaign_tables.REDEMPTION_FACT)

    def calendar_load(self) -> DataFrame:
        return context_tables.load_calendar(self.warehouse, self.data.calendar)

    def macro_weekly_load(self) -> DataFrame:
        return context_tables.load_weekly_inflation(
            self.data.weekly_inflation, self.warehouse
        )

    def weather_daily_load(self) -> DataFrame:
        return context_tables.load_weather(
            self.data["feed_payloads"], self.warehouse, self.data.calendar
        )

    def profile_build(self) -> DataFrame:
        profile_store.build_profiles(self._loaded(), self.warehouse, self.as_of)
        return self.warehouse.read(profile_store.PROFILES_TABLE)

    def profile_rfm_writeback(self) -> DataFrame:
        profile_store.write_back_rfm(self._loaded().rfm, self.warehouse, self.as_of)
        return self.warehouse.read(profile_store.PROFILES_TABLE).filter(
            F.col("rfm_segment").isNotNull()
        )

    def metrics_mart_refresh(self) -> DataFrame:
        return metric_store.upsert_metrics(
            metric_store.compute_metrics(self._loaded()), self.warehouse, self.as_of
        )

    def _loaded(self) -> Dataset:
        return with_warehouse_tables(self.data, self.warehouse)

    def _with_buyer_totals(self) -> "Refresh":
        """Return a copy with the loaded lines aggregated per buyer once, for reuse by all downstream stages."""
        metrics = self._loaded().metrics
        buyers = metrics.drop(
            "distinct_days",
            "avg_inter_purchase_days",
            "n_redemptions",
            "coupon_redemption_rate",
        )
        spend = metrics.select("household_key", "lifetime_spend")
        return replace(
            self, data=self.data.replacing(metrics=metrics, buyers=buyers, spend=spend)
        )

    def _log(self) -> DataFrame:
        return self.warehouse.read(STAGE_LOG_TABLE).filter(
            F.col("run_id") == self.run_id
        )

    def _run_stage(self, stage: str) -> None:
        with scratch_scope(self.data.spark):
            stage_output = getattr(self, stage)()
        log_entry = stage_output.agg(
            F.lit(self.run_id).alias("run_id"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("n_rows"),
            F.current_timestamp().alias("finished_at"),
        )
        with _STAGE_LOG_LOCK:
            self.warehouse.append(STAGE_LOG_TABLE, log_entry)
        logger.info("Finished stage %s", stage)
