"""Build, enrich and audit the household profiles table."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.dataset import PROFILE_SECTIONS, Dataset
from tillwise.operators import households, profiles, quality
from tillwise.sources.scratch import materialize
from tillwise.sources.warehouse import MergeCounts, Warehouse

logger = logging.getLogger(__name__)

PROFILES_TABLE = "household_profiles"

_MERGE_KEY = ["profile_id"]
# A rebuild has no new data for these fields, so existing profiles keep their stored values.
_PRESERVED_ON_REBUILD = (
    "created_at",
    "rfm_segment",
    "rfm_scores",
    "ml_scores",
    "exog_context",
)


@dataclass(frozen=True)
class BuildReport:
    """Row counts for a profile build. `errors` counts household rows skipped because their key is null."""

    households: int
    written: MergeCounts
    errors: int


def build_profiles(data: Dataset, warehouse: Warehouse, as_of: datetime) -> BuildReport:
    """Build a profile for every registered household and upsert it into the profiles table.

    Rebuilt fields are overwritten in full; fields set only by downstream enrichment are preserved. Raises ValueError
    if there are no purchase lines, since running would wipe the metrics of every stored profile.
    """
    if data.lines.isEmpty():
        raise ValueError("There are no purchase lines; no profiles were published")
    built_profiles = profiles.with_profile_metadata(
        data.profiles(*PROFILE_SECTIONS), as_of
    ).dropna(subset=_MERGE_KEY)
    update_columns = [
        name for name in built_profiles.columns if name not in _PRESERVED_ON_REBUILD
    ]
    merge_counts = warehouse.upsert(
        PROFILES_TABLE,
        built_profiles,
        _MERGE_KEY,
        update_columns,
        stamps=["updated_at"],
    )
    n_households = data.households.count()
    report = BuildReport(
        n_households,
        merge_counts,
        n_households - merge_counts.matched - merge_counts.inserted,
    )
    logger.info("Profile build: %s", report)
    return report


def read_registered_profiles(warehouse: Warehouse) -> DataFrame:
    """Read the profiles of registered households, excluding score-only profiles of unregistered buyers."""
    return warehouse.read(PROFILES_TABLE).filter(F.col("etl_version").isNotNull())


def _merge_profile_fields(
    warehouse: Warehouse, fields: DataFrame, as_of: datetime, insert: bool = False
) -> MergeCounts:
    updates = fields.withColumns(
        {"profile_id": profiles.profile_id(), "updated_at": F.lit(as_of)}
    )
    merge_source = profiles.conform_to_profile_schema(
        updates.withColumn("created_at", F.lit(as_of))
    )
    merge_counts = warehouse.upsert(
        PROFILES_TABLE,
        merge_source,
        _MERGE_KEY,
        updates.columns,
        insert,
        stamps=["updated_at"],
    )
    logger.info(
        "Profile update of %s: %s",
        ", ".join(fields.drop("household_key").columns),
        merge_counts,
    )
    return merge_counts


def resume_enrichment(
    lines: DataFrame,
    redemption_counts: DataFrame,
    warehouse: Warehouse,
    as_of: datetime,
) -> DataFrame:
    """Backfill financial metrics for profiles whose lifetime spend is still 0, and return their household keys."""
    pending_profiles = warehouse.read(PROFILES_TABLE).filter(
        F.col("financial_metrics.lifetime_spend") == 0
    )
    pending_keys = materialize(pending_profiles.select("household_key"))
    pending_lines = households.filter_lines_by_household(lines, pending_keys)
    metrics = households.household_metrics(
        pending_lines, redemption_counts, households.latest_day(lines)
    )
    updates = metrics.select(
        "household_key", profiles.financial_metrics(metrics).alias("financial_metrics")
    )
    n_updated = _merge_profile_fields(warehouse, updates, as_of).matched
    logger.info(
        "%d profiles were pending and %d were updated", pending_keys.count(), n_updated
    )
    return pending_keys


def write_back_rfm(
    rfm: DataFrame, warehouse: Warehouse, as_of: datetime
) -> MergeCounts:
    """Update each existing buyer profile's RFM segment and scores, and add the segment to its labels. Never inserts."""
    profiles_with_rfm = profiles.with_rfm(
        warehouse.read(PROFILES_TABLE).select("household_key", "segments"), rfm
    )
    return _merge_profile_fields(
        warehouse, profiles_with_rfm.filter(F.col("rfm_segment").isNotNull()), as_of
    )


def write_back_scores(
    scored_buyers: DataFrame, warehouse: Warehouse, as_of: datetime
) -> MergeCounts:
    """Upsert each scored household's model scores and exogenous context, inserting a profile if none exists."""
    return _merge_profile_fields(
        warehouse,
        profiles.nest_score_fields(scored_buyers.withColumn("scored_at", F.lit(as_of))),
        as_of,
        insert=True,
    )


def audit_profiles(registered_households: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return health checks for the stored profiles, and record missing required fields in `profile_field_coverage`."""
    stored_profiles = warehouse.read(PROFILES_TABLE)
    coverage = warehouse.replace(
        "profile_field_coverage", quality.profile_field_coverage(stored_profiles)
    )
    for field, _, n_missing in coverage.filter(F.col("n_missing") > 0).collect():
        logger.warning("%d profiles lack %s", n_missing, field)
    return quality.compute_profile_health(stored_profiles, registered_households)
