"""Streaming ingestion that cleans coupon redemptions and expands them into fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.concurrency import map_concurrently
from tillwise.jobs.campaign_tables import (
    REDEMPTION_FACT,
    accepted_rows,
    check_rows,
    expand_evenly,
    rejected_rows,
)
from tillwise.operators.campaigns import REDEMPTIONS
from tillwise.sources.scratch import materialize, materialized
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import append_batch_once, start

QUARANTINE_TABLE = f"quarantine_{REDEMPTIONS.name}"


def start_redemption_ingest(
    raw_stream: DataFrame,
    campaigns: DataFrame,
    households: DataFrame,
    coupons: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Stream new redemptions and their fact rows into the batch load's tables. The static inputs are read once.

    Rows are deduplicated against the redemptions table, so the stream also skips those written by a batch load.
    That table is written last so that, until then, a replayed batch identifies the same redemptions as new.
    """
    campaigns, households, coupons = map_concurrently(
        warehouse.spark, materialize, (campaigns, households, coupons)
    )
    parent_tables = {"campaign_id": campaigns, "household_key": households}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            check_rows(REDEMPTIONS, batch_df, parent_tables)
        ) as validated_df:
            append_batch_once(
                warehouse, QUARANTINE_TABLE, rejected_rows(validated_df), batch_id
            )
            unseen_df = warehouse.not_stored(
                REDEMPTIONS.name, accepted_rows(REDEMPTIONS, validated_df), rising="day"
            )
            with materialized(unseen_df) as new_redemptions:
                append_batch_once(
                    warehouse,
                    REDEMPTION_FACT,
                    expand_evenly(new_redemptions, coupons),
                    batch_id,
                )
                append_batch_once(
                    warehouse, REDEMPTIONS.name, new_redemptions, batch_id
                )

    return start(
        raw_stream, REDEMPTIONS.name, process_batch, warehouse, trigger_interval
    )
