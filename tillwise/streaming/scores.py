"""Streaming inference on scoring requests using pre-trained models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillwise.concurrency import run_concurrently
from tillwise.models import requests
from tillwise.models.bundle import Bundle
from tillwise.operators.merge import union_by_name
from tillwise.sources.scratch import materialized
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming.runner import (
    upsert_running_totals,
    add_up,
    append_batch_once,
    deduplicate_keys,
    start,
)

LATEST_SCORES = "live_churn_scores"
QUARANTINE = "quarantine_scoring_requests"
SCORE_TOTALS_TABLE = f"{LATEST_SCORES}_totals"

_RESULT_COLUMNS = ("churn_risk_score", "churn_label", "clv_segment", "model_version")


def start_score_sync(
    request_stream: DataFrame,
    bundle: Bundle,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each household's latest score and scored request count. See `read_latest_scores`."""
    # Only request IDs are kept in state. Full requests are unioned with the new IDs, then joined to them in each batch.
    new_ids = deduplicate_keys(request_stream, ["request_id"]).withColumnRenamed(
        "request_id", "new_id"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(batch_df) as incoming_df, materialized(
            _get_new_requests(incoming_df, bundle)
        ) as validated_df:
            run_concurrently(
                batch_df.sparkSession,
                lambda: append_batch_once(
                    warehouse,
                    QUARANTINE,
                    requests.get_rejected_requests(validated_df),
                    batch_id,
                ),
                lambda: _upsert_latest_scores(
                    requests.score(validated_df, bundle), warehouse, batch_id
                ),
            )

    return start(
        union_by_name([request_stream, new_ids]),
        LATEST_SCORES,
        process_batch,
        warehouse,
        trigger_interval,
    )


def read_latest_scores(warehouse: Warehouse) -> DataFrame:
    """Return each household's latest scored request by `received_at`, along with `n_scored`."""
    return warehouse.read(SCORE_TOTALS_TABLE).select(
        "household_key", "n_scored", "latest.*"
    )


def _get_new_requests(batch_df: DataFrame, bundle: Bundle) -> DataFrame:
    """Validate the batch's requests and return those whose IDs did not appear in an earlier batch."""
    new_ids = batch_df.select(F.col("new_id").alias("request_id"))
    validated_df = requests.validate_requests(
        batch_df.filter(F.col("request_id").isNotNull()), bundle
    )
    return validated_df.join(new_ids.dropna(), "request_id")


def _upsert_latest_scores(
    scored_df: DataFrame, warehouse: Warehouse, batch_id: int
) -> None:
    # Structs compare field by field with nulls first, so the max struct is the latest request.
    score_struct = F.struct("received_at", "request_id", *_RESULT_COLUMNS).alias(
        "latest"
    )
    increments = scored_df.dropna(subset="household_key").select(
        "household_key", F.lit(1).alias("n_scored"), score_struct
    )
    combiners = {"n_scored": add_up, "latest": F.max}
    upsert_running_totals(
        warehouse,
        SCORE_TOTALS_TABLE,
        increments,
        ["household_key"],
        combiners,
        batch_id,
    )
