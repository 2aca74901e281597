"""Each streaming query matches its batch equivalent despite out-of-order input and a mid-batch failure."""

import random
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    make_input_table,
    make_line_item,
    assign_transaction_ids,
    collect_rows,
    run_sql,
)
from tillwise.dataset import Dataset
from tillwise.jobs import modelling
from tillwise.operators import campaigns
from tillwise.plans import sql
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import purchases, redemptions, scores
from tillwise.streaming.runner import read_file_stream


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def deliver(spark, awkward_dir, tmp_path, monkeypatch):
    """Run a stream over three batches of randomly ordered rows. The second fails once, just before writing `failing_table`."""

    def run_stream(
        source_table: str, start_query: Callable, failing_table: str
    ) -> None:
        arrow_table = pq.read_table(Path(awkward_dir) / f"{source_table}.parquet")
        shuffled_indices = random.Random(0).sample(
            range(arrow_table.num_rows), arrow_table.num_rows
        )
        landing_dir = tmp_path / "arrivals"
        landing_dir.mkdir()

        def ingest_batch(batch_index: int) -> None:
            pq.write_table(
                arrow_table.take(shuffled_indices[batch_index::3]),
                landing_dir / f"{batch_index}.parquet",
            )
            start_query(
                read_file_stream(spark, str(landing_dir), source_table)
            ).awaitTermination()

        def inject_failure(write_method: Callable) -> Callable:
            def write_or_fail(self, name, *args, **kwargs):
                if name == failing_table:
                    raise OSError("power cut")
                return write_method(self, name, *args, **kwargs)

            return write_or_fail

        ingest_batch(0)
        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for method_name in ("replace", "append", "upsert"):
                patcher.setattr(
                    Warehouse,
                    method_name,
                    inject_failure(getattr(Warehouse, method_name)),
                )
            ingest_batch(1)
        ingest_batch(2)

    return run_stream


def test_weekly_spend(deliver, data, warehouse, awkward_dir):
    deliver(
        "fact_transactions",
        lambda stream_df: purchases.start_weekly_spend(stream_df, warehouse),
        purchases.WEEKLY_SPEND,
    )
    weekly_df = warehouse.read(purchases.WEEKLY_SPEND)
    comparable_df = weekly_df.drop("n_lines")
    assert_same_table(
        comparable_df,
        run_sql(sql.build_statement("weekly_spend"), awkward_dir).select(
            comparable_df.columns
        ),
    )
    assert (
        weekly_df.agg(F.sum("n_lines")).first()[0]
        == data.lines.filter("day BETWEEN 1 AND 711").count()
    )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, data, warehouse, tmp_path
):
    data.lines.write.parquet(str(tmp_path / "arrivals"))
    stream_df = read_file_stream(spark, str(tmp_path / "arrivals"), "fact_transactions")
    query = purchases.start_weekly_spend(stream_df, warehouse)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_household_metrics(deliver, warehouse, awkward_dir):
    table = purchases.HOUSEHOLD_TOTALS
    deliver(
        "fact_transactions",
        lambda stream_df: purchases.start_household_metrics(stream_df, warehouse),
        table,
    )
    assert_same_table(
        purchases.read_household_metrics(warehouse),
        run_sql(sql.build_statement("buyers"), awkward_dir),
    )


@pytest.mark.parametrize("seen", ["baskets", "days"])
def test_household_metrics_recover_from_failure_after_writing_totals(
    deliver, warehouse, awkward_dir, seen
):
    table = f"{purchases.HOUSEHOLD_METRICS}_{seen}"
    deliver(
        "fact_transactions",
        lambda stream_df: purchases.start_household_metrics(stream_df, warehouse),
        table,
    )
    assert_same_table(
        purchases.read_household_metrics(warehouse),
        run_sql(sql.build_statement("buyers"), awkward_dir),
    )


def test_late_data_deduplicates_trips_and_days_without_state_store(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "arrivals"
    landing_dir.mkdir()
    batches = (
        [(1, 10, 5), (1, 90, 6)],
        [(1, 10, None), (2, 10, None)],
        [(1, 90, 5), (1, 3, 4), (2, 10, 5)],
    )
    for batch_index, visits in enumerate(batches):
        line_items = make_input_table(
            "fact_transactions",
            assign_transaction_ids(make_line_item(*visit, "1.00") for visit in visits),
        )
        pq.write_table(line_items, landing_dir / f"{batch_index}.parquet")
    query = purchases.start_household_metrics(
        read_file_stream(spark, str(landing_dir), "fact_transactions", 1), warehouse
    )
    query.awaitTermination()
    columns = "household_key", "lifetime_spend", "total_trips", "distinct_days"
    assert collect_rows(purchases.read_household_metrics(warehouse), *columns) == [
        (1, 5, 3, 3),
        (2, 2, 1, 1),
    ]
    assert query.lastProgress.stateOperators == []


@pytest.mark.parametrize("table", [purchases.EVENT_TOTALS, purchases.CAMPAIGN_LIFT])
def test_campaign_lift(deliver, data, warehouse, awkward_dir, table):
    deliver(
        "fact_transactions",
        lambda stream_df: purchases.start_campaign_lift(
            stream_df, data.events, warehouse
        ),
        table,
    )
    expected_sql = f"""
        SELECT campaign_id, campaign_type, count(*), sum(pre_trips), sum(dur_trips), sum(pre_spend), sum(dur_spend),
               round(avg(d_spend)::DECIMAL(38, 9), 2)
        FROM ({sql.build_statement("campaign_windows")})
        GROUP BY ALL
    """
    assert collect_rows(warehouse.read(purchases.CAMPAIGN_LIFT)) == collect_rows(
        run_sql(expected_sql, awkward_dir)
    )


def test_latest_scores(spark, deliver, data, bundle, warehouse):
    deliver(
        "scoring_requests",
        lambda stream_df: scores.start_score_sync(stream_df, bundle, warehouse),
        scores.SCORE_TOTALS_TABLE,
    )
    batch_results_df = modelling.score_requests(
        bundle, data["scoring_requests"], Warehouse(spark)
    )
    household_window = Window.partitionBy("household_key")
    ranked_df = batch_results_df.filter(
        "status = 'scored' AND household_key IS NOT NULL"
    ).withColumns(
        {
            "n_scored": F.count("*").over(household_window),
            "age": F.row_number().over(
                household_window.orderBy(
                    F.desc_nulls_last("received_at"), F.desc("request_id")
                )
            ),
        }
    )
    latest_df = scores.read_latest_scores(warehouse)
    assert_same_table(latest_df, ranked_df.filter("age = 1").select(*latest_df.columns))
    rejected_df = warehouse.read(scores.QUARANTINE)
    assert_same_table(
        rejected_df,
        batch_results_df.filter("status != 'scored'").select(*rejected_df.columns),
    )
    trailing_content_df = data["scoring_requests"].filter(
        F.col("features").rlike(r"\}.")
    )
    assert set(
        collect_rows(
            trailing_content_df.join(rejected_df, "request_id", "left").select("status")
        )
    ) == {("malformed",)}
