import logging
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.awkward import make_weather_payload
from tests.support import make_input_df, collect_by_key, collect_rows
from tillwise.dataset import Dataset
from tillwise.functions.days import Calendar
from tillwise.jobs import context_tables, metric_store
from tillwise.jobs.refresh import STAGES, Refresh
from tillwise.plans import sql
from tillwise.sources.files import InputFolder
from tillwise.sources.local import create_local_dataframe

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def campaign_files(spark, tmp_path, warehouse):
    """Write campaign CSVs with synthetic data-entry errors and seed the warehouse with their parent tables."""
    files = {
        "campaign_desc": " CAMPAIGN ,Description,START_DAY,END_DAY\n1,TypeA,5,9\n1.0,TypeB,1,2\n2,Odd,,\nx,TypeA,1,2\n",
        "campaign_table": "household_key,campaign\n10,1\n10,1.0\n11,1\n10,3\n,1\n",
        "coupon": "campaign,coupon_upc,product_id\n1,70,1\n1, 070 ,1\n1,70.0,2\n1,70,9\n1,n/a,1\n1,n/a,1\n",
        "coupon_redempt": "household_key,day,coupon_upc,campaign\n10,6,70,1\n10,6,070,1\n10,7,71,1\n11,6,70,1\n",
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_text(text)
    warehouse.replace("dim_households", make_input_df(spark, "dim_households", [(10,)]))
    warehouse.replace(
        "dim_products",
        make_input_df(spark, "dim_products", [{"product_id": 1}, {"product_id": 2}]),
    )
    return InputFolder(spark, str(tmp_path), "csv")


def test_load_calendar_inserts_only_new_days(warehouse):
    assert [
        context_tables.load_calendar(warehouse, Calendar(last_day=days)).count()
        for days in (10, 12)
    ] == [10, 12]
    warehouse.append(
        context_tables.CALENDAR_TABLE, warehouse.read(context_tables.CALENDAR_TABLE)
    )
    with pytest.raises(ValueError, match="more than once"):
        context_tables.load_calendar(warehouse)


def test_invalid_payloads_are_quarantined_and_fallbacks_logged(
    spark, awkward_dir, warehouse, caplog
):
    payloads = Dataset(spark, awkward_dir)["feed_payloads"]
    with caplog.at_level(logging.WARNING, "tillwise"):
        context_tables.load_price_series(payloads, warehouse)
        context_tables.load_weather(payloads, warehouse)
    assert caplog.messages == ["Used the fallback source for cpi_core"]
    assert collect_rows(warehouse.read("quarantine_price_payloads"), "payload_id") == [
        (2,),
        (5,),
        (6,),
    ]
    assert collect_rows(
        warehouse.read("quarantine_weather_payloads"), "payload_id"
    ) == [(12,), (13,), (14,)]


def test_weather_upsert_can_overwrite_reading_with_null(spark, warehouse):
    for days, temperatures in (
        (["2023-01-01", "2023-01-02"], [20, 20]),
        (["2023-01-02"], [None]),
    ):
        body = make_weather_payload(days, temperatures, [0] * len(days))
        payloads = make_input_df(
            spark, "feed_payloads", [(1, "weather", "api", None, body)]
        )
        stored_df = context_tables.load_weather(payloads, warehouse)
    assert collect_rows(stored_df, "day", "temp_max_f", "weather_condition") == [
        (1, 20, "Extreme Cold"),
        (2, None, "Normal"),
    ]


def test_weekly_inflation_upsert_updates_indexes_and_preserves_month(
    spark, awkward_dir, warehouse
):
    weekly_df = context_tables.load_weekly_inflation(
        Dataset(spark, awkward_dir).weekly_inflation, warehouse
    )
    revised_df = weekly_df.withColumns(
        {"month": F.lit(99), "food_inflation": F.lit(None).cast("decimal(8,4)")}
    )
    first_week = collect_by_key(
        context_tables.load_weekly_inflation(revised_df, warehouse), "week_num"
    )[1]
    assert (first_week["month"], first_week["food_inflation"]) == (1, None)


def test_upsert_metrics_preserves_metrics_missing_from_batch(spark, warehouse):
    schema = "section string, metric_name string, metric_value decimal(18,4)"
    initial_df = create_local_dataframe(
        spark, [("s", "a", Decimal(1)), ("s", "b", Decimal(2))], schema
    )
    metric_store.upsert_metrics(initial_df, warehouse, NOON)
    stored_df = metric_store.upsert_metrics(
        create_local_dataframe(spark, [("s", "a", None)], schema), warehouse, NOON
    )
    assert collect_rows(stored_df, "metric_name", "metric_value") == [
        ("a", None),
        ("b", 2),
    ]


def test_refresh_validates_inputs_before_writing(spark, tmp_path, warehouse):
    with pytest.raises(FileNotFoundError):
        Refresh(Dataset(spark, str(tmp_path / "nothing")), warehouse, NOON).run()
    assert not warehouse.root.exists()
