"""Line item aggregates shared by several steps are computed only once."""

from datetime import UTC, datetime

import pytest

from tests.support import assert_same_table
from tillwise.dataset import Dataset
from tillwise.jobs import metric_store, profile_store
from tillwise.jobs.loaded_data import with_warehouse_tables
from tillwise.jobs.refresh import Refresh
from tillwise.operators import households


@pytest.fixture
def passes(monkeypatch):
    """Record the operator name for each call that aggregates line items by buyer."""
    calls = []

    def spy_on(name: str) -> None:
        operator = getattr(households, name)
        monkeypatch.setattr(
            households, name, lambda *args: calls.append(name) or operator(*args)
        )

    for name in ("visit_totals", "buyer_totals", "lifetime_spend"):
        spy_on(name)
    return calls


def test_features_with_saved_encoding_reuse_profile_metrics(spark, awkward_dir, passes):
    dataset = Dataset(spark, awkward_dir)
    dataset.profiles("metrics")
    encoded_df = dataset.coded_as(Dataset(spark, awkward_dir).encoding)
    assert passes == ["visit_totals"]
    assert_same_table(encoded_df, dataset.features)


def test_refresh_stages_share_one_buyer_aggregation(
    spark, awkward_dir, warehouse, passes
):
    dataset = Dataset(spark, awkward_dir)
    Refresh(dataset, warehouse, datetime(2025, 1, 1, tzinfo=UTC)).run()
    assert passes == ["visit_totals"]
    expected_metrics_df = metric_store.compute_metrics(
        with_warehouse_tables(dataset, warehouse)
    )
    assert_same_table(
        warehouse.read(metric_store.METRICS_TABLE).drop("computed_at"),
        expected_metrics_df,
    )
    segments_df = (
        warehouse.read(profile_store.PROFILES_TABLE)
        .select("household_key", "rfm_segment")
        .dropna()
    )
    registered_rfm_df = dataset.rfm.join(
        dataset.households, "household_key", "left_semi"
    )
    assert_same_table(segments_df, registered_rfm_df.select(segments_df.columns))
