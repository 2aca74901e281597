"""Tests for inference with a saved model bundle and for out-of-time backtesting."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest

from tests.support import (
    assert_same_table,
    collect_by_key,
    make_line_item,
    assign_transaction_ids,
    collect_rows,
    write_inputs,
)
from tillwise.dataset import Dataset
from tillwise.jobs import backtest, modelling, profile_store
from tillwise.jobs.retention_run import run_retention
from tillwise.models import churn, explain
from tillwise.plans.catalog import QUERIES

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)


@pytest.fixture
def save(tmp_path, monkeypatch, bundle):
    """Provide a helper that saves a bundle and returns its path. Remove `churn.train` so retraining fails the test."""
    monkeypatch.delattr(churn, "train")

    def save_bundle(model_bundle, name: str = "bundle") -> str:
        model_bundle.save(str(tmp_path / name))
        return str(tmp_path / name)

    return save_bundle


def test_queries_use_saved_bundle_without_retraining(
    spark, sample, sample_dir, bundle, save
):
    bundle_dir = save(bundle)
    importances_df = QUERIES["churn_feature_importance"](
        spark, sample_dir, bundle_dir=bundle_dir
    )
    assert_same_table(importances_df, bundle.churn.importances(spark))
    shap_df = QUERIES["churn_shap_values"](spark, sample_dir, bundle_dir=bundle_dir)
    assert_same_table(shap_df, explain.shap_values(bundle.churn, sample.features))


def test_retention_run_with_new_bundle_overwrites_all_scores(
    spark, sample, sample_dir, bundle, save, warehouse
):
    zero_threshold_bundle = replace(
        bundle, churn=replace(bundle.churn, version="cautious", threshold=0.0)
    )
    profile_store.write_back_scores(
        modelling.score_buyers(bundle, sample.features), warehouse, NOON
    )
    buyers = collect_by_key(
        run_retention(sample, save(zero_threshold_bundle), warehouse, NOON),
        "household_key",
    )

    assert {(row["model_version"], row["churn_label"]) for row in buyers.values()} == {
        ("cautious", "At Risk")
    }
    shap_pdf = explain.shap_values(bundle.churn, sample.features).toPandas()
    ranked_drivers = shap_pdf.sort_values(
        ["contribution", "feature"], ascending=[False, True]
    ).groupby("household_key")
    assert {
        key: row["top_driver"] for key, row in buyers.items()
    } == ranked_drivers.feature.first().to_dict()
    high_value_keys = {
        key for key, row in buyers.items() if row["clv_segment"] == "High Value"
    }
    assert high_value_keys == {
        key for key, row in buyers.items() if row["high_value_at_risk"]
    }
    assert collect_rows(
        warehouse.read("deployed_audience_sizes"), "high_value_at_risk"
    ) == [(len(high_value_keys),)]
    shortlist_df = QUERIES["high_value_at_risk"](spark, sample_dir, str(warehouse.root))
    assert set(collect_rows(shortlist_df, "n_matching")) == {(len(high_value_keys),)}


def test_bundle_without_value_model_fails_before_any_write(
    sample, bundle, save, warehouse
):
    with pytest.raises(FileNotFoundError, match="value model"):
        run_retention(sample, save(replace(bundle, value=None)), warehouse, NOON)
    assert warehouse.tables() == []


def test_snapshot_features_exclude_data_after_cutoff(spark, tmp_path, bundle):
    visits = [(1, 90), (1, 100), (1, 130), (2, 95), (2, 131), (2, None), (3, 101)]
    data_dir = write_inputs(
        tmp_path,
        fact_transactions=assign_transaction_ids(
            make_line_item(key, basket_id, day, "1.00")
            for basket_id, (key, day) in enumerate(visits)
        ),
        dim_households=[(1,), (2,)],
        campaign_desc=[(1, 1, "TypeA", 100, 120), (2, 2, "TypeB", 101, 120)],
        campaign_table=[(1, 1), (1, 2)],
        coupon_redempt=[(1, 100, "5", 2), (1, 101, "5", 1)],
    )
    snapshot_df = backtest.build_snapshot(
        Dataset(spark, data_dir), 100, bundle.encoding
    )
    columns = (
        "household_key",
        "lifetime_spend",
        "days_since_last_purchase",
        "n_campaigns",
        "n_redemptions",
        "churn",
    )
    assert collect_rows(snapshot_df, *columns) == [
        (1, 2, 0, 1, 1, 0),
        (2, 1, 5, 0, 0, 1),
    ]


def test_backtest_auc_exceeds_minimum(sample):
    auc_by_snapshot = dict(
        set(collect_rows(backtest.run_churn_backtest(sample), "snapshot", "roc_auc"))
    )
    assert auc_by_snapshot.keys() == {"train", "test"} and auc_by_snapshot["test"] > 0.7
