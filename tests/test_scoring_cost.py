"""Churn scoring runs model inference only as often as the result requires."""

from threading import Event

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwise.dataset import Dataset
from tillwise.jobs import modelling
from tillwise.models import churn, evaluation, explain
from tillwise.models.split import stratified_split
from tillwise.operators import segments
from tillwise.plans import churn as plans

FEATURES = ("total_trips", "lifetime_spend", "distinct_days")


@pytest.fixture(scope="module")
def buyers(spark):
    feature_exprs = [f"pmod(hash(id, '{name}'), 50) AS {name}" for name in FEATURES]
    return spark.range(600).selectExpr(
        "id AS household_key", *feature_exprs, "int(id % 3 = 0) AS churn"
    )


@pytest.fixture(scope="module")
def model(buyers):
    return churn.train(
        stratified_split(buyers), FEATURES, churn.BoostingConfig(max_trees=3)
    )


@pytest.fixture
def n_scored(spark, monkeypatch):
    """Stub model inference and return an accumulator that counts the predictions."""
    counter = spark.sparkContext.accumulator(0)
    probability_udf = F.udf(lambda key: counter.add(1) or key % 10 / 10, "double")

    def with_probability(self, df, name="churn_prob"):
        return df.withColumn(name, probability_udf("household_key"))

    monkeypatch.setattr(churn.ChurnModel, "with_probability", with_probability)
    return counter


@pytest.fixture
def data_dir(buyers, model, monkeypatch, tmp_path):
    """Return a data directory, with the feature table patched to `buyers` and training patched to return `model`."""
    rfm_scores = dict.fromkeys(("r_score", "f_score", "m_score"), F.lit(5))
    monkeypatch.setattr(Dataset, "features", buyers.withColumns(rfm_scores))
    monkeypatch.setattr(Dataset, "encoding", None)
    monkeypatch.setattr(churn, "train", lambda split_df: model)
    return str(tmp_path)


def test_explanations_use_at_most_two_lookup_tables_per_tree(spark, model):
    leaves = list(explain.extract_leaves(spark, model))
    batches = [batch for _, batch in explain._batch_leaves(leaves)]
    assert [leaf for batch in batches for leaf in batch] == leaves
    assert len(batches) <= 2 * model.trees.getNumTrees < len(leaves)


def test_feature_ranking_does_not_compute_probabilities(
    buyers, model, warehouse, n_scored
):
    summary_df = modelling.publish_explanations(model, buyers, warehouse)
    assert [row.n_buyers for row in summary_df.collect()] == [600] * 3
    assert n_scored.value == 0


def test_high_value_audience_filters_by_tier_before_scoring(
    spark, buyers, data_dir, n_scored
):
    audience_rows = (
        plans.high_value_at_risk(spark, data_dir).orderBy("list_rank").collect()
    )
    top_tier_keys = [
        row.household_key
        for row in buyers.orderBy(F.desc("lifetime_spend"), "household_key").take(200)
    ]
    at_risk_keys = sorted(
        (key for key in top_tier_keys if key % 10 >= 5),
        key=lambda key: (-(key % 10), key),
    )
    assert [(row.household_key, row.n_matching) for row in audience_rows] == [
        (key, len(at_risk_keys)) for key in at_risk_keys[:10]
    ]
    assert n_scored.value == 200


def test_value_tiering_runs_concurrently_with_training(
    spark, model, data_dir, monkeypatch
):
    tiering_started = Event()
    original_value_tiers = segments.value_tiers

    def fake_train(split_df):
        assert tiering_started.wait(20)
        return model

    monkeypatch.setattr(
        segments,
        "value_tiers",
        lambda df: tiering_started.set() or original_value_tiers(df),
    )
    monkeypatch.setattr(churn, "train", fake_train)
    assert plans.retention_audiences(spark, data_dir).count() == 2 * 600


def test_holdout_curve_filters_materialized_scores_without_rescoring(
    spark, data_dir, monkeypatch
):
    captured_dfs = []
    original_curve = evaluation.threshold_curve
    monkeypatch.setattr(
        evaluation,
        "threshold_curve",
        lambda scored_df: captured_dfs.append(scored_df) or original_curve(scored_df),
    )
    min_threshold_row = (
        plans.churn_holdout_curve(spark, data_dir).orderBy("threshold").first()
    )
    assert (min_threshold_row.true_positives, min_threshold_row.false_positives) == (
        50,
        100,
    )
    assert "UDF" not in get_physical_plan(captured_dfs[0].filter("score IS NOT NULL"))
