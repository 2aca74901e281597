import math
import random
from datetime import UTC, datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_table, collect_by_key, collect_rows
from tillwise.jobs import modelling
from tillwise.models import churn, evaluation, explain, features
from tillwise.models.split import stratified_split
from tillwise.operators import segments
from tillwise.sources.local import create_local_dataframe

NOON = datetime(2025, 1, 1, 12, tzinfo=UTC)
TOY_FEATURES = ("a", "b", "c", "constant")


def pairwise_auc(scored_pdf: pd.DataFrame, score_col: str) -> float:
    positives, negatives = (
        scored_pdf[score_col][scored_pdf.churn == label].to_numpy() for label in (1, 0)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def make_toy_buyers_df(spark, size: int, churn_rule):
    rng = random.Random(size)
    feature_values = [
        (rng.random(), rng.choice([None, rng.random()]), float(rng.randrange(3)))
        for _ in range(size)
    ]
    rows = [
        (key, a, b, c, 1.0, int(churn_rule(a, b or 0, c, rng.random())))
        for key, (a, b, c) in enumerate(feature_values)
    ]
    return create_local_dataframe(
        spark,
        rows,
        "household_key long, a double, b double, c double, constant double, churn int",
    )


@pytest.fixture(scope="module")
def toy_split(spark):
    return stratified_split(
        make_toy_buyers_df(
            spark, 3000, lambda a, b, c, noise: abs(a - 0.5) + b * c / 3 > noise
        )
    )


@pytest.fixture(scope="module")
def toy_model(toy_split):
    return churn.train(toy_split, TOY_FEATURES, churn.BoostingConfig(max_trees=4))


def test_stratified_split_is_exact_and_independent_of_partitioning(spark, as_if_large):
    labelled_df = spark.range(1, 91).selectExpr(
        "id AS household_key", "int(id <= 40) AS churn"
    )
    split_df = stratified_split(labelled_df)
    sizes_df = split_df.groupBy("churn", "class_size", "class_test_size", "weight").agg(
        F.count_if(F.col("data_split") == "test"),
        F.count_if(F.col("is_validation") & (F.col("data_split") == "train")),
    )
    assert collect_rows(sizes_df) == [(0, 50, 13, 1.0, 13, 7), (1, 40, 10, 1.2, 10, 6)]
    assert_same_table(stratified_split(labelled_df.repartition(3)), split_df)
    test_churner_keys = [
        key
        for key, split_name in collect_rows(split_df, "household_key", "data_split")
        if split_name == "test" and key <= 40
    ]
    assert max(test_churner_keys) - min(test_churner_keys) > 20
    assert collect_rows(stratified_split(labelled_df, seed=7)) != collect_rows(split_df)


def test_held_out_auc_exceeds_minimum(sample, bundle):
    report_pdf = churn.held_out_report(bundle.churn, sample.split).toPandas()
    assert (
        len(report_pdf) == sample.buyers.count()
        and report_pdf.churn_prob.between(0, 1).all()
    )
    assert report_pdf.test_roc_auc[0] == pytest.approx(
        pairwise_auc(report_pdf[report_pdf.data_split == "test"], "churn_prob")
    )
    assert report_pdf.test_roc_auc[0] > 0.8


def test_model_is_independent_of_test_labels_and_row_order(toy_split, toy_model):
    flipped_label = F.when(F.col("data_split") == "test", 1 - F.col("churn")).otherwise(
        F.col("churn")
    )
    perturbed_df = toy_split.withColumn("churn", flipped_label).repartition(5)
    retrained_model = churn.train(
        perturbed_df, TOY_FEATURES, churn.BoostingConfig(max_trees=4)
    )
    assert toy_model.trees.getNumTrees > 1
    assert_same_table(
        retrained_model.with_probability(toy_split),
        toy_model.with_probability(toy_split),
    )


@pytest.mark.parametrize(("size", "label"), [(1, 0), (40, 0), (40, 1)])
def test_single_class_produces_constant_model(spark, size, label):
    split_df = stratified_split(make_toy_buyers_df(spark, size, lambda *args: label))
    model = churn.train(split_df, TOY_FEATURES)
    ((probability, contribution),) = set(
        collect_rows(explain.shap_values(model, split_df), "churn_prob", "contribution")
    )
    assert round(probability) == label and contribution == 0
    assert set(collect_rows(model.importances(spark), "importance")) == {(0.0,)}


def test_train_rejects_missing_features_and_empty_input(toy_split):
    with pytest.raises(ValueError, match="total_trips"):
        churn.train(toy_split)
    with pytest.raises(ValueError, match="no buyers"):
        churn.train(toy_split.limit(0), TOY_FEATURES)


def test_early_stopping_tolerates_plateaus_until_patience_is_exhausted(
    toy_split, monkeypatch
):
    auc_by_round = [0.6, 0.6, 0.5, 0.7, 0.7, 0.6, 0.8, 0.8, 0.8, 0.7, 0.9, 0.9]
    assert [
        churn.early_stopping_round(auc_by_round, patience) for patience in (2, 3, 4)
    ] == [3, 10, 15]
    monkeypatch.setattr(
        churn, "staged_roc_auc", lambda trees, df: auc_by_round[: trees.getNumTrees]
    )
    early_stopped_model = churn.train(
        toy_split, TOY_FEATURES, churn.BoostingConfig(patience=3)
    )
    assert (
        early_stopped_model.version
        == churn.train(
            toy_split, TOY_FEATURES, churn.BoostingConfig(max_trees=10)
        ).version
    )


def test_staged_auc_matches_truncated_models(toy_split, toy_model):
    validation_df = toy_split.where("is_validation")
    auc_by_round = churn.staged_roc_auc(
        toy_model.trees, churn.with_feature_vector(validation_df, TOY_FEATURES)
    )
    for model in (
        churn.train(toy_split, TOY_FEATURES, churn.BoostingConfig(max_trees=2)),
        toy_model,
    ):
        expected = pairwise_auc(
            model.with_probability(validation_df).toPandas(), "churn_prob"
        )
        assert auc_by_round[model.trees.getNumTrees - 1] == pytest.approx(expected)


def test_mostly_null_feature_does_not_stop_boosting(toy_split):
    sparse_df = toy_split.withColumn(
        "constant", F.when(F.col("household_key") < 12, F.col("churn"))
    )
    assert (
        churn.train(
            sparse_df, TOY_FEATURES, churn.BoostingConfig(max_trees=5)
        ).trees.getNumTrees
        == 5
    )


def test_churner_fit_weight_is_nonzero_under_extreme_class_imbalance(spark):
    split_df = stratified_split(
        spark.range(41).selectExpr("id AS household_key", "int(id > 0) AS churn")
    )
    assert set(collect_rows(split_df, "churn", "weight", "fit_weight")) == {
        (0, 1, 1),
        (1, 0, 0.025),
    }


def test_feature_set_comparison_uses_same_hyperparameters_and_flags_recency_leakage(
    sample, monkeypatch
):
    fitted_models, original_train = [], churn.train
    monkeypatch.setattr(
        churn,
        "train",
        lambda *args: fitted_models.append(model := original_train(*args)) or model,
    )
    comparison = collect_by_key(churn.compare_feature_sets(sample.split), "feature_set")
    param_names = (
        "subsamplingRate",
        "featureSubsetStrategy",
        "maxDepth",
        "stepSize",
        "weightCol",
    )
    param_values = [
        tuple(map(model.trees.getOrDefault, param_names)) for model in fitted_models
    ]
    assert param_values == [(0.8, "0.8", 4, 0.05, "fit_weight")] * 4
    assert all(model.trees.getNumTrees > 30 for model in fitted_models)
    assert {
        name: (row["n_features"], row["leakage_flag"])
        for name, row in comparison.items()
    } == {
        "internal_clean": (21, False),
        "weather_clean": (24, False),
        "internal_leaky": (23, True),
        "all_leaky": (31, True),
    }
    assert (
        comparison["internal_clean"]["roc_auc"] > 0.55
        and comparison["internal_clean"]["auc_gain"] == 0
    )


def test_importances_sum_to_one_and_are_zero_for_constant_features(spark, toy_model):
    importances = collect_by_key(toy_model.importances(spark), "feature")
    assert sum(row["importance"] for row in importances.values()) == pytest.approx(1)
    assert (
        importances["constant"]["importance"],
        importances["constant"]["importance_rank"],
    ) == (0, 4)


def test_shap_values_match_brute_force_shapley_values(
    spark, toy_split, toy_model, tmp_path
):
    toy_model.trees.save(str(tmp_path / "trees"))
    node_rows = spark.read.parquet(f"{tmp_path}/trees/data").collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in node_rows}

    def compute_expected_output(
        tree_id: int, node_id: int, known_features: dict
    ) -> float:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            return node.prediction
        if node.split.featureIndex in known_features:
            left_weight = float(
                known_features[node.split.featureIndex]
                <= node.split.leftCategoriesOrThreshold[0]
            )
        else:
            left_weight = (
                nodes[tree_id, node.leftChild].impurityStats[0] / node.impurityStats[0]
            )
        child_outputs = [
            compute_expected_output(tree_id, child_id, known_features)
            for child_id in (node.leftChild, node.rightChild)
        ]
        return left_weight * child_outputs[0] + (1 - left_weight) * child_outputs[1]

    tree_weights = toy_model.trees.treeWeights

    def compute_log_odds(values: list, subset: tuple) -> float:
        known_features = {
            index: churn.MISSING_VALUE if values[index] is None else values[index]
            for index in subset
        }
        return sum(
            2 * weight * compute_expected_output(tree_id, 0, known_features)
            for tree_id, weight in enumerate(tree_weights)
        )

    shap_by_key = collect_by_key(
        explain.shap_values(toy_model, toy_split.where("household_key < 20")),
        "household_key",
        "feature",
    )
    for household_key in range(20):
        rows = [shap_by_key[household_key, name] for name in TOY_FEATURES]
        values = [row["feature_value"] for row in rows]
        for index, row in enumerate(rows):
            coalitions = [
                subset
                for size in range(4)
                for subset in combinations(set(range(4)) - {index}, size)
            ]
            weighted_marginals = [
                (compute_log_odds(values, (*s, index)) - compute_log_odds(values, s))
                / math.comb(3, len(s))
                / 4
                for s in coalitions
            ]
            assert row["contribution"] == pytest.approx(
                sum(weighted_marginals), abs=1e-9
            )
            assert row["base_value"] == pytest.approx(
                compute_log_odds(values, ()), abs=1e-9
            )


def test_shap_values_reconstruct_each_prediction(sample, bundle, warehouse):
    shap_pdf = explain.shap_values(bundle.churn, sample.features).toPandas()
    buyers_pdf = shap_pdf.groupby("household_key").agg(
        {"contribution": "sum", "base_value": "max", "churn_prob": "max"}
    )
    assert len(shap_pdf) == 24 * sample.buyers.count()
    np.testing.assert_allclose(
        1 / (1 + np.exp(-buyers_pdf.base_value - buyers_pdf.contribution)),
        buyers_pdf.churn_prob,
        rtol=1e-9,
    )

    summary_pdf = (
        modelling.publish_explanations(bundle.churn, sample.features, warehouse)
        .orderBy("driver_rank")
        .toPandas()
    )
    mean_abs_shap = shap_pdf.contribution.abs().groupby(shap_pdf.feature).mean()
    np.testing.assert_allclose(
        summary_pdf.mean_abs_contribution, mean_abs_shap.sort_values(ascending=False)
    )
    top_feature_counts = collect_rows(
        warehouse.read("churn_shap_dependence").groupBy("feature").count()
    )
    assert top_feature_counts == [
        (name, len(buyers_pdf)) for name in sorted(summary_pdf.feature[:4])
    ]


def test_shap_values_repartitions_single_partition_input(toy_split, toy_model):
    shap_df = explain.shap_values(toy_model, toy_split.coalesce(1))
    n_partitions = shap_df.select(F.spark_partition_id()).distinct().count()
    assert n_partitions == toy_split.sparkSession.sparkContext.defaultParallelism


def test_ranking_metrics_and_threshold_curve_match_reference(spark, as_if_large):
    rng = random.Random(3)
    rows = [(rng.randrange(40) / 40, rng.randrange(2)) for _ in range(300)]
    scored_pdf = pd.DataFrame(rows, columns=["score", "churn"])
    scored_df = create_local_dataframe(
        spark, scored_pdf.itertuples(index=False), "score double, churn int"
    )
    precision_by_threshold = {
        threshold: scored_pdf.churn[scored_pdf.score >= threshold].mean()
        for threshold in scored_pdf.score
    }
    metrics = evaluation.ranking_metrics(scored_df).first()
    assert metrics.roc_auc == pytest.approx(pairwise_auc(scored_pdf, "score"))
    assert metrics.average_precision == pytest.approx(
        scored_pdf.score[scored_pdf.churn == 1].map(precision_by_threshold).mean()
    )
    curve_pdf = evaluation.threshold_curve(scored_df).toPandas()
    assert dict(zip(curve_pdf.threshold, curve_pdf.precision_value)) == pytest.approx(
        precision_by_threshold
    )
    assert (
        curve_pdf.is_best_ten.sum() == 10
        and curve_pdf.f1[curve_pdf.is_best_ten].min()
        >= curve_pdf.f1[~curve_pdf.is_best_ten].max()
    )


def test_classification_report_matches_known_values(spark):
    scored_df = create_local_dataframe(
        spark, [(0.9, 1), (0.5, 0), (0.2, 0), (0.1, 0)], "score double, churn int"
    )
    report = collect_by_key(
        evaluation.classification_report(scored_df, thresholds=[Decimal("0.5")]),
        "report_row",
    )
    columns = (
        "support",
        "n_predicted",
        "n_correct",
        "precision_value",
        "recall",
        "accuracy",
    )
    assert [report["At Risk"][name] for name in columns] == [1, 2, 1, 0.5, 1, 0.75]
    assert [report["weighted avg"][name] for name in columns] == [
        4,
        4,
        3,
        0.875,
        0.75,
        0.75,
    ]
    assert report["macro avg"]["f1"] == pytest.approx((2 / 3 + 4 / 5) / 2)
    assert collect_rows(evaluation.ranking_metrics(scored_df.where("churn = 0"))) == [
        (0, 3, None, None)
    ]


def test_feature_correlations_use_pairwise_complete_rows(toy_split):
    expected_pdf = toy_split.select(*TOY_FEATURES).toPandas().corr()
    actual_df = features.feature_correlations(toy_split, TOY_FEATURES)
    for (feature_a, feature_b), row in collect_by_key(
        actual_df, "feature_a", "feature_b"
    ).items():
        assert row["correlation"] == (
            None
            if feature_b == "constant"
            else pytest.approx(expected_pdf[feature_a][feature_b])
        )


def test_validate_features_rejects_duplicate_households(toy_split):
    with pytest.raises(ValueError, match="6000 rows for 3000 households"):
        modelling.validate_features(toy_split.union(toy_split))


def test_publishing_scores_preserves_existing_clv_segment(
    toy_split, toy_model, warehouse
):
    initial_df = modelling.publish_churn_scores(toy_model, toy_split, warehouse, NOON)
    modified_df = initial_df.withColumns(
        {"clv_segment": F.lit("High Value"), "churn_label": F.lit("stale")}
    )
    warehouse.replace(modelling.CHURN_SCORES, modified_df)
    republished_df = modelling.publish_churn_scores(
        toy_model, toy_split, warehouse, NOON
    )
    assert_same_table(
        republished_df, initial_df.withColumn("clv_segment", F.lit("High Value"))
    )
    assert republished_df.where(
        (F.col("churn_risk_score") >= 0.5) != (F.col("churn_label") == "At Risk")
    ).isEmpty()


def test_retention_audiences_are_selected_by_score_tier_and_segment(
    sample, bundle, warehouse
):
    scored_df = bundle.churn.score(
        segments.value_tiers(segments.with_segment_name(sample.features))
    )
    audiences_pdf = modelling.publish_retention_audiences(
        scored_df, warehouse
    ).toPandas()
    is_at_risk = audiences_pdf.churn_risk_score >= audiences_pdf.threshold.astype(float)
    assert audiences_pdf.high_value_at_risk.equals(
        is_at_risk & (audiences_pdf.clv_tier == "High Value")
    )
    assert audiences_pdf.priority_retention.equals(
        is_at_risk & audiences_pdf.rfm_segment.isin(["Champions", "Loyal", "Potential"])
    )
    audience_sizes = collect_rows(
        warehouse.read("retention_audience_sizes"), "threshold", "mid_value_at_risk"
    )
    assert audience_sizes == list(
        audiences_pdf.groupby("threshold").mid_value_at_risk.sum().items()
    )
    shortlist_df = (
        warehouse.read("retention_shortlists")
        .where("audience = 'high_value_at_risk'")
        .orderBy("list_rank")
    )
    members_pdf = audiences_pdf[
        audiences_pdf.high_value_at_risk & (audiences_pdf.threshold == Decimal("0.5"))
    ]
    assert list(shortlist_df.toPandas().churn_risk_score) == list(
        members_pdf.churn_risk_score.nlargest(10)
    )
