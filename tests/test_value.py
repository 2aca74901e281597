from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector

from tests.support import assert_same_table, collect_rows
from tillwise.models import value
from tillwise.models.features import VALUE_FEATURES
from tillwise.sources.local import create_local_dataframe


def standardised(buyers_pdf) -> np.ndarray:
    points = buyers_pdf[list(VALUE_FEATURES)].to_numpy(float)
    return (points - points.mean(axis=0)) / points.std(axis=0)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, n_clusters: int, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = rng.choice(points, 1)
    while len(centroids) < n_clusters:
        distances = squared_distances(points, centroids).min(axis=1)
        centroids = np.vstack(
            [centroids, rng.choice(points, p=distances / distances.sum())]
        )
    for _ in range(50):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in set(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


def make_buyers_with_spend(spark, *amounts: int):
    rows = [
        (key, Decimal(amount), 1, Decimal("0.10")) for key, amount in enumerate(amounts)
    ]
    schema = "household_key long, lifetime_spend decimal(18,2), total_trips long, avg_basket_value decimal(18,2)"
    return create_local_dataframe(spark, rows, schema)


def test_buyers_are_assigned_to_nearest_centroid(sample, bundle):
    buyers_pdf = bundle.value.assign(sample.features).toPandas()
    points = standardised(buyers_pdf)
    centroids = np.array(
        [points[buyers_pdf.clv_cluster == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert (
        squared_distances(points, centroids).argmin(axis=1) == buyers_pdf.clv_cluster
    ).mean() >= 0.99
    mean_spend_by_segment = (
        buyers_pdf.lifetime_spend.astype(float)
        .groupby(buyers_pdf.clv_segment)
        .mean()
        .sort_values()
    )
    assert list(mean_spend_by_segment.index) == ["Low Value", "Mid Value", "High Value"]


def test_segments_are_deterministic_after_repartitioning(sample, bundle):
    refitted_model = value.fit_value_model(sample.rfm.repartition(5))
    assert_same_table(
        refitted_model.assign(sample.rfm), bundle.value.assign(sample.rfm)
    )


def test_elbow_curve_inertia_is_close_to_reference_kmeans(sample):
    points = standardised(sample.rfm.toPandas())
    elbow_pdf = value.elbow_curve(sample.rfm).toPandas()
    assert (
        list(elbow_pdf.k) == [2, 3, 4, 5, 6, 7]
        and elbow_pdf.inertia.is_monotonic_decreasing
    )
    assert elbow_pdf.total_ss[0] == pytest.approx((points**2).sum())
    for n_clusters, inertia in zip(elbow_pdf.k, elbow_pdf.inertia):
        assert inertia == pytest.approx(
            min(reference_kmeans_cost(points, n_clusters, seed) for seed in range(10)),
            rel=0.15,
        )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [((5,), ["High"]), ((5, 5), ["High", "High"]), ((1, 9, 1), ["Mid", "High", "Mid"])],
)
def test_fewer_distinct_points_than_clusters_use_highest_value_labels(
    spark, amounts, expected
):
    buyers_df = make_buyers_with_spend(spark, *amounts)
    assignments = collect_rows(
        value.fit_value_model(buyers_df, starts=2).assign(buyers_df),
        "household_key",
        "clv_segment",
    )
    assert [segment for _, segment in assignments] == [
        f"{tier} Value" for tier in expected
    ]
    assert collect_rows(value.elbow_curve(buyers_df, [2, 3], starts=2), "inertia") == [
        (0.0,),
        (0.0,),
    ]


def test_kmeans_runs_share_spark_jobs_and_match_separate_fits(spark):
    points = np.random.default_rng(0).normal(size=(400, 3)).tolist()
    points_df = create_local_dataframe(
        spark, [(point,) for point in points], "point array<double>"
    )
    features_df = points_df.select(array_to_vector("point").alias("features"))
    sc = spark.sparkContext
    estimators = [KMeans(k=k, seed=k, maxIter=300) for k in (2, 3, 5)]
    initial_centroids = [
        np.array(estimator.fit(features_df, {estimator.maxIter: 0}).clusterCenters())
        for estimator in estimators
    ]
    reference_models = [estimator.fit(features_df) for estimator in estimators]

    sc.setLocalProperty("spark.jobGroup.id", "shared passes")
    try:
        results = value._run_lloyd_iterations(features_df, initial_centroids)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    n_jobs = len(sc.statusTracker().getJobIdsForGroup("shared passes"))
    assert 0 < n_jobs <= max(model.summary.numIter for model in reference_models)
    for result, model in zip(results, reference_models, strict=True):
        assert result.cost == pytest.approx(model.summary.trainingCost)
        np.testing.assert_allclose(result.centres, model.clusterCenters())
