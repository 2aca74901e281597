"""Compare the distributed regressions with a reference OLS implementation on a dense matrix."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_by_key, run_sql
from tillwise.dataset import Dataset
from tillwise.models import effects, regression
from tillwise.plans import campaigns, sql
from tillwise.sources.local import create_local_dataframe


def fit_dense_ols(
    regressors: pd.DataFrame, outcome: pd.Series, clusters: pd.Series
) -> tuple[pd.DataFrame, np.ndarray]:
    x = np.column_stack([np.ones(len(regressors)), regressors.astype(float)])
    y = outcome.to_numpy(float)
    x_pinv = np.linalg.pinv(x)
    coefficients = x_pinv @ y
    residuals = y - x @ coefficients
    influence = (
        pd.DataFrame(x_pinv.T * residuals[:, None])
        .groupby(clusters.to_numpy())
        .sum()
        .to_numpy()
    )
    n_clusters, (n_obs, n_terms) = len(influence), x.shape
    covariance = (
        n_clusters
        / (n_clusters - 1)
        * (n_obs - 1)
        / (n_obs - n_terms)
        * influence.T
        @ influence
    )
    std_errors = np.sqrt(np.diag(covariance))
    summary = {
        "coef": coefficients,
        "std_err": std_errors,
        "ci_low": coefficients - 1.959964 * std_errors,
        "p_value": [
            math.erfc(abs(z) / math.sqrt(2)) for z in coefficients / std_errors
        ],
        "n_obs": n_obs,
        "n_households": n_clusters,
        "r_squared": 1 - residuals.var() / y.var(),
    }
    return pd.DataFrame(summary, index=["Intercept", *regressors.columns]), covariance


def assert_matches(actual: dict, expected: pd.DataFrame) -> None:
    assert actual.keys() == set(expected.index)
    for term, row in expected.iterrows():
        assert {name: actual[term][name] for name in row.index} == pytest.approx(
            row.to_dict(), rel=1e-8, abs=1e-11
        )


def make_dummies(pdf: pd.DataFrame, column: str, baseline: str) -> pd.DataFrame:
    return pd.get_dummies(pdf[column]).drop(columns=baseline).add_prefix(f"{column}=")


@pytest.fixture(scope="module")
def panel(spark, sample_dir):
    return Dataset(spark, sample_dir).panel


@pytest.fixture(scope="module")
def panel_rows(panel):
    return (
        panel.dropna(subset="week_trend")
        .toArrow()
        .to_pandas()
        .astype({"ppd_index": float})
    )


def test_uplift_regression(spark, sample_dir):
    pdf = (
        run_sql(sql.build_statement("uplift_dataset"), sample_dir).to_pandas().dropna()
    )
    pdf = pdf[pdf.campaign_type.isin(["TypeA", "TypeB", "TypeC"])]
    external_terms = [name for name in pdf.columns if name.endswith("_campaign")]
    baselines = {
        "campaign_type": "TypeA",
        "rfm_segment": "Other",
        "clv_tier": "Mid Value",
    }
    regressors = pd.concat(
        [
            pdf[[*external_terms, "campaign_days"]],
            *[make_dummies(pdf, *item) for item in baselines.items()],
        ],
        axis=1,
    )
    actual = collect_by_key(campaigns.uplift_regression(spark, sample_dir), "term")
    assert_matches(
        actual, fit_dense_ols(regressors, pdf.d_spend_pct_w, pdf.household_key)[0]
    )
    assert {term for term, row in actual.items() if row["is_external"]} == set(
        external_terms
    )


def test_trade_down_regression(panel, panel_rows):
    group_dummies = make_dummies(panel_rows, "c3_group", "Mid")
    main_effects = pd.concat(
        [panel_rows[["ppd_index", "week_trend"]], group_dummies], axis=1
    )
    with_interactions = pd.concat(
        [
            main_effects,
            group_dummies.mul(panel_rows.ppd_index, axis=0).add_prefix("ppd_index:"),
        ],
        axis=1,
    )
    result_df = effects.trade_down_regression(panel)
    for model, regressors in (("main", main_effects), ("interact", with_interactions)):
        expected, _ = fit_dense_ols(
            regressors, panel_rows.budget_share, panel_rows.household_key
        )
        assert_matches(
            collect_by_key(result_df.where(F.col("model") == model), "term"), expected
        )


def test_trade_down_by_level(panel, panel_rows):
    pdf = panel_rows.groupby("classification_3").filter(lambda group: len(group) >= 500)
    level_dummies = pd.get_dummies(pdf.classification_3, drop_first=True)
    regressors = [
        pdf[["ppd_index", "week_trend"]],
        level_dummies.add_prefix("is "),
        level_dummies.mul(pdf.ppd_index, axis=0),
    ]
    expected, _ = fit_dense_ols(
        pd.concat(regressors, axis=1), pdf.budget_share, pdf.household_key
    )
    expected = expected.loc[
        level_dummies.columns, ["coef", "std_err", "p_value"]
    ].assign(n_level_rows=level_dummies.sum())
    assert_matches(
        collect_by_key(effects.trade_down_by_level(panel), "level_value"), expected
    )
    assert effects.trade_down_by_level(panel, min_rows=10**9).isEmpty()


@pytest.mark.parametrize("n_slopes", [1, 2, 3])
def test_diagnostics_match_dense_reference(spark, n_slopes):
    rng = np.random.default_rng(n_slopes)
    pdf = pd.DataFrame(rng.normal(size=(200, 4)), columns=["y", "a", "b", "c"]).assign(
        household_key=range(200)
    )
    feature_cols = ["a", "b", "c"][:n_slopes]
    fit = regression.fit_clustered(
        spark.createDataFrame(pdf), "y", {name: F.col(name) for name in feature_cols}
    )
    intercept_row, *slope_rows = fit.diagnostics(spark).collect()

    expected, covariance = fit_dense_ols(pdf[feature_cols], pdf.y, pdf.household_key)
    wald = expected.coef[1:] @ np.linalg.solve(covariance[1:, 1:], expected.coef[1:])
    assert (intercept_row.design_rank, intercept_row.vif) == (n_slopes + 1, None)
    assert intercept_row.f_statistic == pytest.approx(wald / n_slopes)
    assert intercept_row.f_p_value == pytest.approx(
        (rng.f(n_slopes, 199, 10**6) > wald / n_slopes).mean(), abs=0.002
    )
    assert [term.vif for term in slope_rows] == pytest.approx(
        np.diag(np.linalg.inv(pdf[feature_cols].corr()))
    )
    assert [term.is_significant for term in slope_rows] == list(
        expected.p_value[1:] < 0.05
    )
    assert intercept_row.condition_number == pytest.approx(
        np.linalg.cond(pdf[feature_cols].assign(constant=1))
    )


def test_fit_handles_collinear_terms(spark):
    df = spark.range(20).select(
        F.col("id").alias("household_key"), (F.col("id") * 3 + 1).alias("y")
    )
    key = F.col("household_key")
    fit = regression.fit_clustered(
        df, "y", {"x": key, "twice": 2 * key, "never": F.lit(0)}
    )
    assert fit.rank == 2
    assert fit.coefficients @ [1, 5, 10, 0] == pytest.approx(16)


@pytest.mark.parametrize(
    "rows", [[], [(1, 1.0, 2.0)], [(1, 1.0, 2.0), (1, 2.0, 1.0), (1, 3.0, 5.0)]]
)
def test_standard_errors_are_null_with_insufficient_data(spark, rows):
    df = create_local_dataframe(spark, rows, "household_key long, x double, y double")
    fit = regression.fit_clustered(df, "y", {"x": F.col("x")})
    assert [row.std_err for row in fit.coefficient_table(spark).collect()] == [
        None,
        None,
    ]
    assert fit.diagnostics(spark).first().f_statistic is None


def test_collect_levels_rejects_high_cardinality_column(spark):
    with pytest.raises(ValueError, match="levels"):
        regression.collect_levels(spark.range(regression.MAX_LEVELS + 1), ["id"])
