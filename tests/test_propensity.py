import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import collect_rows, run_sql
from tillwise.models import propensity
from tillwise.plans import campaigns, sql
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import CLASSIFICATIONS


def test_propensity_scores_satisfy_penalised_optimality_conditions(spark, sample_dir):
    scores = campaigns.propensity_matching(spark, sample_dir).toPandas()
    buyers = scores.merge(
        run_sql(sql.build_statement("household_features"), sample_dir).to_pandas(),
        on="household_key",
    )
    features = buyers[["r_score", "f_score", "m_score", *CLASSIFICATIONS]]
    design = pd.get_dummies(features, columns=list(CLASSIFICATIONS)).to_numpy(float)
    residuals = (buyers.is_exposed - buyers.propensity).to_numpy(float)
    # At the optimum, residuals sum to 0 and each coefficient equals the dot product of its feature and the residuals.
    intercepts = np.log(buyers.propensity / (1 - buyers.propensity)) - design @ (
        design.T @ residuals
    )
    assert residuals.sum() == pytest.approx(0, abs=1e-4) and np.ptp(intercepts) < 2e-3


def test_matches_nearest_control_and_breaks_ties_by_lowest_key(spark):
    controls = [
        (7, 10, False, 0.1),
        (5, 20, False, 0.3),
        (6, 30, False, 0.3),
        (9, 40, False, 0.9),
    ]
    exposed = [
        (1, 50, True, 0.2),
        (2, 50, True, 0.199999),
        (3, 50, True, 1.0),
        (4, 50, True, 0.0),
    ]
    schema = (
        "household_key long, lifetime_spend long, is_exposed boolean, propensity double"
    )
    matched_df = propensity.match_on_propensity(
        create_local_dataframe(spark, controls + exposed, schema)
    )
    assert collect_rows(
        matched_df.dropna(), "household_key", "matched_key", "spend_gap"
    ) == [
        (1, 5, 30),
        (2, 7, 40),
        (3, 9, 10),
        (4, 7, 40),
    ]
    assert set(collect_rows(matched_df, "matched_spend_gap", "raw_spend_gap")) == {
        (30, 25)
    }


def test_model_is_not_fitted_when_all_buyers_are_exposed(sample):
    buyers = sample.rfm.withColumn("is_exposed", F.lit(True))
    matched_df = propensity.match_on_propensity(
        propensity.with_propensity(buyers, sample.demographics, sample.encoding)
    )
    assert set(
        collect_rows(matched_df, "propensity", "matched_key", "raw_spend_gap")
    ) == {(None, None, None)}
