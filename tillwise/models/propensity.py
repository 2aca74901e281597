"""Propensity score matching of recipients to non-recipients, to correct for selection bias from targeting."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.exact import MONEY_TYPE, mean
from tillwise.models.encoding import encode
from tillwise.models.gram import gram_matrix
from tillwise.models.regression import dummy_terms, collect_levels
from tillwise.sources.schemas import CLASSIFICATIONS
from tillwise.sources.scratch import materialize

_SCORES = ("r_score", "f_score", "m_score")
_DECIMALS = 6
_MAX_ITERATIONS = 50
# Newton's method converges quadratically, so after a step this small the fit is accurate to the reported precision.
_CONVERGENCE_TOLERANCE = 1e-4


def fit_logistic(
    df: DataFrame, outcome: Column, predictors: Sequence[Column], penalty: float = 1.0
) -> Column:
    """Fit a logistic regression with L2-penalised slopes and return its probability. Each iteration scans `df` once."""
    design = F.array(F.lit(1.0), *[term.cast("double") for term in predictors])
    n_terms = len(predictors) + 1
    penalties, coefficients = np.append(0, np.full(len(predictors), penalty)), np.zeros(
        n_terms
    )

    def predict_proba() -> Column:
        products = F.zip_with(
            design, F.lit(coefficients), lambda value, coefficient: value * coefficient
        )
        return 1 / (
            1 + F.exp(-F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))
        )

    # Scale each row by its Bernoulli standard deviation so that one Gram matrix gives both the Hessian and gradient.
    stddev = F.sqrt(F.greatest(F.col("fitted") * (1 - F.col("fitted")), F.lit(1e-12)))
    scaled = [F.col("design")[index] * F.col("deviation") for index in range(n_terms)]
    residual = (F.col("outcome") - F.col("fitted")) / F.col("deviation")
    for _ in range(_MAX_ITERATIONS):
        fitted = df.withColumns(
            {
                "design": design,
                "outcome": outcome.cast("double"),
                "fitted": predict_proba(),
            }
        )
        gram = gram_matrix(fitted.withColumn("deviation", stddev), [*scaled, residual])
        step = np.linalg.solve(
            gram[:-1, :-1] + np.diag(penalties),
            gram[:-1, -1] - penalties * coefficients,
        )
        coefficients += step
        if abs(step).max() < _CONVERGENCE_TOLERANCE:
            return predict_proba()
    raise ArithmeticError(
        f"The logistic regression did not settle in {_MAX_ITERATIONS} steps"
    )


def with_propensity(
    buyers: DataFrame, demographics: DataFrame, encoding: DataFrame
) -> DataFrame:
    """Add `propensity`: the probability of `is_exposed` given RFM scores and demographics; null with only one class."""
    encoded = materialize(
        encode(
            buyers.join(demographics, "household_key", "left"),
            encoding,
            for_null="is_fill",
        )
    )
    propensity = F.lit(None).cast("double")
    if encoded.select("is_exposed").distinct().count() == 2:
        levels = collect_levels(encoded, CLASSIFICATIONS)
        dummies = [
            dummy
            for name in CLASSIFICATIONS
            for dummy in dummy_terms(name, levels[name], base=None).values()
        ]
        propensity = F.round(
            fit_logistic(
                encoded, F.col("is_exposed"), [*map(F.col, _SCORES), *dummies]
            ),
            _DECIMALS,
        )
    return encoded.select(*buyers.columns, propensity.alias("propensity"))


def match_on_propensity(scored: DataFrame) -> DataFrame:
    """Match each exposed buyer to the nearest control by propensity, breaking ties by lowest key, and compare spend.

    Matching runs on distinct propensities. Six decimals limit these to about a million, regardless of buyer count.
    """
    buyers = materialize(
        scored.select("household_key", "lifetime_spend", "is_exposed", "propensity")
    )
    is_exposed = F.col("is_exposed")
    level = F.col("level")
    quantised = buyers.withColumn(
        "level", F.round(F.col("propensity") * 10**_DECIMALS).cast("long")
    )
    first_control = F.min(
        F.when(~is_exposed, F.struct("household_key", "lifetime_spend", level))
    )
    levels = (
        quantised.dropna(subset="level")
        .groupBy(level)
        .agg(first_control.alias("control"))
    )

    def find_nearest_control(order: Column) -> Column:
        control = F.last("control", ignorenulls=True).over(Window.orderBy(order))
        distance = F.abs(control["level"] - level).alias("distance")
        return F.when(control.isNotNull(), F.struct(distance, control.alias("control")))

    nearest = F.least(
        find_nearest_control(level.asc()), find_nearest_control(level.desc())
    )["control"]
    matches = materialize(levels.select(level, nearest.alias("nearest")))
    match = F.when(is_exposed, F.col("nearest"))
    spend_gap = (
        (F.col("lifetime_spend") - match["lifetime_spend"])
        .cast(MONEY_TYPE)
        .alias("spend_gap")
    )
    matched_key = match["household_key"].alias("matched_key")
    matched = quantised.join(matches, "level", "left").select(
        *buyers.columns, matched_key, spend_gap
    )

    exposed_mean, control_mean = (
        mean(F.when(arm, F.col("lifetime_spend"))) for arm in (is_exposed, ~is_exposed)
    )
    gaps = matched.agg(
        mean("spend_gap").alias("matched_spend_gap"),
        (exposed_mean - control_mean).alias("raw_spend_gap"),
    )
    return matched.withColumns(
        {
            name: F.lit(value).cast("double")
            for name, value in gaps.first().asDict().items()
        }
    )
