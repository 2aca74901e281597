"""Least squares with cluster-robust standard errors (Liang and Zeger 1986; Cameron and Miller 2015).

MLlib only offers classical standard errors, which are far too small when each household contributes many rows. This
fit makes two passes over the data and collects only two square matrices, with one row per term, to the driver.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.models.gram import gram_matrix
from tillwise.sources.local import create_local_dataframe

INTERCEPT = "Intercept"
# A categorical column with more levels than this is effectively an identifier and is too large to dummy-encode.
MAX_LEVELS = 1000

_Z_95 = 1.959964
_MIN_P_VALUE = 1e-12
# An eigenvalue of the scaled X'X below this fraction of the largest eigenvalue indicates collinear terms.
_COLLINEARITY_TOLERANCE = 1e-12


@dataclass(frozen=True)
class RegressionFit:
    """A fitted regression. Values that cannot be estimated are NaN here and null in the output tables."""

    terms: tuple[str, ...]
    coefficients: np.ndarray
    covariance: np.ndarray
    n_obs: int
    n_clusters: int
    r_squared: float
    rank: int
    condition_number: float
    inflation_factors: np.ndarray

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """Return each term's estimate, standard error, 95% confidence interval and two-sided normal p-value."""
        std_errors = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        rows = [
            (
                term,
                *map(
                    _finite_or_none,
                    (
                        coef,
                        se,
                        coef - _Z_95 * se,
                        coef + _Z_95 * se,
                        _normal_p_value(coef, se),
                    ),
                ),
                self.n_obs,
                self.n_clusters,
                _finite_or_none(self.r_squared),
            )
            for term, coef, se in zip(self.terms, self.coefficients, std_errors)
        ]
        return create_local_dataframe(
            spark,
            rows,
            "term string, coef double, std_err double, ci_low double, ci_high double, p_value double, "
            "n_obs long, n_households long, r_squared double",
        )

    def diagnostics(self, spark: SparkSession) -> DataFrame:
        """Return each term's significance (p < 0.05) and variance inflation factor, with model statistics on every row.

        The F-test's null hypothesis is that all slopes are 0. It uses `n_clusters - 1` denominator degrees of freedom.
        """
        slopes = self.coefficients[1:]
        covariance = self.covariance[1:, 1:]
        f_test = None, None
        if slopes.size and np.isfinite(covariance).all():
            inverse, dof = _pseudo_inverse(covariance)
            if dof:
                statistic = float(slopes @ inverse @ slopes) / dof
                f_test = statistic, _f_p_value(statistic, dof, self.n_clusters - 1)
        std_errors = np.sqrt(np.maximum(np.diag(self.covariance), 0))
        stats = (
            self.n_obs,
            self.n_clusters,
            len(self.terms),
            self.rank,
            _finite_or_none(self.condition_number),
            *f_test,
        )
        rows = [
            (term, _normal_p_value(coef, se) < 0.05, _finite_or_none(vif), *stats)
            for term, coef, se, vif in zip(
                self.terms, self.coefficients, std_errors, self.inflation_factors
            )
        ]
        return create_local_dataframe(
            spark,
            rows,
            "term string, is_significant boolean, vif double, n_obs long, n_households long, n_terms int, "
            "design_rank int, condition_number double, f_statistic double, f_p_value double",
        )


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return the sorted non-null levels of each categorical column. Raise if the total exceeds `MAX_LEVELS`."""
    pairs = (
        df.unpivot([], list(columns), "column", "level")
        .dropna()
        .distinct()
        .take(MAX_LEVELS + 1)
    )
    if len(pairs) > MAX_LEVELS:
        raise ValueError(f"{', '.join(columns)} have more than {MAX_LEVELS} levels")
    return {
        name: sorted(level for column, level in pairs if column == name)
        for name in columns
    }


def dummy_terms(
    column: str, levels: Sequence[str], base: str | None
) -> dict[str, Column]:
    """Return a dummy variable named `column=level` for each level except the reference level `base`."""
    return {
        f"{column}={level}": (F.col(column) == level).cast("double")
        for level in levels
        if level != base
    }


def interaction_terms(column: str, terms: Mapping[str, Column]) -> dict[str, Column]:
    """Return the interaction of a numeric column with each term, named `column:term`."""
    return {f"{column}:{name}": F.col(column) * term for name, term in terms.items()}


def fit_clustered(
    df: DataFrame,
    outcome: str,
    predictors: Mapping[str, Column],
    cluster_col: str = "household_key",
) -> RegressionFit:
    """Regress `outcome` on an intercept and the named `predictors`. The outcome and predictors must be non-null.

    `df` is scanned twice, so it should be materialized. Collinear terms share their effect instead of failing the fit.
    """
    design = [F.lit(1.0), *[term.cast("double") for term in predictors.values()]]
    observed = F.col(outcome).cast("double")
    gram = gram_matrix(df, [*design, observed])
    xtx = gram[:-1, :-1]
    xty = gram[:-1, -1]
    n_obs = round(gram[0, 0])
    n_terms = len(design)
    xtx_inv, rank = _pseudo_inverse(xtx)
    coefficients = xtx_inv @ xty

    score_gram, n_clusters, residual_ss = _cluster_scores(
        df, cluster_col, design, observed, coefficients
    )
    is_estimable = n_clusters > 1 and n_obs > n_terms
    correction = (
        n_clusters / (n_clusters - 1) * (n_obs - 1) / (n_obs - n_terms)
        if is_estimable
        else math.nan
    )
    total_ss = gram[-1, -1] - gram[0, -1] ** 2 / max(n_obs, 1)
    term_ss = np.diag(xtx) - xtx[0] ** 2 / max(n_obs, 1)
    has_vif = (np.arange(n_terms) > 0) & (rank == n_terms)
    return RegressionFit(
        terms=(INTERCEPT, *predictors),
        coefficients=coefficients if n_obs else np.full(n_terms, math.nan),
        covariance=correction * xtx_inv @ score_gram @ xtx_inv,
        n_obs=n_obs,
        n_clusters=n_clusters,
        r_squared=1 - residual_ss / total_ss if total_ss > 0 else math.nan,
        rank=rank,
        condition_number=(
            math.sqrt(np.linalg.cond(xtx)) if rank == n_terms else math.inf
        ),
        inflation_factors=np.where(has_vif, np.diag(xtx_inv) * term_ss, math.nan),
    )


def _cluster_scores(
    df: DataFrame,
    cluster_col: str,
    design: list[Column],
    observed: Column,
    coefficients: np.ndarray,
) -> tuple[np.ndarray, int, float]:
    """Return the Gram matrix of cluster scores (sums of x * residual), cluster count and residual sum of squares."""
    predicted = sum(
        term * float(coefficient) for term, coefficient in zip(design, coefficients)
    )
    residual = F.col("_residual")
    scores = (
        df.withColumn("_residual", observed - predicted)
        .groupBy(cluster_col)
        .agg(
            *[
                F.sum(term * residual).alias(f"score{index}")
                for index, term in enumerate(design)
            ],
            F.sum(residual * residual).alias("squared_error"),
        )
    )
    # Appending a column of ones gives the cluster count and the residual sum of squares in the same pass.
    gram = gram_matrix(scores, [*map(F.col, scores.columns[1:]), F.lit(1)])
    return gram[:-2, :-2], round(gram[-1, -1]), gram[-1, -2]


def _pseudo_inverse(matrix: np.ndarray) -> tuple[np.ndarray, int]:
    """Return a symmetric matrix's pseudo-inverse and rank, normalising to a unit diagonal for scale invariance."""
    norms = np.sqrt(np.maximum(np.diag(matrix), 0))
    norms[norms == 0] = 1
    scale = np.outer(norms, norms)
    eigvals, eigvecs = np.linalg.eigh(matrix / scale)
    is_nonzero = eigvals > _COLLINEARITY_TOLERANCE * eigvals.max()
    return (eigvecs[:, is_nonzero] / eigvals[is_nonzero]) @ eigvecs[
        :, is_nonzero
    ].T / scale, int(is_nonzero.sum())


def _normal_p_value(estimate: float, std_error: float) -> float:
    if not std_error > 0:
        return math.nan
    p_value = math.erfc(abs(estimate / std_error) / math.sqrt(2))
    return p_value if p_value >= _MIN_P_VALUE else 0.0


def _f_p_value(statistic: float, numerator_dof: int, denominator_dof: int) -> float:
    x = denominator_dof / (denominator_dof + numerator_dof * max(statistic, 0))
    p_value = _regularised_incomplete_beta(x, denominator_dof / 2, numerator_dof / 2)
    return p_value if p_value >= _MIN_P_VALUE else 0.0


def _regularised_incomplete_beta(x: float, a: float, b: float) -> float:
    """Evaluate the regularised incomplete beta function by power series, using symmetry so that the terms decrease."""
    if x <= 0:
        return 0.0
    if x > (a + 1) / (a + b + 2):
        return 1 - _regularised_incomplete_beta(1 - x, b, a)
    total, term, count = 0.0, 1.0, 0
    while term > 1e-17 * total:
        total = total + term
        term = term * x * (a + b + count) / (a + 1 + count)
        count = count + 1
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return math.exp(a * math.log(x) + b * math.log1p(-x) - log_beta) * total / a


def _finite_or_none(value: float) -> float | None:
    return float(value) if math.isfinite(value) else None
