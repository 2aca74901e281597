"""Exact, linearly interpolated quantiles for groups of any size.

Spark's `percentile` buffers all distinct values of a group in a single task's memory. This module computes value counts
instead, and uses distributed running sums of those counts to find the value at each rank.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import with_running_sums
from tillwise.sources.scratch import materialize

MEDIAN = {"median": 0.5}
QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def count_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each non-null value. Returns the `by` columns, `column_name`, `value` (a double) and `n`."""
    values = F.array(*[F.col(name).cast("double") for name in columns])
    exploded = df.select(*by, F.posexplode(values).alias("_column", "value"))
    counts = (
        exploded.filter(F.col("value").isNotNull())
        .groupBy(*by, "_column", "value")
        .agg(F.count("*").alias("n"))
    )
    return counts.select(
        *by, F.get(F.lit(list(columns)), "_column").alias("column_name"), "value", "n"
    )


def compute_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute a `<column>_<label>` quantile for each column and probability, per `by` group with non-null values."""
    cumulative_counts = _with_cumulative_counts(count_values(df, columns, by), by)
    return cumulative_counts.groupBy(*by).agg(
        *[
            quantile_from_counts(probability, F.col("column_name") == name).alias(
                f"{name}_{label}"
            )
            for name in columns
            for label, probability in probabilities.items()
        ]
    )


def winsorize(
    df: DataFrame,
    column: str,
    output_col: str,
    low: float = 0.01,
    high: float = 0.99,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col` as `column` clipped to its `low` and `high` quantiles, preserving nulls. Scans `df` twice.

    If `by` is given, each cohort is clipped to its own quantiles. The `by` columns should have low cardinality.
    """
    cohort_key = F.struct(*by) if by else F.lit(0)
    bounds = compute_quantiles(df, [column], {"low": low, "high": high}, by)
    entries = F.collect_list(
        F.struct(cohort_key, F.array(f"{column}_low", f"{column}_high"))
    )
    cohort_bounds = F.try_element_at(
        bounds.agg(F.map_from_entries(entries)).scalar(), cohort_key
    )
    value = F.col(column)
    lower_bound = F.col("_bounds")[0]
    upper_bound = F.col("_bounds")[1]
    clipped = (
        F.when(value < lower_bound, lower_bound)
        .when(value > upper_bound, upper_bound)
        .otherwise(value)
    )
    return (
        df.withColumn("_bounds", cohort_bounds)
        .withColumn(output_col, clipped)
        .drop("_bounds")
    )


def describe(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, sum, mean, sample stddev, min, max and quartiles per `by` group and column from `count_values`."""
    group_cols = [*by, "column_name"]
    value = F.col("value")
    n = F.col("n")
    cumulative_counts = _with_cumulative_counts(counts, by).withColumn(
        "_group", F.struct(*group_cols)
    )
    # Center on the mean before squaring to avoid catastrophic cancellation with large, similar values.
    means = materialize(
        cumulative_counts.groupBy("_group").agg(
            (F.sum(value * n) / F.sum(n)).alias("mean")
        )
    )
    sum_squares = F.sum((value - F.col("mean")) ** 2 * n)
    return (
        cumulative_counts.join(means, "_group")
        .groupBy(*group_cols)
        .agg(
            F.sum(n).alias("n_values"),
            F.sum(value * n).alias("total"),
            F.max("mean").alias("mean"),
            F.sqrt(
                F.try_divide(
                    F.when(F.count("*") > 1, sum_squares).otherwise(0.0), F.sum(n) - 1
                )
            ).alias("stddev"),
            F.min(value).alias("min_value"),
            *[
                quantile_from_counts(probability).alias(label)
                for label, probability in QUARTILES.items()
            ],
            F.max(value).alias("max_value"),
        )
    )


def _with_cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_running_sums(counts, ["value"], ["n"], [*by, "column_name"])


def quantile_from_counts(probability: float, condition: Column | bool = True) -> Column:
    """Build an aggregate that interpolates `value` at 0-based rank `probability * (total_n - 1)` using `running_n`."""
    position = F.when(F.lit(condition), (F.col("total_n") - 1) * probability)
    lower = F.min(F.when(F.col("running_n") > F.floor(position), F.col("value")))
    upper = F.min(F.when(F.col("running_n") > F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position - F.floor(position))
