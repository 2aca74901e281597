"""Deterministic train/test split, stratified by the churn label."""

from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.models.features import LABEL
from tillwise.operators.ordering import with_row_number

TRAIN, TEST = "train", "test"
SEED = 42


def stratified_split(
    labelled: DataFrame,
    test_share: float = 0.25,
    validation_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add `class_size`, `class_test_size`, `data_split`, `weight`, `fit_weight` and `is_validation` to labelled rows.

    Each class is ordered by a seeded hash of the household key, so the split is independent of input partitioning and
    order. The first rows form the test set. The next `validation_share` of the remainder stay in the training set but
    are flagged for early stopping. Churners get a class-balancing `weight`, rounded to one decimal place.
    `fit_weight` is the same, but falls back to the unrounded ratio if the weight rounds to zero.
    """
    ranked, _ = with_row_number(
        labelled,
        [LABEL, F.xxhash64(F.lit(seed), "household_key"), "household_key"],
        "_place",
    )
    class_counts = dict(ranked.groupBy(LABEL).count().collect())
    n_retained, n_churned = sizes = class_counts.get(0, 0), class_counts.get(1, 0)
    test_sizes = [_split_size(size, test_share) for size in sizes]
    holdout_sizes = [
        n_test + _split_size(size - n_test, validation_share)
        for size, n_test in zip(sizes, test_sizes)
    ]
    class_ratio = Fraction(n_retained, max(n_churned, 1))
    weight = float(round(class_ratio, 1))

    def choose_by_class(
        retained_value: float, churned_value: float, data_type: str = "long"
    ) -> Column:
        return (
            F.when(F.col(LABEL) == 1, churned_value)
            .otherwise(retained_value)
            .cast(data_type)
        )

    rank_in_class = F.col("_place") - choose_by_class(0, n_retained)
    is_test = rank_in_class <= choose_by_class(*test_sizes)
    return ranked.withColumns(
        {
            "class_size": choose_by_class(*sizes),
            "class_test_size": choose_by_class(*test_sizes),
            "data_split": F.when(is_test, TEST).otherwise(TRAIN),
            "weight": choose_by_class(1.0, weight, "double"),
            "fit_weight": choose_by_class(
                1.0, weight or float(class_ratio) or 1.0, "double"
            ),
            "is_validation": ~is_test
            & (rank_in_class <= choose_by_class(*holdout_sizes)),
        }
    ).drop("_place")


def _split_size(size: int, share: float) -> int:
    return int((size * Decimal(str(share))).to_integral_value(ROUND_HALF_UP))
