"""Deterministic partitioning of training data for MLlib."""

import math

from pyspark.sql import DataFrame

# Training makes hundreds of short passes, so scheduling overhead dominates for tasks much smaller than this.
ROWS_PER_TASK = 20_000
# For the same reason, cap the task count and let partitions grow once it is reached.
MAX_TASKS = 8_000
# Boosting makes four passes per tree, and each task shuffles the same histograms regardless of its row count. Once
# there are FEW_BOOSTING_TASKS partitions, grow them to MAX_BOOSTING_ROWS rows before adding more.
FEW_BOOSTING_TASKS, MAX_BOOSTING_ROWS = 8, 200_000


def repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Hash-partition by `household_key` and sort within partitions for a deterministic row order.

    MLlib seeds its sampling per partition, so this makes a fit independent of the input files and the cluster size.
    """
    return _repartition_by_key(df, math.ceil(n_rows / ROWS_PER_TASK))


def repartition_for_boosting(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition like `repartition_for_training`, but use fewer, larger partitions for large tables."""
    min_partitions = min(math.ceil(n_rows / ROWS_PER_TASK), FEW_BOOSTING_TASKS)
    return _repartition_by_key(
        df, max(min_partitions, math.ceil(n_rows / MAX_BOOSTING_ROWS))
    )


def _repartition_by_key(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.repartition(
        max(1, min(n_partitions, MAX_TASKS)), "household_key"
    ).sortWithinPartitions("household_key")
