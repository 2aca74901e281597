"""Statistical aggregates that return null instead of failing when the result is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tillwise.functions.columns import ColumnOrName, as_column


def correlation(
    col1: ColumnOrName, col2: ColumnOrName, window: WindowSpec | None = None
) -> Column:
    """Compute the Pearson correlation on rows where both values are non-null, as an aggregate or over a window.

    Returns null if either column is constant on those rows, where Spark's `corr` would divide by zero.
    """
    x = as_column(col1).cast("double")
    y = as_column(col2).cast("double")
    moments = (
        F.covar_pop(x, y),
        F.stddev_pop(F.when(y.isNotNull(), x)),
        F.stddev_pop(F.when(x.isNotNull(), y)),
    )
    covariance, x_stddev, y_stddev = (
        moment if window is None else moment.over(window) for moment in moments
    )
    return F.try_divide(covariance, x_stddev * y_stddev)
