"""Row-level expression helpers built on native Spark functions, running in near-linear time for any text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Spark would otherwise recompute it per reference and per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array (Hillis and Steele). `combine` must be associative."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    return let(
        values,
        lambda array: F.aggregate(
            F.sequence(F.lit(0), _log2(F.size(array))), array, scan_step
        ),
    )


def _log2(size: Column) -> Column:
    return F.log2(size + 1).cast("int")


def count_characters(text: Column, character_class: str) -> Column:
    """Count the code points in `text` that match a regex character class."""
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))
