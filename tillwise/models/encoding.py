"""Ordinal encoding of demographic attributes.

An *encoding* is a lookup table keyed by `attribute` and `level_value`. It remains a DataFrame from fitting to scoring.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.sources.schemas import CLASSIFICATIONS

UNKNOWN = "Unknown"


def fit_encoding(
    buyers: DataFrame,
    demographics: DataFrame,
    attributes: Sequence[str] = CLASSIFICATIONS,
) -> DataFrame:
    """Impute nulls with each attribute's mode among buyers, then index its levels from 0 in lexicographic order.

    `is_fill` marks the level used for imputation. `is_fallback` marks the level used for unseen values:
    `Unknown` if present, otherwise the first level.
    """
    joined_df = buyers.select("household_key").join(
        demographics, "household_key", "left"
    )
    counts = (
        joined_df.unpivot([], list(attributes), "attribute", "value")
        .groupBy("attribute", "value")
        .count()
    )
    attribute_window = Window.partitionBy("attribute")
    value = F.col("value")
    mode = F.min_by(
        value, F.when(value.isNotNull(), F.struct(-F.col("count"), value))
    ).over(attribute_window)
    counts_with_fill = counts.withColumn("fill", F.coalesce(mode, F.lit(UNKNOWN)))
    levels_df = counts_with_fill.groupBy(
        "attribute", F.coalesce(value, "fill").alias("level_value"), "fill"
    ).agg(
        F.sum("count").alias("n_buyers"),
        F.sum(F.when(value.isNull(), F.col("count")).otherwise(0)).alias("n_filled"),
    )
    level = F.col("level_value")
    return levels_df.select(
        "attribute",
        level,
        (F.row_number().over(attribute_window.orderBy(level)) - 1).alias("code"),
        "n_buyers",
        "n_filled",
        (level == F.col("fill")).alias("is_fill"),
        (
            F.row_number().over(attribute_window.orderBy(level != UNKNOWN, level)) == 1
        ).alias("is_fallback"),
    )


def encode(
    df: DataFrame,
    encoding: DataFrame,
    for_null: str,
    attributes: Sequence[str] = CLASSIFICATIONS,
) -> DataFrame:
    """Encode each attribute. Nulls map to the level flagged by `for_null`, and unseen values to the fallback level."""

    def get_flagged_codes(flag: str) -> Column:
        return (
            encoding.filter(flag)
            .agg(F.map_from_entries(F.collect_list(F.struct("attribute", "code"))))
            .scalar()
        )

    encoded_df = df.withColumns(
        {
            "_null_codes": get_flagged_codes(for_null),
            "_unlisted_codes": get_flagged_codes("is_fallback"),
        }
    )
    encoded_columns = {}
    for name in attributes:
        lookup_df = encoding.filter(F.col("attribute") == name).select(
            F.col("level_value").alias(name), F.col("code").alias(f"_code_{name}")
        )
        encoded_df = encoded_df.join(lookup_df, name, "left")
        defaults = F.when(F.col(name).isNull(), F.col("_null_codes")).otherwise(
            F.col("_unlisted_codes")
        )
        encoded_columns[name] = F.coalesce(f"_code_{name}", defaults[name])
    return encoded_df.withColumns(encoded_columns).select(*df.columns)
