"""Referential integrity checks between child and parent tables.

`parents` always maps a foreign key column name to the table it references.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.functions.columns import first_match
from tillwise.sources.scratch import materialize

MALFORMED, ORPHAN = "malformed", "orphan"


def find_orphan_keys(df: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null values of `key` missing from `parent`, with their row counts as `n_rows`."""
    key_counts = (
        df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("n_rows"))
    )
    return key_counts.join(parent, key, "left_anti")


def with_orphan_key(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add `orphan_key`: the name of the first foreign key whose non-null value is missing from its parent, or null.

    Joins against the orphan keys instead of the parent tables. There are normally few enough for Spark to broadcast
    regardless of parent size, which avoids shuffling `df` and any skew from hot keys. The trade-off is one extra
    scan of each key column.
    """
    orphans_per_key = map_concurrently(
        df.sparkSession,
        lambda key: materialize(find_orphan_keys(df, parents[key], key)),
        parents,
    )
    flagged = df
    for key, orphans in zip(parents, orphans_per_key):
        flagged = flagged.join(
            orphans.select(key, F.lit(True).alias(f"_lacks_{key}")), key, "left"
        )
    first_orphan_key = first_match({key: F.col(f"_lacks_{key}") for key in parents})
    return flagged.select(*df.columns, first_orphan_key.alias("orphan_key"))


def split_orphans(
    df: DataFrame, parent: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into valid rows (`key` is null or exists in `parent`) and orphan rows."""
    flagged = with_orphan_key(df, {key: parent})
    is_valid = F.col("orphan_key").isNull()
    return flagged.filter(is_valid).drop("orphan_key"), flagged.filter(~is_valid).drop(
        "orphan_key"
    )


def filter_valid_rows(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Deduplicate `df` and drop rows with any null value or orphan key."""
    valid_rows = df.dropna().distinct()
    for key, parent in parents.items():
        valid_rows = valid_rows.join(parent, key, "left_semi")
    return valid_rows.select(*df.columns)


def with_reject_reason(
    df: DataFrame, required_columns: Sequence[str], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Add `reason`: malformed if a required column is null, orphan if a foreign key has no parent row, else null."""
    flagged = df
    is_malformed = F.lit(False)
    is_orphan = F.lit(False)
    for name in required_columns:
        is_malformed |= F.col(name).isNull()
    for key, parent in parents.items():
        flagged = flagged.join(
            parent.select(key, F.lit(True).alias(f"_has_{key}")), key, "left"
        )
        is_orphan |= F.col(f"_has_{key}").isNull()
    return flagged.select(
        *df.columns,
        first_match({MALFORMED: is_malformed, ORPHAN: is_orphan}).alias("reason"),
    )
