"""Data quality checks on raw inputs and on stored profiles."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.days import DEFAULT_CALENDAR, Calendar, week_of
from tillwise.functions.exact import mean, percent
from tillwise.operators.households import filter_loyalty_lines
from tillwise.operators.integrity import find_orphan_keys
from tillwise.operators.merge import union_by_name
from tillwise.operators.ordering import row_count

REQUIRED_PROFILE_FIELDS = (
    "profile_id",
    "household_key",
    "demographics",
    "financial_metrics",
    "ml_scores",
    "segments",
    "preferred_categories",
    "recent_transactions",
    "active_campaigns",
    "nearest_store",
    "created_at",
    "updated_at",
    "etl_version",
)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`n_rows`) of each table."""
    n_rows = F.count("*").alias("n_rows")
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), n_rows) for name, df in tables.items()
    )


def repeated_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return each duplicate key as a JSON string with its row count (`n_repeats`). Nulls are treated as equal."""
    duplicates = (
        df.groupBy(*key_cols)
        .agg(F.count("*").alias("n_repeats"))
        .filter(F.col("n_repeats") > 1)
    )
    return duplicates.select(
        F.to_json(F.struct(*key_cols), {"ignoreNullFields": "false"}).alias("key"),
        "n_repeats",
    )


def duplicate_summary(table_counts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Summarize row, key and duplicate counts per `table_name`, from `row_counts` and `repeated_keys`."""
    duplicate_stats = duplicate_keys.groupBy("table_name").agg(
        F.count("*").alias("n_repeated_keys"),
        F.sum(F.col("n_repeats") - 1).alias("n_extra_rows"),
        F.max("n_repeats").alias("max_repeats"),
    )
    return (
        table_counts.join(duplicate_stats, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "n_rows",
            (F.col("n_rows") - F.col("n_extra_rows")).alias("n_keys"),
            "n_repeated_keys",
            "n_extra_rows",
            F.greatest("max_repeats", F.least("n_rows", F.lit(1))).alias("max_repeats"),
        )
    )


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (`n_rows`) and null count (`n_null`) for every column of each table."""

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        null_aggs = [
            F.count_if(F.isnull(column)).alias(column) for column in df.columns
        ]
        counts = df.agg(F.count("*").alias("n_rows"), *null_aggs)
        return counts.unpivot("n_rows", df.columns, "column_name", "n_null").withColumn(
            "table_name", F.lit(name)
        )

    return union_by_name(count_nulls(*table) for table in tables.items()).select(
        "table_name", "column_name", "n_rows", "n_null"
    )


def unmatched_keys(
    tables: Mapping[str, DataFrame], parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each foreign key value (`key_value`) with no match in its parent table, and its row count (`n_rows`).

    `parent_tables` maps each foreign key column to the table it references.
    """
    return union_by_name(
        find_orphan_keys(df, parent_tables[key], key).select(
            F.lit(name).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).alias("key_value"),
            "n_rows",
        )
        for name, df in tables.items()
        for key in df.columns
        if key in parent_tables
    )


def build_missing_report(
    null_stats: DataFrame, unmatched_keys: DataFrame, key_cols: Iterable[str]
) -> DataFrame:
    """Join `null_counts` with totals from `unmatched_keys`. Totals are null for columns outside `key_cols`."""
    join_keys = ["table_name", "column_name"]
    totals = {"n_unmatched_rows": F.sum("n_rows"), "n_unmatched_keys": F.count("*")}
    unmatched_stats = unmatched_keys.groupBy(*join_keys).agg(
        *[total.alias(name) for name, total in totals.items()]
    )
    is_foreign_key = F.col("column_name").isin(*key_cols)
    return null_stats.join(unmatched_stats, join_keys, "left").withColumns(
        {name: F.when(is_foreign_key, F.coalesce(name, F.lit(0))) for name in totals}
    )


def count_weeks_per_household(
    lines: DataFrame, calendar: Calendar = DEFAULT_CALENDAR
) -> DataFrame:
    """Count the distinct steady-state weeks in which each household shopped."""
    steady_lines = filter_loyalty_lines(lines).filter(calendar.is_steady())
    return steady_lines.groupBy("household_key").agg(
        F.count_distinct(week_of()).alias("weeks_per_household")
    )


def profile_field_coverage(
    profiles: DataFrame, fields: Sequence[str] = REQUIRED_PROFILE_FIELDS
) -> DataFrame:
    """Count the populated and missing values of each required top-level profile field."""
    non_null_aggs = [
        (F.count(name) if name in profiles.columns else F.lit(0).cast("long")).alias(
            name
        )
        for name in fields
    ]
    counts = profiles.agg(F.count("*").alias("n_all"), *non_null_aggs).unpivot(
        "n_all", list(fields), "field", "n_present"
    )
    return counts.select(
        "field", "n_present", (F.col("n_all") - F.col("n_present")).alias("n_missing")
    )


def compute_profile_health(profiles: DataFrame, households: DataFrame) -> DataFrame:
    """Count the profiles that pass each check, with their share of registered households and mean array lengths."""
    spend = F.col("financial_metrics.lifetime_spend")
    coordinates = F.col("nearest_store.location.coordinates")
    lengths = {
        "has_categories": F.array_size("preferred_categories"),
        "has_transactions": F.array_size("recent_transactions"),
        "has_campaigns": F.array_size("active_campaigns"),
        "has_segments": F.array_size("segments"),
    }
    checks = {
        "profiles": F.lit(True),
        "spend_positive": spend > 0,
        "spend_zero": spend == 0,
        **{name: length > 0 for name, length in lengths.items()},
        "has_location": F.get(coordinates, 0).isNotNull()
        & F.get(coordinates, 1).isNotNull(),
        "has_churn_score": F.col("ml_scores.churn_risk_score") > 0,
    }
    check_structs = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.count_if(condition).alias("n_profiles"),
            (
                mean(lengths[name]) if name in lengths else F.lit(None).cast("double")
            ).alias("avg_length"),
        )
        for name, condition in checks.items()
    ]
    results = profiles.agg(F.array(*check_structs).alias("checks")).select(
        F.inline("checks")
    )
    share = percent("n_profiles", row_count(households))
    return results.select(
        "check_name", "n_profiles", share.alias("pct_of_households"), "avg_length"
    )
