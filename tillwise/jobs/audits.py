"""Data quality audits of the raw inputs. Each returns a summary; offending keys are written to the warehouse."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.concurrency import map_concurrently
from tillwise.dataset import Dataset
from tillwise.operators import quality, quantiles, weather
from tillwise.operators.merge import union_by_name
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import INPUT_SCHEMAS
from tillwise.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Columns expected to uniquely identify a row in each raw table.
BUSINESS_KEYS = {
    "fact_transactions": [
        name
        for name in INPUT_SCHEMAS["fact_transactions"].names
        if name != "transaction_id"
    ],
    "campaign_desc": ["campaign"],
    **{
        table: INPUT_SCHEMAS[table].names
        for table in ("campaign_table", "coupon", "coupon_redempt")
    },
}
CHILD_TABLES = (
    "fact_transactions",
    "dim_demographics",
    "campaign_table",
    "coupon",
    "coupon_redempt",
)
PARENT_TABLES = {
    "household_key": "dim_households",
    "product_id": "dim_products",
    "store_id": "dim_stores",
    "campaign": "campaign_desc",
}
LINE_MEASURES = (
    "quantity",
    "sales_value",
    "retail_disc",
    "coupon_disc",
    "coupon_match_disc",
)


def audit_duplicates(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Return row, key and duplicate counts per raw table, and write the duplicate keys to the `repeated_keys` table."""
    tables = {name: data[name] for name in BUSINESS_KEYS}
    duplicates_df = union_by_name(
        quality.repeated_keys(df, BUSINESS_KEYS[name]).withColumn(
            "table_name", F.lit(name)
        )
        for name, df in tables.items()
    )
    return quality.duplicate_summary(
        quality.row_counts(tables), warehouse.replace("repeated_keys", duplicates_df)
    )


def audit_gaps(data: Dataset, warehouse: Warehouse) -> DataFrame:
    """Report nulls and orphaned foreign keys per column, and write the orphaned keys to the `unmatched_keys` table."""
    for table, actual_columns in zip(
        CHILD_TABLES, map_concurrently(data.spark, data.inputs.columns_of, CHILD_TABLES)
    ):
        missing_columns = [
            name for name in INPUT_SCHEMAS[table].names if name not in actual_columns
        ]
        if missing_columns:
            logger.warning(
                "%s lacks the columns %s, which count as null",
                table,
                ", ".join(missing_columns),
            )
    tables = {name: data[name] for name in CHILD_TABLES}
    parent_tables = {key: data[name] for key, name in PARENT_TABLES.items()}
    unmatched_df = warehouse.replace(
        "unmatched_keys", quality.unmatched_keys(tables, parent_tables)
    )
    return quality.build_missing_report(
        quality.null_counts(tables), unmatched_df, parent_tables
    )


def audit_ranges(data: Dataset) -> DataFrame:
    """Return exact summary statistics for every numeric analysis input, including columns with no values."""
    sources = [
        (data.lines, LINE_MEASURES),
        (data.weather, (*weather.READING_COLUMNS, *weather.FLAG_COLUMNS)),
        (data.weekly_inflation, ("ppd_index",)),
        (
            quality.count_weeks_per_household(data.lines, data.calendar),
            ("weeks_per_household",),
        ),
    ]
    stats_df = quantiles.describe(
        union_by_name(quantiles.count_values(df, columns) for df, columns in sources)
    )
    expected_df = create_local_dataframe(
        data.spark,
        [[name] for _, columns in sources for name in columns],
        "column_name string",
    )
    return expected_df.join(stats_df, "column_name", "left").fillna(0, ["n_values"])
