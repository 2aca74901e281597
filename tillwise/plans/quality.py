"""Data quality queries for the input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.dataset import Dataset
from tillwise.jobs import audits
from tillwise.operators import inflation, quality
from tillwise.sources.schemas import BASE_TABLES
from tillwise.sources.warehouse import Warehouse


def input_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each input table to detect an empty or incomplete delivery."""
    dataset = Dataset(spark, data_dir)
    return quality.row_counts({table: dataset[table] for table in BASE_TABLES})


def duplicate_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report duplicate business keys in the raw tables, which would fan out joins and inflate sums."""
    return audits.audit_duplicates(
        Dataset(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def missing_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report nulls per column and orphaned foreign keys that a join to the parent table would drop."""
    return audits.audit_gaps(Dataset(spark, data_dir), Warehouse(spark, warehouse_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for the numeric input columns."""
    return audits.audit_ranges(Dataset(spark, data_dir))


def macro_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the weekly inflation table against the fallback source for the same series."""
    dataset = Dataset(spark, data_dir)
    fallback_df = inflation.price_series(
        dataset["feed_payloads"].filter(F.col("origin") == inflation.FALLBACK)
    )
    return inflation.reconcile_indexes(dataset.weekly_inflation, fallback_df)
