"""Helpers for building small inputs and for comparing results."""

import math
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.sources.schemas import INPUT_SCHEMAS

# Disable AQE partition coalescing and automatic broadcast joins so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_input_table(table_name: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Build an Arrow input table from tuples or mappings. Columns missing from a mapping are null."""
    schema = INPUT_SCHEMAS[table_name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        make_input_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def make_line_item(
    household: int | None,
    basket: int,
    day: int | None,
    amount: str | None,
    **extra_columns,
) -> dict:
    """Build a line item record. Use `assign_transaction_ids` to add its transaction ID."""
    sales_value = None if amount is None else Decimal(amount)
    return {
        "household_key": household,
        "basket_id": basket,
        "day": day,
        "sales_value": sales_value,
        **extra_columns,
    }


def assign_transaction_ids(line_items: Iterable[Mapping]) -> list[dict]:
    return [
        {"transaction_id": transaction_id, **item}
        for transaction_id, item in enumerate(line_items, start=1)
    ]


def make_line_items_df(spark: SparkSession, *line_items: Mapping) -> DataFrame:
    return make_input_df(spark, "fact_transactions", assign_transaction_ids(line_items))


def write_inputs(data_dir: Path, **rows_by_table: Iterable[Mapping | tuple]) -> str:
    """Write the input tables as Parquet and return the directory path. Unspecified tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name in INPUT_SCHEMAS:
        pq.write_table(
            make_input_table(table_name, rows_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the input tables in `data_dir` and return the result."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS SELECT * FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(statement))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by value for a deterministic order."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    rows = zip(
        *[
            arrow_table.column(name).to_pylist()
            for name in columns or arrow_table.column_names
        ]
    )
    return sorted(rows, key=_sort_key)


def _sort_key(row: tuple) -> list:
    sortable_values = [
        (value is None, repr(value) if isinstance(value, dict | list) else value)
        for value in row
    ]
    return [
        (is_null, 0 if is_null or isinstance(value, float) else value)
        for is_null, value in sortable_values
    ] + [(False, value) for value in row if isinstance(value, float)]


def collect_by_key(df: DataFrame, *key_columns: str) -> dict:
    """Collect rows as dicts indexed by a unique key. Composite keys are tuples."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {
        (
            row[key_columns[0]]
            if len(key_columns) == 1
            else tuple(row[name] for name in key_columns)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_columns} is not unique"
    return rows_by_key


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Only floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(str, actual.schema.types)) == list(map(str, expected.schema.types))
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(collect_rows(actual), collect_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}: {actual_row} != {expected_row}"


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted
