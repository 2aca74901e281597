"""Readers and writers for input files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillwise.concurrency import map_concurrently
from tillwise.sources.filesystem import Location
from tillwise.sources.schemas import INPUT_SCHEMAS, require_columns
from tillwise.sources.scratch import materialize

# RFC 4180 quoting. An empty field is null and a quoted empty field is an empty string.
_CSV_DIALECT = {"header": "true", "escape": '"'}
_CSV_READ_OPTIONS = {**_CSV_DIALECT, "nullValue": "\0", "mode": "FAILFAST"}
_CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Compressed files are not splittable, so cap the rows per file to keep reads parallel.
_MAX_ROWS_PER_COMPRESSED_FILE = 500_000

# Campaign files are hand-edited. Read their CSV fields as strings so a bad value rejects one row, not the whole file.
_HAND_EDITED_TABLES = ("campaign_desc", "campaign_table", "coupon", "coupon_redempt")
_LINE_NUMBER_COLUMN = "line_no"
# Tables with free-text columns. They do not grow with the number of shoppers, so one task per file is cheap.
FREE_TEXT_TABLES = (
    "dim_products",
    "dim_stores",
    "campaign_desc",
    "coupon",
    "feed_payloads",
)


def read_table(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    schema: StructType | str | None = None,
    columns: Sequence[str] = ("*",),
    where: Column | str | None = None,
    **options: str,
) -> DataFrame:
    """Read any Spark source, allowing predicate pushdown and column pruning. Use dotted names for nested columns."""
    df = spark.read.load(path, format=source_format, schema=schema, **options)
    return (df if where is None else df.filter(where)).select(*columns)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV files with headers, optionally gzip- or lz4-compressed, that round-trip through `read_csv`."""
    options = (
        {"compression": compression, "maxRecordsPerFile": _MAX_ROWS_PER_COMPRESSED_FILE}
        if compression
        else {}
    )
    df.write.options(**_CSV_WRITE_OPTIONS, **options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    as_text: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Read the columns in `schema` from a CSV file, or a directory of files with the same header.

    Header names are trimmed and lowercased; column order and extra columns are ignored. A missing file or column
    raises immediately. A type mismatch fails the job that reads the value, unless `as_text` keeps all values as
    strings. Files are split across tasks by default. `multi_line` allows line breaks in quoted fields, but limits
    parallelism to one task per file.
    """
    header = _read_csv_header(spark, path)
    require_columns(path, header.values(), schema.names)
    column_types = {field.name: field.dataType for field in schema}
    file_schema = StructType(
        [
            StructField(raw, column_types.get(name, StringType()))
            for raw, name in header.items()
        ]
    )
    if as_text:
        file_schema = StructType([StructField(raw, StringType()) for raw in header])
    df = spark.read.options(
        **_CSV_READ_OPTIONS, multiLine=multi_line, enforceSchema=False
    ).csv(path, file_schema)
    return df.toDF(*header.values()).select(*schema.names)


def _read_csv_header(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each raw header name to its trimmed, lowercase form."""
    _require_path(spark, path)
    return {
        raw: raw.strip().lower()
        for raw in spark.read.options(**_CSV_DIALECT).csv(path).columns
    }


def _require_path(spark: SparkSession, path: str) -> None:
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"Missing input: {path}")


@dataclass(frozen=True)
class InputFolder:
    """A directory that holds each input table as a file or subdirectory named `<table>.<file_format>`.

    For CSV input, only `multi_line_tables` may have line breaks inside quoted fields.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    multi_line_tables: Sequence[str] = FREE_TEXT_TABLES

    def path_of(self, table: str) -> str:
        return f"{str(self.path).rstrip('/')}/{table}.{self.file_format}"

    def exists(self, table: str) -> bool:
        return Location(self.spark, self.path_of(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read the table with its declared schema."""
        if self.file_format != "csv":
            return read_table(
                self.spark, self.path_of(table), self.file_format, INPUT_SCHEMAS[table]
            )
        if table in _HAND_EDITED_TABLES:
            return self._read_hand_edited(table)
        return self._read_csv(table, INPUT_SCHEMAS[table])

    def read_columnar(self, table: str) -> DataFrame:
        """Like `read`, but materialize text formats as Parquet so repeated scans do not parse them again."""
        df = self.read(table)
        return df if self.file_format in ("parquet", "orc") else materialize(df)

    def columns_of(self, table: str) -> list[str]:
        """Return the column names present in the table's files."""
        if self.file_format == "csv":
            return list(_read_csv_header(self.spark, self.path_of(table)).values())
        _require_path(self.spark, self.path_of(table))
        return read_table(self.spark, self.path_of(table), self.file_format).columns

    def require(self, *tables: str) -> None:
        """Raise unless each table exists and has its declared columns."""
        generated_columns = [_LINE_NUMBER_COLUMN] if self.file_format == "csv" else []
        for table, actual_columns in zip(
            tables, map_concurrently(self.spark, self.columns_of, tables)
        ):
            require_columns(
                self.path_of(table),
                actual_columns + generated_columns,
                INPUT_SCHEMAS[table].names,
            )

    def _read_csv(
        self, table: str, schema: StructType, as_text: bool = False
    ) -> DataFrame:
        return read_csv(
            self.spark,
            self.path_of(table),
            schema,
            as_text,
            table in self.multi_line_tables,
        )

    def _read_hand_edited(self, table: str) -> DataFrame:
        """Read all fields as strings. Generate `line_no` in read order if it is declared but missing from the file."""
        schema = INPUT_SCHEMAS[table]
        if (
            _LINE_NUMBER_COLUMN not in schema.names
            or _LINE_NUMBER_COLUMN in self.columns_of(table)
        ):
            return self._read_csv(table, schema, as_text=True)
        data_schema = StructType(
            [field for field in schema if field.name != _LINE_NUMBER_COLUMN]
        )
        df = self._read_csv(table, data_schema, as_text=True)
        return df.withColumn(_LINE_NUMBER_COLUMN, F.monotonically_increasing_id())
