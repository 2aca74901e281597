"""Schema definitions for the input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CLASSIFICATIONS = tuple(f"classification_{number}" for number in range(1, 8))

_KEY = LongType()
_INT = IntegerType()
_TEXT = StringType()
_AMOUNT = DecimalType(10, 2)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INPUT_SCHEMAS = {
    "fact_transactions": _build_schema(
        transaction_id=_KEY,
        household_key=_KEY,
        basket_id=_KEY,
        product_id=_KEY,
        store_id=_KEY,
        day=_INT,
        quantity=_INT,
        sales_value=_AMOUNT,
        retail_disc=_AMOUNT,
        coupon_disc=_AMOUNT,
        coupon_match_disc=_AMOUNT,
    ),
    "dim_households": _build_schema(household_key=_KEY),
    "dim_demographics": _build_schema(
        household_key=_KEY, **dict.fromkeys(CLASSIFICATIONS, _TEXT)
    ),
    "dim_products": _build_schema(
        product_id=_KEY,
        sub_commodity_id=_KEY,
        manufacturer=_KEY,
        department=_TEXT,
        brand=_TEXT,
        commodity=_TEXT,
        sub_commodity=_TEXT,
        curr_size_of_product=_TEXT,
    ),
    "dim_stores": _build_schema(
        store_id=_KEY,
        region=_TEXT,
        zip_code=_TEXT,
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
    "household_labels": _build_schema(household_key=_KEY, segment_label=_TEXT),
    "campaign_desc": _build_schema(
        line_no=_KEY, campaign=_KEY, description=_TEXT, start_day=_INT, end_day=_INT
    ),
    "campaign_table": _build_schema(household_key=_KEY, campaign=_KEY),
    "coupon": _build_schema(campaign=_KEY, coupon_upc=_TEXT, product_id=_KEY),
    "coupon_redempt": _build_schema(
        household_key=_KEY, day=_INT, coupon_upc=_TEXT, campaign=_KEY
    ),
    "feed_payloads": _build_schema(
        payload_id=_KEY,
        feed=_TEXT,
        origin=_TEXT,
        fetched_at=TimestampType(),
        body=_TEXT,
    ),
    "scoring_requests": _build_schema(
        request_id=_KEY, received_at=TimestampType(), household_key=_KEY, features=_TEXT
    ),
}
BASE_TABLES = tuple(INPUT_SCHEMAS)

# Incremental delivery tables. `line_no` is the tiebreaker when deduplicating rows for the same transaction.
INPUT_SCHEMAS["delivery_households"] = INPUT_SCHEMAS["dim_households"]
INPUT_SCHEMAS["delivery_transactions"] = StructType(
    [StructField("line_no", _KEY), *INPUT_SCHEMAS["fact_transactions"]]
)


def require_columns(
    source_name: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    """Raise a ValueError listing any required columns that are missing from the source."""
    available_columns = set(actual_columns)
    missing_columns = [
        name for name in required_columns if name not in available_columns
    ]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks required columns: {', '.join(missing_columns)}"
        )
