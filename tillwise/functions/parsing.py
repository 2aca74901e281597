"""Strict parsers for string columns. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.columns import ColumnOrName, as_column

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_WRAPPERS = (('{"content":', "}"), ("[", "]"))


def _extract_full_match(text: Column, pattern: str, data_type: str) -> Column:
    """Return the first capture group cast to `data_type`, or null unless the pattern matches the entire string."""
    return F.nullif(F.regexp_extract(text, rf"\A{pattern}\z", 1), F.lit("")).try_cast(
        data_type
    )


def whole_number(text: ColumnOrName, data_type: str = "long") -> Column:
    """Parse an integer, allowing the surrounding spaces and trailing ".0" that spreadsheets add."""
    return _extract_full_match(F.trim(text), r"([+-]?[0-9]+)(?:\.0*)?", data_type)


def coupon_code(text: ColumnOrName) -> Column:
    """Parse a code of up to 18 digits as a long, dropping surrounding spaces, leading zeros and any fractional part."""
    return _extract_full_match(
        F.trim(as_column(text).cast("string")), r"([0-9]{1,18})(?:\.[0-9]+)?", "long"
    )


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a number in plain decimal notation as a double."""
    return _extract_full_match(
        as_column(text), r"([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))", "double"
    )


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return _extract_full_match(as_column(text), r"([0-9]{4}-[0-9]{2}-[0-9]{2})", "date")


def parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse JSON into a struct with the given `fields`. Return null unless the text is exactly one valid JSON object.

    Spark's parser accepts a single-object array and ignores content after the first value. Wrapping the text in an
    outer object rejects both, unless the text itself closes the wrapper. Such text cannot also be the sole element of
    an array, so the array length check catches it.
    """
    object_json, array_json = (
        F.concat(F.lit(prefix), as_column(text), F.lit(suffix))
        for prefix, suffix in _JSON_WRAPPERS
    )
    parsed = F.from_json(object_json, f"content struct<{fields}>", _STRICT_JSON)[
        "content"
    ]
    return F.when(F.json_array_length(array_json) == 1, parsed)
