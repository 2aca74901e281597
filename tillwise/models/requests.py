"""Validate and score caller-supplied feature records. Invalid records are rejected without failing the batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.columns import all_matches, first_match
from tillwise.functions.parsing import parse_json_object
from tillwise.models.bundle import Bundle
from tillwise.models.encoding import encode
from tillwise.models.features import NULLABLE_FEATURES
from tillwise.sources.schemas import CLASSIFICATIONS

SCORED = "scored"
MALFORMED = "malformed"
MISSING_FEATURE = "missing_feature"
BAD_VALUE = "bad_value"
REQUEST_COLUMNS = ("request_id", "received_at", "household_key")
RESULT_COLUMNS = (
    "churn_risk_score",
    "churn_label",
    "clv_cluster",
    "clv_segment",
    "threshold",
)

# Maps feature names to request field names where the two differ.
REQUEST_FIELD_NAMES = {"f_score": "F", "m_score": "M"}


def validate_requests(requests: DataFrame, bundle: Bundle) -> DataFrame:
    """Parse each request's JSON into one column per feature, adding a validation `status` and `offending_features`.

    Redelivered requests are deduplicated by `request_id`. This runs last to avoid shuffling valid requests' raw JSON.
    """
    if bundle.value is None:
        raise ValueError("Scoring requests needs a bundle that has a value model")
    required = (*bundle.churn.features, *bundle.value.scaling.features)
    field_names = {
        feature: REQUEST_FIELD_NAMES.get(feature, feature) for feature in required
    }
    numeric_fields = {
        feature: name
        for feature, name in field_names.items()
        if feature not in CLASSIFICATIONS
    }

    # VARIANT distinguishes a missing field (null) from a JSON null (VOID), and a number from a numeric string.
    record = F.col("record")
    schema = ", ".join(f"{name}: variant" for name in field_names.values())
    parsed = requests.withColumn("record", parse_json_object("features", schema))

    def has_valid_type(feature: str, name: str) -> Column:
        allowed_types = "BIGINT|DECIMAL|DOUBLE" + (
            "|VOID" if feature in NULLABLE_FEATURES else ""
        )
        return F.schema_of_variant(record[name]).rlike(f"^({allowed_types})")

    def extract_value(feature: str, name: str) -> Column:
        if feature not in numeric_fields:
            return record[name].try_cast("string")
        return F.coalesce(
            record[name].try_cast("double"), F.lit(bundle.defaults.get(feature))
        )

    missing = {
        name: record[name].isNull()
        for feature, name in field_names.items()
        if feature not in bundle.defaults
    }
    invalid = {
        name: ~has_valid_type(feature, name) for feature, name in numeric_fields.items()
    }
    checked = parsed.withColumns(
        {"absent": all_matches(missing), "unusable": all_matches(invalid)}
    )
    has_missing = F.array_size("absent") > 0
    has_invalid = F.array_size("unusable") > 0
    error_conditions = {
        MALFORMED: record.isNull(),
        MISSING_FEATURE: has_missing,
        BAD_VALUE: has_invalid,
    }
    offending_features = F.when(
        record.isNotNull() & has_missing, F.col("absent")
    ).otherwise(F.col("unusable"))
    return checked.select(
        *REQUEST_COLUMNS,
        first_match(error_conditions, SCORED).alias("status"),
        offending_features.alias("offending_features"),
        F.when(has_missing | has_invalid, F.col("features")).alias("features"),
        *[
            extract_value(feature, name).alias(feature)
            for feature, name in field_names.items()
        ],
    ).dropDuplicates(["request_id"])


def get_rejected_requests(validated: DataFrame) -> DataFrame:
    """Return the requests that failed validation, with the rejection reason and original payload."""
    rejected = validated.filter(F.col("status") != SCORED)
    return rejected.select(*REQUEST_COLUMNS, "status", "offending_features", "features")


def score(validated: DataFrame, bundle: Bundle) -> DataFrame:
    """Return the churn score and value segment for each valid request."""
    valid = encode(
        validated.filter(F.col("status") == SCORED),
        bundle.encoding,
        for_null="is_fallback",
    )
    model_metadata = {
        "threshold": F.lit(bundle.churn.threshold),
        "model_version": F.lit(bundle.churn.version),
    }
    scored = bundle.value.assign(bundle.churn.score(valid)).withColumns(model_metadata)
    return scored.select(*REQUEST_COLUMNS, "status", *RESULT_COLUMNS, "model_version")
