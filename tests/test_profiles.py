import shutil
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    make_input_table,
    collect_by_key,
    make_line_item,
    assign_transaction_ids,
    collect_rows,
    run_sql,
    write_inputs,
)
from tillwise.dataset import OPTIONAL_TABLES, Dataset
from tillwise.jobs import profile_store
from tillwise.jobs.profile_store import PROFILES_TABLE, BuildReport
from tillwise.operators import audiences, quality
from tillwise.operators.profiles import CONTEXT_FIELDS
from tillwise.plans import sql
from tillwise.plans.catalog import QUERIES
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import INPUT_SCHEMAS
from tillwise.sources.warehouse import MergeCounts, Warehouse

MONDAY, TUESDAY = (datetime(2025, 1, day, tzinfo=UTC) for day in (6, 7))
INITIAL_LINE_ITEMS = [
    make_line_item(1, 1, 10, "3.00", product_id=1, store_id=5),
    make_line_item(1, 2, 12, "1.00", product_id=2, store_id=5),
]
TABLES = {
    "fact_transactions": assign_transaction_ids(INITIAL_LINE_ITEMS),
    "dim_households": [(1,), (2,)],
    "dim_products": [
        {"product_id": 1, "department": "DELI", "commodity": "HAM"},
        {"product_id": 2},
    ],
    "dim_stores": [(5, None, None, 33.0, -96.0), (367, None, None, 34.0, -97.0)],
    "household_labels": [(1, "Vegan"), (1, "Other"), (2, "Student")],
    "campaign_desc": [(1, 9, "TypeA", 1, 5), (2, 10, "TypeB", 6, 8)],
    "campaign_table": [(1, 10), (1, 9)],
}


@pytest.fixture(scope="module")
def first_build(spark, tmp_path_factory):
    data = Dataset(spark, write_inputs(tmp_path_factory.mktemp("first"), **TABLES))
    warehouse = Warehouse(spark)
    assert profile_store.build_profiles(data, warehouse, MONDAY) == BuildReport(
        2, MergeCounts(0, 0, 2), 0
    )
    return warehouse.read(PROFILES_TABLE)


@pytest.fixture
def stored(first_build, warehouse):
    """Seed the warehouse with Monday's profiles and return a function that reads current profiles by household key."""
    warehouse.replace(PROFILES_TABLE, first_build)
    return lambda: collect_by_key(warehouse.read(PROFILES_TABLE), "household_key")


@pytest.fixture
def later(spark, tmp_path):
    """Return Tuesday's inputs: households 1, 2 and 4 (unregistered) have new purchases, and 3 is newly registered."""
    purchases = assign_transaction_ids(
        [
            *INITIAL_LINE_ITEMS,
            make_line_item(1, 3, 20, "6.00"),
            make_line_item(2, 4, 19, "2.00"),
            make_line_item(4, 5, 25, "1.00"),
        ]
    )
    overrides = {"fact_transactions": purchases, "dim_households": [(1,), (2,), (3,)]}
    return Dataset(spark, write_inputs(tmp_path / "later", **TABLES | overrides))


def make_scores_df(spark, *household_keys):
    rows = [
        (key, 0.9 - key / 100, "At Risk", "High Value", "v", 0.5)
        for key in household_keys
    ]
    score_fields = "churn_risk_score double, churn_label string, clv_segment string, model_version string"
    scores_df = create_local_dataframe(
        spark, rows, f"household_key long, {score_fields}, score_threshold double"
    )
    return scores_df.withColumns(dict.fromkeys(CONTEXT_FIELDS, F.lit(1)))


def test_profiles_contain_complete_sorted_nested_records(stored):
    buyer, non_buyer = stored()[1], stored()[2]
    assert buyer["preferred_categories"] == [
        {"department": "DELI", "commodity": "HAM", "spend_share": 0.75},
        {"department": None, "commodity": None, "spend_share": 0.25},
    ]
    assert [entry["day"] for entry in buyer["recent_transactions"]] == [12, 10]
    assert [entry["campaign_type"] for entry in buyer["active_campaigns"]] == [
        "TypeA",
        "TypeB",
    ]
    assert buyer["nearest_store"] == {
        "store_id": 5,
        "location": {"type": "Point", "coordinates": [-96.0, 33.0]},
    }
    assert (
        non_buyer["preferred_categories"]
        == non_buyer["recent_transactions"]
        == non_buyer["active_campaigns"]
        == []
    )
    assert set(non_buyer["financial_metrics"].values()) == {0}
    assert (
        non_buyer["profile_id"],
        non_buyer["nearest_store"]["store_id"],
        non_buyer["created_at"],
    ) == ("HH_2", 367, MONDAY)


def test_profile_schema_is_independent_of_job_order(
    spark, first_build, later, warehouse
):
    profile_store.write_back_scores(make_scores_df(spark, 1), warehouse, MONDAY)
    assert warehouse.read(PROFILES_TABLE).dtypes == first_build.dtypes
    profile_store.build_profiles(later, warehouse, MONDAY)
    assert not QUERIES["store_catchment"](
        spark, later.inputs.path, str(warehouse.root)
    ).isEmpty()
    profile_store.write_back_rfm(later.rfm, warehouse, MONDAY)
    assert warehouse.read(PROFILES_TABLE).dtypes == first_build.dtypes

    empty_root = str(Warehouse(spark).root)
    QUERIES["profile_rfm_writeback"](spark, later.inputs.path, empty_root)
    assert QUERIES["top_spenders"](spark, later.inputs.path, empty_root).count() == 2


def test_no_profiles_are_published_without_purchases(spark, tmp_path, warehouse):
    with pytest.raises(ValueError, match="no purchase lines"):
        profile_store.build_profiles(
            Dataset(spark, write_inputs(tmp_path, dim_households=[(1,)])),
            warehouse,
            MONDAY,
        )
    assert not warehouse.exists(PROFILES_TABLE)


def test_missing_optional_tables_are_treated_as_empty(
    spark, tmp_path, warehouse, caplog
):
    for table in set(INPUT_SCHEMAS) - set(OPTIONAL_TABLES):
        pq.write_table(
            make_input_table(table, TABLES.get(table, [])),
            tmp_path / f"{table}.parquet",
        )
    profile_store.build_profiles(Dataset(spark, str(tmp_path)), warehouse, MONDAY)
    assert (
        collect_rows(warehouse.read(PROFILES_TABLE), "segments", "active_campaigns")
        == [([], [])] * 2
    )
    assert "household_labels.parquet is absent" in caplog.text


def test_rebuild_updates_purchases_and_preserves_scores(
    spark, stored, later, warehouse
):
    profile_store.write_back_scores(make_scores_df(spark, 1), warehouse, MONDAY)
    before = stored()[1]
    assert profile_store.build_profiles(
        later, warehouse, TUESDAY
    ).written == MergeCounts(2, 2, 1)
    after = stored()[1]
    assert (after["financial_metrics"]["lifetime_spend"], after["updated_at"]) == (
        10,
        TUESDAY,
    )
    assert all(
        after[field] == before[field]
        for field in ("created_at", "ml_scores", "exog_context")
    )


def test_resume_enrichment_updates_only_profiles_without_spend(
    stored, later, warehouse
):
    before = stored()
    assert collect_rows(
        profile_store.resume_enrichment(
            later.lines, later.redemption_counts, warehouse, TUESDAY
        )
    ) == [(2,)]
    after = stored()
    assert after.keys() == before.keys() and after[1] == before[1]
    changed_fields = {
        field for field, value in after[2].items() if value != before[2][field]
    }
    assert changed_fields == {"financial_metrics", "updated_at"}
    assert after[2]["financial_metrics"]["days_since_last_purchase"] == 6


def test_rfm_write_back_appends_segment_idempotently_without_inserts(
    stored, later, warehouse
):
    counts = [
        profile_store.write_back_rfm(later.rfm, warehouse, day)
        for day in (MONDAY, TUESDAY)
    ]
    assert counts == [MergeCounts(2, 2, 0), MergeCounts(2, 0, 0)]
    labels = {key: row["segments"] for key, row in stored().items()}
    assert labels == {1: ["Other", "Vegan", "Loyal"], 2: ["Student", "Other"]}
    assert stored()[1]["rfm_scores"] == {
        "r_score": 3,
        "f_score": 5,
        "m_score": 5,
        "rfm_code": "355",
    }


def test_score_write_back_upserts_profiles(spark, stored, warehouse):
    counts = [
        profile_store.write_back_scores(make_scores_df(spark, 1, 4), warehouse, MONDAY)
        for _ in range(2)
    ]
    assert counts == [MergeCounts(1, 1, 1), MergeCounts(2, 0, 0)]
    assert (
        stored()[2]["ml_scores"]["churn_risk_score"],
        stored()[4]["profile_id"],
    ) == (0, "HH_4")
    assert stored()[4]["created_at"] == MONDAY
    profiles = warehouse.read(PROFILES_TABLE)
    assert collect_rows(
        audiences.high_value_at_risk(profiles, count=1), "household_key", "n_matching"
    ) == [(1, 2)]
    coverage = collect_by_key(
        quality.profile_field_coverage(profiles.drop("segments")), "field"
    )
    assert [
        coverage[field]["n_missing"]
        for field in ("ml_scores", "demographics", "segments")
    ] == [0, 1, 3]


@pytest.fixture(scope="module")
def fresh_and_segmented(spark, awkward_dir):
    """Return two warehouse root paths: one after the profile build, and one after the RFM and score write-backs."""
    data = Dataset(spark, awkward_dir)
    fresh = Warehouse(spark)
    segmented = Warehouse(spark)
    profile_store.build_profiles(data, fresh, MONDAY)
    segmented.replace(PROFILES_TABLE, fresh.read(PROFILES_TABLE))
    profile_store.write_back_rfm(data.rfm, segmented, MONDAY)
    # Household 60 has purchases but is not registered, so its profile contains only scores.
    profile_store.write_back_scores(make_scores_df(spark, 7, 60), segmented, MONDAY)
    return str(fresh.root), str(segmented.root)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__.endswith("audiences")],
)
def test_audience_queries_use_stored_profiles_without_fact_table(
    spark, awkward_dir, fresh_and_segmented, tmp_path, name
):
    fresh_root, segmented_root = fresh_and_segmented
    shutil.copy(f"{awkward_dir}/scoring_requests.parquet", tmp_path)
    # The reference SQL for profile_lookup returns the labels before the RFM segment is appended.
    result_df = QUERIES[name](
        spark, str(tmp_path), fresh_root if name == "profile_lookup" else segmented_root
    )
    assert_same_table(result_df, run_sql(sql.build_statement(name), awkward_dir))
