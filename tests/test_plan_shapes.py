"""Check fact table query plans for pre-shuffle reduction, predicate pushdown, column pruning and scan counts."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_physical_plan
from tillwise.dataset import Dataset
from tillwise.operators import departments, households, pricing, trends, weather
from tillwise.plans.catalog import QUERIES
from tillwise.sources.files import InputFolder

FACT_SCAN_QUERIES = {
    "household metrics": lambda data: households.visit_totals(data.lines),
    "top categories": lambda data: data.top_categories,
    "recent lines": lambda data: households.recent_transactions(data.lines),
    "campaign windows": lambda data: data.campaign_windows,
    "trailing context": lambda data: data.trailing_context,
    "weekly spend": lambda data: trends.weekly_spend(data.lines),
    "department share": lambda data: departments.department_share(
        data.lines, data.products
    ),
    "baskets": lambda data: weather.aggregate_baskets_with_weather(
        data.lines, data.products, data.weather
    ),
    "panel": lambda data: pricing.household_week_panel(
        data.tiered_lines(pricing.BY_LINES)
    ),
}


def get_pre_shuffle_operators(plan: str) -> list[list[str]]:
    """Return the operator chain from each `fact_transactions` scan up to, but excluding, the first Exchange."""
    chains, path = [], []
    for line in plan.splitlines():
        node = line.lstrip(" :+-")
        path = [
            (depth, ancestor)
            for depth, ancestor in path
            if depth < len(line) - len(node)
        ]
        path.append((len(line) - len(node), node))
        if node.startswith("FileScan") and "fact_transactions" in node:
            scan_to_root = [node for _, node in reversed(path)]
            chains.append(
                scan_to_root[
                    : next(
                        index
                        for index, node in enumerate(scan_to_root)
                        if "Exchange" in node
                    )
                ]
            )
    return chains


@pytest.fixture
def data(spark, sample_dir, configure):
    configure("spark.sql.maxMetadataStringLength", "1000")
    return Dataset(spark, sample_dir)


@pytest.mark.parametrize("name", FACT_SCAN_QUERIES)
def test_line_items_are_reduced_before_shuffle(data, name):
    chains = get_pre_shuffle_operators(get_physical_plan(FACT_SCAN_QUERIES[name](data)))
    assert chains
    for chain in chains:
        assert any(
            re.match(r"\w*Aggregate|WindowGroupLimit", node) for node in chain
        ), chain


def test_scan_pushes_down_steady_state_filter_and_prunes_columns(data):
    growth_df = departments.department_wow(
        departments.department_lines(data.lines, data.products)
    )
    ((scan, *_),) = get_pre_shuffle_operators(get_physical_plan(growth_df))
    assert "GreaterThanOrEqual(day,113), LessThanOrEqual(day,707)" in scan
    assert scan.endswith("struct<product_id:bigint,day:int,sales_value:decimal(10,2)>")


@pytest.mark.parametrize(
    ("name", "n_scans"),
    [
        ("household_metrics", 1),
        ("rfm_segments", 1),
        ("price_tiers", 1),
        ("spend_by_level", 1),
        ("profile_build", 3),
        ("household_features", 2),
    ],
)
def test_fact_table_scan_count(spark, awkward_dir, monkeypatch, name, n_scans):
    lines = Dataset(spark, awkward_dir).lines
    rows_read = spark.sparkContext.accumulator(0)
    count_rows_udf = F.pandas_udf(
        lambda keys: rows_read.add(len(keys)) or keys.notna(), "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        InputFolder,
        "read_columnar",
        lambda self, table: lines.where(count_rows_udf("transaction_id")),
    )
    # Stub isEmpty(): it reads only the first batch, but on this small input that would count as a full scan.
    monkeypatch.setattr(type(lines), "isEmpty", lambda self: False)
    QUERIES[name](spark, awkward_dir).collect()
    assert rows_read.value == n_scans * lines.count()
