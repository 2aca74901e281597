import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import collect_by_key, collect_rows, write_inputs
from tillwise.dataset import Dataset
from tillwise.jobs import audits


def test_empty_tables_report_zero_counts(spark, tmp_path, warehouse):
    dataset = Dataset(spark, write_inputs(tmp_path))
    duplicates = collect_rows(audits.audit_duplicates(dataset, warehouse))
    assert duplicates == [
        (table_name, 0, 0, 0, 0, 0) for table_name in sorted(audits.BUSINESS_KEYS)
    ]
    assert (
        collect_rows(audits.audit_gaps(dataset, warehouse), "n_rows", "n_null")
        == [(0, 0)] * 28
    )
    assert (
        collect_rows(audits.audit_ranges(dataset), "n_values", "total", "median")
        == [(0, None, None)] * 12
    )


def test_reports_missing_column_and_writes_unmatched_keys(
    spark, tmp_path, warehouse, caplog
):
    data_dir = write_inputs(tmp_path, dim_households=[(1,)])
    pq.write_table(
        pa.table({"household_key": [1, 2, 2, None]}),
        tmp_path / "campaign_table.parquet",
    )
    report = collect_by_key(
        audits.audit_gaps(Dataset(spark, data_dir), warehouse),
        "table_name",
        "column_name",
    )
    assert "campaign_table lacks the columns campaign" in caplog.text
    assert report["campaign_table", "campaign"]["n_null"] == 4
    assert collect_rows(warehouse.read("unmatched_keys")) == [
        ("campaign_table", "household_key", 2, 2)
    ]
