import shutil
from pathlib import Path

from tests.support import assert_same_table, collect_rows, run_sql
from tillwise.cli import main
from tillwise.clock import now
from tillwise.dataset import Dataset
from tillwise.jobs import modelling, retention_run
from tillwise.jobs.profile_store import PROFILES_TABLE
from tillwise.operators.profiles import (
    FINANCIAL_METRICS,
    flatten,
    with_profile_metadata,
)
from tillwise.plans import sql
from tillwise.plans.catalog import QUERIES
from tillwise.streaming import scores


def test_list_prints_one_line_per_query(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_query_writes_side_tables_and_result(awkward_dir, warehouse):
    main(
        [
            "query",
            "duplicate_keys",
            "--input",
            awkward_dir,
            "--warehouse",
            str(warehouse.root),
        ]
    )
    assert warehouse.tables() == ["repeated_keys", "result_duplicate_keys"]
    duplicates_df = warehouse.read("repeated_keys").filter(
        "table_name = 'campaign_desc'"
    )
    assert collect_rows(duplicates_df, "key", "n_repeats") == [('{"campaign":1}', 2)]


def test_individual_loads_report_row_counts_and_feed_enrichment(
    spark, awkward_dir, warehouse, capsys
):
    path_args = ["--input", awkward_dir, "--warehouse", str(warehouse.root)]
    main(["load", "purchases", *path_args])
    main(["load", "campaigns", *path_args])
    stdout = capsys.readouterr().out
    assert "unknown_store" in stdout and "n_orphan" in stdout

    dataset = Dataset(spark, awkward_dir)
    warehouse.replace(
        PROFILES_TABLE,
        with_profile_metadata(
            dataset.replacing(lines=dataset.lines.limit(0)).profiles("metrics"), now()
        ),
    )
    main(["enrich", *path_args])
    columns = ["household_key", *FINANCIAL_METRICS]
    expected = run_sql(sql.build_statement("profile_build"), awkward_dir).select(
        columns
    )
    assert_same_table(flatten(warehouse.read(PROFILES_TABLE), columns), expected)


def test_trained_bundle_supports_publishing_and_batch_and_stream_scoring(
    awkward_dir, warehouse, tmp_path, capsys
):
    path_args = ["--input", awkward_dir, "--warehouse", str(warehouse.root)]
    main(["train", *path_args])
    path_args += ["--bundle", capsys.readouterr().out.strip()]
    (tmp_path / "arrivals").mkdir()
    shutil.copy(Path(awkward_dir) / "scoring_requests.parquet", tmp_path / "arrivals")
    for command in (
        ["publish"],
        ["retain"],
        ["score"],
        ["stream", "scores", "--arrivals", f"{tmp_path}/arrivals"],
    ):
        main([*command, *path_args])
    for table_name in (
        modelling.CHURN_SCORES,
        modelling.VALUE_SEGMENTS,
        modelling.SCORED_REQUESTS,
        retention_run.AUDIENCES_TABLE,
    ):
        assert not warehouse.read(table_name).isEmpty()
    assert not scores.read_latest_scores(warehouse).isEmpty()
