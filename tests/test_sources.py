from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    make_input_df,
    get_physical_plan,
    collect_rows,
)
from tillwise.concurrency import map_concurrently
from tillwise.operators.merge import first_per_key
from tillwise.sources import scratch
from tillwise.sources import warehouse as storage
from tillwise.sources.files import InputFolder, read_csv, read_table, write_csv
from tillwise.sources.filesystem import Location
from tillwise.sources.local import create_local_dataframe
from tillwise.sources.schemas import INPUT_SCHEMAS
from tillwise.sources.warehouse import MergeCounts, Warehouse


def make_id_text_df(spark, *rows):
    return create_local_dataframe(spark, rows, "id long, text string")


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    labels = [
        None,
        "",
        " padded ",
        'a "quote", and a comma',
        "two\nlines",
        "\\N",
        "back\\",
        "常客",
    ]
    labels_df = make_input_df(spark, "household_labels", enumerate(labels))
    write_csv(labels_df, str(tmp_path / "labels"))
    assert_same_table(
        read_csv(spark, str(tmp_path / "labels"), labels_df.schema, multi_line=True),
        labels_df,
    )


@pytest.mark.parametrize(
    "table", ["fact_transactions", "coupon_redempt", "dim_demographics"]
)
def test_single_csv_file_of_large_table_is_split_across_partitions(
    spark, awkward_dir, tmp_path, configure, table
):
    source_df = InputFolder(spark, awkward_dir).read(table)
    csv_folder = InputFolder(spark, str(tmp_path), "csv")
    write_csv(
        source_df.withColumn("undeclared", F.lit("x")).coalesce(1),
        csv_folder.path_of(table),
    )
    configure("spark.sql.files.maxPartitionBytes", str(5 * source_df.count()))
    loaded_df = csv_folder.read(table)
    assert loaded_df.select(F.spark_partition_id()).distinct().count() > 2
    assert_same_table(
        loaded_df.select(
            *[F.col(field.name).cast(field.dataType) for field in source_df.schema]
        ),
        source_df,
    )


def test_csv_header_matching_ignores_whitespace_case_and_order(spark, tmp_path):
    (tmp_path / "household_labels.csv").write_text(
        "Note, SEGMENT_LABEL ,Household_Key\nx,Loyal,7\n"
    )
    assert collect_rows(
        InputFolder(spark, str(tmp_path), "csv").read("household_labels")
    ) == [(7, "Loyal")]


def test_missing_file_or_column_raises(spark, tmp_path):
    (tmp_path / "coupon.csv").write_text("campaign,coupon_upc\n1,2\n")
    make_id_text_df(spark, (1, "a")).write.parquet(
        str(tmp_path / "dim_households.parquet")
    )
    with pytest.raises(FileNotFoundError, match="campaign_table"):
        InputFolder(spark, str(tmp_path), "csv").read("campaign_table")
    with pytest.raises(ValueError, match="product_id"):
        InputFolder(spark, str(tmp_path), "csv").read("coupon")
    with pytest.raises(ValueError, match="household_key"):
        InputFolder(spark, str(tmp_path)).require("dim_households")


def test_csv_type_mismatch_raises_instead_of_returning_null(spark, tmp_path):
    (tmp_path / "keys.csv").write_text("household_key\n1\nseven\n")
    with pytest.raises(Exception, match="keys.csv"):
        read_csv(
            spark, str(tmp_path / "keys.csv"), INPUT_SCHEMAS["dim_households"]
        ).collect()


def test_nested_documents_are_filtered_and_projected(spark, tmp_path):
    (tmp_path / "documents.json").write_text(
        '{"id": 1, "money": {"spend": 9.5}}\n{"id": 2}\n'
    )
    schema = "id long, money struct<spend: decimal(5,2)>"
    result_df = read_table(
        spark, str(tmp_path), "json", schema, ["id", "money.spend"], "money.spend > 0"
    )
    assert collect_rows(result_df) == [(1, Decimal("9.50"))]


def test_insert_missing_preserves_existing_rows(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a"), (None, "n")))
    incoming_df = make_id_text_df(spark, (1, None), (2, "b"), (None, "m"))
    assert collect_rows(warehouse.insert_missing("t", incoming_df, ["id"])) == [
        (2, "b")
    ]
    assert warehouse.insert_missing("t", incoming_df, ["id"]).isEmpty()
    assert collect_rows(warehouse.read("t")) == [(1, "a"), (2, "b"), (None, "n")]


def test_deduplication_keeps_first_row_per_key(spark):
    assert collect_rows(
        first_per_key(
            make_id_text_df(spark, (1, "b"), (1, "a"), (2, "c")), ["id"], ["text"]
        )
    ) == [(1, "a"), (2, "c")]


def test_upsert_overwrites_existing_values_with_nulls(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a"), (3, "c")))
    incoming_df = make_id_text_df(spark, (1, None), (2, "b"))
    assert warehouse.upsert("t", incoming_df, ["id"]) == MergeCounts(
        matched=1, modified=1, inserted=1
    )
    assert warehouse.upsert("t", incoming_df, ["id"]) == MergeCounts(
        matched=2, modified=0, inserted=0
    )
    assert collect_rows(warehouse.read("t")) == [(1, None), (2, "b"), (3, "c")]


def test_upsert_can_update_selected_columns_without_inserting(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a")))
    incoming_df = make_id_text_df(spark, (1, "z"), (2, "b")).withColumn(
        "extra", F.lit(5)
    )
    warehouse.upsert("t", incoming_df, ["id"], update=["extra"], insert=False)
    assert collect_rows(warehouse.read("t")) == [(1, "a", 5)]


def test_small_upserts_preserve_base_files_until_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_PATCHES", 2)
    expected = dict.fromkeys(range(40), "old")
    base_files = set(
        warehouse.replace("t", make_id_text_df(spark, *expected.items())).inputFiles()
    )
    for key, text in [(1, "a"), (1, None), (None, "c"), (1, "d")]:
        warehouse.upsert("t", make_id_text_df(spark, (key, text)), ["id"])
        expected[key] = text
        assert base_files < set(warehouse.read("t").inputFiles())
        assert collect_rows(warehouse.read("t")) == list(expected.items())
    assert (
        spark.read.parquet(*set(warehouse.read("t").inputFiles()) - base_files).count()
        == 3
    )

    warehouse.upsert(
        "t", make_id_text_df(spark, *[(key, "new") for key in range(30, 40)]), ["id"]
    )
    assert len({Path(file).parent for file in warehouse.read("t").inputFiles()}) == 1
    assert dict(collect_rows(warehouse.read("t"))) == expected | dict.fromkeys(
        range(30, 40), "new"
    )


def test_small_appends_are_compacted_without_rewriting_base_files(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 3)
    base_files = set(warehouse.replace("t", spark.range(100)).inputFiles())
    for row_id in range(100, 103):
        warehouse.append("t", spark.range(row_id, row_id + 1), batch_id=row_id)
    changed_files = set(warehouse.read("t").inputFiles()) ^ base_files
    assert len(
        {Path(file).parent for file in changed_files}
    ) == 1 and warehouse.has_batch("t", 102)
    assert collect_rows(warehouse.read("t")) == [(row_id,) for row_id in range(103)]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a")))
    warehouse.append(
        "t", make_id_text_df(spark, (2, "b")).withColumn("extra", F.lit(5))
    )
    assert collect_rows(warehouse.read("t")) == [(1, "a", None), (2, "b", 5)]
    with pytest.raises(ValueError, match="Cannot append"):
        warehouse.append("t", create_local_dataframe(spark, [(0.5,)], "id double"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a")))
    failing_df = spark.range(8, numPartitions=4).selectExpr(
        "id", "if(id < 7, 'x', raise_error('stop')) AS text"
    )
    with pytest.raises(Exception, match="stop"):
        warehouse.replace("t", failing_df)
    assert collect_rows(warehouse.read("t")) == [(1, "a")]
    warehouse.replace("t", make_id_text_df(spark, (2, "b")))
    assert collect_rows(warehouse.read("t")) == [(2, "b")]
    assert "/v00000001-" in warehouse.superseded_folders("t")[0]


def test_writer_removes_only_its_own_old_versions(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "earlier run")))
    writer = Warehouse(spark, str(warehouse.root), kept_versions=1)
    for version in (2, 3, 4):
        writer.replace("t", make_id_text_df(spark, (version, "this run")))
    writer.append("t", make_id_text_df(spark, (5, "this run")))
    assert [Path(folder).name[:9] for folder in writer.superseded_folders("t")] == [
        "v00000001",
        "v00000003",
    ]
    assert collect_rows(writer.read("t"), "id") == [(4,), (5,)]


def test_increasing_key_pushes_down_filter_on_existing_rows(spark, warehouse):
    warehouse.replace("t", make_id_text_df(spark, (1, "a"), (5, "b")))
    new_rows_df = warehouse.not_stored(
        "t", make_id_text_df(spark, (5, "again"), (6, "c")), ["id"], rising="id"
    )
    assert "GreaterThanOrEqual(id,5)" in get_physical_plan(new_rows_df)
    assert collect_rows(new_rows_df) == [(6, "c")]


def test_scratch_table_is_removed_on_context_exit(spark):
    with scratch.materialized(spark.range(3, numPartitions=1)) as df:
        file = Location(spark, df.inputFiles()[0])
        assert file.exists()
    assert not file.exists()


def test_materialize_step_removes_intermediate_tables(spark):
    intermediate_dfs = []

    def run_step():
        intermediate_dfs.extend(
            map_concurrently(
                spark, scratch.materialize, [spark.range(3, numPartitions=1)]
            )
        )
        return intermediate_dfs[0]

    assert collect_rows(scratch.materialize_step(spark, run_step)) == [(0,), (1,), (2,)]
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_scratch_tables_are_written_to_configured_folder(spark):
    (file,) = scratch.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.SHARED_FOLDER_SETTING) in file


def test_cluster_without_shared_folder_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(cluster_session)


def test_compressed_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, "two\nlines"), (2, ""), (3, None), (4, 'a "b", c')],
        "key long, text string",
    )
    write_csv(df, str(tmp_path / "packed"), compression="lz4")
    assert {file.suffix for file in (tmp_path / "packed").glob("part-*")} == {".lz4"}
    assert (
        sorted(
            read_csv(
                spark, str(tmp_path / "packed"), df.schema, multi_line=True
            ).collect()
        )
        == df.collect()
    )
