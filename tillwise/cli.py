"""Command-line interface: `python -m tillwise --help`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillwise.clock import now
from tillwise.dataset import Dataset
from tillwise.jobs import campaign_tables, modelling, profile_store, star_schema
from tillwise.jobs.loaded_data import with_warehouse_tables
from tillwise.jobs.refresh import STAGES, Refresh
from tillwise.jobs.retention_run import run_retention
from tillwise.jobs.warehouse_audit import audit_warehouse
from tillwise.models.bundle import Bundle
from tillwise.plans.catalog import QUERIES
from tillwise.session import get_session
from tillwise.sources.files import FREE_TEXT_TABLES, InputFolder
from tillwise.sources.warehouse import Warehouse
from tillwise.streaming import purchases, redemptions, scores
from tillwise.streaming.runner import read_file_stream

# Maps each stream name to its source table.
STREAMS = {
    "weekly_spend": "fact_transactions",
    "household_metrics": "fact_transactions",
    "campaign_lift": "fact_transactions",
    "redemptions": "coupon_redempt",
    "scores": "scoring_requests",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30} {inspect.getdoc(query)}")
        return
    if args.command == "stream" and args.name == "scores" and not args.bundle:
        parser.error("the scores stream needs --bundle")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = get_session(args.master)
    data = Dataset.of(
        InputFolder(
            spark, args.input, args.format, (*FREE_TEXT_TABLES, *args.multi_line)
        )
    )
    args.handler(args, data, Warehouse(spark, args.warehouse))


def _cmd_query(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    query = QUERIES[args.name]
    cli_options = {"warehouse_dir": args.warehouse, "bundle_dir": args.bundle}
    options = {
        name: value
        for name, value in cli_options.items()
        if name in inspect.signature(query).parameters
    }
    result_df = query(data.spark, args.input, **options)
    _show(
        warehouse.replace(f"result_{args.name}", result_df)
        if args.warehouse
        else result_df
    )


def _cmd_refresh(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    _show(Refresh(data, warehouse, now(), args.run_id).run(args.stop_after))


def _cmd_load(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    if args.part == "purchases":
        star_schema.load_star_schema(data.inputs, warehouse)
        _show(star_schema.load_outcomes(warehouse))
    elif args.part == "delivery":
        _show(star_schema.load_delivery(data.inputs, warehouse))
    else:
        _show(campaign_tables.load_campaign_files(data.inputs, warehouse))


def _cmd_audit(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    _show(audit_warehouse(data, warehouse, Warehouse(data.spark, args.findings)))


def _cmd_retain(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    _show(
        run_retention(
            with_warehouse_tables(data, warehouse), args.bundle, warehouse, now()
        )
    )


def _cmd_enrich(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    warehouse_data = with_warehouse_tables(data, warehouse)
    profile_store.resume_enrichment(
        warehouse_data.lines, warehouse_data.redemption_counts, warehouse, now()
    )


def _cmd_train(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    print(
        modelling.save_bundle(
            modelling.train_models(with_warehouse_tables(data, warehouse)),
            warehouse,
            now(),
        )
    )


def _cmd_publish(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    modelling.publish_all(
        Bundle.load(data.spark, args.bundle),
        with_warehouse_tables(data, warehouse).features,
        warehouse,
        now(),
    )


def _cmd_score(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    responses_df = modelling.score_requests(
        Bundle.load(data.spark, args.bundle), data["scoring_requests"], warehouse
    )
    _show(responses_df.groupBy("status").count())


def _cmd_stream(args: argparse.Namespace, data: Dataset, warehouse: Warehouse) -> None:
    _start_stream(
        args, with_warehouse_tables(data, warehouse), warehouse
    ).awaitTermination()


def _start_stream(
    args: argparse.Namespace, data: Dataset, warehouse: Warehouse
) -> StreamingQuery:
    stream_df = read_file_stream(
        data.spark, args.arrivals, STREAMS[args.name], args.files_per_batch
    )
    match args.name:
        case "weekly_spend":
            return purchases.start_weekly_spend(stream_df, warehouse, args.every)
        case "household_metrics":
            return purchases.start_household_metrics(stream_df, warehouse, args.every)
        case "campaign_lift":
            return purchases.start_campaign_lift(
                stream_df, data.events, warehouse, args.every
            )
        case "redemptions":
            parent_dfs = data.campaigns, data.households, data.coupons
            return redemptions.start_redemption_ingest(
                stream_df, *parent_dfs, warehouse, args.every
            )
        case _:
            return scores.start_score_sync(
                stream_df, Bundle.load(data.spark, args.bundle), warehouse, args.every
            )


def _show(df: DataFrame) -> None:
    df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillwise", description="Customer analytics for grocery loyalty data."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    def add_command(
        name: str, handler: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--input", required=True, help="folder with the input tables"
        )
        subparser.add_argument(
            "--warehouse", required=name != "query", help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--master",
            help="Spark master, such as local[8]; by default that of spark-submit",
        )
        if name != "query":
            subparser.add_argument(
                "--format",
                choices=["parquet", "csv", "json", "orc"],
                help="format of the input tables",
            )
            subparser.add_argument(
                "--multi-line",
                action="append",
                metavar="TABLE",
                help="CSV with quoted line breaks",
            )
        subparser.set_defaults(handler=handler, format="parquet", multi_line=[])
        return subparser

    query = add_command(
        "query",
        _cmd_query,
        "run a ready-made query; with --warehouse, also store it as result_<name>",
    )
    query.add_argument("name", choices=list(QUERIES), metavar="name")

    refresh = add_command(
        "refresh",
        _cmd_refresh,
        "load the warehouse, build the profiles and refresh the metric store",
    )
    refresh.add_argument(
        "--run-id",
        required=True,
        help="name of this refresh; use it again to resume after a stop",
    )
    refresh.add_argument("--stop-after", choices=STAGES)

    load = add_command(
        "load",
        _cmd_load,
        "load the purchases, a later delivery or the campaign files, accounting for each row",
    )
    load.add_argument("part", choices=["purchases", "delivery", "campaigns"])
    audit = add_command(
        "audit",
        _cmd_audit,
        "compare what the warehouse holds with what the input files say it should",
    )
    audit.add_argument(
        "--findings", help="folder for the missing, surplus and orphan rows"
    )
    add_command(
        "enrich",
        _cmd_enrich,
        "compute the metrics of the stored profiles that still show no spend",
    )

    add_command(
        "train",
        _cmd_train,
        "fit the churn and value models, save them as a bundle and print its path",
    )
    publish = add_command(
        "publish",
        _cmd_publish,
        "score every buyer with a bundle and update the score tables and profiles",
    )
    retain = add_command(
        "retain",
        _cmd_retain,
        "score and explain every buyer with a bundle, and draw the retention audiences",
    )
    score = add_command(
        "score", _cmd_score, "answer the scoring requests with a bundle"
    )

    stream = add_command(
        "stream", _cmd_stream, "keep a table current from arriving Parquet files"
    )
    stream.add_argument("name", choices=list(STREAMS))
    stream.add_argument(
        "--arrivals", required=True, help="folder in which the files arrive"
    )
    stream.add_argument(
        "--every", help='interval such as "5 minutes"; without it, end once caught up'
    )
    stream.add_argument("--files-per-batch", type=int)

    for command_parser in (publish, retain, score, stream, query):
        command_parser.add_argument(
            "--bundle",
            required=command_parser not in (stream, query),
            help="path that `train` printed",
        )
    return parser
