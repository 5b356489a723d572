"""Command-line interface with one subcommand per job, for manual or scheduled runs.

A *store* argument is a folder that jobs publish tables to, on any file system Spark can access.
Configure the session with ``spark-submit`` and ``--conf``. The Spark UI is disabled by default.
"""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from showloom.model import SCHEMAS, WAREHOUSE_TABLES
from showloom.operators.constraints import validate_schema
from showloom.plans import delivery, end_to_end, ingest, normalize, serving, views
from showloom.query_index import all_queries
from showloom.sources.csv_files import write_csv
from showloom.sources.database import Database
from showloom.sources.documents import Source
from showloom.sources.folder import TableFolder
from showloom.sources.store import Release, Store
from showloom.streaming import intake, monitors, upkeep
from showloom.streaming.feeds import read_parquet_stream
from showloom.warehouse import integrity, merging, repair, replay

STREAM_JOBS = {
    "stage": intake.StageRecords,
    "clean": intake.CleanTitles,
    "dedupe": intake.DeduplicateDeliveries,
    "shows": upkeep.UpsertShows,
    "casting": upkeep.MaintainCasting,
    "genre-years": upkeep.CountGenreYears,
    "quality": monitors.DailyQuality,
    "unknown-names": monitors.UnknownNames,
}


def _load_json_config(path: str | None) -> dict:
    """Load a JSON config file. Using a file keeps credentials out of the process list."""
    return json.loads(Path(path).read_text(encoding="utf-8")) if path else {}


def _read_titles(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.staging:
        return ingest.staged_titles(Store(spark, args.staging))
    source = Source(args.format, args.source, _load_json_config(args.options))
    return normalize.read_current_titles(spark, source)


def _output_result(result: DataFrame, args: Namespace) -> None:
    if not args.output:
        result.show(truncate=60)
    elif args.csv:
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run the full pipeline from source CSV files to exports, or resume an interrupted run."""
    end_to_end.build_catalog(
        args.csv_folder, end_to_end.Stations.under(spark, args.root)
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Stage a folder of source CSV files, unless the staging table is already populated."""
    ingest.ingest(args.csv_folder, Store(spark, args.staging))


def _normalize(spark: SparkSession, args: Namespace) -> None:
    """Build the nine warehouse tables from staged documents, overwriting existing tables."""
    normalize.rebuild(_read_titles(spark, args), Store(spark, args.warehouse))


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Import the nine existing <table>.parquet warehouse tables into a store, unchanged."""
    tables = TableFolder(spark, args.data_dir)
    Store(spark, args.warehouse).publish(
        {name: tables[name] for name in WAREHOUSE_TABLES}
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge staged documents into the warehouse, preserving existing keys."""
    warehouse = Store(spark, args.warehouse)
    merging.merge_titles(_read_titles(spark, args), warehouse.current(), warehouse)


def _correct(spark: SparkSession, args: Namespace) -> None:
    """Replay a Parquet change log of field updates, deletes and key changes, in order."""
    warehouse = Store(spark, args.warehouse)
    change_log = validate_schema(
        spark.read.parquet(args.corrections), SCHEMAS["corrections"]
    )
    replay.replay_log(warehouse.current(), change_log, warehouse)


def _check(spark: SparkSession, args: Namespace) -> int:
    """Check all key constraints. Exits with status 1 if any is violated."""
    report = integrity.check_constraints(Store(spark, args.warehouse).current())
    report.to_frame(spark).show(truncate=False)
    return 0 if report.accepted else 1


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Drop duplicate rows, and quarantine conflicting and orphaned ones."""
    warehouse = Store(spark, args.warehouse)
    repair.repair(warehouse.current(), warehouse)["repair_summary"].show(truncate=False)


def _views(spark: SparkSession, args: Namespace) -> None:
    """Save or refresh the five business reports and the all-join view."""
    save_views = views.create_missing if args.if_absent else views.refresh_together
    save_views(
        views.ALL_VIEWS,
        Store(spark, args.warehouse).current(),
        Store(spark, args.views),
    )


def _print_paths(release: Release) -> None:
    for name in sorted(release):
        print(name, *release.paths(name))


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the warehouse tables and the all-join view as CSV, and print the output paths."""
    warehouse = Store(spark, args.warehouse).current()
    _print_paths(delivery.export_csv(warehouse, Store(spark, args.exports)))


def _serve(spark: SparkSession, args: Namespace) -> None:
    """Refresh <root>/views from the warehouse, and publish its CSV exports in <root>/exports."""
    serving.serve(spark, Store(spark, args.warehouse).current(), args.root)


def _paths(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of a store's current tables or exports."""
    _print_paths(Store(spark, args.store).current())


def _load(spark: SparkSession, args: Namespace) -> None:
    """Replace tables in a database. The connection is a JSON file with url and options."""
    database = Database(**_load_json_config(args.connection))
    delivery.load_database(
        spark, Store(spark, args.store).current(), database, args.tables
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that land in a folder."""
    schema = SCHEMAS["csv_records" if args.job == "stage" else "raw_titles"]
    if bool(args.warehouse) != (args.job == "unknown-names"):
        raise SystemExit(
            "--warehouse goes with --job unknown-names, and only with that"
        )
    extra_args = [Store(spark, args.warehouse).current()] if args.warehouse else []
    job = STREAM_JOBS[args.job](Store(spark, args.store), *extra_args)
    stream_df = read_parquet_stream(spark, args.folder, schema)
    if args.every:
        job.start(stream_df, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(stream_df)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL statement over the tables of a store."""
    Store(spark, args.store).current().register_views()
    _output_result(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of <table>.parquet tables."""
    _output_result(all_queries()[args.name](spark, args.data_dir), args)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="showloom", description=__doc__)
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="for Spark",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    add_command("run", _run, "csv_folder", "root")
    add_command("ingest", _ingest, "csv_folder", "staging")
    for name, action in (("normalize", _normalize), ("merge", _merge)):
        build_parser = add_command(name, action, "warehouse")
        build_parser.add_argument("--staging", help="a store that ingest has filled")
        build_parser.add_argument(
            "--source", help="or else: the path of staged documents"
        )
        build_parser.add_argument(
            "--format", default="parquet", help="their Spark format"
        )
        build_parser.add_argument(
            "--options", help="JSON file with options for that format"
        )
    add_command("adopt", _adopt, "data_dir", "warehouse")
    add_command("correct", _correct, "corrections", "warehouse")
    add_command("check", _check, "warehouse")
    add_command("repair", _repair, "warehouse")
    views_parser = add_command("views", _views, "warehouse", "views")
    views_parser.add_argument(
        "--if-absent", action="store_true", help="leave existing views untouched"
    )
    add_command("export", _export, "warehouse", "exports")
    add_command("serve", _serve, "warehouse", "root")
    add_command("paths", _paths, "store")
    load_parser = add_command("load", _load, "store", "connection")
    load_parser.add_argument(
        "--tables", nargs="+", default=WAREHOUSE_TABLES, help="default: the nine"
    )

    stream_parser = add_command("stream", _stream, "folder", "store")
    stream_parser.add_argument("--job", required=True, choices=STREAM_JOBS)
    stream_parser.add_argument(
        "--warehouse", help="the store whose names count as known"
    )
    stream_parser.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    query_parser = add_command("query", _query, "data_dir")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    for command_parser in (
        query_parser,
        add_command("sql", _sql, "store", "statement"),
    ):
        command_parser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
        command_parser.add_argument(
            "--csv", action="store_true", help="write that folder as CSV instead"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("showloom").setLevel(logging.INFO)
    config = {"spark.ui.enabled": "false", **dict(args.conf)}
    spark = SparkSession.builder.appName("showloom").config(map=config).getOrCreate()
    return args.action(spark, args) or 0
