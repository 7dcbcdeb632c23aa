"""Command-line interface. Each command runs one job and prints its report as a line of JSON."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime
from inspect import signature
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stagelift.events import RUN_LOG_COLUMNS, create_run_log_listener
from stagelift.functions.times import resolve_as_of
from stagelift.leads import STAGING_SCHEMA
from stagelift.operators.counts import MATCHED
from stagelift.plans.loads import append_missing, undo_append
from stagelift.plans.maintenance import compact_leads, compact_table
from stagelift.plans.promotion import Promotion
from stagelift.plans.repairs import backfill_table, relink_urls, repair_nul
from stagelift.plans.resumable import ResumablePromotion
from stagelift.plans.status import table_status
from stagelift.queries import named_queries
from stagelift.session import build_session
from stagelift.sources import Table, VersionedTable, open_table
from stagelift.sources.statements import run_sql
from stagelift.sources.streams import stream_parquet
from stagelift.streaming.batches import StreamOptions
from stagelift.streaming.leads import promote_stream

log = logging.getLogger(__name__)

# Exit codes. argparse exits with 2 on invalid arguments.
SUCCEEDED, FAILED, COUNTS_DIFFER = 0, 1, 3

Report = dict[str, Any]
Command = Callable[[SparkSession, argparse.Namespace], Report]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command in ``argv`` and return the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stagelift").setLevel(args.log_level)
    try:
        report = args.command(spark or build_session(), args)
    except Exception as error:
        log.exception("The command failed")
        report = {"error": str(error) or type(error).__name__}
    print(json.dumps(report, default=datetime.isoformat))
    if report.get("error"):
        return FAILED
    return SUCCEEDED if report.get("verdict", MATCHED) == MATCHED else COUNTS_DIFFER


def _promote(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Repair staged leads, append them to the target, verify row counts, and clear staging."""
    listeners = []
    if args.run_log:
        schema = StructType.fromDDL(RUN_LOG_COLUMNS)
        listeners.append(
            create_run_log_listener(
                VersionedTable.open_or_create(spark, args.run_log, schema)
            )
        )
    promotion_cls = ResumablePromotion if args.resumable else Promotion
    return (
        promotion_cls(*_open_tables(spark, args), listeners=listeners)
        .run(args.as_of)
        .to_dict()
    )


def _promote_stream(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Promote each lead file in the landing directory exactly once."""
    (documents,) = _open_tables(spark, args)
    leads = stream_parquet(spark, args.landing, STAGING_SCHEMA)
    target = VersionedTable(spark, args.target)
    options = StreamOptions(args.checkpoint, args.interval)
    promote_stream(leads, documents, target, options, args.as_of).awaitTermination()
    return _build_row_count_report(target)


def _status(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Report whether the staging table is readable and how many leads it contains."""
    return asdict(table_status(*_open_tables(spark, args)))


def _backfill_dates(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Backfill the meeting dates of staged leads in place from their latest documents."""
    return asdict(backfill_table(*_open_tables(spark, args), args.as_of))


def _strip_nul(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Strip any NUL characters (U+0000) from the staged leads in place."""
    return repair_nul(*_open_tables(spark, args)).to_dict()


def _relink(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Correct staged URLs that differ from a document's path only by U+0000, spaces or case."""
    return {"relinked": relink_urls(*_open_tables(spark, args))}


def _append_missing(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Finish an incomplete load by appending only the leads missing from the target."""
    return asdict(append_missing(*_open_tables(spark, args), args.as_of))


def _undo_append(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Roll back an append by deleting the target rows that are still in staging."""
    return {"removed": undo_append(*_open_tables(spark, args))}


def _compact(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Deduplicate the target, keeping the latest row for each lead."""
    return {"removed": compact_leads(*_open_tables(spark, args))}


def _consolidate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Compact a table into a few large files."""
    (table,) = _open_tables(spark, args)
    compact_table(table)
    return _build_row_count_report(table)


def _deliver(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Append a source table to staging. Can run concurrently with a promotion."""
    source, staging = _open_tables(spark, args)
    staging.append(source.read())
    return _build_row_count_report(staging)


def _truncate(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Truncate the staging table without promoting its rows."""
    (staging,) = _open_tables(spark, args)
    staging.truncate()
    return _build_row_count_report(staging)


def _clone(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Create a versioned table as a zero-copy clone of plain Parquet data."""
    return _build_row_count_report(VersionedTable.clone(spark, args.path, args.source))


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> Report:
    """List the folders that a versioned table no longer references."""
    return {"unused_folders": VersionedTable(spark, args.path).unused_folders()}


def _sql(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a SQL statement with tables and values bound as parameters."""
    result_df = run_sql(spark, args.statement, dict(args.table), dict(args.value))
    return _show_or_write(result_df, args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> Report:
    """Run a named query on a directory of Parquet tables without modifying them."""
    query = named_queries()[args.name]
    kwargs = (
        {"as_of": resolve_as_of(args.as_of)}
        if "as_of" in signature(query).parameters
        else {}
    )
    return _show_or_write(query(spark, args.folder, **kwargs), args.output)


def _open_tables(spark: SparkSession, args: argparse.Namespace) -> list[Table]:
    return [open_table(spark, getattr(args, role)) for role in args.roles]


def _build_row_count_report(table: Table) -> Report:
    return {"table": table.name, "rows": table.count()}


def _show_or_write(df: DataFrame, output_path: str | None) -> Report:
    if output_path is None:
        df.show(truncate=False)
        return {"columns": df.columns}
    df.write.parquet(output_path)
    return {
        "output": output_path,
        "rows": df.sparkSession.read.parquet(output_path).count(),
    }


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=TEXT, not '{text}'")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("stagelift", description=__doc__)
    parser.add_argument("--log-level", default="INFO")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *roles: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, roles=roles)
        for role in roles:
            subparser.add_argument(
                f"--{role}", required=True, help="a path or a catalog name"
            )
        return subparser

    promote = add_command("promote", _promote, "staging", "documents", "target")
    promote.add_argument(
        "--resumable",
        action="store_true",
        help="load each lead once despite stops and writers",
    )
    promote.add_argument("--run-log", help="path of a table that gets one row per step")
    stream = add_command("promote-stream", _promote_stream, "documents")
    stream.add_argument(
        "--landing", required=True, help="the folder that Parquet files land in"
    )
    stream.add_argument("--target", required=True, help="the path of a versioned table")
    stream.add_argument(
        "--checkpoint", required=True, help="where the stream keeps its progress"
    )
    stream.add_argument(
        "--interval", help="keep running, and look this often, as in '1 minute'"
    )
    add_command("status", _status, "staging")
    add_command("deliver", _deliver, "source", "staging")
    add_command("truncate", _truncate, "staging")
    backfill = add_command("backfill-dates", _backfill_dates, "staging", "documents")
    add_command("strip-nul", _strip_nul, "staging")
    add_command("relink", _relink, "staging", "documents")
    append = add_command(
        "append-missing", _append_missing, "staging", "documents", "target"
    )
    add_command("undo-append", _undo_append, "staging", "target")
    add_command("compact", _compact, "target")
    add_command("consolidate", _consolidate, "table")

    clone = add_command("clone", _clone)
    clone.add_argument("source")
    clone.add_argument("path")
    add_command("unused-folders", _unused_folders).add_argument("path")

    sql = add_command("sql", _sql)
    sql.add_argument("statement")
    for option in ("--table", "--value"):
        sql.add_argument(
            option,
            type=_parse_assignment,
            action="append",
            default=[],
            metavar="NAME=TEXT",
        )
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("folder")
    for subparser in (sql, query):
        subparser.add_argument(
            "--output", help="a new folder for all rows; else a few are shown"
        )
    for subparser in (promote, stream, backfill, append, query):
        subparser.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the clock, in UTC or a zone; default now",
        )
    return parser
