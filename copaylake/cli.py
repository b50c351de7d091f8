"""The command line: ``python -m copaylake <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from copaylake.incremental.daily import DailyQuoteKpis
from copaylake.incremental.ledger import ClaimLedger
from copaylake.incremental.quotes import CurrentQuotes
from copaylake.operators.profile import preview, compute_table_size
from copaylake.operators.rows import stack
from copaylake.plans.bronze import ingest, ingest_available
from copaylake.plans.gold import GOLD
from copaylake.plans.layer import build_layer
from copaylake.plans.members import build_member_gold, build_member_silver
from copaylake.plans.refresh import rebuild_lake, refresh
from copaylake.plans.silver import PRICING_SILVER, SILVER
from copaylake.privacy.columns import PRESCRIBER_PII_COLUMN_NAMES
from copaylake.privacy.extract import write_claims_extract
from copaylake.privacy.retention import purge_expired
from copaylake.privacy.sweep import scrub_pii_columns
from copaylake.quality.drift import detect_schema_drift
from copaylake.reports import REPORTS
from copaylake.session import build_session
from copaylake.sources import filesystem
from copaylake.sources.landing import Landing
from copaylake.sources.schemas import DRUGS, FEED_SCHEMAS, PLANS
from copaylake.sources.stores import (
    CatalogStore,
    FolderStore,
    Store,
    publish,
    read_feeds,
)
from copaylake.streaming.answers import RequestOutcomes
from copaylake.streaming.audit import AuditIngest, DailyEventKpis, FailureAlerts
from copaylake.streaming.cases import CaseStatus
from copaylake.streaming.job import BATCH_BYTES
from copaylake.streaming.quotes import HourlyQuoteKpis, SilverQuotes
from copaylake.streaming.savings import DailySavings
from copaylake.streaming.sessions import PriceCheckSessions

_CATALOG_PREFIX = "catalog:"

_MERGE_TARGETS = {
    "claim-ledger": ClaimLedger,
    "current-quotes": CurrentQuotes,
    "daily-kpis": DailyQuoteKpis,
}
_STREAMS = {
    "audit-ingest": AuditIngest,
    "case-status": CaseStatus,
    "daily-events": DailyEventKpis,
    "daily-savings": DailySavings,
    "failure-alerts": FailureAlerts,
    "hourly-kpis": HourlyQuoteKpis,
    "request-outcomes": RequestOutcomes,
    "sessions": PriceCheckSessions,
    "silver-quotes": SilverQuotes,
}

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command and print its summary. A failure is raised, so the exit status shows it."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("copaylake").setLevel(logging.INFO)
    summary = args.run(
        spark or build_session(f"copaylake {args.command}", dict(args.conf)), args
    )
    if summary is not None:
        summary.show(args.show, truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Load CSV feeds into Bronze."""
    landing = _resolve_landing(spark, args)
    bronze = _resolve_store(spark, args, "bronze")
    if args.skip_missing:
        return ingest_available(landing, bronze, args.feeds)
    return _get_table_sizes(ingest(landing, bronze, args.feeds))


def _silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build the Silver quotes, alternatives and requests from Bronze."""
    layer = PRICING_SILVER if args.without_requests else SILVER
    return _get_table_sizes(
        build_layer(
            layer,
            _resolve_store(spark, args, "bronze"),
            _resolve_store(spark, args, "silver"),
        )
    )


def _gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build the four Gold tables from Silver."""
    return _get_table_sizes(
        build_layer(
            GOLD,
            _resolve_store(spark, args, "silver"),
            _resolve_store(spark, args, "gold"),
        )
    )


def _member_silver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enrich quotes, alternatives and claims with members, from Bronze or else from CSV."""
    return build_member_silver(
        args.raw,
        _resolve_store(spark, args, "bronze"),
        _resolve_store(spark, args, "silver"),
    )


def _member_gold(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Build the KPIs over member-enriched quotes, from member Silver or straight from Bronze."""
    return _get_table_sizes(
        build_member_gold(
            _resolve_store(spark, args, "source"), _resolve_store(spark, args, "gold")
        )
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Rebuild Bronze, Silver and Gold from the CSV feeds."""
    layers = (
        _resolve_store(spark, args, layer) for layer in ("bronze", "silver", "gold")
    )
    return rebuild_lake(_resolve_landing(spark, args), *layers)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh the Silver and Gold folders, resuming if this run was stopped before."""
    silver = FolderStore(spark, args.silver)
    gold = FolderStore(spark, args.gold)
    return refresh(_resolve_store(spark, args, "bronze"), silver, gold, args.run_id)


def _preview(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the first rows of a table."""
    return preview(_resolve_store(spark, args, "source").read(args.table))


def _drift(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """List the CSV columns that don't look like their declared type."""
    return detect_schema_drift(_resolve_landing(spark, args), args.feeds).filter(
        "drifted"
    )


def _sweep(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write copies of the tables that have identifying columns, without those."""
    return scrub_pii_columns(
        _resolve_store(spark, args, "source"),
        _resolve_store(spark, args, "cleaned"),
        args.extra_names,
        args.feeds,
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the claims with tokens in place of their member and claim ids."""
    write_claims_extract(
        spark, args.data, args.secret_file.read_bytes().strip(), args.output
    )


def _purge(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Erase the people whose coverage ended before a day, or finish a purge that was stopped."""
    return purge_expired(FolderStore(spark, args.lake), args.cut_off)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one Parquet delivery into a stored table. Repeating it changes nothing."""
    table = _MERGE_TARGETS[args.table](spark, args.folder)
    rows = spark.read.parquet(args.delivery)
    if isinstance(table, DailyQuoteKpis):
        table.apply(rows, args.name or args.delivery)
    else:
        table.merge(rows)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start or resume a streaming job."""
    job = _STREAMS[args.job]
    dimensions = (
        read_feeds(spark, args.data or args.inbox, PLANS, DRUGS)
        if job is SilverQuotes
        else []
    )
    query = job(spark, args.folder, *dimensions).start(
        args.inbox, args.every, maxBytesPerTrigger=args.max_bytes
    )
    query.awaitTermination()


def _export(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Write the current rows of a merged or streamed table as one plain Parquet folder."""
    if not filesystem.exists(spark, args.folder):
        raise FileNotFoundError(f"There is no table at {args.folder}")
    if args.table in _MERGE_TARGETS:
        rows = _MERGE_TARGETS[args.table](spark, args.folder).read()
    else:
        rows = _STREAMS[args.table](spark, args.folder).result()
    name = args.table.replace("-", "_")
    return _get_table_sizes({name: publish(name, rows, args.output)})


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a table, check, analysis or model over a Bronze folder."""
    report = REPORTS[args.name]
    options = dict(args.option)
    if "output_dir" in inspect.signature(report).parameters:
        return report(spark, args.data, output_dir=args.output, **options)
    result = report(spark, args.data, **options)
    return publish(args.name, result, args.output) if args.output else result


def _resolve_store(spark: SparkSession, args: argparse.Namespace, option: str) -> Store:
    place = getattr(args, option)
    if place.startswith(_CATALOG_PREFIX):
        return CatalogStore(
            spark,
            place.removeprefix(_CATALOG_PREFIX),
            args.table_format,
            buckets=args.buckets,
        )
    return FolderStore(spark, place)


def _resolve_landing(spark: SparkSession, args: argparse.Namespace) -> Landing:
    options = {"multi_line": not args.single_line, "infer_types": args.infer_types}
    return Landing.first_existing(spark, args.landing, **options)


def _get_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    return (
        stack(compute_table_size(name, table) for name, table in tables.items())
        if tables
        else None
    )


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="copaylake", description="Prescription price analytics on Spark."
    )
    parser.add_argument(
        "--conf", action="append", default=[], type=_setting, metavar="KEY=VALUE"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing",
        nargs="+",
        required=True,
        help="CSV folders; the first that exists is used",
    )
    landing.add_argument(
        "--infer-types", action="store_true", help="take the types from the data"
    )
    landing.add_argument(
        "--single-line",
        action="store_true",
        help="no value has a line break: split large files",
    )
    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--feeds", nargs="+", default=list(FEED_SCHEMAS), help="by default all twelve"
    )

    def add(
        run: Command, *layers: str, shared: Sequence[argparse.ArgumentParser] = ()
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=shared
        )
        command.set_defaults(run=run)
        for layer in layers:
            command.add_argument(
                f"--{layer}",
                required=True,
                help=f"a folder, or {_CATALOG_PREFIX}SCHEMA",
            )
        if layers:
            command.add_argument(
                "--table-format", default="parquet", help="format of catalog tables"
            )
            command.add_argument(
                "--buckets", type=int, help="bucket catalog tables by transaction"
            )
        return command

    command = add(_ingest, "bronze", shared=[landing, feeds])
    command.add_argument(
        "--skip-missing", action="store_true", help="warn of a missing feed and go on"
    )
    command = add(_silver, "bronze", "silver")
    command.add_argument(
        "--without-requests", action="store_true", help="only what Gold needs"
    )
    add(_gold, "silver", "gold")
    command = add(_member_silver, "bronze", "silver")
    command.add_argument(
        "--raw",
        nargs="*",
        default=[],
        help="CSV folders; the first that exists is used",
    )
    add(_member_gold, "source", "gold")
    add(_rebuild, "bronze", "silver", "gold", shared=[landing])

    command = add(_refresh, "bronze")
    command.add_argument("--silver", required=True, help="a folder")
    command.add_argument("--gold", required=True, help="a folder")
    command.add_argument(
        "--run-id", required=True, help="the same id resumes, a new one starts over"
    )

    add(_preview, "source").add_argument("table")
    add(_drift, shared=[landing, feeds])
    command = add(_sweep, "source", "cleaned", shared=[feeds])
    command.add_argument(
        "--extra-names",
        nargs="*",
        default=PRESCRIBER_PII_COLUMN_NAMES,
        help="further identifying columns",
    )

    command = add(_extract)
    command.add_argument("--data", required=True, help="the Bronze folder")
    command.add_argument("--output", required=True, help="a folder")
    command.add_argument(
        "--secret-file",
        required=True,
        type=Path,
        help="a local file that holds the secret",
    )

    command = add(_purge)
    command.add_argument(
        "--lake", required=True, help="the Bronze folder, whose tables are overwritten"
    )
    command.add_argument(
        "--cut-off",
        required=True,
        type=date.fromisoformat,
        help="a day such as 2025-07-01",
    )

    command = add(_merge)
    command.add_argument("table", choices=_MERGE_TARGETS)
    command.add_argument("--folder", required=True, help="where the table is stored")
    command.add_argument("--delivery", required=True, help="the Parquet files to merge")
    command.add_argument(
        "--name", help="what daily-kpis knows the delivery by; by default its path"
    )

    command = add(_stream)
    command.add_argument("job", choices=_STREAMS)
    command.add_argument(
        "--inbox",
        required=True,
        help="has a folder per feed, in which Parquet files arrive",
    )
    command.add_argument(
        "--folder",
        required=True,
        help="where the job keeps its tables and its checkpoint",
    )
    command.add_argument(
        "--data", help="the Bronze folder with plans and drugs; by default the inbox"
    )
    command.add_argument(
        "--every", help='an interval such as "1 minute"; by default stop when caught up'
    )
    command.add_argument(
        "--max-bytes",
        type=int,
        default=BATCH_BYTES,
        help="input per feed and micro-batch",
    )

    command = add(_export)
    # The streamed Silver quotes are plain Parquet already.
    command.add_argument(
        "table", choices=sorted({*_MERGE_TARGETS, *_STREAMS} - {"silver-quotes"})
    )
    command.add_argument("--folder", required=True, help="as given to merge or stream")
    command.add_argument("--output", required=True, help="a folder")

    command = add(_report)
    command.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    command.add_argument("--data", required=True, help="the Bronze folder")
    command.add_argument(
        "--output", help="a folder for the tables; without one, nothing is kept"
    )
    command.add_argument(
        "--option",
        action="append",
        default=[],
        type=_setting,
        metavar="KEY=VALUE",
        help="an argument of the report",
    )
    return parser
