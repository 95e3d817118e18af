"""Command-line interface: ``python -m tillhouse <command> --help``.

The exit status is 0 on success and 1 if a step, a quality rule, the audit or the reconciliation failed.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.bronze.archive import RETENTION_DAYS, Archive
from tillhouse.bronze.conversion import convert
from tillhouse.bronze.copies import POLICIES, Bronze
from tillhouse.bronze.ingest import Copy, ingest
from tillhouse.functions.dates import utc_today
from tillhouse.history.audit import audit
from tillhouse.history.change_feed import write_merged_changes
from tillhouse.history.snapshots import read_load_log, snapshot_tables
from tillhouse.history.store import History, MergeOptions
from tillhouse.history.upsert import LatestRows
from tillhouse.inputs import LakeTables
from tillhouse.marts.incremental import IncrementalSalesMart
from tillhouse.marts.publish import (
    MARTS,
    PREVIEW_ROWS,
    SALES_MART,
    rebuild_mart,
    serve_mart,
)
from tillhouse.marts.reconciliation import build_revenue_bridge
from tillhouse.marts.star_export import export_from_lake
from tillhouse.plans.daily_run import ControlTotal, run_day
from tillhouse.plans.erasure import erase_customers
from tillhouse.plans.gated_build import NodeResult, build_day
from tillhouse.quality.key_guard import validate_all_keys
from tillhouse.quality.report import (
    run_quality_checks,
    get_loads_for_day,
    store_failures,
)
from tillhouse.reports import REPORTS
from tillhouse.session import build_session, run_in_parallel
from tillhouse.sources.database import Database
from tillhouse.sources.extracts import Extracts
from tillhouse.sources.protocol import SOURCE_TIMEOUT, Source
from tillhouse.storage.compaction import TARGET_FILE_BYTES, compact
from tillhouse.storage.files import Folder
from tillhouse.storage.lake import Lake
from tillhouse.storage.versioned import VersionedTable, leftovers
from tillhouse.streaming.customer_history import CustomerHistoryStream
from tillhouse.streaming.delivery_alerts import LateDeliveryAlerts
from tillhouse.streaming.landing import OrderRowLanding
from tillhouse.streaming.order_lines import OrderLineJoin
from tillhouse.streaming.quality_monitor import CustomerQualityMonitor
from tillhouse.streaming.sales_dedup import SalesDedup
from tillhouse.streaming.store_revenue import DailyStoreRevenue
from tillhouse.tables import SALES, SOURCE_SCHEMA, TABLES

EXIT_FAILURE = 1
JDBC_CREDENTIALS = {
    "user": "TILLHOUSE_JDBC_USER",
    "password": "TILLHOUSE_JDBC_PASSWORD",
}
STREAMS = {
    job.name: job
    for job in (
        CustomerHistoryStream,
        CustomerQualityMonitor,
        DailyStoreRevenue,
        LateDeliveryAlerts,
        OrderLineJoin,
        OrderRowLanding,
        SalesDedup,
    )
}
OPTIONS = {
    "--source": dict(required=True, help="a JDBC URL or a folder of extracts"),
    "--input": dict(
        required=True, help="the root folder of a lake, or a folder of extracts"
    ),
    "--schema": dict(
        default=SOURCE_SCHEMA, help="the source schema (default: %(default)s)"
    ),
    "--readers": dict(
        type=int, default=8, help="JDBC connections per table (default: %(default)s)"
    ),
    "--timeout": dict(
        type=float,
        default=SOURCE_TIMEOUT,
        help="seconds allowed per table (default: %(default)s)",
    ),
    "--types": dict(
        nargs=2,
        action="append",
        metavar=("TABLE", "DDL"),
        help="convert while copying, as in sales 'quantity tinyint'",
    ),
    "--lake": dict(required=True, help="the root folder of the lake"),
    "--prefix": dict(
        default="", help="goes before the name of every database in the catalog"
    ),
    "--run-date": dict(
        type=date.fromisoformat, help="yyyy-MM-dd (default: today in UTC)"
    ),
    "--table": dict(required=True, choices=TABLES),
    "--tables": dict(nargs="+", choices=TABLES, default=list(TABLES)),
    "--marts": dict(nargs="+", choices=MARTS, default=list(MARTS)),
    "--name": dict(required=True, help="the source table"),
    "--target-schema": dict(
        required=True,
        help="columns and types, such as 'quantity tinyint, code varchar(3)'",
    ),
    "--policy": dict(
        choices=POLICIES,
        default="latest",
        help="'first' leaves an existing table where it is",
    ),
    "--resume": dict(
        action="store_true", help="keep the copies that an earlier attempt finished"
    ),
    "--follow-source": dict(
        action="store_true", help="add and track columns that a source table gains"
    ),
    "--max-deleted-share": dict(
        type=float,
        help="refuse a load that lacks more than this share of the open keys",
    ),
    "--store-failures": dict(
        action="store_true", help="keep the failing rows under quality/ in the lake"
    ),
    "--output": dict(
        help="a new folder to write the result to as Parquet (default: show its first rows)"
    ),
    "--inbox": dict(
        required=True,
        help="the folder in which files arrive, with one subfolder per table",
    ),
    "--interval": dict(
        help="keep running with a batch every interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int),
    "--finish": dict(
        action="store_true", help="the stream has ended, so its last load is complete"
    ),
    "--requests": dict(
        required=True, help="Parquet with the customer_key of each account to erase"
    ),
    "--retention-days": dict(
        type=int,
        default=RETENTION_DAYS,
        help="archive older copies (default: %(default)s)",
    ),
    "--folder": dict(required=True, help="the root folder of a Parquet table"),
    "--partition-column": dict(
        required=True, help="the column that names the table's folders"
    ),
    "--file-bytes": dict(
        type=int,
        default=TARGET_FILE_BYTES,
        help="the size to aim for (default: %(default)s)",
    ),
    "job": dict(choices=STREAMS),
    "report": dict(
        choices=REPORTS, metavar="report", help="one of: " + ", ".join(sorted(REPORTS))
    ),
}
LAKE_OPTIONS = ("--lake", "--prefix")
DAILY_OPTIONS = (*LAKE_OPTIONS, "--schema", "--run-date")
SOURCE_OPTIONS = ("--source", "--readers", "--timeout", "--types", "--resume")
MERGE_OPTIONS = ("--follow-source", "--max-deleted-share")

Handler = Callable[[SparkSession, Namespace], "int | None"]
COMMANDS: dict[str, tuple[Handler, tuple[str, ...]]] = {}


def command(name: str, *options: str) -> Callable[[Handler], Handler]:
    def register(handler: Handler) -> Handler:
        COMMANDS[name] = handler, options
        return handler

    return register


@command("run", *SOURCE_OPTIONS, *DAILY_OPTIONS, *MERGE_OPTIONS)
def _run(spark: SparkSession, args: Namespace) -> None:
    """Ingest, snapshot and rebuild the marts for one day. Rerun to complete or correct that day."""
    source = _open_source(spark, args)
    lake = _open_lake(spark, args)
    totals = run_day(
        source, lake, args.run_date, options=_merge_options(args), **_copy_options(args)
    )
    _print_table(ControlTotal._fields, totals)


@command("build", *SOURCE_OPTIONS, *DAILY_OPTIONS, *MERGE_OPTIONS)
def _build(spark: SparkSession, args: Namespace) -> int | None:
    """Like run, but skip everything downstream of a load that fails a quality rule."""
    lake = _open_lake(spark, args)
    ingest(_open_source(spark, args), lake, args.run_date, **_copy_options(args))
    node_results, failed_rules = build_day(
        _bronze(spark, args), lake, args.run_date, options=_merge_options(args)
    )
    _print_table(NodeResult._fields, node_results)
    if failed_rules:
        _print_table(failed_rules[0].asDict(), failed_rules)
    return EXIT_FAILURE if failed_rules else None


@command("ingest", *SOURCE_OPTIONS, *DAILY_OPTIONS)
def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Copy every base table of the source into the day's raw folder, and register it."""
    _print_table(
        Copy._fields,
        ingest(
            _open_source(spark, args),
            _open_lake(spark, args),
            args.run_date,
            **_copy_options(args),
        ),
    )


@command("register", *DAILY_OPTIONS, "--name", "--policy")
def _register(spark: SparkSession, args: Namespace) -> None:
    """Register one day's raw copy of a table in the catalog."""
    print(_bronze(spark, args).register(args.name, args.run_date, args.policy))


@command("convert", *DAILY_OPTIONS, "--name", "--target-schema", "--output")
def _convert(spark: SparkSession, args: Namespace) -> None:
    """Cast one day's raw copy of a table to a target schema, counting truncated or lost values."""
    _write_or_show(
        convert(
            _bronze(spark, args).read(args.name, args.run_date), args.target_schema
        ),
        args.output,
    )


@command("test", *DAILY_OPTIONS, "--store-failures")
def _test(spark: SparkSession, args: Namespace) -> int | None:
    """Run all column-level quality checks on the day's raw copies."""
    loads = _read_ingested_loads(spark, args)
    results = run_quality_checks(loads).orderBy(
        "table_name", "column_name", "rule_name"
    )
    result_rows = results.collect()
    _print_table(results.columns, result_rows)
    if args.store_failures:
        store_failures(
            loads,
            VersionedTable(_open_lake(spark, args).root / "quality" / "failing_rows"),
        )
    return None if all(row.passed for row in result_rows) else EXIT_FAILURE


@command("guard", *DAILY_OPTIONS, "--output")
def _guard(spark: SparkSession, args: Namespace) -> None:
    """List invalid keys in the day's raw copies, and write their rows to quality/quarantine in the lake."""
    _write_or_show(
        validate_all_keys(
            _read_ingested_loads(spark, args),
            _open_lake(spark, args).root / "quality" / "quarantine",
        ),
        args.output,
    )


@command("snapshot", *DAILY_OPTIONS, "--tables", *MERGE_OPTIONS)
def _snapshot(spark: SparkSession, args: Namespace) -> None:
    """Merge the day's raw copies into their history tables."""
    snapshot_tables(
        _bronze(spark, args),
        _open_lake(spark, args),
        args.run_date,
        args.tables,
        _merge_options(args),
    )


@command("backfill", *DAILY_OPTIONS, "--table")
def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill a history table from a raw copy that was ingested after later days had been merged."""
    history = History(_open_lake(spark, args), TABLES[args.table])
    next_dates = [
        load_date for load_date in history.load_dates() if load_date > args.run_date
    ][:1]
    bronze = _bronze(spark, args)
    loads = bronze.extracts(args.table, [args.run_date, *next_dates])
    history.backfill(loads, args.run_date, bronze.copy_id(args.table, args.run_date))
    history.register()


@command("log", *LAKE_OPTIONS, "--tables")
def _log(spark: SparkSession, args: Namespace) -> None:
    """Show what each merged load inserted, changed, deleted and quarantined."""
    load_log = read_load_log(spark, _open_histories(spark, args)).orderBy(
        "table_name", "load_date"
    )
    _print_table(load_log.columns, load_log.collect())


@command("audit", *LAKE_OPTIONS, "--tables")
def _audit(spark: SparkSession, args: Namespace) -> int | None:
    """Check the history tables for overlapping or inverted validity intervals."""
    totals = audit(_open_histories(spark, args)).collect()
    _print_table(totals[0].asDict(), totals)
    return EXIT_FAILURE if any(row.broken_versions for row in totals) else None


@command("as-of", *LAKE_OPTIONS, "--run-date", "--table", "--output")
def _as_of(spark: SparkSession, args: Namespace) -> None:
    """Read a table as of a past date."""
    _write_or_show(
        History(_open_lake(spark, args), TABLES[args.table]).as_of(args.run_date),
        args.output,
    )


@command("upsert", *DAILY_OPTIONS, "--table")
def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the day's raw copy into a table with one row per key, using soft deletes."""
    bronze = _bronze(spark, args)
    latest_rows = LatestRows(_open_lake(spark, args), TABLES[args.table])
    if args.run_date not in LakeTables(bronze).load_dates(args.table):
        raise SystemExit(f"{args.table} has no accepted load of {args.run_date}")
    latest_rows.merge(
        bronze.read(args.table, args.run_date),
        args.run_date,
        bronze.copy_id(args.table, args.run_date),
    )
    print(latest_rows.register())


@command("change-feed", *LAKE_OPTIONS, "--run-date")
def _change_feed(spark: SparkSession, args: Namespace) -> None:
    """Write the inserts, updates and deletes of a merged sales load to feeds/sales in the lake."""
    lake = _open_lake(spark, args)
    write_merged_changes(
        lake.root / "feeds" / "sales", History(lake, SALES), args.run_date
    )


@command("marts", *LAKE_OPTIONS, "--marts")
def _marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild marts from the open versions in their history tables."""
    row_counts = run_in_parallel(
        spark,
        lambda name: rebuild_mart(_open_lake(spark, args), name).count(),
        args.marts,
    )
    _print_table(("mart_name", "row_count"), zip(args.marts, row_counts))


@command("reconcile", *LAKE_OPTIONS, "--schema")
def _reconcile(spark: SparkSession, args: Namespace) -> int | None:
    """Reconcile revenue between the latest raw sales and the sales mart."""
    bronze = _bronze(spark, args)
    bridge = build_revenue_bridge(
        LakeTables(bronze), serve_mart(bronze.lake, SALES_MART)
    ).orderBy("currency_code")
    currency_rows = bridge.collect()
    _print_table(bridge.columns, currency_rows)
    return EXIT_FAILURE if any(row.unexplained for row in currency_rows) else None


@command("refresh", *LAKE_OPTIONS, "--run-date")
def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the incremental sales mart up to the run date, updating only changed rows."""
    mart = IncrementalSalesMart(_open_lake(spark, args))
    mart.refresh(args.run_date)
    print(mart.register())


@command("export", *LAKE_OPTIONS, "--schema")
def _export(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the denormalized sales table for reporting tools from the day's raw copies."""
    print(export_from_lake(_bronze(spark, args)))


@command("preview", *LAKE_OPTIONS, "--marts")
def _preview(spark: SparkSession, args: Namespace) -> None:
    """Show a few rows of each mart, read by its table name."""
    for name in args.marts:
        print(name)
        serve_mart(_open_lake(spark, args), name).show(PREVIEW_ROWS)


@command("erase", *LAKE_OPTIONS, "--schema", "--requests")
def _erase(spark: SparkSession, args: Namespace) -> int | None:
    """Redact accounts in the customer history and mart. List stale folders and fail if any remain."""
    loads = LakeTables(_bronze(spark, args), with_refused=True).raw("customer")
    stale_folders = erase_customers(
        _open_lake(spark, args), spark.read.parquet(args.requests), loads
    )
    _print_table(["folder_to_remove"], zip(stale_folders))
    return EXIT_FAILURE if stale_folders else None


@command("archive", *LAKE_OPTIONS, "--schema", "--tables", "--retention-days")
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Add expired raw copies to a compact archive per table, and list their folders, which can then be removed."""
    archives = [Archive(_bronze(spark, args), table) for table in args.tables]
    folders = run_in_parallel(
        spark, lambda archive: archive.take_expired(args.retention_days), archives
    )
    _print_table(["folder_to_remove"], ([path] for paths in folders for path in paths))


@command("restore", *DAILY_OPTIONS, "--name", "--output")
def _restore(spark: SparkSession, args: Namespace) -> None:
    """Read one day's raw copy of a table back from the archive."""
    _write_or_show(
        Archive(_bronze(spark, args), args.name).restore(args.run_date), args.output
    )


@command("compact", "--folder", "--partition-column", "--file-bytes")
def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of a partitioned Parquet table, and list the replaced folders."""
    _print_table(
        ["folder_to_remove"],
        zip(
            compact(Folder(spark, args.folder), args.partition_column, args.file_bytes)
        ),
    )


@command("leftovers", *LAKE_OPTIONS)
def _leftovers(spark: SparkSession, args: Namespace) -> None:
    """List orphaned folders left by superseded table versions and interrupted jobs."""
    for path in leftovers(_open_lake(spark, args).root):
        print(path)


@command(
    "stream",
    "job",
    "--inbox",
    *LAKE_OPTIONS,
    "--interval",
    "--files-per-batch",
    "--finish",
)
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job. By default it stops after processing all available files."""
    job = STREAMS[args.job](_open_lake(spark, args))
    job.run(Folder(spark, args.inbox), args.interval, args.files_per_batch)
    if args.finish:
        job.finish()


@command("report", "report", "--input", "--output")
def _report(spark: SparkSession, args: Namespace) -> None:
    """Run an analysis or a model over a lake or a folder of extracts."""
    _write_or_show(REPORTS[args.report](spark, args.input), args.output)


def main(argv: Sequence[str] | None = None) -> int:
    parser = ArgumentParser(
        prog="tillhouse", description="A retail lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    args = parser.parse_args(argv)
    # Resolve the run date once, so a run that crosses midnight writes to a single day's folder.
    args.run_date = getattr(args, "run_date", None) or utc_today()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.handler(build_session(), args) or 0


def _open_source(spark: SparkSession, args: Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return Extracts(spark, args.source, args.schema)
    credentials = {
        option: os.environ[env_var]
        for option, env_var in JDBC_CREDENTIALS.items()
        if env_var in os.environ
    }
    return Database(
        spark, args.source, args.schema, args.readers, credentials, args.timeout
    )


def _open_lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.at(spark, args.lake, args.prefix)


def _bronze(spark: SparkSession, args: Namespace) -> Bronze:
    return Bronze(_open_lake(spark, args), args.schema)


def _read_ingested_loads(spark: SparkSession, args: Namespace) -> dict[str, DataFrame]:
    loads = get_loads_for_day(spark, _bronze(spark, args), args.run_date)
    if not loads:
        raise SystemExit(f"nothing was ingested on {args.run_date}")
    return loads


def _copy_options(args: Namespace) -> dict:
    return {
        "resume": args.resume,
        "target_types": dict(args.types or []),
        "timeout": args.timeout,
    }


def _merge_options(args: Namespace) -> MergeOptions:
    return MergeOptions(args.follow_source, args.max_deleted_share)


def _open_histories(spark: SparkSession, args: Namespace) -> list[History]:
    return [History(_open_lake(spark, args), TABLES[table]) for table in args.tables]


def _print_table(header: Iterable[str], rows: Iterable[Sequence]) -> None:
    lines = [list(header), *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*lines)]
    for line in lines:
        print(
            "  ".join(value.ljust(width) for value, width in zip(line, widths)).rstrip()
        )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        Folder(df.sparkSession, output_path).write(df)
    else:
        df.show()
