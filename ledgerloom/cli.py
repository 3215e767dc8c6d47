"""Run a batch job, streaming job or query. Designed to be invoked by cron or another scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import tables
from ledgerloom.functions.times import Ticks
from ledgerloom.jobs import (
    changes,
    exports,
    prices,
    purge,
    refresh,
    reports,
    setup,
    transactions,
)
from ledgerloom.operators.access import filter_visible_rows
from ledgerloom.operators.catalogue import create_seed_listings
from ledgerloom.operators.holdings import get_user_holdings
from ledgerloom.plans import all_queries
from ledgerloom.plans.defaults import get_time_arguments
from ledgerloom.session import build_session
from ledgerloom.sources.feeds import read_feed
from ledgerloom.sources.warehouse import Warehouse
from ledgerloom.streaming import activity as activity_streams
from ledgerloom.streaming import ledger as ledger_streams
from ledgerloom.streaming import prices as price_streams
from ledgerloom.streaming import values as value_streams
from ledgerloom.streaming.service import stream_service
from ledgerloom.streaming.sink import wall_clock
from ledgerloom.tables import Table

# Stream name -> (start function, input feed tables), for streams that need no other inputs.
STREAMS: dict[str, tuple[Callable[..., StreamingQuery], list[Table]]] = {
    "imports": (ledger_streams.stream_csv_imports, [tables.UPLOAD_MANIFEST]),
    "holdings": (ledger_streams.stream_holdings, [tables.LEDGER_CHANGES]),
    "ledger": (ledger_streams.stream_ledger_mirror, [tables.LEDGER_CHANGES]),
    "flows": (activity_streams.stream_token_flows, [tables.LEDGER_CHANGES]),
    "sessions": (activity_streams.stream_edit_sessions, [tables.LEDGER_CHANGES]),
    "prices": (price_streams.stream_latest_prices, [tables.PRICE_PAYLOADS]),
    "alerts": (price_streams.stream_price_alerts, [tables.PRICE_PAYLOADS]),
    "requests": (
        price_streams.stream_priced_inserts,
        [tables.DIRECT_INSERTS, tables.PRICE_PAYLOADS],
    ),
    "values": (
        value_streams.stream_portfolio_values,
        [tables.LEDGER_CHANGES, tables.PRICE_PAYLOADS],
    ),
}


@dataclass(frozen=True)
class CommandContext:
    """Warehouse, parsed options and as-of time for a single CLI invocation."""

    warehouse: Warehouse
    options: argparse.Namespace
    as_of: datetime

    def clock(self) -> datetime:
        """Return the current time for streams, or the fixed ``--as-of`` time if provided."""
        return self.options.as_of or wall_clock()

    def source(self, table: Table) -> DataFrame:
        return self.warehouse.spark.read.schema(table.ddl).parquet(self.options.source)

    def feed(self, table: Table) -> DataFrame:
        return read_feed(
            self.warehouse.spark, f"{self.options.source}/{table.name}", table
        )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected command, and print or write its result, if any."""
    options = _build_parser().parse_args(argv)
    as_of = options.as_of or wall_clock()
    result_df = options.handler(
        CommandContext(Warehouse(build_session(), options.warehouse), options, as_of)
    )
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledgerloom", description=__doc__)
    parser.add_argument("warehouse", help="folder of the stored tables")
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="time of a job or query, in UTC (default: now)",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        handler: Callable, name: str, summary: str, source_help: str | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        if source_help:
            subparser.add_argument("source", help=source_help)
        return subparser

    add_command(
        _run_ingest_command,
        "init",
        "start from existing tables and count the holdings",
        "folder of <table>.parquet",
    )
    add_command(
        _run_ingest_command,
        "users",
        "store opened and closed accounts",
        "Parquet accounts",
    )
    seed_parser = add_command(
        _run_ingest_command, "seed-tokens", "add tokens to the catalogue"
    )
    seed_parser.add_argument(
        "source", nargs="?", help="Parquet token listings (default: BTC, ETH and USDC)"
    )
    add_command(
        _run_ingest_command,
        "import",
        "import CSV uploads",
        "Parquet manifest of owners and file paths",
    )
    add_command(
        _run_ingest_command,
        "import-file",
        "import one CSV file",
        "absolute path or URI of the file",
    ).add_argument("user_id")
    add_command(
        _run_ingest_command,
        "insert",
        "store submitted transactions",
        "Parquet requests",
    )
    apply_parser = add_command(
        _run_ingest_command,
        "apply-changes",
        "apply changes to ledger, holdings and audit log",
        "Parquet change feed",
    )
    apply_parser.add_argument(
        "--enforce",
        action="store_true",
        help="refuse changes that break a rule, and record why",
    )
    add_command(
        _run_ingest_command, "prices", "store new prices", "Parquet price payloads"
    )
    add_command(
        _run_ingest_command,
        "request-exports",
        "queue export requests",
        "Parquet export requests",
    )

    add_command(_run_maintenance_command, "values", "value all portfolios")
    add_command(_run_maintenance_command, "snapshot", "snapshot the leaderboard")
    add_command(
        _run_maintenance_command,
        "cycle",
        "store prices, value portfolios and snapshot the leaderboard",
        "Parquet price payloads",
    )
    add_command(
        _run_maintenance_command, "exports", "serve the ten oldest export requests"
    ).add_argument("--all", action="store_true")
    backfill_parser = add_command(
        _run_maintenance_command,
        "backfill",
        "rebuild value history and snapshots up to the time of the run",
    )
    backfill_parser.add_argument("start", type=datetime.fromisoformat)
    backfill_parser.add_argument("--step-minutes", type=int, default=24 * 60)
    add_command(
        _run_maintenance_command, "statements", "write the statements of a month"
    ).add_argument("day", type=date.fromisoformat)
    add_command(_run_maintenance_command, "purge", "delete closed accounts")
    add_command(_run_maintenance_command, "thin-history", "thin out the value history")
    compact_parser = add_command(
        _run_maintenance_command,
        "compact",
        "rewrite the partitions that many appends have scattered",
    )
    compact_parser.add_argument(
        "tables", nargs="+", choices=tables.BY_NAME, metavar="table"
    )

    add_command(
        _run_query_command, "check", "count the stored rows that break a constraint"
    )
    add_command(
        _run_query_command,
        "unused",
        "list the replaced folders, which may be deleted and must be after a purge",
    )
    add_command(_run_query_command, "leaderboard", "print the current leaderboard")
    holdings_parser = add_command(
        _run_query_command, "holdings", "print one user's holdings"
    )
    holdings_parser.add_argument("user_id")
    holdings_parser.add_argument("token_symbol", nargs="?")
    show_parser = add_command(
        _run_query_command,
        "show",
        "print a stored table, or the part of it that a user may see",
    )
    show_parser.add_argument("table", choices=tables.BY_NAME, metavar="table")
    show_parser.add_argument("--viewer")
    query_parser = add_command(
        _run_query_command,
        "query",
        "answer a ready-to-run query; the stored tables are only read",
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )

    feeds_help = (
        "folder with one subfolder of Parquet files per feed, named after its table"
    )
    stream_parser = add_command(
        _run_streams, "stream", "keep tables current from feeds", feeds_help
    )
    stream_parser.add_argument(
        "names", nargs="+", choices=[*STREAMS, "schedule", "service"]
    )
    stream_parser.add_argument(
        "--every",
        help='how often to poll, such as "1 minute" (default: catch up and stop)',
    )
    return parser


def _run_ingest_command(run: CommandContext) -> DataFrame | None:
    """Run the selected ingestion command."""
    warehouse, options = run.warehouse, run.options
    match options.command:
        case "init":
            setup.initialise(warehouse, options.source)
        case "users":
            setup.update_users(warehouse, run.source(tables.APP_USERS))
        case "seed-tokens":
            listings_df = (
                run.source(tables.TOKEN_LISTINGS)
                if options.source
                else create_seed_listings(warehouse.spark)
            )
            prices.seed_tokens(warehouse, listings_df, run.as_of)
        case "import":
            transactions.import_uploads(
                warehouse, run.source(tables.UPLOAD_MANIFEST), run.as_of
            )
        case "import-file":
            return transactions.import_file(
                warehouse, options.user_id, options.source, run.as_of
            )
        case "insert":
            transactions.insert_transactions(
                warehouse, run.source(tables.DIRECT_INSERTS)
            )
        case "apply-changes":
            changes.apply_changes(
                warehouse, run.source(tables.LEDGER_CHANGES), options.enforce
            )
        case "prices":
            prices.ingest_price_payloads(warehouse, run.source(tables.PRICE_PAYLOADS))
        case "request-exports":
            return exports.queue_export_requests(
                warehouse, run.source(tables.EXPORT_REQUESTS), run.as_of
            )
    return None


def _run_maintenance_command(run: CommandContext) -> DataFrame | None:
    """Run the selected scheduled maintenance command."""
    warehouse, options = run.warehouse, run.options
    match options.command:
        case "values":
            return refresh.refresh_portfolio_values(warehouse, run.as_of)
        case "snapshot":
            refresh.snapshot_leaderboard(warehouse, run.as_of)
        case "cycle":
            return refresh.run_refresh_cycle(
                warehouse, run.source(tables.PRICE_PAYLOADS), run.as_of
            ).orderBy("rank")
        case "exports":
            exports.fulfil_export_requests(
                warehouse, run.as_of, None if options.all else exports.REQUESTS_PER_RUN
            )
        case "backfill":
            step = timedelta(minutes=options.step_minutes)
            refresh.backfill_snapshot_series(
                warehouse, Ticks(options.start, run.as_of, step)
            )
        case "statements":
            reports.write_monthly_statements(warehouse, options.day, options.day)
        case "purge":
            return purge.purge_deleted_users(warehouse)
        case "thin-history":
            refresh.compact_value_history(warehouse, run.as_of)
        case "compact":
            setup.compact_tables(
                warehouse, *(tables.BY_NAME[name] for name in options.tables)
            )
    return None


def _run_query_command(run: CommandContext) -> DataFrame:
    """Run the selected read-only command and return its result."""
    warehouse, options = run.warehouse, run.options
    match options.command:
        case "check":
            return reports.integrity_report(warehouse)
        case "unused":
            folders = [
                (folder,)
                for table in tables.BY_NAME.values()
                for folder in warehouse.unused_folders(table)
            ]
            return warehouse.spark.createDataFrame(folders, "folder string")
        case "leaderboard":
            return refresh.read_latest_leaderboard(warehouse).orderBy("rank")
        case "holdings":
            return get_user_holdings(
                warehouse.read(tables.HOLDINGS, options.user_id),
                options.user_id,
                options.token_symbol,
            )
        case "show":
            table = tables.BY_NAME[options.table]
            return (
                filter_visible_rows(warehouse.read(table), table, options.viewer)
                if options.viewer
                else warehouse.read(table)
            )
    query = all_queries()[options.name]
    return query(
        warehouse.spark, options.warehouse, **get_time_arguments(query, run.as_of)
    )


def _run_streams(run: CommandContext) -> None:
    """Run the selected streams in a single Spark application, where their commits are serialised."""
    warehouse = run.warehouse
    every = run.options.every
    active_queries = []
    for name in run.options.names:
        if name == "schedule":
            schedule = refresh.get_or_create_schedule(warehouse, run.as_of)
            payloads_df = run.feed(tables.PRICE_PAYLOADS)
            active_queries.append(
                value_streams.stream_scheduled_refresh(
                    warehouse, payloads_df, schedule, every, run.clock
                )
            )
        elif name == "service":
            input_dfs = map(run.feed, (tables.UPLOAD_MANIFEST, tables.PRICE_PAYLOADS))
            active_queries.append(
                stream_service(warehouse, *input_dfs, run.as_of, every, run.clock)
            )
        else:
            start, feed_tables = STREAMS[name]
            active_queries.append(
                start(warehouse, *map(run.feed, feed_tables), every=every)
            )
    while active_queries:
        # Poll each query in turn so that a failure in any of them is raised.
        active_queries = [
            query for query in active_queries if not query.awaitTermination(1)
        ]
