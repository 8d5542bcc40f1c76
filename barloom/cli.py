"""Run the jobs from the command line."""

from __future__ import annotations

import argparse
import logging
import socket
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime, timedelta, timezone
from functools import partial

from pyspark.sql import SparkSession

from barloom.functions.times import as_utc
from barloom.plans import (
    backfill,
    bar_tables,
    catalog_refresh,
    daily_loads,
    feed,
    refresh,
    store,
)
from barloom.queries import all_queries
from barloom.session import build_session
from barloom.settings import TIMEFRAMES, Periods
from barloom.sources.bar_history import BarHistory, CsvHistory, TableHistory
from barloom.sources.catalog import list_timeframes
from barloom.sources.database import Database, get_configured_database, get_jdbc_options
from barloom.sources.market_data import MarketData
from barloom.sources.target_tables import FolderTargets
from barloom.sources.tiered_history import TieredHistory, list_superseded_runs
from barloom.sources.versioned_table import list_unused_paths
from barloom.storage import Folder, write_table
from barloom.streaming.monitors import PublishLagService, ZoneAlertService
from barloom.streaming.polled_refresh import PolledRefresh
from barloom.streaming.polling import run_polling_loop
from barloom.streaming.refresh import (
    LoggedRefreshService,
    RefreshService,
    RepairService,
    TickIndicatorService,
)
from barloom.streaming.service import DEFAULT_PAUSE, Service, keep_running
from barloom.streaming.ticks import SessionService, SlidingRangeService, TickBarService


class Run(argparse.Namespace):
    """Parsed command-line arguments, with properties that build the job's dependencies from them."""

    spark: SparkSession

    @property
    def market(self) -> MarketData:
        return MarketData(self.spark, self.data, self.namespace, self.history)

    @property
    def history(self) -> BarHistory | None:
        if self.bars_tiers:
            return TieredHistory.open(self.spark, self.bars_tiers)
        if self.bars_csv:
            return CsvHistory(self.spark, self.bars_csv)
        return TableHistory(self.spark, self.bars_table) if self.bars_table else None

    @property
    def indicators(self) -> store.IndicatorStore:
        return store.open_store(self.market, self.output, by_day=self.by_day)

    @property
    def periods(self) -> Periods:
        return Periods(
            **{field.name: getattr(self, field.name) for field in fields(Periods)}
        )

    @property
    def interval(self) -> timedelta:
        return timedelta(seconds=self.pause)

    @property
    def database(self) -> Database:
        return Database(self.spark, get_jdbc_options(self.spark))


def run_backfill(run: Run) -> None:
    """Compute all indicator history and export it as CSV."""
    backfill.export_backfill(
        run.market,
        run.output,
        run.as_of,
        run.periods,
        file_per_series=run.file_per_series,
    )


def run_backfill_database(run: Run) -> None:
    """Compute all indicator history from a database's bar tables and export it as CSV."""
    backfill.export_database_backfill(
        run.database,
        run.market.catalog(),
        run.output,
        run.as_of,
        run.periods,
        file_per_series=run.file_per_series,
    )


def run_repair(run: Run) -> None:
    """Compute all indicator history and upsert it into the indicator table."""
    backfill.repair_store(run.market, run.indicators, run.as_of, run.periods)


def run_repair_revised(run: Run) -> None:
    """Upsert the indicator history of each revised series, starting at its oldest revised bar."""
    backfill.repair_revised(run.market, run.indicators, run.as_of, run.periods)


def run_ticks_to_indicators(run: Run) -> None:
    """Compute all indicator history directly from the quotes."""
    backfill.backfill_from_ticks(
        run.market, store.indicator_table(run.spark, run.output), run.as_of, run.periods
    )


def run_refresh(run: Run) -> None:
    """Upsert indicators for the in-progress bar and the repair window of every series in the catalog."""
    timeframes = list_timeframes(run.market.catalog())
    refresh.run_refresh(run.market, run.indicators, run.as_of, run.periods, timeframes)


def run_refresh_targets(run: Run) -> None:
    """Refresh each catalog series into its own table, in the database if configured, otherwise in the output folder."""
    catalog_refresh.refresh_targets(
        run.market,
        get_configured_database(run.spark) or run.output,
        run.as_of,
        run.periods,
    )


def run_refresh_ticks(run: Run) -> None:
    """Refresh each catalog symbol at each of its bucket widths, directly from the quotes."""
    table = store.indicator_table(run.spark, run.output)
    catalog_refresh.refresh_from_ticks(
        run.market.ticks(), run.market.catalog(), table, run.as_of, run.periods
    )


def run_poll(run: Run) -> None:
    """Refresh from the data folder again and again, waiting as a standby while another instance does so."""
    timeframes = list_timeframes(run.market.catalog())
    read_bars = partial(
        refresh.listed_bars_as_of,
        run.market,
        timeframes=timeframes,
        periods=run.periods,
    )
    PolledRefresh(
        run.spark, run.output, run.instance, read_bars, run.periods, timeframes
    ).run(run.interval)


def run_catch_up(run: Run) -> None:
    """Write indicators for every bar, starting at the last stored row of each series."""
    refresh.run_catch_up(run.market, run.indicators, run.as_of, run.periods)


def run_refresh_database(run: Run) -> None:
    """Refresh a database's indicator tables from the bar tables listed in the catalog."""
    refresh.refresh_database(
        run.database, run.market.catalog(), run.table, run.as_of, run.periods
    )


def run_poll_database(run: Run) -> None:
    """Refresh a database's indicator tables in a polling loop until stopped."""
    run_polling_loop(
        run.database, run.market.catalog(), run.table, run.periods, run.interval
    )


def run_upsert(run: Run) -> None:
    """Apply the pending indicator writes to the indicator table."""
    store.apply_writes(run.indicators, run.market.indicator_writes())


def run_load_days(run: Run) -> None:
    """Load each completed day's writes into the date-partitioned indicator table and show the load ledger."""
    table = store.open_store(run.market, run.output, by_day=True)
    today = as_utc(run.as_of).astimezone(timezone.utc)
    daily_loads.apply_daily_loads(
        table, run.market.indicator_writes(), before=today.date()
    )
    daily_loads.load_ledger(table).orderBy(
        "load_date", "bar_date", ascending=False
    ).show()


def run_tier(run: Run) -> None:
    """Store older bars as CSV folders and recent bars in a named table, and verify that no data is lost."""
    TieredHistory.publish(
        run.market.bars(exact=True), run.output, run.table, run.boundary
    )


def run_publish(run: Run) -> None:
    """Apply the pending indicator writes to a database table."""
    store.publish_writes(run.market, run.database, run.table)


def run_compact(run: Run) -> None:
    """Compact the indicator table and the target tables, merging their upserts into one set of files."""
    for table in (
        store.indicator_table(run.spark, run.output),
        FolderTargets(run.spark, run.output),
    ):
        if table.exists:
            table.compact()


def run_list_unused(run: Run) -> None:
    """Print the unused files and folders from earlier runs that can be deleted from a job's tables."""
    output = Folder(run.spark, run.output)
    for table in sorted(output.names()):
        for path in list_unused_paths(run.spark, output.child(table), run.keep):
            print(path)
    for path in list_superseded_runs(run.spark, run.output):
        print(path)


def run_roll_up(run: Run) -> None:
    """Aggregate the quotes into the 6-hour and daily bar tables."""
    bar_tables.roll_up_feed(run.market, run.output)


def run_load_ticks(run: Run) -> None:
    """Load a numbered batch of new ticks into a 6-hour bar table."""
    bar_tables.load_ticks(
        bar_tables.loaded_bar_table(run.spark, run.output), run.market.ticks(), run.load
    )


def run_merge_revisions(run: Run) -> None:
    """Merge the bar revisions into a table of current bars."""
    table = bar_tables.current_bar_table(run.spark, run.output, run.market.bars())
    bar_tables.merge_revisions(table, run.market.revisions())


def run_ingest(run: Run) -> None:
    """Ingest delivered CSV bar files, quarantining invalid files and rows."""
    bar_tables.ingest_bar_files(run.market, run.output)


def run_archive(run: Run) -> None:
    """Archive the quote feed by day, quarantining invalid quotes."""
    feed.archive_ticks(run.market, run.output)


def run_serve(run: Run) -> None:
    """Run a streaming job on the files that arrive in an inbox folder."""
    keep_running(
        lambda: _SERVICE_FACTORIES[run.service](run),
        run.inbox,
        None if run.once else run.interval,
        run.max_failures,
    )


def run_query(run: Run) -> None:
    """Show the first rows of a predefined query, or save its full result."""
    result_df = all_queries()[run.name](run.spark, run.data)
    if run.save_to:
        write_table(result_df, f"{run.save_to}/{run.name}.parquet")
    else:
        result_df.show(truncate=False)


def _create_refresh_service(kind: type[RefreshService], run: Run) -> RefreshService:
    """Create a refresh service, seeded with the input bars and their catalog's timeframes when available."""
    if run.market == MarketData(run.spark):
        return kind(run.spark, run.output, periods=run.periods)
    timeframes = (
        list_timeframes(run.market.catalog())
        if run.market.has("series_catalog")
        else TIMEFRAMES
    )
    return kind(
        run.spark, run.output, run.market.bars(*timeframes), run.periods, timeframes
    )


_SERVICE_FACTORIES: dict[str, Callable[[Run], Service]] = {
    "refresh": partial(_create_refresh_service, RefreshService),
    "logged-refresh": partial(_create_refresh_service, LoggedRefreshService),
    "repair": lambda run: RepairService(run.spark, run.output, run.periods),
    "tick-indicators": lambda run: TickIndicatorService(
        run.spark, run.output, run.periods
    ),
    "tick-bars": lambda run: TickBarService(run.spark, run.output, run.periods),
    "sliding-range": lambda run: SlidingRangeService(run.spark, run.output),
    "sessions": lambda run: SessionService(run.spark, run.output),
    "zone-alerts": lambda run: ZoneAlertService(run.spark, run.output),
    "publish-lag": lambda run: PublishLagService(run.spark, run.output),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Shared options come from parent parsers."""
    data, output, layout, table, as_of, pause, periods = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    data.add_argument(
        "--data", help="folder of input tables, as <table>.parquet or <table>.csv"
    )
    data.add_argument(
        "--namespace",
        help="database of Spark's catalog in which input tables are looked for first",
    )
    history = data.add_mutually_exclusive_group()
    history.add_argument(
        "--bars-table",
        metavar="NAME",
        help="take the bars of all timeframes from a named table",
    )
    history.add_argument(
        "--bars-csv",
        metavar="FOLDER",
        help="take them from CSV folders by timeframe and month",
    )
    history.add_argument(
        "--bars-tiers",
        metavar="FOLDER",
        help="take them from the output of the command 'tier'",
    )
    layout.add_argument(
        "--by-day",
        action="store_true",
        help="use the indicator table that is divided by day",
    )
    output.add_argument(
        "--output", required=True, help="folder in which the job keeps its tables"
    )
    table.add_argument(
        "--table",
        help="one table for all series (default: the catalog's target tables)",
    )
    pause.add_argument(
        "--pause",
        type=float,
        default=DEFAULT_PAUSE.total_seconds(),
        help="seconds between cycles",
    )
    as_of.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="time of the run, UTC if no zone (default: now)",
    )
    for field in fields(Periods):
        option = f"--{field.name.replace('_', '-')}"
        periods.add_argument(
            option,
            type=type(field.default),
            default=field.default,
            help="(default: %(default)s)",
        )

    parser = argparse.ArgumentParser(
        prog="barloom", description="Price bars and technical indicators on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable[[Run], None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        return subparser

    for name, job in {
        "backfill": run_backfill,
        "backfill-database": run_backfill_database,
    }.items():
        export = add_command(name, job, data, output, as_of, periods)
        export.add_argument(
            "--file-per-series",
            action="store_true",
            help="give each series a file of its own",
        )
    add_command("repair", run_repair, data, output, layout, as_of, periods)
    add_command(
        "repair-revised", run_repair_revised, data, output, layout, as_of, periods
    )
    add_command(
        "ticks-to-indicators", run_ticks_to_indicators, data, output, as_of, periods
    )
    add_command("refresh", run_refresh, data, output, layout, as_of, periods)
    add_command("refresh-targets", run_refresh_targets, data, output, as_of, periods)
    add_command("refresh-ticks", run_refresh_ticks, data, output, as_of, periods)
    poll = add_command("poll", run_poll, data, output, pause, periods)
    poll.add_argument(
        "--instance",
        default=socket.gethostname(),
        help="stored with each row (default: the host name)",
    )
    add_command("catch-up", run_catch_up, data, output, layout, as_of, periods)
    add_command("refresh-database", run_refresh_database, data, table, as_of, periods)
    add_command("poll-database", run_poll_database, data, table, pause, periods)
    add_command("upsert", run_upsert, data, output, layout)
    add_command("load-days", run_load_days, data, output, as_of)
    tier = add_command("tier", run_tier, data, output)
    tier.add_argument(
        "--boundary",
        type=datetime.fromisoformat,
        required=True,
        help="the time at which 'live' begins",
    )
    tier.add_argument(
        "--table",
        default="live_bars",
        help="name of the live tier (default: %(default)s)",
    )
    publish = add_command("publish", run_publish, data)
    publish.add_argument("--table", default="indicators", help="(default: %(default)s)")
    add_command("compact", run_compact, output)
    list_unused = add_command("list-unused", run_list_unused, output)
    list_unused.add_argument(
        "--keep",
        type=int,
        default=64,
        help="versions that stay readable (default: %(default)s)",
    )
    add_command("roll-up", run_roll_up, data, output)
    load = add_command("load-ticks", run_load_ticks, data, output)
    load.add_argument(
        "--load",
        type=int,
        required=True,
        help="a number above that of every earlier load",
    )
    add_command("merge-revisions", run_merge_revisions, data, output)
    add_command("ingest", run_ingest, data, output)
    add_command("archive", run_archive, data, output)

    serve = add_command("serve", run_serve, data, output, pause, periods)
    serve.add_argument("service", choices=_SERVICE_FACTORIES)
    serve.add_argument(
        "--inbox",
        required=True,
        help="folder with a subfolder of Parquet files for each feed",
    )
    serve.add_argument(
        "--once", action="store_true", help="stop as soon as the inbox is worked off"
    )
    serve.add_argument(
        "--max-failures",
        type=int,
        help="give up after so many failures in a row (default: never)",
    )

    query = add_command("query", run_query)
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query.add_argument("--save-to", help="folder in which to write NAME.parquet")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected job, creating a session if ``spark`` is not given."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    run = build_parser().parse_args(argv, Run())
    run.spark = spark or build_session(
        settings=dict(setting.split("=", 1) for setting in run.conf)
    )
    run.job(run)
