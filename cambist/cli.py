"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cambist.errors import CambistError
from cambist.functions.dates import checked_label, get_previous_day, format_load_label
from cambist.operators import rate_series, revenue
from cambist.plans import (
    database_sync,
    ingest,
    ledger,
    order_table,
    prepare,
    rate_table,
    refresh,
)
from cambist.plans.convert import AS_OF, SAME_DAY
from cambist.queries.catalog import all_queries
from cambist.schemas import EUR_COLUMN
from cambist.session import build_session
from cambist.sources.database import JDBC_URL_KEY, NUM_JDBC_PARTITIONS, Database
from cambist.sources.feed import FEED_CURRENCIES, RateFeed, TableFeed
from cambist.sources.root import StorageRoot
from cambist.sources.web_feed import FeedClient, WebFeed
from cambist.streaming.rates import reload_changed_loads

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | str | None]

_COMMANDS: dict[Command, tuple[str, ...]] = {}
_OPTION_SPECS = {
    "--root": {"required": True, "help": "storage root"},
    "--feed": {
        "required": True,
        "help": "http(s) address of the SDMX dataflow, or a Parquet mirror of the feed",
    },
    "--run-date": {
        "type": date.fromisoformat,
        "help": "the day after the one to load (default: today in UTC)",
    },
    "--currencies": {
        "nargs": "+",
        "default": FEED_CURRENCIES,
        "help": "currencies to fetch",
    },
    "--label": {
        "type": checked_label,
        "help": "load label, yyyyMMdd (default: yesterday)",
    },
    "--bad-label": {
        "type": checked_label,
        "required": True,
        "help": "first load to leave out",
    },
    "--as-of": {
        "dest": "rule",
        "action": "store_const",
        "const": AS_OF,
        "help": "convert at the latest rate of the past week (default: the rule last used, at first --same-day)",
    },
    "--same-day": {
        "dest": "rule",
        "action": "store_const",
        "const": SAME_DAY,
        "help": "convert only at the rate of the order's own day",
    },
    "--orders": {"required": True, "help": "Parquet file or folder of orders"},
    "--changes": {"required": True, "help": "Parquet file or folder of order changes"},
    "--holidays": {
        "required": True,
        "help": "Parquet file or folder with a holiday_date column",
    },
    "--first-day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "first day of the schedule",
    },
    "--jdbc-url": {
        "help": f"database with the tables orders and exchange_rates (default: the setting {JDBC_URL_KEY})"
    },
    "--key": {
        "default": "order_id",
        "help": "unique whole-number column of the orders table",
    },
    "--date-column": {"default": "rate_date", "help": "date column of the rate table"},
    "--slices": {
        "type": int,
        "default": NUM_JDBC_PARTITIONS,
        "help": "ranges of orders to read from the database at once",
    },
    "--writers": {
        "type": int,
        "default": Database.writers,
        "help": "tasks that may write to the database at once",
    },
    "--changed-only": {
        "action": "store_true",
        "help": "skip converted orders from before the load's first date",
    },
    "--currency": {"default": "USD", "help": "currency to chart"},
    "--before": {
        "type": date.fromisoformat,
        "help": "leave out this date and later ones",
    },
    "--latest-only": {
        "action": "store_true",
        "help": "take each date from its newest load only",
    },
    "--by": {
        "choices": ["currency", "day", "week", "month"],
        "default": "currency",
        "help": "what to group by",
    },
    "--euros": {
        "action": "store_true",
        "help": "sum the euro column instead of the recorded amounts",
    },
    "name": {
        "choices": all_queries(),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--data": {"required": True, "help": "folder of input tables"},
    "--output": {
        "help": "new Parquet folder for the whole result (default: show its first rows)"
    },
}
_FETCH_OPTIONS = ("--root", "--feed", "--run-date", "--currencies")
_CONVERSION_OPTIONS = ("--as-of", "--same-day")


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested subcommand and return the exit code."""
    options = _build_parser().parse_args(argv)
    try:
        result = options.command(build_session(), options)
    except CambistError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    elif result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(100, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cambist", description="Euro exchange rates and order revenue on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(option, **_OPTION_SPECS[option])
    return parser


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _resolve_load_label(options: Options) -> str:
    return options.label or format_load_label(get_previous_day())


def _create_feed(spark: SparkSession, options: Options) -> RateFeed:
    if options.feed.startswith(("http://", "https://")):
        return WebFeed(spark, FeedClient(options.feed))
    return TableFeed(spark.read.parquet(options.feed))


def _create_database(
    spark: SparkSession, options: Options, num_writers: int = Database.writers
) -> Database:
    return Database(
        spark, options.jdbc_url or spark.conf.get(JDBC_URL_KEY), writers=num_writers
    )


@_register_command(*_FETCH_OPTIONS, "--orders", *_CONVERSION_OPTIONS)
def _bootstrap(spark: SparkSession, options: Options) -> None:
    """Initialize an empty storage root: backfill rates, build the rate table and convert the orders."""
    root = StorageRoot(spark, options.root)
    orders_df = spark.read.parquet(options.orders)
    refresh.bootstrap(
        root,
        _create_feed(spark, options),
        orders_df,
        options.run_date,
        options.currencies,
        options.rule,
    )


@_register_command(*_FETCH_OPTIONS, *_CONVERSION_OPTIONS, "--output")
def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Download, prepare and load yesterday's rates, and report revenue."""
    root = StorageRoot(spark, options.root)
    return refresh.refresh_daily(
        root,
        _create_feed(spark, options),
        options.run_date,
        options.currencies,
        options.rule,
    )


@_register_command("--root", "--orders")
def _attach_orders(spark: SparkSession, options: Options) -> None:
    """Register existing Parquet data as the orders table without copying it."""
    StorageRoot(spark, options.root).orders.attach(options.orders)


@_register_command(*_FETCH_OPTIONS)
def _download(spark: SparkSession, options: Options) -> str:
    """Ingest yesterday's rates as a raw load."""
    root = StorageRoot(spark, options.root)
    return ingest.ingest_daily(
        root, _create_feed(spark, options), options.run_date, options.currencies
    )


@_register_command(*_FETCH_OPTIONS)
def _history(spark: SparkSession, options: Options) -> str | None:
    """Backfill rates for the date range of the stored orders as a raw load."""
    root = StorageRoot(spark, options.root)
    feed = _create_feed(spark, options)
    return ingest.backfill_history(
        root, feed, root.orders.read(), options.run_date, options.currencies
    )


@_register_command(*_FETCH_OPTIONS, "--holidays", "--first-day")
def _catch_up(spark: SparkSession, options: Options) -> str:
    """Backfill a raw load for each business day that is missing one."""
    root = StorageRoot(spark, options.root)
    feed = _create_feed(spark, options)
    holidays_df = spark.read.parquet(options.holidays)
    return "\n".join(
        ingest.backfill_missed_loads(
            root,
            feed,
            holidays_df,
            options.first_day,
            options.run_date,
            options.currencies,
        )
    )


@_register_command("--root", "--label")
def _prepare(spark: SparkSession, options: Options) -> None:
    """Convert a raw load to typed Parquet."""
    prepare.prepare_load(StorageRoot(spark, options.root), _resolve_load_label(options))


@_register_command("--root", "--label", *_CONVERSION_OPTIONS)
def _load(spark: SparkSession, options: Options) -> None:
    """Upsert a prepared load into the rate table and convert the orders."""
    refresh.load_and_convert(
        StorageRoot(spark, options.root), _resolve_load_label(options), options.rule
    )


@_register_command("--root", *_CONVERSION_OPTIONS)
def _load_new(spark: SparkSession, options: Options) -> None:
    """Prepare and upsert every raw load that has new files, and convert the orders."""
    reload_changed_loads(StorageRoot(spark, options.root), options.rule)


@_register_command(
    "--root",
    "--label",
    "--jdbc-url",
    "--key",
    "--date-column",
    "--slices",
    "--writers",
    "--changed-only",
)
def _load_database(spark: SparkSession, options: Options) -> str:
    """Upsert a prepared load into a database and convert the orders there."""
    root = StorageRoot(spark, options.root)
    database = _create_database(spark, options, options.writers)
    changed_count = database_sync.load_and_convert_in_database(
        root,
        database,
        _resolve_load_label(options),
        options.key,
        options.date_column,
        options.slices,
        options.changed_only,
    )
    return f"{changed_count} orders changed"


@_register_command("--root", "--jdbc-url", "--key", "--slices")
def _extract_orders(spark: SparkSession, options: Options) -> None:
    """Extract orders from a database into the stored orders table."""
    root = StorageRoot(spark, options.root)
    database = _create_database(spark, options)
    database_sync.extract_orders(root, database, key=options.key, slices=options.slices)


@_register_command("--root", "--changes", *_CONVERSION_OPTIONS)
def _merge_changes(spark: SparkSession, options: Options) -> None:
    """Apply inserts, updates and deletes to the stored orders."""
    order_table.merge_into_orders(
        StorageRoot(spark, options.root),
        spark.read.parquet(options.changes),
        options.rule,
    )


@_register_command("--root", "--orders", "--changes", "--run-date", "--output")
def _close_months(spark: SparkSession, options: Options) -> DataFrame:
    """Post settled euro revenue to the ledger and finalize all months before that of the run date."""
    root = StorageRoot(spark, options.root)
    orders_df = spark.read.parquet(options.orders)
    changes_df = spark.read.parquet(options.changes)
    return ledger.close_months(
        root, orders_df, changes_df, root.rates.read(), options.run_date
    )


@_register_command("--root", "--currency", "--before", "--latest-only", "--output")
def _trend(spark: SparkSession, options: Options) -> DataFrame:
    """Report a currency's rates in date order."""
    prepared_df = StorageRoot(spark, options.root).prepared.read()
    return rate_series.rate_trend(
        prepared_df, options.currency, options.before, options.latest_only
    )


@_register_command("--root", "--by", "--euros", "--output")
def _revenue(spark: SparkSession, options: Options) -> DataFrame:
    """Aggregate revenue from settled orders."""
    orders_df = StorageRoot(spark, options.root).orders.read()
    amount_col = EUR_COLUMN if options.euros else "revenue"
    if options.by == "currency":
        return revenue.revenue_by_currency(orders_df, amount=amount_col)
    return revenue.revenue_over_time(orders_df, options.by, amount=amount_col)


@_register_command("--root", "--bad-label")
def _restore(spark: SparkSession, options: Options) -> None:
    """Rebuild the rate table from the loads preceding a bad load."""
    rate_table.restore_before_load(StorageRoot(spark, options.root), options.bad_label)


@_register_command("--root", "--output")
def _expire(spark: SparkSession, options: Options) -> DataFrame:
    """Remove prepared loads that are fully superseded by later loads."""
    return rate_table.expire_superseded(StorageRoot(spark, options.root))


@_register_command("--root", "--output")
def _compact(spark: SparkSession, options: Options) -> DataFrame:
    """Compact the prepared zone by observation month."""
    return rate_table.compact_prepared(StorageRoot(spark, options.root))


@_register_command("name", "--data", "--output")
def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return all_queries()[options.name](spark, options.data)
