"""Run the jobs, streams, views and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tankbook import schemas
from tankbook.functions.outliers import USUAL, Thresholds
from tankbook.operators.forecast import HORIZON_DAYS, MIN_HISTORY_DAYS
from tankbook.period import Period
from tankbook.plans import ingest, inventory, models, rollups
from tankbook.plans.nightly import run_incremental, run_nightly
from tankbook.plans.notices import enqueue_stored_alerts
from tankbook.plans.publish import publish, publish_catalogues, publish_monitoring
from tankbook.plans.views import Views
from tankbook.queries.index import all_queries
from tankbook.session import build_session
from tankbook.sources.books import Books
from tankbook.sources.database import Database
from tankbook.sources.inbox import move_to_archive
from tankbook.sources.warehouse import INVOICE_BUCKETS, STATION_BUCKETS, Warehouse
from tankbook.streaming.anomalies import start_anomaly_stream
from tankbook.streaming.batches import read_parquet_stream
from tankbook.streaming.ingest import start_inbox_stream
from tankbook.streaming.rollups import follow_purchases, follow_sales
from tankbook.streaming.stock import start_alert_stream, start_stock_stream

Options = argparse.Namespace
Command = Callable[[Warehouse, Books, Options], None]

_DATE_ARG_KWARGS = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_FLAG_ARG_KWARGS = {"action": "store_true"}
_OPTIONS = {
    "--from": {**_DATE_ARG_KWARGS, "dest": "start", "help": "first business day"},
    "--to": {**_DATE_ARG_KWARGS, "dest": "end", "help": "last business day"},
    "--today": {
        **_DATE_ARG_KWARGS,
        "default": date.today(),
        "help": "the day that the view describes",
    },
    "--first-day": {
        **_DATE_ARG_KWARGS,
        "required": True,
        "help": "the day from which the stream counts",
    },
    "--skip-ingest": {**_FLAG_ARG_KWARGS, "help": "only refresh from the stored facts"},
    "--movement-days-only": {
        **_FLAG_ARG_KWARGS,
        "help": "leave days without facts out of the ledger",
    },
    "--continue-on-error": {
        **_FLAG_ARG_KWARGS,
        "help": "go on after a stage has failed",
    },
    "--horizon-days": {"type": int, "default": HORIZON_DAYS, "help": "days to predict"},
    "--min-history": {
        "type": int,
        "default": MIN_HISTORY_DAYS,
        "help": "days to forecast from",
    },
    "--min-days": {
        "type": int,
        "default": USUAL.min_days,
        "help": "days that a baseline needs",
    },
    "--fence-factor": {
        "type": float,
        "default": USUAL.fence_factor,
        "help": "in quartile ranges",
    },
    "--deviations": {
        "type": float,
        "nargs": 3,
        "default": [USUAL.moderate_from, USUAL.high_above, USUAL.extreme_above],
        "metavar": ("MODERATE", "HIGH", "EXTREME"),
        "help": "standard deviations at which the severities begin",
    },
    "--future-only": {**_FLAG_ARG_KWARGS, "help": "don't store the fit to history"},
    "--inbox-root": {
        "help": "sweep real folders under this path instead of the table of files"
    },
    "--files": {"required": True, "help": "folder under which invoice files land"},
    "--leave-files": {
        **_FLAG_ARG_KWARGS,
        "help": "don't move handled files to the archive",
    },
    "--sales": {
        "required": True,
        "help": "folder in which sales land as Parquet files",
    },
    "--purchases": {
        "required": True,
        "help": "folder in which purchases land as Parquet files",
    },
    "--every": {"help": "keep running at this interval, such as '5 minutes'"},
    "--files-per-batch": {
        "type": int,
        "help": "most landed files to take in one batch",
    },
    "--url": {
        "required": True,
        "help": "JDBC URL; set TANKBOOK_DB_USER and TANKBOOK_DB_PASSWORD",
    },
    "--output": {
        "help": "write Parquet to this new folder instead of printing the first rows"
    },
    "view": {"choices": [name for name in vars(Views) if not name.startswith("_")]},
    "query": {
        "choices": sorted(all_queries()),
        "metavar": "query",
        "help": "one of %(choices)s",
    },
}
_COMMANDS: dict[Command, Sequence[str]] = {}
_PERIOD_OPTIONS = ("--from", "--to")
_STREAMING_OPTIONS = ("--every", "--files-per-batch")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tankbook").setLevel(logging.INFO)
    spark = build_session()
    bucket_counts = options.station_buckets, options.invoice_buckets
    warehouse = Warehouse(spark, options.warehouse, *bucket_counts)
    options.command(warehouse, Books(spark, options.data), options)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tankbook", description=__doc__)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--warehouse", required=True, help="folder of the tables to maintain"
    )
    for kind, count in {"station": STATION_BUCKETS, "invoice": INVOICE_BUCKETS}.items():
        help_text = f"groups of {kind}s in tables that don't exist yet"
        parser.add_argument(
            f"--{kind}-buckets", type=int, default=count, help=help_text
        )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, option_names in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary
        )
        subparser.set_defaults(command=command)
        for name in option_names:
            subparser.add_argument(name, **_OPTIONS[name])
    return parser


def _register_command(*option_names: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = option_names
        return command

    return register


@_register_command(
    *_PERIOD_OPTIONS,
    "--skip-ingest",
    "--inbox-root",
    "--movement-days-only",
    "--continue-on-error",
)
def nightly(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Load invoices, then refresh the rollups, the ledger and its alerts, and queue notifications."""
    run_nightly(
        warehouse,
        books,
        skip_ingest=options.skip_ingest,
        inbox_root=options.inbox_root,
        period=_get_period(options),
        movement_days_only=options.movement_days_only,
        continue_on_error=options.continue_on_error,
    )


@_register_command("--skip-ingest", "--inbox-root")
def incremental(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Like nightly, but merge new facts into the stored results without rereading existing facts."""
    run_incremental(warehouse, books, options.inbox_root, options.skip_ingest)


@_register_command("--inbox-root")
def load(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Load pending invoices into the fact tables."""
    ingest.ingest_table_or_folders(warehouse, books, options.inbox_root)


@_register_command(*_PERIOD_OPTIONS)
def roll_up(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Refresh the daily sales and weekly purchases rollups."""
    rollups.refresh_rollups(warehouse, books, _get_period(options))


@_register_command(*_PERIOD_OPTIONS, "--movement-days-only")
def stock(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Refresh the stock ledger and its alerts."""
    inventory.refresh_inventory(
        warehouse, books, _get_period(options), options.movement_days_only
    )


@_register_command()
def dimensions(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Rebuild the supplier and customer dimension tables."""
    facts = warehouse.with_facts(books)
    rollups.refresh_suppliers(warehouse, facts.purchases)
    rollups.refresh_customers(warehouse, facts.sales)


@_register_command()
def notices(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Queue notifications for stock alerts that are new or have changed severity."""
    enqueue_stored_alerts(warehouse)


@_register_command("--deviations", "--fence-factor", "--min-days")
def anomalies(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Detect volume anomalies in the stored daily sales."""
    thresholds = Thresholds(*options.deviations, options.fence_factor, options.min_days)
    models.refresh_anomalies(
        warehouse, models.read_stored_series(warehouse, books), thresholds
    )


@_register_command("--horizon-days", "--future-only", "--min-history")
def forecast(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Forecast demand from the stored daily sales."""
    settings = options.horizon_days, options.future_only, options.min_history
    models.refresh_forecasts(
        warehouse, models.read_stored_series(warehouse, books), *settings
    )


@_register_command()
def backtest(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Backtest the forecast on the most recent days of the stored daily sales."""
    models.refresh_backtest(warehouse, models.read_stored_series(warehouse, books))


@_register_command("--url", *_PERIOD_OPTIONS)
def publish_results(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Upsert the catalogues, the stored results and the run log into the dashboard's database."""
    env_vars = {"user": "TANKBOOK_DB_USER", "password": "TANKBOOK_DB_PASSWORD"}
    credentials = {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }
    database = Database(warehouse.spark, options.url, credentials)
    publish_catalogues(books, database)
    publish(warehouse, database, _get_period(options))
    publish_monitoring(warehouse, database)


@_register_command("--files", "--leave-files", *_STREAMING_OPTIONS)
def stream_invoices(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Load invoice files as they arrive, and archive them."""
    trigger_args = options.every, options.files_per_batch
    archive_fn = None if options.leave_files else move_to_archive
    start_inbox_stream(
        warehouse, books, options.files, *trigger_args, archive_fn
    ).awaitTermination()


@_register_command("--sales", *_STREAMING_OPTIONS)
def stream_sales(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Update the live daily sales as facts arrive."""
    follow_sales(
        warehouse, *_read_fact_streams(warehouse, options), options.every
    ).awaitTermination()


@_register_command("--purchases", *_STREAMING_OPTIONS)
def stream_purchases(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Update the live weekly purchases as facts arrive."""
    streams = _read_fact_streams(warehouse, options)
    follow_purchases(warehouse, *streams, options.every).awaitTermination()


@_register_command("--sales", "--purchases", "--first-day", *_STREAMING_OPTIONS)
def stream_stock(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Update the live stock levels as facts arrive."""
    streams = _read_fact_streams(warehouse, options)
    start_stock_stream(
        warehouse, books, *streams, options.first_day, options.every
    ).awaitTermination()


@_register_command("--sales", "--purchases", *_STREAMING_OPTIONS)
def stream_alerts(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Raise, update and clear stock alerts as facts arrive."""
    streams = _read_fact_streams(warehouse, options)
    start_alert_stream(warehouse, books, *streams, options.every).awaitTermination()


@_register_command("--sales", "--first-day", *_STREAMING_OPTIONS)
def stream_anomalies(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Flag anomalous days as sales arrive."""
    (sales,) = _read_fact_streams(warehouse, options)
    start_anomaly_stream(
        warehouse, books, sales, options.first_day, options.every
    ).awaitTermination()


@_register_command("view", "--today", "--output")
def view(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Query a view over the stored tables."""
    _write_or_show(
        getattr(Views(warehouse, books, options.today), options.view)(), options.output
    )


@_register_command("query", "--output")
def query(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Run a query over the input tables and loaded facts without modifying any stored table."""
    query_fn = all_queries()[options.query]
    _write_or_show(
        query_fn(warehouse.spark, warehouse.with_loads(books)), options.output
    )


@_register_command()
def compact_index(warehouse: Warehouse, books: Books, options: Options) -> None:
    """Compact the small files that loads leave in the invoice index."""
    ingest.compact_index(warehouse)


@_register_command()
def superseded(warehouse: Warehouse, books: Books, options: Options) -> None:
    """List the folders that were superseded by later writes and can be expired."""
    for path in warehouse.superseded_folders():
        print(path)


def _get_period(options: Options) -> Period:
    return Period(options.start, options.end)


def _read_fact_streams(warehouse: Warehouse, options: Options) -> list[DataFrame]:
    fact_schemas: dict[str, StructType] = {
        "sales": schemas.SALES,
        "purchases": schemas.PURCHASES,
    }
    return [
        read_parquet_stream(
            warehouse.spark, getattr(options, name), schema, options.files_per_batch
        )
        for name, schema in fact_schemas.items()
        if name in options
    ]


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(50, truncate=False)
