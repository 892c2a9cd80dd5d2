"""Definitions of the warehouse tables maintained by the jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tankbook import schemas
from tankbook.period import ALL_TIME, Period
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY, WEEKLY_KEY
from tankbook.sources.books import Books
from tankbook.sources.folders import Folder
from tankbook.sources.input_files import InputFileLog
from tankbook.sources.invoice_index import InvoiceIndex
from tankbook.sources.scratch import create_scratch_folder
from tankbook.sources.tables import AppendTable, KeyedTable

STATION_BUCKETS = 1
INVOICE_BUCKETS = 16


class Warehouse:
    """Stores each table in its own folder under ``root``. A table is created on its first write.

    That write also fixes its bucket count. A late invoice rewrites one station bucket per affected
    month, and a load reads the invoice buckets that its uuids hash to. For well-sized files, use
    one station bucket per thousand stations and one invoice bucket per ten million invoices.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        station_buckets: int = STATION_BUCKETS,
        invoice_buckets: int = INVOICE_BUCKETS,
    ):
        if min(station_buckets, invoice_buckets) < 1:
            raise ValueError("A table needs at least one bucket.")
        self.spark = spark
        self.root = folder = Folder(spark, root)

        def make_daily_table(name: str, schema: StructType) -> KeyedTable:
            return KeyedTable(
                folder / name, schema, DAILY_KEY, "business_date", station_buckets
            )

        def make_weekly_table(name: str, schema: StructType) -> KeyedTable:
            return KeyedTable(
                folder / name, schema, WEEKLY_KEY, "week_start", station_buckets
            )

        self.load_journal = AppendTable(folder / "load_journal", schemas.LOAD_JOURNAL)
        self.sales = AppendTable(folder / "sales", schemas.SALES, "business_date")
        self.purchases = AppendTable(
            folder / "purchases", schemas.PURCHASES, "business_date"
        )
        self.registry = AppendTable(folder / "registry", schemas.REGISTRY)
        indexed_tables = [self.registry, self.sales, self.purchases]
        self.invoice_index = InvoiceIndex(
            folder / "invoice_index", indexed_tables, invoice_buckets
        )
        self.quarantine = AppendTable(folder / "quarantine", schemas.QUARANTINE)
        self.swept_files = AppendTable(
            folder / "swept_files", schemas.INGEST_FILE_RESULTS
        )
        self.sweep_counts = KeyedTable(
            folder / "sweep_counts", schemas.INGEST_COUNTS, ["folder"]
        )
        self.handled_files = KeyedTable(
            folder / "handled", schemas.PROCESSED_FILES, ["file_path"]
        )

        self.absorbed_files = InputFileLog(folder / "absorbed_files")
        self.daily_sales = make_daily_table("daily_sales", schemas.DAILY_SALES)
        self.weekly_purchases = make_weekly_table(
            "weekly_purchases", schemas.WEEKLY_PURCHASES
        )
        self.inventory = make_daily_table("inventory", schemas.LEDGER)
        self.pending_days = KeyedTable(
            folder / "pending_days", schemas.PENDING_DAYS, STATION_PRODUCT_KEY
        )
        self.balances = make_daily_table("balances", schemas.BALANCES)
        self.alerts = make_daily_table("alerts", schemas.ALERTS)
        self.outbox = AppendTable(
            folder / "outbox", schemas.NOTIFICATIONS, "business_date"
        )
        self.anomalies = make_daily_table("anomalies", schemas.ANOMALIES)
        self.forecasts = make_daily_table("forecasts", schemas.FORECASTS)
        self.backtests = KeyedTable(folder / "backtests", schemas.BACKTESTS, DAILY_KEY)
        self.forecast_accuracy = KeyedTable(
            folder / "accuracy", schemas.FORECAST_ACCURACY, STATION_PRODUCT_KEY
        )
        self.suppliers = KeyedTable(
            folder / "suppliers", schemas.SUPPLIERS, ["supplier_tax_id"]
        )
        self.customers = KeyedTable(
            folder / "customers", schemas.CUSTOMERS, ["customer_tax_id"]
        )

        # Streams accumulate micro-batches into their tables, so they share none with the batch jobs.
        self.live_daily_sales = make_daily_table(
            "live_daily_sales", schemas.DAILY_SALES
        )
        self.live_weekly_purchases = make_weekly_table(
            "live_weekly_purchases", schemas.WEEKLY_PURCHASES
        )
        self.live_movements = AppendTable(
            folder / "live_movements", schemas.DAILY_MOVEMENTS
        )
        self.live_inventory = make_daily_table("live_inventory", schemas.LEDGER)
        self.live_pending_days = KeyedTable(
            folder / "live_pending", schemas.PENDING_DAYS, STATION_PRODUCT_KEY
        )
        self.live_alerts = make_daily_table("live_alerts", schemas.ALERTS)
        self.live_daily_litres = make_daily_table(
            "live_daily_litres", schemas.DAILY_LITRES
        )
        self.live_anomalies = make_daily_table("live_anomalies", schemas.LIVE_ANOMALIES)
        self.live_baselines = KeyedTable(
            folder / "live_baselines", schemas.BASELINES, STATION_PRODUCT_KEY
        )
        self.live_stock = KeyedTable(
            folder / "live_stock", schemas.LIVE_STOCK, STATION_PRODUCT_KEY
        )

        self.run_log = AppendTable(folder / "run_log", schemas.RUN_LOG)
        self.heartbeats = KeyedTable(
            folder / "heartbeats", schemas.HEARTBEATS, ["process"]
        )

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in shared scratch storage, deleted on application exit."""
        return cls(spark, create_scratch_folder(spark, "warehouse").path)

    def superseded_folders(self) -> list[str]:
        """Return the keyed table and index folders that later writes have superseded."""
        tables = [
            value
            for value in vars(self).values()
            if isinstance(value, KeyedTable | InvoiceIndex)
        ]
        return [path for table in tables for path in table.superseded_folders()]

    def with_facts(self, sources: Books, period: Period = ALL_TIME) -> Books:
        """Return ``sources`` with its sales and purchases unioned with this warehouse's.

        The source files are read in place and never copied or modified. Facts are filtered to
        ``period``, and the warehouse's month partitions outside it are pruned.
        """
        in_period = period.contains()
        return sources.replace(
            sales=sources.sales.filter(in_period).unionByName(self.sales.read(period)),
            purchases=sources.purchases.filter(in_period).unionByName(
                self.purchases.read(period)
            ),
        )

    def with_loads(self, sources: Books) -> Books:
        """Return ``sources`` with its facts and registry unioned with this warehouse's."""
        registry_df = sources.registry.unionByName(self.registry.read())
        return self.with_facts(sources).replace(registry=registry_df)
