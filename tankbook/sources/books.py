"""Source tables for the fuel station chain."""

from __future__ import annotations

import copy
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tankbook import schemas
from tankbook.functions.calendar import timestamp_ntz_literal


class _LazyTable:
    """Descriptor that opens a source table on first access and then reuses its file listing."""

    def __init__(self, file_name: str, schema: StructType):
        self.file_name = f"{file_name}.parquet"
        self.schema = schema

    def __set_name__(self, owner: type, name: str) -> None:
        self.name = name

    def __get__(self, books: Books | None, owner: type) -> DataFrame:
        if books is None:
            return self
        df = books.spark.read.schema(self.schema).parquet(books.path_of(self.name))
        return vars(books).setdefault(self.name, df.select(*self.schema.names))


class Books:
    """Source tables in ``data_dir``, each a Parquet file or an optionally partitioned directory."""

    stations = _LazyTable("stations", schemas.STATIONS)
    products = _LazyTable("fuel_products", schemas.PRODUCTS)
    folders = _LazyTable("inbox_folders", schemas.INBOX_FOLDERS)
    files = _LazyTable("invoice_files", schemas.INVOICE_FILES)
    registry = _LazyTable("invoice_registry", schemas.REGISTRY)
    sales = _LazyTable("fuel_sales", schemas.SALES)
    purchases = _LazyTable("fuel_purchases", schemas.PURCHASES)
    snapshots = _LazyTable("stock_snapshots", schemas.SNAPSHOTS)
    followups = _LazyTable("alert_followups", schemas.FOLLOWUPS)

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir)
        self._replaced: dict[str, DataFrame] = {}

    def replace(self, **overrides: DataFrame) -> Books:
        """Return a copy with the named tables overridden by the given DataFrames."""
        unknown_tables = [
            name
            for name in overrides
            if not isinstance(vars(Books).get(name), _LazyTable)
        ]
        if unknown_tables:
            raise TypeError(
                f"The books have no table called {', '.join(unknown_tables)}"
            )
        sources = copy.copy(self)
        vars(sources).update(overrides, _replaced=self._replaced | overrides)
        return sources

    def reopened(self) -> Books:
        """Return a copy with fresh file listings and the same overrides, for long-running jobs."""
        return Books(self.spark, self.data_dir).replace(**self._replaced)

    def path_of(self, table_name: str) -> str | None:
        """Return the table's path, or None if the table has been overridden."""
        if table_name in self._replaced:
            return None
        return f"{self.data_dir}/{getattr(Books, table_name).file_name}"

    def loaded_before(self, cutoff: datetime) -> Books:
        """Return a copy with the fact tables filtered to rows loaded before ``cutoff``."""
        return self.facts_where(col("loaded_at") < timestamp_ntz_literal(cutoff))

    def loaded_since(self, cutoff: datetime) -> Books:
        """Return a copy with the fact tables filtered to rows loaded at or after ``cutoff``."""
        return self.facts_where(col("loaded_at") >= timestamp_ntz_literal(cutoff))

    def facts_where(self, condition: Column) -> Books:
        return self.replace(
            sales=self.sales.filter(condition),
            purchases=self.purchases.filter(condition),
        )


SourceTablesOrPath = str | Books


def open_source_tables(spark: SparkSession, data: SourceTablesOrPath) -> Books:
    return data if isinstance(data, Books) else Books(spark, data)
