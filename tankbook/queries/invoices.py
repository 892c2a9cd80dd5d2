"""Queries over pending invoice files and the results of ingesting them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tankbook import labels
from tankbook.operators import admission, facts, invoices, quality
from tankbook.plans import ingest
from tankbook.plans.ingest import Inbox
from tankbook.sources.books import Books, SourceTablesOrPath, open_source_tables
from tankbook.sources.warehouse import Warehouse


def inbox_scan(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """List pending invoice files in the configured folders, with their kind and station."""
    tables = open_source_tables(spark, data)
    return invoices.get_pending_files(tables.files, tables.folders).select(
        "file_path", "entry_id", "station_id", "kind", "file_name", "byte_count"
    )


def invoice_decode(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Parse the header of each pending file: UUID, issue time, issuer and receiver."""
    return _decode_inbox(open_source_tables(spark, data)).select(
        "file_path",
        "readable",
        "version",
        "uuid",
        "issued_at",
        "issuer_tax_id",
        "issuer_name",
        "receiver_tax_id",
        "receiver_name",
        "line_count",
    )


def invoice_lines(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return all pending invoice lines with typed numeric columns. Invalid numbers become null."""
    return invoices.explode_lines(
        _decode_inbox(open_source_tables(spark, data))
    ).select(
        "file_path",
        "line_no",
        "uuid",
        "description",
        "quantity",
        "unit_price",
        "amount",
    )


def classify_product(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Map each line description in the inbox to a fuel, retaining unmatched descriptions."""
    tables = open_source_tables(spark, data)
    classified = invoices.classify_descriptions(
        invoices.explode_lines(_decode_inbox(tables)), tables.products
    )
    return classified.select("description", "product", "product_id", "line_count")


def duplicate_invoices(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the files a load would reject as duplicates, with each invoice's first occurrence."""
    tables = open_source_tables(spark, data)
    return admission.with_outcome(
        Inbox.of(tables).judged(tables), labels.DUPLICATE
    ).select(
        "file_path", "uuid", "kind", "station_id", "seen_in", "first_path", "same_bytes"
    )


def rejected_invoice_lines(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Return the rejected lines of valid, new invoices, to help trace unaccounted-for fuel."""
    return facts.get_rejected_lines(
        _validate_inbox(open_source_tables(spark, data))
    ).select(
        "file_path",
        "line_no",
        "uuid",
        "kind",
        "station_id",
        "description",
        "quantity",
        "amount",
        "reason",
    )


def ingest_counts(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Count processed, duplicate and failed files per configured folder."""
    tables = open_source_tables(spark, data)
    return admission.count_files_per_folder(_validate_inbox(tables), tables.folders)


def invoice_ingest(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Load the inbox and return each file's outcome and fact row count."""
    load_results = ingest.load_invoices(
        Warehouse.temporary(spark), open_source_tables(spark, data)
    )
    return load_results.select(
        "file_path", "kind", "station_id", "uuid", "outcome", "fact_count"
    )


def sales_invoice_load(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Load the inbox and return the inserted sales."""
    return (
        _build_loaded_warehouse(open_source_tables(spark, data))
        .sales.read()
        .drop("loaded_at")
    )


def purchase_invoice_load(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Load the inbox and return the inserted purchases."""
    return (
        _build_loaded_warehouse(open_source_tables(spark, data))
        .purchases.read()
        .drop("loaded_at")
    )


def invoice_quarantine(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Load the inbox and return the quarantined files with their failure reasons."""
    quarantined = _build_loaded_warehouse(
        open_source_tables(spark, data)
    ).quarantine.read()
    return quarantined.select(
        "file_path", "kind", "station_id", "uuid", "reason", "byte_count"
    )


def invoice_registry_update(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Load the inbox and return the full registry with new invoices flagged."""
    tables = open_source_tables(spark, data)
    new_invoices = (
        _build_loaded_warehouse(tables).registry.read().withColumn("is_new", lit(True))
    )
    return (
        tables.registry.withColumn("is_new", lit(False))
        .unionByName(new_invoices)
        .drop("loaded_at")
    )


def invoice_ingest_restart(spark: SparkSession, data: SourceTablesOrPath) -> DataFrame:
    """Simulate a load interrupted after writing sales, rerun it and return control totals."""
    tables = open_source_tables(spark, data)
    warehouse = Warehouse.temporary(spark)
    load_id = ingest.begin_load(warehouse, tables)
    warehouse.sales.append(
        facts.build_sales_facts(warehouse.load_journal.read_writes(load_id)), load_id
    )

    reopened_warehouse = Warehouse(spark, warehouse.root.path)
    ingest.load_invoices(reopened_warehouse, tables)
    recovered = reopened_warehouse.with_loads(tables)
    return quality.compute_control_totals(
        recovered.registry, recovered.sales, recovered.purchases
    )


def _decode_inbox(books: Books) -> DataFrame:
    return Inbox.of(books).decoded(books)


def _validate_inbox(books: Books) -> DataFrame:
    return Inbox.of(books).screened(books)


def _build_loaded_warehouse(books: Books) -> Warehouse:
    warehouse = Warehouse.temporary(books.spark)
    ingest.load_invoices(warehouse, books)
    return warehouse
