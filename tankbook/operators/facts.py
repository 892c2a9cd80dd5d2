"""Build fact, registry and quarantine rows from a batch of classified invoices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct

from tankbook import labels, schemas
from tankbook.frames import union_by_name
from tankbook.functions.amounts import fact_total, coalesce_zero
from tankbook.functions.calendar import classify_shift, time_of_day
from tankbook.operators.admission import with_outcome
from tankbook.operators.invoices import explode_lines

LINE_KEY = ["uuid", "line_no"]

# Deduplication keeps the first copy of a fact, in ascending order of these columns.
_DEDUP_ORDER = [
    "loaded_at",
    "station_id",
    "product_id",
    "business_date",
    "litres",
    "total",
]


def build_sales_facts(batch: DataFrame) -> DataFrame:
    """Build facts from accepted sales invoice lines, mapping the receiver to the customer."""
    issued_at = col("issued_at")
    renames = {"receiver_tax_id": "customer_tax_id", "receiver_name": "customer_name"}
    return (
        _get_accepted_lines(batch, labels.SALE)
        .withColumns(
            {"time_of_day": time_of_day(issued_at), "shift": classify_shift(issued_at)}
        )
        .withColumnsRenamed(renames)
        .select(*schemas.SALES.names)
    )


def build_purchase_facts(batch: DataFrame) -> DataFrame:
    """Build facts from accepted purchase invoice lines, mapping the issuer to the supplier."""
    renames = {
        "issued_at": "received_at",
        "unit_price": "unit_cost",
        "issuer_tax_id": "supplier_tax_id",
        "issuer_name": "supplier_name",
    }
    lines = _get_accepted_lines(batch, labels.PURCHASE)
    return lines.withColumnsRenamed(renames).select(*schemas.PURCHASES.names)


def get_rejected_lines(batch: DataFrame) -> DataFrame:
    """Return the rejected lines of processed invoices, with the rejection ``reason``."""
    lines = explode_lines(with_outcome(batch, labels.PROCESSED).drop("reason"))
    return lines.filter(isnotnull("rejection")).withColumnRenamed("rejection", "reason")


def build_registry_rows(batch: DataFrame) -> DataFrame:
    """Build one registry row per processed invoice, even if it produced no facts."""
    return (
        with_outcome(batch, labels.PROCESSED)
        .withColumnsRenamed({"outcome": "status", "fact_count": "line_count"})
        .select(*schemas.REGISTRY.names)
    )


def build_quarantine_rows(batch: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Return readable files that failed, unless already quarantined with that path and digest."""
    failed = with_outcome(batch, labels.FAILED).filter(isnull("read_error"))
    already_quarantined = quarantined.join(
        failed.select("file_path"), "file_path", "left_semi"
    )
    new_failures = failed.join(
        already_quarantined, ["file_path", "digest"], "left_anti"
    )
    return new_failures.select(*schemas.QUARANTINE.names)


def compute_invoice_totals(
    journal: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Return each processed invoice with its file path and the count and sums of its facts."""
    lines = union_by_name(sales, purchases)
    sums = lines.groupBy("uuid").agg(
        count("*").alias("fact_count"),
        fact_total("litres").alias("litres"),
        fact_total("total").alias("amount"),
    )
    header_cols = ["uuid", "file_path", "kind", "station_id", "issued_at"]
    invoices = with_outcome(journal, labels.PROCESSED).select(*header_cols)
    zero_filled_cols = {
        name: coalesce_zero(name) for name in ("fact_count", "litres", "amount")
    }
    return invoices.join(sums, "uuid", "left").withColumns(zero_filled_cols)


def deduplicate_new_lines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the earliest-loaded copy of each incoming invoice line that is not already stored."""
    other_cols = [
        name for name in incoming.columns if name not in LINE_KEY + _DEDUP_ORDER
    ]
    return (
        incoming.groupBy(*LINE_KEY)
        .agg(F.min(struct(*_DEDUP_ORDER, *other_cols)).alias("kept"))
        .join(existing, LINE_KEY, "left_anti")
        .select(*LINE_KEY, "kept.*")
    )


def _get_accepted_lines(batch: DataFrame, kind: str) -> DataFrame:
    # Taxes and document type are ignored, so credit notes are treated as regular invoices.
    invoices = with_outcome(batch, labels.PROCESSED).filter(col("kind") == kind)
    derived_cols = {
        "business_date": col("issued_at").cast("date"),
        "litres": col("quantity"),
        "subtotal": col("amount"),
        "total": col("amount"),
    }
    return explode_lines(invoices).filter(isnull("rejection")).withColumns(derived_cols)
