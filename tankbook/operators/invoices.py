"""Parse inbox files into typed invoices and invoice lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    create_map,
    exists,
    inline,
    isnull,
    left,
    length,
    lit,
    nullif,
    octet_length,
    struct,
    substring_index,
    transform,
    upper,
    when,
    zip_with,
)

from tankbook import labels
from tankbook.functions.amounts import coalesce_zero
from tankbook.functions.fuels import FUEL_KEYWORDS, FuelKeywords, detect_fuel_type
from tankbook.functions.invoice_fields import parse_issue_time, parse_number
from tankbook.functions.invoice_xml import parse_invoice_xml
from tankbook.partitioning import join_lookup

INVOICE_EXTENSION = ".xml"


def deduplicate_folder_listings(folders: DataFrame) -> DataFrame:
    """Keep the first listing of each folder. Any kind other than sale is treated as a purchase."""
    first_listing = F.min(struct("entry_id", "station_id", "kind")).alias("first")
    kind = when(col("first.kind") == labels.SALE, labels.SALE).otherwise(
        labels.PURCHASE
    )
    return (
        folders.groupBy("folder")
        .agg(first_listing)
        .select("folder", "first.entry_id", "first.station_id", kind.alias("kind"))
    )


def filter_invoice_paths(files: DataFrame) -> DataFrame:
    path = col("file_path")
    return files.filter(path.endswith(INVOICE_EXTENSION) & path.contains("/"))


def invoice_files(files: DataFrame) -> DataFrame:
    """Filter to invoice file paths and add ``folder``, ``file_name`` and ``byte_count``."""
    file_name = substring_index("file_path", "/", -1)
    return filter_invoice_paths(files).withColumns(
        {
            "folder": left("file_path", length("file_path") - length(file_name) - 1),
            "file_name": file_name,
            "byte_count": octet_length("content").cast("bigint"),
        }
    )


def join_listed_folders(files: DataFrame, folders: DataFrame) -> DataFrame:
    """Keep invoice files directly inside a listed folder and add that folder's kind and station."""
    return join_lookup(files, deduplicate_folder_listings(folders), ["folder"])


def get_pending_files(files: DataFrame, folders: DataFrame) -> DataFrame:
    return join_listed_folders(invoice_files(files), folders)


def decode(files: DataFrame) -> DataFrame:
    """Parse each file into header columns, ``lines`` and, if it is invalid, a failure ``reason``.

    Malformed files produce nulls and never fail the job. ``lines`` is null, rather than empty,
    when the invoice's list of lines is missing. XML parsing is skipped if the input already has
    the parsed attributes in an ``xml`` column.
    """
    if "xml" not in files.columns:
        files = files.withColumn("xml", parse_invoice_xml(col("content")))
    invoices = files.select(
        *[name for name in files.columns if name != "xml"],
        "xml.readable",
        col("xml.root.Version").alias("version"),
        nullif(col("xml.stamp.UUID"), lit("")).alias("uuid"),
        parse_issue_time(col("xml.root.Fecha")).alias("issued_at"),
        col("xml.issuer.Rfc").alias("issuer_tax_id"),
        col("xml.issuer.Nombre").alias("issuer_name"),
        col("xml.receiver.Rfc").alias("receiver_tax_id"),
        col("xml.receiver.Nombre").alias("receiver_name"),
        array_size("xml.lines").cast("bigint").alias("line_count"),
        transform("xml.lines", _parse_line).alias("lines"),
    )
    # An invalid number rejects the whole invoice, even on a non-fuel line.
    reason = (
        when(~col("readable"), "unreadable")
        .when(isnull("uuid"), "no_uuid")
        .when(isnull("issued_at"), "bad_date")
        .when(isnull("lines"), "no_lines")
        .when(exists("lines", _has_invalid_number), "bad_number")
    )
    return invoices.withColumn("reason", reason)


def explode_lines(invoices: DataFrame) -> DataFrame:
    """Explode invoices into one row per line, keeping the invoice-level columns."""
    return invoices.select("*", inline("lines")).drop("lines")


def classify_descriptions(
    lines: DataFrame, products: DataFrame, keywords: FuelKeywords = FUEL_KEYWORDS
) -> DataFrame:
    """Return each distinct description with its fuel type and line count."""
    return (
        lines.groupBy("description")
        .agg(count("*").alias("line_count"))
        .withColumn("product", detect_fuel_type(upper("description"), keywords))
        .withColumn(
            "product_id", _build_fuel_id_map(products, keywords)[col("product")]
        )
    )


def validate_lines(
    invoices: DataFrame, products: DataFrame, keywords: FuelKeywords = FUEL_KEYWORDS
) -> DataFrame:
    """Add ``product_id`` and ``rejection`` to each line and count valid lines as ``fact_count``.

    Lines stay nested in the invoice row, so counting them needs no shuffle.
    """
    fuel_ids = _build_fuel_id_map(products, keywords)

    def validate_line(line: Column, fuel: Column) -> Column:
        rejection = (
            when(fuel.isNull(), "unclassified")
            .when(line["quantity"] <= 0, "quantity")
            .when(fuel_ids[fuel].isNull(), "unknown_product")
        )
        return line.withField("product_id", fuel_ids[fuel]).withField(
            "rejection", rejection
        )

    descriptions = transform("lines.description", lambda text: upper(text))
    fuels = transform(descriptions, lambda text: detect_fuel_type(text, keywords))
    validated = invoices.withColumn("lines", zip_with("lines", fuels, validate_line))
    accepted = F.filter("lines.rejection", lambda rejection: rejection.isNull())
    return validated.withColumn(
        "fact_count", coalesce_zero(array_size(accepted)).cast("bigint")
    )


def _parse_line(line: Column, index: Column) -> Column:
    return struct(
        (index + 1).alias("line_no"),
        coalesce(line["Descripcion"], lit("")).alias("description"),
        parse_number(line["Cantidad"]).alias("quantity"),
        parse_number(line["ValorUnitario"]).alias("unit_price"),
        parse_number(line["Importe"]).alias("amount"),
    )


def _has_invalid_number(line: Column) -> Column:
    return (
        line["quantity"].isNull()
        | line["unit_price"].isNull()
        | line["amount"].isNull()
    )


def _build_fuel_id_map(products: DataFrame, keywords: FuelKeywords) -> Column:
    """Build a literal map of fuel name to id, active or not, with at most one entry per rule."""
    fuel_products = products.filter(col("product").isin(*keywords))
    entries = fuel_products.groupBy("product").agg(F.min("product_id")).collect()
    return create_map(*[lit(item) for entry in entries for item in entry]).cast(
        "map<string,bigint>"
    )
