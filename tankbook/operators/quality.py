"""Data quality checks on stored facts: rule violations, registry mismatches and late arrivals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)

from tankbook import labels
from tankbook.frames import union_by_name
from tankbook.functions.amounts import coalesce_zero, total
from tankbook.functions.invoice_fields import is_identified
from tankbook.operators.facts import LINE_KEY
from tankbook.operators.rollups import union_movements, net_litres
from tankbook.schemas import STATION_PRODUCT_KEY

# A station is on target when less than this percentage of its facts have a violation.
ERROR_TARGET_PCT = 5

# Maximum allowed difference, in pesos, between a total and litres times price.
TOTAL_TOLERANCE = "0.01"

# Facts normally load the night after their business date. Any longer delay counts as late.
USUAL_DELAY_DAYS = 1


def count_quality_violations(
    sales: DataFrame, purchases: DataFrame, stations: DataFrame, products: DataFrame
) -> DataFrame:
    """Count the facts that fail each check, and those that fail any, per kind and station.

    Duplicates are counted as all rows minus lines that occur once. Such a line has one station and
    one set of violations, so no join back to the facts is needed and duplicates combine map-side.
    """
    violations = {
        "no_party": ~is_identified("party"),
        "bad_price": col("price") <= 0,
        "bad_total": expr(f"abs(total - litres * price) > {TOTAL_TOLERANCE}"),
    }
    facts = _union_facts(sales, purchases).withColumns(violations)
    group_key = ["is_sale", *STATION_PRODUCT_KEY]
    row_counts = facts.groupBy(*group_key).agg(
        count("*").alias("fact_count"),
        *[count_if(name).alias(name) for name in violations],
    )
    unique_line_counts = (
        facts.groupBy("is_sale", *LINE_KEY)
        .agg(
            count("*").alias("copies"),
            bool_or(greatest(*violations)).alias("has_fault"),
            *[F.max(name).alias(name) for name in STATION_PRODUCT_KEY],
        )
        .filter("copies = 1")
        .groupBy(*group_key)
        .agg(count("*").alias("single"), count_if(~col("has_fault")).alias("sound"))
    )

    has_known_keys = isnotnull("station_known") & isnotnull("product_known")
    fact_count = F.sum("fact_count")
    invalid_count = fact_count - coalesce_zero(
        F.sum(when(has_known_keys, col("sound")))
    )
    return (
        row_counts.join(unique_line_counts, group_key, "left")
        .join(
            stations.selectExpr("station_id", "true AS station_known"),
            "station_id",
            "left",
        )
        .join(
            products.selectExpr("product_id", "true AS product_known"),
            "product_id",
            "left",
        )
        .groupBy(_kind_label(col("is_sale")).alias("kind"), "station_id")
        .agg(
            fact_count.alias("fact_count"),
            (fact_count - coalesce_zero(F.sum("single"))).alias("repeated"),
            *[F.sum(name).alias(name) for name in violations],
            coalesce_zero(F.sum(when(~has_known_keys, col("fact_count")))).alias(
                "unknown_key"
            ),
            invalid_count.alias("flawed"),
            (invalid_count * 100 < fact_count * ERROR_TARGET_PCT).alias("on_target"),
        )
    )


def find_registry_mismatches(
    registry: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Find invoices that differ between the registry and the facts, and label the ``issue``.

    Both sources are compared in a single aggregation, which tracks each invoice's distinct lines
    in a bitmask. Only the rare line numbers that don't fit in the mask need a separate shuffle.
    """
    facts = _union_facts(sales, purchases)
    fits_bitmask = col("line_no").between(0, 63)
    is_sale = col("is_sale")
    line_bit = when(fits_bitmask, expr("shiftleft(1L, line_no)")).otherwise(0)
    overflow_lines = (
        facts.filter(~fits_bitmask).select("uuid", "is_sale", "line_no").distinct()
    )
    kind_code = array_position(lit([labels.PURCHASE, labels.SALE]), col("kind")) - 1
    sources = [
        facts.select(
            "uuid",
            "station_id",
            is_sale.cast("int").alias("kind"),
            line_bit.alias("bit"),
        ),
        registry.select("uuid", "station_id", kind_code.alias("kind"), "line_count"),
        overflow_lines.select("uuid", lit(1).alias("far_line")),
    ]

    stored_rows = count("bit")
    registered_lines = F.max("line_count")
    masks = [bit_or(when(col("kind") == kind, col("bit"))) for kind in (0, 1)]
    distinct_lines = sum(coalesce_zero(bit_count(mask)) for mask in masks) + count(
        "far_line"
    )
    is_misfiled = (F.min("station_id") < F.max("station_id")) | (
        F.min("kind") < F.max("kind")
    )
    issue = (
        when(registered_lines.isNull(), "unregistered")
        .when(stored_rows < registered_lines, "lines_missing")
        .when(stored_rows > registered_lines, "lines_extra")
        .when(is_misfiled, "misfiled")
    )
    return (
        union_by_name(*sources)
        .groupBy("uuid")
        .agg(
            issue.alias("issue"),
            registered_lines.alias("registered_lines"),
            stored_rows.alias("stored_rows"),
            (stored_rows - distinct_lines).alias("repeated_rows"),
        )
        .filter(isnotnull("issue"))
    )


def compute_control_totals(
    registry: DataFrame, sales: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Compute stored fact totals and the number of unregistered invoices per kind and station."""
    per_invoice = _union_facts(sales, purchases).groupBy(
        "is_sale", "station_id", "uuid"
    )
    sums = [F.sum(name).alias(name) for name in ("litres", "total")]
    invoices = per_invoice.agg(count("*").alias("lines"), *sums)
    return (
        invoices.join(registry.selectExpr("uuid", "true AS registered"), "uuid", "left")
        .groupBy(_kind_label(col("is_sale")).alias("kind"), "station_id")
        .agg(
            F.sum("lines").alias("fact_count"),
            count("*").alias("invoice_count"),
            total("litres").alias("litres"),
            total("total").alias("amount"),
            count_if(isnull("registered")).alias("unregistered"),
        )
    )


def summarize_pair_activity(pairs: DataFrame, daily_movements: DataFrame) -> DataFrame:
    """Return first and last movement dates for the active ``pairs`` and any other pair with facts.

    This reveals active pairs that stopped receiving invoices, and facts excluded from the ledger.
    """
    day = col("business_date")
    activity = daily_movements.groupBy(*STATION_PRODUCT_KEY).agg(
        F.min(day).alias("first_date"),
        F.max(day).alias("last_date"),
        F.max(when(col("sold") > 0, day)).alias("last_sale"),
        F.max(when(col("bought") > 0, day)).alias("last_purchase"),
        count("*").alias("movement_days"),
    )
    active_pairs = pairs.select(*STATION_PRODUCT_KEY, lit(True).alias("is_active"))
    return active_pairs.join(activity, STATION_PRODUCT_KEY, "full").fillna(
        {"is_active": False, "movement_days": 0}
    )


def summarize_late_arrivals(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Summarize late facts per pair and load date, with the recompute start and stock change."""
    refresh_from = F.min("business_date")
    return (
        union_movements(sales, purchases, "loaded_at")
        .withColumn("load_date", col("loaded_at").cast("date"))
        .filter(datediff("load_date", "business_date") > USUAL_DELAY_DAYS)
        .groupBy(*STATION_PRODUCT_KEY, "load_date")
        .agg(
            refresh_from.alias("refresh_from"),
            datediff("load_date", refresh_from).alias("max_delay_days"),
            count_distinct("business_date").alias("affected_days"),
            count("sold").alias("late_sales"),
            count("bought").alias("late_purchases"),
            net_litres().alias("stock_change"),
        )
    )


def _union_facts(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    common_cols = [*LINE_KEY, *STATION_PRODUCT_KEY, "litres", "total"]
    return sales.selectExpr(
        *common_cols,
        "true AS is_sale",
        "unit_price AS price",
        "customer_tax_id AS party",
    ).union(purchases.selectExpr(*common_cols, "false", "unit_cost", "supplier_tax_id"))


def _kind_label(is_sale: Column) -> Column:
    return when(is_sale, labels.SALE).otherwise(labels.PURCHASE)
