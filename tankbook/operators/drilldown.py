"""Build a sales cube over station, fuel and month, with exact invoice counts.

A naive cube with a distinct count shuffles every fact eight times. Nearly every invoice belongs
to a single station and month ("compact"), so it can be counted once by its set of fuels.
Only the remaining non-compact invoices need the full cube expansion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_or,
    bool_and,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from tankbook.frames import union_by_name
from tankbook.functions.amounts import total
from tankbook.functions.calendar import month_start
from tankbook.operators.sales_reports import volume_aggregates
from tankbook.partitioning import join_lookup
from tankbook.schemas import STATION_PRODUCT_KEY

_CELL_KEY = [*STATION_PRODUCT_KEY, "month_start"]

# Fuel sets are bitmasks with one bit per id. An invoice with an out-of-range id is non-compact.
_HIGHEST_BIT = 63


def count_invoices_by_fuel_set(sales: DataFrame) -> DataFrame:
    """Count invoices per station, month and fuel set, retaining ``uuid`` for non-compact ones."""
    fits_bitmask = col("product_id").between(0, _HIGHEST_BIT)
    first_month, last_month = (
        month_start(agg_fn("business_date")) for agg_fn in (F.min, F.max)
    )
    is_single_station = F.min("station_id") == F.max("station_id")
    invoices = sales.groupBy("uuid").agg(
        F.min("station_id").alias("station_id"),
        first_month.alias("month_start"),
        bit_or(when(fits_bitmask, expr("shiftleft(1L, int(product_id))"))).alias(
            "fuels"
        ),
        (
            is_single_station & (first_month == last_month) & bool_and(fits_bitmask)
        ).alias("is_compact"),
    )
    non_compact_uuid = when(~col("is_compact"), col("uuid")).alias("uuid")
    grouped = invoices.groupBy("station_id", "month_start", "fuels", non_compact_uuid)
    return grouped.agg(count("*").alias("invoice_count"))


def totals(sales: DataFrame, fuel_set_counts: DataFrame) -> DataFrame:
    """Return one row per cube cell with sales. A null dimension means a total over all its values.

    ``fuel_set_counts`` is read twice, so it should be materialized.
    """
    sales_with_month = sales.withColumn("month_start", month_start())
    sums = sales_with_month.groupBy(*_CELL_KEY).agg(
        *volume_aggregates(), count("*").alias("line_count")
    )

    fuel_ids = expr(
        f"filter(sequence(0L, {_HIGHEST_BIT}L), id -> getbit(fuels, int(id)) = 1)"
    )
    compact = fuel_set_counts.filter(isnull("uuid")).withColumn(
        "product_id", explode(array_append(fuel_ids, lit(None).cast("bigint")))
    )
    non_compact_uuids = fuel_set_counts.select("uuid").dropna()
    non_compact = (
        join_lookup(sales_with_month, non_compact_uuids, ["uuid"])
        .select("uuid", *_CELL_KEY)
        .distinct()
    )

    partial_aggregates = union_by_name(
        _expand_grouping_sets(sums, *_CELL_KEY),
        _expand_grouping_sets(compact, "station_id", "month_start"),
        _expand_grouping_sets(non_compact, *_CELL_KEY)
        .distinct()
        .withColumn("invoice_count", lit(1)),
    )
    return partial_aggregates.groupBy(*_CELL_KEY).agg(
        total("litres").alias("litres"),
        total("amount").alias("amount"),
        F.sum("line_count").alias("line_count"),
        F.sum("invoice_count").alias("invoice_count"),
    )


def _expand_grouping_sets(df: DataFrame, *dimensions: str) -> DataFrame:
    """Repeat each row with every subset of ``dimensions`` set to null."""
    for name in dimensions:
        df = df.withColumn(name, explode(array(name, lit(None))))
    return df
