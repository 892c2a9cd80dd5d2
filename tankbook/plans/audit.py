"""Read-only reconciliation of stored results against the facts.

Incremental updates and range refreshes build on stored results, so errors would persist
indefinitely. A periodic audit shows which station-product pairs are wrong and the date from which
they need a refresh.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull, isnull, lit, struct

from tankbook.frames import union_by_name
from tankbook.operators import alerts, rollups
from tankbook.plans.inventory import Stock
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY
from tankbook.sources.books import Books
from tankbook.sources.scratch import materialize
from tankbook.sources.tables import KeyedTable
from tankbook.sources.warehouse import Warehouse


def audit_results(warehouse: Warehouse, source_tables: Books) -> DataFrame:
    """Compare the stored rollups, ledger and alerts with a full rebuild.

    Returns one row per table and station-product pair that differs, with counts of ``missing``,
    ``stale`` and ``surplus`` rows and their ``first_day`` and ``last_day``. Balances and alerts of
    inactive pairs are excluded because the jobs don't update them. Days without activity that a
    sparse ledger omits count as missing. Sales are scanned once.
    """
    facts = warehouse.with_facts(source_tables)
    daily_sales = materialize(rollups.daily_sales(facts.sales), "days")
    daily_purchases = rollups.aggregate_daily_movements(
        facts.sales.limit(0), facts.purchases
    )
    movements = rollups.merge_daily_movements(
        daily_purchases, daily_sales.selectExpr(*DAILY_KEY, "litres AS sold")
    )
    stock = Stock(facts, materialize(movements, "moved"))
    balances = materialize(stock.by_day(), "balances")
    inventory_diffs = union_by_name(
        _diff_against_rebuild(warehouse.inventory, balances),
        _diff_against_rebuild(warehouse.alerts, alerts.build_alerts(balances)),
    )
    return union_by_name(
        _diff_against_rebuild(warehouse.daily_sales, daily_sales),
        _diff_against_rebuild(
            warehouse.weekly_purchases, rollups.weekly_purchases(facts.purchases)
        ),
        inventory_diffs.join(
            stock.pairs.select(*STATION_PRODUCT_KEY), STATION_PRODUCT_KEY, "left_semi"
        ),
    )


def _diff_against_rebuild(table: KeyedTable, rebuilt_df: DataFrame) -> DataFrame:
    value_struct = struct(*table.values)
    diff_df = table.read().select(*table.key, value_struct.alias("stored"))
    expected_df = rebuilt_df.to(table.schema).select(
        *table.key, value_struct.alias("due")
    )
    diff_df = diff_df.join(expected_df, table.key, "full").filter(
        "stored IS DISTINCT FROM due"
    )
    return diff_df.groupBy(
        lit(table.name).alias("table_name"), *STATION_PRODUCT_KEY
    ).agg(
        F.min(table.date_column).alias("first_day"),
        F.max(table.date_column).alias("last_day"),
        count_if(isnull("stored")).alias("missing"),
        count_if(isnotnull("stored") & isnotnull("due")).alias("stale"),
        count_if(isnull("due")).alias("surplus"),
    )
