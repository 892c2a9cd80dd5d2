"""Plain SQL for a second run's upsert counts and the audit of outdated results before that run."""

from tankbook.queries.defaults import PREVIOUS_NIGHTLY_RUN
from tankbook.queries.inventory_sql import (
    ALERTS,
    LEDGER,
    LEDGER_COLUMNS,
    ledger_as_of_sql,
)
from tankbook.queries.rollups_sql import (
    DAILY_SALES,
    WEEKLY_PURCHASES,
    daily_sales_sql,
    loaded_before,
    total,
    weekly_purchases_sql,
)


def _upsert_counts_sql(
    table_name: str, old_query: str, new_query: str, date_col: str, litres_col: str
) -> str:
    join_keys = f"station_id, product_id, {date_col}"
    return f"""(
    WITH old AS ({old_query}), new AS ({new_query})
    SELECT '{table_name}' AS table_name,
           (SELECT count(*) FROM new ANTI JOIN old USING ({join_keys})) AS inserted,
           (SELECT count(*) FROM new SEMI JOIN old USING ({join_keys})) AS updated,
           (SELECT count(*) FROM (FROM old EXCEPT FROM new)) AS changed,
           count(*) AS row_count, {total(litres_col)} AS litres
    FROM new
    )"""


SECOND_RUN_UPSERT_COUNTS = " UNION ALL ".join(
    [
        _upsert_counts_sql(
            "daily_sales",
            daily_sales_sql(loaded_before("fuel_sales", PREVIOUS_NIGHTLY_RUN)),
            DAILY_SALES,
            "business_date",
            "litres",
        ),
        _upsert_counts_sql(
            "weekly_purchases",
            weekly_purchases_sql(loaded_before("fuel_purchases", PREVIOUS_NIGHTLY_RUN)),
            WEEKLY_PURCHASES,
            "week_start",
            "litres",
        ),
        _upsert_counts_sql(
            "inventory",
            f"SELECT {LEDGER_COLUMNS} FROM {ledger_as_of_sql(PREVIOUS_NIGHTLY_RUN)}",
            LEDGER,
            "business_date",
            "sold",
        ),
    ]
)


def _outdated_results_sql(
    table_name: str, query: str, date_col: str = "business_date"
) -> str:
    keyed_query = (
        f"SELECT station_id, product_id, {date_col} AS day, whole FROM ({query}) whole"
    )
    cutoff_filter = f"WHERE loaded_at < TIMESTAMP '{PREVIOUS_NIGHTLY_RUN}'"
    return f"""
SELECT '{table_name}' AS table_name, station_id, product_id, min(day) AS first_day, max(day) AS last_day,
       count(*) FILTER (kept.whole IS NULL) AS missing,
       count(*) FILTER (kept.whole IS NOT NULL AND due.whole IS NOT NULL) AS stale,
       count(*) FILTER (due.whole IS NULL) AS surplus
FROM (WITH fuel_sales AS (FROM main.fuel_sales {cutoff_filter}),
           fuel_purchases AS (FROM main.fuel_purchases {cutoff_filter})
      {keyed_query}) kept
FULL JOIN ({keyed_query}) due USING (station_id, product_id, day)
WHERE kept.whole IS DISTINCT FROM due.whole
GROUP BY station_id, product_id
"""


OUTDATED_RESULTS = "UNION ALL".join(
    [
        _outdated_results_sql("daily_sales", DAILY_SALES),
        _outdated_results_sql("weekly_purchases", WEEKLY_PURCHASES, "week_start"),
        _outdated_results_sql("inventory", LEDGER),
        _outdated_results_sql("alerts", ALERTS),
    ]
)
