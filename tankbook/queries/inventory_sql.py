"""SQL equivalents of the inventory and alert queries."""

from tankbook.queries.defaults import (
    CLOSED_QUARTER,
    PREVIOUS_NIGHTLY_RUN,
    QUARTER_CLOSE,
)
from tankbook.queries.rollups_sql import (
    loaded_before,
    movements_sql,
    rounded_quotient_sql,
    total,
)

ACTIVE_PAIRS = """(
    SELECT station_id, station, capacity,
           unnest((SELECT list({'product_id': product_id, 'product': product})
                   FROM fuel_products WHERE active), recursive := true)
    FROM stations WHERE active
)"""

STOCK_STATUS_COLUMNS = f"""
    CASE WHEN capacity > 0 THEN {rounded_quotient_sql("closing * 100", "capacity", 2)} END AS fill_pct,
    CASE WHEN closing < 0 THEN 'Critico'
         WHEN capacity > 0 AND closing::DECIMAL(32,6) * 10 < capacity THEN 'Alerta'
         ELSE 'Normal' END AS status
"""


def previous_reading_sql(date_expr: str, pair_alias: str) -> str:
    return f"""coalesce((
        SELECT arg_max(s.closing, s.business_date) FROM stock_snapshots s
        WHERE s.station_id = {pair_alias}.station_id AND s.product_id = {pair_alias}.product_id
          AND s.business_date < {date_expr}), 0)"""


def ledger_sql(movements: str, bounds: str | None = None) -> str:
    """Build the ledger subquery with names and capacity. ``bounds`` selects its start and end dates."""
    return f"""(
    WITH bounds(first_day, last_day) AS (
        {bounds or f"SELECT min(business_date), max(business_date) FROM {movements}"}
    ), days AS (
        SELECT p.*, {previous_reading_sql("(SELECT first_day FROM bounds)", "p")} AS first_opening,
               unnest((SELECT generate_series(first_day, last_day, INTERVAL 1 DAY)
                       FROM bounds))::DATE AS business_date
        FROM {ACTIVE_PAIRS} p
    ), moved AS (
        SELECT days.*, {total("bought")} AS bought, {total("sold")} AS sold
        FROM days LEFT JOIN {movements} USING (station_id, product_id, business_date) GROUP BY ALL
    ), balances AS (
        SELECT *, (first_opening + sum(bought - sold) OVER (
            PARTITION BY station_id, product_id ORDER BY business_date))::DECIMAL(28,6) AS closing
        FROM moved
    )
    SELECT *, (closing - bought + sold)::DECIMAL(28,6) AS opening, {STOCK_STATUS_COLUMNS},
           (SELECT last_day FROM bounds) AS last_day
    FROM balances
    )"""


def ledger_as_of_sql(as_of: object) -> str:
    facts = [loaded_before(table, as_of) for table in ("fuel_sales", "fuel_purchases")]
    return ledger_sql(movements_sql(*facts))


FULL_LEDGER = ledger_sql(movements_sql())
LEDGER_COLUMNS = "station_id, product_id, business_date, opening, bought, sold, closing, fill_pct, status"

LEDGER = f"SELECT {LEDGER_COLUMNS} FROM {FULL_LEDGER}"

SPARSE_LEDGER = f"{LEDGER} WHERE bought + sold > 0"

_QUARTER_BOUNDS = f"SELECT DATE '{CLOSED_QUARTER.start}', DATE '{CLOSED_QUARTER.end}'"

RECALCULATED_BALANCES = f"""
SELECT station_id, product_id, business_date,
       coalesce(new.closing, old.closing)::DECIMAL(28,6) AS closing,
       old.closing::DECIMAL(28,6) AS old_closing,
       CASE WHEN old.closing IS NULL THEN 'insertado'
            WHEN new.closing IS NOT NULL THEN 'actualizado' END AS action
FROM {ledger_sql(movements_sql(), _QUARTER_BOUNDS)} new
FULL JOIN stock_snapshots old USING (station_id, product_id, business_date)
"""

LATE_RESTATEMENTS = f"""
WITH late AS (
    SELECT station_id, product_id, business_date, sum(bought - sold) AS net
    FROM {movements_sql()} WHERE loaded_at >= TIMESTAMP '{QUARTER_CLOSE}' GROUP BY ALL
), corrected AS (
    SELECT station_id, product_id, business_date, capacity,
           closing AS old_closing, status AS old_status,
           (sum(net) OVER (PARTITION BY station_id, product_id
                           ORDER BY business_date))::DECIMAL(28,6) AS correction
    FROM {ledger_as_of_sql(QUARTER_CLOSE)} LEFT JOIN late USING (station_id, product_id, business_date)
), graded AS (
    SELECT *, (old_closing + correction)::DECIMAL(28,6) AS closing, {STOCK_STATUS_COLUMNS} FROM corrected
)
SELECT station_id, product_id, business_date, correction,
       old_closing, closing AS new_closing, old_status, status AS new_status
FROM graded WHERE correction <> 0
"""

MONTHLY_OPENINGS = f"""
WITH months AS (
    SELECT station_id, product_id, unnest((
        SELECT generate_series(
            date_trunc('month', min(business_date)), max(business_date), INTERVAL 1 MONTH)
        FROM {movements_sql()}))::DATE AS month_start
    FROM {ACTIVE_PAIRS}
)
SELECT m.*, s.business_date AS snapshot_date, coalesce(s.closing, 0)::DECIMAL(18,6) AS opening,
       (month_start - s.business_date)::INTEGER AS age_days
FROM months m ASOF LEFT JOIN stock_snapshots s
  ON m.station_id = s.station_id AND m.product_id = s.product_id AND m.month_start > s.business_date
"""

CURRENT_STOCK = f"""
SELECT station_id, product_id, station, product, business_date, closing, fill_pct, status,
       CASE WHEN bool_or(status = 'Critico') OVER site THEN 'Critico'
            WHEN bool_or(status = 'Alerta') OVER site THEN 'Alerta'
            ELSE 'Normal' END AS station_status
FROM {FULL_LEDGER} WHERE business_date = last_day
WINDOW site AS (PARTITION BY station_id)
"""

LATEST_READINGS = f"""
SELECT station_id, product_id, business_date AS snapshot_date, closing,
       CASE WHEN capacity > 0 THEN {rounded_quotient_sql("closing::DECIMAL(28,6) * 100", "capacity", 2)} END
           AS fill_pct,
       ((SELECT max(business_date) FROM {movements_sql()}) - business_date)::INTEGER AS age_days
FROM {ACTIVE_PAIRS} LEFT JOIN stock_snapshots USING (station_id, product_id)
QUALIFY row_number() OVER (PARTITION BY station_id, product_id ORDER BY business_date DESC) = 1
"""

SHORTAGES = f"""
WITH days AS (
    SELECT *, count(*) FILTER (status = 'Normal') OVER (
        PARTITION BY station_id, product_id ORDER BY business_date) AS normal_days_so_far
    FROM {FULL_LEDGER}
)
SELECT station_id, product_id, min(business_date) AS start_date, max(business_date) AS end_date,
       count(*) AS day_count, count(*) FILTER (closing < 0) AS negative_days,
       min(closing) AS lowest_closing,
       first(business_date ORDER BY closing, business_date) AS lowest_date,
       {total("sold")} AS litres_sold, bool_or(business_date = last_day) AS ongoing
FROM days WHERE status <> 'Normal' GROUP BY station_id, product_id, normal_days_so_far
"""

RECONCILED_READINGS = f"""
WITH readings AS (
    SELECT *, lag(business_date) OVER pair AS previous_date,
           lag(closing) OVER pair AS previous_closing
    FROM stock_snapshots WINDOW pair AS (PARTITION BY station_id, product_id ORDER BY business_date)
), moved AS (
    SELECT r.*, {total("bought")} AS bought, {total("sold")} AS sold
    FROM readings r LEFT JOIN {movements_sql()} m
      ON m.station_id = r.station_id AND m.product_id = r.product_id
     AND m.business_date > r.previous_date AND m.business_date <= r.business_date
    WHERE previous_date IS NOT NULL GROUP BY ALL
)
SELECT station_id, product_id, business_date, previous_date, previous_closing, bought, sold,
       (previous_closing + bought - sold)::DECIMAL(28,6) AS expected, closing,
       (closing - expected)::DECIMAL(28,6) AS difference
FROM moved
"""


def _alerts_sql(ledger: str) -> str:
    return f"""
    WITH graded AS (
        SELECT *, closing::DECIMAL(32,6) * 100 AS level,
               if(capacity > 0, capacity::DECIMAL(28,6), NULL) AS room,
               CASE WHEN closing < 0 THEN 'Error'
                    WHEN level < room * 10 THEN 'Crítico'
                    WHEN level < room * 15 THEN 'Advertencia'
                    WHEN level <= room * 20 THEN 'Información' END AS severity
        FROM {ledger}
    )
    SELECT station_id, product_id, business_date, closing, fill_pct, severity,
           CASE severity WHEN 'Error' THEN 0 WHEN 'Crítico' THEN 4
                         WHEN 'Advertencia' THEN 24 ELSE 48 END AS response_hours
    FROM graded WHERE severity IS NOT NULL
    """


ALERTS = _alerts_sql(FULL_LEDGER)

QUEUED_NOTIFICATIONS = f"""
WITH raised AS (
    SELECT *, 1 AS run_no FROM ({_alerts_sql(ledger_as_of_sql(PREVIOUS_NIGHTLY_RUN))})
    UNION ALL SELECT *, 2 FROM ({ALERTS})
), due AS (
    SELECT *, unnest(CASE severity WHEN 'Error' THEN ['Alerta urgente']
                                   WHEN 'Crítico' THEN ['Email', 'SMS']
                                   WHEN 'Advertencia' THEN ['Email']
                                   ELSE ['Log sistema'] END) AS channel
    FROM raised
)
SELECT station_id, product_id, business_date, severity, channel, min(run_no) AS run_no,
       arg_min(closing, run_no) AS closing, response_hours
FROM due GROUP BY ALL
"""

_ALERTS_WITH_FOLLOWUPS = f"""(
    SELECT a.*, min(f.attended_at) AS attended_at, count(f.station_id) > 0 AS has_note
    FROM ({ALERTS}) a LEFT JOIN alert_followups f
      ON f.station_id = a.station_id AND f.product_id = a.product_id
     AND f.business_date = a.business_date
    GROUP BY ALL
)"""

PENDING_ALERTS = f"""
SELECT station_id, product_id, business_date, severity, closing, fill_pct, response_hours, has_note,
       ((SELECT max(business_date) FROM {movements_sql()}) - business_date)::INTEGER AS age_days
FROM {_ALERTS_WITH_FOLLOWUPS} WHERE attended_at IS NULL
"""

RESPONSE_COMPLIANCE = f"""
WITH delays AS (
    SELECT *, epoch_us(attended_at) - epoch_us(business_date + INTERVAL 26 HOUR) AS elapsed,
           if(elapsed < 0, 0, elapsed) / 3600e6 AS delay
    FROM {_ALERTS_WITH_FOLLOWUPS}
)
SELECT station_id, severity, count(*) AS alert_count, count(delay) AS attended_count,
       count(*) FILTER (delay <= response_hours) AS on_time_count, avg(delay) AS mean_delay_hours
FROM delays GROUP BY 1, 2
"""
