"""The rollup queries in plain SQL."""

from tankbook.queries.defaults import QUARTER_CLOSE, ROLLUP_REFRESH


def rounded_quotient_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL to divide by a positive value, rounding half away from zero in integer arithmetic."""
    dividend, divisor = map(
        "(({})::DECIMAL(28,6) * 1000000)::HUGEINT".format, (numerator, denominator)
    )
    unscaled = f"sign({dividend}) * ((2 * abs({dividend}) * {10**scale} + {divisor}) // (2 * {divisor}))"
    return (
        f"(({unscaled})::DECIMAL(28,0) * {10**-scale:.{scale}f})::DECIMAL(18,{scale})"
    )


def total(expr: str) -> str:
    return f"coalesce(sum({expr}), 0)::DECIMAL(28,6)"


def loaded_before(fact_table: str, cutoff: object) -> str:
    return f"(SELECT * FROM {fact_table} WHERE loaded_at < TIMESTAMP '{cutoff}')"


LITRES_BY_SHIFT = f"""
    {total("if(shift = 'Matutino', litres, 0)")} AS litres_morning,
    {total("if(shift = 'Vespertino', litres, 0)")} AS litres_afternoon,
    {total("if(shift = 'Nocturno', litres, 0)")} AS litres_night
"""


def daily_sales_sql(sales: str) -> str:
    return f"""
    SELECT station_id, product_id, business_date,
           {total("litres")} AS litres, {total("total")} AS amount,
           {rounded_quotient_sql("sum(unit_price)", "count(*)", 4)} AS avg_price, count(*) AS line_count,
           {LITRES_BY_SHIFT}
    FROM {sales} GROUP BY 1, 2, 3
    """


def weekly_purchases_sql(purchases: str) -> str:
    return f"""
    SELECT station_id, product_id, date_trunc('week', business_date)::DATE AS week_start,
           date_trunc('week', business_date)::DATE + 6 AS week_end,
           {total("litres")} AS litres, {total("total")} AS cost,
           {rounded_quotient_sql("sum(unit_cost)", "count(*)", 4)} AS avg_cost, count(*) AS line_count
    FROM {purchases} GROUP BY 1, 2, 3, 4
    """


def _range_refresh_sql(
    old_query: str, new_query: str, date_col: str, start: object, end: object
) -> str:
    return f"""
    WITH old AS ({old_query}), new AS ({new_query})
    SELECT *, NULL::VARCHAR AS action FROM old WHERE {date_col} NOT BETWEEN '{start}' AND '{end}'
    UNION ALL
    SELECT new.*, if(old.line_count IS NULL, 'insertado', 'actualizado')
    FROM new LEFT JOIN old USING (station_id, product_id, {date_col})
    WHERE {date_col} BETWEEN '{start}' AND '{end}'
    """


DAILY_SALES = daily_sales_sql("fuel_sales")

WEEKLY_PURCHASES = weekly_purchases_sql("fuel_purchases")

REFRESHED_DAILY_SALES = _range_refresh_sql(
    daily_sales_sql(loaded_before("fuel_sales", QUARTER_CLOSE)),
    DAILY_SALES,
    "business_date",
    ROLLUP_REFRESH.start,
    ROLLUP_REFRESH.end,
)

REFRESHED_WEEKLY_PURCHASES = _range_refresh_sql(
    weekly_purchases_sql(loaded_before("fuel_purchases", QUARTER_CLOSE)),
    WEEKLY_PURCHASES,
    "week_start",
    ROLLUP_REFRESH.whole_weeks().start,
    ROLLUP_REFRESH.end,
)


def movements_sql(sales: str = "fuel_sales", purchases: str = "fuel_purchases") -> str:
    return f"""(
    SELECT station_id, product_id, business_date, loaded_at,
           0 AS bought, 0 AS spent, litres AS sold, total AS earned FROM {sales}
    UNION ALL
    SELECT station_id, product_id, business_date, loaded_at, litres, total, 0, 0 FROM {purchases}
    )"""


DAILY_MOVEMENTS = f"""
SELECT station_id, product_id, business_date,
       {total("bought")} AS bought, {total("sold")} AS sold, {total("bought - sold")} AS net
FROM {movements_sql()} GROUP BY 1, 2, 3
"""

DEDUPLICATED_SALES_LINES = """
SELECT uuid, line_no, station_id, product_id, business_date, litres, total, loaded_at
FROM fuel_sales
QUALIFY row_number() OVER (
    PARTITION BY uuid, line_no
    ORDER BY loaded_at, station_id, product_id, business_date, litres, total
) = 1
"""
