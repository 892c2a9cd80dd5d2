"""Value stock and sales at the moving average purchase cost."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit

from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY, DOUBLE, columns
from tankbook.shipping import register_module_by_value

register_module_by_value(__name__)


def compute_moving_average_cost(ledger: DataFrame) -> DataFrame:
    """Compute daily costs for each station-product pair, starting at its first purchase.

    ``ledger`` must include the ``spent`` amount. Each delivery is averaged with the day's opening
    stock, floored at zero. Each day's cost depends on the previous one, a recurrence that window
    functions can't express, so each pair is processed sequentially in an Arrow UDF that reuses the
    ledger's existing partitioning.
    """
    zero = lit(0)
    daily_df = ledger.select(
        *DAILY_KEY,
        "closing",
        greatest("opening", zero).cast("double").alias("held"),
        *[col(name).cast("double") for name in ("bought", "sold", "spent")],
    )
    costed_df = daily_df.groupBy(*STATION_PRODUCT_KEY).applyInArrow(
        _with_unit_cost, columns(daily_df.schema, unit_cost=DOUBLE)
    )
    unit_cost = col("unit_cost")
    return costed_df.select(
        *DAILY_KEY,
        "closing",
        unit_cost,
        (col("sold") * unit_cost).alias("cost_of_sales"),
        (greatest("closing", zero) * unit_cost).alias("stock_value"),
    )


def _with_unit_cost(days: pa.Table) -> pa.Table:
    days = days.sort_by("business_date")
    opening_stock, bought, spent = (
        days[name].to_numpy() for name in ("held", "bought", "spent")
    )
    has_delivery = bought > 0
    costs = []
    for on_hand, litres, amount in zip(
        opening_stock[has_delivery], bought[has_delivery], spent[has_delivery]
    ):
        costs.append(
            (on_hand * costs[-1] + amount) / (on_hand + litres)
            if costs
            else amount / litres
        )
    last_delivery_index = np.cumsum(has_delivery) - 1
    has_cost = last_delivery_index >= 0
    unit_cost = np.array(costs, dtype=float)[last_delivery_index[has_cost]]
    return days.filter(has_cost).append_column("unit_cost", pa.array(unit_cost))
