"""A backward as-of join that handles key skew in both tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, to_date

from tankbook.frames import union_by_name
from tankbook.partitioning import join_lookup


def asof_join(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    row_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Join each row to the latest event for its key at or before its time. Drop unmatched rows.

    Timestamp ties are broken by the greatest values in the remaining event columns.

    To limit skew, windows run only on pre-aggregated data. One covers the distinct timestamps per
    key and day, and another covers the days per key to forward-fill events across days.
    """
    value_cols = [name for name in events.columns if name not in (*on, event_time_col)]
    lookup_times = df.select(*on, col(row_time_col).alias("instant"))
    event_structs = events.select(
        *on,
        col(event_time_col).alias("instant"),
        struct(event_time_col, *value_cols).alias("event"),
    )
    timeline = union_by_name(lookup_times, event_structs).withColumn(
        "day", to_date("instant")
    )

    # The timestamp is the event struct's first field, so the running max is the latest event.
    prior_days_window = (
        Window.partitionBy(*on)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    intraday_window = Window.partitionBy(*on, "day").orderBy("instant")
    prior_events = (
        timeline.groupBy(*on, "day")
        .agg(F.max("event").alias("event"))
        .select(*on, "day", F.max("event").over(prior_days_window).alias("carried"))
    )
    latest_events = (
        timeline.groupBy(*on, "day", "instant")
        .agg(F.max("event").alias("event"))
        .withColumn("event", F.max("event").over(intraday_window))
        .join(prior_events, [*on, "day"])
        .selectExpr(
            *on, f"instant AS {row_time_col}", "coalesce(event, carried) AS event"
        )
        .filter(isnotnull("event"))
    )
    return join_lookup(df, latest_events, [*on, row_time_col]).select(
        *df.columns, "event.*"
    )
