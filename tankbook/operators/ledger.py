"""Book inventory ledger: daily closing stock is opening stock plus purchases minus sales."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    expr,
    first,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from tankbook import labels
from tankbook.frames import union_by_name
from tankbook.functions.amounts import (
    cast_to_total_type,
    fact_total,
    coalesce_zero,
    total,
)
from tankbook.functions.calendar import date_literal, month_start
from tankbook.functions.stock import fill_pct, stock_level_columns
from tankbook.operators.rollups import net_litres
from tankbook.partitioning import repartition_evenly
from tankbook.period import Period, add_days
from tankbook.schemas import STATION_PRODUCT_KEY, DAILY_KEY

_STATUS_SEVERITY_ORDER = [labels.STOCK_NORMAL, labels.STOCK_LOW, labels.STOCK_NEGATIVE]


def with_opening_stock(pairs: DataFrame, day: date, *balances: DataFrame) -> DataFrame:
    """Add ``opening``: each station-product pair's latest closing strictly before ``day``.

    Uses the first of ``balances`` with such a row, with no lookback limit, and defaults to 0.
    """
    for priority, table in enumerate(balances):
        earlier = table.filter(col("business_date") < date_literal(day))
        latest = max_by("closing", "business_date").alias(f"closing_{priority}")
        pairs = pairs.join(
            earlier.groupBy(*STATION_PRODUCT_KEY).agg(latest),
            STATION_PRODUCT_KEY,
            "left",
        )
    closing_cols = [f"closing_{priority}" for priority in range(len(balances))]
    return pairs.withColumn(
        "opening", cast_to_total_type(coalesce(*closing_cols, lit(0)))
    ).drop(*closing_cols)


def build_daily_ledger(
    openings: DataFrame,
    daily_movements: DataFrame,
    period: Period,
    quiet_days: bool = True,
) -> DataFrame:
    """Build one row per pair in ``openings`` and day in ``period``, which must have both bounds.

    If ``openings`` has a ``first_day``, each pair starts then and must have no earlier movements.
    Balances are never clamped, so missing invoices show as negative stock. Extra measures in
    ``daily_movements`` are kept and, like ``bought`` and ``sold``, are 0 on days without facts.

    Only days with movements are shuffled and sorted. If ``quiet_days`` is true, balances are then
    forward-filled over days without movements, which avoids building and joining a calendar table.
    """
    measures = [name for name in daily_movements.columns if name not in DAILY_KEY]
    first_day = (
        "first_day" if "first_day" in openings.columns else date_literal(period.start)
    )
    seed_date = date_sub(first_day, 1).alias("business_date")
    events = daily_movements.filter(period.contains()).unionByName(
        openings.select(*STATION_PRODUCT_KEY, seed_date, "capacity", "opening"),
        allowMissingColumns=True,
    )

    date_window = Window.partitionBy(*STATION_PRODUCT_KEY).orderBy("business_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = col("bought") - col("sold")
    # A pair's first row holds its opening. Pairs without one get a null closing and are dropped.
    closing = first("opening").over(running_window) + coalesce_zero(
        F.sum(net).over(running_window)
    )
    next_event_date = lead("business_date").over(date_window)
    fill_end = coalesce(date_sub(next_event_date, 1), date_literal(period.end))
    balances = events.select(
        *DAILY_KEY,
        *measures,
        first("capacity").over(running_window).alias("capacity"),
        cast_to_total_type(closing).alias("closing"),
        datediff(fill_end, "business_date").alias("quiet_days"),
        isnotnull("opening").alias("is_eve"),
    ).filter("closing IS NOT NULL AND quiet_days >= 0")

    daily_rows = balances.withColumns(stock_level_columns("closing")).selectExpr(
        "*",
        "explode(sequence(0, quiet_days)) AS days_on" if quiet_days else "0 AS days_on",
    )
    is_event_day = col("days_on") == 0
    daily_values = {
        name: when(is_event_day, col(name)).otherwise(0) for name in measures
    }
    return (
        daily_rows.withColumns(
            {"business_date": date_add("business_date", "days_on"), **daily_values}
        )
        .filter("days_on > 0 OR NOT is_eve")
        .withColumn("opening", cast_to_total_type(col("closing") - net))
        .drop("quiet_days", "days_on", "is_eve")
    )


def resume_ledger(
    pair_starts: DataFrame,
    stored: DataFrame,
    daily_movements: DataFrame,
    period: Period,
) -> DataFrame:
    """Build each pair's ledger from its ``first_day`` in ``pair_starts`` to the end of ``period``.

    The opening balance is the last ``stored`` closing before that day, falling back to ``opening``.
    """
    first_days = pair_starts.select(*STATION_PRODUCT_KEY, "first_day")
    is_resumed = col("business_date") >= col("first_day")

    def with_first_day(df: DataFrame) -> DataFrame:
        return df.join(first_days, STATION_PRODUCT_KEY)

    prior_closings = (
        with_first_day(stored).filter(~is_resumed).groupBy(*STATION_PRODUCT_KEY)
    )
    prior_closings = prior_closings.agg(max_by("closing", "business_date").alias("eve"))
    openings = pair_starts.join(prior_closings, STATION_PRODUCT_KEY, "left").withColumn(
        "opening", coalesce("eve", "opening")
    )
    movements = with_first_day(daily_movements).filter(is_resumed).drop("first_day")
    return build_daily_ledger(openings, movements, period)


def restate_ledger_days(
    pair_starts: DataFrame,
    stored: DataFrame,
    incoming: DataFrame,
    backfill: DataFrame,
    last_day: date,
) -> DataFrame:
    """Return ``stored`` days with ``old`` values, plus ``new`` ones from each pair's ``first_day``.

    Missing days are added through ``last_day``. Each pair in ``pair_starts`` opens with its last
    stored closing before ``first_day``, falling back to ``opening``. ``incoming`` movements are
    added to the stored ones, unless the pair ``is_behind``, in which case ``backfill`` replaces
    both. ``incoming`` and ``backfill`` must each have at most one row per pair and day.

    Rows are shuffled once, by pair, which also co-locates each old row with its new version.
    """
    start_rows = pair_starts.selectExpr(
        *STATION_PRODUCT_KEY, "first_day AS business_date", "0 AS turn"
    )
    movement_cols = [*DAILY_KEY, "bought", "sold", "1 AS turn"]
    events = union_by_name(
        stored.selectExpr("*", "2 AS turn", "false AS is_missed"),
        incoming.selectExpr(*movement_cols, "false AS is_missed"),
        backfill.filter(Period(end=last_day).contains()).selectExpr(
            *movement_cols, "true AS is_missed"
        ),
        start_rows,
    )
    day = col("business_date")
    is_stale = col("is_due")
    is_included = is_stale & coalesce(col("is_missed") == col("is_behind"), lit(True))
    litres = {
        name: coalesce_zero(coalesce(name, f"old.{name}"))
        for name in ("bought", "sold")
    }
    events = (
        repartition_evenly(events, *STATION_PRODUCT_KEY)
        .join(
            pair_starts.select(
                *STATION_PRODUCT_KEY, "first_day", "is_behind", "capacity", "opening"
            ),
            STATION_PRODUCT_KEY,
            "left",
        )
        .withColumn("is_due", coalesce(day >= col("first_day"), lit(False)))
        .filter(is_included | isnotnull("old"))
        .withColumns(
            {name: when(is_included, amount) for name, amount in litres.items()}
        )
    )

    # Only the last row per day is kept: the stored row, if any, sorts right after the incoming one.
    date_window = Window.partitionBy(*STATION_PRODUCT_KEY).orderBy(
        "business_date", "turn"
    )
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net = col("bought") - col("sold")
    same_day_as_previous = lag(day).over(date_window) == day
    prior_closing = last(when(~is_stale, col("old.closing")), ignorenulls=True).over(
        running_window
    )
    closing = coalesce(prior_closing, "opening") + F.sum(net).over(running_window)
    next_event_date = lead(day).over(date_window)
    gap_days = coalesce(
        datediff(next_event_date, day) - 1, datediff(date_literal(last_day), day)
    )

    def daily_total(name: str) -> Column:
        combined = cast_to_total_type(
            coalesce_zero(name) + coalesce_zero(lag(name).over(date_window))
        )
        return when(same_day_as_previous, combined).otherwise(col(name)).alias(name)

    balances = events.select(
        *stored.columns,
        "is_due",
        when(is_stale, col("capacity")).alias("capacity"),
        daily_total("bought"),
        daily_total("sold"),
        when(is_stale, cast_to_total_type(closing)).alias("closing"),
        when(is_stale, gap_days).otherwise(0).alias("quiet_days"),
    ).filter("quiet_days >= 0")

    daily_rows = balances.withColumns(stock_level_columns("closing")).selectExpr(
        "*", "explode(sequence(0, quiet_days)) AS days_on"
    )
    is_event_day = col("days_on") == 0
    daily_values = {
        name: when(is_event_day, col(name))
        for name in ("old", "audit", "bought", "sold")
    }
    daily_values |= {
        name: coalesce_zero(daily_values[name]) for name in ("bought", "sold")
    }
    new_values = struct(*stored.schema["old"].dataType.names)
    return (
        daily_rows.withColumns(
            {"business_date": date_add(day, "days_on"), **daily_values}
        )
        .withColumn("opening", cast_to_total_type(col("closing") - net))
        .select(*stored.columns, when(is_stale, new_values).alias("new"))
    )


def find_stale_pairs(
    openings: DataFrame,
    current: DataFrame,
    pending: DataFrame,
    incoming: DataFrame,
    stored_period: Period,
    target_period: Period,
) -> DataFrame:
    """Find pairs that are stale from a ``first_day`` when the ledger extends to ``target_period``.

    ``openings`` has the active pairs, ``current`` those on the last day of ``stored_period``,
    ``pending`` the days previously recorded as missed, and ``incoming`` the new movements. The
    result flags ``active`` pairs and sets ``is_behind`` if stored rows lack more than ``incoming``.
    ``basis`` hashes capacity and opening; if it changes (``is_rebased``), all days are stale.
    """
    basis_hash = xxhash64(to_json(struct("capacity", "opening")))
    pending_cols = [
        "first_day AS noted_from",
        "last_day AS noted_to",
        "basis AS noted_basis",
    ]
    combined = union_by_name(
        openings.select(
            *STATION_PRODUCT_KEY, "capacity", "opening", basis_hash.alias("basis")
        ),
        current.selectExpr(*STATION_PRODUCT_KEY, "true AS is_current"),
        pending.selectExpr(*STATION_PRODUCT_KEY, *pending_cols),
        incoming.selectExpr(*STATION_PRODUCT_KEY, "business_date AS arrived_from"),
    )
    pairs = combined.groupBy(*STATION_PRODUCT_KEY).agg(
        *[F.min(c).alias(c) for c in combined.columns if c not in STATION_PRODUCT_KEY]
    )

    is_active = isnotnull("basis")
    basis_changed = is_active & ~col("basis").eqNullSafe(col("noted_basis"))
    is_new = isnull("is_current") & isnull("noted_from")
    first_added_day = (
        date_literal(add_days(stored_period.end, 1))
        if target_period.end > stored_period.end
        else lit(None)
    )
    # An earlier start date changes which tank reading provides each pair's opening balance.
    first_day = when(
        is_new | basis_changed | (target_period.start < stored_period.start),
        date_literal(target_period.start),
    )
    derived_cols = {
        "first_day": first_day.otherwise(
            least("noted_from", "arrived_from", first_added_day)
        ),
        "active": is_active,
        "is_behind": isnull("is_current") | isnotnull("noted_from"),
        "is_rebased": basis_changed,
        "basis": coalesce("basis", "noted_basis"),
    }
    return pairs.withColumns(derived_cols).filter("first_day IS NOT NULL")


def explode_months(
    pair_starts: DataFrame, last_day: date, days_before: int = 0
) -> DataFrame:
    """Return one ``business_date`` per pair and month, from ``first_day`` through ``last_day``."""
    first_month = month_start(date_sub("first_day", days_before))
    months = sequence(first_month, date_literal(last_day), expr("INTERVAL 1 MONTH"))
    return pair_starts.select(
        *STATION_PRODUCT_KEY, explode(months).alias("business_date")
    )


def filter_movement_days(ledger: DataFrame) -> DataFrame:
    """Keep the days on which fuel was bought or sold."""
    return ledger.filter("bought + sold > 0")


def compute_net_change(movements: DataFrame) -> DataFrame:
    """Compute ``net`` litres and ``last_movement`` per pair. Supports streaming DataFrames."""
    return movements.groupBy(*STATION_PRODUCT_KEY).agg(
        net_litres().alias("net"), F.max("business_date").alias("last_movement")
    )


def compute_final_stock(
    openings: DataFrame, changes: DataFrame, how: str = "left"
) -> DataFrame:
    """Compute each pair's final ledger row from its net change, without building daily rows."""
    return (
        openings.join(changes, STATION_PRODUCT_KEY, how)
        .withColumn(
            "closing", cast_to_total_type(col("opening") + coalesce_zero("net"))
        )
        .withColumns(stock_level_columns("closing"))
    )


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest ledger row or tank reading for each pair."""
    latest_values = [
        max_by(name, "business_date").alias(name)
        for name in balances.columns
        if name not in STATION_PRODUCT_KEY
    ]
    return balances.groupBy(*STATION_PRODUCT_KEY).agg(*latest_values)


def with_station_status(latest_balances: DataFrame) -> DataFrame:
    """Return each pair's names and latest balance with the worst stock status at its station."""
    severity_order = lit(_STATUS_SEVERITY_ORDER)
    max_severity = F.max(array_position(severity_order, col("status"))).over(
        Window.partitionBy("station_id")
    )
    station_status = element_at(severity_order, max_severity.cast("int")).alias(
        "station_status"
    )
    balance_cols = ["business_date", "closing", "fill_pct", "status"]
    return latest_balances.select(
        *STATION_PRODUCT_KEY, "station", "product", *balance_cols, station_status
    )


def compute_reading_ages(
    pairs: DataFrame, snapshots: DataFrame, activity: Period
) -> DataFrame:
    """Return each pair's latest tank reading, if any, and its age as of the last day with facts."""
    as_of = lit(None) if activity.is_empty else date_literal(activity.end)
    return pairs.join(
        get_latest_balances(snapshots), STATION_PRODUCT_KEY, "left"
    ).select(
        *STATION_PRODUCT_KEY,
        col("business_date").alias("snapshot_date"),
        "closing",
        fill_pct(col("closing"), col("capacity")).alias("fill_pct"),
        datediff(as_of, "business_date").alias("age_days"),
    )


def get_monthly_openings(
    pairs: DataFrame, snapshots: DataFrame, period: Period
) -> DataFrame:
    """Return each pair's opening for each month in ``period``, from the latest earlier snapshot."""
    start = date_literal(period.start)
    end = date_literal(period.end)
    months = when(
        start <= end, sequence(month_start(start), end, expr("INTERVAL 1 MONTH"))
    )
    pair_months = pairs.select(
        *STATION_PRODUCT_KEY, explode(months).alias("business_date")
    )
    readings = snapshots.select(
        *DAILY_KEY, struct("business_date", "closing").alias("reading")
    )

    # Month-start rows sort before readings on the same date, so same-day readings are excluded.
    asof_window = (
        Window.partitionBy(*STATION_PRODUCT_KEY)
        .orderBy("business_date", isnotnull("reading"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        pair_months.unionByName(readings, allowMissingColumns=True)
        .withColumn("latest", last("reading", ignorenulls=True).over(asof_window))
        .filter(isnull("reading"))
        .select(
            *STATION_PRODUCT_KEY,
            col("business_date").alias("month_start"),
            col("latest.business_date").alias("snapshot_date"),
            coalesce_zero("latest.closing").alias("opening"),
            datediff("business_date", "latest.business_date").alias("age_days"),
        )
    )


def find_restatements(old_ledger: DataFrame, new_ledger: DataFrame) -> DataFrame:
    """Find the days whose closing balance differs between two versions of the ledger."""
    old = old_ledger.selectExpr(
        *DAILY_KEY, "closing AS old_closing", "status AS old_status"
    )
    new = new_ledger.selectExpr(
        *DAILY_KEY, "closing AS new_closing", "status AS new_status"
    )
    correction = cast_to_total_type(col("new_closing") - col("old_closing")).alias(
        "correction"
    )
    return (
        old.join(new, DAILY_KEY)
        .filter("new_closing != old_closing")
        .select(
            *DAILY_KEY,
            correction,
            "old_closing",
            "new_closing",
            "old_status",
            "new_status",
        )
    )


def find_shortage_periods(ledger: DataFrame, last_day: date) -> DataFrame:
    """Return one row per run of consecutive days with low or negative stock."""
    # Gaps and islands: date minus row number is constant within a run, so it is the group key.
    row_number = F.row_number().over(
        Window.partitionBy(*STATION_PRODUCT_KEY).orderBy("business_date")
    )
    lowest = F.min(struct("closing", "business_date"))
    return (
        ledger.filter(col("status") != labels.STOCK_NORMAL)
        .withColumn("run", date_sub("business_date", row_number))
        .groupBy(*STATION_PRODUCT_KEY, "run")
        .agg(
            F.min("business_date").alias("start_date"),
            F.max("business_date").alias("end_date"),
            count("*").alias("day_count"),
            count_if(col("closing") < 0).alias("negative_days"),
            lowest["closing"].alias("lowest_closing"),
            lowest["business_date"].alias("lowest_date"),
            total("sold").alias("litres_sold"),
            (F.max("business_date") == date_literal(last_day)).alias("ongoing"),
        )
        .drop("run")
    )


def reconcile_readings(snapshots: DataFrame, movements: DataFrame) -> DataFrame:
    """Compare each tank reading with the previous one plus the movements in between."""
    daily_totals = (
        movements.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(*DAILY_KEY)
        .agg(
            fact_total("bought").alias("bought"),
            fact_total("sold").alias("sold"),
            F.max("closing").alias("closing"),
        )
    )
    date_window = Window.partitionBy(*STATION_PRODUCT_KEY).orderBy("business_date")
    running_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: F.sum(name).over(running_window) for name in ("bought", "sold")
    }
    deltas = {
        name: cast_to_total_type(col(name) - lag(name).over(date_window))
        for name in running_totals
    }
    previous_reading = {
        "previous_date": lag("business_date").over(date_window),
        "previous_closing": lag("closing").over(date_window),
    }
    expected = col("previous_closing") + col("bought") - col("sold")
    return (
        daily_totals.withColumns(running_totals)
        .filter(isnotnull("closing"))
        .withColumns(deltas | previous_reading)
        .filter(isnotnull("previous_date"))
        .select(
            *DAILY_KEY,
            *previous_reading,
            *deltas,
            cast_to_total_type(expected).alias("expected"),
            "closing",
            cast_to_total_type(col("closing") - expected).alias("difference"),
        )
    )
