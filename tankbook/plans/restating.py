"""Update the ledger incrementally to match a full rebuild, despite late facts and inactive pairs.

An inactive station-product pair's rows are not updated. The dates it misses, through its own
late-arriving facts or because the ledger is extended, are tracked in a pending table and recomputed
when it is reactivated. That table also detects changes to a pair's capacity or opening reading,
which invalidate all its rows. Dates are marked pending before the ledger write and cleared only
afterwards, so an interruption just recomputes some dates twice, which is idempotent.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from tankbook.frames import create_empty_df
from tankbook.functions.calendar import date_literal
from tankbook.operators import catalogue, ledger
from tankbook.period import EMPTY_PERIOD, Period
from tankbook.schemas import STATION_PRODUCT_KEY
from tankbook.sources.books import Books
from tankbook.sources.scratch import materialize, short_lived_folder
from tankbook.sources.tables import KeyedTable, WriteMetrics

# Returns the daily movements of all facts within a period, including the latest batch.
HistoryReader = Callable[[Period], DataFrame]

_MARK_PENDING_CONDITION = (
    "is_rebased OR NOT (active OR noted_from <=> first_day AND noted_to <=> last_day)"
)
_CLEAR_PENDING_CONDITION = "is_rebased OR active AND noted_from IS NOT NULL"


@dataclass(frozen=True)
class IncrementalLedger:
    """A ledger table, and a ``pending`` table with one row per pair for any dates to recompute."""

    table: KeyedTable
    pending: KeyedTable

    def add(
        self,
        sources: Books,
        new_movements: DataFrame,
        read_history: HistoryReader,
        tag: str,
    ) -> WriteMetrics:
        """Apply materialized daily movements, recomputing each active pair from its earliest one.

        Other pairs only get rows for dates that extend the ledger. ``read_history`` is used only
        for new or reactivated pairs, and only from their first missed date. Like ``new_movements``,
        its result has one row per pair and day.
        """
        stored_range = self.table.span()
        pending_dates = self.pending.read().selectExpr(
            "explode(array(first_day, last_day))"
        )
        date_range = stored_range.widened_to(
            Period.spanning(new_movements.select("business_date").union(pending_dates))
        )
        if date_range.is_empty:
            return WriteMetrics()

        with self._restating(
            sources, new_movements, stored_range, stored_range, date_range
        ) as (stale_pairs, summary):
            if summary.first_day is None:
                return WriteMetrics()
            existing = self.table.old_around(
                ledger.explode_months(stale_pairs, date_range.end, days_before=1)
            )
            history = new_movements.limit(0)
            if summary.first_missed is not None:
                backfill_keys = stale_pairs.filter("is_behind").select(
                    *STATION_PRODUCT_KEY
                )
                history = read_history(Period(summary.first_missed)).join(
                    backfill_keys, STATION_PRODUCT_KEY, "left_semi"
                )
            rows = ledger.restate_ledger_days(
                stale_pairs, existing, new_movements, history, date_range.end
            )
            return self.table.upsert(
                rows,
                ledger.explode_months(stale_pairs, date_range.end),
                tag,
                paired=True,
            )

    def rebuild(self, sources: Books, movements: DataFrame, tag: str) -> WriteMetrics:
        """Recompute all dates, existing or new, from a materialized table of all daily movements."""
        stored_range = self.table.span()
        date_range = stored_range.widened_to(Period.spanning(movements))
        if date_range.is_empty:
            return WriteMetrics()
        with self._restating(
            sources, movements, stored_range, EMPTY_PERIOD, date_range
        ) as (stale_pairs, _):
            return self.table.upsert(
                ledger.build_daily_ledger(stale_pairs, movements, date_range), tag=tag
            )

    @contextmanager
    def _restating(
        self,
        sources: Books,
        movements: DataFrame,
        stored_range: Period,
        valid_range: Period,
        date_range: Period,
    ) -> Iterator[tuple[DataFrame, Row]]:
        """Yield stale active pairs with opening stock, and a summary. Mark inactive ones pending."""
        spark = self.table.spark
        latest = create_empty_df(spark, self.table.schema)
        if not stored_range.is_empty:
            latest = self.table.read(Period(stored_range.end, stored_range.end))
        pairs = catalogue.get_active_pairs(sources.stations, sources.products)
        opening_stock = ledger.with_opening_stock(
            pairs, date_range.start, sources.snapshots
        )
        stale_pairs = ledger.find_stale_pairs(
            opening_stock,
            latest,
            self.pending.read(),
            movements,
            valid_range,
            date_range,
        )

        with short_lived_folder(spark, "restating") as temp_dir:
            stale_pairs = materialize(
                stale_pairs.withColumn("last_day", date_literal(date_range.end)),
                "due",
                temp_dir,
            )
            summary = stale_pairs.agg(
                expr("min(first_day) FILTER (WHERE active) AS first_day"),
                expr(
                    "min(first_day) FILTER (WHERE active AND is_behind) AS first_missed"
                ),
                expr(f"any({_MARK_PENDING_CONDITION}) AS any_to_note"),
                expr(f"any({_CLEAR_PENDING_CONDITION}) AS any_to_clear"),
            ).first()
            if summary.any_to_note:
                self.pending.upsert(stale_pairs.filter(_MARK_PENDING_CONDITION))
            yield stale_pairs.filter("active"), summary
            if summary.any_to_clear:
                self.pending.upsert(
                    stale_pairs.filter(_CLEAR_PENDING_CONDITION).drop(
                        "first_day", "last_day"
                    )
                )
