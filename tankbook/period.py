"""Business date ranges for filtering rows and pruning monthly partitions."""

from __future__ import annotations

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tankbook.functions.calendar import date_literal


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. ``None`` leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    @classmethod
    def spanning(cls, df: DataFrame, column: str = "business_date") -> Period:
        """Return the date range of ``df``, which is empty if it has no dates. Runs a Spark job."""
        min_date, max_date = df.agg(F.min(column), F.max(column)).first()
        return EMPTY_PERIOD if min_date is None else cls(min_date, max_date)

    @property
    def is_empty(self) -> bool:
        return self.start is not None and self.end is not None and self.start > self.end

    def contains(self, column: str = "business_date") -> Column:
        """Return a date range predicate that Spark can push down to the scan."""
        predicate = lit(True)
        if self.start is not None:
            predicate &= col(column) >= date_literal(self.start)
        if self.end is not None:
            predicate &= col(column) <= date_literal(self.end)
        return predicate

    def widened_to(self, other: Period) -> Period:
        """Return the shortest period covering this one and ``other``. Both must be bounded."""
        return Period(min(self.start, other.start), max(self.end, other.end))

    def whole_weeks(self) -> Period:
        """Return the period expanded to full Monday-to-Sunday weeks."""
        if self.is_empty:
            return self
        monday = self.start and self.start - timedelta(days=self.start.weekday())
        sunday = self.end and add_days(self.end, 6 - self.end.weekday())
        return Period(monday, sunday)

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        if self.is_empty:
            return self
        month_end = self.end and self.end.replace(
            day=monthrange(self.end.year, self.end.month)[1]
        )
        return Period(self.start and self.start.replace(day=1), month_end)


def add_days(day: date, days: int) -> date:
    """Add ``days`` to ``day``, capping the result at ``date.max``."""
    return day + min(timedelta(days=days), date.max - day)


ALL_TIME = Period()
EMPTY_PERIOD = Period(date.max, date.min)
