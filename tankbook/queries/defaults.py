"""Default date parameters for the queries."""

from datetime import date, datetime

from tankbook.period import Period

# Reporting date for the daily report and the executive summary.
REPORT_DAY = date(2025, 6, 27)

# Minimum end date of the date dimension.
CALENDAR_END = date(2026, 12, 31)

# Refresh queries show how a job updates previously built tables. These are the build timestamps:
# the quarter close, the previous forecast run and the previous nightly run.
QUARTER_CLOSE = datetime(2025, 4, 1)
PREVIOUS_FORECAST = datetime(2025, 6, 16)
PREVIOUS_NIGHTLY_RUN = datetime(2025, 7, 1)

# Date ranges to recompute in the rollups and the stock balances, respectively.
ROLLUP_REFRESH = Period(date(2025, 3, 19), date(2025, 4, 16))
CLOSED_QUARTER = Period(date(2025, 1, 1), date(2025, 3, 31))

# The batch after the quarter close redelivers sales loaded at or after this timestamp.
REDELIVERED_SINCE = datetime(2025, 3, 1)
