"""Parse invoice attribute strings into typed values. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, when

from tankbook.schemas import MEASURE

_NUMBER_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
_TIMESTAMP_NTZ_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN}(?={_UTC_OFFSET_PATTERN}?\z))"
)


def parse_number(text: Column) -> Column:
    """Parse a quantity or amount to 6 decimal places. A missing attribute defaults to 0."""
    # Check the magnitude as a double first, because decimal arithmetic would expand an extreme
    # exponent into all of its digits.
    magnitude = F.abs(text.try_cast("double"))
    return (
        when(text.isNull(), 0)
        .when(~text.rlike(_NUMBER_PATTERN), None)
        .when(magnitude < 1e-7, 0)
        .when(magnitude < 1e13, text.try_cast(MEASURE.simpleString()))
    )


def parse_issue_time(text: Column) -> Column:
    """Parse an ISO date or datetime as ``timestamp_ntz``, ignoring any UTC offset."""
    return regexp_extract(text, _TIMESTAMP_NTZ_PATTERN, 0).try_cast("timestamp_ntz")


def is_identified(tax_id_col: str) -> Column:
    """Return whether the customer or supplier tax ID is neither null nor empty."""
    return coalesce(col(tax_id_col) != "", lit(False))
