"""Detect the fuel type from the free-text description of an invoice line."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when

FuelKeywords = Mapping[str, Sequence[str]]

# Trade names and octane ratings for each fuel type, in order of match precedence.
FUEL_KEYWORDS: FuelKeywords = {
    "Regular": ("MAGNA", "REGULAR", "87"),
    "Premium": ("PREMIUM", "92", "93"),
    "Diesel": ("DIESEL", "GASOIL"),
}


def detect_fuel_type(
    upper_case_text: Column, keywords: FuelKeywords = FUEL_KEYWORDS
) -> Column:
    """Return the first fuel type with a matching keyword, or null if none match.

    Keywords match as accent-sensitive substrings, so "DIESEL TICKET 18700" is classified as Regular
    and "DIÉSEL" does not match.
    """
    matches = [
        when(
            upper_case_text.rlike("|".join(re.escape(word.upper()) for word in words)),
            fuel,
        )
        for fuel, words in keywords.items()
        if words
    ]
    return coalesce(*matches)
