"""Normalization and validation of street lines and postcodes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import (
    ColumnOrName,
    blank_to_null,
    is_ascii,
    matches,
    upper_unaccented,
    trim_and_upper,
)

# French street type abbreviations and their expansions.
STREET_TYPES = {
    "R": "RUE",
    "AV": "AVENUE",
    "BD": "BOULEVARD",
    "ALL": "ALLEE",
    "IMP": "IMPASSE",
    "CH": "CHEMIN",
    "PL": "PLACE",
    "RTE": "ROUTE",
}

FRENCH_POSTCODE_PATTERN = "[0-9]{5}"

# Fast path: most lines only need uppercasing and can skip tokenization.
_STANDARD_WORD = rf"(?!(?:{'|'.join(STREET_TYPES)})\b)[0-9A-Z]++"
_STANDARD_LINE = f"{_STANDARD_WORD}(?: {_STANDARD_WORD})*+"


def street_key(line: ColumnOrName) -> Column:
    """Uppercase a street line, strip French accents and punctuation, and expand abbreviations."""
    expansions = F.create_map(
        *[F.lit(text) for entry in STREET_TYPES.items() for text in entry]
    )

    def normalize(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(r"[0-9\p{L}]+"), 0)
        expanded = F.transform(
            words, lambda w: F.coalesce(F.try_element_at(expansions, w), w)
        )
        return F.when(matches(text, _STANDARD_LINE), text).otherwise(
            F.array_join(expanded, " ")
        )

    unaccented = F.regexp_replace(upper_unaccented(line), r"\p{M}+", "")
    uppercased = F.when(is_ascii(line), F.upper(line)).otherwise(unaccented)
    # Pass the uppercased line through a lambda so it is evaluated once and reused.
    return F.transform(F.array(uppercased), normalize)[0]


def postcode_key(postcode: ColumnOrName) -> Column:
    """Uppercase the postcode and remove spaces. Return null if it is blank."""
    return blank_to_null(F.upper(F.replace(postcode, F.lit(" "))))


def is_france(country: ColumnOrName) -> Column:
    """Check whether the trimmed country name is France, ignoring case."""
    return trim_and_upper(country) == "FRANCE"


def is_french_postcode(postcode: ColumnOrName, country: ColumnOrName) -> Column:
    """Check whether the country is France and the trimmed postcode is five digits."""
    return is_france(country) & matches(F.trim(postcode), FRENCH_POSTCODE_PATTERN)
