"""Normalization of coded values: sex, id status and research opt-out."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import (
    FRENCH_ACCENTS,
    ColumnOrName,
    upper_unaccented,
    trim_and_upper,
)

# Normalized id statuses in the registry.
ACTIVE = "ACTIF"
DEPRECATED = "DEPRECIE"

# Source system sex codes, keyed by FHIR gender.
GENDER_ALIASES = {
    "male": ("M", "H", "HOMME", "MALE", "1"),
    "female": ("F", "FEMME", "FEMALE", "2"),
}
UNKNOWN_GENDER = "unknown"

# Accepted answers to "do you object to research on your data?", keyed by opt-out flag.
OPT_OUT_ALIASES = {
    True: ("O", "OUI", "TRUE", "1", "OPPOSE"),
    False: ("N", "NON", "FALSE", "0"),
}


def decode(token: Column, aliases: Mapping[object, Sequence[str]]) -> Column:
    """Map a token to its canonical value, or null if it is not a known alias."""
    cases = [
        F.when(token.isin(*tokens), canonical) for canonical, tokens in aliases.items()
    ]
    return F.coalesce(*cases)


def known_gender(sex: ColumnOrName) -> Column:
    """Map a sex code to ``male`` or ``female``, or null if it is unrecognized."""
    return decode(trim_and_upper(sex), GENDER_ALIASES)


def fhir_gender(sex: ColumnOrName) -> Column:
    """Map a sex code to ``male`` or ``female``, or ``unknown`` if it is missing or unrecognized."""
    return F.coalesce(known_gender(sex), F.lit(UNKNOWN_GENDER))


def clean_status(status: ColumnOrName) -> Column:
    """Trim and uppercase the status and strip accents from E, as in ``DEPRECIE``."""
    return upper_unaccented(F.trim(status), {"E": FRENCH_ACCENTS["E"]})


def known_status(status: ColumnOrName) -> Column:
    """Return the normalized status if it is ``ACTIF`` or ``DEPRECIE``, otherwise null."""
    normalized = clean_status(status)
    return F.when(normalized.isin(ACTIVE, DEPRECATED), normalized)


def normalize_answer(answer: ColumnOrName) -> Column:
    """Trim and uppercase the answer and strip its accents for alias lookup."""
    return upper_unaccented(F.trim(answer))


def objects_to_research(answer: ColumnOrName) -> Column:
    """Parse the answer into a boolean opt-out flag, or null if it is blank or unrecognized."""
    return decode(normalize_answer(answer), OPT_OUT_ALIASES)
