"""Text normalization. Trimming removes only spaces; tabs and non-breaking spaces are preserved."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# An empty string or the word NULL (case-insensitive), optionally padded with spaces.
BLANK_PATTERN = " *+(?i:NULL)? *+"

# French accented uppercase letters, keyed by their ASCII equivalent.
FRENCH_ACCENTS = {"E": "ÉÈÊË", "A": "ÀÂÄ", "O": "ÔÖ", "U": "ÙÛÜ", "I": "ÎÏ", "C": "Ç"}


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike ``$``, this does not ignore a trailing line break."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def is_ascii(text: ColumnOrName) -> Column:
    """Check whether the text is ASCII. This cheap test lets most values skip expensive steps."""
    return F.octet_length(text) == F.length(text)


def is_blank(text: ColumnOrName) -> Column:
    """Check for null, empty, spaces-only or ``NULL`` text (in any case). Never returns null."""
    return ~matches(text, BLANK_PATTERN).eqNullSafe(False)


def blank_to_null(text: ColumnOrName) -> Column:
    """Return the trimmed text, or null if it is blank."""
    return F.when(~matches(text, BLANK_PATTERN), F.trim(text))


def trim_and_upper(text: ColumnOrName) -> Column:
    """Trim and uppercase the text, preserving accents and inner spaces."""
    return F.upper(F.trim(text))


def upper_unaccented(
    text: ColumnOrName, accents: Mapping[str, str] = FRENCH_ACCENTS
) -> Column:
    """Uppercase the text and replace the given accented letters with their base letters."""
    uppercased = F.upper(text)
    replacements = "".join(
        letter * len(accented) for letter, accented in accents.items()
    )
    unaccented = F.translate(uppercased, "".join(accents.values()), replacements)
    return F.when(is_ascii(text), uppercased).otherwise(unaccented)


def letters_key(text: ColumnOrName) -> Column:
    """Build a match key for names that ignores case, French accents and non-letter characters."""
    return F.regexp_replace(upper_unaccented(text), r"\P{L}+", "")
