"""Parsing and formatting for dates that arrive as strings in several formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import ColumnOrName, as_column, is_blank, matches

# Date formats used by the source systems. None is month-first.
DATE_FORMATS = ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MM-yyyy", "yyyy/MM/dd")

ISO_FORMAT = "yyyy-MM-dd"


def _reformat_as_iso(text: Column, fmt: str) -> Column:
    """Reformat text as ``yyyy-MM-dd`` if its digits and separators match the format, else null."""
    pattern = re.sub(
        "yyyy|MM|dd",
        lambda match: f"(?<{match[0]}>[0-9]{{{len(match[0])}}})",
        re.escape(fmt),
    )
    iso = (
        text
        if fmt == ISO_FORMAT
        else F.regexp_replace(text, pattern, "${yyyy}-${MM}-${dd}")
    )
    return F.when(matches(text, pattern), iso)


def parse_date(text: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse the entire untrimmed string as a date in one of the given formats, or return null.

    Reformatting and casting once is faster than calling ``try_to_date`` for each format, and does
    not depend on the session's parser policy. No two formats may match the same string.
    """
    text = as_column(text)
    iso = F.coalesce(*[_reformat_as_iso(text, fmt) for fmt in layouts])
    # The JVM accepts year zero, but it is invalid in the Gregorian calendar and in FHIR.
    return F.when(~text.contains("0000"), iso).try_cast("date")


def date_layout(text: ColumnOrName, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the format that parses the text, or ``missing``, ``impossible`` or ``other``.

    An ``impossible`` value matches a format but is not a valid date, such as 30 February.
    """
    text = as_column(text)
    detected = F.coalesce(
        *[F.when(_reformat_as_iso(text, fmt).isNotNull(), fmt) for fmt in layouts]
    )
    return (
        F.when(is_blank(text), "missing")
        .when(detected.isNull(), "other")
        .when(parse_date(text, layouts).isNull(), "impossible")
        .otherwise(detected)
    )


def iso_date(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM-dd``, regardless of the session time zone. Preserves nulls."""
    return as_column(date).cast("string")


def date_digits(date: ColumnOrName) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return F.replace(iso_date(date), F.lit("-"))


def latest_first(date: ColumnOrName) -> Column:
    """Return an ascending sort key that orders dates latest first, with nulls last.

    Struct fields all sort in the same direction, so use this for a descending date in a struct.
    """
    return F.coalesce(-F.unix_date(date), F.lit(2**31 - 1))
