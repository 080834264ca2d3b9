"""Parsing for given names, which arrive as JSON array strings that may be malformed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import ColumnOrName, blank_to_null, letters_key, matches

_JSON_SPACE = r"[ \t\n\r]*+"
_JSON_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'


def flatten_given_names(raw: ColumnOrName) -> Column:
    """Strip brackets and quotes and trim, leaving comma-separated names like ``Marie,Claire``."""
    return F.trim(F.translate(raw, '[]"', ""))


def is_json_text_array(raw: ColumnOrName, *, allow_nulls: bool = False) -> Column:
    """Check whether the text is a valid JSON array of strings.

    ``from_json`` cannot validate this: it coerces numbers and objects to strings and ignores
    anything after the closing bracket.
    """
    item = (f"(?:{_JSON_STRING}|null)" if allow_nulls else _JSON_STRING) + _JSON_SPACE
    items = f"(?:{item}(?:,{_JSON_SPACE}{item})*+)?"
    return matches(raw, rf"{_JSON_SPACE}\[{_JSON_SPACE}{items}\]{_JSON_SPACE}")


def given_name_list(raw: ColumnOrName) -> Column:
    """Return the trimmed, non-blank given names in order. The result is never null.

    Valid JSON is parsed, including escapes; anything else is split on commas.
    """
    names = F.coalesce(
        F.when(
            is_json_text_array(raw, allow_nulls=True), F.from_json(raw, "array<string>")
        ),
        F.split(flatten_given_names(raw), ","),
        F.array(),
    )
    return F.array_compact(F.transform(names, blank_to_null))


def first_given_key(given_names: ColumnOrName) -> Column:
    """Return the match key for the first of the comma-separated given names."""
    return letters_key(F.substring_index(given_names, ",", 1))
