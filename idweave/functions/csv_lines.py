"""Line and field parsing for delivered CSV files.

Spark's CSV reader applies one header to all files and silently repairs malformed quoting. Here,
each file has its own header, and malformed lines must be reported with their line numbers.
A line break always ends a record, so an unclosed quote cannot consume the rest of a file.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import ColumnOrName, as_column, matches

_LINE_BREAK = r"\r\n?|\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF, CRLF or CR."""
    return F.split(text, _LINE_BREAK)


def header_line(text: ColumnOrName) -> Column:
    """Return the first line with a non-space character, or an empty string if there is none."""
    return F.regexp_extract(text, r"\A(?: *+[\r\n])*+( *+[^\r\n]++)", 1)


def header_line_number(text: ColumnOrName) -> Column:
    """Return the 1-based number of the line returned by :func:`header_line`."""
    return F.size(split_lines(F.regexp_extract(text, r"\A[ \r\n]*+", 0)))


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into untrimmed fields, or return null if its quoting is malformed.

    A field must either contain no double quotes or be fully quoted, with inner quotes doubled.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        matches(line, f"{_FIELD}(?:,{_FIELD})*+"), F.transform(fields, _unquote)
    )


def parse_column_names(header_fields: ColumnOrName) -> Column:
    """Return column names by position, with null for empty names and repeat occurrences."""

    def keep_if_first(name: Column, index: Column) -> Column:
        return F.when(
            (name != "") & (F.array_position(header_fields, name) == index + 1), name
        )

    return F.transform(header_fields, keep_if_first)


def map_fields_to_columns(column_names: ColumnOrName, fields: ColumnOrName) -> Column:
    """Build a map of column names to non-empty field values, in header order."""

    def build_entry(name: Column, value: Column) -> Column:
        return F.when(name.isNotNull() & (value != ""), F.struct(name, value))

    return F.map_from_entries(
        F.array_compact(F.zip_with(column_names, fields, build_entry))
    )
