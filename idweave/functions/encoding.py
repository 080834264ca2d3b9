"""Encoding detection (UTF-8 or Windows-1252) and mojibake repair.

Spark has no Windows-1252 codec. That code page differs from ISO-8859-1 in only 32 bytes, so a
single ``translate`` on top of Spark's ISO-8859-1 codec keeps the conversion inside the JVM.
"""

from __future__ import annotations

import codecs

from pyspark.sql import Column
from pyspark.sql import functions as F

from idweave.functions.text import ColumnOrName, as_column, is_ascii, matches

UTF8 = "utf-8"
UTF8_WITH_BOM = "utf-8-bom"
WINDOWS_1252 = "windows-1252"

_LATIN1 = "ISO-8859-1"
_DIFFERING_BYTES = bytes(range(0x80, 0xA0))
_WINDOWS_EXTRAS = _DIFFERING_BYTES.decode(WINDOWS_1252, errors="ignore")

# Matches the first two bytes of a multi-byte UTF-8 character decoded as Windows-1252.
_MOJIBAKE_START = rf"[\xC2-\xF4][\xA0-\xBF{_WINDOWS_EXTRAS}]"
_WINDOWS_TEXT = rf"[\x00-\x7F\xA0-\xFF{_WINDOWS_EXTRAS}]*+"


def detect_encoding(content: ColumnOrName) -> Column:
    """``utf-8`` or ``utf-8-bom`` if all the bytes are valid UTF-8, else ``windows-1252``."""
    return (
        F.when(~F.is_valid_utf8(as_column(content).cast("string")), WINDOWS_1252)
        .when(F.startswith(content, F.lit(codecs.BOM_UTF8)), UTF8_WITH_BOM)
        .otherwise(UTF8)
    )


def decode_content(content: ColumnOrName, encoding: ColumnOrName) -> Column:
    """Decode bytes to text and strip the byte-order mark. Undefined bytes become U+FFFD."""
    content = as_column(content)
    encoding = as_column(encoding)
    windows_1252_text = F.translate(
        F.decode(content, _LATIN1),
        _DIFFERING_BYTES.decode(_LATIN1),
        _DIFFERING_BYTES.decode(WINDOWS_1252, errors="replace"),
    )
    without_bom = F.substr(content, F.lit(len(codecs.BOM_UTF8) + 1))
    return (
        F.when(encoding == WINDOWS_1252, windows_1252_text)
        .when(encoding == UTF8_WITH_BOM, without_bom.cast("string"))
        .otherwise(content.cast("string"))
    )


def may_contain_mojibake(text: Column) -> Column:
    """Run a cheap mojibake pre-check with no false negatives and few false positives."""
    return ~is_ascii(text) & text.rlike(_MOJIBAKE_START)


def _redecode_as_utf8(text: Column) -> Column:
    """Encode mojibake as Windows-1252 and decode it as UTF-8. Return null if no repair applies."""
    as_latin1 = _WINDOWS_EXTRAS.encode(WINDOWS_1252).decode(_LATIN1)
    content = F.encode(F.translate(text, _WINDOWS_EXTRAS, as_latin1), _LATIN1)
    is_candidate = may_contain_mojibake(text) & matches(text, _WINDOWS_TEXT)
    return F.when(is_candidate, F.try_validate_utf8(content.cast("string")))


def mojibake_repair(text: ColumnOrName) -> Column:
    """Return ``struct<repaired, passes>`` if the text is UTF-8 misread as Windows-1252, else null.

    Text that was misread several times takes one pass for each. A value that mixes correct and
    garbled accents does not re-encode to valid UTF-8 as a whole, so it is not repaired.
    """
    text = as_column(text)

    def apply_repair_pass(versions: Column, _: Column) -> Column:
        return F.array_compact(
            F.array_prepend(versions, _redecode_as_utf8(versions[0]))
        )

    def build_result(versions: Column) -> Column:
        passes = F.size(versions) - 1
        return F.when(
            passes > 0, F.struct(versions[0].alias("repaired"), passes.alias("passes"))
        )

    # Each pass at least halves the number of non-ASCII characters, so log2(length) passes suffice.
    attempts = F.sequence(F.lit(1), F.ceil(F.log2(F.length(text))))
    return F.when(
        may_contain_mojibake(text),
        F.aggregate(attempts, F.array(text), apply_repair_pass, build_result),
    )
