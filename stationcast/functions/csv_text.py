"""Expressions for parsing CSV text stored in a column, one file per row.

Spark's CSV reader applies a single header to all files, so files with different headers are parsed
with these expressions instead. Fields may be quoted but must not span lines.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationcast.functions.expressions import let

# The well-formed UTF-8 sequences of two to four bytes (RFC 3629, section 4).
_MULTI_BYTE = "|".join(
    [
        r"[\xC2-\xDF][\x80-\xBF]",
        r"\xE0[\xA0-\xBF][\x80-\xBF]",
        r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
        r"\xED[\x80-\x9F][\x80-\xBF]",
        r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
        r"[\xF1-\xF3][\x80-\xBF]{3}",
        r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
    ]
)
_PREAMBLE = r"\A\uFEFF?+(?:\r?\n)*+"
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes."""
    text = content.cast("string")
    latin1_text = F.decode(content.cast("binary"), "ISO-8859-1")
    cleaned = F.regexp_replace(
        latin1_text, rf"(?=[\x80-\xFF])(?:({_MULTI_BYTE})|[\x80-\xFF])", "$1"
    )
    return F.when(F.is_valid_utf8(text), text).otherwise(
        F.encode(cleaned, "ISO-8859-1").cast("string")
    )


def header_fields(text: Column) -> Column:
    """Return the fields of the first non-empty line, or an empty array if there is none."""
    line = F.nullif(
        F.regexp_extract(text, rf"(?s){_PREAMBLE}(.*?)(?:\r?\n|\z)", 1), F.lit("")
    )
    return F.coalesce(F.transform(_split_with_quotes(line), unquote), F.array())


def data_lines(text: Column) -> Column:
    """Return the non-empty lines after the header."""
    lines = F.array_remove(F.split(text, r"\A\uFEFF|\r?\n"), "")
    return let(lines, lambda all_lines: F.slice(all_lines, 2, F.array_size(all_lines)))


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving their quotes."""
    return F.when(line.contains('"'), _split_with_quotes(line)).otherwise(
        F.split(line, ",")
    )


def unquote(field: Column) -> Column:
    """Strip a quoted field's outer quotes and unescape its doubled quotes."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def _split_with_quotes(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1
    )
