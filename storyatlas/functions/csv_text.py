"""Expressions that parse records and fields from a whole CSV file stored in a single column value.

Spark's CSV reader requires all files to share a schema, and cannot number records or report why one is malformed.
Scraped files and feed messages need mixed schemas, record numbers and error reasons, so they are parsed here.
The patterns never backtrack, so they run in linear time and constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_TEXT}(?:"|\z))?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?!\r?\n|\z|\A\x{{FEFF}}){_FIELD}(?:,{_FIELD})*+"


def records(file_text: Column | str) -> Column:
    """Split a file into records without line terminators, skipping empty lines and a byte order mark."""
    return regexp_extract_all(file_text, lit(_RECORD), 0)


def first_record(file_text: Column | str) -> Column:
    """Return the first of :func:`records` without scanning the rest, or an empty string if there is none."""
    return regexp_extract(file_text, _RECORD, 0)


def split_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)


def has_unclosed_quote(field: Column) -> Column:
    """Check whether a raw field starts with a quote that is never closed."""
    return field.rlike(rf"\A{_QUOTED_TEXT}\z")


def unquote(field: str) -> str:
    """Build SQL that unquotes and unescapes a raw field, returning null if it is empty."""
    unescaped = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""CASE WHEN {field} IN ('', '""') THEN NULL WHEN {field} LIKE '"%"' THEN {unescaped} ELSE {field} END"""


def quote(value: Column) -> Column:
    """Format a value as a CSV field, quoting only if it contains a comma, quote or line break. Null becomes empty."""
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    return when(value.rlike('[,"\r\n]'), quoted).otherwise(coalesce(value, lit("")))
