"""Split CSV text into records and fields with Spark's string functions.

Spark's CSV source applies one schema to all files and cannot distinguish a missing field from
an empty one. Exports vary in column layout and extra fields must be reported, so the files are
read as text instead.

The same grammar applies to files of any size. A field is quoted if it starts with a quote and
ends with the matching quote within ``MAX_QUOTED_LENGTH`` characters. Any other quote is treated
as a literal, so an inch mark or an unclosed quote does not consume the following records.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"
MAX_QUOTED_LENGTH = 250_000

# Possessive quantifiers keep matching linear and non-recursive regardless of field length.
_QUOTED = rf'"(?:[^"]|""){{0,{MAX_QUOTED_LENGTH}}}+"(?![^,\r\n])'
_FIELD = rf"(?>{_QUOTED}|[^,\r\n]*+)"
_RECORD = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove any leading byte order marks (BOMs) from ``text``."""
    stripped = regexp_replace(text, rf"\A{BYTE_ORDER_MARK}+", "")
    return when(text.startswith(BYTE_ORDER_MARK), stripped).otherwise(text)


def split_records(text: Column) -> Column:
    """Split ``text`` into records, skipping empty lines and preserving newlines in quoted fields."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def split_fields(record: Column) -> Column:
    """Split a record into fields, stripping enclosing quotes and unescaping doubled quotes."""
    raw_fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"), 1)
    unquoted_fields = transform(raw_fields, _unquote)
    may_be_quoted = record.startswith('"') | record.contains(',"')
    return when(may_be_quoted, unquoted_fields).otherwise(split(record, ","))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & field.rlike(rf"\A{_QUOTED}"), unescaped
    ).otherwise(field)
