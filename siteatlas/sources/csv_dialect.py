"""Column expressions for parsing the source CSV dialect, shared by both CSV readers.

Fields are comma-separated and records end with LF or CRLF. Blank lines are skipped and whitespace is preserved.
A field that starts with a quote extends to its closing quote, and may contain commas, line breaks and doubled
quotes. An unquoted empty field is null and a quoted one is an empty string.

A file is valid if it decodes without errors, it has a header, every quoted field ends at its closing quote, and
every record has as many fields as the header.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All quantifiers are possessive, so matching takes linear time and constant stack space for any input length.
FIELD_PATTERN = r'(?:(?:"[^"]*+")++|(?!")[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+)'
FIELDS_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def raw_fields(record: Column) -> Column:
    """Split a well-formed record into fields, preserving their quotes."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(rf"\G({FIELD_PATTERN}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_fields).otherwise(
        F.split(record, ",")
    )


def unquote(raw: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. An unquoted empty field becomes null."""
    unescaped = F.replace(
        F.substring(raw, 2, F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(raw.startswith('"'), unescaped).when(raw != "", raw)


def header_names(record: Column) -> Column:
    """Parse a header record into column names, using an empty string for missing names."""
    return F.transform(
        raw_fields(record), lambda raw: F.coalesce(unquote(raw), F.lit(""))
    )
