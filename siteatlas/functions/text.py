"""Parsers for string columns. Inputs are loaded as strings, so any value may be null or malformed."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from siteatlas.functions.names import column, quoted

_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"


def number(name: str) -> Column:
    """Parse a finite ASCII decimal, with optional sign, exponent and surrounding spaces, as a double.

    Anything else becomes null, including input that a plain cast would accept: `NaN`, `1d`, `0x1p3`, `1e999`, tabs.
    """
    text = quoted(name)
    value = f"try_cast({text} AS DOUBLE)"
    # The regex costs twice as much as the cast, so skip it for short strings that start with a sign or digit, end
    # with a digit and have no exponent or hex marker. For those, the cast only accepts decimals anyway.
    fast_path = (
        f"{text} >= '+' AND {text} < ':' AND octet_length({text}) < 300"
        f" AND contains('0123456789', string(substring(binary({text}), -1)))"
        + "".join(f" AND NOT contains({text}, '{marker}')" for marker in "eExX")
    )
    is_finite_decimal = (
        f"{text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('Infinity')"
    )
    return F.expr(f"CASE WHEN ({fast_path}) OR ({is_finite_decimal}) THEN {value} END")


def whole_number(name: str) -> Column:
    """Parse digits, with optional sign and surrounding spaces, as a 64-bit integer. Anything else becomes null."""
    text = column(name)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def is_malformed(name: str) -> Column:
    """Check whether the value fails to parse as a number. Nulls count as missing, not malformed."""
    return column(name).isNotNull() & number(name).isNull()


def day(name: str) -> Column:
    """Parse a `year/month/day` string, with optional zero padding, as a date. Invalid dates become null."""
    text = quoted(name)
    return F.expr(
        f"CASE WHEN {text} RLIKE r'{_DATE_PATTERN}' THEN try_cast(replace({text}, '/', '-') AS DATE) END"
    )


def normalise_id(name: str) -> Column:
    """Clean data entry and spreadsheet artefacts in an id: full-width forms, padding, case, `.0` and leading zeros."""
    text = column(name)
    # Spark has no Unicode normalisation. ASCII ids are already normalised, so only non-ASCII ids go to the UDF.
    nfkc_udf = F.pandas_udf(lambda ids: ids.str.normalize("NFKC"), "string")
    normalised = F.coalesce(
        nfkc_udf(F.when(F.octet_length(text) > F.length(text), text)), text
    )
    upper = F.translate(
        F.trim(normalised), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.regexp_replace(F.regexp_replace(upper, r"\.0\z", ""), r"(?s)\A0+(?=.)", "")
