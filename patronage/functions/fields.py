"""Strict parsers for the text fields of a point-of-sale export. Invalid input yields null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    trim,
    when,
)

# Placeholders that represent missing values in an export.
MISSING_MARKERS = ("", "NA", "NaN", "NULL")

ISO_DATE = "yyyy-MM-dd"
ID_PATTERN = "[0-9]{1,18}"
AMOUNT_PATTERN = r"-?[0-9]{1,10}(\.[0-9]{1,2})?"
TIME_PATTERN = (
    "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)

# Matches an RFC 4180 field and its trailing comma. Quotes inside an unquoted field are literal.
_QUOTED_FIELD = r'\G("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+),'
_DATE_PARTS = ("yyyy", "MM", "dd")


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def strip_field(field: Column) -> Column:
    """Trim spaces, then remove one pair of enclosing double quotes."""
    text = trim(field)
    is_quoted = text.startswith('"') & text.endswith('"') & (text != '"')
    return when(is_quoted, substring(text, 2, length(text) - 2)).otherwise(text)


def split_quoted(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes and stopping at the first malformed field."""
    return regexp_extract_all(concat(line, lit(",")), lit(_QUOTED_FIELD))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether the parsed fields cover the entire line."""
    return array_join(fields, ",") == line


def unquote_field(field: Column) -> Column:
    """Unquote, unescape and trim a field returned by ``split_quoted``."""
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return trim(when(field.startswith('"'), unescaped).otherwise(field))


def is_missing(text: Column) -> Column:
    """Check whether the text is a missing-value marker."""
    return text.isin(*MISSING_MARKERS)


def parse_id(text: Column) -> Column:
    """Parse an ID of up to 18 digits, allowing leading zeros."""
    return when(matches(text, ID_PATTERN), text).try_cast("bigint")


def parse_amount(text: Column) -> Column:
    """Parse an amount with up to two decimal places and ``.`` as the decimal separator."""
    return when(matches(text, AMOUNT_PATTERN), text).try_cast("decimal(12,2)")


def date_pattern(date_format: str) -> str:
    """Build a regex for a date format made up of ``yyyy``, ``MM``, ``dd`` and separators."""
    tokens = re.split(f"({'|'.join(_DATE_PARTS)})", date_format)
    if sorted(tokens[1::2]) != sorted(_DATE_PARTS) or re.search(
        r"\w", "".join(tokens[::2])
    ):
        raise ValueError(
            f"a date format has each of {_DATE_PARTS} once, unlike {date_format!r}"
        )
    return "".join(
        (
            f"(?<{token}>[0-9]{{{len(token)}}})"
            if token in _DATE_PARTS
            else re.escape(token)
        )
        for token in tokens
    )


def parse_time(text: Column, date_format: str = ISO_DATE) -> Column:
    """Parse a valid calendar date with an optional time of day as ``timestamp_ntz``."""
    if date_format != ISO_DATE:
        date_regex = rf"\A{date_pattern(date_format)}"
        text = when(
            text.rlike(date_regex),
            regexp_replace(text, date_regex, "${yyyy}-${MM}-${dd}"),
        )
    return when(matches(text, TIME_PATTERN), text).try_cast("timestamp_ntz")
