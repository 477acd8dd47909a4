"""Column expressions for parsing CSV lines into fields.

``from_csv`` accepts unclosed quotes and requires the same column order for all lines. Validating a
delivery must detect unclosed quotes and cannot assume a fixed column order.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Placeholders for missing values in numeric fields.
NULL_TOKENS = ("", "NA", "NaN", "NULL")

# Matches a quoted or unquoted field and its comma, directly after the previous match. Possessive
# quantifiers allow lines of any length to match without backtracking or recursion.
_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'

# Numbers and null tokens. All but the float pattern allow surrounding spaces and quotes.
_INTEGER_PATTERN = r'\A"?+ *+(-?\d++) *+"?\z'
_DECIMAL_PATTERN = r'\A"?+ *+(-?\d++(?:\.\d++)?) *+"?\z'
_FLOAT_PATTERN = r"\A[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+\z"
_MISSING_NUMBER_PATTERN = rf'\A"?+ *+(?:{"|".join(NULL_TOKENS)}) *+"?\z'


def strip_bom_and_cr(line: Column) -> Column:
    """Strip one leading byte-order mark and one trailing carriage return."""
    has_bom_or_cr = line.startswith(BYTE_ORDER_MARK) | line.endswith("\r")
    return F.when(
        has_bom_or_cr, F.regexp_replace(line, rf"\A{BYTE_ORDER_MARK}|\r\z", "")
    ).otherwise(line)


def split_fields(line: Column) -> Column:
    """The fields of a line, still in their quotes, up to the first one with broken quoting."""
    matched_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN)
    )
    return F.when(line.contains('"'), matched_fields).otherwise(F.split(line, ","))


def is_fully_parsed(fields: Column, line: Column) -> Column:
    """Check whether :func:`split_fields` consumed the whole line, meaning its quoting is valid."""
    return ~line.contains('"') | (F.array_join(fields, ",") == line)


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def column_name(field: Column) -> Column:
    """Normalize a header field by unquoting it, trimming it and lowercasing its ASCII letters."""
    return F.translate(
        F.trim(unquote(field)), string.ascii_uppercase, string.ascii_lowercase
    )


def clean_numeric_text(text: Column) -> Column:
    """Trim a numeric field and convert null tokens to null."""
    trimmed = F.trim(text)
    return F.when(~trimmed.isin(*NULL_TOKENS), trimmed)


def extract_plain_number(field: Column, *, fraction: bool) -> Column:
    """Extract a field's number as a string, or return null if it is not a plain number.

    Accepts ASCII digits with an optional minus sign and, if ``fraction`` is set, a decimal part.
    """
    pattern = _DECIMAL_PATTERN if fraction else _INTEGER_PATTERN
    return F.nullif(F.regexp_extract(field, pattern, 1), F.lit(""))


def is_float_literal(text: Column) -> Column:
    """Check for decimal or scientific notation. Stricter than a cast, which accepts ``12d``."""
    return text.rlike(_FLOAT_PATTERN)


def is_missing_number(field: Column) -> Column:
    """Check whether a field, quoted or not, is one of the :data:`NULL_TOKENS`."""
    return field.rlike(_MISSING_NUMBER_PATTERN)
