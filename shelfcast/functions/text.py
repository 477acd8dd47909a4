"""Column expressions for extracting attributes from product names and cleaning client names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for parsing a product name such as "Rosca Tuzalda 6p 150g QEL 417".
SHORT_NAME_PATTERN = r"^(\D*)"
BRAND_PATTERN = r"^.+\s(\D+) \d+$"
WEIGHT_PATTERN = r"(\d+)(Kg|g)"
PIECES_PATTERN = r"(\d+)p"

GRAMS_PER_KILOGRAM = 1000

# Without this flag, Java's "." and "$" also stop at carriage returns and Unicode separators.
_UNIX_LINES_FLAG = "(?d)"


def _extract_first_match(name: Column | str, pattern: str, group: int = 1) -> Column:
    return F.regexp_extract(name, _UNIX_LINES_FLAG + pattern, group)


def short_name(name: Column | str) -> Column:
    """Extract the text before the first digit. The result is untrimmed and may be empty."""
    return _extract_first_match(name, SHORT_NAME_PATTERN)


def brand(name: Column | str) -> Column:
    """Extract the brand code before the trailing product number, or null if absent."""
    return F.nullif(_extract_first_match(name, BRAND_PATTERN), F.lit(""))


def extract_weight_grams(name: Column | str) -> Column:
    """Extract the first integer followed by ``g`` or ``Kg`` as grams, or null if absent.

    Matching is case-sensitive and decimals are unsupported: ``1kg`` gives null, ``1.5Kg`` 5000.
    """
    amount = _extract_first_match(name, WEIGHT_PATTERN).try_cast("double")
    is_kilograms = _extract_first_match(name, WEIGHT_PATTERN, group=2) == "Kg"
    return F.when(is_kilograms, amount * GRAMS_PER_KILOGRAM).otherwise(amount)


def extract_piece_count(name: Column | str) -> Column:
    """Extract the first integer followed by ``p``, or null if absent."""
    return _extract_first_match(name, PIECES_PATTERN).try_cast("double")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim ASCII whitespace and collapse each internal run to a single space."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))
