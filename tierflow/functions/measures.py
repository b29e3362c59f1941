"""Number parsing for the height and weight texts of athlete records.

Two rules exist. The stream uses a strict whole-text rule; the gold tier uses
the leading digit run. Both give null when the text does not qualify.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text, blanks around allowed: a decimal number with optional sign and
# exponent, or NaN, or Infinity.
STRICT_NUMBER = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"

# Text that starts with an ASCII digit; group 1 is the leading digit run.
LEADING_DIGITS = r"^([0-9]+)"


def parse_strict(c: Column) -> Column:
    """Whole-text number as double, else null (``' 175 '`` -> 175.0, ``'70-80'`` -> null)."""
    text = c.cast("string")
    return F.when(text.rlike(STRICT_NUMBER), F.trim(text).try_cast("double"))


def parse_leading(c: Column) -> Column:
    """Integer of the leading digit run as double, else null (``'180.5'`` -> 180.0)."""
    text = c.cast("string")
    return F.when(
        text.rlike(LEADING_DIGITS),
        F.regexp_extract(text, LEADING_DIGITS, 1).try_cast("double"),
    )


def is_usable(height: Column, weight: Column) -> Column:
    """Both readings present and above 0 (NaN compares above every number)."""
    return height.isNotNull() & weight.isNotNull() & (height > 0) & (weight > 0)
