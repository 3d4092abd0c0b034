"""Strict parsing of numbers held in text.

ANSI mode is on in Spark 4, so a bad cast raises.  Every parser here first
checks the text against a pattern and only then casts, so a malformed value
becomes null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional minus sign, digits, optional fraction ("-88.5").
DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"

# A decimal number with optional sign, fraction and exponent ("1.5e-3", "+2", ".5").
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_decimal(text: Column) -> Column:
    """The space-trimmed text as a double when it is a plain decimal, else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL), _finite(trimmed.try_cast("double")))


def parse_finite_number(text: Column) -> Column:
    """The space-trimmed text as a finite double (sign, fraction, exponent), else null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(FINITE_NUMBER), _finite(trimmed.try_cast("double")))


def trimmed_lower(text: Column) -> Column:
    """Space-trimmed, Unicode lower-cased text."""
    return F.lower(F.trim(text))


def trimmed_upper(text: Column) -> Column:
    """Space-trimmed, upper-cased text."""
    return F.upper(F.trim(text))
