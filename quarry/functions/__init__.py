"""Column-level helpers: keyed random draws, strict number parsing, array math."""

from quarry.functions.keyed import keyed_uniform
from quarry.functions.parsing import (
    DECIMAL,
    FINITE_NUMBER,
    parse_decimal,
    parse_finite_number,
    trimmed_lower,
)

__all__ = [
    "DECIMAL",
    "FINITE_NUMBER",
    "keyed_uniform",
    "parse_decimal",
    "parse_finite_number",
    "trimmed_lower",
]
