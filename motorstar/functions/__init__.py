"""Column expressions shared by the cleaning and modelling operators.

All of them are built from ``pyspark.sql.functions`` so they run inside the
JVM under whole-stage code generation.
"""

from motorstar.functions.text import (
    WHITESPACE, strip_ws, clean_text, upper_strip, normalize_key,
    CLEAN_NULL_WORDS, KEY_NULL_WORDS,
)
from motorstar.functions.numeric import to_number, to_integer, fill_zero, DECIMAL_PATTERN
from motorstar.functions.names import standardize_name, standardized_names
from motorstar.functions.nested import to_json_text, is_nested

__all__ = [
    "WHITESPACE", "strip_ws", "clean_text", "upper_strip", "normalize_key",
    "CLEAN_NULL_WORDS", "KEY_NULL_WORDS", "to_number", "to_integer", "fill_zero",
    "DECIMAL_PATTERN", "standardize_name", "standardized_names", "to_json_text", "is_nested",
]
