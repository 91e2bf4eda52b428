"""Column expressions carrying the marts' text, money and date rules.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""
from salesmart.functions.money import gross_value, line_value, round_percent
from salesmart.functions.text import (
    blank_count, contains_text, full_name, matches_any, starts_with_pattern,
    starts_with_text, text_key, trimmed_length,
)

__all__ = [
    "blank_count", "contains_text", "full_name",
    "gross_value", "line_value", "matches_any",
    "round_percent", "starts_with_pattern", "starts_with_text", "text_key",
    "trimmed_length",
]
