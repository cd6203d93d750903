"""Column expressions shared by the jobs: number parsing, rounding, text."""

from countylens.functions.numbers import parse_edit_number, parse_report_number
from countylens.functions.rounding import (
    half_up_mean,
    round_half_up,
    shortest_decimal_text,
)

__all__ = [
    "parse_report_number",
    "parse_edit_number",
    "half_up_mean",
    "round_half_up",
    "shortest_decimal_text",
]
