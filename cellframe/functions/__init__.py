"""Column expressions shared by the operators; all are built-in Spark expressions, so they stay in codegen."""

from cellframe.functions.numbers import has_letter, is_mobile, number_class
from cellframe.functions.text import blank_to_null, is_blank, whole_number
from cellframe.functions.times import parse_call_time, parse_day

__all__ = [
    "blank_to_null",
    "has_letter",
    "is_blank",
    "is_mobile",
    "number_class",
    "parse_call_time",
    "parse_day",
    "whole_number",
]
