"""Column expressions shared by the operators: code cleaning, calendar arithmetic,
category paths and numeric guards. Every function returns a Spark ``Column`` built from
built-in functions, so it stays inside whole-stage code generation."""

from demandcast.functions.category import category_level, category_levels
from demandcast.functions.numeric import is_positive_qty, pct_change, valid_number
from demandcast.functions.text import clean_code, clean_or_na, is_blank
from demandcast.functions.time import (
    iso_week_monday,
    months_before,
    week_number,
    week_start_date,
    whole_hours_between,
)

__all__ = [
    "category_level",
    "category_levels",
    "clean_code",
    "clean_or_na",
    "is_blank",
    "is_positive_qty",
    "iso_week_monday",
    "months_before",
    "pct_change",
    "valid_number",
    "week_number",
    "week_start_date",
    "whole_hours_between",
]
