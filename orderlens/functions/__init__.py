"""Scalar Column builders. Every function returns a native Spark expression (no Python UDFs)."""

from orderlens.functions.ids import is_unusable_number, whole_int, whole_long
from orderlens.functions.nested import category_ids, delimited_ids, has_category, responsible_user
from orderlens.functions.numbers import floor_div, ratio_half_up, to_major_units, whole_minutes
from orderlens.functions.time import day_start, parse_wall_clock, week_start

__all__ = [
    "category_ids",
    "day_start",
    "delimited_ids",
    "floor_div",
    "has_category",
    "is_unusable_number",
    "parse_wall_clock",
    "ratio_half_up",
    "responsible_user",
    "to_major_units",
    "week_start",
    "whole_int",
    "whole_long",
    "whole_minutes",
]
