"""Column expressions shared by the operators. All are built-in Spark expressions."""

from searchlens.functions.json import is_json_object, json_text, parse_object
from searchlens.functions.stats import normal_two_sided_p, safe_ratio
from searchlens.functions.text import normalize_query
from searchlens.functions.time import (
    EVENT_TIME_FORMAT,
    HORIZON,
    event_date,
    format_event_time,
    parse_event_time,
    seconds_between,
    within_horizon,
)

__all__ = [
    "EVENT_TIME_FORMAT",
    "HORIZON",
    "event_date",
    "format_event_time",
    "is_json_object",
    "parse_object",
    "json_text",
    "normal_two_sided_p",
    "normalize_query",
    "parse_event_time",
    "safe_ratio",
    "seconds_between",
    "within_horizon",
]
