"""Column expressions shared by the operators: time, parsing, arithmetic, vocabularies."""

from clickscope.functions.timeexpr import (
    epoch_micros,
    utc_date,
    utc_hour,
    whole_seconds,
    week_start,
    micros_to_timestamp,
)
from clickscope.functions.mathexpr import safe_ratio
from clickscope.functions.vocab import (
    EVENT_TYPES,
    DEVICES,
    REFERRERS,
    CATEGORIES,
)

__all__ = [
    "epoch_micros",
    "utc_date",
    "utc_hour",
    "whole_seconds",
    "week_start",
    "micros_to_timestamp",
    "safe_ratio",
    "EVENT_TYPES",
    "DEVICES",
    "REFERRERS",
    "CATEGORIES",
]
