"""Column expressions shared by the operators; all are built-in Spark expressions."""

from railyard.functions.expressions import (
    capitalized_label,
    delay_hours,
    fractional_hours_between,
    is_delayed_flag,
    percent,
    report_order,
    round_ratio,
    title_label,
    trim_space,
    upper_label,
    whole_hours_between,
)

__all__ = [
    "capitalized_label",
    "delay_hours",
    "fractional_hours_between",
    "is_delayed_flag",
    "percent",
    "report_order",
    "round_ratio",
    "title_label",
    "trim_space",
    "upper_label",
    "whole_hours_between",
]
