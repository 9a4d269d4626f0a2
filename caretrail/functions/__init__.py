"""Column expressions shared by the operators; all are built-in Spark SQL."""

from caretrail.functions.dates import date_key, month_label, strict_date, week_start
from caretrail.functions.numeric import round_ratio, to_double_ratio
from caretrail.functions.shaping import conform

__all__ = [
    "conform",
    "date_key",
    "month_label",
    "round_ratio",
    "strict_date",
    "to_double_ratio",
    "week_start",
]
