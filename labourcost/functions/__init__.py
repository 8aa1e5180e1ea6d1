"""Column expressions shared by the operators: clock times, calendar dates,
CSV line decoding and hourly-rate arithmetic."""

from labourcost.functions.clock import clock_is_blank, clock_text
from labourcost.functions.calendar import strict_date, month_start
from labourcost.functions.rates import exact_hourly_rate, float_hourly_rate

__all__ = [
    "clock_text",
    "clock_is_blank",
    "strict_date",
    "month_start",
    "exact_hourly_rate",
    "float_hourly_rate",
]
