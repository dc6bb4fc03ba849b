"""Column expressions shared by the jobs."""

from seatsense.functions.calendar import (hour_label, month_label, weekday_index,
                                          weekday_label, whole_minutes_between)
from seatsense.functions.labels import (clean_double, clean_integer, normalize_age_label,
                                        normalize_gender_label, status_is, strip_unicode)
from seatsense.functions.rounding import (percent_of, round_binary, round_decimal_mean,
                                          round_half_away)

__all__ = [
    "hour_label", "month_label", "weekday_index", "weekday_label", "whole_minutes_between",
    "clean_double", "clean_integer", "normalize_age_label", "normalize_gender_label",
    "status_is", "strip_unicode", "percent_of", "round_binary", "round_decimal_mean",
    "round_half_away",
]
