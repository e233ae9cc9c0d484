"""Column expressions shared by the operators: text keys, calendar attributes
and measure selection.  All are built-in Spark expressions, so they run inside
whole-stage code generation."""

from cubeforge.functions.calendar import (
    date_key_of,
    iso_day_of_week,
    quarter_of,
    semester_of,
)
from cubeforge.functions.measures import (
    channel_from_clock,
    channel_to_measure_group,
    measure_by_name,
    now_is_positive,
)
from cubeforge.functions.text import append_suffix, fold_key, name_matches, strip_blanks

__all__ = [
    "append_suffix",
    "channel_from_clock",
    "channel_to_measure_group",
    "date_key_of",
    "fold_key",
    "iso_day_of_week",
    "measure_by_name",
    "name_matches",
    "now_is_positive",
    "quarter_of",
    "semester_of",
    "strip_blanks",
]
