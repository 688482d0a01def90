"""Column expressions used across the operators. All run JVM-side."""

from meteoscope.functions.dates import parse_compact_date, utc_date, year_bounds
from meteoscope.functions.text import (
    is_element_code,
    is_station_id,
    known_station,
    strip_outer_space,
)
from meteoscope.functions.stats import (
    normality_p,
    student_t_two_sided_p,
    two_sided_p_from_r,
)

__all__ = [
    "parse_compact_date",
    "utc_date",
    "year_bounds",
    "is_element_code",
    "is_station_id",
    "known_station",
    "strip_outer_space",
    "normality_p",
    "student_t_two_sided_p",
    "two_sided_p_from_r",
]
