"""Text expressions: identifier checks and white-space cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_station_id(c: Column | str) -> Column:
    """Exactly 11 characters of A-Z and 0-9 (no trimming, no case folding)."""
    return _col(c).rlike("^[A-Z0-9]{11}\\z")


def is_element_code(c: Column | str) -> Column:
    """Exactly 4 characters of A-Z and 0-9, such as TMAX or WT01."""
    return _col(c).rlike("^[A-Z0-9]{4}\\z")


def known_station(c: Column | str) -> Column:
    """True for a usable station id in the city list: neither NULL nor the
    text ``NULL``."""
    s = _col(c)
    return s.isNotNull() & (s != F.lit("NULL"))


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space, the no-break space U+00A0
    included; inner spaces and case are kept. ``trim`` and ``\\s`` miss
    U+00A0, so the pattern names the Unicode space classes explicitly."""
    ws = r"[\s\p{Z}]"
    return F.regexp_replace(_col(c), rf"^{ws}+|{ws}+$", "")
