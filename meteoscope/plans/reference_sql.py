"""Reference SQL kept beside the queries it checks.

Each ``<name>.sql`` file in this folder states, in plain DuckDB-compatible
SQL over the tables registered as views under their own names, what the
query of the same name returns. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources

# Queries that are another query under a second name share its SQL.
ALIASES = {
    "join_stations_broadcast": "extract_daily",
    "join_group_mean_left": "gap_filled_daily",
    "impute_group_mean": "gap_filled_daily",
    "join_years_multikey": "city_climate_summary",
    "yearly_means": "yearly_station_means",
    "pivot_elements": "station_day_pivot",
    "scan_daily_json": "daily_json_roundtrip",
    "sink_json_gzip": "daily_json_roundtrip",
    "scale_units": "city_series",
    "log_precipitation": "city_series",
    "train_test_split": "holdout_split",
    "standard_scale": "standardized_features",
}


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__package__)
    own = {p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")}
    return sorted(own | {a for a, base in ALIASES.items() if base in own})


def load(name: str) -> str:
    """The reference SQL of query ``name``."""
    name = ALIASES.get(name, name)
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
