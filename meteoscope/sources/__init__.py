"""Readers and writers. Only this package touches files."""

from meteoscope.sources.readers import (
    read_city_list_csv,
    read_daily_json,
    read_observations_csv,
    read_summary_json,
    read_table,
)
from meteoscope.sources.writers import (
    write_csv_with_header,
    write_json_gzip,
    write_partitioned_by_year,
    write_text_lines,
)

__all__ = [
    "read_city_list_csv",
    "read_daily_json",
    "read_observations_csv",
    "read_summary_json",
    "read_table",
    "write_csv_with_header",
    "write_json_gzip",
    "write_partitioned_by_year",
    "write_text_lines",
]
