"""Column -> Column helpers shared by every job. All run inside whole-stage codegen."""

from chairside.functions.parsing import (
    file_location,
    file_year,
    money,
    name_key,
    round_half_up,
    timestamp_ntz,
    title_case,
    weekday_name,
)

__all__ = [
    "file_location",
    "file_year",
    "money",
    "name_key",
    "round_half_up",
    "timestamp_ntz",
    "title_case",
    "weekday_name",
]
