"""Column expressions used across the library; all run inside the JVM."""

from wxflow.functions.ids import canonical_station_id, station_id_from_url
from wxflow.functions.rounding import (
    cents,
    half_away_mean_2dp,
    round_half_away_2dp,
    round_half_even_2dp,
)
from wxflow.functions.timestamps import (
    format_iso_instant,
    hours_between,
    instant_literal,
    parse_iso_instant,
    seconds_between,
    utc_instant,
    week_start,
)

__all__ = [
    "canonical_station_id",
    "cents",
    "format_iso_instant",
    "half_away_mean_2dp",
    "hours_between",
    "instant_literal",
    "parse_iso_instant",
    "round_half_away_2dp",
    "round_half_even_2dp",
    "seconds_between",
    "station_id_from_url",
    "utc_instant",
    "week_start",
]
