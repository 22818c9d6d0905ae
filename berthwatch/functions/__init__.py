"""Column expressions used across the package; all run inside the JVM (no Python UDFs)."""

from berthwatch.functions.geo import (
    EARTH_RADIUS_M,
    equirectangular_m,
    haversine_m,
    round_metres,
    valid_position,
    wkt_point,
)
from berthwatch.functions.time import (
    minute_gap,
    parse_event_time,
    utc_text,
    utc_wall_clock,
    window_starts,
)

__all__ = [
    "EARTH_RADIUS_M",
    "equirectangular_m",
    "haversine_m",
    "minute_gap",
    "parse_event_time",
    "round_metres",
    "utc_text",
    "utc_wall_clock",
    "valid_position",
    "window_starts",
    "wkt_point",
]
