"""Column expressions shared by the operators."""

from wanderlens.functions.geo import EARTH_RADIUS_KM, haversine_km, valid_point
from wanderlens.functions.temporal import (
    WEEKDAY_NAMES,
    epoch_local_date,
    epoch_local_hour,
    local_time,
    weekday_name,
)
from wanderlens.functions.text import tokenize

__all__ = [
    "EARTH_RADIUS_KM",
    "WEEKDAY_NAMES",
    "epoch_local_date",
    "epoch_local_hour",
    "haversine_km",
    "local_time",
    "tokenize",
    "valid_point",
    "weekday_name",
]
