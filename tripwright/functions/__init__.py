"""Column expressions (built-in Spark functions only, so they stay inside
whole-stage code generation)."""

from tripwright.functions.text import (
    is_plain_decimal,
    null_if_token,
    split_point,
    strip_wkt,
)
from tripwright.functions.time import (
    epoch_micros_ntz,
    iso_week,
    iso_week_year,
    is_valid_trip_time,
    parse_trip_time,
    week_monday,
)

__all__ = [
    "epoch_micros_ntz", "is_plain_decimal", "is_valid_trip_time", "iso_week",
    "iso_week_year", "null_if_token", "parse_trip_time", "split_point",
    "strip_wkt", "week_monday",
]
