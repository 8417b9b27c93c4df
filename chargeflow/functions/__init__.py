"""Column functions: every scalar rule of the feed model as a native Spark expression."""

from chargeflow.functions.columns import (
    DEFAULT_SPEED_RULES,
    EARTH_RADIUS_KM,
    UNKNOWN_POWER,
    SpeedRule,
    canonical_text,
    charging_speed,
    feed_date,
    feed_time,
    grid_cell,
    haversine_km,
    join_address,
    list_length,
    normalize_power_type,
    phase_from_current_type,
    power_decimal,
    snapshot_time,
    surrogate_id,
    unit_count,
    valid_coordinates,
)

__all__ = [
    "DEFAULT_SPEED_RULES", "EARTH_RADIUS_KM", "UNKNOWN_POWER", "SpeedRule", "canonical_text",
    "charging_speed", "feed_date", "feed_time", "grid_cell", "haversine_km", "join_address", "list_length",
    "normalize_power_type", "phase_from_current_type", "power_decimal", "snapshot_time",
    "surrogate_id", "unit_count", "valid_coordinates",
]
