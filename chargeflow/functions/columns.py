"""Scalar rules of the charging-site model, each a ``Column -> Column`` function.

All of them compile to JVM expressions, so they stay inside whole-stage code
generation; none is a Python UDF.  Parsing uses the ``try_`` forms so that bad
feed text gives NULL whatever the session's ANSI setting, and times are read as
UTC whatever the session's time zone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from chargeflow.schemas import POWER_DECIMAL

# Feed times look like 2020-01-02T03:04:05Z; anything else (fractional
# seconds, bare dates, words, empty text) is not a feed time.
FEED_TIME_REGEX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
# The trailing X reads the literal Z as a zero offset, so parsing is UTC.
FEED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssX"
# Snapshot files are named by their UTC run time, with underscores in the time.
SNAPSHOT_NAME_REGEX = r"(\d{4}-\d{2}-\d{2}T\d{2}_\d{2}_\d{2}Z)[^/]*$"
SNAPSHOT_NAME_PATTERN = "yyyy-MM-dd'T'HH_mm_ssX"
SNAPSHOT_NAME_FORMAT = "%Y-%m-%dT%H_%M_%SZ"

EARTH_RADIUS_KM = 6371.0088
INT_MAX = 2147483647


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_datetime(micros: int) -> datetime:
    """A time that Spark gave as ``unix_micros``.  Collected timestamps carry no zone
    and follow the clock of the machine, so times reach Python this way."""
    return datetime.fromtimestamp(0, timezone.utc) + timedelta(microseconds=micros)


def feed_time(text: Column | str) -> Column:
    """Timestamp of a feed time text, NULL unless it is exactly ``yyyy-MM-ddTHH:mm:ssZ``
    with a valid date and time."""
    text = _col(text)
    return F.when(text.rlike(FEED_TIME_REGEX), F.try_to_timestamp(text, F.lit(FEED_TIME_PATTERN)))


def feed_date(text: Column | str) -> Column:
    """The calendar date written in a feed time, NULL when the text is not a feed time.

    The date is taken from the text itself, not from the parsed instant, so the
    session time zone cannot shift it by a day."""
    text = _col(text)
    return F.when(feed_time(text).isNotNull(), F.to_date(F.substring(text, 1, 10)))


def snapshot_time(path: Column | str) -> Column:
    """UTC time embedded in a snapshot file name such as ``2026-01-05T06_00_00Z.json``."""
    name = F.regexp_extract(_col(path), SNAPSHOT_NAME_REGEX, 1)
    return F.try_to_timestamp(F.nullif(name, F.lit("")), F.lit(SNAPSHOT_NAME_PATTERN))


def join_address(line1: Column | str, line2: Column | str) -> Column:
    """Address lines joined by one space; NULL lines are skipped, nothing is trimmed."""
    return F.concat_ws(" ", _col(line1), _col(line2))


def normalize_power_type(title: Column | str) -> Column:
    """Collapse ``AC (...)`` current titles to ``AC``: greedy, unanchored, case-sensitive."""
    return F.regexp_replace(_col(title), r"AC \(.*\)", "AC")


def phase_from_current_type(current_type_id: Column | str) -> Column:
    """Number of phases from the feed's current-type code: 20 (three-phase AC) gives 3,
    every other code and NULL give 1.  Never NULL."""
    return F.when(_col(current_type_id) == 20, F.lit(3)).otherwise(F.lit(1))


def power_decimal(power: Column | str) -> Column:
    """Power as ``decimal(7,2)``: the double's shortest decimal text, rounded half up,
    so 2.005 gives 2.01; NULL above 99999.99."""
    return _col(power).cast("string").try_cast(POWER_DECIMAL)


def surrogate_id(connection_id: Column | str, ordinal: Column | str) -> Column:
    """Connector id spelled by the connection id's digits followed by the ordinal's
    (101 and 2 give 1012); NULL when it does not fit in an int."""
    text = F.concat(_col(connection_id).cast("string"), _col(ordinal).cast("string"))
    return text.try_cast("int")


def list_length(values: Column | str) -> Column:
    """Number of elements, NULL for a NULL list whatever the session's ANSI setting
    (with ANSI off, ``size(NULL)`` would be -1)."""
    v = _col(values)
    return F.when(v.isNotNull(), F.size(v))


def unit_count(quantity: Column | str) -> Column:
    """Physical units of one connection: NULL quantity counts as one, zero or less as none."""
    return F.greatest(F.coalesce(_col(quantity), F.lit(1)), F.lit(0))


def canonical_text(text: Column | str) -> Column:
    """Leading and trailing white space removed and letters upper-cased (Unicode rules)."""
    return F.upper(F.regexp_replace(_col(text), r"^\s+|\s+$", ""))


def valid_coordinates(latitude: Column | str, longitude: Column | str) -> Column:
    """Both present, inside the globe's ranges, and not the (0, 0) placeholder."""
    lat, lon = _col(latitude), _col(longitude)
    return (
        lat.isNotNull() & lon.isNotNull()
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
        & ~((lat == 0.0) & (lon == 0.0))
    )


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere, in kilometres."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), a)))


def grid_cell(value: Column | str, size: float) -> Column:
    """Lower edge of the grid cell of width ``size`` degrees holding ``value``."""
    inv = 1.0 / size
    if math.isclose(inv, round(inv)):
        return F.floor(_col(value) * F.lit(float(round(inv)))) / F.lit(float(round(inv)))
    return F.floor(_col(value) / F.lit(size)) * F.lit(size)


@dataclass(frozen=True)
class SpeedRule:
    """One charging-speed rule: a power range, optionally restricted to a power type.

    ``low``/``high`` of None leave that side open; bounds are inclusive unless
    the matching ``*_inclusive`` flag is False."""

    label: str
    low: float | None
    high: float | None
    power_type: str | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    def matches(self, power_kw: Column, power_type: Column) -> Column:
        cond = F.lit(True)
        if self.low is not None:
            cond = cond & (power_kw >= self.low if self.low_inclusive else power_kw > self.low)
        if self.high is not None:
            cond = cond & (power_kw <= self.high if self.high_inclusive else power_kw < self.high)
        if self.power_type is not None:
            cond = cond & (power_type == F.lit(self.power_type))
        return cond

    def sql(self, power_kw: str, power_type: str) -> str:
        """The same condition as SQL text over the named columns."""
        parts = []
        if self.low is not None:
            parts.append(f"{power_kw} {'>=' if self.low_inclusive else '>'} {self.low}")
        if self.high is not None:
            parts.append(f"{power_kw} {'<=' if self.high_inclusive else '<'} {self.high}")
        if self.power_type is not None:
            parts.append(f"{power_type} = '{self.power_type}'")
        return " AND ".join(parts) or "true"


UNKNOWN_POWER = "Unknown Power"

# The project's charging-speed classes, in rule order (first match wins).
# Gaps are deliberate: 6.6 kW AC, 49.5 kW and 100.5 kW match no rule.
DEFAULT_SPEED_RULES: tuple[SpeedRule, ...] = (
    SpeedRule("Ultra Low Power", 0, 2),
    SpeedRule("Low Power", 3, 6),
    SpeedRule("Slow", 7, 43, power_type="AC"),
    SpeedRule("Slow", None, 49, power_type="DC"),
    SpeedRule("Fast", 50, 100),
    SpeedRule("Rapid (Ultra Fast)", 101, 150),
    SpeedRule("Ultra Rapid (High Power)", 150, 350, low_inclusive=False),
    SpeedRule("Ultra Rapid+ (Kelvin’s definition)", 350, None, low_inclusive=False),
)


def charging_speed(power_kw: Column | str, power_type: Column | str,
                   rules: tuple[SpeedRule, ...] = DEFAULT_SPEED_RULES,
                   unknown_label: str = UNKNOWN_POWER) -> Column:
    """Speed class of a connector; NULL power is ``unknown_label`` and a value no rule
    covers gives NULL (there is no ``otherwise``)."""
    kw, kind = _col(power_kw), _col(power_type)
    expr = F.when(kw.isNull(), F.lit(unknown_label))
    for rule in rules:
        expr = expr.when(rule.matches(kw, kind), F.lit(rule.label))
    return expr
