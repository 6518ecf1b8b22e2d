"""Time helpers: the five-minute grid, epoch conversions and local wall clocks.

Every helper is a Column expression built from Spark built-ins, so it stays
inside whole-stage code generation and never depends on the session time
zone: instants are handled as epoch seconds, and wall clocks are derived with
``convert_timezone`` from an explicit zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of one grid bucket and the lead of a label over its bucket start, in
# seconds.  A label L covers [L - 2 min, L + 3 min): seconds are dropped and
# the minute is rounded to the nearest multiple of five.
BUCKET_SECONDS = 300
BUCKET_LEAD_SECONDS = 120


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_seconds(ts: Column | str) -> Column:
    """Whole epoch seconds of an instant (fractions are dropped)."""
    return F.unix_seconds(_col(ts))


def epoch_to_instant(seconds: Column | str) -> Column:
    """Epoch seconds (bigint) to a TIMESTAMP instant."""
    return F.timestamp_seconds(_col(seconds))


def bucket_seconds(ts: Column | str) -> Column:
    """Epoch seconds of the grid label of an instant."""
    s = epoch_seconds(ts)
    return F.floor((s + BUCKET_LEAD_SECONDS) / BUCKET_SECONDS) * BUCKET_SECONDS


def bucket_label(ts: Column | str) -> Column:
    """Grid label of an instant: seconds dropped, minute rounded to a multiple of five.

    10:02:59 maps to 10:00, 10:03:00 to 10:05 and 23:58:00 to 00:00 of the next
    day.  NULL stays NULL.
    """
    return epoch_to_instant(bucket_seconds(ts))


def is_on_grid(ts: Column | str) -> Column:
    """True when an instant is exactly a grid label (a multiple of five minutes)."""
    return F.unix_micros(_col(ts)) % (BUCKET_SECONDS * 1_000_000) == 0


def utc_wall_clock(ts: Column | str) -> Column:
    """The instant as a UTC wall clock without zone (TIMESTAMP_NTZ).

    It is counted from 1970, since a cast would go through the session's wall
    clock, which repeats an hour when daylight saving time ends.
    """
    micros = F.unix_micros(_col(ts))
    day = F.lit(86_400_000_000)
    start = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(micros / day).cast("int")).cast("timestamp_ntz")
    seconds = F.pmod(micros, day).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return start + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def local_wall_clock(ts: Column | str, zone: Column | str) -> Column:
    """The instant as a wall clock (TIMESTAMP_NTZ) in the given IANA zone, DST included."""
    z = F.col(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.lit("UTC"), z, utc_wall_clock(ts))


def local_hour(ts: Column | str, zone: Column | str) -> Column:
    """Hour of day (0-23) of the instant in the given zone."""
    return F.hour(local_wall_clock(ts, zone))


def utc_offset_seconds(ts: Column | str, zone: Column | str) -> Column:
    """Offset of the zone from UTC at that instant, in seconds (east positive)."""
    return seconds_between(utc_wall_clock(ts), local_wall_clock(ts, zone))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one wall clock to another, whatever the session's zone does in between."""
    clock = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return (F.datediff(end.cast("date"), start.cast("date")) * 86400 + clock(end) - clock(start)).cast("bigint")


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, for day partitioning."""
    return utc_wall_clock(ts).cast("date")


def format_offset(seconds: Column | str) -> Column:
    """Render an offset in seconds as ``+HH:MM`` / ``-HH:MM``."""
    s = _col(seconds)
    sign = F.when(s < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(s)
    hh = F.lpad((a / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((a % 3600) / 60).cast("int").cast("string"), 2, "0")
    return F.concat(sign, hh, F.lit(":"), mm)
