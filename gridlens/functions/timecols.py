"""Time handling that does not depend on the session time zone.

Instants are Spark ``TIMESTAMP`` values.  Local wall-clock values are
``TIMESTAMP_NTZ``: the instant is first turned into its zone-less UTC wall
time, which is then converted from ``UTC`` to the local zone.  Converting a
``TIMESTAMP`` directly would silently use the session zone.
"""

from __future__ import annotations

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def utc_wall_clock(instant: Column) -> Column:
    """The zone-less UTC wall time of an instant."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(UTC_EPOCH_NTZ))


def local_wall_clock(instant: Column, time_zone: str) -> Column:
    """The zone-less wall time of an instant in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_wall_clock(instant))


def instant_from_epoch_ms(epoch_ms: Column) -> Column:
    """Epoch milliseconds as an instant."""
    return F.timestamp_millis(epoch_ms)


def to_utc_instant(value: datetime | str, time_zone: str) -> datetime:
    """A period bound as an aware UTC datetime.

    A naive bound is wall-clock time in ``time_zone``.  An ambiguous autumn
    time takes its first occurrence and a nonexistent spring time uses the
    offset in force before the change (``fold=0`` semantics), so local
    2024-10-27 02:30 is 00:30 UTC and 2024-03-31 02:30 is 01:30 UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=ZoneInfo(time_zone), fold=0)
    return value.astimezone(timezone.utc)


def instant_literal(value: datetime) -> Column:
    """An aware datetime as a Spark instant literal, exact to the microsecond."""
    delta = value.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))


def epoch_ms(value: datetime) -> int:
    """An aware datetime as epoch milliseconds."""
    delta = value.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1000 + delta.microseconds // 1000
