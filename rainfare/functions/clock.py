"""Time expressions whose results do not depend on the session time zone.

An *instant* is a ``timestamp``. A *wall-clock time* is a ``timestamp_ntz``.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple, Self
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# YYYY-MM-DD, a space or T, HH:mm, then optionally seconds and up to six fractional digits.
LOCAL_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-2][0-9]:[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?\z"

# Casting between the two timestamp types uses the session time zone. Given a format, Spark's
# to_timestamp_* functions instead preserve the microseconds of a timestamp input and ignore the format,
# which gives a zero-cost conversion in UTC. tests/test_clock.py verifies this in several session time zones.
_PRESERVE_MICROS_FORMAT = "yyyy"

# UTC offsets are precomputed for at most about two years, and only from 1980 to 2100, where the Python and
# Java time zone databases agree. Both constants are in days, the latter since the epoch.
_MAX_FIXED_OFFSET_DAYS = 740
_MODERN_EPOCH_DAYS = range(3_652, 47_482)


class FixedOffsetInterval(NamedTuple):
    """An interval at least a day away from any UTC offset transition. All fields are in microseconds."""

    first: int
    last: int
    offset: int


class LocalClock:
    """Local time conversions for a time zone, given by name or as a column.

    Time zone rule lookups cost more than all other per-trip work combined, so a conversion within
    ``fixed_intervals`` just adds a precomputed offset. Other times fall back to the rules, with the same result.
    """

    def __init__(
        self, zone: Column | str, fixed_intervals: Sequence[FixedOffsetInterval] = ()
    ) -> None:
        self._zone = zone
        self._steady = fixed_intervals

    @classmethod
    def around(cls, zone: str, start: datetime, end: datetime) -> Self:
        """Build a clock with offsets precomputed from two days before ``start`` to two days after ``end``.

        Conversions outside that range are slower but still correct.
        """
        zone_info = ZoneInfo(zone)

        def get_fixed_offset(day: int) -> int | None:
            offsets = {
                datetime.fromtimestamp(d * DAY, zone_info).utcoffset()
                for d in range(day - 1, day + 3)
            }
            return int(offsets.pop().total_seconds()) if len(offsets) == 1 else None

        days = range(
            int(start.timestamp()) // DAY - 2, int(end.timestamp()) // DAY + 3
        )[:_MAX_FIXED_OFFSET_DAYS]
        intervals = []
        for offset, run in groupby(
            (day for day in days if day in _MODERN_EPOCH_DAYS), get_fixed_offset
        ):
            if offset is not None:
                midnights = [day * DAY * MICROS_PER_SECOND for day in run]
                intervals.append(
                    FixedOffsetInterval(
                        midnights[0],
                        midnights[-1] + DAY * MICROS_PER_SECOND,
                        offset * MICROS_PER_SECOND,
                    )
                )
        return cls(zone, intervals)

    def instant(self, wall_clock: Column | str) -> Column:
        """Convert a wall-clock time to an instant.

        A time in a DST gap shifts forward; an ambiguous time resolves to its first occurrence.
        """
        local_ts = _ntz_to_utc_instant(wall_clock)
        return self._shifted(local_ts, -1, F.to_utc_timestamp(local_ts, self._zone))

    def wall_clock(self, instant: Column | str) -> Column:
        """Convert an instant to local wall-clock time."""
        return _instant_to_utc_ntz(self._reading(instant))

    def wall_clock_hour(self, instant: Column | str) -> Column:
        """Return the local wall-clock time truncated to the hour."""
        return _instant_to_utc_ntz(floor_utc(self._reading(instant), HOUR))

    def hour_start(self, instant: Column | str) -> Column:
        """Return the instant at which the local hour began. In half-hour zones this is not a whole UTC hour."""
        micros_into_hour = F.pmod(
            F.unix_micros(self._reading(instant)), F.lit(HOUR * MICROS_PER_SECOND)
        )
        return F.timestamp_micros(F.unix_micros(instant) - micros_into_hour)

    def date(self, instant: Column | str) -> Column:
        """Return the local date of an instant."""
        return utc_date(self._reading(instant))

    def hour_of_day(self, instant: Column | str) -> Column:
        """Return the local hour, from 0 to 23."""
        return (F.pmod(F.unix_seconds(self._reading(instant)), F.lit(DAY)) / HOUR).cast(
            "int"
        )

    def week_slot(self, instant: Column | str) -> dict[str, Column]:
        """Return the local ``weekday`` (1 Monday to 7 Sunday) and ``hour_of_day`` for use with ``withColumns``."""
        return {
            "weekday": F.weekday(self.date(instant)) + 1,
            "hour_of_day": self.hour_of_day(instant),
        }

    def _reading(self, instant: Column | str) -> Column:
        """Shift an instant by the zone's offset, so that its UTC fields equal the local wall-clock time."""
        return self._shifted(instant, 1, F.from_utc_timestamp(instant, self._zone))

    def _shifted(self, timestamp: Column | str, sign: int, fallback: Column) -> Column:
        micros = F.unix_micros(timestamp)
        shifted = fallback
        for start, end, offset in self._steady:
            fast_path = F.timestamp_micros(micros + sign * offset)
            shifted = F.when(micros.between(start, end), fast_path).otherwise(shifted)
        return shifted


def parse_local_timestamp(text: Column) -> Column:
    """Parse a local timestamp string as ``timestamp_ntz``, returning null if it is malformed or invalid."""
    return F.when(text.rlike(LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def instant_at_offset(wall_clock: Column | str, utc_offset_seconds: Column) -> Column:
    """Convert a wall-clock time at a fixed UTC offset to an instant."""
    return add_seconds(
        _ntz_to_utc_instant(wall_clock), -utc_offset_seconds.cast("long")
    )


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of elapsed seconds to an instant."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds; negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def time_block_index(instant: Column | str, seconds: int) -> Column:
    """Return the index of the epoch-aligned time block of length ``seconds`` that contains the instant."""
    return F.floor(F.unix_seconds(instant) / seconds)


def floor_utc(instant: Column | str, seconds: int) -> Column:
    """Round an instant down to a multiple of ``seconds`` since the epoch."""
    return F.timestamp_seconds(time_block_index(instant, seconds) * seconds)


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(time_block_index(instant, DAY).cast("int"))


def _ntz_to_utc_instant(wall_clock: Column | str) -> Column:
    return F.to_timestamp_ltz(wall_clock, F.lit(_PRESERVE_MICROS_FORMAT))


def _instant_to_utc_ntz(instant: Column | str) -> Column:
    return F.to_timestamp_ntz(instant, F.lit(_PRESERVE_MICROS_FORMAT))
