"""Validation policy for a run: the reporting period and trip plausibility limits.

Every value is validated on construction, so an invalid setting is reported by name before any data is read.
"""

import math
import re
from contextlib import suppress
from dataclasses import dataclass, fields
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property
from numbers import Real
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from rainfare.functions.clock import LocalClock

NEW_YORK = "America/New_York"


@dataclass(frozen=True)
class Period:
    """A local date range from ``start_date`` (inclusive) to ``end_date`` (exclusive)."""

    start_date: str = "2024-01-01"
    end_date: str = "2024-02-01"
    time_zone: str = NEW_YORK

    def __post_init__(self) -> None:
        if _parse_date("start_date", self.start_date) >= _parse_date(
            "end_date", self.end_date
        ):
            raise ValueError(
                f"start_date {self.start_date} is not before end_date {self.end_date}"
            )
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, OSError, TypeError, ValueError) as error:
            raise ValueError(
                f"time_zone is not an IANA zone name: {self.time_zone!r}"
            ) from error

    @property
    def start(self) -> datetime:
        """The inclusive start of the period, in UTC."""
        return self._midnight(self.start_date)

    @property
    def end(self) -> datetime:
        """The exclusive end of the period, in UTC."""
        return self._midnight(self.end_date)

    @property
    def hours(self) -> int:
        """The number of elapsed hours. A day with a DST transition has 23 or 25."""
        return math.ceil((self.end - self.start) / timedelta(hours=1))

    @property
    def dates(self) -> list[date]:
        """All local dates in the period."""
        start, end = (
            date.fromisoformat(day).toordinal()
            for day in (self.start_date, self.end_date)
        )
        return [date.fromordinal(ordinal) for ordinal in range(start, end)]

    @cached_property
    def clock(self) -> LocalClock:
        """The ``LocalClock`` for the period's time zone. Conversions outside the period work but are slower."""
        return LocalClock.around(self.time_zone, self.start, self.end)

    def contains(self, column: str) -> Column:
        """Return a predicate that tests whether a timestamp column is within the period. Null input yields null."""
        start, end = (
            f"timestamp_seconds({bound.timestamp():.0f})"
            for bound in (self.start, self.end)
        )
        return F.expr(f"`{column}` >= {start} AND `{column}` < {end}")

    def _midnight(self, day: str) -> datetime:
        return datetime.combine(
            date.fromisoformat(day), time(), ZoneInfo(self.time_zone)
        ).astimezone(UTC)


@dataclass(frozen=True)
class Limits:
    """Inclusive upper bounds for a plausible trip."""

    max_distance_miles: float = 200
    max_duration_hours: float = 24
    max_speed_mph: float = 100

    def __post_init__(self) -> None:
        for field in fields(self):
            _check_limit(field.name, getattr(self, field.name))


def _parse_date(field_name: str, value: object) -> date:
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        with suppress(ValueError):
            return date.fromisoformat(value)
    raise ValueError(
        f"{field_name} is not a real date written as YYYY-MM-DD: {value!r}"
    )


def _check_limit(field_name: str, value: object) -> None:
    if isinstance(value, Real) and not isinstance(value, bool):
        with suppress(OverflowError):
            if 0 < float(value) < math.inf:
                return
    raise ValueError(f"{field_name} is not a finite number above zero: {value!r}")


@dataclass(frozen=True)
class TripPolicy:
    """Trip validation settings: the allowed pickup period and the plausibility limits."""

    period: Period = Period()
    limits: Limits = Limits()


DEFAULT_POLICY = TripPolicy()
DEFAULT_PERIOD = DEFAULT_POLICY.period
DEFAULT_LIMITS = DEFAULT_POLICY.limits
RELAXED_LIMITS = Limits(
    max_distance_miles=500, max_duration_hours=48, max_speed_mph=150
)
