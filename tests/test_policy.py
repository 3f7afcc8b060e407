"""Test that invalid settings raise an error naming the setting. No SparkSession is required."""

import pytest

from rainfare import Limits, Period
from rainfare.fleet.positioning import PositioningPolicy
from tests.support import INF, NAN, utc


@pytest.mark.parametrize("argument", ["start_date", "end_date"])
@pytest.mark.parametrize(
    "value",
    ["2023-02-29", "20240115", "2024-1-15", "2024-W03-1", "2024-01-15\n", "", None, 5],
)
def test_period_rejects_invalid_or_malformed_dates(argument, value):
    with pytest.raises(ValueError, match=argument):
        Period(**{argument: value})


@pytest.mark.parametrize("end_date", ["2024-01-01", "2023-12-31"])
def test_period_requires_start_before_end(end_date):
    with pytest.raises(ValueError, match="not before end_date"):
        Period("2024-01-01", end_date)


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", None, "America"])
def test_period_rejects_unknown_time_zone(zone):
    with pytest.raises(ValueError, match="time_zone"):
        Period(time_zone=zone)


@pytest.mark.parametrize(
    "argument", ["max_distance_miles", "max_duration_hours", "max_speed_mph"]
)
@pytest.mark.parametrize(
    "value",
    [0, -0.5, NAN, INF, -INF, None, "12", True, pytest.param(10**400, id="huge")],
)
def test_limits_require_finite_positive_numbers(argument, value):
    with pytest.raises(ValueError, match=argument):
        Limits(**{argument: value})


def test_period_starts_and_ends_at_local_midnight():
    leap_day = Period("2024-02-29", "2024-03-01", "Asia/Kolkata")

    assert (leap_day.start, leap_day.end) == (
        utc("2024-02-28 18:30"),
        utc("2024-02-29 18:30"),
    )


@pytest.mark.parametrize(
    ("start", "end", "hours"),
    [
        ("2024-01-01", "2024-02-01", 744),
        ("2024-03-10", "2024-03-11", 23),
        ("2023-11-05", "2023-11-06", 25),
    ],
)
def test_period_counts_elapsed_hours(start, end, hours):
    assert Period(start, end).hours == hours


@pytest.mark.parametrize(
    "setting", [{"tick_seconds": 700}, {"tick_seconds": 0}, {"valid_seconds": 901}]
)
def test_positioning_tick_must_divide_one_hour_and_cover_command_ttl(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        PositioningPolicy(**setting)
