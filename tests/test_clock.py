"""Time conversions against Python's, in sessions whose own zone must not matter."""

from datetime import UTC, timedelta
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from rainfare import Period
from rainfare.functions import clock
from rainfare.operators.times import with_instants
from tests.support import make_df, collect_rows, utc, collect_values, wall

PERIODS = [
    Period(),
    Period("2024-03-01", "2024-03-20"),
    Period("2023-10-30", "2023-11-12"),
    Period("2024-04-01", "2024-04-14", "Australia/Lord_Howe"),
    Period("2024-01-01", "2024-01-03", "Asia/Kathmandu"),
    Period("1969-12-30", "1970-01-03", "Europe/Berlin"),
]

# Deliberately broken labels, made up for the test.
INVALID_TIMESTAMP_STRINGS = [
    None,
    "",
    "2024-01-05",
    "2024-01-05 10",
    "2024-02-30 10:00",
    "2024-01-05 24:00",
    "2024-01-05 10:00:60",
    "2024-01-05t10:00",
    "2024-1-5 10:00",
    "2024-01-05 10:00Z",
    "2024-01-05 10:00:00-05:00",
    "2024-01-05 10:00.5",
    "2024-01-05 10:00:00.1234567",
    " 2024-01-05 10:00",
    "2024-01-05 10:00\n",
    "2024-01-05 10:00 sharp",
    "２０２４-01-05 10:00",
]


def sample_timestamps_around(period: Period) -> list:
    """Times from well before the period to well after it, at a step that meets every clock change."""
    step = timedelta(minutes=23, microseconds=250_001)
    first = period.start - timedelta(days=4)
    return [
        first + number * step
        for number in range((period.end + timedelta(days=4) - first) // step)
    ]


@pytest.mark.parametrize(
    "period", PERIODS, ids=lambda period: f"{period.time_zone} {period.start_date}"
)
def test_the_local_clock_agrees_with_zoneinfo_inside_and_outside_its_period(
    any_session, period
):
    zone = ZoneInfo(period.time_zone)
    local = period.clock
    moments = sample_timestamps_around(period)
    times = make_df(
        any_session,
        "instant timestamp, wall timestamp_ntz",
        [(m, m.replace(tzinfo=None)) for m in moments],
    )

    found = times.select(
        local.instant("wall").alias("from_wall"),
        local.wall_clock("instant").alias("wall_clock"),
        local.wall_clock_hour("instant").alias("wall_clock_hour"),
        local.hour_start("instant").alias("hour_start"),
        local.date("instant").alias("date"),
        *(value.alias(name) for name, value in local.week_slot("instant").items()),
    )

    expected = []
    for moment in moments:
        shown = moment.astimezone(zone).replace(tzinfo=None)
        hour = shown.replace(minute=0, second=0, microsecond=0)
        from_wall = moment.replace(tzinfo=zone).astimezone(UTC)
        expected.append(
            (
                from_wall,
                shown,
                hour,
                moment - (shown - hour),
                shown.date(),
                shown.isoweekday(),
                shown.hour,
            )
        )
    assert collect_rows(found) == expected


def test_a_zone_column_gives_each_row_its_own_clock(any_session):
    zones = ["Asia/Kolkata", "America/Los_Angeles", None]
    rows = make_df(
        any_session,
        "instant timestamp, zone string",
        [(utc("2024-01-10 00:10"), zone) for zone in zones],
    )
    own = clock.LocalClock(F.col("zone"))

    assert collect_rows(
        rows.select(own.wall_clock("instant"), own.hour_start("instant"))
    ) == [
        (wall("2024-01-10 05:40"), utc("2024-01-09 23:30")),
        (wall("2024-01-09 16:10"), utc("2024-01-10 00:00")),
        (None, None),
    ]


def test_labels_become_instants_under_the_daylight_saving_policy(any_session):
    expected = {
        "2024-01-05 10:00": utc("2024-01-05 15:00"),
        "2024-01-05T10:00:00": utc("2024-01-05 15:00"),
        "2024-02-29T23:59:59.5": utc("2024-03-01 04:59:59.500"),
        "2024-01-05 10:00:00.000001": utc("2024-01-05 15:00:00.000001"),
        "2024-03-10 02:30": utc("2024-03-10 07:30"),
        "2023-11-05 01:30": utc("2023-11-05 05:30"),
        **dict.fromkeys(INVALID_TIMESTAMP_STRINGS),
    }
    labels = make_df(any_session, "label string", [(label,) for label in expected])

    found = with_instants(labels, {"instant": "label"}, Period().clock.instant)

    assert dict(collect_rows(found)) == expected


def test_a_fixed_offset_ignores_the_zone_and_its_clock_changes(any_session):
    labels = make_df(
        any_session,
        "label string, offset int",
        [("2024-03-10T02:30", offset) for offset in (-14400, None)],
    )

    found = labels.withColumn(
        "instant",
        clock.instant_at_offset(
            clock.parse_local_timestamp(F.col("label")), F.col("offset")
        ),
    )

    assert collect_values(found, "instant") == [utc("2024-03-10 06:30"), None]


def test_instants_of_the_repeated_hour_stay_apart(any_session):
    both = [utc("2023-11-05 05:30"), utc("2023-11-05 06:30")]
    stamps = make_df(any_session, "stamp timestamp", [(stamp,) for stamp in both])

    assert (
        collect_values(
            with_instants(stamps, {"read": "stamp"}, Period().clock.instant), "read"
        )
        == both
    )


def test_utc_intervals_round_down_before_the_epoch_too(any_session):
    stamps = make_df(
        any_session,
        "stamp timestamp",
        [(utc("1969-12-31 23:59:59.999999"),), (utc("1970-01-01"),)],
    )

    found = stamps.select(
        clock.time_block_index("stamp", 600),
        clock.floor_utc("stamp", 600),
        clock.utc_date("stamp"),
    )

    assert collect_rows(found) == [
        (-1, utc("1969-12-31 23:50"), wall("1969-12-31").date()),
        (0, utc("1970-01-01"), wall("1970-01-01").date()),
    ]
