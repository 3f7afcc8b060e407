"""Tests for weather validation rules, audits and quality gates. All series and invalid lines are synthetic."""

import pytest

from rainfare import GateError, Period
from rainfare.operators.rules import REASONS_COLUMN
from rainfare.sources.weather_exports import parse_exports
from rainfare.weather import series
from rainfare.weather.gates import evaluate_gates, require_usable_series
from rainfare.weather.validation import accepted_weather, validate_weather
from tests.support import (
    assert_same_rows,
    make_export_row,
    make_df,
    make_hourly_lines,
    collect_rows,
    utc,
)

ONE_DAY = Period("2024-01-10", "2024-01-11")
FULL_DAY_LINES = make_hourly_lines("2024-01-10 05:00", 25)


def accepted_lines(spark, *export_rows):
    return accepted_weather(
        parse_exports(make_df(spark, "weather_files", list(export_rows)))
    )


def test_validate_weather_adds_timestamp_and_all_rejection_reasons(any_session):
    observed_at = utc("2024-01-09 18:00")
    expected = {
        "2024-01-09T14:00,-12.5,,0": (observed_at, []),
        "2024-01-09T14:00Z,1,3,0": (None, ["invalid_weather_timestamp"]),
        "2024-01-09 14:00:00.001,1,3,0": (
            utc("2024-01-09 18:00:00.001"),
            ["weather_not_on_hour"],
        ),
        "2024-01-09T14:00,Inf,3,-0.1": (
            observed_at,
            ["invalid_temperature", "invalid_precipitation"],
        ),
        "2024-01-09T14:00,1,3,NaN": (observed_at, ["invalid_precipitation"]),
        "2024-01-09T14:00,1,fog,0": (observed_at, ["malformed_weather_row"]),
        "2024-01-09T14:00,1": (
            observed_at,
            ["invalid_precipitation", "malformed_weather_row"],
        ),
    }
    parsed_df = parse_exports(
        make_df(
            any_session,
            "weather_files",
            [make_export_row("a.csv", list(expected), offset=-14400)],
        )
    )

    assert collect_rows(
        validate_weather(parsed_df), "observed_at", REASONS_COLUMN
    ) == list(expected.values())
    assert collect_rows(accepted_weather(parsed_df), "temperature_2m") == [(-12.5,)]


def test_hour_alignment_is_checked_after_applying_utc_offset(spark):
    half_hour_offset_export = make_export_row(
        "a.csv", ["2024-01-09T14:00,1,3,0", "2024-01-09T14:30,2,3,0"], offset=19800
    )

    assert collect_rows(
        accepted_lines(spark, half_hour_offset_export), "observed_at"
    ) == [(utc("2024-01-09 09:00"),)]


def test_timestamps_without_offset_column_are_parsed_as_local_time(any_session):
    schema = "raw_time string, temperature_2m double, precipitation double"
    observations_df = make_df(
        any_session,
        schema,
        [("2024-01-09T14:00", 1.0, 0.0), ("2024-07-09T14:00", 1.0, 0.0)],
    )

    actual = collect_rows(
        validate_weather(observations_df), "observed_at", REASONS_COLUMN
    )

    assert actual == [(utc("2024-01-09 19:00"), []), (utc("2024-07-09 18:00"), [])]


@pytest.mark.parametrize(
    ("lost", "gaps"),
    [
        (0, [("instantaneous", "2024-01-10 05:00")]),
        (
            7,
            [
                ("instantaneous", "2024-01-10 12:00"),
                ("precipitation", "2024-01-10 11:00"),
            ],
        ),
        (24, [("precipitation", "2024-01-11 04:00")]),
    ],
)
def test_missing_observation_creates_gaps_in_adjacent_hourly_intervals(
    spark, lost, gaps
):
    accepted_df = accepted_lines(
        spark,
        make_export_row("a.csv", FULL_DAY_LINES[:lost] + FULL_DAY_LINES[lost + 1 :]),
    )

    assert_same_rows(
        series.calendar_gaps(accepted_df, accepted_df, ONE_DAY),
        [("park", kind, utc(hour)) for kind, hour in gaps],
    )
    with pytest.raises(
        GateError, match=f"calendar_gap.*{gaps[0][1].replace(' ', 'T')}"
    ):
        require_usable_series(accepted_df, ONE_DAY)


@pytest.mark.parametrize(
    ("day", "next_day", "hours"), [("03-10", "03-11", 23), ("11-03", "11-04", 25)]
)
def test_dst_transition_day_requires_actual_hour_count(spark, day, next_day, hours):
    period = Period(f"2024-{day}", f"2024-{next_day}")
    complete_lines = make_hourly_lines(f"{period.start:%Y-%m-%d %H:%M}", hours + 1)

    require_usable_series(
        accepted_lines(spark, make_export_row("a.csv", complete_lines)), period
    )
    with pytest.raises(GateError, match="calendar_gap"):
        require_usable_series(
            accepted_lines(spark, make_export_row("a.csv", complete_lines[:-1])), period
        )


def test_evaluate_gates_reports_first_failed_gate_per_series(spark):
    export_rows = [
        make_export_row("1.csv", [*FULL_DAY_LINES, "spoilt"], "sound"),
        make_export_row("2.csv", FULL_DAY_LINES, "mixed"),
        make_export_row("3.csv", FULL_DAY_LINES, "mixed", header="time,wind"),
        make_export_row("4.csv", FULL_DAY_LINES, "no offset", offset="local"),
        make_export_row("5.csv", FULL_DAY_LINES[1:] * 2, "short"),
        make_export_row(
            "6.csv",
            FULL_DAY_LINES + make_hourly_lines("2020-01-01", 1) * 2,
            "old repeat",
        ),
    ]

    assert_same_rows(
        evaluate_gates(make_df(spark, "weather_files", export_rows), ONE_DAY),
        [
            ("sound", 1, 0, 25, 0, 0, "pass"),
            ("mixed", 2, 1, 25, 0, 0, "bad_header"),
            ("no offset", 1, 0, 0, 48, 0, "empty"),
            ("short", 1, 0, 48, 1, 24, "calendar_gap"),
            ("old repeat", 1, 0, 27, 0, 1, "duplicate_hour"),
        ],
    )


def test_overlapping_exports_are_deduplicated_by_utc_timestamp_keeping_latest_row(
    spark,
):
    accepted_df = accepted_lines(
        spark,
        make_export_row(
            "z.csv",
            ["2024-01-09T14:00,1.0,3,0", "2024-01-09T15:00,2,3,0.0"],
            fetched_at="2024-01-10",
        ),
        make_export_row(
            "a.csv",
            ["2024-01-09T09:00,1,,0", "2024-01-09T10:00,2.0,3,0"],
            offset=-18000,
        ),
        make_export_row(
            "b.csv", ["2024-01-09T15:00,2,3,0", "2024-01-09T14:00,NaN,3,0"]
        ),
    )
    first_hour = utc("2024-01-09 14:00")
    second_hour = utc("2024-01-09 15:00")

    assert_same_rows(
        series.duplicate_hours(accepted_df),
        [("park", first_hour, 2, 2, True), ("park", second_hour, 3, 3, False)],
    )
    assert_same_rows(
        series.resolve_conflicts(accepted_df).select(
            "observed_at", "file_name", "weather_code", "candidate_count"
        ),
        [(first_hour, "a.csv", None, 2), (second_hour, "b.csv", 3, 3)],
    )


def test_find_outages_detects_gaps_of_any_length_between_observations(spark):
    lines = (
        make_hourly_lines("2024-03-01 00:00", 2)
        + make_hourly_lines("2023-12-01 00:00", 3) * 2
    )
    accepted_df = accepted_lines(
        spark,
        make_export_row("a.csv", lines + make_hourly_lines("2024-03-01 03:00", 1)),
    )

    assert_same_rows(
        series.find_outages(accepted_df),
        [
            ("park", utc("2023-12-01 03:00"), utc("2024-02-29 23:00"), 91 * 24 - 3),
            ("park", utc("2024-03-01 02:00"), utc("2024-03-01 02:00"), 1),
        ],
    )
