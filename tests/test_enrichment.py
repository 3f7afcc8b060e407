"""Tests for joining trips to weather observations and summarizing the enriched trips."""

import pytest
from pyspark.sql import functions as F

from rainfare import GateError
from rainfare.demand import summaries
from rainfare.demand.weather_effects import estimate_weather_effects
from rainfare.trips.validation import accepted_trips, normalize_times
from rainfare.weather.enrichment import (
    DRY,
    UNKNOWN,
    WET,
    accept_and_enrich,
    enrich_trips,
    weather_calendar,
)
from rainfare.weather.validation import get_accepted_city_weather
from tests.support import (
    NAN,
    assert_same_rows,
    make_df,
    make_observation,
    collect_rows,
    trip,
    utc,
    collect_values,
)

WEATHER = [
    make_observation("2024-01-10 13:00", 1.0, 0.0),
    make_observation("2024-01-10 14:00", 2.0, 0.6),
    make_observation("2024-01-10 15:00", -0.1, 0.0),
    make_observation("2024-01-10 16:00", NAN, 0.9),
    make_observation("2024-02-01 05:00", 4.0, 0.2),
]


def enriched(spark, trips, weather=WEATHER):
    observations = get_accepted_city_weather(make_df(spark, "city_weather", weather))
    return accept_and_enrich(make_df(spark, "taxi_trips", trips), observations)


def test_temperature_uses_hour_start_and_precipitation_uses_hour_end(any_session):
    expected = [
        ("2024-01-10 08:00", 1.0, utc("2024-01-10 13:00"), 0.6, WET),
        ("2024-01-10 08:59:59.999999", 1.0, utc("2024-01-10 13:00"), 0.6, WET),
        ("2024-01-10 09:37", 2.0, utc("2024-01-10 14:00"), 0.0, DRY),
        ("2024-01-10 09:37", 2.0, utc("2024-01-10 14:00"), 0.0, DRY),
        ("2024-01-10 10:05", -0.1, None, None, UNKNOWN),
        ("2024-01-10 11:05", None, None, None, UNKNOWN),
        ("2024-01-31 23:50", None, utc("2024-02-01 04:00"), 0.2, WET),
    ]

    actual = enriched(any_session, [trip(pickup) for pickup, *_ in expected]).sort(
        "pickup_time"
    )

    weather = collect_rows(
        actual,
        "temperature_2m",
        "precipitation_interval_start",
        "precipitation",
        "weather_category",
    )
    assert weather == [case[1:] for case in expected]


@pytest.mark.parametrize(
    "again",
    [WEATHER[0], make_observation("2024-01-10 13:00", 9.0, 9.0)],
    ids=["equal", "conflicting"],
)
def test_rejects_duplicate_weather_hours(spark, again):
    with pytest.raises(GateError, match="duplicate_hour.*2024-01-10T13:00"):
        enriched(spark, [trip()], [*WEATHER, again])


def test_enriches_unvalidated_trips_from_any_period_with_extra_measures(spark):
    trips = normalize_times(
        make_df(spark, "taxi_trips", [trip("2019-07-01 08:30"), trip(None)])
    )
    weather = make_df(
        spark, "city_weather", [make_observation("2019-07-01 12:00", 25.0)]
    ).withColumn("wind", F.lit(7))

    actual = enrich_trips(trips, weather, at_stamp=["temperature_2m", "wind"])

    assert_same_rows(actual.select("temperature_2m", "wind"), [(25.0, 7), (None, None)])


def test_weather_summary_is_ordered_and_rounds_half_up(spark):
    trips = [
        trip("2024-01-10 11:05", total_amount=1.005, trip_distance=0.125),
        trip(total_amount=10.0, trip_distance=1.0),
        trip(total_amount=10.25, trip_distance=2.0),
        trip("2024-01-10 09:37"),
    ]

    summary = summaries.summarize_by_weather(enriched(spark, trips))

    assert collect_rows(summary) == [
        (DRY, 1, 21, 3.5),
        (WET, 2, 10.13, 1.5),
        (UNKNOWN, 1, 1.01, 0.13),
    ]


def test_hourly_profile_has_every_local_hour_in_order(any_session):
    trips = make_df(
        any_session,
        "taxi_trips",
        [trip("2024-01-02 23:59"), trip("2024-01-20 23:00"), trip()],
    )

    profile = summaries.compute_hourly_profile(accepted_trips(trips))

    assert collect_rows(profile) == [
        (hour, {8: 1, 23: 2}.get(hour, 0)) for hour in range(24)
    ]


def test_coverage_uses_temperature_matches_and_is_null_without_trips(spark):
    trips = [trip(), trip(), trip("2024-01-10 10:05"), trip("2024-01-10 11:05")]

    coverage_by_day = {
        day.day: tuple(row)
        for day, *row in collect_rows(
            summaries.compute_daily_match_coverage(enriched(spark, trips))
        )
    }

    assert coverage_by_day == {
        **dict.fromkeys(range(1, 32), (0, 0, 0, None)),
        10: (4, 1, 2, 75),
    }


@pytest.mark.parametrize(
    ("temperature", "band"), [(-0.1, -5), (5.0, 5), (1e300, 1e300)]
)
def test_temperature_is_floored_to_band(spark, temperature, band):
    metrics = summaries.summarize_by_conditions(
        enriched(spark, [trip()], [make_observation("2024-01-10 13:00", temperature)])
    )

    assert collect_values(metrics.filter("breakdown = 'band'"), "temperature_band") == [
        pytest.approx(band)
    ]


def test_underdetermined_weather_effects_are_null(spark):
    always_dry = [
        make_observation(f"2024-01-{day} {hour}:00", float(day))
        for day in (10, 17)
        for hour in (13, 14)
    ]
    trips = accepted_trips(make_df(spark, "taxi_trips", [trip()]))

    effects = estimate_weather_effects(
        trips, weather_calendar(make_df(spark, "city_weather", always_dry))
    )

    assert collect_rows(effects) == [(7, 2, None, None)]
