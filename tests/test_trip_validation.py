"""Tests for trip validation, covering rule boundaries, custom policies and alternative source schemas."""

import pytest
from pyspark.sql import functions as F

from rainfare import Limits, Period, TripPolicy
from rainfare.operators.rules import REASONS_COLUMN, accepted, filter_by_reason
from rainfare.trips import validation
from rainfare.trips.validation import (
    OUT_OF_PERIOD,
    SOURCE_DROPOFF,
    SOURCE_PICKUP,
    accepted_trips,
    validate_trips,
)
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_df,
    collect_rows,
    trip,
    utc,
    collect_values,
    wall,
)

CASES = [
    (trip(), ""),
    (trip(None), "invalid_pickup_timestamp"),
    (trip(seconds=None), "invalid_dropoff_timestamp"),
    (trip("2024-01-01 00:00"), ""),
    (trip("2024-01-31 23:59:59.999999"), ""),
    (trip("2023-12-31 23:59:59.999999"), OUT_OF_PERIOD),
    (trip("2024-02-01 00:00"), OUT_OF_PERIOD),
    (trip(seconds=0), "non_positive_duration"),
    (trip(seconds=-0.5), "non_positive_duration"),
    (trip(seconds=86_400), ""),
    (trip(seconds=86_400.000001), "excessive_duration"),
    *(
        (trip(trip_distance=miles), "invalid_trip_distance")
        for miles in (0.0, -2.0, None, NAN, INF, -INF)
    ),
    (trip(seconds=7200, trip_distance=200.0), ""),
    (trip(seconds=9000, trip_distance=200.01), "excessive_distance"),
    (trip(seconds=7199, trip_distance=200.0), "excessive_speed"),
    (trip(trip_distance=900.0), "excessive_distance,excessive_speed"),
    (trip(total_amount=0.0), ""),
    *(
        (trip(total_amount=amount), "invalid_total_amount")
        for amount in (-0.01, None, NAN, INF, -INF)
    ),
    *((trip(passenger_count=count), "") for count in (None, 0.0, 1.5)),
    *(
        (trip(passenger_count=count), "invalid_passenger_count")
        for count in (-1.0, NAN, INF, -INF)
    ),
    (
        trip(
            "2009-01-01 00:00",
            -60,
            trip_distance=0.0,
            total_amount=-3.0,
            passenger_count=-1.0,
        ),
        f"{OUT_OF_PERIOD},non_positive_duration,invalid_trip_distance,invalid_total_amount,invalid_passenger_count",
    ),
]

TIMESTAMP_CONVERTERS = {
    "wall clock": F.col,
    "label": lambda name: F.col(name).cast("string"),
    "instant": Period().clock.instant,
}


def make_cases_df(spark, time_type: str):
    trips_df = make_df(spark, "taxi_trips", [row for row, _ in CASES])
    return trips_df.withColumns(
        {
            name: TIMESTAMP_CONVERTERS[time_type](name)
            for name in (SOURCE_PICKUP, SOURCE_DROPOFF)
        }
    )


@pytest.mark.parametrize("time_type", TIMESTAMP_CONVERTERS)
def test_validation_tags_all_rejection_reasons_in_order(any_session, time_type):
    reasons = collect_values(
        validate_trips(make_cases_df(any_session, time_type)), REASONS_COLUMN
    )

    assert [",".join(names) for names in reasons] == [expected for _, expected in CASES]


@pytest.mark.parametrize("time_type", TIMESTAMP_CONVERTERS)
def test_direct_filters_match_tag_based_filters(any_session, time_type):
    trips_df = make_cases_df(any_session, time_type)
    validated_df = validate_trips(trips_df)

    assert_same_rows(
        accepted_trips(trips_df), accepted(validated_df).drop(REASONS_COLUMN)
    )
    assert_same_rows(
        validation.out_of_period_trips(trips_df),
        filter_by_reason(validated_df, OUT_OF_PERIOD),
    )


def test_validation_preserves_source_columns_and_computes_duration_across_dst(spark):
    trips = [
        trip("2024-03-10 02:10", 3600.5),
        trip("2024-03-10 01:30", 5400, trip_distance=10.0),
        trip(seconds=-9),
    ]
    trips_df = make_df(spark, "taxi_trips", trips).withColumn(
        "note", F.lit("passes through")
    )

    validated_df = validate_trips(trips_df)

    assert collect_rows(validated_df, *trips_df.columns) == collect_rows(trips_df)
    assert collect_rows(
        validated_df,
        "raw_pickup_datetime",
        "pickup_time",
        "trip_duration_seconds",
        "average_speed_mph",
    ) == [
        (wall("2024-03-10 02:10"), utc("2024-03-10 07:10"), 0.5, 25_200),
        (wall("2024-03-10 01:30"), utc("2024-03-10 06:30"), 1800, 20),
        (wall("2024-01-10 08:15"), utc("2024-01-10 13:15"), -9, None),
    ]


def test_custom_policy_overrides_period_time_zone_and_limits(spark):
    policy = TripPolicy(
        Period("2024-02-29", "2024-03-01", "Pacific/Kiritimati"),
        Limits(3.5, 0.25, 1e21),
    )
    trips_df = make_df(
        spark,
        "taxi_trips",
        [
            trip("2024-02-29 00:00"),
            trip("2024-02-29 23:59", 901, trip_distance=3.6),
            trip("2024-03-01 00:00"),
        ],
    )

    reasons = collect_values(validate_trips(trips_df, policy), REASONS_COLUMN)

    assert reasons == [
        [],
        ["excessive_duration", "excessive_distance"],
        [OUT_OF_PERIOD],
    ]
    assert collect_values(accepted_trips(trips_df, policy), "pickup_time") == [
        utc("2024-02-28 10:00")
    ]
    assert validation.out_of_period_trips(trips_df, policy).count() == 1


def test_union_matches_columns_by_name_and_coerces_numeric_types(spark):
    schema = f"total_amount int, passenger_count bigint, {SOURCE_DROPOFF} string, {SOURCE_PICKUP} string"
    kiosk_df = make_df(
        spark,
        f"{schema}, trip_distance float",
        [(9, 1, "2024-01-10T09:10", "2024-01-10 09:00", 1.5)],
    )

    union_df = validation.union_accepted_trips(
        {"meter": make_df(spark, "taxi_trips", [trip()]), "kiosk": kiosk_df}
    )

    assert collect_rows(
        union_df, "source_table", "vendor_id", "pickup_time", "total_amount"
    ) == [
        ("meter", 1, utc("2024-01-10 13:15"), 21),
        ("kiosk", None, utc("2024-01-10 14:00"), 9),
    ]


@pytest.mark.parametrize("column", validation.REQUIRED_COLUMNS)
def test_missing_required_column_error_names_source_and_column(spark, column):
    with pytest.raises(ValueError, match=f"kiosk lacks the required columns: {column}"):
        validation.union_accepted_trips(
            {"kiosk": make_df(spark, "taxi_trips", [trip()]).drop(column)}
        )
