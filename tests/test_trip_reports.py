"""Tests for trip finance and data quality reports, using inputs small enough to verify by hand."""

from datetime import date

from rainfare.trips.duplicates import find_duplicate_clusters
from rainfare.trips.finance import daily_revenue, match_refunds
from rainfare.trips.quality import daily_rejection_rates
from rainfare.trips.validation import accepted_trips, validate_trips
from tests.support import INF, assert_same_rows, make_df, collect_rows, trip, wall


def test_refund_matching_is_one_to_one_and_null_safe(spark):
    null_key_trips = [
        trip(None, vendor_id=None, total_amount=amount)
        for amount in (9.5, -9.5, -9.5, -INF, 0.0)
    ]
    trips_df = make_df(
        spark,
        "taxi_trips",
        [*null_key_trips, trip(total_amount=9.5), trip(total_amount=-9.501)],
    )

    matched_df = match_refunds(trips_df).select(
        "vendor_id", "amount", "refund_count", "charge_count", "unmatched_refunds"
    )

    assert_same_rows(matched_df, [(None, 9.5, 2, 1, 1), (1, 9.501, 1, 0, 1)])


def test_daily_revenue_is_exact_sum_of_amounts_rounded_to_cents(any_session):
    trips = [
        *(trip(total_amount=amount) for amount in (0.1, 0.2, 1.005, -INF)),
        trip("2024-01-12 09:00", total_amount=-0.285),
        trip("2024-01-12 09:00", total_amount=-50.0, trip_distance=0.0),
        trip(payment_type=None, total_amount=1e30),
    ]

    revenue_df = daily_revenue(
        validate_trips(make_df(any_session, "taxi_trips", trips))
    )

    expected = [
        (date(2024, 1, 10), 1, 3, 0, 1.31, 0.0, 1.31, 1.31),
        (date(2024, 1, 12), 1, 0, 1, 0.0, 0.29, -0.29, 1.02),
        (date(2024, 1, 10), None, 1, 0, 1e30, 0.0, 1e30, 1e30),
    ]
    assert_same_rows(revenue_df, expected, within=0)


def test_rejection_baseline_window_spans_calendar_days_not_rows(spark):
    counts_by_day = {1: (3, 1), 8: (1, 3), 16: (0, 1)}
    trips = [
        trip(f"2024-01-{day:02} 10:00", total_amount=amount)
        for day, (valid_count, invalid_count) in counts_by_day.items()
        for amount in [5.0] * valid_count + [None] * invalid_count
    ]

    rates_df = daily_rejection_rates(
        validate_trips(make_df(spark, "taxi_trips", [*trips, trip(None)]))
    ).sort("pickup_date")

    assert collect_rows(rates_df, "baseline_rate", "alert") == [
        (None, False),
        (None, False),
        (0.25, True),
        (None, False),
    ]


def test_duplicate_cluster_spans_hour_boundary_until_gap_exceeds_tolerance(spark):
    pickups = ["08:58:30", "08:59:30", "09:00:30", "09:01:30.000001"]
    trips_df = make_df(
        spark,
        "taxi_trips",
        [trip(f"2024-01-10 {pickup}", vendor_id=None) for pickup in pickups],
    )

    clusters_df = find_duplicate_clusters(accepted_trips(trips_df))

    actual = collect_rows(clusters_df, "first_pickup", "last_pickup", "record_count")
    assert actual == [(wall("2024-01-10 08:58:30"), wall("2024-01-10 09:00:30"), 3)]
