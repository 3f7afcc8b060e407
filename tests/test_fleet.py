"""Tests for fleet reports, using event logs small enough to verify by hand."""

from datetime import date

import pytest

from rainfare import Period
from rainfare.fleet import audits, monitoring, receipts, settlement, tracks, trips
from rainfare.fleet.objectives import compute_daily_attainment
from tests.support import (
    NAN,
    NEW_YORK_CITY,
    NOON,
    after,
    assert_same_rows,
    make_event,
    make_df,
    record,
    collect_rows,
    utc,
    wall,
)

MINUTES_PER_DAY = 24 * 60


def make_payment_event(
    delivery_id: int, event_type: str, trip_id: int, amount: float, **fields
) -> dict:
    return make_event(
        delivery_id, event_type, 5, trip_id=trip_id, total_amount=amount, **fields
    )


def settled(spark, events: list[dict]) -> dict:
    findings = settlement.reconcile_payments(
        make_df(spark, "fleet_events", events),
        make_df(spark, "cities", [NEW_YORK_CITY]),
    )
    return dict(collect_rows(findings, "trip_id", "finding"))


def test_enrichment_uses_city_time_zone_and_keeps_trips_with_unknown_zone(any_session):
    zones = {"half": "Asia/Kolkata", "mars": "Mars/Olympus", "offset": "+02:00"}
    cities = make_df(
        any_session,
        "cities",
        [(city, "far", zone, "USD") for city, zone in zones.items()],
    )
    weather = [
        ("half", utc("2024-01-10 11:30"), 21.0, 0, 0.0),
        ("half", utc("2024-01-10 12:30"), 20.0, 0, 0.4),
    ]
    events = make_df(
        any_session,
        "fleet_events",
        [record(n, n, city=city) for n, city in enumerate([*zones, "Half"])],
    )

    enriched = trips.enrich_city_trips(
        trips.get_valid_trips(events),
        cities,
        make_df(any_session, "city_weather", weather),
    )

    actual = collect_rows(
        enriched.sort("trip_id"), "local_pickup", "temperature_2m", "weather_category"
    )
    assert actual == [
        (wall("2024-01-10 17:10"), 21, "Precipitation"),
        *[(None, None, "Unknown")] * 3,
    ]


def test_revenue_uses_latest_valid_fx_rate_and_deduplicates_refunds(spark):
    rates = [
        ("EUR", date(2023, 6, 1), 2.0),
        ("EUR", date(2024, 1, 10), NAN),
        ("EUR", date(2024, 1, 11), 9.0),
    ]
    events = [
        *(
            record(n, n, currency=currency)
            for n, currency in enumerate([None, "EUR", "eur"])
        ),
        *(
            make_payment_event(delivery_id, "refund", 1, 3.0, event_id=7)
            for delivery_id in (7, 8)
        ),
        make_payment_event(9, "refund", 2, 5.0),
    ]
    tables = {"fleet_events": events, "cities": [NEW_YORK_CITY], "fx_rates": rates}

    revenue = trips.city_daily_revenue(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )

    assert collect_rows(revenue) == [("new_york", date(2024, 1, 10), 3, 1, 60, 6)]


def test_payments_are_reconciled_against_latest_trip_record(spark):
    events = [
        *(record(trip_id, trip_id) for trip_id in range(1, 6)),
        *(
            make_payment_event(
                delivery_id, "payment", 1, 10.0, event_id=min(delivery_id, 11)
            )
            for delivery_id in (10, 11, 12)
        ),
        make_payment_event(13, "payment", 3, 19.0),
        make_payment_event(14, "payment", 4, 20.0),
        record(15, 4, 30, event_type="trip_corrected", total_amount=15.0),
        *(
            make_payment_event(delivery_id, event_type, 5, 20.0)
            for delivery_id, event_type in enumerate(
                ["payment", "refund", "chargeback"], 16
            )
        ),
        make_payment_event(19, "payment", 6, 8.0),
    ]

    findings = settled(spark, events)

    assert findings == {
        2: "unpaid",
        3: "underpaid",
        4: "overpaid",
        5: "reversed_beyond_payment",
        6: "no_valid_trip",
    }


def test_only_on_time_event_ends_offline_period(spark):
    reconnected_at = after(3 * MINUTES_PER_DAY)
    events = [
        make_event(1, "position", 0, ingested_at=reconnected_at),
        make_event(2, "position", MINUTES_PER_DAY, ingested_at=reconnected_at),
        make_event(
            3, "position", MINUTES_PER_DAY, ingested_at=after(MINUTES_PER_DAY + 5)
        ),
        make_event(4, "position", MINUTES_PER_DAY, ingested_at=reconnected_at),
        make_event(
            5, "position", MINUTES_PER_DAY, ingested_at=reconnected_at, event_id=3
        ),
    ]

    periods = monitoring.find_offline_periods(make_df(spark, "fleet_events", events))

    next_day = after(MINUTES_PER_DAY)
    assert_same_rows(
        periods,
        [
            (1, 1, NOON, next_day, 2, reconnected_at),
            (1, 2, next_day, next_day, 1, reconnected_at),
        ],
    )


def test_flags_gps_jump_in_both_directions_and_skips_missing_coordinates(spark):
    positions = [(-0.5, 40.0), (0, 0.0), (0, NAN), (0, 41.0), (0, 40.0), (0, 40.001)]
    events = [
        make_event(n, "position", minute, latitude=latitude, longitude=0.0)
        for n, (minute, latitude) in enumerate(positions)
    ]

    moves = tracks.find_impossible_moves(make_df(spark, "fleet_events", events)).sort(
        "event_id"
    )

    miles_per_degree = pytest.approx(69.094, abs=1e-3)
    actual = collect_rows(
        moves, "event_id", "previous_event_id", "miles", "elapsed_seconds"
    )
    assert actual == [(3, 0, miles_per_degree, 30), (4, 3, miles_per_degree, 0)]


def test_receipt_pending_interval_includes_creation_and_excludes_delivery(spark):
    intervals = [
        (after(-MINUTES_PER_DAY), NOON),
        (NOON, after(61)),
        (after(59), None),
        (after(120), after(120)),
    ]
    issued_receipts = make_df(
        spark,
        "receipts",
        [(n, n, 1, None, 5.0, *interval) for n, interval in enumerate(intervals)],
    )

    backlog = receipts.compute_hourly_backlog(
        issued_receipts, Period("2024-01-10", "2024-01-11", "UTC")
    ).sort("checked_at")

    hourly_rows = collect_rows(backlog, "pending_receipts", "oldest_age_seconds")
    assert len(hourly_rows) == 24
    assert hourly_rows[11:15] == [(1, 23 * 3600), (1, 0), (2, 3600), (1, 61 * 60)]


def test_audits_report_conflicting_redeliveries_and_incomplete_trips(spark):
    events = [
        make_event(1, "trip_started", -20, trip_id=1),
        record(2, 1),
        make_payment_event(3, "payment", 1, 20.0),
        record(
            4, 1, event_id=2, ingested_at=after(2), total_amount=None, city="velmora"
        ),
        record(5, 2),
        record(6, 2, vehicle_id=8),
    ]
    deliveries = make_df(spark, "fleet_events", events)

    assert collect_rows(audits.find_redelivered_events(deliveries)) == [
        (2, 2, 2, 120, "city,total_amount")
    ]
    assert collect_rows(
        audits.find_incomplete_trips(deliveries), "trip_id", "findings"
    ) == [(2, ["no_start", "repeated_completion", "unpaid", "several_vehicles"])]


def test_daily_slo_breach_warns_then_alerts_on_weekly_breach(spark):
    on_time_by_day = [[True] * 9, [False], [False]]
    issued_receipts = [
        (
            100 * day + n,
            n,
            1,
            "new_york",
            5.0,
            after(day * MINUTES_PER_DAY),
            after(60) if on_time else None,
        )
        for day, outcomes in enumerate(on_time_by_day)
        for n, on_time in enumerate(outcomes)
    ]
    tables = {
        "fleet_events": [],
        "receipts": issued_receipts,
        "vehicle_commands": [],
        "cities": [],
        "city_weather": [],
    }

    attainment = compute_daily_attainment(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    ).sort("service_date")

    assert collect_rows(attainment, "weekly_attainment", "status") == [
        (1, "met"),
        (0.9, "warning"),
        (9 / 11, "alert"),
    ]


def test_flags_currency_mismatch_and_defaults_null_to_city_currency(spark):
    currencies = [
        ("USD", "JPY"),
        (None, "JPY"),
        ("EUR", None),
        ("USD", None),
        (None, "USD"),
        ("JPY", "JPY"),
    ]
    bills = [record(n, n, currency=billed) for n, (billed, _) in enumerate(currencies)]
    payments = [
        make_payment_event(10 + n, "payment", n, 20.0, currency=paid)
        for n, (_, paid) in enumerate(currencies)
    ]

    assert settled(spark, bills + payments) == dict.fromkeys(
        [0, 1, 2], "currency_mismatch"
    )


def test_flags_duplicate_and_early_payments_but_not_valid_split_payments(spark):
    events = [
        *(
            row
            for n in range(1, 5)
            for row in (
                make_event(n, "trip_started", -20, trip_id=n),
                record(10 + n, n),
            )
        ),
        *(
            make_payment_event(delivery_id, "payment", 1, 20.0)
            for delivery_id in (21, 22)
        ),
        *(
            make_payment_event(delivery_id, "payment", 2, 10.0)
            for delivery_id in (23, 24)
        ),
        record(25, 2, 30, event_type="trip_corrected", total_amount=15.0),
        make_payment_event(26, "payment", 3, 20.0, event_time=after(-20.001)),
        *(
            make_payment_event(
                delivery_id, "payment", 4, 20.0, event_id=27, event_time=after(-20)
            )
            for delivery_id in (27, 28)
        ),
    ]

    actual = audits.find_incomplete_trips(make_df(spark, "fleet_events", events))

    assert dict(collect_rows(actual, "trip_id", "findings")) == {
        1: ["repeated_payment"],
        3: ["paid_before_start"],
    }


def test_future_dated_event_does_not_count_as_on_time(spark):
    events = [
        make_event(n, "position", ingested_at=NOON, event_time=after(-delay))
        for n, delay in enumerate([-600, 5, 5.001])
    ]
    tables = {
        "fleet_events": events,
        "receipts": [],
        "vehicle_commands": [],
        "cities": [],
        "city_weather": [],
    }

    attainment = compute_daily_attainment(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    )

    assert collect_rows(attainment, "objective", "cases", "good_cases") == [
        ("prompt_ingestion", 2, 1)
    ]
