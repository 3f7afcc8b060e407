"""Test queries that have no reference SQL against brute-force results or their guaranteed bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from rainfare.demand.queries import (
    weather_effect_regression,
    zone_long_run_share,
    zone_travel_times,
)
from rainfare.fleet.queries import approx_active_vehicles
from rainfare.plans.queries import event_archive_compaction
from rainfare.trips.queries import approx_trip_quantiles, quarantine_review_sample
from tests.support import assert_same_rows, collect_rows

ROUTES_FROM_CLAUSE = "FROM accepted_trips WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL"


def test_long_run_shares_satisfy_balance_equations(spark, tables):
    flows = tables.rows(
        f"SELECT pu_location_id, do_location_id, count(*) {ROUTES_FROM_CLAUSE} GROUP BY ALL",
        "accepted_trips",
    )
    zones = sorted({zone for flow in flows for zone in flow[:2]})
    counts = np.zeros((len(zones), len(zones)))
    for source, target, trips in flows:
        counts[zones.index(source), zones.index(target)] = trips
    pickups = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0,
        0.85 * counts / np.maximum(pickups, 1) + 0.15 / len(zones),
        1 / len(zones),
    )
    shares = np.linalg.solve(
        np.eye(len(zones)) - transition_matrix.T + 1, np.ones(len(zones))
    )

    expected = list(
        zip(zones, shares.tolist(), (pickups[:, 0] / counts.sum()).tolist())
    )
    assert_same_rows(zone_long_run_share(spark, tables.folder), expected, within=1e-10)


def test_travel_times_match_floyd_warshall(spark, tables):
    edges = tables.rows(
        f"""SELECT pu_location_id, do_location_id, median(trip_duration_seconds) {ROUTES_FROM_CLAUSE}
        AND pu_location_id <> do_location_id GROUP BY ALL HAVING count(*) >= 3""",
        "accepted_trips",
    )
    direct_times = {(source, target): seconds for source, target, seconds in edges}
    zones = sorted({zone for pair in direct_times for zone in pair})
    shortest_times = np.array(
        [
            [direct_times.get((source, target), np.inf) for target in zones]
            for source in zones
        ]
    )
    for via in range(len(zones)):
        shortest_times = np.minimum(
            shortest_times, shortest_times[:, [via]] + shortest_times[[via], :]
        )

    expected = [
        (zones[i], zones[j], float(seconds), direct_times.get((zones[i], zones[j])))
        for (i, j), seconds in np.ndenumerate(shortest_times)
        if i != j and seconds < np.inf
    ]
    assert len(expected) > len(direct_times)
    assert_same_rows(zone_travel_times(spark, tables.folder), expected)


def test_weather_effects_match_full_least_squares_fit(spark, tables):
    hourly_weather = tables.rows(
        """SELECT pickup_hour, precipitation > 0, temperature_2m, (weekday - 1) * 24 + hour_of_day
        FROM month_weather WHERE temperature_2m IS NOT NULL AND precipitation IS NOT NULL""",
        "month_weather",
    )
    counts = Counter(
        tables.rows(
            "SELECT pu_location_id, pickup_hour FROM accepted_trips", "accepted_trips"
        )
    )
    zones = sorted({zone for zone, _ in counts} - {None})
    design_matrix = np.array(
        [
            [is_wet, temperature, *np.eye(168)[hour_of_week]]
            for _, is_wet, temperature, hour_of_week in hourly_weather
        ]
    )
    responses = np.array(
        [[counts[zone, hour] for zone in zones] for hour, *_ in hourly_weather]
    )
    wet_effects, temperature_effects, *_ = np.linalg.lstsq(design_matrix, responses)[
        0
    ].tolist()

    expected = [
        (zone, len(hourly_weather), *effects)
        for zone, *effects in zip(zones, wet_effects, temperature_effects)
    ]
    assert_same_rows(weather_effect_regression(spark, tables.folder), expected)


def test_quantile_estimates_are_input_values_within_rank_tolerance(spark, tables):
    estimates = defaultdict(list)
    for measure, *row in sorted(
        collect_rows(approx_trip_quantiles(spark, tables.folder))
    ):
        estimates[measure].append(row)

    assert set(estimates) == {
        "trip_distance",
        "trip_duration_seconds",
        "average_speed_mph",
        "total_amount",
    }
    for measure, rows in estimates.items():
        values_sql = f"SELECT {measure} FROM validated_trips WHERE isfinite({measure}) AND {measure} > 0 ORDER BY 1"
        values = [value for (value,) in tables.rows(values_sql, "validated_trips")]
        assert [per_mille for per_mille, _, _ in rows] == [10, 500, 900, 990, 999]
        assert rows == sorted(rows, key=lambda row: row[2])
        for per_mille, count, estimate in rows:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.0002 * count + 1
            assert count == len(values)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= count * per_mille / 1000 <= max_rank + tolerance
            )


def test_active_vehicle_estimates_are_within_five_percent(spark, tables):
    events_by_city_day = defaultdict(list)
    for city, ingested_at, vehicle in tables.rows(
        "SELECT city, ingested_at, vehicle_id FROM fleet_events"
    ):
        events_by_city_day[city, ingested_at.date()].append(
            (ingested_at.replace(second=0, microsecond=0), vehicle)
        )

    actual = collect_rows(approx_active_vehicles(spark, tables.folder))

    assert sorted(row[:2] for row in actual) == sorted(events_by_city_day)
    for city, day, deliveries, peak_per_minute, daily_active, weekly_active in actual:
        assert deliveries == len(events_by_city_day[city, day])
        assert peak_per_minute == max(
            Counter(minute for minute, _ in events_by_city_day[city, day]).values()
        )
        for estimate, window_days in ((daily_active, 1), (weekly_active, 7)):
            window_events = (
                rows
                for (event_city, date), rows in events_by_city_day.items()
                if event_city == city and 0 <= (day - date).days < window_days
            )
            assert estimate >= 1
            assert estimate == pytest.approx(
                len({vehicle for rows in window_events for _, vehicle in rows}),
                rel=0.05,
                abs=2,
            )


def test_review_sample_contains_source_trips_for_each_rejection_reason(spark, tables):
    rejected_rows = tables.rows(
        """SELECT unnest(string_split(rejection_reasons, ',')), raw_pickup_datetime, raw_dropoff_datetime,
        trip_distance, total_amount, rejection_reasons FROM validated_trips WHERE rejection_reasons <> ''""",
        "validated_trips",
    )
    reason_counts = Counter(row[0] for row in rejected_rows)

    sampled_rows = collect_rows(quarantine_review_sample(spark, tables.folder))

    expected = [
        (reason, i + 1, total)
        for reason, total in reason_counts.items()
        for i in range(min(total, 20))
    ]
    assert sorted(row[:3] for row in sampled_rows) == sorted(expected)
    assert Counter(repr((row[0], *row[3:])) for row in sampled_rows) <= Counter(
        map(repr, rejected_rows)
    )


def test_compaction_preserves_deliveries_and_writes_one_file_per_small_partition(
    spark, tables
):
    expected = tables.rows(
        """SELECT coalesce(gateway_region, 'unknown'), event_time::DATE, count(*), count(DISTINCT event_id),
        max(ingested_at), 1 FROM fleet_events LEFT JOIN cities USING (city) GROUP BY 1, 2"""
    )
    assert_same_rows(event_archive_compaction(spark, tables.folder), expected)
