"""Boundary tests for named queries, using small inputs and hand-computed expected results."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from rainfare.registry import named_queries
from rainfare.sources.catalog import table_path
from rainfare.weather.enrichment import DRY, UNKNOWN, WET
from tests.support import (
    INF,
    NAN,
    NOON,
    after,
    assert_same_rows,
    make_event,
    make_export_row,
    make_df,
    make_hourly_lines,
    make_observation,
    record,
    collect_rows,
    trip,
    utc,
    collect_values,
    wall,
)

# Wednesdays from 08:00 to 09:00 in New York: the 3rd is wet, the 10th and 17th are dry, and the others are unknown.
WEDNESDAY_OBSERVATIONS = [
    make_observation("2024-01-03 13:00", 4.0, 0.0),
    make_observation("2024-01-03 14:00", 5.0, 0.1),
    make_observation("2024-01-10 14:00"),
    make_observation("2024-01-17 14:00"),
    make_observation("2024-01-24 14:00", NAN, 2.0),
]


def make_wednesday_trips(day: int, count: int = 1, **fields) -> list[dict]:
    return [trip(f"2024-01-{day:02} 08:59:59", **fields)] * count


@pytest.fixture
def run(spark, tmp_path):
    """Run a named query against a data folder containing only the given tables."""

    def run_query(name: str, **tables: list):
        for table, rows in tables.items():
            pq.write_table(
                make_df(spark, table, rows).toArrow(), table_path(str(tmp_path), table)
            )
        return named_queries()[name](spark, str(tmp_path))

    return run_query


def test_policy_sensitivity_limits_are_inclusive(run):
    at_limits = [
        trip(seconds=3000, trip_distance=50.0, total_amount=10.0),
        trip(seconds=10_800, total_amount=30.0),
    ]
    over_limits = [
        trip(seconds=9000, trip_distance=50.5),
        trip(seconds=10_801),
        trip(seconds=60, trip_distance=1.01),
    ]

    result_df = run(
        "policy_sensitivity",
        taxi_trips=[*at_limits, *over_limits, trip(total_amount=NAN)],
    )

    stats_by_policy = {row[:3]: row[3:] for row in collect_rows(result_df)}
    assert len(stats_by_policy) == 27
    assert stats_by_policy[50, 3, 60] == (2, 4, 20.0, 26.75)
    assert [
        stats_by_policy[limits][0]
        for limits in [(200, 3, 60), (50, 24, 60), (50, 3, 100)]
    ] == [3, 3, 3]
    assert stats_by_policy[200, 24, 100][:2] == (5, 1)


def test_finite_value_screen_counts_null_nan_infinite_and_finite_values(run):
    trips = [trip(extra=value) for value in (None, NAN, INF, -INF, -2.0, -0.0, 5.0)]

    result_df = run("finite_value_screen", taxi_trips=trips)

    stats_by_column = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert len(stats_by_column) == 11
    assert (stats_by_column["extra"], stats_by_column["mta_tax"]) == (
        (1, 1, 2, 3, 1, -2.0, 5.0),
        (7, 0, 0, 0, 0, None, None),
    )


def test_fare_rules_tag_in_order_and_skip_null_or_non_finite_operands(run):
    fee_columns = "extra mta_tax tolls_amount improvement_surcharge congestion_surcharge airport_fee".split()
    cases = {
        (10.0, 10.0, 20.004, 1.0): "",
        (10.0, 10.0, 20.006, None): "total_mismatch",
        (10.0, 10.5, 0.0, 0.0): "total_mismatch,tip_above_fare,no_passengers",
        (-5.0, 0.0, -5.0, 1.0): "",
        (10.0, INF, 1.0, NAN): "",
        (None, 3.0, 1.0, 1.0): "",
    }
    case_columns = ("fare_amount", "tip_amount", "total_amount", "passenger_count")
    trips = [
        trip(**dict(zip(case_columns, case)), **dict.fromkeys(fee_columns, 0.0))
        for case in cases
    ]

    assert collect_values(
        run("custom_rule_tagging", taxi_trips=trips), "rule_tags"
    ) == list(cases.values())


def test_using_hour_start_precipitation_changes_weather_category(run):
    trips = [
        *make_wednesday_trips(3, 2),
        *make_wednesday_trips(10),
        *make_wednesday_trips(17),
        trip("2024-01-03 09:00"),
    ]

    result_df = run(
        "precipitation_timing_impact",
        taxi_trips=trips,
        city_weather=WEDNESDAY_OBSERVATIONS,
    )

    assert_same_rows(
        result_df, [(DRY, WET, 2, 1), (UNKNOWN, DRY, 2, 2), (WET, UNKNOWN, 1, 1)]
    )


def test_demand_calendar_includes_zero_trip_hours_with_weather(run):
    result_df = run(
        "hourly_demand_calendar",
        taxi_trips=make_wednesday_trips(3, 2),
        city_weather=WEDNESDAY_OBSERVATIONS,
    )

    rows_by_hour = {row[0]: row[1:] for row in collect_rows(result_df)}
    assert (len(rows_by_hour), min(rows_by_hour), max(rows_by_hour)) == (
        744,
        utc("2024-01-01 05:00"),
        utc("2024-02-01 04:00"),
    )
    assert rows_by_hour[utc("2024-01-03 13:00")] == (3, 8, 2, 42.0, 4.0, 0.1, WET)
    assert rows_by_hour[utc("2024-01-03 14:00")] == (3, 9, 0, 0.0, 5.0, None, UNKNOWN)


def test_demand_rates_include_zero_trip_hours_and_exclude_unknown_weather(run):
    trips = [
        *make_wednesday_trips(3, 3),
        *make_wednesday_trips(10),
        *make_wednesday_trips(24, 9),
    ]

    result_df = run(
        "wet_dry_demand_rates", taxi_trips=trips, city_weather=WEDNESDAY_OBSERVATIONS
    )

    rates_by_slot = {row[:2]: row[2:] for row in collect_rows(result_df)}
    assert len(rates_by_slot) == 168
    assert (rates_by_slot[3, 8], rates_by_slot[3, 7]) == (
        (1, 2, 3.0, 0.5, 6.0),
        (0, 1, None, 0.0, None),
    )


def test_precipitation_lift_uses_zone_dry_rate_as_baseline(run):
    other_zone_trips = [
        *make_wednesday_trips(3, pu_location_id=8),
        *make_wednesday_trips(24, pu_location_id=9),
    ]
    trips = [
        *make_wednesday_trips(3, 3),
        *make_wednesday_trips(10),
        *other_zone_trips,
        *make_wednesday_trips(3, pu_location_id=None),
    ]

    result_df = run(
        "zone_precipitation_lift", taxi_trips=trips, city_weather=WEDNESDAY_OBSERVATIONS
    )

    assert_same_rows(
        result_df, [(7, 3, 0.5, 6.0), (8, 1, 0.0, None), (9, 0, 0.0, None)]
    )


def test_zone_ranking_breaks_ties_by_id_and_computes_shares_before_top_n_filter(run):
    trips = [trip(pu_location_id=zone) for zone in (9, 9, 6, 5, 4, 3, 2, 1, None)]

    result_df = run(
        "zone_peak_ranking",
        taxi_trips=trips,
        taxi_zones=[(9, "new_york", None, "Harbour", None, None)],
    )

    tied_rows = [(3, 8, zone + 1, zone, None, 1, 1 / 8) for zone in (1, 2, 3, 4)]
    assert_same_rows(result_df, [(3, 8, 1, 9, "Harbour", 2, 2 / 8), *tied_rows])


def test_cumulative_net_flow_resets_at_midnight(run):
    trips = [
        trip("2024-01-31 22:10", do_location_id=None),
        trip("2024-01-31 23:45", do_location_id=7),
        trip("2024-01-31 23:44:59", pu_location_id=None, do_location_id=7),
    ]

    result_df = run("zone_hourly_net_flow", taxi_trips=trips)

    flows = {
        "2024-01-31 22:00": (1, 0, -1, -1),
        "2024-01-31 23:00": (1, 1, 0, -1),
        "2024-02-01": (0, 1, 1, 1),
    }
    assert_same_rows(
        result_df, [(7, wall(hour), *flow) for hour, flow in flows.items()]
    )


def test_route_slowdown_uses_interpolated_median_per_direction(run):
    durations_by_day = {3: [600, 700, 701, 5000], 10: [300, 300, 900], 24: [4000]}
    trips = [
        row
        for day, durations in durations_by_day.items()
        for seconds in durations
        for row in make_wednesday_trips(day, seconds=seconds)
    ]
    return_trip = make_wednesday_trips(3, pu_location_id=9, do_location_id=7)

    result_df = run(
        "route_weather_slowdown",
        taxi_trips=trips + return_trip,
        city_weather=WEDNESDAY_OBSERVATIONS,
    )

    assert_same_rows(result_df, [(7, 9, 4, 3, 700.5, 300.0, 700.5 / 300)])


def test_zone_uses_nearest_complete_series_and_breaks_ties_by_name(run):
    wet, dry = (
        make_hourly_lines("2024-01-01 05:00", 745, amount) for amount in (0.2, 0.0)
    )
    series = {
        "b": (dry, "41,-74"),
        "a": (wet, "41,-74"),
        "gappy": (dry[1:], "40.7,-74"),
        "far": (dry, "0,100"),
    }
    exports = [
        make_export_row(f"{name}.csv", lines, name, at=coords)
        for name, (lines, coords) in series.items()
    ]
    zones = [
        (n, "new_york", None, None, *coords)
        for n, coords in enumerate([(40.7, -74.0), (1.0, 99.0), (None, None)])
    ]
    trips = [trip(pu_location_id=zone) for zone in (0, 0, 1, 2, None)]

    result_df = run(
        "nearest_weather_summary",
        taxi_trips=trips,
        taxi_zones=zones,
        weather_files=exports,
    )

    expected = [
        (0, WET, "a", 2),
        (1, DRY, "far", 1),
        (2, UNKNOWN, None, 1),
        (None, UNKNOWN, None, 1),
    ]
    assert_same_rows(result_df.drop("average_total_amount"), expected)


def test_delay_percentiles_use_nearest_rank_and_exclude_redeliveries_and_negative_delays(
    run,
):
    events = [
        make_event(n, "position", ingested_at=NOON + timedelta(seconds=n))
        for n in range(-1, 21)
    ]
    events.append(make_event(99, "position", event_id=0, ingested_at=utc("2024-01-11")))

    result_df = (
        run("ingestion_delay_monitor", fleet_events=events)
        .sort("ingest_date")
        .drop("city", "ingest_date")
    )

    assert collect_rows(result_df) == [
        (22, 0, 1, 10, 19, 20),
        (1, 1, 0, None, None, None),
    ]


def test_ack_exactly_at_expiry_is_on_time(run):
    commands = [(n, 1, None, "hold", None, NOON, after(10)) for n in range(6)]
    events = [
        make_event(n, "command_ack", minute, command_id=n)
        for n, minute in enumerate([0, 10, 10.001, -0.001])
    ]
    events += [
        make_event(4, "command_ack", command_id=4, vehicle_id=2),
        make_event(5, "position"),
    ]
    events += [
        make_event(6, "command_ack", command_id=5, event_id=5),
        make_event(7, "command_ack", 5, command_id=0),
    ]

    result_df = run("command_ack_rates", vehicle_commands=commands, fleet_events=events)

    assert_same_rows(result_df, [(None, NOON.date(), 6, 2, 1, 3, 2 / 6, 300.0)])


def test_supply_demand_counts_distinct_vehicles_and_trips_per_zone_and_hour(run):
    positions = [
        (1, 0, 7, True),
        (1, 59.999, 7, True),
        (1, 30, 8, True),
        (2, 0, 7, True),
        (4, 0, None, True),
    ]
    events = [
        make_event(
            n, "position", minute, vehicle_id=vehicle, zone_id=zone, available=available
        )
        for n, (vehicle, minute, zone, available) in enumerate(
            [*positions, (3, 0, 7, None)]
        )
    ]
    starts = [(0, 1), (5, 1), (5, None), (60, 2)]
    events += [
        make_event(10 + n, "trip_started", minute, zone_id=7, trip_id=trip_id)
        for n, (minute, trip_id) in enumerate(starts)
    ]

    result_df = run("zone_supply_demand", fleet_events=events)

    assert_same_rows(
        result_df,
        [(7, NOON, 2, 1, 0.5), (8, NOON, 1, 0, 0.0), (7, after(60), 0, 1, None)],
    )


def test_track_requires_two_gps_fixes_and_ratio_requires_nonzero_distance(run):
    latitudes_by_trip = {
        1: [40.0, 41.0, 40.0],
        2: [40.0, 40.0],
        3: [40.0, 90.001],
        4: [],
    }
    gps_fixes = [
        (trip_id, latitude)
        for trip_id, latitudes in latitudes_by_trip.items()
        for latitude in latitudes
    ]
    events = [
        make_event(10 + n, "position", trip_id=t, latitude=lat, longitude=0.0)
        for n, (t, lat) in enumerate(gps_fixes)
    ]

    result_df = run(
        "meter_versus_track",
        fleet_events=events
        + [record(trip_id, trip_id) for trip_id in latitudes_by_trip],
    )

    miles = 2 * 69.09409
    expected = [
        (1, 3, miles, 4 / miles),
        (2, 2, 0.0, None),
        (3, 1, None, None),
        (4, 0, None, None),
    ]
    assert_same_rows(
        result_df.drop("vehicle_id", "trip_distance"), expected, within=1e-6
    )


def test_reconciliation_uses_latest_receipt_version(run):
    events = [
        *(record(trip_id, trip_id) for trip_id in range(1, 6)),
        record(6, 6, trip_distance=0.0),
    ]
    versions = [
        (1, 1, 9.0, None),
        (1, 2, 20.004, NOON),
        (2, 1, 20.006, None),
        (3, 1, 20.0, None),
        (4, 1, None, NOON),
    ]
    versions += [(6, 1, 20.0, NOON), (7, 1, 20.0, None)]
    receipts = [
        (n, *key, None, amount, NOON, delivered_at)
        for n, (*key, amount, delivered_at) in enumerate(versions)
    ]

    result_df = run("receipt_reconciliation", fleet_events=events, receipts=receipts)

    assert collect_rows(result_df.sort("trip_id")) == [
        (2, "amount_differs", 20.0, 1, 20.006),
        (3, "undelivered", 20.0, 1, 20.0),
        (4, "amount_differs", 20.0, 1, None),
        (5, "missing_receipt", 20.0, None, None),
        (6, "no_valid_trip", None, 1, 20.0),
        (7, "no_valid_trip", None, 1, 20.0),
    ]
