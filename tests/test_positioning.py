"""Test vehicle-to-zone assignments and the invariants of positioning commands."""

from datetime import timedelta

import pytest

from rainfare.fleet.positioning import (
    PositioningPolicy,
    plan_commands,
    extract_positioning_signals,
)
from rainfare.sources.catalog import read_table
from rainfare.streaming.decisions import VehiclePositioning
from rainfare.streaming.queries import vehicle_positioning_commands
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    make_event,
    make_df,
    make_observation,
    collect_rows,
)

POLICY = PositioningPolicy(history_days=1, pickups_per_vehicle_hour=1, wet_uplift=2)
QUIET, NEARBY, FAR = 1, 2, 3
ZONES = [
    (QUIET, "new_york", "north", "quiet", 40.80, -74.0),
    (NEARBY, "new_york", "north", "nearby", 40.79, -74.0),
    (FAR, "new_york", "south", "far", 40.70, -74.0),
    (4, "velmora", "north", "abroad", 34.0, -118.0),
]


def make_previous_day_pickups(zone_id: int, count: int) -> list[dict]:
    event_ids = range(100 * zone_id, 100 * zone_id + count)
    return [
        make_event(
            n, "trip_started", 20 - 24 * 60, vehicle_id=99, trip_id=n, zone_id=zone_id
        )
        for n in event_ids
    ]


def make_available_vehicle_event(
    vehicle_id: int, zone_id: int = QUIET, **overrides
) -> dict:
    position = make_event(
        vehicle_id,
        "position",
        5,
        vehicle_id=vehicle_id,
        zone_id=zone_id,
        latitude=40.8,
        longitude=-74.0,
    )
    return {**position, "available": True, **overrides}


def moves(spark, events, weather=(), commands=()) -> list[tuple]:
    signals_df = extract_positioning_signals(
        make_df(spark, "fleet_events", events), POLICY
    )
    tables = {
        "taxi_zones": ZONES,
        "city_weather": weather,
        "vehicle_commands": commands,
    }
    planned_df = plan_commands(
        signals_df,
        signals_df,
        *(make_df(spark, name, rows) for name, rows in tables.items()),
        POLICY
    )
    return sorted(collect_rows(planned_df, "vehicle_id", "target_zone_id"))


def test_assignments_prefer_same_district_and_stay_within_city(spark):
    demand = (
        make_previous_day_pickups(NEARBY, 1)
        + make_previous_day_pickups(FAR, 2)
        + make_previous_day_pickups(4, 9)
    )

    assert moves(
        spark,
        [
            *demand,
            make_available_vehicle_event(1),
            make_available_vehicle_event(2),
            make_available_vehicle_event(3),
            make_available_vehicle_event(4, FAR),
        ],
    ) == [(1, NEARBY), (2, FAR)]


def test_only_already_observed_rain_increases_expected_demand(spark):
    events = [
        *make_previous_day_pickups(NEARBY, 1),
        make_available_vehicle_event(1),
        make_available_vehicle_event(2),
        make_available_vehicle_event(3),
    ]

    assert moves(
        spark, events, [make_observation("2024-01-10 13:00", precipitation=2.0)]
    ) == [(1, NEARBY)]
    assert moves(
        spark, events, [make_observation("2024-01-10 12:00", precipitation=2.0)]
    ) == [(1, NEARBY), (2, NEARBY)]


def test_repositions_only_vehicles_known_to_be_available(spark):
    events = [
        *make_previous_day_pickups(NEARBY, 9),
        make_available_vehicle_event(1, available=None),
        make_available_vehicle_event(2, event_time=after(-120)),
        make_available_vehicle_event(3),
        make_event(30, "trip_started", 6, vehicle_id=3, trip_id=30, zone_id=QUIET),
        make_available_vehicle_event(4),
        make_available_vehicle_event(5),
    ]
    hold_command = (1, 4, "new_york", "hold", None, NOON, after(30))

    assert moves(spark, events, commands=[hold_command]) == [(5, NEARBY)]


@pytest.fixture(scope="module")
def commands(spark, tables):
    return vehicle_positioning_commands(spark, tables.folder)


def test_commands_are_unique_expire_and_target_another_zone_in_same_city(
    commands, tables
):
    city_by_zone = dict(tables.rows("SELECT zone_id, city FROM taxi_zones"))

    command_rows = commands.toArrow().to_pylist()

    assert (
        len({command["command_id"] for command in command_rows})
        == len(command_rows)
        > 0
    )
    for command in command_rows:
        assert command["expires_at"] - command["issued_at"] == timedelta(minutes=10)
        assert command["from_zone_id"] != command["target_zone_id"]
        assert (
            city_by_zone[command["from_zone_id"]]
            == city_by_zone[command["target_zone_id"]]
            == command["city"]
        )
        assert command["unmet_pickups"] > 0


def test_streaming_commands_match_batch_results(spark, commands, tables):
    signals_df = extract_positioning_signals(
        read_table(spark, tables.folder, "fleet_events")
    )
    static_dfs = (
        read_table(spark, tables.folder, table)
        for table in VehiclePositioning.static_tables
    )

    assert_same_rows(commands, plan_commands(signals_df, signals_df, *static_dfs))


@pytest.fixture
def job(spark, tmp_path) -> VehiclePositioning:
    tables = {"taxi_zones": ZONES, "city_weather": [], "vehicle_commands": []}
    return VehiclePositioning(
        spark,
        str(tmp_path / "job"),
        *(make_df(spark, *table) for table in tables.items()),
        POLICY
    )


def test_ticks_close_per_city_and_late_signals_are_stored_separately(
    spark, job, tmp_path
):
    def process_events(*events):
        make_df(spark, "fleet_events", list(events)).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        job.start(str(tmp_path / "inbox")).awaitTermination()
        return collect_rows(job.result(), "vehicle_id", "target_zone_id", "issued_at")

    def make_position_event(event_id, minute, zone_id):
        return make_event(event_id, "position", minute, vehicle_id=50, zone_id=zone_id)

    assert (
        process_events(
            *make_previous_day_pickups(NEARBY, 5),
            make_position_event(10, 600, 4),
            make_position_event(11, 15.99, QUIET)
        )
        == []
    )
    assert process_events(
        make_available_vehicle_event(1), make_position_event(12, 16, QUIET)
    ) == [(1, NEARBY, after(15))]
    assert process_events(make_available_vehicle_event(2)) == [(1, NEARBY, after(15))]
    assert collect_rows(job.late_signals.read(), "vehicle_id") == [(2,)]


def test_replay_handles_out_of_order_files_and_plans_final_tick(spark, job, tmp_path):
    last_event = make_available_vehicle_event(
        2, event_time=after(40), ingested_at=after(40)
    )
    for rows in (
        [last_event],
        [make_available_vehicle_event(1)],
        make_previous_day_pickups(NEARBY, 1),
    ):
        make_df(spark, "fleet_events", rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "archive")
        )

    job.replay(str(tmp_path / "archive"), batches=3)

    assert job.late_signals.batches() == [0, 1, 2]
    assert_same_rows(
        job.result().select("vehicle_id", "issued_at"), [(1, after(15)), (2, after(45))]
    )
