"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from rainfare import Period
from rainfare.registry import named_queries
from rainfare.session import scoped_settings
from rainfare.weather.calendar import build_hourly_lookup, period_hours
from tests.support import executed_plan


@pytest.fixture
def plan_of(spark, small):
    """Yield a function that returns a named query's executed plan with automatic broadcast joins disabled."""
    with scoped_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 999,
        },
    ):
        yield lambda name: executed_plan(named_queries()[name](spark, small.folder))


def find_trip_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "taxi_trips" in line
    ]


@pytest.mark.parametrize(
    "name", ["trip_validation", "trips_accepted_all_sources", "custom_rule_tagging"]
)
def test_validation_avoids_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


def test_each_timestamp_string_is_parsed_once_across_rules(plan_of):
    assert plan_of("trip_validation_custom_policy").count("RLIKE") == 2


@pytest.mark.parametrize("name", ["weather_summary", "trips_out_of_period"])
def test_period_filter_is_pushed_down_to_scan(plan_of, name):
    [scan] = find_trip_scans(plan_of(name))

    assert re.search(r"PushedFilters: .*LessThan\w*\(tpep_pickup_datetime", scan)


def test_weather_summary_prunes_to_five_columns_and_uses_broadcast_join(plan_of):
    plan = plan_of("weather_summary")

    [scan] = find_trip_scans(plan)
    assert scan.partition("ReadSchema")[2].count(",") == 4
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1


def test_exact_medians_scan_trips_once(plan_of):
    assert len(find_trip_scans(plan_of("route_weather_slowdown"))) == 1


def test_service_objectives_deduplicate_events_once(plan_of):
    plan = plan_of("service_objective_alerts")

    assert "fleet_events" not in plan and "delivery_id" not in plan
    assert len(set(re.findall(r"step-\w+", plan))) == 1


def test_hourly_lookup_omits_broadcast_hint_for_very_long_period(spark):
    hours_df = period_hours(spark, Period())

    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = executed_plan(
            hours_df.join(
                build_hourly_lookup(hours_df, Period("1900-01-01")),
                "pickup_hour",
                "left",
            )
        )

    assert "Broadcast" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "policy_sensitivity",
        "weather_calendar_gaps",
        "zone_precipitation_lift",
        "receipt_backlog",
        "ingestion_delay_monitor",
        "vehicle_offline_periods",
    ],
)
def test_grid_range_and_sequence_queries_avoid_cross_joins_and_single_partition_stages(
    plan_of, name
):
    assert not re.search("CartesianProduct|NestedLoop|SinglePartition", plan_of(name))
