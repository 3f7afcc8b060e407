"""Repositioning commands that send surplus vehicles to zones where forecast demand exceeds supply.

Planning runs at fixed *ticks* of ingestion time, using only the data ingested before each tick:

1. Forecast each zone's pickups as the mean for the same hour on previous days, with an uplift in wet weather.
2. Convert the forecast to a target number of available vehicles. Vehicles above the target are surplus, and each
   vehicle short of the target is one vacancy.
3. Assign surplus vehicles to the vacancies with the most unmet demand, first within their district, then within
   their city. Both sides are ranked and matched by rank, which avoids a cross join of vehicles and zones.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import has_event_type
from rainfare.functions import clock
from rainfare.functions.geo import great_circle_miles, is_valid_fix, is_valid_coordinate
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import top_row_per_key, prefer_lowest
from rainfare.operators.rules import filter_passing
from rainfare.weather.validation import MEASUREMENT_RULES

_PLAN_KEYS = ["issued_at", "city"]
_ZONE_TICK_KEYS = ["issued_at", "zone_id"]


@dataclass(frozen=True)
class PositioningPolicy:
    """Settings for the planning interval, allowed lateness, command expiry, demand forecast and vehicle capacity."""

    tick_seconds: int = 15 * clock.MINUTE
    allowed_delay_seconds: int = clock.MINUTE
    valid_seconds: int = 10 * clock.MINUTE
    history_days: int = 7
    wet_uplift: float = 1.2
    pickups_per_vehicle_hour: float = 2.0

    def __post_init__(self) -> None:
        if self.tick_seconds <= 0 or clock.HOUR % self.tick_seconds:
            raise ValueError(f"tick_seconds must divide an hour: {self.tick_seconds}")
        if not 0 < self.valid_seconds <= self.tick_seconds:
            raise ValueError("valid_seconds must be positive and end by the next tick")

    def next_tick(self, timestamp_col: Column | str) -> Column:
        """Return the first tick strictly after the timestamp."""
        return clock.add_seconds(
            clock.floor_utc(timestamp_col, self.tick_seconds), self.tick_seconds
        )

    def first_tick_from(self, timestamp_col: str) -> Column:
        """Return the first tick at or after the timestamp."""
        return self.next_tick(F.timestamp_micros(F.unix_micros(timestamp_col) - 1))

    def ticks_of_hour_from(self, timestamp_col: str) -> Column:
        """Return an array of the ticks in the hour starting at the timestamp."""
        first_tick = self.first_tick_from(timestamp_col)
        return F.array(
            *(
                clock.add_seconds(first_tick, offset)
                for offset in range(0, clock.HOUR, self.tick_seconds)
            )
        )


DEFAULT_POSITIONING_POLICY = PositioningPolicy()

SIGNAL_COLUMNS = (
    "delivery_id",
    "event_id",
    "vehicle_id",
    "event_type",
    "event_time",
    "ingested_at",
    "trip_id",
    "zone_id",
    "latitude",
    "longitude",
    "available",
)


def extract_positioning_signals(
    deliveries: DataFrame,
    policy: PositioningPolicy = DEFAULT_POSITIONING_POLICY,
    *extra_cols: str,
) -> DataFrame:
    """Select position and trip start events and add ``tick``, the first tick after ingestion in epoch seconds."""
    signals = deliveries.filter(has_event_type("position", "trip_started")).select(
        *SIGNAL_COLUMNS, *extra_cols
    )
    return signals.withColumn("tick", F.unix_seconds(policy.next_tick("ingested_at")))


def plan_commands(
    current_signals: DataFrame,
    history: DataFrame,
    zones: DataFrame,
    city_weather: DataFrame,
    other_commands: DataFrame,
    policy: PositioningPolicy = DEFAULT_POSITIONING_POLICY,
) -> DataFrame:
    """Generate commands for every tick in ``current_signals``. ``history`` holds the signals from previous days.

    A vehicle gets at most one command per tick, and none while it has an active command in ``other_commands``.
    ``command_id`` is derived from the vehicle and tick, so vehicles can deduplicate resent commands.
    """
    valid_zones = zones.filter(is_valid_coordinate()).selectExpr(
        "zone_id", "city", "district", "struct(latitude, longitude) AS centre"
    )
    supply = _find_available_vehicles(current_signals, other_commands, policy).join(
        valid_zones, "zone_id"
    )
    demand = _forecast_pickups(history, valid_zones, city_weather, policy).join(
        supply, _PLAN_KEYS, "left_semi"
    )
    matched = _match_vehicles_to_demand(
        _compute_surplus_and_deficit(supply, demand, policy)
    )
    return matched.select(
        F.concat_ws(
            "-", F.lit("reposition"), "vehicle_id", F.unix_seconds("issued_at")
        ).alias("command_id"),
        "vehicle_id",
        "city",
        F.lit("reposition").alias("command_type"),
        "from_zone_id",
        "target_zone_id",
        "issued_at",
        clock.add_seconds("issued_at", policy.valid_seconds).alias("expires_at"),
        "unmet_pickups",
        great_circle_miles(
            "latitude", "longitude", "target.latitude", "target.longitude"
        ).alias("miles"),
    )


def _find_available_vehicles(
    signals: DataFrame, other_commands: DataFrame, policy: PositioningPolicy
) -> DataFrame:
    """Return vehicles whose latest signal since the previous tick is a valid position marked as available."""
    recent = signals.withColumn("issued_at", F.timestamp_seconds("tick")).filter(
        F.col("event_time").between(
            clock.add_seconds("issued_at", -policy.tick_seconds), F.col("ingested_at")
        )
    )
    latest = top_row_per_key(
        recent,
        ["issued_at", "vehicle_id"],
        ["event_time", "event_id", prefer_lowest("delivery_id")],
    )
    # Pre-aggregate commands to one row per vehicle and tick before the join.
    start_tick = policy.first_tick_from("issued_at")
    command_intervals = (
        other_commands.groupBy("vehicle_id", start_tick)
        .agg(F.max("expires_at"))
        .toDF("ordered", "since", "until")
    )
    return (
        latest.filter(has_event_type("position") & F.col("available") & is_valid_fix())
        .join(
            command_intervals,
            F.expr("vehicle_id = ordered AND since <= issued_at AND issued_at < until"),
            "left_anti",
        )
        .select(*_ZONE_TICK_KEYS, "vehicle_id", "latitude", "longitude")
    )


def _forecast_pickups(
    history: DataFrame,
    zones: DataFrame,
    city_weather: DataFrame,
    policy: PositioningPolicy,
) -> DataFrame:
    """Forecast ``expected`` hourly pickups per zone and tick from trip starts ingested before the tick's hour."""
    hourly_pickups = (
        history.filter(has_event_type("trip_started") & F.isnotnull("trip_id"))
        .groupBy(
            "zone_id",
            clock.floor_utc("event_time", clock.HOUR).alias("started_hour"),
            "trip_id",
        )
        .agg(clock.floor_utc(F.min("ingested_at"), clock.HOUR).alias("known_hour"))
        .groupBy("zone_id", "started_hour", "known_hour")
        .count()
    )
    forecast_hours = [
        clock.add_seconds("started_hour", days * clock.DAY)
        for days in range(1, policy.history_days + 1)
    ]
    wet_ticks = (
        filter_passing(city_weather, MEASUREMENT_RULES)
        .filter("precipitation > 0")
        .select(
            "city",
            F.explode(policy.ticks_of_hour_from("observed_at")).alias("issued_at"),
        )
        .distinct()
        .withColumn("uplift", F.lit(policy.wet_uplift))
    )
    return (
        hourly_pickups.withColumn("hour", F.explode(F.array(*forecast_hours)))
        .filter("known_hour < hour")
        .groupBy("zone_id", "hour")
        .agg((F.sum("count") / policy.history_days).alias("usual"))
        .withColumn("issued_at", F.explode(policy.ticks_of_hour_from("hour")))
        .join(zones, "zone_id")
        .join(wet_ticks, _PLAN_KEYS, "left")
        .selectExpr(
            "issued_at", *zones.columns, "usual * coalesce(uplift, 1) AS expected"
        )
    )


def _compute_surplus_and_deficit(
    supply: DataFrame, demand: DataFrame, policy: PositioningPolicy
) -> DataFrame:
    """Return one row per surplus vehicle or vacancy. Vacancies have ``unmet_pickups`` and a null ``vehicle_id``."""
    zone_window = Window.partitionBy(*_ZONE_TICK_KEYS)
    capacity = policy.pickups_per_vehicle_hour
    supply_and_demand = union_by_name(supply, demand).withColumns(
        {
            "wanted": F.coalesce(
                F.ceil(F.max("expected").over(zone_window) / capacity), F.lit(0)
            ),
            "present": F.count("vehicle_id").over(zone_window),
            "number": F.row_number().over(
                zone_window.orderBy(F.asc_nulls_last("vehicle_id"))
            ),
        }
    )
    return (
        supply_and_demand.filter(
            "IF(vehicle_id IS NULL, present < wanted, number > wanted)"
        )
        .withColumn(
            "served_by",
            F.explode_outer(
                F.expr("IF(vehicle_id IS NULL, sequence(present, wanted - 1), NULL)")
            ),
        )
        .withColumn("unmet_pickups", F.col("expected") - capacity * F.col("served_by"))
    )


def _match_vehicles_to_demand(candidates: DataFrame) -> DataFrame:
    """Match surplus vehicles to vacancies by rank within each district, then match the remainder within each city."""
    is_vehicle = F.isnotnull("vehicle_id")
    sort_order = [F.desc("unmet_pickups"), "vehicle_id", "zone_id"]
    district_window = Window.partitionBy(*_PLAN_KEYS, "district")
    district_rank = F.row_number().over(
        Window.partitionBy(*_PLAN_KEYS, "district", is_vehicle).orderBy(*sort_order)
    )
    district_pair_count = F.least(
        F.count_if(is_vehicle).over(district_window),
        F.count_if(~is_vehicle).over(district_window),
    )
    match_keys = [*_PLAN_KEYS, "nearby", "district"]
    return (
        candidates.withColumn("nearby", district_rank <= district_pair_count)
        .withColumn("district", F.when(F.col("nearby"), F.col("district")))
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*match_keys, is_vehicle).orderBy(*sort_order)
            ),
        )
        .groupBy(*match_keys, "rank")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("vehicle_id", "latitude", "longitude", "unmet_pickups")
            ),
            F.max(F.when(is_vehicle, F.col("zone_id"))).alias("from_zone_id"),
            F.max(F.when(~is_vehicle, F.col("zone_id"))).alias("target_zone_id"),
            F.max(F.when(~is_vehicle, F.col("centre"))).alias("target"),
        )
        .filter("vehicle_id IS NOT NULL AND target_zone_id IS NOT NULL")
    )
