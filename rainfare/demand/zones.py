"""Pickup, drop-off and zone graph metrics for accepted trips.

Trips are first aggregated by zone, time slot or route, so later steps scale with the number of zones, not trips.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.operators.graphs import shortest_paths, stationary_distribution
from rainfare.operators.ranks import exact_median
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sinks.workspace import materialize, materialize_with_metrics

# Median durations are multiples of half a microsecond. Summing them as integer ticks avoids floating-point error.
_TICKS_PER_SECOND = 2 * clock.MICROS_PER_SECOND


def rank_busiest_zones(
    trips: DataFrame, zones: DataFrame, top_n: int = 5, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the ``top_n`` pickup zones for each weekday and hour, with their share of that time slot's trips."""
    slot_window = Window.partitionBy("weekday", "hour_of_day")
    zone_names = zones.selectExpr("zone_id AS pu_location_id", "zone_name")
    return (
        trips.filter("pu_location_id IS NOT NULL")
        .withColumns(period.clock.week_slot("pickup_time"))
        .groupBy("weekday", "hour_of_day", "pu_location_id")
        .agg(F.count("*").alias("trip_count"))
        .withColumn(
            "share", F.col("trip_count") / F.sum("trip_count").over(slot_window)
        )
        .withColumn(
            "zone_rank",
            F.row_number().over(
                slot_window.orderBy(F.desc("trip_count"), "pu_location_id")
            ),
        )
        .filter(F.col("zone_rank") <= top_n)
        .join(zone_names, "pu_location_id", "left")
        .select(
            "weekday",
            "hour_of_day",
            "zone_rank",
            "pu_location_id",
            "zone_name",
            "trip_count",
            "share",
        )
    )


def compute_hourly_net_flow(
    trips: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count pickups and drop-offs per zone and local hour, with cumulative net inflow since midnight."""
    endpoints = trips.selectExpr(
        "stack(2, pu_location_id, pickup_time, -1, do_location_id, dropoff_time, 1) AS (zone_id, instant, inflow)"
    )
    local_hour = period.clock.wall_clock_hour("instant")
    day_window = Window.partitionBy(
        "zone_id", F.col("local_hour").cast("date")
    ).orderBy("local_hour")
    return (
        endpoints.filter("zone_id IS NOT NULL")
        .groupBy("zone_id", local_hour.alias("local_hour"))
        .agg(
            F.expr("count_if(inflow < 0) AS pickups"),
            F.expr("count_if(inflow > 0) AS dropoffs"),
            F.sum("inflow").alias("net_inflow"),
        )
        .withColumn("day_balance", F.sum("net_inflow").over(day_window))
    )


def compute_stationary_shares(
    trips: DataFrame, damping_factor: float = 0.85
) -> DataFrame:
    """Compute each zone's stationary share of vehicles (PageRank over trip flows) and its share of pickups."""
    edges, metrics = materialize_with_metrics(
        _extract_routes(trips)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight")),
        trips=F.sum("weight"),
    )
    pickup_shares = edges.groupBy(F.col("source").alias("zone_id")).agg(
        (F.sum("weight") / F.lit(metrics.trips)).alias("pickup_share")
    )
    stationary_shares = stationary_distribution(edges, damping_factor).toDF(
        "zone_id", "long_run_share"
    )
    return stationary_shares.join(pickup_shares, "zone_id", "left").fillna(
        0, ["pickup_share"]
    )


def compute_shortest_travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute shortest travel times between all connected zones, using median trip durations as edge weights."""
    medians = exact_median(
        _extract_routes(trips).filter("source != target"),
        ["source", "target"],
        "trip_duration_seconds",
    )
    edges = materialize(
        medians.filter(F.col("value_count") >= min_trips).select(
            "source",
            "target",
            F.rint(F.col("median") * _TICKS_PER_SECOND).cast("long").alias("direct"),
        )
    )
    return (
        shortest_paths(edges.withColumnRenamed("direct", "cost"))
        .join(edges, ["source", "target"], "left")
        .select(
            F.col("source").alias("from_zone_id"),
            F.col("target").alias("to_zone_id"),
            (F.col("cost") / _TICKS_PER_SECOND).alias("travel_seconds"),
            (F.col("direct") / _TICKS_PER_SECOND).alias("direct_seconds"),
        )
    )


def _extract_routes(trips: DataFrame) -> DataFrame:
    routes = trips.withColumnsRenamed(
        {"pu_location_id": "source", "do_location_id": "target"}
    )
    return routes.filter("source IS NOT NULL AND target IS NOT NULL")
