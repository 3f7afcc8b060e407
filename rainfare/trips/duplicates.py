"""Near-duplicate detection for trip sources that have no trip ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.clock import MICROS_PER_SECOND
from rainfare.operators.proximity import cluster_grid_cells
from rainfare.policy import DEFAULT_PERIOD, Period

# A re-sent record matches exactly on these columns, although its timestamps may drift.
MATCH_KEY_COLUMNS = ("vendor_id", "pu_location_id", "do_location_id", "trip_distance")


def find_duplicate_clusters(
    trips: DataFrame, period: Period = DEFAULT_PERIOD, tolerance_seconds: int = 60
) -> DataFrame:
    """Return one row per cluster of two or more accepted trips that match directly or transitively.

    Records match if their match keys are equal and their pickup and dropoff times each differ by at most the tolerance.
    """

    def to_local_time(micros: Column) -> Column:
        return period.clock.wall_clock(F.timestamp_micros(micros))

    points = trips.withColumns(
        {"x": F.unix_micros("pickup_time"), "y": F.unix_micros("dropoff_time")}
    )
    return (
        cluster_grid_cells(
            points,
            MATCH_KEY_COLUMNS,
            tolerance_seconds * MICROS_PER_SECOND,
            amount=F.max("total_amount"),
        )
        .groupBy("cluster", *MATCH_KEY_COLUMNS)
        .agg(
            to_local_time(F.min("min_x")).alias("first_pickup"),
            to_local_time(F.max("max_x")).alias("last_pickup"),
            to_local_time(F.max("max_y")).alias("last_dropoff"),
            F.sum("points").alias("record_count"),
            F.max("amount").alias("highest_amount"),
        )
        .filter("record_count > 1")
        .drop("cluster")
    )
