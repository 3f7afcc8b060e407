"""Hourly calendar table and zero-based hour indexes for a period."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.policy import Period

# Twenty years of hourly rows, or a lookup table of about 10 MB.
MAX_BROADCAST_HOURS = 175_320


def hour_start(hour_index: Column, period: Period) -> Column:
    """Convert a zero-based hour index within the period to that hour's start timestamp."""
    return F.timestamp_seconds(
        hour_index.cast("long") * clock.HOUR + int(period.start.timestamp())
    )


def hour_number(timestamp: Column | str, period: Period) -> Column:
    """Return the timestamp's hour index, or null unless it is an hour boundary within the period (end inclusive)."""
    hours = clock.seconds_between(F.lit(period.start), timestamp) / clock.HOUR
    return F.when(
        hours.between(0, period.hours) & (hours == F.floor(hours)), hours.cast("int")
    )


def period_hours(spark: SparkSession, period: Period) -> DataFrame:
    """Generate one row per hour of the period: ``pickup_hour`` with its local ``weekday`` and ``hour_of_day``."""
    hours = spark.range(period.hours, numPartitions=1).select(
        hour_start(F.col("id"), period).alias("pickup_hour")
    )
    return hours.withColumns(period.clock.week_slot("pickup_hour"))


def build_hourly_lookup(hourly_df: DataFrame, period: Period) -> DataFrame:
    """Filter a table with one row per ``pickup_hour`` to the period, for use as a join lookup.

    The period bounds the row count, so short periods get a broadcast hint. Otherwise Spark picks the join strategy.
    """
    lookup = hourly_df.filter(period.contains("pickup_hour"))
    return F.broadcast(lookup) if period.hours <= MAX_BROADCAST_HOURS else lookup
