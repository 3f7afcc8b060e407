"""Join hourly weather to trips without dropping or duplicating any trips.

Temperature and weather code are instantaneous readings, while precipitation is the total for the preceding hour.
A pickup at 10:37 therefore takes its temperature from 10:00 and its precipitation from 11:00. Missing
observations produce nulls and are never filled with zero or with values from an adjacent hour.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.policy import DEFAULT_PERIOD, DEFAULT_POLICY, Period, TripPolicy
from rainfare.trips.validation import accepted_trips
from rainfare.weather.calendar import build_hourly_lookup, period_hours
from rainfare.weather.gates import require_unique_hours

# Weather categories for a pickup hour.
WET = "Precipitation"
DRY = "No precipitation"
UNKNOWN = "Unknown"

INSTANTANEOUS_COLUMNS = ("temperature_2m", "weather_code")


def weather_category(precipitation: str = "precipitation") -> Column:
    """Classify precipitation as wet if positive and dry otherwise. Null is classified as unknown, never as dry."""
    amount = F.col(precipitation)
    return F.when(amount > 0, WET).when(amount <= 0, DRY).otherwise(UNKNOWN)


def weather_by_pickup_hour(
    observations: DataFrame,
    keys: Sequence[str] = (),
    at_stamp: Sequence[str] = INSTANTANEOUS_COLUMNS,
) -> DataFrame:
    """Aggregate weather to one row per location (``keys``) and pickup hour, so that trips need only one join.

    Each observation contributes to two hours. The hour starting at its timestamp gets the ``at_stamp`` columns
    present in the input, and the hour ending at its timestamp gets its precipitation.
    """
    pickup_hours = F.array("observed_at", clock.add_seconds("observed_at", -clock.HOUR))
    is_hour_start = F.expr("pickup_hour = observed_at")
    return (
        observations.withColumn("pickup_hour", F.explode(pickup_hours))
        .groupBy(*keys, "pickup_hour")
        .agg(
            *(
                F.max(F.when(is_hour_start, F.col(name))).alias(name)
                for name in at_stamp
                if name in observations.columns
            ),
            F.expr(
                "max(pickup_hour) FILTER (WHERE pickup_hour < observed_at) AS precipitation_interval_start"
            ),
            F.expr(
                "max(precipitation) FILTER (WHERE pickup_hour < observed_at) AS precipitation"
            ),
        )
    )


def with_pickup_hour(trips: DataFrame, period: Period = DEFAULT_PERIOD) -> DataFrame:
    """Add ``pickup_hour``, the pickup time truncated to the hour in the period's time zone."""
    return trips.withColumn("pickup_hour", period.clock.hour_start("pickup_time"))


def join_weather(
    df: DataFrame, hourly_weather: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Left join ``weather_by_pickup_hour`` output on ``keys`` and ``pickup_hour``, and add the weather category."""
    return df.join(hourly_weather, [*keys, "pickup_hour"], "left").withColumn(
        "weather_category", weather_category()
    )


def enrich_trips(
    trips: DataFrame,
    observations: DataFrame,
    period: Period = DEFAULT_PERIOD,
    at_stamp: Sequence[str] = INSTANTANEOUS_COLUMNS,
) -> DataFrame:
    """Join one location's weather to every trip by ``pickup_time``, including trips outside the period.

    Duplicate weather hours raise ``GateError``. The weather table's size is unknown, so Spark picks the join strategy.
    """
    require_unique_hours(observations)
    return join_weather(
        with_pickup_hour(trips, period),
        weather_by_pickup_hour(observations, at_stamp=at_stamp),
    )


def accept_and_enrich(
    trips: DataFrame,
    observations: DataFrame,
    policy: TripPolicy = DEFAULT_POLICY,
    checked: bool = False,
) -> DataFrame:
    """Validate raw trips and join weather to the accepted ones. Set ``checked`` if weather hours are known to be unique.

    Accepted pickups fall within the policy's period, which bounds the lookup size, so the trips are never shuffled.
    """
    accepted_df = with_pickup_hour(accepted_trips(trips, policy), policy.period)
    if not checked:
        require_unique_hours(observations)
    return join_weather(
        accepted_df,
        build_hourly_lookup(weather_by_pickup_hour(observations), policy.period),
    )


def weather_calendar(
    observations: DataFrame, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one row per pickup hour in the period, with its weekday, hour of day and weather."""
    require_unique_hours(observations)
    hourly_weather = build_hourly_lookup(weather_by_pickup_hour(observations), period)
    return join_weather(period_hours(observations.sparkSession, period), hourly_weather)
