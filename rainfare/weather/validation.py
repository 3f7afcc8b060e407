"""Parse weather timestamps and validate each observation against the data quality rules."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.functions.numeric import finite
from rainfare.operators.columns import require_columns
from rainfare.operators.rules import Rule, filter_passing, tag
from rainfare.operators.times import with_instants
from rainfare.policy import DEFAULT_PERIOD, Period

# Validation rules for measured values. The weather code is optional and is not validated.
MEASUREMENT_RULES = (
    Rule("invalid_temperature", f"NOT {finite('temperature_2m')}"),
    Rule(
        "invalid_precipitation", f"NOT {finite('precipitation')} OR precipitation < 0"
    ),
)


def validate_weather(
    observations: DataFrame,
    period: Period = DEFAULT_PERIOD,
    time_column: str = "raw_time",
) -> DataFrame:
    """Add the ``observed_at`` timestamp and ``rejection_reasons`` array to every observation, regardless of date.

    Timestamps are parsed using the row's ``utc_offset_seconds``, or as local time in the period's time zone if that
    column is absent. Observations must fall on the hour in that zone. The quality gates check for duplicate hours.
    """
    return tag(
        _with_observed_at(observations, period, time_column),
        _weather_rules(observations, period),
    )


def accepted_weather(
    observations: DataFrame,
    period: Period = DEFAULT_PERIOD,
    time_column: str = "raw_time",
) -> DataFrame:
    """Return the observations that pass ``validate_weather``. A single invalid value rejects the whole row."""
    return filter_passing(
        _with_observed_at(observations, period, time_column),
        _weather_rules(observations, period),
    )


def get_accepted_city_weather(
    city_weather: DataFrame, city: str = "new_york", period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return one city's accepted observations from the typed citywide feed."""
    return accepted_weather(
        city_weather.filter(F.col("city") == city), period, time_column="observed_at"
    )


def _with_observed_at(
    observations: DataFrame, period: Period, time_column: str
) -> DataFrame:
    require_columns(
        observations,
        (time_column, "temperature_2m", "precipitation"),
        "the weather table",
    )
    parse_with_offset = partial(
        clock.instant_at_offset, utc_offset_seconds=F.col("utc_offset_seconds")
    )
    to_instant = (
        parse_with_offset
        if "utc_offset_seconds" in observations.columns
        else period.clock.instant
    )
    return with_instants(observations, {"observed_at": time_column}, to_instant)


def _weather_rules(observations: DataFrame, period: Period) -> list[Rule]:
    return [
        Rule("invalid_weather_timestamp", "observed_at IS NULL"),
        Rule(
            "weather_not_on_hour",
            period.clock.hour_start("observed_at") < F.col("observed_at"),
        ),
        *MEASUREMENT_RULES,
        Rule(
            "malformed_weather_row",
            "malformed" if "malformed" in observations.columns else "false",
        ),
    ]
