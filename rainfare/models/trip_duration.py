"""Predict trip duration from distance, pickup time, weather and route.

The model is additive in log duration. A linear regression fits the distance curve and the
weather effect. Time-of-week and route offsets are then shrinkage estimates of the mean residual.
Every component is fitted on aggregates per hour, distance bin or route, never on individual trips.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.models.linear import feature_vector, linear_score
from rainfare.policy import DEFAULT_PERIOD, Period
from rainfare.sinks.workspace import materialize

Levels = Sequence[tuple[Sequence[str], float]]

TIME_SLOT_COLUMNS = ["weekday", "hour_of_day"]
ROUTE_COLUMNS = ["pu_location_id", "do_location_id"]

# Offset levels from coarse to fine: grouping keys and the trip count at which a group's mean is shrunk by half.
TIME_LEVELS: Levels = ((["hour_of_day"], 5), (TIME_SLOT_COLUMNS, 100))
ROUTE_LEVELS: Levels = (
    (["pu_location_id"], 20),
    (["do_location_id"], 20),
    (ROUTE_COLUMNS, 50),
)

# Knots of the distance spline, in miles.
_KNOTS = (0.5, 1, 2, 4, 8, 16)
_BINS_PER_LOG_MILE = 10
_DEFAULT_SECONDS_PER_MILE = 300


@dataclass(frozen=True)
class DurationModel:
    """A fitted duration model: a base log-duration expression plus time and route offset tables."""

    base: Column
    time_offsets: DataFrame
    route_offsets: DataFrame
    period: Period

    def predict(self, enriched: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``. Null or unseen keys contribute no offset."""
        scored = _with_features(enriched, self.period).withColumn("estimate", self.base)
        scored = _add_offsets(scored, self.time_offsets, TIME_LEVELS)
        scored = _add_offsets(scored, self.route_offsets, ROUTE_LEVELS)
        clamped = F.least(
            F.greatest("estimate", F.lit(0.0)), F.lit(math.log(clock.DAY))
        )
        return scored.select(
            *enriched.columns, F.exp(clamped).alias("predicted_seconds")
        )


def fit_duration_model(
    enriched: DataFrame, period: Period = DEFAULT_PERIOD
) -> DurationModel:
    """Fit the model in two passes over accepted, enriched trips."""
    trips = _with_features(enriched, period).withColumn(
        "label", F.log("trip_duration_seconds")
    )
    distance_bin = F.floor(F.col("log_miles") * _BINS_PER_LOG_MILE).alias("band")
    bin_stats = materialize(
        trips.groupBy(*TIME_SLOT_COLUMNS, "wet", "freezing", distance_bin).agg(
            F.count("*").alias("trips"),
            F.mean("log_miles").alias("log_miles"),
            F.mean("label").alias("label"),
        )
    )
    base = _fit_base(bin_stats)
    time_offsets = _fit_offsets(bin_stats.withColumn("estimate", base), TIME_LEVELS)
    time_adjusted = _add_offsets(
        trips.withColumns({"estimate": base, "trips": F.lit(1)}),
        time_offsets,
        TIME_LEVELS,
    )
    return DurationModel(
        base, time_offsets, _fit_offsets(time_adjusted, ROUTE_LEVELS), period
    )


def _with_features(enriched: DataFrame, period: Period) -> DataFrame:
    return enriched.withColumns(
        {
            **period.clock.week_slot("pickup_time"),
            "log_miles": F.log("trip_distance"),
            "wet": F.expr("IF(precipitation > 0, 1D, 0D)"),
            "freezing": F.expr("IF(precipitation > 0 AND temperature_2m <= 0, 1D, 0D)"),
        }
    )


def _fit_base(bin_stats: DataFrame) -> Column:
    log_miles = F.col("log_miles")
    if bin_stats.isEmpty():
        return log_miles + math.log(_DEFAULT_SECONDS_PER_MILE)
    hinge_terms = [
        F.greatest(log_miles - math.log(miles), F.lit(0.0)) for miles in _KNOTS
    ]
    features = [log_miles, *hinge_terms, F.col("wet"), F.col("freezing")]
    regression = LinearRegression(weightCol="trips", regParam=1e-4, solver="normal")
    return linear_score(
        regression.fit(bin_stats.select(feature_vector(features), "label", "trips")),
        features,
    )


def _fit_offsets(df: DataFrame, levels: Levels) -> DataFrame:
    """Return one row per finest-level group, with an ``offset_<n>`` column for each level."""
    finest_keys, _ = levels[-1]
    residuals = df.groupBy(*finest_keys).agg(
        F.sum("trips").alias("trips"),
        F.sum(F.expr("trips * (label - estimate)")).alias("left_over"),
    )
    for index, (keys, prior) in enumerate(levels):
        window = Window.partitionBy(*keys)
        offset = F.sum("left_over").over(window) / (F.sum("trips").over(window) + prior)
        residuals = residuals.withColumn(f"offset_{index}", offset)
        residuals = residuals.withColumn(
            "left_over", F.expr(f"left_over - trips * offset_{index}")
        )
    return materialize(residuals.drop("trips", "left_over"))


def _add_offsets(df: DataFrame, offsets: DataFrame, levels: Levels) -> DataFrame:
    for index, (keys, _) in enumerate(levels):
        level_offsets = offsets.groupBy(*keys).agg(
            F.max(f"offset_{index}").alias("_offset")
        )
        adjusted = F.expr("estimate + coalesce(_offset, 0)")
        df = (
            df.join(level_offsets, list(keys), "left")
            .withColumn("estimate", adjusted)
            .drop("_offset")
        )
    return df
