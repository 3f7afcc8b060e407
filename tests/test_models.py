"""Test models against baselines on holdout data, and on empty or minimal training sets."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from rainfare.models import queries
from rainfare.models.chargeback_risk import score_holdout_trips
from rainfare.models.demand_forecast import forecast_zone_demand
from rainfare.models.trip_duration import fit_duration_model
from rainfare.models.zone_profiles import cluster_profiles, build_demand_profiles
from rainfare.sources.catalog import read_table
from rainfare.streaming.queries import live_fraud_decisions
from rainfare.trips.validation import accepted_trips
from rainfare.weather.enrichment import accept_and_enrich, weather_calendar
from tests.support import (
    NOON,
    assert_same_rows,
    make_event,
    make_df,
    record,
    collect_rows,
    trip,
    collect_values,
)

TRAIN_TEST_CUTOFF = queries.TRAINING_PERIOD.end


@pytest.fixture(params=["medium", "large"])
def ample(request):
    """Return a dataset with enough trips to train the models."""
    return request.getfixturevalue(request.param)


def count_trips_by_zone_hour(tables) -> Counter:
    pickups_sql = "SELECT pu_location_id, pickup_hour FROM accepted_trips WHERE pu_location_id IS NOT NULL"
    return Counter(tables.rows(pickups_sql, "accepted_trips"))


def test_forecast_covers_every_training_zone_and_holdout_hour(spark, tables):
    counts = count_trips_by_zone_hour(tables)
    holdout_hours = [TRAIN_TEST_CUTOFF + timedelta(hours=hour) for hour in range(168)]
    training_zones = {zone for zone, hour in counts if hour < TRAIN_TEST_CUTOFF}

    forecasts = collect_rows(queries.zone_demand_forecast(spark, tables.folder))

    expected = [
        (zone, hour, counts[zone, hour])
        for zone in training_zones
        for hour in holdout_hours
    ]
    assert sorted(row[:3] for row in forecasts) == sorted(expected)
    assert all(0 <= row[3] < math.inf for row in forecasts)


def test_forecast_outperforms_zone_mean_and_previous_week_baselines(spark, ample):
    counts = count_trips_by_zone_hour(ample)
    training_counts = Counter(
        zone for zone, hour in counts.elements() if hour < TRAIN_TEST_CUTOFF
    )

    forecasts = collect_rows(queries.zone_demand_forecast(spark, ample.folder))

    sse = sum((actual - predicted) ** 2 for _, _, actual, predicted in forecasts)
    assert sse < sum(
        (actual - training_counts[zone] / 576) ** 2 for zone, _, actual, _ in forecasts
    )
    assert sse < sum(
        (actual - counts[zone, hour - timedelta(days=7)]) ** 2
        for zone, hour, actual, _ in forecasts
    )


def test_forecast_does_not_leak_holdout_data(spark, small):
    trips_df = accepted_trips(read_table(spark, small.folder, "taxi_trips"))
    calendar_df = weather_calendar(make_df(spark, "city_weather", []))

    with_holdout_df, without_holdout_df = (
        forecast_zone_demand(input_df, calendar_df, TRAIN_TEST_CUTOFF).drop(
            "actual_trips"
        )
        for input_df in (
            trips_df,
            trips_df.filter(F.col("pickup_time") < TRAIN_TEST_CUTOFF),
        )
    )

    assert_same_rows(with_holdout_df, without_holdout_df)


def test_duration_model_scores_every_holdout_trip(spark, tables):
    expected = tables.rows(
        """SELECT pickup_time, pu_location_id, do_location_id, trip_distance, trip_duration_seconds
        FROM accepted_trips WHERE day(pickup_date) >= 25""",
        "accepted_trips",
    )

    actual = collect_rows(queries.trip_duration_model(spark, tables.folder))

    assert_same_rows([row[:5] for row in actual], expected)
    assert all(0 < row[5] < math.inf for row in actual)
    assert len({(*row[:4], row[5]) for row in actual}) == len(
        {row[:4] for row in actual}
    )


def test_duration_model_outperforms_median_pace_baseline(spark, ample):
    pace_sql = "SELECT median(trip_duration_seconds / trip_distance) FROM accepted_trips WHERE day(pickup_date) < 25"
    [(median_pace,)] = ample.rows(pace_sql, "accepted_trips")

    scored_rows = collect_rows(queries.trip_duration_model(spark, ample.folder))

    miles, actual, predicted = np.array([row[3:] for row in scored_rows]).T
    assert np.median(abs(actual - predicted)) <= 0.85 * np.median(
        abs(actual - miles * median_pace)
    )


@pytest.mark.parametrize(
    "training",
    [[], [trip()], [trip(), trip(seconds=1200)]],
    ids=["none", "one", "one_cell"],
)
def test_duration_model_handles_empty_or_minimal_training_data(spark, training):
    empty_weather_df = make_df(spark, "city_weather", [])
    trips_to_score = [
        trip(),
        trip("2024-01-27 03:00", pu_location_id=None, do_location_id=999),
    ]

    model = fit_duration_model(
        accept_and_enrich(make_df(spark, "taxi_trips", training), empty_weather_df)
    )
    predictions_df = model.predict(
        accept_and_enrich(
            make_df(spark, "taxi_trips", trips_to_score), empty_weather_df
        )
    )

    predictions = collect_values(predictions_df, "predicted_seconds")
    assert len(predictions) == 2
    assert all(800 < seconds < 1300 for seconds in predictions)


def test_zone_clusters_converge_and_are_numbered_by_lowest_zone_id(spark, tables):
    counts = defaultdict(lambda: np.zeros(24))
    for zone, hour in tables.rows(
        "SELECT pu_location_id, hour_of_day FROM accepted_trips", "accepted_trips"
    ):
        counts[zone][hour] += 1
    eligible_counts = {
        zone: hourly
        for zone, hourly in counts.items()
        if zone is not None and hourly.sum() >= 24
    }

    actual = sorted(collect_rows(queries.zone_demand_clusters(spark, tables.folder)))

    assert [row[:3] for row in actual] == [
        (zone, eligible_counts[zone].sum(), eligible_counts[zone].argmax())
        for zone in sorted(eligible_counts)
    ]
    assert list(dict.fromkeys(row[3] for row in actual)) == [1, 2, 3, 4]
    centroids = {
        cluster: np.mean(
            [
                eligible_counts[zone] / trips
                for zone, trips, _, label, _ in actual
                if label == cluster
            ],
            axis=0,
        )
        for cluster in (1, 2, 3, 4)
    }
    for zone, trips, _, cluster, distance in actual:
        assert distance == pytest.approx(
            math.dist(eligible_counts[zone] / trips, centroids[cluster]), abs=1e-9
        )
        assert (
            distance
            <= min(
                math.dist(eligible_counts[zone] / trips, centroid)
                for centroid in centroids.values()
            )
            + 1e-9
        )


@pytest.mark.parametrize(
    ("peak_hours", "clusters"),
    [
        ([], []),
        ([5], [1]),
        ([9, 5, 9, 5, 9], [1, 2, 1, 2, 1]),
        ([3] * 40 + [2, 1, 0], [1] * 40 + [2, 3, 4]),
    ],
)
def test_creates_one_cluster_per_distinct_profile_up_to_four(
    spark, peak_hours, clusters
):
    trips = [
        trip(f"2024-01-10 {hour:02}:00", pu_location_id=zone)
        for zone, hour in enumerate(peak_hours)
    ]

    clustered_df = cluster_profiles(
        build_demand_profiles(
            accepted_trips(make_df(spark, "taxi_trips", trips)), min_trips=1
        )
    )

    actual = collect_rows(
        clustered_df.sort("pu_location_id"), "cluster_id", "centre_distance"
    )
    assert actual == [(cluster, 0) for cluster in clusters]


def test_risk_model_scores_every_holdout_card_trip(spark, tables):
    expected = tables.rows(
        """SELECT trip_id, vehicle_id,
            EXISTS (FROM first_deliveries e WHERE e.trip_id = t.trip_id AND event_type = 'chargeback')
        FROM valid_fleet_trips t
        WHERE pickup_time >= '2024-01-22' AND trip_id IN (
            SELECT trip_id FROM first_deliveries WHERE event_type = 'payment' AND card_token IS NOT NULL)""",
        "first_deliveries",
        "valid_fleet_trips",
    )

    actual = collect_rows(queries.chargeback_risk_model(spark, tables.folder))

    assert_same_rows([row[:3] for row in actual], expected)
    assert all(0 <= row[3] <= 1 for row in actual)


def test_risk_model_meets_auc_threshold_without_label_leakage(spark, large):
    scored_df = queries.chargeback_risk_model(spark, large.folder)
    events_df = read_table(spark, large.folder, "fleet_events")
    outcomes_df = events_df.filter("event_type IN ('chargeback', 'refund')").join(
        scored_df, "trip_id", "left_semi"
    )

    without_outcomes_df = score_holdout_trips(
        events_df.join(outcomes_df, "delivery_id", "left_anti"),
        queries.RISK_TRAINING_END,
    )

    assert_same_rows(
        without_outcomes_df.select("trip_id", "risk"),
        scored_df.select("trip_id", "risk"),
        within=1e-4,
    )
    positive_scores, negative_scores = (
        np.array(collect_values(scored_df.filter(predicate), "risk"))
        for predicate in ("charged_back", "NOT charged_back")
    )
    assert min(len(positive_scores), len(negative_scores)) >= 100
    assert (
        np.mean((np.sign(positive_scores[:, None] - negative_scores) + 1) / 2) >= 0.75
    )


def test_risk_defaults_to_one_half_without_training_data(spark):
    # The card token is synthetic test data.
    events = [
        record(1, 5, total_amount=0.0),
        make_event(2, "payment", trip_id=5, card_token="card-x"),
    ]

    scored_df = score_holdout_trips(
        make_df(spark, "fleet_events", events), NOON - timedelta(days=1)
    )

    assert collect_rows(scored_df) == [(5, 1, False, 0.5)]


def test_held_trips_have_much_higher_chargeback_rate_than_passed_trips(spark, large):
    charged_back = set(
        large.rows("SELECT trip_id FROM fleet_events WHERE event_type = 'chargeback'")
    )

    outcomes = defaultdict(list)
    for trip_id, decision in collect_rows(
        live_fraud_decisions(spark, large.folder), "trip_id", "decision"
    ):
        outcomes[decision].append((trip_id,) in charged_back)

    assert sum(outcomes["hold"]) >= 315 and np.mean(outcomes["hold"]) > 0.25
    assert len(outcomes["pass"]) > 12_000 and np.mean(outcomes["pass"]) < 0.0085
