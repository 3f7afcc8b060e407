"""Tests for how batch jobs maintain their tables across retries, interruptions and late-arriving data."""

from itertools import permutations

import pytest

from rainfare import GateError, Limits, Period, TripPolicy
from rainfare.operators.rules import REASONS_COLUMN
from rainfare.plans.archive import EventArchive
from rainfare.plans.backfill import EnrichedTripTable, compute_revision_impact
from rainfare.plans.current_trips import CurrentTrips
from rainfare.plans.quarantine import QuarantineHistory, TripStore
from rainfare.plans.receipt_store import ReceiptStore
from rainfare.sinks.tables import BatchTable
from rainfare.trips.validation import validate_trips
from rainfare.weather.enrichment import DRY, WET
from tests.support import (
    NAN,
    NEW_YORK_CITY,
    NOON,
    assert_same_rows,
    list_parquet_files,
    make_event,
    make_export_row,
    make_df,
    make_hourly_lines,
    record,
    collect_rows,
    trip,
    utc,
    collect_values,
)

LONG_HAUL_TRIP = trip(seconds=36_000, trip_distance=300.0)
RELAXED_POLICY = TripPolicy(limits=Limits(max_distance_miles=400))


def test_retry_overwrites_only_its_own_run_even_when_empty(spark, tmp_path):
    history = QuarantineHistory(spark, str(tmp_path))
    trips = make_df(spark, "taxi_trips", [LONG_HAUL_TRIP, LONG_HAUL_TRIP, trip()])
    history.record("monday", validate_trips(trips))
    history.record("tuesday", validate_trips(trips))

    history.record("tuesday", validate_trips(trips, RELAXED_POLICY))

    assert collect_rows(history.compare("monday", "tuesday")) == [
        ("excessive_distance", 2, 0, -2)
    ]
    with pytest.raises(ValueError, match="run_name"):
        history.record("../elsewhere", validate_trips(trips))


def test_replay_moves_each_row_exactly_once_after_partial_failure(
    spark, tmp_path, monkeypatch
):
    store = TripStore(spark, str(tmp_path))
    store.load(
        make_df(
            spark,
            "taxi_trips",
            [
                trip(),
                LONG_HAUL_TRIP,
                LONG_HAUL_TRIP,
                {**LONG_HAUL_TRIP, "total_amount": -1.0},
            ],
        )
    )
    original_write = BatchTable.write

    def fail_on_quarantine_write(table, rows, batch):
        if table.path.endswith("quarantined_trips"):
            raise InterruptedError
        original_write(table, rows, batch)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchTable, "write", fail_on_quarantine_write)
        store.replay(RELAXED_POLICY)
    store = TripStore(spark, str(tmp_path))
    assert (store.accepted().count(), store.quarantined().count()) == (1, 3)

    for _ in range(2):
        store.replay(RELAXED_POLICY)
        assert_same_rows(
            store.census(),
            [("", "accepted", 3, 2), ("invalid_total_amount", "quarantine", 1, 1)],
        )


def test_backfill_overwrites_only_target_partitions_and_matches_impact_report(
    spark, tmp_path
):
    trips = make_df(
        spark,
        "taxi_trips",
        [trip("2024-01-09 23:30"), trip("2024-01-10 23:30"), trip("2024-01-11 00:00")],
    )
    dry, wet = (
        make_hourly_lines("2024-01-10 00:00", hours, amount)
        for hours, amount in ((48, 0.0), (30, 0.5))
    )
    exports = make_df(
        spark,
        "weather_files",
        [
            make_export_row("1.csv", dry, "early"),
            make_export_row("2.csv", wet, "final"),
        ],
    )
    table = EnrichedTripTable(spark, str(tmp_path))
    table.store(trips, exports, "early", TripPolicy())
    files_before = list_parquet_files(tmp_path)

    table.store(trips, exports, "final", TripPolicy(Period("2024-01-10", "2024-01-11")))

    stored = collect_rows(
        table.daily_summary().sort("pickup_date"),
        "series",
        "weather_category",
        "trip_count",
    )
    assert stored == [("early", DRY, 1), ("final", WET, 1), ("early", DRY, 1)]
    assert {
        file.parent.name for file in files_before - list_parquet_files(tmp_path)
    } == {"pickup_date=2024-01-10"}
    impact = (
        compute_revision_impact(trips, exports, "early", "final")
        .filter("trip_count > 0")
        .sort("pickup_date")
    )
    changes = collect_rows(
        impact, "reclassified_trips", "newly_unknown_trips", "worth_backfilling"
    )
    assert changes == [(1, 0, True), (1, 0, True), (0, 1, False)]


def test_backfill_clears_partition_with_no_remaining_trips(spark, tmp_path):
    trips = [trip(f"2024-01-{day} 10:00") for day in (10, 11, 12)]
    table = EnrichedTripTable(spark, str(tmp_path))
    exports = make_df(spark, "weather_files", [])
    table.store(make_df(spark, "taxi_trips", trips), exports, "early", TripPolicy())

    for _ in range(2):
        table.store(
            make_df(spark, "taxi_trips", trips[:1]),
            exports,
            "final",
            TripPolicy(Period(end_date="2024-01-12")),
        )

    stored = EnrichedTripTable(spark, str(tmp_path)).daily_summary()
    assert_same_rows(
        stored.selectExpr("day(pickup_date)", "series"), [(10, "final"), (12, "early")]
    )


def test_archive_retains_same_day_batches_without_duplicates(spark, tmp_path):
    for batch in ([1, 2], [3], [2, 3]):
        archive = EventArchive(spark, str(tmp_path))
        archive.archive(
            make_df(
                spark,
                "fleet_events",
                [make_event(delivery_id, "position") for delivery_id in batch],
            )
        )

    assert sorted(
        collect_values(
            EventArchive(spark, str(tmp_path)).arrivals.read(), "delivery_id"
        )
    ) == [1, 2, 3]


def test_compaction_limits_rows_per_file_and_detects_join_fanout(spark, tmp_path):
    events = [
        make_event(delivery_id, "position", event_id=delivery_id // 2)
        for delivery_id in range(5)
    ]
    events.append(
        make_event(9, "position", city="nowhere", event_time=utc("2000-01-01"))
    )
    archive = EventArchive(spark, str(tmp_path), max_rows_per_file=2)

    for _ in range(2):
        archive.archive(make_df(spark, "fleet_events", events))
        archive.compact(make_df(spark, "cities", [NEW_YORK_CITY]))

    expected = [
        ("americas", NOON.date(), 5, 3, NOON, 3),
        ("unknown", utc("2000-01-01").date(), 1, 1, NOON, 1),
    ]
    assert_same_rows(archive.inventory(), expected)
    with pytest.raises(GateError, match=r"rows_differ.*\+5"):
        archive.compact(make_df(spark, "cities", [NEW_YORK_CITY] * 2))


LOG_BATCHES = [
    [record(1, 10), record(2, 20), make_event(3, "position"), record(4, None)],
    [
        record(5, 10, 9, event_type="trip_corrected", total_amount=NAN),
        record(6, 10, 5, event_type="trip_corrected", total_amount=30.0),
        record(7, 50, event_type="trip_corrected"),
    ],
    # Redeliveries that conflict with the original events. They must be ignored even if processed first.
    [
        record(8, 20, 60, event_id=2, total_amount=99.0),
        record(9, 30, event_id=3),
        record(10, 40, event_id=7),
    ],
]


@pytest.mark.parametrize("order", list(permutations(range(3)))[::2], ids=str)
def test_current_trips_are_independent_of_batch_order(spark, tmp_path, order):
    for batch_index in (*order, order[0]):
        CurrentTrips(spark, str(tmp_path)).apply(
            make_df(spark, "fleet_events", LOG_BATCHES[batch_index])
        )

    stored = (
        CurrentTrips(spark, str(tmp_path))
        .table.read()
        .select("trip_id", "event_id", "total_amount", REASONS_COLUMN)
    )
    assert_same_rows(
        stored,
        [(10, 5, NAN, ["invalid_total_amount"]), (20, 2, 20.0, []), (50, 7, 20.0, [])],
    )


def test_each_new_receipt_gets_one_outbox_task_after_partial_failure(spark, tmp_path):
    amounts = [(1, 1, 20.004), (2, 1, 20.0), (2, 2, 18.0), (3, 1, NAN), (9, 1, 5.0)]
    existing = [
        (receipt_id, *key, "new_york", amount, NOON, None)
        for receipt_id, (*key, amount) in enumerate(amounts)
    ]
    valid_trips = [(trip_id, "new_york", 20.0) for trip_id in (1, 2, 3, 4)]
    trips = make_df(
        spark, "trip_id bigint, city string, total_amount double", valid_trips
    )
    interrupted_store = ReceiptStore(spark, str(tmp_path))
    interrupted_store.start_from(make_df(spark, "receipts", existing))
    interrupted_store.add_receipts(trips)

    for _ in range(2):
        store = ReceiptStore(spark, str(tmp_path))
        store.start_from(make_df(spark, "receipts", existing))
        store.issue(trips)

    added = store.receipts.read().filter("idempotency_key IS NOT NULL")
    assert_same_rows(
        added.select("trip_id", "receipt_version"), [(2, 3), (3, 2), (4, 1)]
    )
    assert set(collect_values(added, "total_amount")) == {20}
    assert (
        len(
            {
                receipt_id
                for receipt_id in collect_values(added, "receipt_id")
                if receipt_id < 0
            }
        )
        == 3
    )
    assert_same_rows(
        store.outbox.read().select("idempotency_key"),
        added.select("idempotency_key").distinct(),
    )
    assert_same_rows(
        store.receipts.read().filter("idempotency_key IS NULL").drop("idempotency_key"),
        existing,
    )
