"""Tests for streaming jobs with late and out-of-order data, restarts and crashes. Card tokens are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rainfare import GateError
from rainfare.operators.rules import format_reasons
from rainfare.session import scoped_settings
from rainfare.sources.catalog import read_table
from rainfare.streaming.catalog import STREAM_JOBS
from rainfare.streaming.job import StreamJob
from tests.support import (
    NOON,
    after,
    assert_same_rows,
    list_parquet_files,
    make_event,
    make_df,
    make_observation,
    record,
    collect_rows,
    utc,
)

REFERENCE_QUERY_BY_JOB = {
    "trip-intake": "stream_trip_validation",
    "weather-intake": "stream_weather_ingest",
    "message-intake": "stream_message_intake",
    "event-deduplication": "stream_event_dedup",
    "fleet-lakehouse": "stream_fleet_lakehouse",
    "hourly-demand": "stream_hourly_demand",
    "vehicle-state": "stream_vehicle_state",
    "vehicle-shifts": "stream_vehicle_shifts",
    "payment-matching": "stream_trip_payment_match",
    "card-velocity": "stream_card_velocity",
    "fraud-decisions": "live_fraud_decisions",
}


@pytest.fixture
def deliver(spark, distorted, tmp_path: Path):
    """Append rows to the input directory and process them with a new job instance to simulate a restart."""

    def run_job(
        name: str, rows: DataFrame | list, crash_first: bool = False
    ) -> StreamJob:
        job_cls = STREAM_JOBS[name]
        input_dir = str(tmp_path / "inbox")
        output_dir = str(tmp_path / "job")
        input_df = (
            make_df(spark, job_cls.source_table, rows)
            if isinstance(rows, list)
            else rows
        )
        input_df.coalesce(1).write.mode("append").parquet(input_dir)

        class CrashingJob(job_cls):
            def store(self, df, batch_id):
                super().store(df, batch_id)
                raise InterruptedError("lost before the commit")

        with scoped_settings(spark, {"spark.sql.shuffle.partitions": 2}):
            if crash_first:
                with pytest.raises(
                    StreamingQueryException, match="lost before the commit"
                ):
                    CrashingJob.from_data_folder(
                        spark, distorted.folder, output_dir
                    ).start(input_dir).awaitTermination()
            job_cls.from_data_folder(spark, distorted.folder, output_dir).start(
                input_dir
            ).awaitTermination()
        return job_cls.from_data_folder(spark, distorted.folder, output_dir)

    return run_job


@pytest.mark.parametrize("name", REFERENCE_QUERY_BY_JOB)
def test_job_matches_reference_after_out_of_order_input_and_crash_before_commit(
    spark, distorted, deliver, name
):
    source_df = read_table(spark, distorted.folder, STREAM_JOBS[name].source_table)
    in_first_batch = F.xxhash64(*source_df.columns) % 2 == 0

    deliver(name, source_df.filter(in_first_batch))
    result_df = deliver(
        name, source_df.filter(~in_first_batch), crash_first=True
    ).result()

    expected = distorted.specified(REFERENCE_QUERY_BY_JOB[name])
    columns = [
        format_reasons(column) if column == "signals" else column
        for column in expected.column_names
    ]
    assert_same_rows(result_df.select(columns), expected)


@pytest.mark.parametrize("files", [1, 5])
def test_replay_resumes_on_any_file_layout_and_copies_only_single_file_archives(
    spark, distorted, tmp_path, files
):
    archive_dir = str(tmp_path / "archive")
    start_batch_ids = []
    read_table(spark, distorted.folder, "fleet_events").repartition(
        files
    ).write.parquet(archive_dir)

    class SpyJob(STREAM_JOBS["vehicle-state"]):
        def start(self, *args, **kwargs):
            start_batch_ids.append(self.vehicles.next_batch())
            return super().start(*args, **kwargs)

    job = SpyJob(spark, str(tmp_path / "job"))
    input_dir = job.replay(archive_dir, batches=3)

    assert (start_batch_ids, job.vehicles.next_batch(), input_dir == archive_dir) == (
        [0, 1],
        3,
        files > 1,
    )
    assert_same_rows(job.result(), distorted.specified("stream_vehicle_state"))


def test_late_older_downloads_do_not_overwrite_newer_weather(spark, distorted, deliver):
    exports_df = read_table(spark, distorted.folder, "weather_files")

    deliver("weather-intake", exports_df.filter("fetched_at >= '2024-01-20'"))
    job = deliver("weather-intake", exports_df.filter("fetched_at < '2024-01-20'"))

    expected = distorted.specified("weather_conflict_resolution")
    assert_same_rows(job.hours.read().select(expected.column_names), expected)


def test_late_event_merges_two_shifts(deliver):
    initial_events = [
        make_event(1, "position"),
        record(2, 5, 60),
        make_event(3, "position", 90.001),
    ]
    assert deliver("vehicle-shifts", initial_events).result().count() == 3

    job = deliver(
        "vehicle-shifts",
        [
            record(4, 5, 30),
            make_event(5, "position", event_id=1),
            make_event(6, "payment", 75),
        ],
    )

    assert_same_rows(
        job.result(),
        [(1, NOON, after(60), 3, 1), (1, after(90.001), after(90.001), 1, 0)],
    )


def test_trip_is_unpaid_until_matched_by_payment_within_join_window(deliver):
    assert collect_rows(deliver("payment-matching", [record(1, 5)]).result()) == [
        (5, 1, None, None, None)
    ]

    minutes = {2: -5.001, 3: -5, 4: 60, 5: 60.001}
    payments = [
        make_event(delivery_id, "payment", minute, trip_id=5, total_amount=7.0)
        for delivery_id, minute in minutes.items()
    ]
    job = deliver("payment-matching", [*payments, record(6, 5, event_id=1)])

    assert_same_rows(job.result(), [(5, 1, 3, -300.0, 7.0), (5, 1, 4, 3600.0, 7.0)])


def test_correction_retracts_trip_from_previous_gold_aggregate(deliver):
    initial_job = deliver(
        "fleet-lakehouse", [record(1, 5, city="atlantis"), record(2, 6, city="lemuria")]
    )
    assert initial_job.result().count() == 2

    corrections = [
        record(3, 5, 1, city="mu", total_amount=9.0),
        record(4, 6, 1, city="lemuria", trip_distance=0.0),
    ]
    job = deliver("fleet-lakehouse", corrections)

    assert collect_rows(job.result()) == [("mu", None, "Unknown", 1, 9.0, 4.0)]
    assert (job.bronze.read().count(), job.silver.read().count()) == (4, 2)
    job.verify_against_bronze()


def test_fraud_decisions_update_as_new_events_arrive(deliver):
    def make_gps_fix(delivery_id, trip_id, latitude):
        return make_event(
            delivery_id,
            "trip_started",
            -20,
            trip_id=trip_id,
            latitude=latitude,
            longitude=-74.0,
        )

    def make_payment(delivery_id, trip_id, card, amount=20.0, **fields):
        return make_event(
            delivery_id,
            "payment",
            1,
            trip_id=trip_id,
            card_token=card,
            total_amount=amount,
            **fields,
        )

    completed_trips = [
        record(trip_id, trip_id, latitude=40.7, longitude=-74.0)
        for trip_id in range(1, 6)
    ]
    payments = [
        make_payment(11, 1, "card-a"),
        make_payment(12, 2, "card-b"),
        make_payment(13, None, "card-b"),
    ]
    assert set(
        collect_rows(
            deliver("fraud-decisions", completed_trips + payments).result(), "decision"
        )
    ) == {("pass",)}

    redeliveries = [
        make_payment(delivery_id, 1, "card-a", event_id=11) for delivery_id in (20, 21)
    ]
    gps_fixes = [
        make_gps_fix(22, 1, 40.75),
        make_gps_fix(23, 3, 40.71),
        make_gps_fix(24, 4, 45.0),
    ]
    job = deliver(
        "fraud-decisions",
        [
            *redeliveries,
            *gps_fixes,
            make_payment(25, 99, "card-b"),
            make_payment(26, 5, None, 2.0),
        ],
    )

    assert collect_rows(job.result().sort("trip_id"), "decision", "signals") == [
        ("pass", []),
        ("hold", ["card_burst"]),
        ("hold", ["padded_meter"]),
        ("review", ["impossible_move"]),
        ("review", ["payment_mismatch"]),
    ]


def test_gps_outlier_is_flagged_and_does_not_mask_padded_meter(deliver):
    def make_gps_fix(delivery_id, trip_id, minute, latitude):
        return make_event(
            delivery_id,
            "position",
            minute,
            trip_id=trip_id,
            latitude=latitude,
            longitude=-74.0,
        )

    completed_trips = [
        record(trip_id, trip_id, latitude=40.7, longitude=-74.0)
        for trip_id in (1, 2, 3)
    ]
    deliver(
        "fraud-decisions",
        [
            *completed_trips,
            make_gps_fix(4, 1, -20, 40.71),
            make_gps_fix(5, 2, -20, 40.71),
            make_gps_fix(6, 3, -20, 40.75),
        ],
    )

    gps_spike = [
        make_gps_fix(7, 1, -11, 40.705),
        make_gps_fix(8, 1, -10, 41.0),
        make_gps_fix(9, 1, -9, 40.705),
    ]
    job = deliver(
        "fraud-decisions",
        [*gps_spike, make_gps_fix(10, 2, -19, 41.01), make_gps_fix(11, 3, -19, 41.01)],
    )

    hold_row = ("hold", ["padded_meter", "impossible_move"])
    assert collect_rows(job.result().sort("trip_id"), "decision", "signals") == [
        hold_row,
        hold_row,
        ("review", hold_row[1][1:]),
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["copies last", "copies first"])
def test_fraud_decisions_ignore_modified_redeliveries(deliver, order):
    def make_payments(first_delivery_id, amounts, card):
        indexed_amounts = enumerate(amounts, first_delivery_id)
        fields = {"trip_id": 1, "card_token": card}
        return [
            make_event(n, "payment", event_id=n % 10, total_amount=amount, **fields)
            for n, amount in indexed_amounts
        ]

    originals = [record(1, 1), *make_payments(2, [10.0, 5.0, 5.0], None)]
    redeliveries = [
        record(11, 1, 9, event_id=1, total_amount=-1.0),
        record(15, 2, event_id=1),
    ]
    redeliveries += make_payments(12, [21.0] * 3, "card-a")

    *_, job = (
        deliver("fraud-decisions", batch)
        for batch in [originals, redeliveries][::order]
    )

    assert collect_rows(
        job.result(), "trip_id", "decision", "signals", "paid_amount"
    ) == [(1, "pass", [], 20.0)]


def test_late_weather_backfills_only_affected_partition_and_updates_gold(
    spark, deliver, tmp_path
):
    def make_trip_record(trip_id, pickup_hour):
        return record(
            trip_id,
            trip_id,
            pickup_time=utc(f"{pickup_hour}:10"),
            dropoff_time=utc(f"{pickup_hour}:40"),
        )

    job = deliver(
        "fleet-lakehouse",
        [make_trip_record(1, "2025-03-04 15"), make_trip_record(2, "2025-03-06 15")],
    )
    assert set(collect_rows(job.result(), "weather_category")) == {("Unknown",)}
    files_before = list_parquet_files(tmp_path / "job" / "silver_trips")

    job.receive_weather(
        make_df(
            spark,
            "city_weather",
            [make_observation("2025-03-04 16:00", precipitation=0.5)],
        )
    )
    job.start(str(tmp_path / "inbox")).awaitTermination()

    silver_rows = collect_rows(
        job.silver.read().sort("trip_id"), "temperature_2m", "weather_category"
    )
    assert silver_rows == [(None, "Precipitation"), (None, "Unknown")]
    assert_same_rows(
        job.result().select("weather_category", "trip_count"),
        [("Precipitation", 1), ("Unknown", 1)],
    )
    assert {
        file.parts[-3]
        for file in list_parquet_files(tmp_path / "job" / "silver_trips") - files_before
    } == {"day=2025-03-04"}
    job.verify_against_bronze()

    job.gold.upsert(
        job.gold.read().withColumn("average_total_amount", F.lit(20.001)),
        job.gold.next_batch(),
    )
    with pytest.raises(GateError, match="gold groups differ"):
        job.verify_against_bronze()


def test_trip_is_late_only_if_all_deliveries_miss_ten_minute_grace_period(deliver):
    def make_trip_start(delivery_id, trip_id, arrival_minute, minute=59.999):
        return make_event(
            delivery_id,
            "trip_started",
            minute,
            trip_id=trip_id,
            ingested_at=after(arrival_minute),
        )

    deliver(
        "hourly-demand",
        [
            make_trip_start(1, 1, 70),
            make_trip_start(2, 2, 70.001),
            make_trip_start(3, 3, 500),
            make_trip_start(4, None, 0),
        ],
    )
    job = deliver(
        "hourly-demand",
        [
            make_trip_start(5, 3, 65),
            make_trip_start(6, 1, 900),
            make_trip_start(7, 1, 60, minute=60),
        ],
    )

    assert_same_rows(
        job.result(), [("new_york", NOON, 3, 1), ("new_york", after(60), 1, 0)]
    )


def test_vehicle_state_keeps_latest_valid_gps_fix(deliver):
    def make_gps_fix(delivery_id, minute, zone_id, **fields):
        return {
            **make_event(
                delivery_id,
                "position",
                minute,
                zone_id=zone_id,
                latitude=0.0,
                longitude=180.0,
            ),
            **fields,
        }

    deliver(
        "vehicle-state",
        [
            make_gps_fix(5, 0, 1),
            make_gps_fix(9, 0, 2, event_id=6),
            make_gps_fix(10, 9, 3, ingested_at=after(8.999)),
        ],
    )
    job = deliver(
        "vehicle-state",
        [
            make_gps_fix(6, 0, None),
            make_gps_fix(11, -1, 4),
            make_gps_fix(12, 5, 5, longitude=0.0),
        ],
    )

    assert collect_rows(job.result()) == [
        (1, 6, NOON, "new_york", None, 0.0, 180.0, None)
    ]


def test_card_velocity_window_includes_start_and_excludes_end(deliver):
    def make_payment(delivery_id, card, minute, trip_id=None, **fields):
        return make_event(
            delivery_id, "payment", minute, card_token=card, trip_id=trip_id, **fields
        )

    deliver(
        "card-velocity",
        [
            make_payment(1, "a", 0, 1),
            make_payment(2, "a", 15, 1),
            make_payment(3, "b", 0),
            make_payment(4, "b", 15),
        ],
    )
    job = deliver(
        "card-velocity",
        [
            make_payment(5, "a", 29.999),
            make_payment(6, "b", 30),
            make_payment(7, "b", 15, event_id=4),
            make_payment(8, "B", 9),
        ],
    )

    assert collect_rows(job.result()) == [("a", NOON, 3, 1)]


def test_deduplication_keeps_lowest_delivery_id_per_event_id_in_any_arrival_order(
    deliver,
):
    deliver(
        "event-deduplication",
        [
            make_event(5, "payment", event_id=1),
            make_event(2, "position"),
            make_event(3, "position"),
        ],
    )
    job = deliver(
        "event-deduplication",
        [make_event(1, "refund", -(10**7)), make_event(9, "refund", 10**7, event_id=2)],
    )

    result_df = job.result().select("event_id", "delivery_id", "event_type")
    assert_same_rows(
        result_df, [(1, 1, "refund"), (2, 2, "position"), (3, 3, "position")]
    )
