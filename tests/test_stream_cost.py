"""Check that the number of rows read by a small micro-batch does not grow with unrelated history."""

import os
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from rainfare.plans.current_trips import CurrentTrips
from rainfare.session import scoped_settings
from rainfare.streaming.catalog import STREAM_JOBS
from tests.support import (
    NOON,
    assert_same_rows,
    make_export_row,
    make_df,
    make_hourly_lines,
    record,
    measure_rows_read,
)

JOBS = {**STREAM_JOBS, "current-trips": CurrentTrips}


def day_of_events(number: int) -> list[dict]:
    """Build 20 trip events on a distinct day, as redeliveries whose first deliveries have not yet arrived."""
    noon = NOON + timedelta(days=5 * number + 100)
    timestamps = {
        "event_time": noon,
        "pickup_time": noon - timedelta(minutes=20),
        "dropoff_time": noon,
    }
    return [
        record(10**6 + n, n, event_id=n, **timestamps)
        for n in range(20 * number, 20 * number + 20)
    ]


def late_first_delivery(number: int) -> list[dict]:
    return [{**day_of_events(number)[0], "delivery_id": number, "total_amount": 7.0}]


def day_of_weather(number: int) -> list[tuple]:
    return [
        make_export_row(
            f"{number}.csv", make_hourly_lines("2024-01-01", 24), series=str(number)
        )
    ]


@pytest.mark.parametrize(
    ("name", "batches"),
    [
        ("event-deduplication", 34),
        ("current-trips", 34),
        ("weather-intake", 5),
        ("vehicle-shifts", 5),
        ("fleet-lakehouse", 4),
        ("fraud-decisions", 4),
    ],
)
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, small, tmp_path, name, batches
):
    job = JOBS[name].from_data_folder(spark, small.folder, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    make_history, make_update = (
        (day_of_weather,) * 2
        if name == "weather-intake"
        else (day_of_events, late_first_delivery)
    )
    input_dir.mkdir()

    def ingest_and_count_reads(*deliveries: list) -> int:
        for rows in deliveries:
            pq.write_table(
                make_df(spark, job.source_table, rows).toArrow(),
                input_dir / f"{len(os.listdir(input_dir))}.parquet",
            )
        with scoped_settings(spark, {"spark.sql.shuffle.partitions": 1}):
            return measure_rows_read(
                spark,
                lambda: job.start(str(input_dir), files_per_batch=1).awaitTermination(),
            )

    ingest_and_count_reads(make_history(0) + make_history(1))
    baseline_rows_read = ingest_and_count_reads(make_update(0))
    ingest_and_count_reads(*map(make_history, range(2, batches)))

    assert 0 < ingest_and_count_reads(make_update(1)) <= baseline_rows_read


def test_weather_intake_keeps_latest_download_without_stateful_operators(
    spark, tmp_path
):
    job = JOBS["weather-intake"](spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    newer = make_export_row(
        "a.csv", make_hourly_lines("2024-01-01", 2, 0.5), fetched_at="2024-02-02"
    )
    older = make_export_row(
        "b.csv",
        [*make_hourly_lines("2024-01-01", 3) * 2, "2024-01-01T05:00,1,3,-1"],
        fetched_at="2024-02-01",
    )

    for export in (newer, older):
        make_df(spark, job.source_table, [export]).write.mode("append").parquet(
            input_dir
        )
        query = job.start(input_dir)
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []

    assert_same_rows(
        job.hours.read().select(
            "file_name", "line_number", "precipitation", "candidate_count"
        ),
        [("a.csv", 5, 0.5, 3), ("a.csv", 6, 0.5, 3), ("b.csv", 10, 0.0, 2)],
    )
    assert_same_rows(
        job.quarantine.read().selectExpr(
            "file_name", "raw_weather_row", "array_join(rejection_reasons, ',')"
        ),
        [("b.csv", "2024-01-01T05:00,1,3,-1", "invalid_precipitation")],
    )
