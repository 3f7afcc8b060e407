"""Copy a data directory and inject the edge cases that the table constraints allow.

All injected anomalies are synthetic: nulls, conflicting duplicates, hot keys, unusual names and malformed payloads.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from rainfare.sources.catalog import SCHEMAS, table_path
from tests.support import INF, NAN, make_export_text, make_hourly_lines, trip, utc, wall

EDGE_CASE_NUMBERS = [None, NAN, INF, -INF, 0.0, -1.0]
COLUMNS_MUTATED_IN_DUPLICATES = [
    "trip_id",
    "event_type",
    "total_amount",
    "vehicle_id",
    "zone_id",
    "city",
    "event_time",
]
NON_NULL_COLUMNS = {
    "taxi_trips": "",
    "trip_uploads": "upload_id",
    "weather_files": "file_name series fetched_at file_text",
    "city_weather": "city observed_at",
    "taxi_zones": "zone_id city",
    "cities": "city gateway_region time_zone currency",
    "fx_rates": "currency rate_date",
    "fleet_events": "delivery_id event_id vehicle_id city schema_version event_type event_time ingested_at",
    "gateway_messages": "message_id gateway_region received_at",
    "receipts": "receipt_id trip_id receipt_version created_at",
    "vehicle_commands": "command_id vehicle_id issued_at expires_at",
    "delivery_attempts": "log_id attempted_at",
}


def write_distorted_tables(source_dir: str, target_dir: str, seed: int = 7) -> None:
    rng = random.Random(seed)
    for table_name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, table_name))
        rows = table.to_pylist()
        _DISTORTIONS.get(table_name, lambda *_: None)(rows, rng)
        for row in rows:
            for column, value in row.items():
                if (
                    column not in NON_NULL_COLUMNS[table_name].split()
                    and rng.random() < 0.02
                ):
                    row[column] = (
                        rng.choice(EDGE_CASE_NUMBERS)
                        if isinstance(value, float)
                        else None
                    )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            table_path(target_dir, table_name),
            row_group_size=500,
        )


def write_empty_tables(source_dir: str, target_dir: str) -> None:
    for table_name in SCHEMAS:
        pq.write_table(
            pq.read_schema(table_path(source_dir, table_name)).empty_table(),
            table_path(target_dir, table_name),
        )


def _distort_trips(rows: list[dict], chance: random.Random) -> None:
    for row in chance.sample(rows, len(rows) // 3):
        row.update(
            pu_location_id=chance.choice([1, 1, 1, 2, 3, 4]),
            do_location_id=chance.choice([2, 2, 2, 3, 4, 5]),
        )
    for _ in range(400):
        pickup_time = wall("2024-01-17 09:30") + timedelta(
            seconds=chance.randrange(0, 3600, 5)
        )
        duration_seconds = chance.randrange(600, 1200, 5)
        rows.append(
            trip(
                pickup_time.isoformat(),
                duration_seconds,
                total_amount=chance.randrange(50_000) / 1000,
            )
        )
    rows.extend(trip("2024-01-31 23:59:59.999999") for _ in range(60))
    rows.extend(
        map(
            trip,
            [
                "2023-11-05 01:50",
                "2024-03-10 02:10",
                "2024-03-10 01:55",
                "1969-12-31 23:50",
            ],
        )
    )


def _distort_exports(rows: list[dict], _: random.Random) -> None:
    month_lines = make_hourly_lines("2024-01-01 05:00", 745, precipitation=0.4)
    files = {
        "empty.csv": ("empty", ""),
        "007": ("header only", make_export_text([])),
        "_a b+c/ü=%41:.csv": ("Twin", make_export_text(month_lines, ending="\r\n")),
        "twin.csv": ("twin", make_export_text(month_lines)),
        "nowhere.csv": ("nowhere", make_export_text(month_lines, at="91.0,0.0")),
        "far.csv": ("far", make_export_text(month_lines, at="-40.0,179.9")),
        "return.csv": (
            "return",
            make_export_text(
                ["2024-01-02T00:00,0.0,3,0.0", "2024-01-02T00:00,-0.0,3,0", "stray\r"]
            ),
        ),
    }
    for file_name, (series, text) in files.items():
        rows.append(
            {
                "file_name": file_name,
                "series": series,
                "fetched_at": utc("2024-02-02"),
                "file_text": text,
            }
        )


def _cities(rows: list[dict], _: random.Random) -> None:
    rows.append(
        {
            "city": "test_depot",
            "gateway_region": "a/b c",
            "time_zone": "Mars/Olympus",
            "currency": "USD",
        }
    )
    rows.append(
        {
            "city": "hill_town",
            "gateway_region": "007",
            "time_zone": "Asia/Kathmandu",
            "currency": "NPR",
        }
    )


def _distort_events(rows: list[dict], chance: random.Random) -> None:
    hot_trip_id = next(row["trip_id"] for row in rows if row["trip_id"])
    for row in rows:
        if chance.random() < 1 / 3 and row["event_type"] != "command_ack":
            row.update(vehicle_id=1, card_token=row["card_token"] and "card-made-up")
        if chance.random() < 0.15:
            row["trip_id"] = row["trip_id"] and hot_trip_id
        if chance.random() < 0.3:
            row["city"] = chance.choice(
                ["test_depot", "hill_town", "kaldrapur", "New_York "]
            )
    for original in chance.choices(rows, k=len(rows) // 4) + [rows[0]] * 100:
        duplicate = {
            **original,
            "ingested_at": original["ingested_at"]
            + timedelta(minutes=chance.randrange(3000)),
        }
        mutated_column = chance.choice(COLUMNS_MUTATED_IN_DUPLICATES)
        duplicate[mutated_column] = chance.choice(rows)[mutated_column]
        rows.append(duplicate)
    for delivery_id, row in zip(
        chance.sample(range(-len(rows), len(rows)), len(rows)), rows
    ):
        row["delivery_id"] = delivery_id


def _distort_messages(rows: list[dict], _: random.Random) -> None:
    common_fields = '"event_id":1,"trip_id":2,"vehicle_id":3,"event_time":"2024-01-05T10:00:00+05:30"'
    bodies = [
        "{}",
        "null",
        '"{}"',
        f'{{"schema_version":1,{common_fields}}} trailing',
        f'{{"schema_version":"1",{common_fields}}}',
        f'{{"schema_version":1.0,{common_fields}}}',
        f'{{"schema_version":3,"schema_version":1,{common_fields},"city":5,"total_amount":"7"}}',
        f'{{"schema_version":2,{common_fields},"fare":[1],"total_amount":9,"city":"a\\"b\\u00e9"}}',
        f'{{"schema_version":2,{common_fields},"trip_id":9223372036854775808}}',
        f'{{"schema_version":2,{common_fields},"event_time":"2024-01-05T10:00:00-00:30"}}',
    ]
    for row, body in zip(rows, bodies):
        row["body"] = body


def _distort_receipts(rows: list[dict], chance: random.Random) -> None:
    for row in chance.sample(rows, len(rows) // 3):
        row["created_at"] = utc("2024-01-01") + timedelta(
            hours=chance.randrange(-50, 800)
        )
        row["delivered_at"] = row["created_at"] + timedelta(
            minutes=30 * chance.randrange(-3, 100)
        )


def _distort_attempts(rows: list[dict], chance: random.Random) -> None:
    for original in chance.choices(rows, k=len(rows) // 4):
        mutated_column = chance.choice(
            ["log_id", "idempotency_key", "attempted_at", "outcome"]
        )
        rows.append({**original, mutated_column: chance.choice(rows)[mutated_column]})
    for log_id, row in zip(chance.sample(range(len(rows)), len(rows)), rows):
        row["log_id"] = log_id


_DISTORTIONS = {
    "taxi_trips": _distort_trips,
    "weather_files": _distort_exports,
    "cities": _cities,
    "fleet_events": _distort_events,
    "gateway_messages": _distort_messages,
    "receipts": _distort_receipts,
    "delivery_attempts": _distort_attempts,
}
