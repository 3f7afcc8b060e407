"""Test data builders and helpers for comparing Spark results with expected rows."""

import math
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rainfare.registry import build_sql_statement
from rainfare.sources.catalog import SCHEMAS, table_path
from rainfare.sources.weather_exports import HEADER

NAN, INF = math.nan, math.inf
NEW_YORK_CITY = ("new_york", "americas", "America/New_York", "USD")

Rows = DataFrame | pa.Table | list


class DuckDBTables:
    """Expose the tables in a data directory as DuckDB views."""

    def __init__(self, folder: str) -> None:
        self.folder = folder
        self._database = duckdb.connect()
        self._database.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            self._database.read_parquet(table_path(folder, table)).create_view(table)

    def arrow(self, sql: str) -> pa.Table:
        return self._database.sql(sql).to_arrow_table()

    def specified(self, query_name: str) -> pa.Table:
        """Run a named query's SQL specification against these tables."""
        return self.arrow(build_sql_statement(query_name))

    def rows(self, sql: str, *cte_names: str) -> list[tuple]:
        """Run ``sql`` and return its rows, with the library statements in ``cte_names`` available as CTEs."""
        ctes = ", ".join(
            f"{name} AS ({build_sql_statement(name)})" for name in cte_names
        )
        return collect_rows(self.arrow(f"WITH {ctes} {sql}" if cte_names else sql))


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def wall(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame from tuples or dicts. ``schema`` is a DDL string or an input table name."""
    fields = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(fields.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in result order. TIMESTAMP values are timezone-aware; TIMESTAMP_NTZ values are naive."""
    if isinstance(result, DataFrame):
        result = (result.select(*columns) if columns else result).toArrow()
    return list(zip(*(column.to_pylist() for column in result.columns)))


def collect_values(result: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(result, column)]


def assert_same_rows(actual: Rows, expected: Rows, within: float = 1e-9) -> None:
    """Assert rows match in any order, counting duplicates. ``within`` is the float tolerance; NaN equals NaN."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=False,
    ):
        rows_match = left == right or all(
            _values_match(a, b, within) for a, b in zip(left, right, strict=True)
        )
        assert rows_match, f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    exact_keys = [
        (0,) if value is None or isinstance(value, float) else (1, value)
        for value in row
    ]
    return exact_keys, [
        f"{value + 0.0:.7g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left, right, within: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=within, abs_tol=within) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows the session's tasks read from files and caches during ``action``."""

    def get_records_read() -> int:
        metrics = (
            spark.sparkContext._jsc.sc()
            .env()
            .metricsSystem()
            .getSourcesByName("executor")
            .head()
        )
        return metrics.METRIC_INPUT_RECORDS_READ().getCount()

    before = get_records_read()
    action()
    return get_records_read() - before


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of result bytes the session's tasks sent to the driver during ``action``."""
    counter = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_RESULT_SIZE()
    )
    before = counter.getCount()
    action()
    return counter.getCount() - before


def trip(
    pickup: str | None = "2024-01-10 08:15", seconds: float | None = 900, **fields
) -> dict:
    """Build a ``taxi_trips`` row with valid defaults."""
    start = wall(pickup or "2024-01-10 08:15")
    return {
        "vendor_id": 1,
        "tpep_pickup_datetime": start if pickup else None,
        "tpep_dropoff_datetime": (
            None if seconds is None else start + timedelta(seconds=seconds)
        ),
        "passenger_count": 2.0,
        "trip_distance": 3.5,
        "pu_location_id": 7,
        "do_location_id": 9,
        "payment_type": 1,
        "total_amount": 21.0,
        **fields,
    }


NOON = utc("2024-01-10 12:00")


def after(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_event(delivery_id: int, event_type: str, minute: float = 0, **fields) -> dict:
    """Build a ``fleet_events`` row ``minute`` minutes after ``NOON``, with no ingestion lag by default."""
    return {
        "delivery_id": delivery_id,
        "event_id": delivery_id,
        "vehicle_id": 1,
        "city": "new_york",
        "schema_version": 2,
        "event_type": event_type,
        "event_time": after(minute),
        "ingested_at": after(minute),
        **fields,
    }


def record(delivery_id: int, trip_id: int | None, minute: float = 0, **fields) -> dict:
    """Build a ``trip_completed`` event with a valid trip payload. ``fields`` overrides the defaults."""
    payload = {
        "pickup_time": after(-20),
        "dropoff_time": NOON,
        "trip_distance": 4.0,
        "total_amount": 20.0,
    }
    return {
        **make_event(delivery_id, "trip_completed", minute, trip_id=trip_id, **payload),
        **fields,
    }


def make_export_text(
    lines: list[str],
    offset: object = 0,
    header: str = HEADER,
    ending: str = "\n",
    at: str = "40.7,-74.0",
) -> str:
    """Build the CSV text of a weather export from observation lines."""
    metadata_header = (
        "latitude,longitude,elevation,utc_offset_seconds,timezone,timezone_abbreviation"
    )
    return ending.join(
        [metadata_header, f"{at},12.0,{offset},GMT,GMT", "", header, *lines]
    )


def make_hourly_lines(start: str, hours: int, precipitation: float = 0.0) -> list[str]:
    timestamps = (wall(start) + timedelta(hours=hour) for hour in range(hours))
    return [
        f"{timestamp:%Y-%m-%dT%H:%M},{timestamp.hour % 9}.5,3,{precipitation}"
        for timestamp in timestamps
    ]


def make_export_row(
    file_name: str,
    lines: list[str],
    series: str = "park",
    fetched_at: str = "2024-02-02",
    **export_options,
) -> tuple:
    """Build a ``weather_files`` row."""
    return file_name, series, utc(fetched_at), make_export_text(lines, **export_options)


def make_observation(
    timestamp: str, temperature: float | None = 1.0, precipitation: float | None = 0.0
) -> tuple:
    """Build a ``city_weather`` row for New York at the given UTC timestamp."""
    return "new_york", utc(timestamp), temperature, 3, precipitation


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))
