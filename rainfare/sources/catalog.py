"""Schemas and readers for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from rainfare.sinks import folders

SCHEMAS = {
    "taxi_trips": """
        vendor_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
        passenger_count double, trip_distance double, rate_code int, store_and_fwd_flag string,
        pu_location_id bigint, do_location_id bigint, payment_type int, fare_amount double, extra double,
        mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double,
        congestion_surcharge double, airport_fee double, total_amount double""",
    "trip_uploads": """
        upload_id bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, passenger_count double,
        trip_distance double, total_amount double""",
    "weather_files": "file_name string, series string, fetched_at timestamp, file_text string",
    "city_weather": """
        city string, observed_at timestamp, temperature_2m double, weather_code int, precipitation double""",
    "taxi_zones": """
        zone_id bigint, city string, district string, zone_name string, latitude double, longitude double""",
    "cities": "city string, gateway_region string, time_zone string, currency string",
    "fx_rates": "currency string, rate_date date, usd_per_unit double",
    "fleet_events": """
        delivery_id bigint, event_id bigint, vehicle_id bigint, city string, schema_version int,
        event_type string, event_time timestamp, ingested_at timestamp, trip_id bigint, command_id bigint,
        zone_id bigint, latitude double, longitude double, available boolean, pickup_time timestamp,
        dropoff_time timestamp, passenger_count double, trip_distance double, total_amount double,
        currency string, card_token string""",
    "gateway_messages": "message_id bigint, gateway_region string, received_at timestamp, body string",
    "receipts": """
        receipt_id bigint, trip_id bigint, receipt_version int, city string, total_amount double,
        created_at timestamp, delivered_at timestamp""",
    "vehicle_commands": """
        command_id bigint, vehicle_id bigint, city string, command_type string, target_zone_id bigint,
        issued_at timestamp, expires_at timestamp""",
    "delivery_attempts": """
        log_id bigint, command_id bigint, receipt_id bigint, idempotency_key string, attempted_at timestamp,
        outcome string""",
}

# Trip files come from external sources and vary in timestamp types and optional columns, so their schema is inferred.
_INFERRED_SCHEMA_TABLES = {"taxi_trips", "trip_uploads"}

# Spark's minimum split size per scan task. For compressed text, this is about a million lines or messages.
_MIN_SPLIT_BYTES = 4 * 2**20


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table lazily."""
    reader = (
        spark.read
        if table in _INFERRED_SCHEMA_TABLES
        else spark.read.schema(SCHEMAS[table])
    )
    return reader.parquet(table_path(data_dir, table))


def read_text_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table of expensive-to-parse text, repartitioning by key if it is too small to split across all cores."""
    df = read_table(spark, data_dir, table)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        folders.size_in_bytes(spark, table_path(data_dir, table))
        < parallelism * _MIN_SPLIT_BYTES
    ):
        return df.repartition(parallelism, df.columns[0])
    return df
