"""Parsing of completed-trip messages from the regional gateways, whose JSON bodies have two schema versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.functions import json_fields as js
from rainfare.operators.columns import with_columns_evaluated_once

OK = "ok"
IDENTIFIERS = ("event_id", "trip_id", "vehicle_id")
DECODED_COLUMNS = (
    *IDENTIFIERS,
    "city",
    "event_time",
    "trip_distance",
    "total_amount",
    "currency",
)

# A timestamp formatted as YYYY-MM-DDTHH:mm:ss, followed by Z or a UTC offset.
_TIME_WITH_OFFSET = r"\A.{10}T.{8}(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])\z"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Add ``status`` and, for 'ok' messages, the decoded fields normalized to a common schema.

    Invalid messages get the first matching status of 'malformed', 'unsupported_version', 'missing_id' and
    'bad_time'. Version 1 has a top-level amount and no currency, while version 2 nests both under ``fare``.
    An optional field with the wrong JSON type becomes null without affecting other fields.
    """
    body, version = F.col("_body"), F.col("_version")
    parsed = with_columns_evaluated_once(messages, {"_body": js.parse_object("body")})
    typed = with_columns_evaluated_once(
        parsed,
        {
            "_version": js.as_integer(js.get_field(body, "schema_version")),
            "_fare": js.as_object(js.get_field(body, "fare")),
            **{name: js.as_integer(js.get_field(body, name)) for name in IDENTIFIERS},
            "city": js.as_string(js.get_field(body, "city")),
            "_stamp": js.as_string(js.get_field(body, "event_time")),
            "trip_distance": js.as_number(js.get_field(body, "trip_distance")),
        },
    )
    fare = F.col("_fare")
    status = (
        F.when(body.isNull(), "malformed")
        .when(version.isNull() | ~version.isin(1, 2), "unsupported_version")
        .when(F.greatest(*map(F.isnull, IDENTIFIERS)), "missing_id")
        .when(F.isnull("event_time"), "bad_time")
        .otherwise(OK)
    )
    validated = with_columns_evaluated_once(
        typed, {"event_time": _parse_timestamp(F.col("_stamp"))}
    ).withColumns(
        {
            "status": status,
            "total_amount": js.as_number(
                js.get_field(F.when(version == 1, body).otherwise(fare), "total_amount")
            ),
            "currency": F.when(
                version == 2, js.as_string(js.get_field(fare, "currency"))
            ),
        }
    )
    decoded_columns = [
        F.when(F.col("status") == OK, F.col(name)).alias(name)
        for name in DECODED_COLUMNS
    ]
    return validated.select(*messages.columns, "status", *decoded_columns)


def profile_schema_drift(messages: DataFrame) -> DataFrame:
    """Return message counts and first/last seen times per schema version, top-level field and JSON type."""
    body = F.col("_body")
    return (
        with_columns_evaluated_once(messages, {"_body": js.parse_object("body")})
        .withColumn(
            "schema_version", js.as_integer(js.get_field(body, "schema_version"))
        )
        .withColumn("field_name", F.explode(js.field_names(body)))
        .groupBy(
            "schema_version",
            "field_name",
            js.json_type(js.get_field(body, F.col("field_name"))).alias("json_type"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def _parse_timestamp(raw_timestamp: Column) -> Column:
    """Parse a timestamp string with a UTC offset, returning null if it is invalid."""
    offset_minutes = (
        F.substr(raw_timestamp, F.lit(20))
        .try_cast("interval hour to minute")
        .cast("long")
    )
    offset_seconds = F.when(raw_timestamp.endswith("Z"), 0).otherwise(
        offset_minutes * clock.MINUTE
    )
    instant = clock.instant_at_offset(
        clock.parse_local_timestamp(F.substring(raw_timestamp, 1, 19)), offset_seconds
    )
    return F.when(raw_timestamp.rlike(_TIME_WITH_OFFSET), instant)
