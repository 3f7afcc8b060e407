"""Send history, retry scheduling and repositioning outcomes for vehicle commands."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import first_deliveries, has_event_type
from rainfare.fleet.monitoring import with_acknowledgement
from rainfare.functions import clock
from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import join_skewed
from rainfare.sinks.workspace import materialize

INITIAL_BACKOFF_SECONDS = 15

# After this many doublings, the backoff exceeds the interval between any two timestamps.
_MAX_BACKOFF_DOUBLINGS = 42


def build_send_history(
    commands: DataFrame, attempts: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Add ``ack_received_at``, attempt counts and ``last_sent_at`` to each command.

    A command is open from ``issued_at`` until ``open_until``: the earlier of its expiry and the arrival of its vehicle's
    acknowledgement. A command's log rows with the same timestamp count as one attempt, which is considered failed
    unless at least one has the outcome 'delivered'.
    """
    join_keys = ["command_id", "vehicle_id"]
    acks = deliveries.filter(has_event_type("command_ack")).select(
        *join_keys, "ingested_at"
    )
    first_acks = (
        join_skewed(acks, commands.select(*join_keys, "issued_at"), join_keys)
        .filter("ingested_at >= issued_at")
        .groupBy("command_id")
        .agg(F.min("ingested_at").alias("ack_received_at"))
    )
    command_status = commands.join(first_acks, "command_id", "left")
    command_status = materialize(
        command_status.withColumn(
            "open_until", F.least("expires_at", "ack_received_at")
        )
    )

    grouped_attempts = attempts.filter("command_id IS NOT NULL").groupBy(
        "command_id", "attempted_at"
    )
    deduped_attempts = grouped_attempts.agg(
        F.expr("NOT bool_or(outcome <=> 'delivered') AS failed")
    )
    sent_while_open = F.expr("issued_at <= attempted_at AND attempted_at < open_until")
    count_exprs = {
        "logged_attempts": F.count("*"),
        "failed_attempts": F.count_if("failed"),
        "needless_attempts": F.count_if(~sent_while_open),
    }
    last_sent_at = F.max(F.when(sent_while_open, F.col("attempted_at"))).alias(
        "last_sent_at"
    )
    attempt_stats = (
        join_skewed(
            deduped_attempts,
            command_status.select("command_id", "issued_at", "open_until"),
            ["command_id"],
        )
        .groupBy("command_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()), last_sent_at)
    )
    return command_status.join(attempt_stats, "command_id", "left").fillna(
        0, list(count_exprs)
    )


def schedule_retries(send_history: DataFrame) -> DataFrame:
    """Schedule retries with exponential backoff while each command is open.

    Returns one row per ``resend_at`` with the original payload. Delays are measured from the last send, or from
    ``issued_at`` if there was none.
    """
    base_time = F.coalesce("last_sent_at", "issued_at")
    delays = F.lit(
        [
            INITIAL_BACKOFF_SECONDS * 2**exponent
            for exponent in range(_MAX_BACKOFF_DOUBLINGS)
        ]
    )
    valid_delays = F.filter(
        delays, lambda delay: delay < clock.seconds_between(base_time, "open_until")
    )
    payload_cols = [
        "command_id",
        "vehicle_id",
        "command_type",
        "target_zone_id",
        "expires_at",
    ]
    retries = send_history.withColumn("wait", F.explode(valid_delays))
    return retries.select(
        *payload_cols, clock.add_seconds(base_time, F.col("wait")).alias("resend_at")
    )


def compute_reposition_outcomes(
    commands: DataFrame, deliveries: DataFrame, within_seconds: int = clock.HOUR
) -> DataFrame:
    """Join each 'reposition' command to its acknowledgement and the first pickup within the time limit.

    A pickup is attributed only to its vehicle's latest command. ``followed_expired`` flags vehicles that acknowledged
    after expiry and then still picked up in the target zone.
    """
    columns = ["event_type", "command_id", "vehicle_id", "event_time", "zone_id"]
    events = materialize(
        first_deliveries(
            deliveries, columns, has_event_type("command_ack", "trip_started")
        )
    )
    repositions = commands.filter("command_type = 'reposition'")
    pickups = _find_first_pickups(
        repositions, events.filter(has_event_type("trip_started")), within_seconds
    )
    acked_late = "acked_at > expires_at"
    at_target = "pickup.zone_id = target_zone_id"
    ack_status = f"CASE WHEN acked_at IS NULL THEN 'never_acked' WHEN {acked_late} THEN 'acked_after_expiry'"
    outcome = f"CASE WHEN pickup IS NULL THEN 'no_pickup' WHEN ({at_target}) IS NULL THEN 'unknown_zone'"
    return (
        with_acknowledgement(repositions, events)
        .join(pickups, "command_id", "left")
        .select(
            "command_id",
            "vehicle_id",
            "target_zone_id",
            F.expr(f"{ack_status} ELSE 'acked_in_time' END AS ack_status"),
            F.col("pickup.event_id").alias("pickup_event_id"),
            F.col("pickup.zone_id").alias("pickup_zone_id"),
            clock.seconds_between("issued_at", "pickup.event_time").alias(
                "wait_seconds"
            ),
            F.expr(
                f"{outcome} WHEN {at_target} THEN 'at_target' ELSE 'elsewhere' END AS outcome"
            ),
            F.expr(
                f"({acked_late} AND {at_target} AND pickup.event_time >= acked_at) IS TRUE AS followed_expired"
            ),
        )
    )


def _find_first_pickups(
    commands: DataFrame, trip_starts: DataFrame, within_seconds: int
) -> DataFrame:
    """Find each command's first pickup with an as-of join.

    Partitioning by time block limits skew from busy vehicles. Each command is replicated into the next block so it
    can match pickups across the boundary.
    """
    block = clock.time_block_index("event_time", within_seconds)
    command_events = commands.selectExpr(
        "vehicle_id",
        "issued_at AS event_time",
        "struct(issued_at, command_id) AS command",
    )
    timeline = union_by_name(
        command_events.withColumn("block", F.explode(F.array(block, block + 1))),
        trip_starts.select(
            "vehicle_id", "event_time", "event_id", "zone_id", block.alias("block")
        ),
    )
    latest_command = F.max("command").over(
        Window.partitionBy("vehicle_id", "block").orderBy("event_time")
    )
    return (
        timeline.withColumn("command", latest_command)
        .filter(
            F.isnotnull("event_id")
            & (
                clock.seconds_between("command.issued_at", "event_time")
                <= within_seconds
            )
        )
        .groupBy("command.command_id")
        .agg(F.min(F.struct("event_time", "event_id", "zone_id")).alias("pickup"))
    )
