"""Outboxes that resume from the sender's delivery log to retry unacknowledged commands and undelivered receipts.

Each run inserts only missing rows, in a batch that is visible only once committed, so it is safe to interrupt and rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.fleet.commands import schedule_retries, build_send_history
from rainfare.fleet.receipts import with_delivery_status
from rainfare.sinks.tables import BatchTable
from rainfare.sinks.workspace import materialize


class CommandOutbox:
    """Outbox of vehicle command retries. Each has a resend time and keeps the command's original ID and expiry."""

    inputs = ("vehicle_commands", "delivery_attempts", "fleet_events")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.resends = BatchTable(spark, output_dir, "command_outbox")

    def run(
        self, commands: DataFrame, attempts: DataFrame, deliveries: DataFrame
    ) -> DataFrame:
        """Enqueue the retries that are due and return each command's status and attempt counts."""
        history = materialize(build_send_history(commands, attempts, deliveries))
        self.resends.add_missing(schedule_retries(history), ["command_id", "resend_at"])
        resends_by_command = self.resends.read().groupBy("command_id")
        resend_stats = resends_by_command.agg(
            F.count("*").alias("resends"), F.max("resend_at").alias("last_resend_at")
        )
        return (
            history.join(resend_stats, "command_id", "left")
            .fillna(0, ["resends"])
            .selectExpr(
                "command_id",
                "vehicle_id",
                "IF(ack_received_at <= expires_at, 'acknowledged', 'expired') AS status",
                "ack_received_at",
                "logged_attempts",
                "failed_attempts",
                "needless_attempts",
                "resends",
                "last_resend_at",
                "logged_attempts + resends AS total_attempts",
            )
        )


class ReceiptRecovery:
    """Routes retryable receipts to ``tasks``, one task per receipt, and rejected receipts to ``dead_letters``."""

    inputs = ("receipts", "delivery_attempts")

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self.tasks = BatchTable(spark, output_dir, "receipt_retries")
        self.dead_letters = BatchTable(spark, output_dir, "receipt_dead_letters")

    def run(self, receipts: DataFrame, attempts: DataFrame) -> DataFrame:
        """Populate both tables and return each receipt's status. Retries reuse the original idempotency key, if any."""
        statuses = materialize(with_delivery_status(receipts, attempts))
        id_columns = ["receipt_id", "trip_id", "receipt_version"]
        key_expr = (
            "coalesce(original_key, 'recovered-' || receipt_id) AS idempotency_key"
        )
        self.tasks.add_missing(
            statuses.filter("status = 'retry'").selectExpr(*id_columns, key_expr),
            ["receipt_id"],
        )
        self.dead_letters.add_missing(
            statuses.filter("status = 'dead_letter'").drop("status"), ["receipt_id"]
        )
        return statuses.select(
            *id_columns, "attempts", "copies_delivered", "status", "original_key"
        )
