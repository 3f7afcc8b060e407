"""A day-partitioned ledger for looking up all events of the trips affected by a micro-batch without a full scan.

Duplicate deliveries of an event may differ and arrive out of order, so a batch can add an event to a trip or retract
one. Every relevant delivery is therefore written to a day partition. Streaming state tracks each event's lowest
``delivery_id`` and the partitions holding each event and trip. When these cannot be derived from a delivery itself,
an index entry is written to each partition, so all of a trip's partitions can be found from any one of them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.columns import union_by_name
from rainfare.operators.keyed import top_row_per_key, prefer_lowest
from rainfare.sinks.tables import DailyLog, collect_distinct_days
from rainfare.sinks.workspace import materialize, drop_materialized


@dataclass(frozen=True)
class ReprocessingScope:
    """The records that a micro-batch must reprocess.

    ``copies`` holds all stored deliveries of the batch's events, and ``filed`` those of the trips they reference.
    ``events`` holds the first delivery of each event in those trips' day partitions, plus adjacent days if requested.
    """

    copies: DataFrame
    filed: DataFrame
    events: DataFrame

    @property
    def trip_events(self) -> DataFrame:
        """All current events of the trips affected by the batch."""
        return self.events.join(
            self.copies.select("trip_id").distinct(), "trip_id", "left_semi"
        )


class TripLedger:
    """Persist ``columns``, including ``trip_id``, for deliveries with a non-null ``day``."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        columns: Sequence[str],
        margin_days: int = 0,
    ) -> None:
        self._log = DailyLog(spark, output_dir, "trip_ledger")
        self._content = [name for name in columns if name != "trip_id"]
        self._margin_days = margin_days

    def track(self, stream: DataFrame) -> DataFrame:
        """Return ledger entries as an update-mode stream. A delivery with a null ``day`` can only supersede others."""
        deliveries = stream.filter("day IS NOT NULL").select(
            "event_id",
            "delivery_id",
            "trip_id",
            F.array("day").alias("days"),
            F.struct(self._content).alias("content"),
        )
        state_keys_expr = "stack(2, event_id, NULL, NULL, IF(day IS NULL, NULL, trip_id)) AS (event_id, trip_id)"
        index_entries = (
            stream.selectExpr("delivery_id", "day", state_keys_expr)
            .filter("coalesce(event_id, trip_id) IS NOT NULL")
            .groupBy("event_id", "trip_id")
            .agg(
                *map(
                    F.expr,
                    [
                        "min(delivery_id) AS delivery_id",
                        "count(*) AS seen",
                        "collect_set(day) AS days",
                    ],
                )
            )
            .filter("seen > 1 AND size(days) > IF(event_id IS NULL, 1, 0)")
        )
        return union_by_name(deliveries, index_entries.drop("seen"))

    @contextmanager
    def revising(
        self, entries: DataFrame, batch_id: int
    ) -> Iterator[ReprocessingScope]:
        """Append one batch of ``track`` output and yield its reprocessing scope, valid until the context exits."""
        entries = materialize(entries.withColumn("day", F.explode("days")))
        self._log.append(entries, batch_id)
        same_day_entries = self._log.read(collect_distinct_days(entries))
        deliveries = materialize(
            _extract_deliveries(same_day_entries).join(
                entries.select("event_id").distinct(), "event_id", "left_semi"
            )
        )
        trip_ids = deliveries.select("trip_id").distinct()

        days = (
            same_day_entries.join(trip_ids, "trip_id", "left_semi")
            .select(F.explode("days"))
            .union(entries.select("day"))
        )
        date_range = F.sequence(
            F.date_sub("col", self._margin_days), F.date_add("col", self._margin_days)
        )
        scoped_entries = self._log.read(
            collect_distinct_days(
                days.distinct().select(F.explode(date_range).alias("day"))
            )
        )
        precedence = [prefer_lowest("delivery_id"), F.isnotnull("content")]
        deduplicated = top_row_per_key(
            scoped_entries.filter("event_id IS NOT NULL").drop("days"),
            ["event_id"],
            precedence,
        )
        events = materialize(_extract_deliveries(deduplicated))
        yield ReprocessingScope(
            deliveries,
            _extract_deliveries(scoped_entries).join(trip_ids, "trip_id", "left_semi"),
            events,
        )
        drop_materialized(entries, deliveries, events)


def _extract_deliveries(entries: DataFrame) -> DataFrame:
    return entries.filter("content IS NOT NULL").select(
        "event_id", "trip_id", "day", "content.*"
    )
