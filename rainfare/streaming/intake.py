"""Ingestion jobs that route raw records to a clean table or to a quarantine or dead-letter table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.functions.numeric import sum_or_zero
from rainfare.operators import rules
from rainfare.operators.columns import union_by_name
from rainfare.operators.gates import require_same_rows
from rainfare.operators.keyed import top_row_per_key, prefer_lowest
from rainfare.policy import DEFAULT_POLICY, TripPolicy
from rainfare.session import run_concurrently
from rainfare.sinks.tables import BatchTable, KeyedTable, MergedTable
from rainfare.sinks.workspace import cached
from rainfare.sources.gateway_messages import DECODED_COLUMNS, OK, decode_messages
from rainfare.sources.weather_exports import audit_headers, parse_exports
from rainfare.streaming.job import StreamJob
from rainfare.trips.validation import RAW_TIME_COLUMNS, SOURCE_DROPOFF, validate_trips
from rainfare.weather.enrichment import accept_and_enrich
from rainfare.weather.series import (
    MEASURES,
    SERIES_HOUR_KEY,
    SOURCE_PRECEDENCE,
    merge_resolved,
    resolve_conflicts,
)
from rainfare.weather.validation import get_accepted_city_weather, validate_weather


class TripIntake(StreamJob):
    """Validate incoming New York trip files, enrich the accepted trips and quarantine the rejected ones."""

    source_table = "taxi_trips"
    static_tables = ("city_weather",)

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        city_weather: DataFrame,
        policy: TripPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(spark, output_dir)
        self.enriched = BatchTable(spark, output_dir, "enriched_trips")
        self.quarantine = BatchTable(spark, output_dir, "rejected_trips")
        self._weather = get_accepted_city_weather(city_weather, period=policy.period)
        self._policy = policy

    def arrival_position(self) -> Column:
        return F.unix_micros(self._policy.period.clock.instant(SOURCE_DROPOFF))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        enriched = accept_and_enrich(batch_df, self._weather, self._policy).drop(
            *RAW_TIME_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: self.enriched.write(enriched, batch_id),
            lambda: self.quarantine.write(
                rules.filter_rejected(validate_trips(batch_df, self._policy)), batch_id
            ),
        )

    def result(self) -> DataFrame:
        """Count stored trips by sink, pickup date and label (the weather category or the rejection reasons)."""
        pickup_date = self._policy.period.clock.date("pickup_time")
        enriched = self.enriched.read().select(
            F.lit("enriched"), pickup_date, "weather_category"
        )
        quarantined = self.quarantine.read().select(
            F.lit("quarantine"), pickup_date, rules.format_reasons()
        )
        routed = enriched.union(quarantined).toDF("sink", "pickup_date", "label")
        return routed.groupBy(*routed.columns).agg(F.count("*").alias("trip_count"))


class WeatherIntake(StreamJob):
    """Quarantine invalid exports and lines, and keep the highest-precedence observation per series and hour.

    Each batch resolves its own conflicts and upserts the result without reading any table. The table merges rows by
    source precedence, so arrival order does not matter and the stream is stateless.
    """

    source_table = "weather_files"
    # This much compressed text is about two million lines, which a task can hold and sort in memory.
    batch_bytes_per_core = 8 * 2**20

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.received = BatchTable(spark, output_dir, "received_files")
        self.dead_letters = BatchTable(spark, output_dir, "refused_files")
        self.quarantine = BatchTable(spark, output_dir, "rejected_weather")
        self.hours = MergedTable(
            spark, output_dir, "weather_hours", SERIES_HOUR_KEY, merge_resolved
        )

    def arrival_position(self) -> Column:
        return F.unix_micros("fetched_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = validate_weather(
            parse_exports(_repartition_for_parsing(batch_df, "file_name"))
        )
        # Parse once for both tables. Only the few rejected lines are cached with all their columns.
        rejected_row = F.when(rules.is_rejected(), F.struct("*")).alias("line")
        validated = lines.select(
            *SERIES_HOUR_KEY,
            *SOURCE_PRECEDENCE,
            *MEASURES,
            rules.REASONS_COLUMN,
            rejected_row
        )
        with cached(validated):
            self.hours.upsert(resolve_conflicts(rules.accepted(validated)), batch_id)
            run_concurrently(
                self.spark,
                lambda: self.received.write(batch_df.drop("file_text"), batch_id),
                lambda: self.dead_letters.write(
                    audit_headers(batch_df).filter("NOT passes"), batch_id
                ),
                lambda: self.quarantine.write(
                    rules.filter_rejected(validated).select("line.*"), batch_id
                ),
            )

    def result(self) -> DataFrame:
        """Summarize rejected files, quarantined lines and stored hourly observations per series."""
        combined = union_by_name(
            self.received.read().select("series"),
            self.dead_letters.read().selectExpr("series", "true AS refused"),
            self.quarantine.read().selectExpr("series", "true AS quarantined"),
            self.hours.read().select(*SERIES_HOUR_KEY, "precipitation"),
        )
        return combined.groupBy("series").agg(
            F.count("refused").alias("refused_files"),
            F.count("quarantined").alias("quarantined_lines"),
            F.count("observed_at").alias("stored_hours"),
            F.count_if(F.col("precipitation") > 0).alias("wet_hours"),
            sum_or_zero("precipitation").alias("total_precipitation"),
            F.max("observed_at").alias("last_observed_at"),
        )


class MessageIntake(StreamJob):
    """Archive every gateway message, decode both schema versions into one table and dead-letter the rest."""

    source_table = "gateway_messages"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.archive = BatchTable(
            spark,
            output_dir,
            "raw_messages",
            partition_by=["gateway_region", "arrival_date"],
        )
        self.decoded = BatchTable(spark, output_dir, "decoded_messages")
        self.dead_letters = BatchTable(spark, output_dir, "dead_letters")

    def arrival_position(self) -> Column:
        return F.unix_micros("received_at")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.archive.write(
                batch_df.withColumn("arrival_date", clock.utc_date("received_at")),
                batch_id,
            ),
            lambda: self._route(
                _repartition_for_parsing(batch_df, "message_id"), batch_id
            ),
        )

    def verify_against_archive(self) -> None:
        """Decode the archive again and raise ``GateError`` if the result differs from the stored decoded rows."""
        replayed = decode_messages(self.archive.read().drop("arrival_date"))
        require_same_rows(
            self._usable(replayed), self.decoded.read(), "the table of decoded messages"
        )

    def result(self) -> DataFrame:
        """Return every message with its status and, for 'ok' messages, the decoded fields."""
        all_messages = self.decoded.read().unionByName(
            self.dead_letters.read(), allowMissingColumns=True
        )
        return all_messages.select("message_id", "status", *DECODED_COLUMNS)

    def _route(self, messages: DataFrame, batch_id: int) -> None:
        with cached(decode_messages(messages)) as decoded:
            self.decoded.write(self._usable(decoded), batch_id)
            self.dead_letters.write(
                decoded.filter(decoded.status != OK).drop(*DECODED_COLUMNS), batch_id
            )

    @staticmethod
    def _usable(decoded: DataFrame) -> DataFrame:
        return decoded.filter(decoded.status == OK).select(
            "message_id", "received_at", "status", *DECODED_COLUMNS
        )


class EventDeduplication(StreamJob):
    """Deduplicate events, keeping the first delivery regardless of how late a duplicate arrives.

    ``dropDuplicates`` would keep whichever duplicate it processed first. Instead, the state tracks each event's
    lowest ``delivery_id``, and only that delivery is stored.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self.events = KeyedTable(spark, output_dir, "events", ["event_id"])

    def transform(self, stream: DataFrame) -> DataFrame:
        min_delivery_ids = stream.groupBy("event_id").agg(
            F.min("delivery_id").alias("delivery_id")
        )
        return union_by_name(
            stream.withColumn("arrived", F.lit(True)), min_delivery_ids
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        first_deliveries = top_row_per_key(
            batch_df, ["event_id"], [prefer_lowest("delivery_id"), "arrived"]
        )
        self.events.upsert(first_deliveries.filter("arrived").drop("arrived"), batch_id)

    def result(self) -> DataFrame:
        """Return the deduplicated events with all columns."""
        return self.events.read()


def _repartition_for_parsing(df: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores: parsing dominates the cost, but compressed text is rarely big enough to split."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
