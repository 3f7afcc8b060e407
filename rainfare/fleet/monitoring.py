"""Health and capacity metrics for the event pipeline: delays, outages, acknowledgements, vehicles and supply."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.fleet.events import (
    EVENT_ORDER,
    first_deliveries,
    with_event_blocks,
    has_event_type,
    get_sparse_first_deliveries,
)
from rainfare.functions import clock
from rainfare.functions.numeric import sum_or_zero
from rainfare.operators.columns import union_by_name
from rainfare.operators.ranks import nearest_rank, values_at_ranks
from rainfare.operators.sequences import with_previous, with_running_total

# 2^14 registers keep the standard error of a distinct count below 1%.
_HLL_LG_CONFIG_K = 14


def compute_ingestion_delays(deliveries: DataFrame) -> DataFrame:
    """Compute redelivery counts, clock skew counts and exact delay percentiles per city and UTC ingestion date.

    Delays are measured on first deliveries only. Negative delays count as clock skew and are excluded from the
    percentiles.
    """
    group_keys = ["city", "ingest_date"]
    percentiles = {
        "median_delay_seconds": nearest_rank(50),
        "p95_delay_seconds": nearest_rank(95),
        "max_delay_seconds": nearest_rank(100),
    }
    with_delay = deliveries.withColumns(
        {
            "ingest_date": clock.utc_date("ingested_at"),
            "delay": clock.seconds_between("event_time", "ingested_at"),
        }
    )
    events = first_deliveries(with_delay, [*group_keys, "delay"]).withColumn(
        "ahead", F.col("delay") < 0
    )
    delivery_counts = with_delay.groupBy(*group_keys).agg(
        F.count("*").alias("arrivals")
    )
    is_clock_ahead = F.col("ahead")
    return (
        union_by_name(
            values_at_ranks(events, [*group_keys, "ahead"], "delay", percentiles),
            delivery_counts,
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("arrivals").alias("deliveries"),
            (F.sum("arrivals") - sum_or_zero("value_count")).alias("redeliveries"),
            sum_or_zero(F.when(is_clock_ahead, F.col("value_count"))).alias(
                "clock_ahead"
            ),
            *(
                F.max(F.when(~is_clock_ahead, F.col(name))).alias(name)
                for name in percentiles
            ),
        )
    )


def with_acknowledgement(commands: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``acked_at``, the target vehicle's first acknowledgement at or after ``issued_at`` (null if none)."""
    join_keys = ["command_id", "vehicle_id"]
    acks = events.filter(has_event_type("command_ack")).select(*join_keys, "event_time")
    # Spark can only split the skewed partition of a command with many acknowledgements if this is an inner join.
    first_acks = (
        acks.join(commands, join_keys)
        .filter("event_time >= issued_at")
        .groupBy("command_id")
        .agg(F.min("event_time").alias("acked_at"))
    )
    return commands.join(first_acks, "command_id", "left")


def compute_acknowledgement_rates(
    commands: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Summarize commands acknowledged on time, late or never, per city and UTC issue date."""
    acked_in_time = F.expr("acked_at <= expires_at")
    columns = ["event_type", "command_id", "vehicle_id", "event_time"]
    return (
        with_acknowledgement(
            commands,
            get_sparse_first_deliveries(
                deliveries, columns, has_event_type("command_ack")
            ),
        )
        .groupBy("city", clock.utc_date("issued_at").alias("issue_date"))
        .agg(
            F.count("*").alias("commands"),
            F.count_if(acked_in_time).alias("acked_in_time"),
            F.count_if(~acked_in_time).alias("acked_after_expiry"),
            F.count_if(F.isnull("acked_at")).alias("never_acked"),
            (F.count_if(acked_in_time) / F.count("*")).alias("ack_rate"),
            F.mean(
                F.when(acked_in_time, clock.seconds_between("issued_at", "acked_at"))
            ).alias("average_ack_seconds"),
        )
    )


def find_offline_periods(
    deliveries: DataFrame, delay_threshold_seconds: int = 5 * clock.MINUTE
) -> DataFrame:
    """Group each vehicle's consecutive buffered (late-arriving) events into offline periods."""
    window_args = (["vehicle_id"], EVENT_ORDER, F.col("block"))
    events = first_deliveries(
        deliveries, ["vehicle_id", "event_time", "ingested_at"]
    ).withColumn(
        "buffered",
        clock.seconds_between("event_time", "ingested_at") > delay_threshold_seconds,
    )
    buffered = with_previous(
        with_event_blocks(events, "vehicle_id", deliveries), *window_args, ["buffered"]
    ).filter("buffered")
    period_start_flag = F.when(F.col("previous.buffered"), 0).otherwise(1)
    return (
        with_running_total(
            buffered, *window_args, period_start_flag, into="period_number"
        )
        .groupBy("vehicle_id", "period_number")
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("buffered_events"),
            F.max("ingested_at").alias("caught_up_at"),
        )
    )


def estimate_active_vehicles(deliveries: DataFrame) -> DataFrame:
    """Estimate daily and weekly active vehicles per city and UTC date, with total and peak per-minute deliveries.

    The rolling 7-day estimate merges the daily HyperLogLog sketches, so vehicle IDs are scanned only once.
    """
    group_keys = ["city", "ingest_date"]
    with_date = deliveries.withColumn("ingest_date", clock.utc_date("ingested_at"))
    throughput = (
        with_date.groupBy(*group_keys, clock.floor_utc("ingested_at", clock.MINUTE))
        .agg(F.count("*").alias("rows"))
        .groupBy(*group_keys)
        .agg(F.sum("rows").alias("deliveries"), F.max("rows").alias("peak_per_minute"))
    )
    weekly_window = (
        Window.partitionBy("city")
        .orderBy(F.unix_date("ingest_date"))
        .rangeBetween(-6, 0)
    )
    vehicle_counts = (
        with_date.groupBy(*group_keys)
        .agg(F.hll_sketch_agg("vehicle_id", _HLL_LG_CONFIG_K).alias("sketch"))
        .select(
            *group_keys,
            F.hll_sketch_estimate("sketch").alias("daily_vehicles"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(weekly_window)).alias(
                "weekly_vehicles"
            ),
        )
    )
    return throughput.join(vehicle_counts, group_keys)


def compute_supply_and_demand(deliveries: DataFrame) -> DataFrame:
    """Count distinct available vehicles and distinct started trips per zone and UTC hour."""
    activity = deliveries.withColumns(
        {
            "hour_start": clock.floor_utc("event_time", clock.HOUR),
            "free_vehicle": F.when(
                has_event_type("position") & F.col("available"), F.col("vehicle_id")
            ),
            "started_trip": F.when(has_event_type("trip_started"), F.col("trip_id")),
        }
    )
    is_relevant = F.expr(
        "zone_id IS NOT NULL AND coalesce(free_vehicle, started_trip) IS NOT NULL"
    )
    return (
        first_deliveries(
            activity,
            ["zone_id", "hour_start", "free_vehicle", "started_trip"],
            is_relevant,
        )
        .drop("event_id")
        .distinct()
        .groupBy("zone_id", "hour_start")
        .agg(
            F.count("free_vehicle").alias("free_vehicles"),
            F.count("started_trip").alias("pickups"),
        )
        .withColumn("pickups_per_vehicle", F.try_divide("pickups", "free_vehicles"))
    )
