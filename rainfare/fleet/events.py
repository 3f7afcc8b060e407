"""Deduplication and ordering helpers for the fleet's at-least-once event log.

Each row of the log is a *delivery*. An *event* is the first delivery (lowest ``delivery_id``) of an ``event_id``,
even if later deliveries have a different payload.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions import clock
from rainfare.operators.sequences import with_bounded_blocks

EVENT_ORDER = ("event_time", "event_id")


def has_event_type(*event_types: str) -> Column:
    """Return a predicate that is true when ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def first_deliveries(
    deliveries: DataFrame, columns: Sequence[str], predicate: Column | None = None
) -> DataFrame:
    """Deduplicate events and return ``event_id`` and ``columns`` for those whose first delivery matches ``predicate``.

    Filtering before deduplication could select a redelivery when the first delivery fails the predicate. Non-matching
    rows are therefore still aggregated, but with a null payload so that only their two ids are shuffled.
    """
    payload = F.struct(*dict.fromkeys(columns))
    if predicate is not None:
        payload = F.when(predicate, payload)
    deduped = deliveries.groupBy("event_id").agg(
        F.min_by(payload, "delivery_id").alias("_first")
    )
    return deduped.filter("_first IS NOT NULL").select("event_id", "_first.*")


def get_sparse_first_deliveries(
    deliveries: DataFrame, columns: Sequence[str], predicate: Column
) -> DataFrame:
    """Deduplicate events like ``first_deliveries``, optimized for a highly selective predicate.

    The predicate is pushed down to the scan. For non-matching rows, only the two id columns are read, and they feed
    a hash aggregate.
    """
    first_ids = deliveries.groupBy("event_id").agg(
        F.min("delivery_id").alias("first_id")
    )
    candidates = deliveries.filter(predicate).select(
        "event_id", "delivery_id", *columns
    )
    return (
        candidates.join(first_ids, "event_id")
        .filter("delivery_id <= first_id")
        .select("event_id", *columns)
    )


def with_event_blocks(
    events: DataFrame, key: str, deliveries: DataFrame | None = None
) -> DataFrame:
    """Add a ``block`` column that partitions each key's events for sorting by ``EVENT_ORDER``.

    A block is one hour, or part of a skewed hour. Pass the source ``deliveries`` to avoid running deduplication just
    to detect skewed hours.
    """
    return with_bounded_blocks(
        events,
        [key],
        EVENT_ORDER,
        clock.time_block_index("event_time", clock.HOUR),
        deliveries,
    )
