"""Quarantine storage for rejected rows, with their source fields, raw values and ordered rejection reasons."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators import rules
from rainfare.policy import DEFAULT_POLICY, TripPolicy
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.tables import BatchTable
from rainfare.trips.validation import validate_trips

REJECTED_TRIPS = "rejected_trips"
REJECTED_WEATHER = "rejected_weather"


def quarantine(validated_df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Overwrite the dataset ``name`` with the rejected rows, even if there are none, and read it back."""
    dataset = Dataset(validated_df.sparkSession, output_dir, name)
    # Each input split has few rejected rows, so rebalance to avoid writing one small file per split.
    dataset.replace(rules.filter_rejected(validated_df).hint("rebalance"))
    return dataset.read()


class QuarantineHistory:
    """A quarantine partitioned by run, so runs can be compared and a retry overwrites only its own partition."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._path = f"{output_dir}/quarantine_runs"

    def record(self, run_name: str, validated_df: DataFrame) -> None:
        """Write a run's rejected rows. ``run_name`` must be a letter followed by any letters, digits, '_' or '-'."""
        if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_-]*", run_name):
            raise ValueError(f"run_name cannot name a folder: {run_name!r}")
        quarantine(validated_df, self._path, f"run_name={run_name}")

    def read(self) -> DataFrame:
        """Read the rejected rows of all runs, including the ``run_name`` partition column."""
        return self._spark.read.parquet(self._path)

    def compare(self, baseline_run: str, comparison_run: str) -> DataFrame:
        """Return the row count per rejection reason for two runs, and the change from the baseline."""
        run_column = F.col("run_name")
        counts = {
            f"{name}_count": F.count_if(run_column == name)
            for name in (baseline_run, comparison_run)
        }
        count_change = (
            counts[f"{comparison_run}_count"] - counts[f"{baseline_run}_count"]
        )
        return (
            self.read()
            .filter(run_column.isin(baseline_run, comparison_run))
            .select(run_column, F.explode(rules.REASONS_COLUMN).alias("reason"))
            .groupBy("reason")
            .agg(
                *(count.alias(name) for name, count in counts.items()),
                count_change.alias("count_change"),
            )
        )


class TripStore:
    """Accepted and quarantined trip tables, with support for replaying the quarantine when the policy changes.

    Trips have no primary key, so moves between the tables cannot be verified row by row. Instead, each step
    writes a batch of released trips and then the next quarantine generation, which commits the step. An
    interrupted step has no visible effect on either table.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._released = BatchTable(spark, output_dir, "accepted_trips")
        self._generations = BatchTable(spark, output_dir, "quarantined_trips")

    def load(self, trips: DataFrame, policy: TripPolicy = DEFAULT_POLICY) -> None:
        """Validate raw trips and load them into an empty store, recording each trip's ``original_reasons``."""
        if self._generations.batches():
            raise ValueError("the store has already been loaded")
        self._split(
            validate_trips(trips, policy).withColumn(
                "original_reasons", F.col(rules.REASONS_COLUMN)
            )
        )

    def replay(self, policy: TripPolicy) -> None:
        """Revalidate quarantined trips from their source fields and release those that now pass."""
        self._split(validate_trips(self.quarantined(), policy))

    def accepted(self) -> DataFrame:
        """Return the trips accepted in the initial load or released by a replay."""
        return self._released.read(self._generations.batches())

    def quarantined(self) -> DataFrame:
        """Return the trips still in quarantine, with their latest rejection reasons."""
        return self._generations.read(self._generations.batches()[-1:])

    def census(self) -> DataFrame:
        """Count trips per combination of rejection reasons, and those whose reasons changed since the initial load."""
        all_trips = (
            self.accepted()
            .withColumn("store", F.lit("accepted"))
            .unionByName(self.quarantined().withColumn("store", F.lit("quarantine")))
        )
        return all_trips.groupBy(rules.format_reasons(), "store").agg(
            F.count("*").alias("trip_count"),
            F.count_if(F.col(rules.REASONS_COLUMN) != F.col("original_reasons")).alias(
                "changed_count"
            ),
        )

    def _split(self, validated_df: DataFrame) -> None:
        batch_id = self._generations.next_batch()
        self._released.write(rules.accepted(validated_df), batch_id)
        self._generations.write(
            rules.filter_rejected(validated_df).hint("rebalance"), batch_id
        )
