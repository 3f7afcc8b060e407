"""Tests for schema drift across deliveries. The unusual columns and types are synthetic."""

import pytest
from pyspark.sql import functions as F

from rainfare import GateError, cli
from rainfare.plans.evolving_trips import EvolvingTripTable
from tests.support import assert_same_rows, list_parquet_files, make_df, trip


@pytest.fixture
def trips(spark):
    return make_df(spark, "taxi_trips", [trip(airport_fee=1.75)])


@pytest.fixture
def table(spark, trips, tmp_path) -> EvolvingTripTable:
    old_trips = trips.drop("airport_fee").withColumnRenamed(
        "pu_location_id", "PULocationID"
    )
    table = EvolvingTripTable(spark, str(tmp_path), {"pulocationid": "pu_location_id"})
    table.load("2023", old_trips.withColumn("passenger_count", F.lit(3).cast("long")))
    return table


def test_schema_evolution_preserves_existing_rows_and_records_changes(
    spark, table, trips, tmp_path
):
    new_trips = trips.withColumns({"passenger_count": F.lit(-1.5)}).withColumnRenamed(
        "airport_fee", "Airport_Fee"
    )
    table.load("2024", new_trips.drop("vendor_id"))

    reopened = EvolvingTripTable(spark, str(tmp_path))
    columns = [
        "delivery",
        "vendor_id",
        "pu_location_id",
        "passenger_count",
        "airport_fee",
        "rejection_reasons",
    ]
    expected = [
        ("2023", 1, 7, 3.0, None, []),
        ("2024", None, 7, -1.5, 1.75, ["invalid_passenger_count"]),
    ]
    assert_same_rows(reopened.read().select(columns), expected)
    schema_changes = (
        reopened.history()
        .filter("delivery = '2024' AND size(changes) > 0")
        .select("column_name", "changes")
    )
    assert dict(schema_changes.collect()) == {
        "vendor_id": ["absent"],
        "passenger_count": ["retyped"],
        "airport_fee": ["added", "renamed"],
    }


def test_reloaded_delivery_overwrites_only_its_own_rows(table, trips):
    table.load("2024", trips)
    history = table.history().collect()

    table.load("2024", trips.union(trips))

    assert_same_rows(
        table.read().groupBy("delivery").count(), [("2023", 1), ("2024", 2)]
    )
    assert table.history().collect() == history


@pytest.mark.parametrize(
    ("spoil", "problem"),
    [
        (
            lambda trips: trips.drop("total_amount"),
            "lacks the required columns: total_amount",
        ),
        (
            lambda trips: trips.withColumn("rate_code", F.lit("one")),
            "cannot be reconciled",
        ),
        (
            lambda trips: trips.withColumn("extra", F.lit(2**53 + 1)),
            "a double cannot hold",
        ),
        (lambda trips: trips.withColumn("PULocationID", F.lit(1)), "second column"),
    ],
)
def test_invalid_delivery_is_rejected_without_modifying_table(
    table, trips, tmp_path, spoil, problem
):
    files_before = list_parquet_files(tmp_path)

    with pytest.raises(GateError, match=problem):
        table.load("2023", spoil(trips))

    assert list_parquet_files(tmp_path) == files_before


def test_cli_loads_deliveries_from_directory(spark, trips, tmp_path):
    trips.write.parquet(f"{tmp_path}/in/first.parquet")
    trips.withColumnRenamed("extra", "Surcharge").write.parquet(
        f"{tmp_path}/in/second.parquet"
    )

    path_args = ["--trips", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    assert (
        cli.main(["load-deliveries", *path_args, "--rename", "Surcharge", "extra"]) == 0
    )

    stored = EvolvingTripTable(spark, f"{tmp_path}/out").read()
    assert stored.count() == 2 and "surcharge" not in stored.columns
