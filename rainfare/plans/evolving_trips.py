"""Validated trip table with schema evolution, for deliveries that add, drop, rename or retype columns.

Each delivery is stored in its own partition with its source types, so schema changes never rewrite existing data.
On read, every delivery is cast to the current table schema, which is derived from the schema history.
"""

import re
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from rainfare.operators.columns import union_by_name
from rainfare.operators.gates import GateError, require_no_rows
from rainfare.policy import DEFAULT_POLICY, TripPolicy
from rainfare.sinks import folders
from rainfare.sinks.datasets import Dataset
from rainfare.sinks.tables import BatchTable
from rainfare.trips.validation import REQUIRED_COLUMNS, validate_trips

BAD_SCHEMA = "bad_schema"

# Ordered from narrowest to widest. Widening is lossless, except that floating-point types round large integers.
_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")
_LARGEST_EXACT_DOUBLE = 2**53


@dataclass(frozen=True)
class SchemaHistoryEntry:
    """A column's name and type in one delivery, and its ``changes`` relative to the previous table schema."""

    delivery: str
    column_name: str
    delivered_as: str | None
    delivered_type: str | None
    table_type: str
    changes: list[str]


_HISTORY_SCHEMA = (
    "delivery string, column_name string, delivered_as string, delivered_type string, table_type string, "
    "changes array<string>"
)


class EvolvingTripTable:
    """Table of all delivered trips, with their source columns plus ``delivery`` and ``rejection_reasons``.

    Column names are lowercased and matched case-insensitively or through ``renames``. Numeric types are widened, new
    columns are added, and missing columns are null. The schema history is written last and commits the delivery.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        renames: Mapping[str, str] | None = None,
        policy: TripPolicy = DEFAULT_POLICY,
    ) -> None:
        self._spark = spark
        self._path = f"{output_dir}/trip_deliveries"
        self._policy = policy
        self._renames = {old.lower(): new for old, new in (renames or {}).items()}
        self._histories = BatchTable(spark, output_dir, "schema_history")

    def load_folder(self, input_dir: str) -> None:
        """Load each ``<delivery>.parquet`` file or subdirectory in name order."""
        for name in sorted(
            folders.list_matching_names(self._spark, input_dir, "*.parquet")
        ):
            self.load(
                name.removesuffix(".parquet"),
                self._spark.read.parquet(f"{input_dir}/{name}"),
            )

    def load(self, delivery: str, trips: DataFrame) -> None:
        """Add a delivery, or overwrite an existing one with the same name.

        Raises ``GateError`` before writing anything if a required column is missing or a type is incompatible.
        """
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", delivery):
            raise ValueError(f"delivery cannot name a folder: {delivery!r}")
        history = self._entries()
        entries = self._reconcile(
            delivery, trips, {entry.column_name: entry.table_type for entry in history}
        )
        renamed_df = trips.toDF(*map(self._table_name, trips.columns))
        self._require_exact_doubles(
            entries, renamed_df, *([self.read()] if history else [])
        )

        Dataset(self._spark, self._path, f"delivery={delivery}").replace(
            validate_trips(renamed_df, self._policy)
        )
        if (
            _get_delivery_schemas(history).get(delivery)
            != _get_delivery_schemas(entries)[delivery]
        ):
            history_rows = [
                (number, *astuple(entry))
                for number, entry in enumerate(history + entries)
            ]
            history_df = self._spark.createDataFrame(
                history_rows, f"entry_number int, {_HISTORY_SCHEMA}"
            )
            self._histories.write(
                history_df.repartition(1), self._histories.next_batch()
            )

    def history(self) -> DataFrame:
        """Return the schema history.

        Each load that added a delivery or changed its schema has one numbered ``SchemaHistoryEntry`` per column.
        """
        return self._histories.read(self._histories.batches()[-1:])

    def read(self) -> DataFrame:
        """Read all deliveries, cast to the current schema. Deliveries with the same source schema share a scan."""
        history = self._entries(required=True)
        paths_by_schema = defaultdict(list)
        for delivery, source_schema in _get_delivery_schemas(history).items():
            paths_by_schema[source_schema].append(f"{self._path}/delivery={delivery}")
        table_types = {entry.column_name: entry.table_type for entry in history}
        dfs = []
        for source_schema, paths in paths_by_schema.items():
            schema = self._spark.read.parquet(paths[0]).schema.add("delivery", "string")
            df = (
                self._spark.read.schema(schema)
                .option("basePath", self._path)
                .parquet(*paths)
            )
            dfs.append(
                df.withColumns(
                    {
                        name: df[f"`{name}`"].cast(table_types[name])
                        for name, _ in source_schema
                    }
                )
            )
        return union_by_name(*dfs)

    def _entries(self, required: bool = False) -> list[SchemaHistoryEntry]:
        if not required and not self._histories.batches():
            return []
        return [
            SchemaHistoryEntry(*row[1:]) for row in sorted(self.history().collect())
        ]

    def _table_name(self, raw_name: str) -> str:
        return self._renames.get(raw_name.lower(), raw_name).lower()

    def _reconcile(
        self, delivery: str, trips: DataFrame, schema: Mapping[str, str]
    ) -> list[SchemaHistoryEntry]:
        entries = {}
        for raw_name, dtype in trips.dtypes:
            name = self._table_name(raw_name)
            if name in entries or name == "delivery":
                raise GateError(
                    BAD_SCHEMA, f"{delivery} has a second column that is called {name}"
                )
            diff = {
                "added": name not in schema,
                "renamed": raw_name != name,
                "retyped": schema.get(name, dtype) != dtype,
            }
            widened = _common_type(name, schema.get(name, dtype), dtype)
            entries[name] = SchemaHistoryEntry(
                delivery, name, raw_name, dtype, widened, [k for k in diff if diff[k]]
            )
        if missing := [name for name in REQUIRED_COLUMNS if name not in entries]:
            raise GateError(
                BAD_SCHEMA,
                f"{delivery} lacks the required columns: {', '.join(missing)}",
            )
        absent = {
            name: SchemaHistoryEntry(delivery, name, None, None, dtype, ["absent"])
            for name, dtype in schema.items()
        }
        return list((absent | entries).values())

    @staticmethod
    def _require_exact_doubles(
        entries: list[SchemaHistoryEntry], *dfs: DataFrame
    ) -> None:
        double_columns = {
            entry.column_name for entry in entries if entry.table_type == "double"
        }
        for df in dfs:
            for name in (
                name
                for name, dtype in df.dtypes
                if dtype == "bigint" and name in double_columns
            ):
                out_of_range = df.select(f"`{name}`").filter(
                    f"abs(double(`{name}`)) >= {_LARGEST_EXACT_DOUBLE}"
                )
                require_no_rows(
                    out_of_range,
                    BAD_SCHEMA,
                    f"{name} has integers that a double cannot hold",
                )


def _get_delivery_schemas(
    history: list[SchemaHistoryEntry],
) -> dict[str, frozenset[tuple[str, str]]]:
    """Return the stored schema of each delivery as a set of (column name, type) pairs."""
    latest = defaultdict(dict)
    for entry in history:
        latest[entry.delivery][entry.column_name] = entry.delivered_type
    return {
        delivery: frozenset(field for field in types.items() if field[1])
        for delivery, types in latest.items()
    }


def _common_type(name: str, table_type: str, source_type: str) -> str:
    if table_type == source_type:
        return table_type
    if table_type not in _NUMERIC_TYPES or source_type not in _NUMERIC_TYPES:
        raise GateError(
            BAD_SCHEMA,
            f"{name} is stored as {table_type}, which cannot be reconciled with {source_type}",
        )
    wider_type = max(table_type, source_type, key=_NUMERIC_TYPES.index)
    return "double" if wider_type == "float" else wider_type
