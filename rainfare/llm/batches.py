"""Work on Arrow batches inside tasks, a bounded amount at a time."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from rainfare.llm.arrays import lengths_to_offsets, find_run_offsets
from rainfare.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

# Temporary arrays for this much text stay in the processor's cache. A row counts as some bytes even when empty.
CHUNK_BYTES = 2**19
_ROW_BYTES = 64


def map_batches(
    rows: DataFrame,
    work: Callable[..., Batches],
    schema: object,
    /,
    **arguments: object,
) -> DataFrame:
    """Pass each partition through ``work(batches, **arguments)``."""

    def run(batches: Batches) -> Batches:
        yield from work(batches, **arguments)
        # The worker process outlives its task, and Arrow would hold on to all that it ever needed at once.
        pa.default_memory_pool().release_unused()

    add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[..., pa.Table],
    schema: str,
    /,
    **arguments: object,
) -> DataFrame:
    """Pass each group, which the caller has bounded, through ``work(table, **arguments)``."""
    add_package_to_worker_path(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(
        lambda table: work(table, **arguments), schema
    )


def iter_chunks(
    batches: Batches, column: str = "text", max_bytes: int = CHUNK_BYTES
) -> Batches:
    """The same rows in slices that hold at most ``max_bytes`` of a column, apart from their first row."""
    for batch in batches:
        ends = np.cumsum(
            pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES, dtype=np.int64
        )
        for start, end in pairwise(find_run_offsets(ends // max_bytes)):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Iterator[pa.Table]:
    """Cut batches that are sorted by an integer key anew, so that no key is divided between two tables."""
    held = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_start = np.searchsorted(keys, keys[-1])
        if last_start or (held and held[-1][key][0].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, last_start)])
            held = []
        held.append(batch.slice(last_start))
    if held:
        yield pa.Table.from_batches(held)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binary values without nulls, end to end, and their offsets."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, end to end, and their offsets. A null list is empty."""
    return pc.list_flatten(values).to_numpy(), lengths_to_offsets(
        pc.list_value_length(values).fill_null(0).to_numpy()
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each sequence of a flat array."""
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """One list for each sequence of a flat array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def normalize_characters(
    texts: pa.Array, digits: bool
) -> tuple[np.ndarray, np.ndarray]:
    """A 16-bit code per character and the texts' offsets: letters in lower case, perhaps digits, and else zero."""
    joined = str(flatten_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return _folding(digits).take(np.frombuffer(joined, np.uint32)), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


@cache
def _folding(digits: bool) -> np.ndarray:
    characters = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
    kept = np.strings.isalnum(characters) if digits else np.strings.isalpha(characters)
    codes = np.zeros(len(characters), np.uint16)
    codes[kept] = [
        ord(character.lower()[0]) % 0xFFFF + 1
        for character in characters[kept].tolist()
    ]
    return codes
