"""Split a stored table into consecutive batches to simulate incremental arrival."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_by_position(df: DataFrame, position: Column, count: int) -> list[DataFrame]:
    """Split ``df`` into ``count`` batches of roughly equal size by ranges of an integer ``position``.

    Every row belongs to exactly one batch. Rows with a null position go in the first.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1: {count}")
    if count == 1:
        return [df]
    (bounds,) = df.agg(
        F.percentile_approx(position, [i / count for i in range(1, count)], 100 * count)
    ).first()
    bounds = bounds or [0] * (count - 1)
    ranges = [(position > low) & (position <= high) for low, high in pairwise(bounds)]
    return [
        df.filter(cond)
        for cond in (
            position.isNull() | (position <= bounds[0]),
            *ranges,
            position > bounds[-1],
        )
    ]
