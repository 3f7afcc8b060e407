"""Grid-based single-linkage clustering of 2D points, without pairwise comparisons.

Two points in a group are connected if both coordinates differ by at most ``radius`` (Chebyshev distance). On a
grid with that cell size, all points in a cell are connected, so each cell reduces to one row regardless of
density. Only neighbouring cells need to be compared, which gives a graph with at most four edges per cell.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.graphs import connected_components
from rainfare.operators.keyed import join_null_safe
from rainfare.sinks.workspace import materialize

# Offsets from the source ("near") cell to the target ("far") cell, covering each neighbouring pair once.
_NEIGHBOUR_OFFSETS_SQL = (
    "inline(array((1, 0), (0, 1), (1, 1), (1, -1))) AS (step_x, step_y)"
)

_COLUMNS_PER_STRIP = 60


def cluster_grid_cells(
    points: DataFrame, group_keys: Sequence[str], radius: int, /, **aggregates: Column
) -> DataFrame:
    """Return the grid cells of all clusters with at least two points, labelled with a ``cluster`` ID.

    ``points`` must have non-null integer columns ``x`` and ``y``, and may be scanned twice. Each output row has the
    group keys, the ``points`` count, the bounding box (``min_x``, ``max_x``, ``min_y``, ``max_y``) and the given
    aggregates. A few isolated points may also be returned as singleton clusters.
    """
    cell_keys = [*group_keys, "cell_x", "cell_y"]
    binned = points.selectExpr(
        "*",
        *(
            f"({dim} - pmod({dim}, {radius})) div {radius} AS cell_{dim}"
            for dim in "xy"
        ),
    )
    bounds = [
        F.expr(f"{bound}({dim}) AS {bound}_{dim}")
        for dim in "xy"
        for bound in ("min", "max")
    ]
    cells = binned.groupBy(*cell_keys).agg(
        F.count("*").alias("points"),
        *bounds,
        *(value.alias(name) for name, value in aggregates.items()),
    )
    cells = materialize(
        _drop_isolated_points(cells, group_keys).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )

    pairs = materialize(_pairs_with_close_bounds(cells, cell_keys, radius))
    edges = pairs.filter("settled").select("source", "target")
    candidate_pairs = pairs.filter("NOT settled")
    if not candidate_pairs.isEmpty():
        edges = edges.union(
            _pairs_with_close_points(candidate_pairs, binned, cell_keys, radius)
        )
    joined = cells.join(connected_components(edges), "node", "left")
    return joined.withColumn("cluster", F.coalesce("component", "node")).drop(
        "node", "component", "cell_x", "cell_y"
    )


def _drop_isolated_points(cells: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Drop single-point cells with no other cell in the same or an adjacent grid column. This prunes most cells.

    The window is partitioned into strips of grid columns to split skewed groups. Cells on a strip boundary are
    kept because they may have a neighbour in the adjacent strip.
    """
    cell_x = F.col("cell_x")
    strip_start = cell_x - F.pmod(cell_x, F.lit(_COLUMNS_PER_STRIP))
    strip_window = Window.partitionBy(*group_keys, strip_start).orderBy(cell_x)
    min_distance = F.least(
        cell_x - F.coalesce(F.lag(cell_x).over(strip_window), strip_start - 1),
        F.coalesce(F.lead(cell_x).over(strip_window), strip_start + _COLUMNS_PER_STRIP)
        - cell_x,
    )
    return (
        cells.withColumn("nearest", min_distance)
        .filter("nearest <= 1 OR points > 1")
        .drop("nearest")
    )


def _pairs_with_close_bounds(
    cells: DataFrame, cell_keys: Sequence[str], radius: int
) -> DataFrame:
    """Return neighbouring cell pairs whose bounding boxes are within ``radius``, keyed by the target cell.

    ``settled`` marks pairs whose bounding boxes alone prove they are connected: the cells differ on only one
    axis, or every corner of both boxes is an actual point.
    """
    bbox = F.expr(
        "struct(min_x, max_x, min_y, max_y, min_x = max_x OR min_y = max_y AS thin)"
    )
    src = cells.select(
        *cell_keys, F.col("node").alias("source"), bbox.alias("near")
    ).selectExpr("*", _NEIGHBOUR_OFFSETS_SQL)
    dst = cells.select(*cell_keys, F.col("node").alias("target"), bbox.alias("far"))
    return (
        join_null_safe(_shift_cells(src, "1"), dst, cell_keys)
        .filter(
            f"greatest(far.min_x - near.max_x, far.min_y - near.max_y, near.min_y - far.max_y) <= {radius}"
        )
        .withColumn(
            "settled", F.expr("step_x * step_y = 0 OR (near.thin AND far.thin)")
        )
        .drop("near", "far")
    )


def _pairs_with_close_points(
    pairs: DataFrame, points: DataFrame, cell_keys: Sequence[str], radius: int
) -> DataFrame:
    """Return the diagonal cell pairs that contain a connected pair of points.

    On each axis, a target point is within ``radius`` of a source point if and only if its offset within its cell,
    measured in the step direction, is no greater than the source point's. A sweep along x with a running minimum
    of y checks both axes at once.
    """
    endpoints = _shift_cells(
        pairs.selectExpr("*", "explode(array(false, true)) AS is_far"),
        "IF(is_far, 0, -1)",
    )
    y_offset = f"pmod(y, {radius}) * step_y"
    sweep_window = Window.partitionBy("source", "target").orderBy("along")
    return (
        join_null_safe(points.select(*cell_keys, "x", "y"), endpoints, cell_keys)
        .groupBy("source", "target", F.pmod("x", F.lit(radius)).alias("along"))
        .agg(
            F.expr(f"min({y_offset}) FILTER (WHERE is_far) AS far_least"),
            F.expr(f"max({y_offset}) FILTER (WHERE NOT is_far) AS near_greatest"),
        )
        .withColumn(
            "linked", F.min("far_least").over(sweep_window) <= F.col("near_greatest")
        )
        .filter("linked")
        .select("source", "target")
        .distinct()
    )


def _shift_cells(cells: DataFrame, steps_sql: str) -> DataFrame:
    return cells.withColumns(
        {
            f"cell_{dim}": F.expr(f"cell_{dim} + step_{dim} * {steps_sql}")
            for dim in "xy"
        }
    )
