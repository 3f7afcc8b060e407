"""Test generic DataFrame operators against brute-force results on inputs with hot keys, ties and nulls."""

import math
import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import pytest
from pyspark.sql import functions as F

from rainfare import GateError
from rainfare.operators import graphs, keyed, sequences
from rainfare.operators.batches import split_by_position
from rainfare.operators.gates import require_same_rows
from rainfare.operators.nearest import find_nearest_site
from rainfare.operators.profiling import positive_quantiles
from rainfare.operators.proximity import cluster_grid_cells
from rainfare.operators.ranks import exact_median, nearest_rank, values_at_ranks
from rainfare.operators.sampling import sample_per_group
from rainfare.operators.sequences import (
    with_bounded_blocks,
    with_previous,
    with_running_total,
)
from rainfare.registry import named_queries
from rainfare.session import scoped_settings
from tests.support import (
    assert_same_rows,
    executed_plan,
    make_df,
    collect_rows,
    collect_values,
)


def compute_reference_components(edges) -> dict:
    """Map each node to the lowest ID in its connected component by merging sets. Self-loops are ignored."""
    components = {}
    for source, target in edges:
        if source != target:
            merged = components.get(source, {source}) | components.get(target, {target})
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def test_connected_components_merge_across_chunks(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-300, 300), 600)
    random_edges = [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    edges = [
        *pairwise(chain),
        *((2**62, leaf) for leaf in range(2000, 2400)),
        *random_edges,
        (7000, 7000),
    ]

    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        actual_df = graphs.connected_components(
            make_df(spark, "source long, target long", edges * 2), edges_per_chunk=100
        )

    assert_same_rows(actual_df, list(compute_reference_components(edges).items()))


def test_shortest_paths_find_multi_hop_routes_and_exclude_unreachable_pairs(spark):
    edges = [*((node, node + 1, 1) for node in range(11)), (0, 11, 12), (5, 5, 1)]

    actual_df = graphs.shortest_paths(
        make_df(spark, "source int, target int, cost bigint", edges)
    )

    assert_same_rows(
        actual_df,
        [
            (source, target, target - source)
            for source, target in combinations(range(12), 2)
        ],
    )


def test_random_walk_always_teleports_from_dangling_node(spark):
    actual_df = graphs.stationary_distribution(
        make_df(spark, "source int, target int, weight bigint", [(1, 2, 5)])
    )

    assert_same_rows(actual_df, [(1, 1 / 2.85), (2, 1.85 / 2.85)], within=1e-10)


def test_grid_clusters_match_all_pairs_comparison(spark):
    rng, max_distance = random.Random(2), 10
    extents = {
        "dense": (120, 120),
        "sparse": (300, 300),
        "long": (1500, 25),
        None: (170, 170),
    }
    points = [
        (group, rng.randrange(width) - 50, rng.randrange(height) - 50)
        for group, (width, height) in extents.items()
        for _ in range(220)
    ]
    points += [("dense", 900, 900)] * 300
    # Diagonal cells whose bounding boxes are within max_distance, although no cross-cell pair of points is.
    points += [("corners", 1, 9), ("corners", 9, 1), ("corners", 15, 15)]
    edges = [
        (i, j)
        for (i, (group, x, y)), (j, (other_group, u, v)) in combinations(
            enumerate(points), 2
        )
        if group == other_group and max(abs(x - u), abs(y - v)) <= max_distance
    ]
    clusters = defaultdict(list)
    for point_index, cluster in compute_reference_components(edges).items():
        clusters[cluster].append(points[point_index])

    cells_df = cluster_grid_cells(
        make_df(spark, "g string, x bigint, y bigint", points),
        ["g"],
        max_distance,
        total=F.sum("x"),
    )

    actual_df = cells_df.groupBy("cluster", "g").agg(
        F.sum("points").alias("size"), F.sum("total"), F.max("max_y")
    )
    expected = [
        (ps[0][0], len(ps), sum(p[1] for p in ps), max(p[2] for p in ps))
        for ps in clusters.values()
    ]
    assert_same_rows(actual_df.filter("size > 1").drop("cluster"), expected)


def test_finds_nearest_site_at_any_distance_and_across_poles_and_antimeridian(spark):
    rng = random.Random(3)

    def generate_points(count, latitude, longitude, span_degrees):
        return [
            (
                latitude + rng.uniform(0, span_degrees),
                longitude + rng.uniform(0, span_degrees),
            )
            for _ in range(count)
        ]

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    sites = [
        *generate_points(150, 40, -74, 0.5),
        *generate_points(5, -80, 0, 90),
        (10.0, 179.9),
        (10.0, 179.9),
        (89.0, -90.0),
    ]
    places = [
        *generate_points(60, 40, -74, 0.6),
        *generate_points(60, -90, -100, 180),
        (10.0, -179.9),
        (90.0, 90.0),
        sites[0],
    ]
    invalid_rows = [(-1, None, 0.0), (-2, 91.0, 0.0), (-3, 0.0, math.nan)]

    def make_points_df(id_column, points):
        valid_rows = [(i, *point) for i, point in enumerate(points)]
        return make_df(
            spark,
            f"{id_column} int, latitude double, longitude double",
            valid_rows + invalid_rows,
        )

    actual_df = find_nearest_site(
        make_points_df("place", places), "place", make_points_df("site", sites), "site"
    )

    chord_lengths = [
        [math.dist(to_unit_vector(*place), to_unit_vector(*site)) for site in sites]
        for place in places
    ]
    assert_same_rows(
        actual_df.drop("miles"),
        [(i, row.index(min(row))) for i, row in enumerate(chord_lengths)],
    )


def test_medians_and_percentiles_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "hot": [5.0] * 700 + [rng.uniform(4.99, 5.01) for _ in range(300)],
        "signed": [rng.gauss(0, 1) * 10 ** rng.randrange(-5, 12) for _ in range(400)],
        "two": [1.0, 1e9],
        None: [0.0],
    }
    df = make_df(
        spark,
        "g string, v double",
        [(group, value) for group, values in groups.items() for value in values],
    )

    assert_same_rows(
        exact_median(df, ["g"], "v"),
        [(g, len(vs), statistics.median(vs)) for g, vs in groups.items()],
    )
    assert_same_rows(
        values_at_ranks(df, ["g"], "v", {"p95": nearest_rank(95)}),
        [
            (g, len(vs), sorted(vs)[-(-95 * len(vs) // 100) - 1])
            for g, vs in groups.items()
        ],
        within=0,
    )


def test_quantile_sketches_stay_within_error_bound_after_compression_and_merge(spark):
    count = 2_000_003
    permuted_df = spark.range(count, numPartitions=12).select(
        (F.col("id") * 7919 % count + 1).alias("v")
    )

    for _, per_mille, value_count, estimate in collect_rows(
        positive_quantiles(permuted_df, ["v"], [10, 500, 999])
    ):
        assert value_count == count
        assert abs(estimate - count * per_mille / 1000) <= 0.0002 * count + 1


def test_previous_rows_and_running_totals_carry_across_blocks(spark):
    rng = random.Random(5)
    steps = {
        "hot": sorted(rng.sample(range(2000), 300)),
        "far": [3, 900, 1999],
        "one": [5],
    }
    df = make_df(
        spark,
        "k string, step int",
        [(key, step) for key, values in steps.items() for step in values],
    )
    window_args = (["k"], ["step"], F.floor(F.col("step") / 20))

    previous_df = with_previous(df, *window_args, ["step"]).select(
        "k", "step", F.col("previous.step").alias("before")
    )
    totals_df = with_running_total(df, *window_args, F.col("step"), into="total")

    assert_same_rows(
        previous_df,
        [
            (k, step, prev)
            for k, vs in steps.items()
            for prev, step in pairwise([None, *vs])
        ],
    )
    assert_same_rows(
        totals_df,
        [
            (k, *pair)
            for k, vs in steps.items()
            for pair in zip(vs, accumulate(vs), strict=True)
        ],
    )


def test_skewed_hours_are_split_into_bounded_ordered_blocks(spark, monkeypatch):
    monkeypatch.setattr(sequences, "ROWS_PER_BLOCK", 100)
    hours = {
        "stuck": [-1, 4, *[5] * 1000, 6, 6],
        "twice": [*[5] * 150, *[6] * 150],
        "quiet": [4, 5, 5, 9],
    }
    rows = [
        (key, hour, step)
        for key, values in hours.items()
        for step, hour in enumerate(values)
    ]
    df = make_df(spark, "k string, hour long, step int", rows).repartition(3)

    blocks_df = with_bounded_blocks(df, ["k"], ["hour", "step"], F.col("hour"))

    assert max(Counter(collect_rows(blocks_df, "k", "block")).values()) < 150
    window_args = (["k"], ["hour", "step"], F.col("block"))
    actual_df = with_running_total(
        with_previous(blocks_df, *window_args, ["step"]),
        *window_args,
        F.lit(1),
        into="total",
    )
    assert_same_rows(
        actual_df.select("k", "step", F.col("previous.step").alias("before"), "total"),
        [(key, step, step - 1 if step else None, step + 1) for key, _, step in rows],
    )


@pytest.mark.parametrize(
    "name",
    ["impossible_vehicle_moves", "meter_versus_track", "vehicle_offline_periods"],
)
def test_splitting_skewed_hours_preserves_query_results(
    spark, small, tmp_path, monkeypatch, name
):
    events_df = spark.read.parquet(f"{small.folder}/fleet_events.parquet")
    hot_key_row = events_df.filter(
        "event_type = 'trip_completed' AND trip_id IS NOT NULL"
    ).first()
    use_hot_key = F.expr("event_type = 'position' AND event_id % 2 = 0")
    for column in ("vehicle_id", "trip_id", "event_time"):
        events_df = events_df.withColumn(
            column, F.when(use_hot_key, hot_key_row[column]).otherwise(F.col(column))
        )
    events_df.write.parquet(f"{tmp_path}/fleet_events.parquet")
    unsplit_rows = collect_rows(named_queries()[name](spark, str(tmp_path)))

    monkeypatch.setattr(
        sequences, "ROWS_PER_BLOCK", events_df.filter(use_hot_key).count() // 8
    )
    split_df = named_queries()[name](spark, str(tmp_path))

    assert unsplit_rows and any("step-" in file for file in split_df.inputFiles())
    assert_same_rows(split_df, unsplit_rows)


def test_sampling_ignores_row_order_and_samples_duplicates_individually(spark):
    rows = [
        (group, value)
        for group in range(300)
        for value in [None] * 30 + list(range(10))
    ]
    df = make_df(spark, "g int, v int", rows)

    sampled_rows = collect_rows(sample_per_group(df, "g", 4))

    assert_same_rows(
        sample_per_group(df.repartition(5).sortWithinPartitions(F.desc("v")), "g", 4),
        sampled_rows,
    )
    assert Counter(group for group, _, _ in sampled_rows) == dict.fromkeys(
        range(300), 4
    )
    assert Counter(row[:2] for row in sampled_rows) <= Counter(rows)
    assert sum(value is None for _, value, _ in sampled_rows) / len(
        sampled_rows
    ) == pytest.approx(0.75, abs=0.05)


def test_top_row_per_key_returns_whole_row_and_handles_min_bigint(spark):
    df = make_df(
        spark,
        "k string, id bigint, v string",
        [("a", 5, "x"), ("a", -(2**63), None), (None, 1, "y")],
    )

    top_rows_df = keyed.top_row_per_key(
        df, ["k"], [keyed.prefer_lowest("id")], rows=F.count("*")
    )

    assert_same_rows(top_rows_df, [("a", -(2**63), None, 2), (None, 1, "y", 1)])


def test_null_safe_joins_match_null_keys_without_duplicating_rows(spark):
    df, lookup_df = (
        make_df(spark, "k int", [(k,) for k in keys])
        for keys in ([1, 1, 2, None], [1, 1, None, 3])
    )

    assert_same_rows(
        keyed.semi_join_null_safe(df, lookup_df, ["k"]), [(1,), (1,), (None,)]
    )
    assert_same_rows(keyed.anti_join_null_safe(df, lookup_df, ["k"]), [(2,)])


def test_skew_join_splits_hot_key_when_joining_to_aggregate(spark):
    df = spark.range(40_000, numPartitions=8).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k", "md5(string(id)) AS filler"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    with scoped_settings(spark, settings):
        joined_df = keyed.join_skewed(df, df.groupBy("k").count(), ["k"])
        assert "skew=true" in executed_plan(joined_df)

    assert_same_rows(
        joined_df.groupBy("count").agg(F.count("*")), [(1, 20_000), (20_000, 20_000)]
    )


@pytest.mark.parametrize(
    "positions", [[], [7] * 9, [None, *range(30)]], ids=["none", "equal", "spread"]
)
def test_arrival_batches_contain_every_row_once_and_in_order(spark, positions):
    batches = split_by_position(
        make_df(spark, "p int", [(position,) for position in positions]), F.col("p"), 3
    )

    assert len(batches) == 3
    assert [
        position for batch_df in batches for position in collect_values(batch_df, "p")
    ] == positions


@pytest.mark.parametrize(
    "other", [[(1, None)], [(1, None)] * 4, [(1, None), (None, 1)], []]
)
def test_require_same_rows_detects_missing_duplicated_or_changed_rows(spark, other):
    expected_df = make_df(spark, "a int, b int", [(1, None)] * 2)

    require_same_rows(expected_df, expected_df.repartition(2), "the copy")
    with pytest.raises(GateError, match="rows_differ: the copy"):
        require_same_rows(
            expected_df, make_df(spark, "a int, b int", other), "the copy"
        )
