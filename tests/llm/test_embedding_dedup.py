import math

import numpy as np
import pytest

from rainfare.llm.embedding_dedup import link_near_duplicates
from rainfare.llm.quantizer import Quantizer
from rainfare.llm.queries import embedding_duplicates
from tests.llm.corpus import reference_connected_components, with_colliding_columns
from tests.support import INF, NAN, assert_same_rows, make_df, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_vectors(
    unit_vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit(
        noise - (noise * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return (
        cosines[:, None] * unit_vectors
        + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


def make_near_duplicate_embeddings(num_chains: int, dim: int) -> list[tuple]:
    """Generate three-vector chains near the cosine threshold, plus a dense cluster containing exact duplicates."""
    rng = np.random.default_rng(dim)
    chain = [unit(rng.normal(size=(num_chains, dim)))]
    for _ in range(2):
        chain.append(
            rotate_vectors(chain[-1], rng.uniform(0.92, 0.95, num_chains), rng)
        )
    cluster = rotate_vectors(
        np.tile(unit(np.ones((1, dim))), (30, 1)), np.full(30, 0.999), rng
    )
    vectors = np.concatenate([*chain, cluster, cluster[:10], 3 * cluster[:10]])
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    unit_vectors = unit(np.array([row[1] for row in rows]))
    labels = np.array([row[2] for row in rows])
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels == labels[:, None])
        & ~np.eye(len(rows), dtype=bool)
    )
    components = reference_connected_components(
        range(len(rows)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(n_links), components[vec_id])
        for vec_id, n_links in enumerate(adjacency.sum(axis=1))
    ]


@pytest.mark.parametrize(("width", "tile_size"), [(64, 1024), (21, 40), (3, 40)])
def test_probing_all_lists_matches_brute_force(spark, width, tile_size):
    rows = make_near_duplicate_embeddings(200, width)

    result_df = link_near_duplicates(
        make_df(spark, SCHEMA, rows), recall=1, sample_size=300, tile_size=tile_size
    )

    assert_same_rows(result_df, brute_force_dedup(rows))


def test_calibrated_probes_have_high_recall_near_threshold_without_extra_links(spark):
    rows = make_near_duplicate_embeddings(1500, 64)[:4500]

    actual = np.array(
        sorted(collect_rows(link_near_duplicates(make_df(spark, SCHEMA, rows))))
    )
    expected = brute_force_dedup(rows)

    assert (actual[:, 1] <= np.array(expected)[:, 1]).all()
    assert actual[:, 1].sum() >= 0.97 * sum(n_links for _, n_links, _ in expected)


def test_counts_dense_cluster_links_without_pairwise_comparison(spark):
    noise = np.random.default_rng(2).normal(size=(60_000, 16))
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate((1 + 0.01 * noise).tolist())
    ]

    result_df = link_near_duplicates(
        make_df(spark, SCHEMA, [*rows, (-1, [-1.0] * 16, 0)]), tile_size=100
    )

    assert_same_rows(
        result_df.groupBy("n_links", "component_id").count(),
        [(59_999, 0, 60_000), (0, -1, 1)],
    )


def test_lookup_distances_are_within_quantization_error_and_few_lists_are_probed():
    vectors = unit(np.random.default_rng(0).normal(size=(4000, 64))).astype(np.float32)
    quantizer = Quantizer.fit(vectors, lists=64, cosine=0.93, recall=0.99)
    list_vectors = vectors[quantizer.nearest_lists(vectors)[:, 0] == 5]
    codes, errors = quantizer.encode(list_vectors, np.full(len(list_vectors), 5))

    deviations = quantizer.distances(codes, 5, vectors) - np.linalg.norm(
        list_vectors[:, None] - vectors, axis=2
    )

    assert codes.shape[1] == 8 and errors.mean() < 0.6
    assert (abs(deviations) <= errors[:, None] + 1e-3).all()
    assert 1 < quantizer.probes < 20


def test_recall_holds_for_unseen_vectors_with_eight_samples_per_list():
    rng = np.random.default_rng(1)
    sample, queries = (unit(rng.normal(size=(count, 64))) for count in (16_384, 4000))
    neighbours = rotate_vectors(queries, np.full(len(queries), 0.9301), rng)
    query_idx, neighbour_idx = np.nonzero(queries @ neighbours.T >= 0.93)

    quantizer = Quantizer.fit(
        sample.astype(np.float32), lists=2048, cosine=0.93, recall=0.99
    )

    probed_lists = quantizer.nearest_lists(queries)
    assigned_lists = quantizer.nearest_lists(neighbours)[:, :1]
    assert (probed_lists[query_idx] == assigned_lists[neighbour_idx]).any(
        axis=1
    ).mean() >= 0.98
    assert len(quantizer.centroids) == 2048 and quantizer.probes < 200


def test_probes_all_lists_when_sample_is_too_small_to_calibrate():
    sample = unit(np.random.default_rng(0).normal(size=(80, 64))).astype(np.float32)

    assert Quantizer.fit(sample, lists=10, cosine=0.93, recall=0.99).probes == 10


def test_query_matches_brute_force(spark, medium):
    rows = sorted(
        collect_rows(spark.read.parquet(f"{medium.folder}/embeddings.parquet"))
    )

    expected = [(*row, row[0] == row[2]) for row in brute_force_dedup(rows)]
    assert_same_rows(embedding_duplicates(spark, medium.folder), expected)


def test_threshold_is_compared_in_double_precision(spark):
    cosines = [0.93 + 1e-12, 0.93 - 1e-12]
    neighbours = [
        (10 + label, [cosine, math.sqrt(1 - cosine**2)], label)
        for label, cosine in enumerate(cosines)
    ]

    result_df = link_near_duplicates(
        make_df(spark, SCHEMA, [(0, [1.0, 0.0], 0), (1, [1.0, 0.0], 1), *neighbours])
    )

    assert_same_rows(result_df, [(0, 1, 0), (10, 1, 0), (1, 0, 1), (11, 0, 11)])


def test_handles_edge_case_rows_and_extra_columns(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    singletons = [
        (20 + n, vector, 1)
        for n, vector in enumerate([*invalid_vectors, [1.0, 2.0, 0.0], [1.0] * 5000])
    ]
    singletons += [
        (7, [1.0, 2.0], None),
        (8, [1.0, 2.0], None),
        (9, [1.0, 2.0], 2),
        (None, [-1.0, 0.0], 1),
    ]
    duplicates = [
        (3, [1.0, 2.0], 1),
        (3, [1.0, 2.0], 1),
        (None, [1e300, 2e300], 1),
        (5, [1e-300, 2e-300], 1),
    ]

    result_df = link_near_duplicates(
        with_colliding_columns(make_df(spark, SCHEMA, singletons + duplicates))
    )

    assert_same_rows(
        result_df,
        [(row[0], 0, row[0]) for row in singletons]
        + [(row[0], 3, 3) for row in duplicates],
    )
    assert collect_rows(
        link_near_duplicates(make_df(spark, SCHEMA, singletons[:1]))
    ) == [(20, 0, 20)]
    assert link_near_duplicates(make_df(spark, SCHEMA, [])).collect() == []
