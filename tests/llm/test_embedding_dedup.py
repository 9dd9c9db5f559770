import numpy as np
import pytest

from lotline.llm.embedding_dedup import (
    build_cell_tiles,
    find_near_duplicate_vectors,
    find_tight_cliques,
)
from lotline.llm.lattice import E8_ROOTS, nearest_e8_points, plan_lattice_hash
from tests.llm.support import collect_by_id, reference_connected_components
from tests.support import collect_sorted_tuples

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def rotate_to_cosine(vectors, cosine, rng):
    """Return random unit vectors whose cosine similarity to the inputs is exactly ``cosine``."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    ortho = rng.standard_normal(unit_vectors.shape)
    ortho -= unit_vectors * (ortho * unit_vectors).sum(axis=1, keepdims=True)
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * ortho / np.linalg.norm(
        ortho, axis=1, keepdims=True
    )


def brute_force_dedup(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    roots = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [(i, adjacency[i].sum() - 1, root, root == i) for i, root in roots.items()]


def test_decoding_finds_nearest_lattice_point():
    points = np.random.default_rng(0).uniform(-5, 5, (3000, 8))
    nearest = nearest_e8_points(points)
    assert len(np.unique(E8_ROOTS, axis=0)) == 240 and np.all(
        (E8_ROOTS**2).sum(axis=1) == 2
    )
    assert np.all(nearest.sum(axis=1) % 2 == 0) and np.all(
        nearest % 1 == nearest[:, :1] % 1
    )
    assert np.all((points - nearest) @ E8_ROOTS.T <= 1)


def test_larger_input_uses_finer_cells_and_more_hash_tables():
    small_plan, large_plan = (
        plan_lattice_hash(num_vectors, 0.95, 0.99) for num_vectors in (10**4, 10**10)
    )
    assert (
        small_plan.blocks < large_plan.blocks and small_plan.tables < large_plan.tables
    )


def test_meets_recall_at_threshold_without_false_positives(frame):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((1000, 64))
    vectors = np.concatenate(
        [
            base,
            rotate_to_cosine(base[:700], 0.950001, rng),
            rotate_to_cosine(base[700:], 0.949999, rng),
        ]
    )
    rows = collect_by_id(
        find_near_duplicate_vectors(
            frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
        ),
        "vec_id",
    )
    assert np.mean([rows[1000 + i].component_id == i for i in range(700)]) >= 0.99
    assert max(row.n_links for row in rows.values()) == 1
    assert not any(rows[i].n_links for i in range(700, 1000))


def test_dense_clusters_in_small_tiles_match_brute_force(frame, tiny_batches):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((3, 24))
    chain = [centres[2:]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    clusters = [
        rotate_to_cosine(centres[[0] * 70], 0.975, rng),
        centres[[0] * 40],
        rotate_to_cosine(centres[[1] * 50], 0.999, rng),
    ]
    vectors = rng.permutation(
        np.concatenate([*clusters, *chain, rng.standard_normal((50, 24))])
    )
    actual = find_near_duplicate_vectors(
        frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist()))),
        recall=0.999999,
        tile_rows=16,
    )
    assert collect_sorted_tuples(actual) == brute_force_dedup(vectors)


def test_adjacent_cliques_with_duplicates_and_neighbours_match_brute_force(frame):
    rng = np.random.default_rng(3)
    centre = rng.standard_normal((1, 24))
    clique_a, clique_b = (
        rotate_to_cosine(point[[0] * 150], 0.9995, rng)
        for point in (centre, rotate_to_cosine(centre, 0.951, rng))
    )
    neighbours = [
        rotate_to_cosine(centre[[0] * 6], cosine, rng)
        for cosine in (0.99, 0.987, 0.97, 0.95)
    ]
    vectors = rng.permutation(
        np.concatenate([clique_a, clique_a[:20], clique_b, *neighbours, *neighbours])
    )
    actual = find_near_duplicate_vectors(
        frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist()))),
        recall=1 - 1e-9,
        tile_rows=32,
    )
    assert collect_sorted_tuples(actual) == brute_force_dedup(vectors)


def test_skips_pairwise_comparisons_within_tight_clique(frame):
    rng = np.random.default_rng(4)
    cluster = rotate_to_cosine(rng.standard_normal((1, 32))[[0] * 3000], 0.9999, rng)
    rows = [(vector, node, 2) for node, vector in enumerate(cluster.tolist())]
    distinct_df = frame("embedding array<double>, node long, copies long", rows)
    lattice = plan_lattice_hash(len(rows), 0.95, 0.999)
    cliques = find_tight_cliques(distinct_df, lattice, 0.95, 16)
    assert collect_sorted_tuples(cliques) == [
        (node, 2 * 2999, 0) for node in range(3000)
    ]
    assert build_cell_tiles(distinct_df, cliques, lattice, 16).count() < len(rows)


def test_estimated_cell_sizes_bound_tile_size_without_losing_edges(frame):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((2, 24))
    vectors = np.concatenate(
        [
            rotate_to_cosine(centres[[0] * 900], 0.9999, rng),
            rotate_to_cosine(centres[[1] * 900], 0.988, rng),
        ]
    )
    df = frame(VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(df, recall=1 - 1e-9, tile_rows=128)
    ) == brute_force_dedup(vectors)

    distinct_df = df.selectExpr("embedding", "vec_id AS node", "1L AS copies")
    no_cliques = frame("node long, links long, clique long", [])
    tiles = build_cell_tiles(
        distinct_df, no_cliques, plan_lattice_hash(len(vectors), 0.95, 0.9), 128
    )
    assert (
        128
        < tiles.groupBy("tile").count().selectExpr("max(count)").first()[0]
        < 4 * 128
    )


def test_handles_invalid_and_edge_case_vectors(frame):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid = [
        [1.0, 0.0],
        [1.0, -0.0],
        [1e300, 1e298],
        [1e-300, 0.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    rows = [
        (i, vector, "clash") for i, vector in enumerate([*valid, *invalid, *invalid])
    ]
    vectors = frame(
        f"{VECTOR_SCHEMA}, n_links string", [*rows, rows[0], (None, [1.0, 0.0], None)]
    )
    expected = [(i, 3, 0, i == 0) for i in range(4)] + [
        (i, 0, i, True) for i in range(4, 18)
    ]
    assert collect_sorted_tuples(find_near_duplicate_vectors(vectors)) == expected


def test_empty_table(frame):
    assert find_near_duplicate_vectors(frame(VECTOR_SCHEMA, [])).collect() == []


def test_rejects_infeasible_threshold():
    with pytest.raises(ValueError, match="tables"):
        plan_lattice_hash(10**9, 0.6, 0.99)
