"""Locality-sensitive hashing of unit vectors into the cells of the E8 lattice.

E8 is the best known quantizer in eight dimensions, so its cells separate fewer close pairs than
hypercubes of the same volume do (Jégou et al., 2008).
"""

import math
from dataclasses import dataclass, replace
from itertools import count, product

import numpy as np

# If a pair at the threshold has a larger per-axis standard deviation than this, adding a block saves tables.
MAX_SPREAD = 0.16
# Twice the mean squared error per axis of rounding to E8.
_ROUNDING_VARIANCE = 0.1434
_RANDOM_COLLISIONS_PER_TABLE = 0.5
_SMALL_VECTOR_COUNT = 1000
_NUM_TRIALS = 10_000

# The 240 shortest vectors of E8: the offsets from a cell to the neighbours that share a face with it.
E8_ROOTS = np.array(
    [root for root in product((-1, 0, 1), repeat=8) if sum(map(abs, root)) == 2]
    + [root for root in product((-0.5, 0.5), repeat=8) if sum(root) % 2 == 0]
)


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 point to each row of eight coordinates (Conway and Sloane, 1982)."""
    integer = _nearest_with_even_sum(points)
    half_integer = _nearest_with_even_sum(points - 0.5) + 0.5
    integer_is_nearer = ((points - integer) ** 2).sum(axis=1) <= (
        (points - half_integer) ** 2
    ).sum(axis=1)
    return np.where(integer_is_nearer[:, None], integer, half_integer)


def _nearest_with_even_sum(points: np.ndarray) -> np.ndarray:
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    errors = points[odd_rows] - rounded[odd_rows]
    max_error_axis = np.abs(errors).argmax(axis=1)
    rounded[odd_rows, max_error_axis] += np.where(
        errors[np.arange(len(odd_rows)), max_error_axis] < 0, -1, 1
    )
    return rounded


@dataclass(frozen=True)
class LatticeHash:
    """Multi-probe LSH with ``tables`` random projections, each scaled by ``scale`` onto ``blocks`` copies of E8.

    In each table a vector hashes to one home cell and also probes the ``probes`` nearest neighbouring cells.
    Two vectors collide if the home cell of either is among the cells of the other.
    """

    scale: float
    blocks: int
    tables: int
    probes: int
    seed: int

    def cells(self, unit_vectors: np.ndarray, table: int) -> np.ndarray:
        """Return each vector's cell keys in one table, with the home cell first."""
        rng = np.random.default_rng([self.seed, table, unit_vectors.shape[1]])
        projection = _quantize(
            self.scale * rng.standard_normal((unit_vectors.shape[1], 8 * self.blocks)),
            12,
        )
        shift = _quantize(rng.uniform(0, 2, 8 * self.blocks), 12)
        # Quantization makes the matrix product exact, so a vector gets the same cells in any batch on any machine.
        return self._cells_at(_quantize(unit_vectors, 22) @ projection + shift, rng)

    def meeting_chance(self, stddev: float) -> float:
        """Estimate by simulation the per-table collision probability of points differing by ``stddev`` per axis."""
        rng = np.random.default_rng(self.seed)
        points = rng.uniform(0, 2, (_NUM_TRIALS, 8 * self.blocks))
        pairs = np.concatenate([points, rng.normal(points, stddev)])
        cells_a, cells_b = np.split(self._cells_at(pairs, rng), 2)
        return float(
            np.mean(
                probes_home_cell(cells_a, cells_b) | probes_home_cell(cells_b, cells_a)
            )
        )

    def _cells_at(self, points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        weights = rng.integers(-(1 << 63), 1 << 63, 8 * self.blocks + 1)
        nearest = nearest_e8_points(points.reshape(-1, 8))
        home_key = (2 * nearest).astype(np.int64).reshape(points.shape) @ weights[
            1:
        ] + weights[0]
        # The key is linear in the lattice point, so each neighbour's key is at a fixed offset.
        key_offsets = (
            weights[1:].reshape(-1, 8) @ (2 * E8_ROOTS.T).astype(np.int64)
        ).ravel()
        distances = ((nearest - points.reshape(-1, 8)) @ E8_ROOTS.T).reshape(
            len(points), len(key_offsets)
        )
        keys = [home_key]
        for _ in range(self.probes):
            closest = distances.argmin(axis=1)
            distances[np.arange(len(points)), closest] = np.inf
            keys.append(home_key + key_offsets[closest])
        return np.stack(keys, axis=1)


def probes_home_cell(cells: np.ndarray, other_cells: np.ndarray) -> np.ndarray:
    """Return, for each row, whether ``cells`` contains the home (first) cell of ``other_cells``."""
    return (cells == other_cells[:, :1]).any(axis=1)


def plan_lattice_hash(
    n_vectors: int, min_cosine: float, recall: float, probes: int = 2, seed: int = 0
) -> LatticeHash:
    """Choose cells just fine enough to separate unrelated vectors, and enough tables for ``recall`` at the threshold."""
    if not (0.5 <= min_cosine < 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must be at least 0.5, and both it and recall below 1"
        )
    distance = math.sqrt(2 - 2 * min_cosine)
    inverse_collision_prob = (
        max(n_vectors, _SMALL_VECTOR_COUNT)
        * (1 + probes)
        / _RANDOM_COLLISIONS_PER_TABLE
    )

    def compute_scale(blocks: int) -> float:
        # The per-block collision probability of orthogonal vectors is an 8-dimensional normal density at 0.
        variance = inverse_collision_prob ** (1 / (4 * blocks)) / (2 * math.pi)
        return math.sqrt((variance - _ROUNDING_VARIANCE) / 2)

    blocks = next(
        blocks for blocks in count(1) if compute_scale(blocks) * distance <= MAX_SPREAD
    )
    single_table = LatticeHash(compute_scale(blocks), blocks, 1, probes, seed)
    collision_prob = single_table.meeting_chance(single_table.scale * distance)
    if collision_prob < 30 / _NUM_TRIALS:
        raise ValueError(
            f"a cosine of {min_cosine} among {n_vectors} vectors would need thousands of tables"
        )
    return replace(
        single_table,
        tables=math.ceil(
            math.log(1 - recall) / math.log(1 - min(collision_prob, recall))
        ),
    )


def _quantize(values: np.ndarray, bits: int) -> np.ndarray:
    return np.rint(values * 2.0**bits) / 2.0**bits
