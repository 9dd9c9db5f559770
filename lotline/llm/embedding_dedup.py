"""Near-duplicate embedding detection using multi-probe E8 lattice LSH and exact cosine similarity.

Identical vectors are hashed once. The hash tables hold only ids; embeddings are joined back only for
cells with a collision. Cells are compared in bounded-size tiles that emit link counts and a spanning
forest, so the pairs of a large cluster are never materialized.

Tight clusters skip pairwise comparison entirely. By the triangle inequality, vectors within half the
threshold angle of a pivot form a clique, so one cosine per vector establishes all links among them.
"""

import math
from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.frames import create_local_df
from lotline.llm.batches import (
    Columns,
    split_batches,
    map_batches,
    map_groups,
    to_numpy_columns,
    find_run_boundaries,
)
from lotline.llm.components import connected_components, local_connected_components
from lotline.llm.grouping import (
    assign_tiles_by_size,
    deduplicate_by_key,
    salted_join,
    sort_merge_join,
    with_group_aggregates,
)
from lotline.llm.lattice import LatticeHash, plan_lattice_hash, probes_home_cell
from lotline.operators.joins import join_lookup
from lotline.sources.storage import stage

_VECTOR_ELEMENTS_PER_BATCH = 1 << 16
_PAIRS_PER_BATCH = 1 << 18
# Near-identical vectors collide in almost every table, so a few tables are enough to find their pivot.
_PIVOT_TABLES = 4
_ROUNDING_MARGIN = 1e-9
_SAMPLES_PER_HOT_CELL = 32
_VALID_EMBEDDING_SQL = (
    "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
)


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    tile_rows: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each ``(vec_id, embedding)`` row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    A pair exactly at the threshold is found with probability ``recall``, more similar pairs with
    higher probability, and pairs below it are never linked. Each connected component is identified
    by its smallest ``vec_id``, which is the row marked as kept.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows with a null id are dropped, duplicate ids count
    once, and other columns are ignored.
    """
    vectors = deduplicate_by_key(
        vectors.select(F.col("vec_id").cast("long"), "embedding"), "vec_id", "embedding"
    )
    valid_df = vectors.filter(_VALID_EMBEDDING_SQL)
    exact_groups = with_group_aggregates(
        valid_df, ["embedding"], ["vec_id"], copies="count(*)", node="min(vec_id)"
    )
    exact_groups = stage(exact_groups, "vectors")
    distinct_df = exact_groups.filter("vec_id = node").select(
        "embedding", "node", "copies"
    )
    lattice = plan_lattice_hash(distinct_df.count(), min_cosine, recall, seed=seed)

    cliques = find_tight_cliques(distinct_df, lattice, min_cosine, tile_rows)
    tiles = build_cell_tiles(distinct_df, cliques, lattice, tile_rows)
    compare_tiles = partial(
        _compare_within_tiles, lattice=lattice, min_cosine=min_cosine
    )
    tile_links = map_groups(
        tiles, "tile", compare_tiles, "node long, links long, reaches long"
    )
    all_links = stage(
        tile_links.unionByName(cliques.withColumnRenamed("clique", "reaches")), "links"
    )

    components = connected_components(all_links.selectExpr("node AS a", "reaches AS b"))
    link_counts = (
        all_links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )
    linked_df = join_lookup(
        exact_groups.drop("embedding"),
        stage(link_counts, "link-counts"),
        ["node"],
        ["vec_id"],
    )
    return (
        vectors.select("vec_id")
        .join(linked_df, "vec_id", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(root, node, vec_id) AS component_id",
            "vec_id = coalesce(root, node, vec_id) AS kept",
        )
    )


def find_tight_cliques(
    distinct_df: DataFrame, lattice: LatticeHash, min_cosine: float, hot_size: int
) -> DataFrame:
    """Find groups of ``(embedding, node, copies)`` rows in which every pair is guaranteed to be linked.

    Only cells with roughly ``hot_size`` vectors or more are searched. Returns each member's ``node``, its
    number of ``links`` to the other members' copies, and its ``clique``, the smallest node in the group.
    """
    lattice = replace(lattice, tables=_PIVOT_TABLES)
    sample_df, weight = _sample_vectors(distinct_df, hot_size)
    agg_exprs = F.count("*").alias("scouts"), F.min_by(
        "node", F.xxhash64("node")
    ).alias("pivot")
    cell_stats = _assign_cells(sample_df, lattice).groupBy("cell").agg(*agg_exprs)
    hot_cells = stage(
        cell_stats.filter(F.col("scouts") * weight > hot_size), "cell-pivots"
    )
    if hot_cells.isEmpty():
        return create_local_df(
            distinct_df.sparkSession, [], "node long, links long, clique long"
        )

    candidates = join_lookup(
        _assign_cells(distinct_df, lattice), hot_cells, ["cell"], ["node"], "inner"
    )
    pivots = stage(
        candidates.groupBy("node").agg(
            F.min_by("pivot", F.xxhash64("pivot")).alias("pivot")
        ),
        "pivots",
    )
    centres = salted_join(
        pivots,
        distinct_df.selectExpr("node AS pivot", "embedding AS centre"),
        "pivot",
        ["node"],
    )
    pairs = sort_merge_join(centres, distinct_df, ["node"]).filter(
        "size(embedding) = size(centre)"
    )
    centre_filter = partial(
        _filter_near_centre,
        min_cosine=math.sqrt((1 + min_cosine) / 2) + _ROUNDING_MARGIN,
    )
    pairs = pairs.select("embedding", "centre", "node", "copies", "pivot")
    members = stage(
        map_batches(pairs, centre_filter, "node long, copies long, pivot long"),
        "clique-members",
    )
    cliques = with_group_aggregates(
        members, ["pivot"], ["node"], total="sum(copies)", clique="min(node)"
    )
    return stage(
        cliques.selectExpr("node", "total - copies AS links", "clique"), "cliques"
    )


def build_cell_tiles(
    distinct_df: DataFrame, cliques: DataFrame, lattice: LatticeHash, tile_rows: int
) -> DataFrame:
    """Split each cell into bounded-size tiles that cover every candidate pair not within a single clique.

    A cell's query rows (seekers) are normally the vectors that have it as their home cell. If one clique
    would fill a tile, only vectors outside it are queries, so its members are not compared with each other.
    """
    nodes = distinct_df.join(cliques.drop("links"), "node", "left").withColumn(
        "clique", F.coalesce("clique", "node")
    )
    hot_cells = stage(_estimate_hot_cells(nodes, lattice, tile_rows), "crowded-cells")
    cells = join_lookup(
        _assign_cells(nodes, lattice, "clique"), hot_cells, ["cell"], ["node"]
    )
    cells = cells.withColumn("seeks", F.expr("coalesce(clique != largest, at_home)"))
    tiles = assign_tiles_by_size(cells, "cell", "node", "seeks", tile_rows).drop(
        "cell", "clique", "largest"
    )
    window = Window.partitionBy("tile")
    flagged_tiles = tiles.withColumn(
        "busy", (F.count("*").over(window) > 1) & F.bool_or("is_seeker").over(window)
    )
    return sort_merge_join(flagged_tiles.filter("busy").drop("busy"), nodes, ["node"])


def _estimate_hot_cells(
    nodes: DataFrame, lattice: LatticeHash, hot_size: int
) -> DataFrame:
    """Estimate each hot cell's ``members`` and ``seekers``, and its ``largest`` clique if above ``hot_size``."""
    sample_df, weight = _sample_vectors(nodes, hot_size)
    count_exprs = f"count(*) * {weight} AS n", f"count_if(at_home) * {weight} AS n_home"
    clique_sizes = (
        _assign_cells(sample_df, lattice, "clique")
        .groupBy("cell", "clique")
        .agg(*map(F.expr, count_exprs))
    )
    agg_exprs = (
        "sum(n) AS members",
        f"IF(max(n) > {hot_size}, sum(n) - max(n), sum(n_home)) AS seekers",
        f"IF(max(n) > {hot_size}, max_by(clique, struct(n, clique)), NULL) AS largest",
    )
    return (
        clique_sizes.groupBy("cell")
        .agg(*map(F.expr, agg_exprs))
        .filter(F.col("members") > hot_size)
    )


def _sample_vectors(vectors: DataFrame, hot_size: int) -> tuple[DataFrame, int]:
    """Return a sample large enough to detect cells of ``hot_size`` vectors, and its sampling weight.

    The sample only affects how work is partitioned. Every vector is still hashed into all tables.
    """
    weight = max(hot_size // _SAMPLES_PER_HOT_CELL, 1)
    return vectors.filter(F.xxhash64("node") % weight == 0), weight


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield the rows of each embedding dimension together with their L2-normalized vectors."""
    dims = batch["embedding"].value_lengths().to_numpy()
    for dim in np.unique(dims):
        rows = batch.filter(dims == dim)
        yield rows, _l2_normalize(rows["embedding"])


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign_cells(
    vectors: DataFrame, lattice: LatticeHash, *extra_cols: str
) -> DataFrame:
    """Return one row per vector and cell, passing through ``node`` and the integer columns ``extra_cols``."""
    passthrough_cols = ["node", *extra_cols]

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches, _VECTOR_ELEMENTS_PER_BATCH):
            for rows, unit_vectors in _group_by_dimension(batch):
                repeated = [
                    np.repeat(col, 1 + lattice.probes)
                    for col in to_numpy_columns(rows, *passthrough_cols)
                ]
                is_home = np.tile(np.arange(1 + lattice.probes) == 0, len(rows))
                for table in range(lattice.tables):
                    yield lattice.cells(unit_vectors, table).ravel(), np.full(
                        len(is_home), table
                    ), is_home, *repeated

    schema = ", ".join(
        [
            "cell long, table int, at_home boolean",
            *(f"{name} long" for name in passthrough_cols),
        ]
    )
    return map_batches(
        vectors.select("embedding", *passthrough_cols), hash_batches, schema
    )


def _filter_near_centre(
    batches: Iterator[pa.RecordBatch], min_cosine: float
) -> Iterator[Columns]:
    for batch in split_batches(batches, _VECTOR_ELEMENTS_PER_BATCH):
        for rows, unit_vectors in _group_by_dimension(batch):
            members = rows.filter(
                (unit_vectors * _l2_normalize(rows["centre"])).sum(axis=1) >= min_cosine
            )
            yield members["node"], members["copies"], members["pivot"]


def _compare_within_tiles(
    batch: pa.RecordBatch, lattice: LatticeHash, min_cosine: float
) -> Iterator[Columns]:
    """Yield each linked node, its link count in these tiles, and the smallest node in its local component."""
    for rows, unit_vectors in _group_by_dimension(batch):
        node, table, copies = to_numpy_columns(rows, "node", "table", "copies")
        unique_nodes, first_row, node_index = np.unique(
            node, return_index=True, return_inverse=True
        )
        for home_row, probe_row in _find_similar_pairs(rows, unit_vectors, min_cosine):
            home = node_index[home_row]
            probe = node_index[probe_row]
            is_first = _is_first_collision(
                lattice, unit_vectors[first_row], home, probe, table[home_row]
            )
            home, probe = home[is_first], probe[is_first]
            links = np.bincount(
                np.append(home, probe),
                copies[first_row][np.append(probe, home)],
                len(unique_nodes),
            )
            linked, roots = local_connected_components(home, probe)
            yield unique_nodes[linked], links[linked].astype(np.int64), unique_nodes[
                roots
            ]


def _find_similar_pairs(
    rows: pa.RecordBatch, unit_vectors: np.ndarray, min_cosine: float
) -> Iterator[np.ndarray]:
    """Yield ``(home, probe)`` row indices of similar vectors that share a tile but not a clique.

    The home side is the vector in its home cell. If both are, it is the one with the smaller node id.
    """
    columns = ("tile", "node", "clique", "at_home", "seeks", "is_seeker", "is_member")
    tile, node, clique, is_home, is_query, is_tile_query, is_member = to_numpy_columns(
        rows, *columns
    )
    buffer, num_pairs = [], 0
    for start, end in pairwise(find_run_boundaries(tile)):
        queries = start + np.flatnonzero(is_tile_query[start:end])
        members = start + np.flatnonzero(is_member[start:end])
        a, b = np.nonzero(unit_vectors[queries] @ unit_vectors[members].T >= min_cosine)
        a, b = queries[a], members[b]
        keep_mask = (
            (clique[a] != clique[b])
            & (is_home[a] | is_home[b])
            & ((node[a] < node[b]) | ~is_query[b])
        )
        query_is_home_side = is_home[a] & ((node[a] < node[b]) | ~is_home[b])
        buffer.append(np.where(query_is_home_side, [a, b], [b, a])[:, keep_mask])
        num_pairs += buffer[-1].shape[1]
        if num_pairs >= _PAIRS_PER_BATCH or end == len(tile):
            yield np.concatenate(buffer, axis=1)
            buffer, num_pairs = [], 0


def _is_first_collision(
    lattice: LatticeHash,
    unit_vectors: np.ndarray,
    home: np.ndarray,
    probe: np.ndarray,
    table: np.ndarray,
) -> np.ndarray:
    """Flag each pair's first collision, ordered by table and then by the home-side vector's index.

    Exactly one collision per pair is flagged, so links can be counted without materializing the pairs.
    """
    is_first = np.zeros(len(home), bool)
    pending = np.arange(len(home))
    cells = np.zeros((len(unit_vectors), 1 + lattice.probes), np.int64)
    for table_index in range(lattice.tables):
        a, b = home[pending], probe[pending]
        needs_hash = np.bincount(np.append(a, b), minlength=len(unit_vectors)) > 0
        cells[needs_hash] = lattice.cells(unit_vectors[needs_hash], table_index)
        forward_hit = probes_home_cell(cells[b], cells[a])
        reverse_hit = probes_home_cell(cells[a], cells[b])
        in_table = table[pending] == table_index
        is_first[pending[in_table]] = ~(reverse_hit & (b < a))[in_table]
        pending = pending[~(in_table | forward_hit | reverse_hit)]
    return is_first
