"""Near-duplicate document detection using MinHash LSH with tensored banding.

1. Documents with identical shingle sets are collapsed to a single representative.
2. Half keys that occur in only one document are dropped. Only the rest are paired into LSH bucket
   keys, so the many documents with no similar document never enter the hash tables.
3. Each candidate is compared with its pivot, the most central document that shares a bucket key
   with it. This connects a near-duplicate cluster of any size with one comparison per member.
4. Candidates still in different components are prefiltered in bounded-size tiles. The remaining
   pairs are verified on their full shingle sets, most likely matches first, until none are left.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.llm.batches import (
    Columns,
    map_groups,
    to_numpy_columns,
    find_run_boundaries,
    rows_to_columns,
    sanitize_text,
    with_arrow_columns,
)
from lotline.llm.components import connected_components
from lotline.llm.grouping import (
    assign_tiles,
    deduplicate_by_key,
    salted_join,
    sort_merge_join,
    with_group_aggregates,
)
from lotline.llm.shingles import SimilarityConfig, num_parity_words
from lotline.operators.joins import join_lookup
from lotline.sources.storage import stage, stage_result

PARTNER_GROWTH = 16


def near_duplicate_classes(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 2048,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and a ``kept`` flag for each document.

    Components are the connected components of the near-duplicate graph. Each is identified by its
    smallest ``doc_id``, which is the document kept. Texts without words match nothing. Rows with a
    null id are dropped, rows are deduplicated by id, and other columns are ignored.
    """
    return _cluster_near_duplicates(
        deduplicate_by_key(docs.select("doc_id", "text")), similarity, tile_rows
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_rows: int = 2048,
) -> DataFrame:
    """Return the rows that :func:`near_duplicate_classes` marks as kept, with all their columns."""
    docs = deduplicate_by_key(docs)

    def find_duplicate_ids() -> DataFrame:
        return (
            _cluster_near_duplicates(docs, similarity, tile_rows)
            .filter("NOT kept")
            .select("doc_id")
        )

    return docs.join(
        stage_result(docs.sparkSession, find_duplicate_ids, "near-copies"),
        "doc_id",
        "anti",
    )


def _cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    schema = "n_shingles long, digest binary, halves array<long>"
    sketches = stage(
        with_arrow_columns(texts, ["text"], similarity.sketches, schema).drop("text"),
        "sketches",
    )
    non_empty = sketches.filter("n_shingles > 0")
    duplicate_groups = with_group_aggregates(
        non_empty, ["digest"], ["doc_id"], "n > 1", n="count(*)", original="min(doc_id)"
    )
    exact_duplicates = stage(
        duplicate_groups.filter("doc_id != original").select("doc_id", "original"),
        "copies",
    )

    members = stage(
        _find_bucket_members(non_empty.join(exact_duplicates, "doc_id", "anti")),
        "members",
    )
    components = _build_candidate_components(members, texts, similarity, tile_rows)
    nodes = sketches.join(exact_duplicates, "doc_id", "left").withColumn(
        "node", F.coalesce("original", "doc_id")
    )
    return (
        join_lookup(nodes, components, ["node"], ["doc_id"])
        .select(
            "doc_id", "n_shingles", F.coalesce("root", "node").alias("component_id")
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the documents that share a bucket key, one row per document and first ``half`` of such a key.

    ``centrality`` increases with the number of documents that share a document's half keys; its low
    bits break ties. ``pivot`` is the most central document in the row's buckets.
    """
    half_keys = sketches.select("doc_id", F.explode("halves").alias("half"))
    shared_half_keys = with_group_aggregates(
        half_keys, ["half"], ["doc_id"], "n > 1", n="count(*)"
    )
    centrality_expr = "shiftleft(sum(bigint(64 * log2(n))), 40) + shiftrightunsigned(xxhash64(doc_id), 24)"
    per_document = shared_half_keys.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("half")).alias("halves"),
        F.expr(centrality_expr).alias("centrality"),
    )
    bucket_keys = (
        stage(per_document.filter("size(halves) > 1"), "half-keys")
        .selectExpr("*", "posexplode(halves) AS (place, half)")
        .selectExpr(
            "*", "explode(slice(halves, place + 2, size(halves))) AS second_half"
        )
        .select(
            "doc_id",
            "centrality",
            "half",
            F.xxhash64("half", "second_half").alias("key"),
        )
    )
    aggregates = {
        "n": "count(*)",
        "pivot": "max_by(doc_id, centrality)",
        "pivot_centrality": "max(centrality)",
    }
    collisions = with_group_aggregates(
        bucket_keys, ["key"], ["doc_id"], "n > 1", **aggregates
    )
    return collisions.groupBy("doc_id", "centrality", "half").agg(
        F.max_by("pivot", "pivot_centrality").alias("pivot"),
        F.max("pivot_centrality").alias("pivot_centrality"),
    )


def _build_candidate_components(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_rows: int
) -> DataFrame:
    """Return the connected components formed by the verified near-duplicate pairs among all candidates."""
    pivots = members.groupBy("doc_id").agg(
        F.max_by("pivot", "pivot_centrality").alias("pivot"),
        F.collect_list("half").alias("halves"),
    )
    candidates = with_arrow_columns(
        texts.join(pivots, "doc_id"),
        ["text"],
        similarity.parities,
        "size long, parity binary",
    )
    candidates = stage(candidates, "candidates")
    checked_pairs = candidates.filter("doc_id != pivot").selectExpr(
        "doc_id AS a", "pivot AS b"
    )
    components = connected_components(
        _verify_pairs(checked_pairs, candidates, similarity)
    )

    partners, has_more = 1, True
    while has_more:
        partners *= PARTNER_GROWTH
        tiles = _build_unresolved_tiles(members, components, tile_rows)
        tiles = sort_merge_join(
            tiles, candidates.select("doc_id", "size", "parity", "halves"), ["doc_id"]
        )
        screen_fn = partial(
            _screen_candidates, similarity=similarity, partners=partners
        )
        screened = stage(
            map_groups(tiles, "tile", screen_fn, "a long, b long, more boolean"),
            "screened",
        )
        num_pairs, has_more = screened.agg(F.count("*"), F.bool_or("more")).first()
        if num_pairs:
            pairs = screened.select("a", "b")
            new_pairs = sort_merge_join(pairs, checked_pairs, ["a", "b"], "anti")
            components = connected_components(
                _verify_pairs(new_pairs, candidates, similarity).union(components)
            )
            checked_pairs = checked_pairs.union(pairs)
    return components


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the near-duplicate pairs. The join on ``b`` is salted, as a whole cluster can share one pivot."""
    pairs = salted_join(
        pairs, candidates.selectExpr("doc_id AS b", "text AS text_b"), "b", ["a"]
    )
    pairs = sort_merge_join(
        pairs, candidates.selectExpr("doc_id AS a", "text AS text_a"), ["a"]
    )
    compared = with_arrow_columns(
        pairs, ["text_a", "text_b"], similarity.confirm, "linked boolean"
    )
    return compared.filter("linked").select("a", "b")


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, tile_rows: int
) -> DataFrame:
    """Build tiles in which the documents outside a bucket's central component probe for matches.

    Hash tables with the same first half are screened together, as they contain mostly the same pairs.
    """
    labeled = members.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    labeled = labeled.select(
        "half", "doc_id", "centrality", F.coalesce("root", "doc_id").alias("component")
    )
    aggregates = {
        "mixed": "min(component) < max(component)",
        "central": "max_by(component, centrality)",
    }
    mixed_buckets = with_group_aggregates(
        labeled, ["half"], ["doc_id"], "mixed", **aggregates
    )
    unresolved = mixed_buckets.selectExpr(
        "half", "doc_id", "component", "component != central AS apart"
    )
    return assign_tiles(
        stage(unresolved, "open-buckets"), "half", "doc_id", "apart", tile_rows
    )


def _screen_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig, partners: int
) -> Iterator[Columns]:
    """Pair each probe document with its top ``partners`` candidates in other components, flagging if more remain.

    A pair is emitted only under the smallest first half that both documents share.
    """
    column_names = (
        "tile",
        "half",
        "halves",
        "doc_id",
        "component",
        "size",
        "apart",
        "is_seeker",
        "is_member",
    )
    tile, half, halves, ids, component, sizes, is_noncentral, is_probe, is_member = (
        to_numpy_columns(batch, *column_names)
    )
    parities = [
        np.frombuffer(bitmap, np.uint64) for bitmap in batch["parity"].to_pylist()
    ]
    widths = np.array([len(parity) for parity in parities])

    def fold_bitmaps(rows: np.ndarray | list[int], width: int) -> np.ndarray:
        bitmaps = [
            np.bitwise_xor.reduce(parities[row].reshape(-1, width)) for row in rows
        ]
        return np.array(bitmaps, np.uint64).reshape(-1, width)

    pairs = []
    for start, end in pairwise(find_run_boundaries(tile)):
        members_by_width = {}
        for probe in start + np.flatnonzero(is_probe[start:end]):
            # Any shingle set large enough to be a near duplicate has a bitmap at least this wide.
            width = num_parity_words(int(sizes[probe]) * similarity.percent // 100)
            if width not in members_by_width:
                rows = start + np.flatnonzero(
                    is_member[start:end] & (widths[start:end] >= width)
                )
                members_by_width[width] = rows, fold_bitmaps(rows, width)
            rows, bitmaps = members_by_width[width]
            hamming_distances = np.bitwise_count(
                bitmaps ^ fold_bitmaps([probe], width)
            ).sum(axis=1, dtype=np.int64)
            min_differences = np.maximum(
                hamming_distances, np.abs(sizes[rows] - sizes[probe])
            )
            # If both documents are probes, only the one with the larger id emits the pair.
            eligible = (component[rows] != component[probe]) & (
                ~is_noncentral[rows] | (ids[rows] < ids[probe])
            )
            feasible = np.flatnonzero(
                eligible & similarity.allows(sizes[probe], sizes[rows], min_differences)
            )
            ranked_rows = rows[
                feasible[np.lexsort((ids[rows[feasible]], min_differences[feasible]))]
            ]
            smaller_halves = set(halves[probe][halves[probe] < half[probe]])
            partner_ids = list(
                islice(
                    (
                        ids[row]
                        for row in ranked_rows
                        if smaller_halves.isdisjoint(halves[row])
                    ),
                    partners + 1,
                )
            )
            pairs += [
                (ids[probe], partner_id, len(partner_ids) > partners)
                for partner_id in partner_ids[:partners]
            ]
    yield rows_to_columns(pairs, 3)
