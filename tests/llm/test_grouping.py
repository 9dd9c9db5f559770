import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotline.llm.components import connected_components
from lotline.llm.grouping import assign_tiles, deduplicate_by_key, with_group_aggregates
from lotline.llm.hashing import WordBatch
from tests.llm.support import reference_connected_components, split_words
from tests.support import physical_plan, collect_sorted_tuples


@given(st.lists(st.text(" \t\n\x0b\x00aé東", max_size=60), min_size=1, max_size=6))
def test_word_hashes_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(texts))
    expected = [split_words(text) for text in texts]
    all_words = [word for words in expected for word in words]
    assert batch.counts.tolist() == [len(words) for words in expected]
    assert (
        len(set(zip(all_words, batch.hashes.tolist())))
        == len(set(all_words))
        == len(set(batch.hashes.tolist()))
    )


def test_deduplicate_keeps_one_row_per_id(frame):
    rows = [
        (1, "a", 1),
        (1, "b", 3),
        (1, "b", 2),
        (None, "c", 4),
        (2, None, 5),
        (2, None, 5),
    ]
    assert collect_sorted_tuples(
        deduplicate_by_key(frame("doc_id long, text string, _place int", rows))
    ) == [(1, "b", 2), (2, None, 5)]


def test_deduplicate_skips_shuffle_for_unique_ids(documents):
    assert "Exchange" not in physical_plan(deduplicate_by_key(documents(["a", "b"])))


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, -1, id DIV 2) AS key")
    aggregated_df = with_group_aggregates(
        df, ["key"], ["id"], "n > 1", n="count(*)", first="min(id)"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        skewed_rows = (
            aggregated_df.withColumn("task", F.spark_partition_id())
            .filter("n > 2")
            .collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {(row.key, row.n, row.first) for row in skewed_rows} == {
        (-1, 10_000, 0)
    } and len(skewed_rows) == 10_000
    assert max(Counter(row.task for row in skewed_rows).values()) < 3_000


def test_each_candidate_pair_appears_in_exactly_one_bounded_tile(frame):
    rows = [(i, 0 if i < 300 else i // 4, i % 3 == 0) for i in range(400)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        frame("id long, bucket long, seeks boolean", rows), "bucket", "id", "seeks", 25
    ).collect():
        tiles[row.tile].append(row)
    pairs = [
        (a.id, b.id)
        for tile in tiles.values()
        for a in tile
        if a.is_seeker
        for b in tile
        if b.is_member
    ]
    assert sorted(pairs) == [
        (a[0], b[0]) for a in rows if a[2] for b in rows if a[1] == b[1]
    ]
    assert max(map(len, tiles.values())) < 100


@pytest.mark.parametrize("links_per_task", [0, 250, 10**6])
def test_connected_components_of_path_star_and_random_graphs(frame, links_per_task):
    rng = random.Random(1)
    path = rng.sample(range(100), 14)
    edges = [*zip(path, path[1:]), *((500, i) for i in range(200, 350)), (7000, 7000)]
    edges += [(rng.randrange(-60, 0), rng.randrange(-60, 0)) for _ in range(150)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = collect_sorted_tuples(
        connected_components(frame("a long, b long", edges), links_per_task)
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
