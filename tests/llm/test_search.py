"""Tests for top-k search against a brute-force all-pairs reference."""

import math
import random
from operator import mul

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from patronage.frames import create_local_df
from patronage.llm import queries
from patronage.llm.kdtree import NO_ID, NO_SCORE, TopKHits, KdTree
from patronage.llm.search import quantise, top_k
from tests.llm.corpus import with_clashing_columns


def brute_force(vectors, query_ids, k):
    for query_id in sorted(query_ids):
        scores = {
            i: sum(map(mul, vectors[query_id], vector)) for i, vector in vectors.items()
        }
        top_hits = sorted((-score, i) for i, score in scores.items() if i != query_id)[
            :k
        ]
        yield from (
            (query_id, rank, i, -score) for rank, (score, i) in enumerate(top_hits, 1)
        )


def make_unbounded_hits(k, num_queries):
    return TopKHits(k, np.full(num_queries, NO_SCORE), np.full(num_queries, NO_ID))


def test_kd_tree_prunes_and_propagated_threshold_improves_pruning():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(points))
    tree = KdTree.build(ids, points, leaf_rows=16)
    top_hits = make_unbounded_hits(5, 40)
    num_scored = tree.search(ids[:40], points[:40], top_hits)
    ranked_hits = top_hits.ranked()
    expected = brute_force(dict(enumerate(points.tolist())), range(40), 5)
    assert ranked_hits.T.tolist() == [
        [query_id, hit_id, score] for query_id, _, hit_id, score in expected
    ]
    assert num_scored < 0.2 * 40 * len(points)
    bounded_hits = TopKHits(5, top_hits.bar_scores, top_hits.bar_ids)
    assert tree.search(ids[:40], points[:40], bounded_hits) < num_scored / 2


def test_top_k_handles_ties_across_shards_and_blocks(spark):
    rng = random.Random(2)
    vectors = {
        i: rng.choices(range(-2, 3), k=4) if i % 3 else [1] * 4 for i in range(-50, 550)
    }
    df = create_local_df(spark, vectors.items(), "vec_id long, vector array<long>")
    result_df = top_k(df, df.filter("vec_id % 20 = 0"), 7, shard_rows=40, block_rows=8)
    assert sorted(result_df.collect()) == list(
        brute_force(vectors, range(-40, 550, 20), 7)
    )


def test_top_k_handles_edge_case_rows(spark):
    valid = {
        0: [0.5, -0.01],
        1: [0.5],
        2: [],
        3: [0.0],
        4: [2.0**24 + 2, 0.02],
        5: [2e7, 0.02],
    }
    invalid = [None, [1.0, None], [math.nan, 1.0], [1.0, -math.inf], [1e30, 0.0]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (0, valid[0]),
        (1, [0.9]),
        (None, [1.0]),
    ]
    df = with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<float>")
    )
    df = df.withColumn("vector", quantise(col("embedding"), 64))
    vectors = {i: [math.floor(64 * x) for x in vector] for i, vector in valid.items()}
    assert sorted(top_k(df, df, 20).collect()) == list(
        brute_force(vectors, vectors, 20)
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])]])
def test_top_k_is_empty_without_candidates(spark, rows):
    df = create_local_df(spark, rows, "vec_id long, vector array<long>")
    assert top_k(df, df, 3).collect() == []


def test_nearest_vectors_query_matches_brute_force(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force(vectors, (i for i in vectors if i % 20 == 0), 20)
    assert sorted(queries.nearest_vectors(spark, data_dir).collect()) == list(expected)
