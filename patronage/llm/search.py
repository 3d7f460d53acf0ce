"""Exact top-k search by integer inner product, with one KD-tree per shard of the vectors.

Query blocks search the shards in rounds that grow eightfold. After each round, a query's k-th best
hit becomes the pruning threshold for the next, whose trees return only better hits.
"""

from __future__ import annotations

import math
import pickle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from patronage.frames import create_local_df
from patronage.llm.arrays import columns, ragged_indices
from patronage.llm.kdtree import NO_ID, NO_SCORE, TopKHits, KdTree
from patronage.llm.steps import materialise
from patronage.operators.passes import ship_package

SHARD_ROWS = 16_384
BLOCK_ROWS = 1024
WAVE_GROWTH = 8
# Below this squared norm, every inner product fits in 64 bits.
MAX_SQUARED_LENGTH = 2.0**62

HIT_SCHEMA = "query_id long, vec_id long, score long"


def quantise(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)``, computed in double precision.

    Returns null if the vector has a null or non-finite component, or is so large that its scores
    could overflow.
    """
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    squared_norm = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x)
    return when(
        squared_norm < MAX_SQUARED_LENGTH, transform(scaled, lambda x: floor(x))
    )


def _prepare_vectors(df: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialise one valid vector per id; return them with their count and maximum dimension."""
    vectors = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    valid_vectors = vectors.dropna().filter(forall("vector", lambda x: x.isNotNull()))
    deduplicated = materialise(
        valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    )
    count, width = deduplicated.agg(F.count("*"), F.max(size("vector"))).first()
    return deduplicated, count, width or 1


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[ragged_indices(pc.list_value_length(vectors).to_numpy())] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` vectors.

    Both inputs need a ``vec_id`` and a ``vector`` from ``quantise``. Ties go to the smaller id, and
    a query never matches its own id. Rows with any null are dropped, duplicate ids keep their
    smallest vector, and short vectors are zero-padded.
    """
    spark = vectors.sparkSession
    ship_package(spark.sparkContext)
    (vectors, num_vectors, width), (queries, num_queries, query_width) = (
        _prepare_vectors(vectors),
        _prepare_vectors(queries),
    )
    width = max(width, query_width)
    num_shards = math.ceil(num_vectors / shard_rows)
    num_blocks = math.ceil(num_queries / block_rows)
    top_hits = create_local_df(
        spark, [], "query_id long, rank int, vec_id long, score long"
    )
    if not num_shards or not num_blocks:
        return top_hits

    def build_tree(shard_key: tuple[pa.Scalar], shard: pa.Table) -> pa.Table:
        tree = KdTree.build(
            shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width)
        )
        return pa.table({"shard": [shard_key[0]], "tree": [pickle.dumps(tree)]})

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids, threshold_scores, threshold_ids = columns(
            block, "query_id", "bar_score", "bar_id"
        )
        hits = TopKHits(k, threshold_scores, threshold_ids)
        if block.num_rows and shard.num_rows:
            tree = pickle.loads(shard["tree"][0].as_py())
            tree.search(query_ids, _to_matrix(block["vector"], width), hits)
        query_idx, vec_ids, scores = hits.ranked()
        return pa.table(
            {"query_id": query_ids[query_idx], "vec_id": vec_ids, "score": scores}
        )

    def hash_bucket(num_buckets: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")

    def explode_range(start: int, end: int) -> Column:
        return explode(sequence(lit(start), lit(end - 1)))

    by_shard = vectors.withColumn("shard", hash_bucket(num_shards)).groupBy("shard")
    trees = materialise(by_shard.applyInArrow(build_tree, "shard int, tree binary"))
    queries = queries.withColumn("block", hash_bucket(num_blocks)).withColumnRenamed(
        "vec_id", "query_id"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    # The search is CPU-bound, so set the partition count to stop AQE coalescing small partitions.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    start, end = 0, 1
    while start < num_shards:
        thresholds = top_hits.filter(col("rank") == k).select(
            "query_id", col("score").alias("bar_score"), col("vec_id").alias("bar_id")
        )
        round_queries = (
            queries.join(thresholds, "query_id", "left")
            .fillna({"bar_score": NO_SCORE, "bar_id": NO_ID})
            .withColumn("shard", explode_range(start, end))
        )
        round_trees = trees.filter(col("shard").between(start, end - 1))
        left, right = (
            side.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for side in (
                round_queries,
                round_trees.withColumn("block", explode_range(0, num_blocks)),
            )
        )
        hits = (
            left.cogroup(right)
            .applyInArrow(search_shard, HIT_SCHEMA)
            .unionByName(top_hits.drop("rank"))
        )
        top_hits = materialise(
            hits.withColumn("rank", rank)
            .filter(col("rank") <= k)
            .select(top_hits.columns)
        )
        start, end = end, min(end * WAVE_GROWTH, num_shards)
    return top_hits
