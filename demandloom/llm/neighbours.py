"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards are balanced regardless of the data. The index is a
table with one row of flat arrays per shard, which can be saved as Parquet. A search sends query
blocks to every shard and merges the results, so query cost grows with the number of shards.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from demandloom.llm.arrays import to_list_array, concat_ranges, find_runs
from demandloom.llm.grouping import deduplicate_by_id
from demandloom.llm.hnsw import (
    BATCH_SIZE,
    build_layers,
    search_layers,
    unflatten_layers,
)
from demandloom.llm.tables import read_embeddings
from demandloom.sources.scratch import stage

SHARD_ROWS = 20_000
MIN_SHARDS = 8
QUERY_BLOCK_ROWS = 50_000

_INDEX_SCHEMA = (
    "dimension int, shard int, degree int, ids array<long>, n_ids array<long>, vectors binary, "
    "neighbours array<int>"
)
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def build_index(
    embeddings: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = 16,
    beam_width: int = 100,
) -> DataFrame:
    """Build a sharded HNSW index of every valid ``embedding``, keyed by its integer ``vec_id``.

    Vectors that are null, zero, or contain a null or non-finite value are skipped, as are rows
    with a null id. Rows are deduplicated by id. Identical vectors in a shard share a node.

    Args:
        embeddings: Vectors to index. Vectors of different dimensions go into separate graphs.
        shard_rows: Approximate maximum vectors per shard. One task holds a shard in memory.
        degree: Number of edges a node creates on each layer.
        beam_width: Number of candidates considered when selecting those edges.
    """
    vectors = _filter_valid_embeddings(embeddings)
    n_shards = max(MIN_SHARDS, math.ceil(embeddings.count() / shard_rows))
    shard = pmod(xxhash64("vec_id"), n_shards).cast("int")

    def build(rows: pa.Table) -> pa.Table:
        return _build_shard(rows, degree, beam_width)

    shards = vectors.withColumn("shard", shard).groupBy("dimension", "shard")
    return shards.applyInArrow(build, _INDEX_SCHEMA)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = 128,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` hits per ``query_id``, with 1-based ``rank``, ``vec_id`` and ``score``.

    Scores are double-precision inner products of the original vectors, with ties broken by the
    smaller id. ``queries`` has the embeddings schema. A query never matches its own ``vec_id`` or
    a vector of another dimension, and an invalid query returns no rows. ``index`` should be
    materialized. A larger ``beam_width`` improves recall.
    """
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    blocks = _filter_valid_embeddings(queries).withColumn(
        "block", pmod(F.hash("vec_id"), n_blocks)
    )
    blocks = blocks.withColumn("shard", explode(sequence(lit(0), lit(n_shards - 1))))
    shards = index.withColumn("block", explode(sequence(lit(0), lit(n_blocks - 1))))

    def search(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not (len(shard) and len(query_block)):
            return _RESULTS_SCHEMA.empty_table()
        return _search_shard(shard, query_block, k, max(beam_width, k + 1))

    group_keys = ("dimension", "shard", "block")
    cogrouped = shards.groupBy(*group_keys).cogroup(blocks.groupBy(*group_keys))
    hits = cogrouped.applyInArrow(search, "query_id long, vec_id long, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings, and find 20 neighbours for each whose id is divisible by 20."""
    embeddings = read_embeddings(spark, data_dir)
    return search_index(
        stage(build_index(embeddings)), embeddings.filter("vec_id % 20 = 0")
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    rows = deduplicate_by_id(embeddings.select("vec_id", "embedding"), "vec_id")
    # Spark sorts NaN above infinity, so a finite maximum magnitude means all values are finite.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    return rows.filter(has_no_nulls & (max_abs > 0) & (max_abs < math.inf)).select(
        col("vec_id").cast("long"), "embedding", size("embedding").alias("dimension")
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    values = rows["embedding"].combine_chunks().flatten().to_numpy()
    return (values if values.dtype == np.float32 else values.astype(float)).reshape(
        len(rows), -1
    )


def _to_scaled_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Return a float32 copy, max-abs scaled so that inner products can't overflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(rows: pa.Table, degree: int, beam_width: int) -> pa.Table:
    distinct, inverse = np.unique(_to_matrix(rows), axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(distinct))
    vectors = distinct[np.argsort(permutation)]
    nodes = permutation[inverse]
    ids = rows["vec_id"].to_numpy()
    layers = build_layers(_to_scaled_float32(vectors), degree, beam_width)
    arrays = {
        "ids": ids[np.lexsort((ids, nodes))],
        "n_ids": np.bincount(nodes),
        "neighbours": np.concatenate(layers, axis=None),
    }
    shard = {
        name: to_list_array(values, np.array([len(values)]))
        for name, values in arrays.items()
    }
    shard |= {name: rows[name][:1] for name in ("dimension", "shard")}
    return pa.table(
        shard | {"degree": np.int32([degree]), "vectors": [vectors.tobytes()]}
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    ids, n_ids, neighbours = (
        shard[name][0].values.to_numpy() for name in ("ids", "n_ids", "neighbours")
    )
    queries = _to_matrix(query_block)
    query_ids = query_block["vec_id"].to_numpy()
    buffer = shard["vectors"][0].as_buffer()
    itemsize = len(buffer) // (len(n_ids) * queries.shape[1])
    vectors = np.frombuffer(buffer, f"f{itemsize}").reshape(len(n_ids), -1)
    layers = unflatten_layers(neighbours, len(vectors), shard["degree"][0].as_py())
    scaled_vectors = _to_scaled_float32(vectors)
    id_offsets = np.cumsum(n_ids) - n_ids
    results = []
    for start in range(0, len(queries), BATCH_SIZE):
        batch = queries[start : start + BATCH_SIZE]
        batch_ids = query_ids[start : start + BATCH_SIZE]
        nodes = search_layers(
            scaled_vectors, layers, _to_scaled_float32(batch, axis=1), beam_width
        )
        batch_f64 = batch.astype(float)
        scores = np.stack(
            [(vectors[column] * batch_f64).sum(axis=1) for column in nodes.T], axis=1
        )
        # Only a node's k smallest ids can be returned; take one extra in case one is the query id.
        n_hits = np.where(nodes >= 0, np.minimum(n_ids[nodes], k + 1), 0)
        hit_ids = ids[concat_ranges(id_offsets[nodes].ravel(), n_hits.ravel())]
        hit_query_ids = np.repeat(batch_ids, n_hits.sum(axis=1))
        results.append(
            _select_top_k(hit_query_ids, hit_ids, np.repeat(scores, n_hits.ravel()), k)
        )
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[(ids != query_ids)[order]]
    starts, n_hits = find_runs(query_ids[order])
    top_k = order[concat_ranges(starts, np.minimum(n_hits, k))]
    return pa.table(
        [query_ids[top_k], ids[top_k], scores[top_k]], schema=_RESULTS_SCHEMA
    )
