"""Approximate nearest neighbour search by Euclidean distance, with one HNSW graph per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors do not cause skew. Every
query block is run against every shard, and the per-shard results are merged for each query.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    mix,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    runs,
)
from cardmart.llm.batches import make_batch_builder
from cardmart.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, Graph
from cardmart.session import get_shuffle_partitions
from cardmart.sources.scratch import stage

SHARD_SCHEMA = (
    "dimensions int, shard long, vectors array<double>, neighbours array<int>, "
    "vec_ids array<long>, id_offsets array<long>"
)
RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class Index:
    """An HNSW index with one row per shard: distinct vectors, their ids and neighbour lists."""

    shards: DataFrame
    degree: int


def build_index(
    embeddings: DataFrame,
    shard_rows: int = 10_000,
    degree: int = 16,
    beam_width: int = 64,
) -> Index:
    """Index every valid ``embedding`` by ``vec_id``, with about ``shard_rows`` rows per shard.

    Rows with a null id are skipped, as are vectors that are null, empty or zero or have a null
    or non-finite component. Larger shards take longer to build but make searches cheaper.
    """
    if degree < 2:
        raise ValueError("The degree must be at least 2")
    build_batch = make_batch_builder(SHARD_SCHEMA)

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        vectors, vec_ids, id_offsets = _distinct_vectors(table)
        neighbours = Graph.build(vectors, degree, beam_width).flat_neighbours()
        fields = [
            *(part.as_py() for part in key),
            vectors.ravel(),
            neighbours,
            vec_ids,
            id_offsets,
        ]
        return pa.table(build_batch(*([field] for field in fields)))

    sharded = _assign_partitions(_filter_valid_vectors(embeddings), shard_rows, "shard")
    return Index(
        stage(
            sharded.groupBy("dimensions", "shard").applyInArrow(
                build_shard, SHARD_SCHEMA
            )
        ),
        degree,
    )


def search_index(
    index: Index,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 192,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the top ``k`` neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Queries use the same columns and validity rules as the indexed rows. A query matches only
    vectors of the same dimension, and never its own id. The search is approximate, but the score
    is the exact double-precision distance, with ties broken by lowest ``vec_id``. Duplicate ids
    are merged, keeping the minimum distance. An empty index or query set gives an empty result.
    """
    build_batch = make_batch_builder(RESULT_SCHEMA)
    degree = index.degree

    def search(shard: pa.Table, block: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(*_search_shard(shard, block, degree, k, max(beam_width, k + 1)))
        )

    blocks = stage(
        _assign_partitions(_filter_valid_vectors(queries), block_rows, "block")
    )
    group_keys = ["dimensions", "shard", "block"]
    graphs = index.shards.join(
        blocks.select("dimensions", "block").distinct(), "dimensions"
    )
    shard_queries = blocks.join(
        index.shards.select("dimensions", "shard"), "dimensions"
    )
    # The keys on both sides share lineage, so re-alias the columns to avoid ambiguous references.
    graphs, shard_queries = (
        _repartition_by_key(df.toDF(*df.columns), group_keys)
        for df in (graphs, shard_queries)
    )
    cogrouped = graphs.groupBy(*group_keys).cogroup(shard_queries.groupBy(*group_keys))
    shard_results = cogrouped.applyInArrow(search, RESULT_SCHEMA)

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return df.filter(F.isnotnull("vec_id") & is_finite & is_nonzero).select(
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )


def _assign_partitions(
    df: DataFrame, target_rows: int, partition_col: str
) -> DataFrame:
    """Hash-partition vectors of equal dimension into groups of about ``target_rows`` rows."""
    partition_counts = stage(
        df.groupBy("dimensions").agg(
            F.ceil(F.count("*") / target_rows).alias(partition_col)
        )
    )
    assigned = df.join(partition_counts, "dimensions").withColumn(
        partition_col, F.pmod(F.xxhash64("vec_id"), partition_col)
    )
    return _repartition_by_key(assigned, ["dimensions", partition_col])


def _repartition_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Repartition with an explicit count, since AQE coalesces by size rather than compute cost."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _to_matrix(table: pa.Table) -> np.ndarray:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return values.astype(np.float64).reshape(len(table), -1)


def _distinct_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct vectors in a reproducible random order, their sorted ids and id offsets."""
    vectors, inverse = np.unique(_to_matrix(table), axis=0, return_inverse=True)
    order = np.argsort(mix(np.arange(len(vectors))))
    node_id_pairs = np.stack(
        [np.argsort(order)[inverse.ravel()], table["vec_id"].to_numpy()]
    )
    nodes, vec_ids = np.unique(node_id_pairs, axis=1)
    return vectors[order], vec_ids, lengths_to_offsets(np.bincount(nodes))


def _search_shard(
    shard: pa.Table, block: pa.Table, degree: int, k: int, beam_width: int
) -> list:
    vectors, neighbours, vec_ids, id_offsets = (
        shard[name][0].values.to_numpy()
        for name in ("vectors", "neighbours", "vec_ids", "id_offsets")
    )
    queries = _to_matrix(block)
    query_ids = block["vec_id"].to_numpy()
    graph = Graph.from_flat(vectors.reshape(-1, queries.shape[1]), neighbours, degree)
    # Only a duplicated vector's k lowest ids can rank; take one extra in case one is the query id.
    id_counts = np.minimum(np.diff(id_offsets), k + 1)

    results = []
    for start in range(0, len(queries), SEARCH_BATCH_SIZE):
        nodes, sq_distances = graph.search(
            queries[start : start + SEARCH_BATCH_SIZE], beam_width
        )
        distances = np.sqrt(sq_distances)
        is_candidate = (nodes != NO_NODE) & (
            distances <= np.partition(distances, k)[:, k, None]
        )
        query_idx = start + np.nonzero(is_candidate)[0]
        node_idx = nodes[is_candidate]
        candidate_idx = parent_indices(id_counts[node_idx])
        ids = vec_ids[concat_ranges(id_offsets[node_idx], id_counts[node_idx])]
        results.append(
            (
                query_ids[query_idx[candidate_idx]],
                ids,
                distances[is_candidate][candidate_idx],
            )
        )
    return _top_k_per_query(*map(np.concatenate, zip(*results)), k)


def _top_k_per_query(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> list:
    indices = np.lexsort((scores, vec_ids, query_ids))
    indices = indices[runs(query_ids[indices], vec_ids[indices])[0]]
    indices = indices[query_ids[indices] != vec_ids[indices]]
    indices = indices[np.lexsort((scores[indices], query_ids[indices]))]
    starts, counts = runs(query_ids[indices])
    indices = indices[concat_ranges(starts, np.minimum(counts, k))]
    return [query_ids[indices], vec_ids[indices], scores[indices]]
