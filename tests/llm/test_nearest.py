import numpy as np
import pytest
from pyspark.sql import functions as F

from cardmart.llm.hnsw import Graph
from cardmart.llm.nearest import build_index, search_index
from tests.comparing import rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def recall(results, vectors: dict[int, np.ndarray], query_ids, k=10) -> float:
    """Return recall@k against brute-force search, asserting that ranks and scores are exact."""
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids], np.float64)
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(
            matrix - np.asarray(vectors[query_id], np.float64), axis=1
        )
        ground_truth = [
            i for i in ids[np.argsort(distances, kind="stable")] if i != query_id
        ][:k]
        neighbours = sorted(row[1:] for row in results if row[0] == query_id)
        assert [rank for rank, _, _ in neighbours] == list(
            range(1, len(ground_truth) + 1)
        )
        assert neighbours == sorted(neighbours, key=lambda neighbour: neighbour[:0:-1])
        for _, vec_id, score in neighbours:
            assert score == pytest.approx(
                distances[np.searchsorted(ids, vec_id)], rel=1e-12
            )
        hits += len({vec_id for _, vec_id, _ in neighbours} & set(ground_truth))
    return hits / k / len(query_ids)


@pytest.mark.parametrize("cluster_spread", [0, 20])
def test_recall_against_brute_force(spark, cluster_spread):
    rng = np.random.default_rng(0)
    centroids = cluster_spread * rng.normal(size=(30, 32))
    vectors = (
        centroids[rng.integers(30, size=4000)] + rng.normal(size=(4000, 32))
    ).astype("f")
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = build_index(embeddings_df, shard_rows=1500)
    assert index.shards.agg(F.count("*"), F.sum(F.size("vec_ids"))).first() == (3, 4000)
    results = rows(
        search_index(index, embeddings_df.filter("vec_id % 40 = 0"), block_rows=40)
    )
    assert recall(results, dict(enumerate(vectors)), range(0, 4000, 40)) >= 0.97


def test_graph_layers_round_trip_through_flat_arrays():
    graph = Graph.build(
        np.random.default_rng(1).normal(size=(300, 4)), degree=4, beam=16
    )
    restored = Graph.from_flat(graph.vectors, graph.flat_neighbours(), degree=4)
    assert [links.shape for links in restored.layers] == [
        (4, 4),
        (18, 4),
        (75, 4),
        (300, 8),
    ]
    assert all(map(np.array_equal, restored.layers, graph.layers))


def test_duplicate_vectors_break_ties_by_lowest_id(spark):
    vectors = {i: [1.0, 1.0] if i % 3 == 0 else [float(i), -2.0] for i in range(600)}
    embeddings_df = spark.createDataFrame(list(vectors.items()), EMBEDDINGS_SCHEMA)
    results = rows(
        search_index(
            build_index(embeddings_df, 200), embeddings_df.filter("vec_id % 100 = 0")
        )
    )
    assert recall(results, vectors, range(0, 600, 100)) == 1


def test_handles_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    records = [
        (0, [3.0, 0.0]),
        (0, [3.0, 0.0]),
        (1, [0.0, 4.0]),
        (1, [0.0, 9.0]),
        (2, [1.0]),
    ]
    records += [(None, [3.0, 1.0]), *enumerate(invalid_vectors, 10)]
    input_df = spark.createDataFrame(records, EMBEDDINGS_SCHEMA)
    input_df = input_df.withColumns(
        {name: F.lit("other") for name in ("shard", "dimensions", "score")}
    )
    index = build_index(input_df)
    assert rows(search_index(index, input_df)) == [(0, 1, 1, 5.0), (1, 1, 0, 5.0)]
    assert rows(search_index(index, input_df.limit(0))) == []
    assert rows(search_index(build_index(input_df.limit(0)), input_df)) == []
