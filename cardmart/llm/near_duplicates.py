"""Cluster near-duplicate documents by the probability Jaccard similarity of their shingles.

1. Compute a ProbMinHash sketch per text, and collapse texts with identical shingles into one node.
2. Connect nodes that share an LSH band and have enough matching sketch slots into candidate
   groups.
3. Compare the texts within each candidate group, so every edge is verified exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.batches import document_key, text_or_empty, with_computed_columns
from cardmart.llm.linking import spanning_edges
from cardmart.llm.memory import limit_batch_size
from cardmart.llm.prob_minhash import Shingles
from cardmart.llm.sieve import split_by_bloom_filter
from cardmart.llm.words import binary_array, to_byte_buffers
from cardmart.operators.components import connected_components, label_components
from cardmart.operators.joins import salted_join, union_by_name
from cardmart.sources.scratch import stage

# Pairs estimated up to this many standard errors below the threshold are still verified.
STANDARD_ERRORS = 4.5
ROUNDING_TOLERANCE = 1e-9
# Per-document overhead added to the text size when sizing blocks and slices.
BYTES_PER_DOCUMENT = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search settings for near-duplicate detection.

    With the defaults, about one in 50,000 pairs right at the threshold is missed. A task compares
    at most two blocks of about ``block_bytes`` each; that setting does not affect results.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_slots: int = 6
    block_bytes: int = 2 << 20

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> float:
        std_error = math.sqrt(self.slots * self.threshold * (1 - self.threshold))
        return self.slots * self.threshold - STANDARD_ERRORS * std_error


def near_duplicate_classes(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``class_size`` for every row.

    A class is a connected component of near duplicates, identified by its lowest ``doc_id``.
    Case and whitespace type are ignored. Texts shorter than one shingle match only their
    duplicates; null, empty and blank texts form one class. Long texts are not truncated.

    Rows are clustered by text only, even with duplicate or null ids; ``class_id`` is null only if
    every id in the class is null. Empty input gives an empty result. Other columns are ignored.
    """
    return _assign_classes(documents, config).select(
        "key.doc_id", F.col("keeper.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the lowest-id row, with all columns, from each of the ``near_duplicate_classes``."""
    duplicates = stage(_assign_classes(documents, config).filter("class_size > 1"))
    keyed = documents.select(document_key(), F.struct("*").alias("document"))
    candidates, unique = split_by_bloom_filter(keyed, duplicates)
    representatives = candidates.join(
        duplicates.filter("key != keeper"), "key", "left_anti"
    )
    return unique.union(representatives.dropDuplicates(["key"])).select("document.*")


def _assign_classes(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``key``, its class representative's key (``keeper``) and ``class_size``."""
    with limit_batch_size(documents.sparkSession):
        sketches, nodes = _sketch_documents(documents, config)
        clustered, classes = _cluster_nodes(documents, nodes, config)
    sizes = classes.withColumnRenamed("class_size", "n")
    node_classes = salted_join(
        clustered.drop("key"), classes, ["component"], ["node"], counts=sizes
    )
    members = salted_join(
        sketches, node_classes, ["fingerprint"], ["key"], counts=nodes
    )
    return members.select("key", "keeper", "class_size")


def _sketch_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-document sketches, and one ``node`` per fingerprint with its row count ``n``."""

    def rows_to_binary(matrix: np.ndarray) -> pa.Array:
        return binary_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    def compute_sketches(texts: pa.Array) -> list:
        shingles = Shingles.of(texts, config.shingle_words)
        low_bytes = shingles.sketches(config.slots).astype(np.uint8)
        sizes = np.diff(to_byte_buffers(texts)[1]) + BYTES_PER_DOCUMENT
        return [
            rows_to_binary(shingles.fingerprints()),
            rows_to_binary(low_bytes),
            sizes,
        ]

    sketches = with_computed_columns(
        documents.select(document_key(), "text"),
        [F.make_valid_utf8(text_or_empty())],
        "fingerprint binary, sketch binary, size long",
        lambda: compute_sketches,
        drop=["text"],
        size=1 << 18,
        row_cost=BYTES_PER_DOCUMENT,
    )
    sketches = stage(sketches)
    first_row = F.min(
        F.struct(F.isnull("key.doc_id").alias("lacks_id"), "key", "sketch", "size")
    )
    nodes = sketches.groupBy("fingerprint").agg(
        first_row.alias("first"), F.count("*").alias("n")
    )
    node_id = F.monotonically_increasing_id().alias("node")
    return sketches, stage(nodes.select(node_id, "fingerprint", "n", "first.*"))


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return nodes with their ``component``, and each component's ``keeper`` and ``class_size``."""
    candidate_groups = connected_components(
        union_by_name(_candidate_edges(nodes, config))
    )
    candidates = stage(nodes.join(candidate_groups.toDF("node", "group"), "node"))

    # Each node is in only one candidate group, so intra-block edges can skip connected components.
    intra_block_edges, cross_block_edges = _verified_edges(
        documents, candidates, config
    )
    labelled = nodes.drop("sketch").join(
        intra_block_edges.toDF("node", "label"), "node", "left"
    )
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    clustered = stage(label_components(labelled, "label", cross_block_edges))
    return clustered, clustered.groupBy("component").agg(
        F.min(F.struct("lacks_id", "key"))["key"].alias("keeper"),
        F.sum("n").alias("class_size"),
    )


def _candidate_edges(
    nodes: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    band_starts = range(1, config.slots + 1, config.band_slots)
    buckets = [
        F.xxhash64(F.lit(pos), F.substring("sketch", pos, config.band_slots))
        for pos in band_starts
    ]
    members = nodes.select(
        F.explode(F.array(buckets)).alias("group"),
        "node",
        F.lit(BYTES_PER_DOCUMENT).alias("size"),
    )
    return spanning_edges(
        members,
        nodes.select("node", "sketch"),
        lambda tile: _match_sketches(tile, config),
        config.block_bytes,
    )


def _verified_edges(
    documents: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    texts = documents.select(
        document_key(), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    texts, _ = split_by_bloom_filter(texts, candidates)
    candidate_texts = texts.join(candidates, "key").select(
        "key", "node", "sketch", "text"
    )
    return spanning_edges(
        candidates.select("group", "node", "size"),
        candidate_texts.dropDuplicates(["key"]).drop("key"),
        lambda tile: _match_texts(tile, config),
        config.block_bytes,
    )


def _match_sketches(tile: pa.RecordBatch, config: SimilarityConfig):
    sketches = to_byte_buffers(tile["sketch"])[0].reshape(len(tile), config.slots)
    min_matches = config.least_agreement
    return (
        lambda row, others: (sketches[others] == sketches[row]).sum(1, np.uint16)
        >= min_matches
    )


def _match_texts(tile: pa.RecordBatch, config: SimilarityConfig):
    sketches_match = _match_sketches(tile, config)
    shingles = Shingles.of(tile["text"], config.shingle_words)

    def are_similar(row: int, others: np.ndarray) -> np.ndarray:
        is_match = sketches_match(row, others)
        if is_match.any():
            similarities = shingles.similarities(row, others[is_match])
            is_match[is_match] = similarities >= config.threshold - ROUNDING_TOLERANCE
        return is_match

    return are_similar
