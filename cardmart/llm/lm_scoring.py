"""Score texts with a partitioned Katz model.

Each token is shuffled with its context to the model partition that can score it. To handle skew,
such as from a very common phrase, hot partitions are replicated across several tasks.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardmart.llm.arrays import (
    hash_rows,
    mix,
    lengths_to_offsets,
    parent_indices,
    find_indices,
    sum_by_key,
)
from cardmart.llm.batches import make_batch_builder, slice_batches, text_or_empty
from cardmart.llm.blocks import (
    BLOCK_SCHEMA,
    group_by_partition,
    partition_into_blocks,
    unpack_all,
)
from cardmart.llm.katz import KatzModel, apply_discounts, iter_ngrams_by_order
from cardmart.llm.vocabulary import READ_BATCH_BYTES, Lexicon
from cardmart.operators.joins import union_by_name
from cardmart.sources.scratch import stage

# Log probabilities are summed in fixed point at this resolution, so summation order has no effect.
RESOLUTION = 2.0**-32
NULL_ID = np.iinfo(np.int64).min
SCORE_BATCH_SIZE = 1 << 19
SCORE_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score long, score long"


def score_documents(
    documents: DataFrame, model: KatzModel, task_tokens: int = 1 << 22
) -> DataFrame:
    """Compute ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each ``doc_id``.

    ``score`` is the log10 probability of the full text, including its end marker. ``base_score`` is
    an add-one smoothed unigram baseline. Each task scores at most about ``task_tokens`` tokens.

    Null or empty text is scored as just the end marker. Rows with the same id, including null, are
    treated as one document and their results are summed. If the model was trained on no texts,
    every token is unknown, with probability 1. Empty input gives empty output, and other columns
    are ignored.
    """
    lexicon, order = model.lexicon, model.order
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
    texts = documents.select(text_or_empty(), doc_id.alias("doc_id"))
    partition_requests = stage(_build_partition_requests(texts, lexicon))
    token_counts = (
        partition_requests.groupBy("part")
        .agg(F.sum("tokens").alias("tokens"))
        .dropna()
        .toArrow()
    )
    n_replicas = np.ones(lexicon.partitions, np.int64)
    n_replicas[token_counts["part"].to_numpy()] += (
        token_counts["tokens"].to_numpy() // task_tokens
    )
    task_offsets = lengths_to_offsets(n_replicas)
    n_tasks = int(n_replicas.sum())

    def build_score_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, READ_BATCH_BYTES):
            grams, tokens_per_text = lexicon.grams(batch["text"], order)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), tokens_per_text)
            partition_ids = lexicon.parts(grams)
            yield partition_into_blocks(
                task_offsets[partition_ids]
                + mix(doc_ids).view(np.int64) % n_replicas[partition_ids],
                [*grams, doc_ids],
            )

    def replicate_to_tasks(df: DataFrame) -> DataFrame:
        # The mapping has one row per task, so it is small enough to broadcast.
        task_mapping = pa.table(
            {
                "part": parent_indices(n_replicas),
                "task": np.arange(n_tasks, dtype=np.int32),
            }
        )
        replicated = df.join(
            F.broadcast(documents.sparkSession.createDataFrame(task_mapping)), "part"
        )
        return replicated.drop("part").withColumnRenamed("task", "part")

    score_requests = texts.mapInArrow(
        build_score_requests, BLOCK_SCHEMA
    ).withColumnRenamed("block", "request")
    rare_word_counts = lexicon.answer(
        partition_requests.select("part", "block").dropna(), model.vocabulary
    )
    blocks = group_by_partition(
        union_by_name(
            [
                score_requests,
                replicate_to_tasks(union_by_name([model.ngrams, rare_word_counts])),
            ]
        ),
        n_tasks,
    )
    cogrouped = blocks.cogroup(
        group_by_partition(replicate_to_tasks(model.contexts), n_tasks)
    )
    sums = _sum_by_document(
        cogrouped.applyInArrow(_make_scorer(model, n_tasks), BLOCK_SCHEMA), n_tasks
    )
    return sums.select(
        F.nullif("doc_id", F.lit(NULL_ID)).alias("doc_id"),
        "n_tokens",
        "n_known",
        *(
            (F.col(name) * -RESOLUTION + 0.0).alias(name)
            for name in ("base_score", "score")
        ),
    )


def _build_partition_requests(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return partial ``tokens`` counts and rare-word lookup requests for each partition."""
    schema = f"{BLOCK_SCHEMA}, tokens long"
    build_batch = make_batch_builder(schema)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, READ_BATCH_BYTES):
            grams, _ = lexicon.grams(batch["text"], 2)
            partition_ids = lexicon.parts(grams)
            word_requests = lexicon.ask(partition_ids, grams[0])
            token_counts = np.bincount(partition_ids)
            yield build_batch(*word_requests.columns, pa.nulls(len(word_requests)))
            yield build_batch(
                nonempty := np.flatnonzero(token_counts),
                pa.nulls(len(nonempty)),
                token_counts[nonempty],
            )

    return texts.select("text").mapInArrow(build_requests, schema)


def _make_scorer(
    model: KatzModel, n_output_partitions: int
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build a cogroup function that scores one partition and returns blocks of per-document sums."""
    order = model.order
    discounts = model.discounts
    lexicon = model.lexicon
    unigram_total = model.unigram_total
    unknown_prob = model.unknown_share
    add_one_total = lexicon.n_tokens + model.n_words + 1

    def score_partition(blocks: pa.Table, contexts: pa.Table) -> pa.Table:
        ngrams_by_order = {
            len(grams): (hash_rows(grams), np.append(counts, 0))
            for grams, counts in iter_ngrams_by_order(
                unpack_all(blocks["block"], order + 1)
            )
        }
        totals = np.append(contexts["total"], 1)
        weights = np.append(contexts["weight"], 1.0)

        def compute_probs(grams: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
            if len(grams) == 1:
                probs = apply_discounts(word_counts, discounts[0]) / unigram_total
                return np.where(word_counts > 0, probs, unknown_prob)
            known_hashes, counts = ngrams_by_order[len(grams)]
            ngram_counts = counts[find_indices(known_hashes, hash_rows(grams))]
            context_indices = find_indices(contexts["context"], hash_rows(grams[1:]))
            probs = (
                apply_discounts(ngram_counts, discounts[len(grams) - 1])
                / totals[context_indices]
            )
            unseen = np.flatnonzero(ngram_counts == 0)
            backoff_probs = compute_probs(
                grams[:-1].take(unseen, axis=1), word_counts[unseen]
            )
            probs[unseen] = weights[context_indices[unseen]] * backoff_probs
            return probs

        requests = unpack_all(blocks["request"], order + 1)
        results = []
        for batch in np.array_split(
            requests, requests.shape[1] // SCORE_BATCH_SIZE + 1, axis=1
        ):
            grams, doc_ids = batch[:-1], batch[-1]
            word_counts = lexicon.counts(grams[0], blocks["rare_words"])
            probs = (word_counts + 1) / add_one_total, compute_probs(grams, word_counts)
            neg_log_probs = np.rint(np.log10(probs) / -RESOLUTION).astype(np.int64)
            first_indices, *sums = sum_by_key(
                doc_ids, np.ones(len(doc_ids), bool), word_counts > 0, *neg_log_probs
            )
            results.append([doc_ids[first_indices], *sums])
        sums = np.hstack(results)
        return pa.table(
            partition_into_blocks(
                mix(sums[0]).view(np.int64) % n_output_partitions, sums
            )
        )

    return score_partition


def _sum_by_document(blocks: DataFrame, n_partitions: int) -> DataFrame:
    build_batch = make_batch_builder(SCORE_SCHEMA)

    def aggregate_partition(partition: pa.Table) -> pa.Table:
        doc_ids, *metrics = unpack_all(partition["block"], 5)
        first_indices, *sums = sum_by_key(doc_ids, *metrics)
        return pa.table(build_batch(doc_ids[first_indices], *sums))

    return group_by_partition(blocks, n_partitions).applyInArrow(
        aggregate_partition, SCORE_SCHEMA
    )
