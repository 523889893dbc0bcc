"""Queries that run the corpus operators with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardmart.llm import (
    katz,
    lm_scoring,
    near_duplicates,
    nearest,
    packing,
    quality,
    sentence_pieces,
    sharding,
    toxicity,
    url_filter,
    warc,
)
from cardmart.llm.batches import text_or_empty
from cardmart.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCE_PIECE_FILE,
    read_corpus,
    tokenizer_path,
)
from cardmart.llm.url_filter import ALLOW, BLOCK, Rule
from cardmart.sources.scratch import new_scratch_path, stage

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
SHARDS = 8
QUERY_ID_MODULUS = 100

# DuckDB SQL that produces the same result as ``archived_pages``.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), referring AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM referring
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to a model trained on the rule matches."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model = sentence_pieces.PieceModel.load(tokenizer_path(SENTENCE_PIECE_FILE))
    texts = read_corpus(spark, data_dir).select("doc_id", "text")
    encoded = sentence_pieces.encode_texts(texts, model, verify=True)
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = packing.pack_documents(
        read_corpus(spark, data_dir), tokenizer_path(BYTE_BPE_FILE)
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps the document."""
    classes = near_duplicates.near_duplicate_classes(read_corpus(spark, data_dir))
    return classes.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, perplexity and quality filter result."""
    return quality.evaluate_quality(read_corpus(spark, data_dir)).drop("key")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return the page inventory."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return warc.page_inventory(warc.read_archives(spark, archive_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a Katz model trained on six of seven folds."""
    documents = read_corpus(spark, data_dir)
    is_held_out = _assign_fold(7) == 2
    model = katz.train_katz(documents.filter(~is_held_out))
    return lm_scoring.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    return nearest.search_index(nearest.build_index(embeddings), queries)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, with one of five folds held out from training."""
    texts = read_corpus(spark, data_dir).select("doc_id", "text")
    return toxicity.score_toxicity(
        texts, toxicity_model(spark, data_dir), keep_text=False
    ).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating identical texts."""
    digests = read_corpus(spark, data_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        sharding.text_digest().alias("group"),
    )
    sharded = sharding.assign_shards(
        digests, F.col("size"), F.col("group"), SHARDS, ["doc_id"]
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit the model on the training folds. Non-toxic labels are used only to estimate the prior."""
    is_training = _assign_fold(5) != 0
    documents = (
        read_corpus(spark, data_dir).filter(is_training).select("doc_id", "text")
    )
    labels = (
        read_corpus(spark, data_dir, "labels")
        .filter(is_training)
        .select("doc_id", "toxic")
    )
    is_toxic = F.col("toxic") == 1
    (prior,) = labels.agg((F.count_if(is_toxic) + 1) / (F.count("toxic") + 10)).first()
    positives = documents.join(stage(labels.filter(is_toxic)), "doc_id", "left_semi")
    return toxicity.train_toxicity_model(positives, documents, prior)


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` cast to string. Null ids go to fold 0."""
    return (
        F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0))
        % n_folds
    )
