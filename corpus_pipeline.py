"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
scratch folder and read back, so that losing an executor never recomputes an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm.near_duplicates import drop_near_duplicates
from cardmart.llm.packing import pack_documents
from cardmart.llm.quality import filter_by_quality
from cardmart.llm.queries import toxicity_model
from cardmart.llm.tables import BYTE_BPE_FILE, read_corpus, tokenizer_path
from cardmart.llm.toxicity import drop_toxic
from cardmart.sources.scratch import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base rules and are within their language's perplexity range."""
    return filter_by_quality(docs)


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the data folder's confirmed cases."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks and pack them into 1,024-token sequences."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality", filter_quality),
    ("toxicity", filter_toxicity),
    ("near_dedup", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the data folder's ``documents``."""
    docs = read_corpus(spark, sf_dir)
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
