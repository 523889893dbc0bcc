"""Read corpus tables from a data directory and locate public tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.tables import table_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def tokenizer_path(file_name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], file_name)
