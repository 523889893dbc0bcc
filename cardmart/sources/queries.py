"""Extract raw lines from the statement files in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.model import LINE_KEY
from cardmart.operators.joins import union_by_name
from cardmart.sources import statements
from cardmart.sources.archive import create_landing_folder
from cardmart.sources.tables import read_reissues, read_table


def scan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable landing folder line as nine string fields plus file and line number."""
    lines_df = statements.read_statements(spark, create_landing_folder(spark, data_dir))
    return statements.get_parsed_lines(lines_df)


def tag_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file, line number and any parse error for each data line in the landing folder."""
    lines_df = statements.read_statements(spark, create_landing_folder(spark, data_dir))
    return lines_df.select(*LINE_KEY, "defect")


def union_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw lines of original and reissued statements. Originals have a null revision."""
    return union_by_name(
        [read_table(spark, data_dir, "statement_lines"), read_reissues(spark, data_dir)]
    )
