"""Read and parse statement CSV files.

Spark's CSV source assumes one column order for all files, provides no line numbers and masks
invalid bytes. Statements are therefore read as bytes and parsed with built-in expressions. The
schema is declared by ``RAW_HEADERS``: nine string columns, with no schema inference.

Most statements are small and are read whole by a single task, with no shuffle. Large files are
read in parallel as input splits, and their line numbers are derived from per-split line counts.
Both paths produce *data lines*: ``source_file``, ``line_no``, ``line`` and the file's ``layout``.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from cardmart.errors import NoStatementsError
from cardmart.functions.delimited import split_fields, unquote
from cardmart.functions.rows import add_codegen_barrier, evaluate_once
from cardmart.functions.statement_names import STATEMENT_GLOB
from cardmart.functions.text import null_if_marker
from cardmart.model import LINE_KEY, RAW_FIELDS, RAW_HEADERS
from cardmart.operators.joins import lookup_join
from cardmart.session import built_once
from cardmart.sources.folders import Folder, literal_path
from cardmart.sources.scratch import stage

WHOLE_FILE_BYTES = 4 * 1024 * 1024

BAD_ENCODING = "encoding"
TOO_MANY_FIELDS = "too_many_fields"
DEFECTS = (BAD_ENCODING, TOO_MANY_FIELDS)

# This charset maps each byte to one character, so splitting the text preserves invalid bytes.
BYTE_PRESERVING_ENCODING = "ISO-8859-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

PATH_SEGMENT_PATTERN = "/[^/]"
FILE_OPTIONS = {
    "pathGlobFilter": STATEMENT_GLOB,
    # Disable partition discovery: given a subfolder like year=2023, Spark would read nothing else.
    "recursiveFileLookup": "true",
    # The default local file system fails on names with a colon when it looks up the checksum file.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def read_statements(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read and parse all statements in the folder. See ``parse_fields`` for the output."""
    return parse_fields(data_lines(spark, folder, whole_file_bytes))


def data_lines(
    spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read the data lines of the folder's statements, ignoring subfolders.

    Raises ``NoStatementsError`` if the folder is missing or contains no statements.
    """
    if not Folder(spark, folder).exists():
        raise NoStatementsError(f"There is no folder {folder}")
    files = read_whole_files(spark, folder)
    max_size = files.agg(F.max("length")).first()[0]
    # An empty file produces no row but still counts as a statement.
    if max_size is None and _child_depth(spark, folder) not in map(
        _path_depth, files.inputFiles()
    ):
        raise NoStatementsError(f"No file in {folder} matches {STATEMENT_GLOB}")

    lines = extract_lines_from_files(files.filter(F.col("length") <= whole_file_bytes))
    if max_size is not None and max_size > whole_file_bytes:
        is_large = F.col("_metadata.file_size") > whole_file_bytes
        lines = lines.unionByName(
            extract_lines_from_splits(spark, read_splits(spark.read, folder, is_large))
        )
    return lines


def read_whole_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``file_name``, ``length`` and ``content`` of each non-empty statement file."""
    files = _load_statement_files(spark.read.format("binaryFile"), folder)
    return files.select(decoded_file_name().alias("file_name"), "length", "content")


def get_parsed_lines(lines: DataFrame) -> DataFrame:
    """Return the line key and nine raw fields of each successfully parsed line."""
    return lines.filter(F.isnull("defect")).select(*LINE_KEY, *RAW_FIELDS)


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with their ``reason`` and original bytes."""
    return lines.filter(F.isnotnull("defect")).select(
        *LINE_KEY,
        F.col("defect").alias("reason"),
        F.length("line_bytes").cast("bigint").alias("n_bytes"),
        "line_bytes",
    )


def read_splits(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_filter: Column | None = None,
) -> DataFrame:
    """Read statement text lines in file order, tagged with their source file and split offset.

    ``file_filter`` is a predicate on ``_metadata``. Files that do not match are never opened.
    """
    lines = _load_statement_files(reader.format("text").option("lineSep", "\n"), folder)
    return (lines if file_filter is None else lines.filter(file_filter)).select(
        decoded_file_name().alias("source_file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("line"),
    )


def non_empty_lines(content: Column) -> Column:
    """Split a file into an array of non-empty lines, header first, with one character per byte."""
    has_bom = F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)
    start = F.when(has_bom, len(BYTE_ORDER_MARK) + 1).otherwise(1)
    terminated = F.concat(F.substr(content, start), F.lit(b"\n"))
    text = F.replace(
        F.decode(terminated, BYTE_PRESERVING_ENCODING), F.lit("\r\n"), F.lit("\n")
    )
    return F.array_remove(F.split(text, "\n"), "")


def header_layout(lines: Column) -> Column:
    """Parse the column layout from the header in a file's ``non_empty_lines`` array."""
    return _parse_header(F.encode(F.get(lines, 0), BYTE_PRESERVING_ENCODING))


def extract_lines_from_files(files: DataFrame) -> DataFrame:
    """Explode rows of ``file_name`` and ``content`` into numbered data lines."""
    file_lines = files.select(
        F.col("file_name").alias("source_file"),
        evaluate_once({"lines": non_empty_lines(F.col("content"))}),
    )
    return (
        file_lines.select("*", evaluate_once({"layout": header_layout(F.col("lines"))}))
        .select("source_file", "layout", F.posexplode("lines").alias("line_no", "line"))
        .filter(F.col("line_no") > 0)
        .withColumns(
            {
                "line_no": F.col("line_no").cast("bigint"),
                "line": F.encode("line", BYTE_PRESERVING_ENCODING),
            }
        )
    )


def extract_lines_from_splits(spark: SparkSession, splits: DataFrame) -> DataFrame:
    """Convert ``read_splits`` output to numbered data lines. The input must not be shuffled."""
    line = F.col("line")
    trailing_cr_length = (F.substring(line, -1, 1) == F.lit(b"\r")).cast("int")
    lines = stage(
        splits.withColumn(
            "line", F.substring(line, 1, F.length(line) - trailing_cr_length)
        )
        .filter(F.length(line) > 0)
        .withColumn("position", F.monotonically_increasing_id()),
        spark,
    )

    file_window = Window.partitionBy("source_file").orderBy("split")
    preceding_line_count = F.sum("n").over(file_window) - F.col("n")
    split_metadata = (
        lines.groupBy("source_file", "split")
        .agg(F.count("*").alias("n"), F.min(F.struct("position", "line")).alias("top"))
        .select(
            "source_file",
            "split",
            (preceding_line_count - F.col("top.position")).alias("shift"),
            F.first("top.line").over(file_window).alias("header"),
        )
        .select(
            "source_file",
            "split",
            "shift",
            _parse_header(F.col("header")).alias("layout"),
        )
    )
    line_no = F.col("position") + F.col("shift")
    return (
        lookup_join(lines, split_metadata, ["source_file", "split"])
        .filter(line_no > 0)
        .select("source_file", "layout", line_no.alias("line_no"), "line")
    )


def parse_fields(lines: DataFrame) -> DataFrame:
    """Parse data lines into the nine raw fields, using each source file's column order.

    A field is null if its column is absent, the line has too few fields or the value is a null
    marker. Malformed lines have ``defect`` and ``line_bytes`` set, and all raw fields null.
    """
    text = F.col("line").cast("string")
    is_decodable = F.is_valid_utf8(text) & F.isnotnull("layout")
    tokenized = lines.select(
        "*", evaluate_once({"fields": F.when(is_decodable, split_fields(text))})
    )
    defect = F.when(F.isnull("fields"), BAD_ENCODING).when(
        F.size("fields") > F.col("layout.width"), TOO_MANY_FIELDS
    )
    parsed = tokenized.withColumn("defect", defect).select(
        *LINE_KEY,
        _extract_raw_fields(),
        "defect",
        F.when(F.isnotnull("defect"), F.col("line")).alias("line_bytes"),
    )
    for step in (unquote, null_if_marker):
        parsed = parsed.withColumns(_map_raw_fields(step))
    return add_codegen_barrier(parsed)


def decoded_file_name() -> Column:
    """Return the URL-decoded source file name.

    Spark percent-encodes file names but not plus signs, so these are escaped first to keep them
    from being decoded as spaces.
    """
    return F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))


def _load_statement_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    files = reader.options(**FILE_OPTIONS).load(literal_path(folder))
    depth = F.regexp_count("_metadata.file_path", F.lit(PATH_SEGMENT_PATTERN))
    return files.filter(depth == _child_depth(files.sparkSession, folder))


def _child_depth(spark: SparkSession, folder: str) -> int:
    return _path_depth(Folder(spark, folder).location) + 1


def _path_depth(path: str) -> int:
    return len(re.findall(PATH_SEGMENT_PATTERN, path))


@built_once
def _extract_raw_fields() -> Column:
    def get_field(index: int) -> Column:
        return F.when(
            F.isnull("defect"), F.get("fields", F.col("layout.positions")[index])
        )

    return evaluate_once(
        {name: get_field(index) for index, name in enumerate(RAW_FIELDS)}
    )


@built_once
def _map_raw_fields(step: Callable[[Column], Column]) -> dict[str, Column]:
    return {name: step(F.col(name)) for name in RAW_FIELDS}


def _parse_header(header: Column) -> Column:
    """Parse a header into its ``width`` and the ``positions`` of the nine columns (-1 if absent).

    Returns null if the header is not valid UTF-8.
    """
    text = header.cast("string")
    column_names = F.transform(split_fields(text), unquote)
    positions = F.transform(
        F.lit(list(RAW_HEADERS.values())),
        lambda name: (F.array_position(column_names, name) - 1).cast("int"),
    )
    layout = F.struct(F.size(column_names).alias("width"), positions.alias("positions"))
    return F.when(F.is_valid_utf8(text), layout)
