"""Restore a landing folder from a table of archived files."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.folders import Folder
from cardmart.sources.scratch import new_scratch_path
from cardmart.sources.tables import read_archive


def restore_files(archive_df: DataFrame, output_dir: str) -> None:
    """Write each row's ``content`` to ``output_dir`` under its ``file_name``, on the executors.

    Each file is written to a temporary path and then renamed, so a failed or retried task never
    leaves a partial file under the final name.
    """
    target = Folder(archive_df.sparkSession, output_dir)
    target.create()
    uri = target.uri.replace("s3a://", "s3://", 1)

    # Nested so that Spark serializes it by value and executors do not need this package installed.
    def write_files(rows):
        from uuid import uuid4

        from pyarrow.fs import FileSystem

        fs, root = FileSystem.from_uri(uri)
        for name, content in rows:
            if "/" in name or name in ("", ".", ".."):
                raise ValueError(f"Not a plain file name: {name!r}")
            temp_path = f"{root}/.{uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                stream.write(content)
            fs.move(temp_path, f"{root}/{name}")

    archive_df.select("file_name", "content").foreachPartition(write_files)


def create_landing_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``statement_files`` to a new scratch folder and return its path."""
    landing_dir = new_scratch_path(spark, "landing")
    restore_files(read_archive(spark, data_dir), landing_dir)
    return landing_dir
