"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet has no multi-table transactions, and an overwrite destroys the old data before the new data
is validated. Jobs therefore follow the write-audit-publish pattern: every write goes to a new
folder, and a small versioned JSON manifest lists the folders that make up each table::

    <root>/<table>/<write>/[table_part=<value>/]*.parquet
    <root>/_versions/00000007.json

Writes are invisible to readers until ``publish`` is called. The store never deletes data;
``unused_folders`` lists the folders that a retention job may expire. Only one application may
write to a store at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from threading import Lock
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardmart.errors import ConcurrentWriteError
from cardmart.operators.joins import lookup_join
from cardmart.sources.folders import Folder, literal_path

VERSIONS = "_versions"
PARTITION_COLUMN = "table_part"
UNPARTITIONED = ""


@dataclass(frozen=True)
class Draft:
    """A table write that has not been published yet. ``rows`` reads the written data."""

    table: str
    rows: DataFrame
    folders: dict[str, str]
    replaced_parts: Collection[str] | None

    def replaces(self, part: str) -> bool:
        return self.replaced_parts is None or part in self.replaced_parts


class Store:
    """The latest published version of the tables under ``root``.

    A table may be partitioned, so that each partition can be read and replaced independently.
    The partition expression ``part`` must yield low-cardinality, non-null strings, such as months.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._versions = Folder(spark, f"{self.root}/{VERSIONS}")
        self._publishing = Lock()
        self.version = self._count_versions()
        manifest = (
            json.loads(self._versions.read_text(_file(self.version)))
            if self.version
            else {}
        )
        self.last_batch: int = manifest.get("last_batch", -1)
        self._tables: dict[str, dict] = manifest.get("tables", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def folders(
        self, table: str, partitions: Collection[str] | None = None
    ) -> list[str]:
        """List the table's Parquet folders, optionally limited to the given partitions."""
        if table not in self:
            raise FileNotFoundError(
                f"No table {table} has been published in {self.root}"
            )
        return [
            f"{self.root}/{folder}"
            for folder, part in self._tables[table]["folders"].items()
            if partitions is None or part in partitions
        ]

    def parts(self, table: str) -> list[str]:
        """Return the sorted partition values, or an empty list if the table does not exist."""
        return (
            sorted(set(self._tables[table]["folders"].values()))
            if table in self
            else []
        )

    def read(self, table: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later versions."""
        folders = self.folders(table, partitions)
        return self._scan(self._schema(table), folders)

    def newest_first(self, table: str) -> Iterator[DataFrame]:
        """Yield one DataFrame per data folder, newest first, or nothing if the table is missing."""
        folders = self.folders(table) if table in self else []
        return (
            self._scan(self._schema(table), [folder]) for folder in reversed(folders)
        )

    def read_or_empty(self, table: str, schema: str) -> DataFrame:
        """Read the table, or return an empty DataFrame with ``schema`` if it is unpublished."""
        return self.read(table) if table in self else self._scan(schema, [])

    def append(self, table: str, df: DataFrame, part: Column | None = None) -> Draft:
        """Write a draft that appends rows to the table."""
        return self.replace(table, df, part, only=())

    def replace(
        self,
        table: str,
        df: DataFrame,
        part: Column | None = None,
        only: Collection[str] | None = None,
    ) -> Draft:
        """Write a draft that overwrites the table, or just the partitions listed in ``only``."""
        return self._write(table, _rebalance_by_partition(df, part), only)

    def replace_part(self, table: str, part: str, df: DataFrame) -> Draft:
        """Write a draft that overwrites one partition, without a shuffle.

        All rows must belong to that partition.
        """
        folder = f"{table}/{uuid4().hex}/{PARTITION_COLUMN}={quote(part, safe='')}"
        path = f"{self.root}/{folder}"
        df.write.parquet(path)
        return Draft(table, self._scan(df.schema, [path]), {folder: part}, [part])

    def upsert(
        self, table: str, df: DataFrame, keys: DataFrame, part: Column | None = None
    ) -> Draft:
        """Write a draft that replaces the stored rows matching ``keys`` with ``df``.

        Only the partitions containing those keys are rewritten, so ``part`` must be derived from
        the key columns.
        """
        if table not in self:
            return self.replace(table, df, part)
        affected_partitions = (
            None if part is None else _get_partition_values(keys, part)
        )
        unchanged = lookup_join(
            self.read(table, affected_partitions), keys, keys.columns, "left_anti"
        )
        # Unchanged rows are already read by partition, so only the new rows need a shuffle.
        unchanged = (
            unchanged if part is None else unchanged.withColumn(PARTITION_COLUMN, part)
        )
        return self._write(
            table,
            _rebalance_by_partition(df, part).unionByName(unchanged),
            affected_partitions,
        )

    def publish(self, *drafts: Draft, batch: int | None = None) -> None:
        """Commit the drafts atomically. Streams pass their ``batch`` ID to detect replays."""
        with self._publishing:
            tables = dict(self._tables)
            for draft in drafts:
                existing = (
                    tables[draft.table]["folders"] if draft.table in tables else {}
                )
                retained = {
                    folder: part
                    for folder, part in existing.items()
                    if not draft.replaces(part)
                }
                schema = draft.rows.schema.jsonValue()
                tables[draft.table] = {
                    "schema": schema,
                    "folders": retained | draft.folders,
                }

            version = self.version + 1
            last_batch = self.last_batch if batch is None else batch
            manifest = json.dumps(
                {"version": version, "last_batch": last_batch, "tables": tables}
            )
            if not self._versions.add_text(_file(version), manifest):
                raise ConcurrentWriteError(
                    f"{self.root} has changed since version {self.version}"
                )
            self.version, self.last_batch, self._tables = version, last_batch, tables

    def save(self, table: str, df: DataFrame, part: Column | None = None) -> DataFrame:
        """Overwrite one table, publish it and read it back."""
        self.publish(self.replace(table, df, part))
        return self.read(table)

    def unused_folders(self) -> list[str]:
        """List superseded or uncommitted write folders that this version does not reference."""
        unused = []
        for table, metadata in self._tables.items():
            active_ids = {folder.split("/")[1] for folder in metadata["folders"]}
            write_ids = Folder(self.spark, f"{self.root}/{table}").names()
            unused += [
                f"{self.root}/{table}/{write_id}"
                for write_id in write_ids
                if write_id not in active_ids
            ]
        return unused

    def _count_versions(self) -> int:
        """Find the latest version by exponential search.

        Version numbers are contiguous, so there is no need to list all manifests.
        """

        def is_missing(version: int) -> bool:
            return not self._versions.holds(_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _write(
        self, table: str, df: DataFrame, replaced_parts: Collection[str] | None
    ) -> Draft:
        folder = f"{table}/{uuid4().hex}"
        path = f"{self.root}/{folder}"
        if PARTITION_COLUMN in df.columns:
            df.write.partitionBy(PARTITION_COLUMN).parquet(path)
            partition_dirs = (
                name
                for name in Folder(self.spark, path).names()
                if name.startswith(PARTITION_COLUMN)
            )
            folders = {
                f"{folder}/{name}": unquote(name.partition("=")[2])
                for name in partition_dirs
            }
        else:
            df.write.parquet(path)
            folders = {folder: UNPARTITIONED}
        written = self._scan(
            df.drop(PARTITION_COLUMN).schema,
            [f"{self.root}/{name}" for name in folders],
        )
        return Draft(table, written, folders, replaced_parts)

    def _scan(self, schema: StructType | str, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*map(literal_path, folders))


def _file(version: int) -> str:
    return f"{version:08d}.json"


def _get_partition_values(df: DataFrame, part: Column) -> list[str]:
    """Return the sorted distinct partition values.

    Partitions are calendar periods, so there are few enough to collect to the driver.
    """
    return sorted(row[0] for row in df.select(part).distinct().collect())


def _rebalance_by_partition(df: DataFrame, part: Column | None) -> DataFrame:
    """Rebalance so that small partitions get one file and large ones are split across tasks."""
    return (
        df
        if part is None
        else df.withColumn(PARTITION_COLUMN, part).hint("rebalance", PARTITION_COLUMN)
    )
