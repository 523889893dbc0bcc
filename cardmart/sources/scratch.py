"""Scratch storage for intermediate tables in the cluster's shared checkpoint directory.

All data is written to an application-specific folder under ``spark.checkpoint.dir``, which is
deleted when the application exits. The library deletes no other files.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from cardmart.session import is_local_mode
from cardmart.sources.folders import Folder
from cardmart.sources.store import Store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_folders: dict[str, str] = {}
_paths_in_scope: ContextVar[list[str] | None] = ContextVar(
    "paths_in_scope", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    path = f"{_get_app_scratch_folder(spark)}/{prefix}-{uuid4().hex}"
    if (scoped_paths := _paths_in_scope.get()) is not None:
        scoped_paths.append(path)
    return path


def create_scratch_store(spark: SparkSession, prefix: str) -> Store:
    """Create an empty temporary store that is deleted when the application exits."""
    return Store(spark, new_scratch_path(spark, prefix))


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` to a scratch table and read it back, using ``spark`` if provided.

    The result survives executor loss, supports column pruning and gives Spark accurate size
    statistics for choosing broadcast joins.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark, "staged")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def lent_to(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Expose a DataFrame from another session, such as a streaming query's, in ``spark``.

    Uses a global temp view to avoid materializing a copy.
    """
    view_name = f"lent_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        yield spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete scratch tables created in the block to limit storage use in long runs."""
    scoped_paths: list[str] = []
    token = _paths_in_scope.set(scoped_paths)
    try:
        yield
    finally:
        _paths_in_scope.reset(token)
        for path in scoped_paths:
            folder = Folder(spark, path)
            folder.files.delete(folder.path, True)


def _get_app_scratch_folder(spark: SparkSession) -> str:
    scratch_root = _get_scratch_root(spark)
    if scratch_root not in _app_scratch_folders:
        app_dir = f"{scratch_root.rstrip('/')}/cardmart-{uuid4().hex}"
        folder = Folder(spark, app_dir)
        folder.create()
        folder.files.deleteOnExit(folder.path)
        _app_scratch_folders[scratch_root] = app_dir
    return _app_scratch_folders[scratch_root]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardmart-"))
    return sc.getCheckpointDir()
