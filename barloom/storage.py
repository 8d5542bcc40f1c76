"""Cluster file system helpers, and scratch space for staging intermediate results."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_STAGING_SCOPE: ContextVar[ExitStack | None] = ContextVar("staging_scope", default=None)


class Folder:
    """A folder on any Hadoop-compatible file system, used for small job metadata files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def address(self) -> str:
        """The fully qualified URI, which is independent of the working directory."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._files.exists(self._locate(name))

    def names(self) -> list[str]:
        if not self.has(""):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(""))
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            if self._files.getUri().getScheme() == "file":
                # A POSIX rename would overwrite a concurrent writer's file, but a hard link fails if the target exists.
                os.link(
                    *(
                        self._files.makeQualified(self._locate(f)).toUri().getPath()
                        for f in (temp_name, name)
                    )
                )
            elif self.has(name) or not self._files.rename(
                self._locate(temp_name), self._locate(name)
            ):
                raise FileExistsError(self.child(name))
        finally:
            self.remove(temp_name)

    def remove(self, name: str) -> None:
        self._files.delete(self._locate(name), True)

    def remove_at_exit(self, name: str) -> None:
        self._files.deleteOnExit(self._locate(name))

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.conf.get("spark.master").partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """This library's place inside the folder that the cluster names in ``spark.checkpoint.dir``.

    A local session that names none gets a temporary folder, which goes when the process ends.
    """
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local_mode(spark):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    return f"{(checkpoint_dir or _get_local_temp_folder()).rstrip('/')}/barloom"


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to ``path`` as Parquet, overwriting any existing table, and read it back."""
    rows.write.parquet(path, mode="overwrite")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str, path: str
) -> None:
    """Write a few rows, such as model parameters, as a single-file Parquet table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    write_table(spark.createDataFrame(table).coalesce(1), path)


def stage(
    rows: DataFrame, compression: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``rows`` in shared scratch space, which truncates lineage and survives executor loss."""
    return stage_union(rows.sparkSession, [rows], compression, partition_by)


def stage_union(
    spark: SparkSession,
    dfs: Iterable[DataFrame],
    compression: str | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Stage the union of one or more DataFrames. They are written sequentially to avoid one large query plan."""
    parent, _, name = make_scratch_path(spark, "stage").rpartition("/")
    scratch_dir = Folder(spark, parent)
    scope = _STAGING_SCOPE.get()
    if scope:
        scope.callback(scratch_dir.remove, name)
    for df in dfs:
        df.write.parquet(
            scratch_dir.child(name), "append", list(partition_by) or None, compression
        )
    if not scope:
        scratch_dir.remove_at_exit(name)
    return spark.read.schema(df.schema).parquet(scratch_dir.child(name))


@contextmanager
def staging_scope() -> Iterator[Callable]:
    """Delete data staged inside the block when the block exits, rather than at process exit.

    Yields a function that runs in the outer scope: ``run_outside(stage, rows)`` stages data that outlives the block.
    """
    outer_context = copy_context()
    with ExitStack() as scope:
        scope.callback(_STAGING_SCOPE.reset, _STAGING_SCOPE.set(scope))
        yield outer_context.run


@cache
def _get_local_temp_folder() -> str:
    path = tempfile.mkdtemp(prefix="barloom-")
    atexit.register(shutil.rmtree, path, ignore_errors=True)
    return f"file:{path}"
