"""Scratch storage in the cluster's shared directory, and file system helpers for jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any, Self, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

Written = TypeVar("Written")

# Resolving a JVM class by its fully qualified name takes one Py4J call instead of one per package.
_HADOOP_PATH_CLASS = "org.apache.hadoop.fs.Path"

_ACTIVE_SCOPES: ContextVar[tuple["ScratchScope", ...]] = ContextVar(
    "scratch_scopes", default=()
)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def set_active_session(spark: SparkSession) -> None:
    """Set this thread's active session, which Spark uses to look up Python data sources."""
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave it unset; that one gets a temporary folder, which
    lasts as long as the application.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="priceloom-")
        fs, hadoop_path = _resolve_hadoop_path(spark, shared_dir)
        fs.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or make_unique_path(spark, "output")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to reliable storage so that the data survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to get column pruning and accurate size statistics.

    The files are deleted when the enclosing ``ScratchScope`` exits, or on application exit if
    there is none.
    """
    return _write_scratch(rows, _ACTIVE_SCOPES.get())


def write_with_metrics(
    rows: DataFrame,
    write: Callable[[DataFrame], Written] = materialize,
    /,
    **metrics: Column,
) -> tuple[Written, dict[str, Any]]:
    """Return the result of ``write(rows)`` and the aggregate ``metrics`` observed during the write.

    The metrics need no extra Spark job. ``write`` must not shuffle the rows again, since only a
    job's final stage counts each row exactly once when tasks are retried.
    """
    observation = Observation()
    metric_cols = (metric.alias(name) for name, metric in metrics.items())
    return write(rows.observe(observation, *metric_cols)), observation.get


class ScratchScope:
    """Context manager that deletes the tables materialized inside it on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._outer = _ACTIVE_SCOPES.get()
        self.folder = make_unique_path(spark, "scratch")

    def __enter__(self) -> Self:
        _ACTIVE_SCOPES.set((*self._outer, self))
        return self

    def __exit__(self, *_: object) -> None:
        _ACTIVE_SCOPES.set(self._outer)
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.folder)
        fs.delete(hadoop_path, True)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in the parent scope so that the result outlives this one."""
        return _write_scratch(rows, self._outer)


def _write_scratch(rows: DataFrame, scopes: Sequence[ScratchScope]) -> DataFrame:
    spark = rows.sparkSession
    scratch_dir = (
        f"{scopes[-1].folder}/{uuid.uuid4().hex}"
        if scopes
        else HadoopFileSystem(spark).scratch_folder()
    )
    rows.write.mode("append").parquet(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, _HADOOP_PATH_CLASS)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class HadoopFileSystem:
    """Manage marker files and working directories on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, with its scheme, so it is unambiguous outside Spark."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        return fs.exists(hadoop_path)

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or ``None`` for a directory or a missing path."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        return fs.getLength(hadoop_path) if fs.isFile(hadoop_path) else None

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not fs.exists(hadoop_path):
            return ""
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        with closing(fs.create(hadoop_path)) as stream:
            stream.write(text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        parent_dir, _, name = path.rpartition("/")
        temp_path = f"{parent_dir}/.{name}-{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        """Rename a completed file or directory to ``dst``, which must not exist.

        On file systems with atomic rename, exactly one of several concurrent directory renames to
        the same destination succeeds.
        """
        fs, dst_path = _resolve_hadoop_path(self._spark, dst)
        src_path = _resolve_hadoop_path(self._spark, src)[1]
        fs.mkdirs(dst_path.getParent())
        if not fs.exists(dst_path) and fs.rename(src_path, dst_path):
            # If a directory was created at dst after the check, the rename moved src inside it.
            nested_path = _resolve_hadoop_path(
                self._spark, f"{dst}/{src_path.getName()}"
            )[1]
            if not (fs.isDirectory(dst_path) and fs.exists(nested_path)):
                return
            fs.rename(nested_path, src_path)
        raise FileExistsError(f"{dst} was written by someone else")

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, folder)
        if not fs.exists(hadoop_path):
            return []
        entry_names = (
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )
        return sorted(name for name in entry_names if not name.startswith((".", "_")))

    def claim(self, folder: str) -> None:
        """Mark a directory as output that later runs may overwrite; fail if it holds other data."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.qualified(folder))
        marker_path = f"{hadoop_path.getParent()}/.{hadoop_path.getName()}.priceloom"
        if self.exists(marker_path):
            return
        if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
            raise FileExistsError(f"{folder} holds data that priceloom did not write")
        self.write_text(marker_path, "")

    def scratch_folder(self) -> str:
        """Create a scratch directory under the shared directory, deleted on application exit."""
        path = make_unique_path(self._spark, "scratch")
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def draft_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a hidden temporary path under ``parent_dir``; delete anything left there on exit."""
        path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
        try:
            yield path
        finally:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
            fs.delete(hadoop_path, True)

    @contextmanager
    def staging_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a staging path under ``parent_dir``, deleted on success and kept on failure."""
        path = f"{parent_dir}/{uuid.uuid4().hex}"
        yield path
        fs, hadoop_path = _resolve_hadoop_path(self._spark, path)
        fs.delete(hadoop_path, True)
