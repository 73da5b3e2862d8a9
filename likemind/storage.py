"""Utilities for keeping intermediate tables in shared storage, where they survive executor loss."""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from likemind.session import is_local, with_shuffle_cleanup

_HADOOP_PATH = "org.apache.hadoop.fs.Path"
_SUCCESS_MARKER = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_scratch_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scratch_scope: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which this also makes MLlib's checkpoint folder.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="likemind-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/likemind-{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives the planner accurate size statistics, so Spark broadcasts the
    table only if it is actually small. It also helps with skew: AQE can split a hot key in a join with
    a stored table, but not in a join with an aggregation on that key. The scratch table is deleted by
    :func:`release` or on application exit. Shuffle files are deleted as soon as the write finishes.
    """
    spark = frame.sparkSession
    scratch_dir = new_scratch_path(spark, "scratch")
    with_shuffle_cleanup(frame).write.option(_SUCCESS_MARKER, "false").parquet(
        scratch_dir, partitionBy=list(partition_by) or None
    )
    filesystem, path = _get_fs_and_path(spark, scratch_dir)
    filesystem.deleteOnExit(path)
    materialized_df = spark.read.schema(frame.schema).parquet(scratch_dir)
    _scratch_folders[materialized_df] = scratch_dir
    _scratch_scope.get([]).append(materialized_df)
    return materialized_df


def materialize_with_count(frame: DataFrame) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and return the result with its row count."""
    materialized_df = materialize(frame)
    return materialized_df, materialized_df.count()


def release(*frames: DataFrame) -> None:
    """Delete the scratch tables backing DataFrames returned by :func:`materialize`.

    Released DataFrames must not be read again. Other DataFrames are ignored.
    """
    for frame in frames:
        if scratch_dir := _scratch_folders.pop(frame, None):
            filesystem, path = _get_fs_and_path(frame.sparkSession, scratch_dir)
            filesystem.delete(path, True)
            filesystem.cancelDeleteOnExit(path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, :func:`release` every DataFrame that the current thread materialized in this context."""
    token = _scratch_scope.set(tracked_frames := [])
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        release(*tracked_frames)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Call :func:`materialize` on the result of ``build`` and release its intermediate scratch tables."""
    with scratch_scope():
        materialize(build())
        return _scratch_scope.get().pop()


def checkpoint(frame: DataFrame) -> DataFrame:
    """Truncate the lineage like :func:`materialize`, but preserve partitioning and row order within partitions."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def fingerprint(frame: DataFrame, *settings: object) -> str:
    """Return a hash of the rows and ``settings``, ignoring row order. Work is resumed only if the hash matches."""
    row_hash = F.xxhash64(*frame.columns, *map(F.isnull, frame.columns)).cast(
        "decimal(38, 0)"
    )
    summary = tuple(frame.agg(F.count("*"), F.sum(row_hash)).first())
    return hashlib.sha256(repr((summary, settings)).encode()).hexdigest()[:20]


def file_fingerprint(frame: DataFrame) -> str:
    """Return a hash of the input files' paths, sizes and modification times without reading their contents.

    Falls back to hashing the rows if ``frame`` has no input files.
    """
    if not (files := frame.inputFiles()):
        return fingerprint(frame)
    files_df = frame.sparkSession.read.format("binaryFile").load(
        list(map(unquote, files))
    )
    return fingerprint(files_df.select("path", "length", "modificationTime"))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists. Works on any file system Spark can read."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.exists(path)


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location`` as resolved by Spark."""
    filesystem, path = _get_fs_and_path(spark, location)
    return filesystem.makeQualified(path).toUri().toASCIIString()


def is_complete(spark: SparkSession, table_dir: str) -> bool:
    """Return whether ``table_dir`` contains the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, f"{table_dir}/_SUCCESS")


def list_committed_versions(
    spark: SparkSession, table_dir: str, prefix: str
) -> list[int]:
    """Return the version N of each committed ``<table_dir>/<prefix>=N`` directory, in ascending order."""
    filesystem, pattern = _get_fs_and_path(spark, f"{table_dir}/{prefix}=*/_SUCCESS")
    markers = filesystem.globStatus(pattern) or []
    return sorted(
        int(marker.getPath().getParent().getName().split("=")[1]) for marker in markers
    )


def _get_fs_and_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, _HADOOP_PATH)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
