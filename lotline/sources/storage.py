"""Utilities for small files and scratch tables on any Hadoop file system that Spark is configured to use."""

import json
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, SparkSession

MAX_CONCURRENT_RENAMES = 16

_scratch_roots: dict[tuple[str, str], "OwnFolder"] = {}
_scratch_lock = threading.Lock()
_scoped_folders: ContextVar[list["OwnFolder"]] = ContextVar("scoped_folders")


def join_path(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, which may be a local path or a URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as one "{path,path}" string, as thousands of per-entry Py4J calls would take seconds.
    statuses = fs.listStatus(hadoop_path)
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )[1:-1]
    return (
        sorted(f",{listing}".split(f",{paths[0].getParent()}/")[1:]) if listing else []
    )


def change_extensions(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Change the extension of Spark output files from ``old`` to ``new`` to match their actual format."""

    def rename(name: str) -> None:
        fs, hadoop_path = _resolve_hadoop_path(spark, join_path(folder, name))
        if not fs.rename(
            hadoop_path,
            _resolve_hadoop_path(
                spark, join_path(folder, name.removesuffix(old) + new)
            )[1],
        ):
            raise OSError(f"could not rename {join_path(folder, name)}")

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename,
                (name for name in list_names(spark, folder) if name.endswith(old)),
            )
        )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically write a new JSON file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not write {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small file written by :func:`write_json`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class OwnFolder:
    """A library-managed directory with a unique random name. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.spark = spark
        self.path = join_path(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.delete(hadoop_path, True)

    def remove_on_exit(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self.spark, self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lotline-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``. It is removed when the application ends, at the latest."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    root_key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_lock:
        if root_key not in _scratch_roots:
            _scratch_roots[root_key] = OwnFolder(spark, checkpoint_dir, "lotline")
            _scratch_roots[root_key].remove_on_exit()
        folder = OwnFolder(spark, _scratch_roots[root_key].path, label)
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories that the current thread created inside the block."""
    token = _scoped_folders.set(folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


def clear_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch data early. DataFrames returned by earlier jobs may become unreadable."""
    with _scratch_lock:
        root = _scratch_roots.pop(
            (spark.sparkContext.applicationId, _get_checkpoint_dir(spark)), None
        )
    if root:
        root.remove()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to a scratch table so that it can be read repeatedly without recomputation.

    Unlike a cached DataFrame, the table survives executor loss, supports column pruning on later
    scans, and has a known size for join planning.
    """
    return write_table(df, new_scratch_path(df.sparkSession, label))


def stage_result(
    spark: SparkSession, build: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of ``build`` like :func:`stage`, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, label)
    with scratch_scope():
        return write_table(build(), path)
