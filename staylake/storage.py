"""Shared storage utilities: scratch directories, intermediate tables and file listings on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Callable
from contextlib import closing
from contextvars import ContextVar
from dataclasses import dataclass
from weakref import WeakKeyDictionary

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories tracked for cleanup, per DataFrame returned by `materialise` and per active `run_step` call.
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


@dataclass(frozen=True)
class StoredFile:
    """File metadata. `path` is the form that Spark readers accept, and `uri` is the form that they report."""

    path: str
    uri: str
    size: int
    modified: int


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise RuntimeError(
            f"Set {_CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="staylake-"))
    return sc.getCheckpointDir()


def resolve_output_root(spark: SparkSession, root: str | None = None) -> str:
    """Return `root` if given, otherwise a unique path under the checkpoint directory."""
    return (
        root.rstrip("/")
        if root
        else f"{get_checkpoint_dir(spark)}/staylake-{uuid.uuid4().hex}"
    )


def scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory in shared storage that is deleted when the application exits."""
    scratch_dir = resolve_output_root(spark)
    fs, hadoop_path = _resolve_fs_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return scratch_dir


def materialise(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to Parquet in shared storage and read it back, so the result survives executor loss.

    Unlike a checkpoint, the files give Spark accurate size statistics for planning downstream joins.
    """
    scratch_dir = scratch_folder(rows.sparkSession)
    _step_folders.get([]).append(scratch_dir)
    rows.write.parquet(f"{scratch_dir}/rows")
    materialised_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{scratch_dir}/rows"
    )
    _table_folders[materialised_df] = scratch_dir
    return materialised_df


def release(df: DataFrame) -> None:
    """Delete the files behind a `materialise` result, which must not be read again. No-op for other DataFrames."""
    if scratch_dir := _table_folders.pop(df, None):
        remove(df.sparkSession, scratch_dir)


def run_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialise the result of `step(*args)`, then delete the intermediate tables that the step created."""
    intermediate_dirs = []
    token = _step_folders.set(intermediate_dirs)
    try:
        df = step(*args)
    finally:
        _step_folders.reset(token)
    result_df = materialise(df)
    for scratch_dir in intermediate_dirs:
        remove(result_df.sparkSession, scratch_dir)
    return result_df


def _hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _hadoop_path(spark, path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, target = _resolve_fs_and_path(spark, new_path)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(_hadoop_path(spark, path), target):
        raise OSError(f"Cannot rename {path} to {new_path}.")


def move_into(spark: SparkSession, folder: str, target: str) -> None:
    """Recursively move a write's output from `folder` into `target`, preserving the files already there."""
    if not exists(spark, target):
        rename(spark, folder, target)
        return
    for name in set(list_entry_names(spark, folder)) - {"_SUCCESS"}:
        move_into(spark, f"{folder}/{name}", f"{target}/{name}")


def remove(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a directory. Use only on directories created by this run."""
    fs, hadoop_path = _resolve_fs_and_path(spark, own_folder)
    fs.delete(hadoop_path, True)


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a directory's immediate children, including hidden files."""
    fs, hadoop_path = _resolve_fs_and_path(spark, folder)
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def get_path_and_uri(spark: SparkSession, path: str) -> tuple[str, str]:
    """Return the qualified path that Spark readers accept and the URI that they report."""
    qualified_path = qualify_path(spark, path)
    return qualified_path, _hadoop_path(spark, qualified_path).toUri().toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small config file as text."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small config file or an empty marker file."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return an absolute, percent-encoded URI that tasks can open without the Hadoop configuration."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_files(spark: SparkSession, path: str) -> list[StoredFile]:
    """List the non-hidden files at a file or directory path, non-recursively. A missing path gives an empty list."""
    fs, hadoop_path = _resolve_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    files = []
    for status in fs.listStatus(hadoop_path):
        file_path = status.getPath().toString()
        if status.isFile() and not file_path.rpartition("/")[2].startswith(("_", ".")):
            uri = _hadoop_path(spark, file_path).toUri().toString()
            files.append(
                StoredFile(
                    file_path, uri, status.getLen(), status.getModificationTime()
                )
            )
    return sorted(files, key=lambda file: file.path)
