"""Directory listing and small metadata file helpers for Hadoop-compatible file systems.

The file system must have both ``fs.<scheme>.impl`` and ``fs.AbstractFileSystem.<scheme>.impl``
configured, and must support renaming a small file over an existing one.
"""

import json
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def child(path: str, *segments: str) -> str:
    """Append path segments to ``path``."""
    return "/".join([str(path).rstrip("/"), *segments])


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including scheme and authority."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if exists(spark, target) or not file_system.rename(
        hadoop_path, resolve_hadoop_path(spark, target)[1]
    ):
        raise OSError(f"could not move {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small JSON file via a temporary file and rename, so readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f"_draft-{uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=2).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    context.rename(
        file_system.makeQualified(temp_path),
        file_system.makeQualified(hadoop_path),
        options,
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
