"""Helpers for small metadata files on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that every process resolves it the same way."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def overlap(spark: SparkSession, *paths: str) -> bool:
    """Return whether two paths are equal or one is nested under the other."""
    resolved_paths = (_get_filesystem_and_path(spark, path) for path in paths)
    outer, inner = sorted(
        f"{fs.makeQualified(hadoop_path).toString()}/"
        for fs, hadoop_path in resolved_paths
    )
    return inner.startswith(outer)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the values of the ``column=value`` partitions in ``folder``."""
    prefix = f"{column}="
    return [
        name.removeprefix(prefix)
        for name in list_names(spark, folder)
        if name.startswith(prefix)
    ]


def read_record(spark: SparkSession, path: str) -> dict[str, Any]:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(
            bytes(spark._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(stream))
        )
    finally:
        stream.close()


def create_record(spark: SparkSession, path: str, record: dict[str, Any]) -> None:
    """Atomically create a JSON file. Raise ``FileExistsError`` if another run created it first."""
    folder, name = path.rsplit("/", 1)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = spark._jvm.org.apache.hadoop.fs.Path(
        f"{folder}/.{name}.{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(json.dumps(record), "utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")
