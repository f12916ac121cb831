"""Read and write small control files (reports, markers, metadata) on any Hadoop-compatible file system."""

import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_path_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    """Return file or directory metadata for detecting overwrites and appends."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    # Object stores have no modification time for directories, so use that of the `_SUCCESS` marker if present.
    _, mtime_path = _resolve_hadoop_path(spark, f"{path}/_SUCCESS")
    mtime_path = (
        mtime_path
        if not is_file(spark, path) and fs.exists(mtime_path)
        else hadoop_path
    )
    summary = fs.getContentSummary(hadoop_path)
    return {
        "path": qualify_path(spark, path),
        "modified": fs.getFileStatus(mtime_path).getModificationTime(),
        "files": summary.getFileCount(),
        "bytes": summary.getLength(),
    }


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Creation is atomic, so it can signal that earlier writes completed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, True).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    write_bytes(spark, path, (json.dumps(content, default=str) + "\n").encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    return json.loads(read_bytes(spark, path))
