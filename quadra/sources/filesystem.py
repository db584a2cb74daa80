"""Directory listing and small text file I/O using Spark's Hadoop FileSystem API."""

import json
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or under ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def count_files(spark: SparkSession, pattern: str) -> int:
    """Recursively count files in the paths matching the glob ``pattern``. Much faster than ``walk_files``."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(match.getPath()).getFileCount() for match in matches
    )


def walk_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Recursively yield file URIs for the paths matching the glob ``pattern``, formatted as in Spark scans."""
    fs, hadoop_path = _resolve_path(spark, pattern)
    stack = list(fs.globStatus(hadoop_path) or [])
    while stack:
        status = stack.pop()
        if status.isDirectory():
            stack.extend(fs.listStatus(status.getPath()))
        else:
            yield status.getPath().toUri().toString().replace(":///", ":/", 1)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a small file or directory within the same file system."""
    fs, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    delete_source = False
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, source_path, fs, target_path, delete_source, fs.getConf()
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _resolve_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_path(spark, source)[1], target_path
    ):
        raise OSError(f"Could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a UTF-8 file, creating parent directories. Readers never see a partial write."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    fs, hadoop_path = _resolve_path(spark, path)
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a pretty-printed JSON document."""
    write_text(spark, path, json.dumps(document, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    return json.loads(read_text(spark, path))


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
