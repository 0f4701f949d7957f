"""Utilities for small files and directory listings on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession

# Spark's placeholder in directory names for a null or empty partition value.
UNNAMED_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, target = _resolve_path(spark, path)
    return file_system.makeQualified(target).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, target = _resolve_path(spark, path)
    return file_system.exists(target)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
    file_system, target = _resolve_path(spark, folder)
    if not file_system.exists(target):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(target))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def delete_scratch(spark: SparkSession, scratch: str) -> None:
    """Recursively delete a scratch folder created by this application."""
    file_system, target = _resolve_path(spark, scratch)
    file_system.delete(target, True)


def delete_scratch_on_exit(spark: SparkSession, scratch: str) -> None:
    """Register a scratch folder created by this application for deletion on exit."""
    file_system, target = _resolve_path(spark, scratch)
    file_system.deleteOnExit(target)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a single JSON file."""
    file_system, source = _resolve_path(spark, path)
    stream = file_system.open(source)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def read_first_line(spark: SparkSession, path: str) -> str:
    """Return the first line of a UTF-8 file without reading the rest."""
    file_system, source = _resolve_path(spark, path)
    io = spark._jvm.java.io
    reader = io.BufferedReader(io.InputStreamReader(file_system.open(source), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, target = _resolve_path(spark, folder)
    file_system.mkdirs(target)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique hidden staging path under ``parent`` and delete it when the block exits."""
    folder = f"{parent}/_staging-{uuid.uuid4().hex}"
    try:
        yield folder
    finally:
        delete_scratch(spark, folder)


def put_in_place(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename a fully written file to ``path``, overwriting any existing file."""
    file_system, target = _resolve_path(spark, path)
    source = _resolve_path(spark, draft)[1]
    if not file_system.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            file_system.getUri(), file_system.getConf()
        )
        context.rename(source, target, options)


def _write_temp_file(spark: SparkSession, path: str, text: str) -> str:
    """Write ``text`` to a hidden temporary file next to ``path`` and return the temporary path."""
    folder, separator, _ = path.rpartition("/")
    temp_path = f"{folder}{separator}_draft-{uuid.uuid4().hex}"
    file_system, target = _resolve_path(spark, temp_path)
    stream = file_system.create(target, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return temp_path


def _as_json(content: Any) -> str:
    return json.dumps(content, indent=2, ensure_ascii=False, default=str)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small text file. An interrupted write leaves any existing file intact."""
    put_in_place(spark, _write_temp_file(spark, path, text), path)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` as JSON using :func:`write_text`. Dates are serialised as strings."""
    write_text(spark, path, _as_json(content))


def publish_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a JSON file. Raise ``FileExistsError`` if ``path`` already exists."""
    temp_path = _write_temp_file(spark, path, _as_json(content))
    file_system, target = _resolve_path(spark, path)
    if file_system.exists(target) or not file_system.rename(
        _resolve_path(spark, temp_path)[1], target
    ):
        raise FileExistsError(f"{path} was written by someone else.")
