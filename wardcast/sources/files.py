"""File utilities that work on any file system supported by Spark."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import closing

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_folder(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each folder entry's name to its size in bytes, excluding entries that Spark treats as hidden."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    sizes = {
        status.getPath().getName(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        name: sizes[name] for name in sorted(sizes) if not name.startswith(("_", "."))
    }


def largest_file_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of the largest file in a folder."""
    return max(list_folder(spark, path).values(), default=0)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve(spark, path)
    _, temp_path = _resolve(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def fingerprint(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the paths, sizes and modification times of all files under ``paths`` without reading their contents."""
    if not paths:
        return "empty"
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"
