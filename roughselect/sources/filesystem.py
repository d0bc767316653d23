"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import re
import uuid
from contextlib import closing
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roughselect.plans.reuse import get_shared_folder


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def file_size(spark: SparkSession, uri: str) -> int:
    """Return the size in bytes of a file, given its URI from ``DataFrame.inputFiles``."""
    fs, hadoop_path = _get_fs_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getLen()


def to_literal_path(uri: str) -> str:
    """Convert a URI from ``DataFrame.inputFiles`` to a path with glob characters escaped."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(uri))


def fingerprint(rows: DataFrame) -> str:
    """Compute a digest that identifies the input that saved state was built from.

    It covers the name, size and modification time of every input file of ``rows``. A DataFrame with
    no input files is scanned and its content is hashed instead, independently of row order.
    """
    components: list[object] = []
    for uri in sorted(rows.inputFiles()):
        fs, hadoop_path = _get_fs_and_path(rows.sparkSession, unquote(uri))
        status = fs.getFileStatus(hadoop_path)
        components.append((uri, status.getLen(), status.getModificationTime()))
    if not components:
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        components = list(rows.agg(F.count("*"), F.sum(row_hash)).first())
    return hashlib.sha256(repr(components).encode()).hexdigest()


def try_create_lock_file(spark: SparkSession, path: str, owner: str) -> bool:
    """Create a lock file containing ``owner`` if none exists. Return whether this call created it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    # Hadoop's local file system checks and creates in two steps; Java's createNewFile is atomic.
    is_local = fs.getUri().getScheme() == "file"
    if is_local and not fs.pathToFile(hadoop_path).createNewFile():
        return False
    try:
        _write(fs.create(hadoop_path, is_local), owner)
    except Py4JJavaError:
        if is_local or not fs.exists(hadoop_path):
            raise
        return False
    return True


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _write(fs.create(hadoop_path, False), text)


def _write(stream, text: str) -> None:
    with closing(stream):
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, which must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def replace_suffix(spark: SparkSession, folder: str, old: str, new: str) -> None:
    """Rename output files in ``folder`` from suffix ``old`` to ``new``, to match their format."""
    for name in list_names(spark, folder):
        if name.endswith(old):
            fs, source_path = _get_fs_and_path(spark, f"{folder}/{name}")
            _, target_path = _get_fs_and_path(
                spark, f"{folder}/{name.removesuffix(old)}{new}"
            )
            if not fs.rename(source_path, target_path):
                raise OSError(f"could not rename {folder}/{name}")


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output folder: ``chosen`` if set, or a unique path under the shared folder."""
    return chosen or f"{get_shared_folder(spark)}/roughselect/{job}-{uuid.uuid4().hex}"
