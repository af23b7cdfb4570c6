"""Binary files that a job keeps in the cluster's shared folder.

They go through Arrow's file systems. A task gives each file a new name and
reports it in its rows, so files of failed attempts are never read.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from urllib.parse import urlparse

from pyarrow import fs
from pyspark.sql import SparkSession

from civicdesk.session import new_workspace


# Schemes that Hadoop has for stores that Arrow knows by another name.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasbs": "abfss", "wasb": "abfs"}


def arrow_location(location: str) -> str:
    """A path or URI as Arrow takes it; `dbfs:` paths are mounted on every machine under `/dbfs`."""
    scheme, _, rest = location.partition(":")
    if scheme == "dbfs":
        return "/dbfs/" + rest.lstrip("/")
    if scheme in ARROW_SCHEMES:
        return f"{ARROW_SCHEMES[scheme]}:{rest.replace('.blob.core.', '.dfs.core.', 1)}"
    return location


def file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path within it."""
    location = arrow_location(location)
    if urlparse(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), urlparse(location).path
    return fs.FileSystem.from_uri(location)


def new_file(folder: str, suffix: str) -> str:
    """A name in `folder` that no other task or attempt uses."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(location: str):
    """A binary stream that writes a new file."""
    system, path = file_system(location)
    return system.open_output_stream(path, compression=None)


def open_input(location: str):
    """A seekable binary file."""
    system, path = file_system(location)
    return system.open_input_file(path)


def read_range(location: str, offset: int, length: int) -> bytes:
    """`length` bytes of a file from `offset` on."""
    with open_input(location) as file:
        return file.read_at(length, offset)


def remove_folder(folder: str) -> None:
    """Remove a folder that the same job got from `output_folder` and no longer reads."""
    system, path = file_system(folder)
    if system.get_file_info(path).type == fs.FileType.Directory:
        system.delete_dir(path)


@contextlib.contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Remove each query's shuffle files as soon as it ends, for jobs whose steps are all written down."""
    setting = "spark.sql.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def output_folder(spark: SparkSession, label: str) -> str:
    """A new shared folder for a job's binary files."""
    return new_workspace(spark, label)
