"""Single files on local disks or any file system Arrow can open (HDFS, object stores)."""

from __future__ import annotations

import os
import re
import shutil
import uuid

from pyspark.sql import SparkSession


def resolve(spark: SparkSession, path: str) -> str:
    """The path with Spark's default file system, where Spark's own writers put a path without a scheme.

    Call it before paths go to the executors. Paths with a scheme, and all
    paths of a session whose default is the local disk, stay as they are.
    """
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]+:", path):
        return path
    default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
    return path if default.startswith("file:") else default.rstrip("/") + "/" + path.lstrip("/")


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _local(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    return path[len("file:"):] if path.startswith("file:") else path


def write_file(path: str, data: bytes) -> None:
    """Write ``data`` at ``path``; on a local disk via a hidden temp file and an atomic rename."""
    if _is_local(path):
        local = _local(path)
        folder = os.path.dirname(local)
        os.makedirs(folder, exist_ok=True)
        tmp = os.path.join(folder, f".{os.path.basename(local)}.{uuid.uuid4().hex}.tmp")
        with open(tmp, "wb") as out:
            out.write(data)
        os.replace(tmp, local)
        return
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    filesystem.create_dir(os.path.dirname(inner), recursive=True)
    with filesystem.open_output_stream(inner) as out:
        out.write(data)


def file_exists(path: str) -> bool:
    if _is_local(path):
        return os.path.exists(_local(path))
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound


def remove_tree(path: str) -> None:
    """Delete a folder this process wrote earlier in the same run (staging, incoming batches)."""
    if _is_local(path):
        shutil.rmtree(_local(path), ignore_errors=True)
        return
    from pyarrow import fs as pafs

    filesystem, inner = pafs.FileSystem.from_uri(path)
    if filesystem.get_file_info(inner).type != pafs.FileType.NotFound:
        filesystem.delete_dir(inner)
