"""Folders whose content changes as a whole, with every earlier content left readable meanwhile.

Data goes to new folders under ``<folder>/data``. A change takes effect when a
small manifest, complete by then, is renamed into ``<folder>/manifests``; the
one with the highest number says which data folders are current. A writer that
stops before that leaves the previous content in force. One writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return hadoop_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def new_version(folder: str) -> tuple[str, str]:
    """The name and the path of a data folder that does not exist yet."""
    name = uuid.uuid4().hex
    return name, data_path(folder, name)


def data_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/data/{name}"


def _newest(spark: SparkSession, folder: str) -> int:
    fs, hadoop_path = _file_system(spark, folder)
    manifests = hadoop_path(f"{folder.rstrip('/')}/manifests")
    if not fs.exists(manifests):
        return 0
    names = [status.getPath().getName() for status in fs.listStatus(manifests)]
    return max((int(name) for name in names if name.isdigit()), default=0)


def current(spark: SparkSession, folder: str) -> dict | None:
    """What the newest manifest says, or None before the first."""
    number = _newest(spark, folder)
    if number == 0:
        return None
    fs, hadoop_path = _file_system(spark, folder)
    stream = fs.open(hadoop_path(f"{folder.rstrip('/')}/manifests/{number}"))
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(spark: SparkSession, folder: str, content: dict) -> None:
    """Make ``content`` the current manifest in one rename."""
    fs, hadoop_path = _file_system(spark, folder)
    target = hadoop_path(f"{folder.rstrip('/')}/manifests/{_newest(spark, folder) + 1}")
    draft = hadoop_path(f"{folder.rstrip('/')}/manifests/draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(content).encode()))
    finally:
        stream.close()
    if fs.exists(target) or not fs.rename(draft, target):
        raise OSError(f"another writer changed {folder}")


def remove(spark: SparkSession, path: str) -> None:
    """Delete a data folder. Only for folders that the calling job wrote itself."""
    fs, hadoop_path = _file_system(spark, path)
    fs.delete(hadoop_path(path), True)
