"""Shared working folder and file-system helpers.

Jobs that write intermediate or final outputs put them under the shared
folder the cluster names in ``spark.checkpoint.dir``, which every executor can
reach.  The same folder backs ``DataFrame.checkpoint()``, used to cut lineage
where a result is read more than once.  Only a local session may fall back to
a temporary folder of its own when the setting is absent.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so
they work the same on local disks, HDFS or object stores.
"""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors; "
            "isobar writes checkpoints and job outputs there"
        )
    local = tempfile.mkdtemp(prefix="isobar-")
    sc.setCheckpointDir(local)
    return local


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/isobar/{name}-{uuid.uuid4().hex[:12]}"


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


def _hadoop_path(spark: SparkSession, path: str):
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this package wrote earlier in the same run."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that a folder and those above it exist."""
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _hadoop_path(spark, src)
    d = _jvm(spark).org.apache.hadoop.fs.Path(dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a few bytes of metadata, such as an index's bucket count."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    p, fs = _hadoop_path(spark, path)
    stream = fs.open(p)
    try:
        data = _jvm(spark).org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def list_files(spark: SparkSession, pattern: str, skip_hidden: bool = True, with_times: bool = False) -> list[tuple]:
    """(qualified path, length) of every file under a file, folder or glob.

    With ``with_times`` each entry also carries the modification time as a
    naive UTC datetime.

    This is file metadata, as Spark's own file index lists it on the driver;
    contents are never read here.
    """
    jvm = _jvm(spark)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    root = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = root.getFileSystem(conf)
    statuses = fs.globStatus(root) or []
    found: list[tuple[str, int]] = []

    def hidden(name: str) -> bool:
        return skip_hidden and (name.startswith("_") or name.startswith("."))

    def entry(status) -> tuple:
        item = (status.getPath().toString(), int(status.getLen()))
        if with_times:
            item += (datetime.datetime.fromtimestamp(status.getModificationTime() / 1000, datetime.timezone.utc).replace(tzinfo=None),)
        return item

    for status in statuses:
        if hidden(status.getPath().getName()):
            continue
        if status.isFile():
            found.append(entry(status))
            continue
        stack = [status.getPath()]
        while stack:
            for child in fs.listStatus(stack.pop()):
                if hidden(child.getPath().getName()):
                    continue
                if child.isDirectory():
                    stack.append(child.getPath())
                else:
                    found.append(entry(child))
    return sorted(found)


def list_tree(spark: SparkSession, pattern: str) -> list[tuple[str, bool, int, datetime.datetime]]:
    """(path, is a folder, length, UTC modification time) of all that lies under a file, folder or glob, hidden or not."""
    root, fs = _hadoop_path(spark, pattern)
    found, pending = [], list(fs.globStatus(root) or [])
    while pending:
        status = pending.pop()
        modified = datetime.datetime.fromtimestamp(status.getModificationTime() / 1000, datetime.timezone.utc)
        found.append((status.getPath().toString(), bool(status.isDirectory()), int(status.getLen()), modified.replace(tzinfo=None)))
        if status.isDirectory():
            pending += fs.listStatus(status.getPath())
    return sorted(found)


def folders(spark: SparkSession, path: str) -> list[str]:
    """The folders right below ``path``; none if it doesn't exist."""
    p, fs = _hadoop_path(spark, path)
    return [status.getPath().toString() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of a path (``file:/...``, ``hdfs://...``)."""
    p, fs = _hadoop_path(spark, path)
    return fs.makeQualified(p).toString()
