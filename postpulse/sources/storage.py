"""Where jobs keep what they write: the shared folder the session names.

Streaming checkpoints, written tables and cursors go under the folder set as
``spark.checkpoint.dir``, which on a cluster is shared storage every executor
and a restarted driver can reach. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import json
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    """The session names no checkpoint folder and the caller gave none."""


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session that runs in this process alone, without a cluster, is given a new
    temporary folder when it names none.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise NoSharedFolder("set spark.checkpoint.dir to a shared folder or pass an explicit path")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="postpulse-"))
        root = context.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/postpulse/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through Hadoop's file system API."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether the path is an existing folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it is absent)."""
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(p)]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def folder_size(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


class Manifests:
    """Numbered descriptions of what a folder of data holds; the newest one counts.

    Data is written to folders of its own first. Then a description that names
    them appears under its final name at once, complete. So whoever reads sees the
    state before or after a change, never one between, and a writer that stops
    midway leaves only files that nothing names.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _file(self, name: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _numbers(self) -> list[int]:
        return sorted(int(name[:-5]) for name in list_children(self.spark, self.path) if re.fullmatch(r"[0-9]+\.json", name))

    def newest(self) -> dict | None:
        """The description in force, with its ``number``; None if there is none yet."""
        numbers = self._numbers()
        if not numbers:
            return None
        fs, p = self._file(f"{numbers[-1]:010d}.json")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text) | {"number": numbers[-1]}

    def put(self, content: dict, after: dict | None) -> None:
        """Make ``content`` the newest description, unless another one came since ``after`` was read."""
        number = (after or {"number": 0})["number"] + 1
        fs, final = self._file(f"{number:010d}.json")
        _, draft = self._file(f".{uuid.uuid4().hex}")
        stream = fs.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        if fs.exists(final) or not fs.rename(draft, final):
            raise ChangedMeanwhile(f"{self.path} was changed by another writer")


class ChangedMeanwhile(RuntimeError):
    """Two writers changed one table at a time; the later one has to start again."""
