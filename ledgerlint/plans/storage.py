"""Small file-system helpers over the cluster's Hadoop file system.

They list and test paths so that written tables can be found again, and put
new versions in place; they never delete anything.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty if it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def put_in_place(spark: SparkSession, written: str, path: str) -> None:
    """Give the finished folder ``written`` the name ``path``; what was there is kept beside it as ``_earlier-...``."""
    fs, target = _fs(spark, path)
    if fs.exists(target):
        _rename(spark, path, f"{target.getParent()}/_earlier-{target.getName()}-{uuid.uuid4().hex}")
    _rename(spark, written, path)


def _rename(spark: SparkSession, path: str, name: str) -> None:
    fs, p = _fs(spark, path)
    if not fs.rename(p, _fs(spark, name)[1]):
        raise OSError(f"{path} could not be renamed to {name}")


#: Digests of this process, with what a single call says of the folder: it is listed again only when that changes.
_listed: dict[tuple[str, str], tuple[tuple[int, ...], str]] = {}


def fingerprint(spark: SparkSession, path: str, salt: str = "") -> str:
    """A short digest of every file under ``path`` (name, size, modification time)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return _digest(spark, path, salt)
    held = fs.getContentSummary(p)
    state = (fs.getFileStatus(p).getModificationTime(), held.getLength(), held.getFileCount(), held.getDirectoryCount())
    known = _listed.get((path, salt))
    if known is None or known[0] != state:
        known = _listed[path, salt] = (state, _digest(spark, path, salt))
    return known[1]


def _digest(spark: SparkSession, path: str, salt: str) -> str:
    digest = hashlib.sha256(salt.encode())
    fs, p = _fs(spark, path)
    digest.update(fs.makeQualified(p).toString().encode())
    if not fs.exists(p):
        digest.update(b"<missing>")
    else:
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            s = files.next()
            entries.append(f"{s.getPath().toString()}|{s.getLen()}|{s.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode())
    return digest.hexdigest()[:20]


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Has Spark remove the shuffle files of each write inside when it ends, not when the driver's memory runs short."""
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Raises when the session names none: written tables must live on storage
    every executor can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a shared folder for written tables")
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not spark.sparkContext.getCheckpointDir():
        if not folder:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()
