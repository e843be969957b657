"""File-system calls through Hadoop's FileSystem API, so paths work on HDFS, object stores and local disk."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _fs(spark, src)
    d, _ = _fs(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (used for failed staging writes only)."""
    p, fs = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def mkdirs(spark: SparkSession, path: str) -> None:
    p, fs = _fs(spark, path)
    fs.mkdirs(p)


def _listed(spark: SparkSession, path: str) -> list:
    p, fs = _fs(spark, path)
    return list(fs.listStatus(p)) if fs.exists(p) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible sub-folders of a folder; names starting with '_' or '.' are hidden."""
    names = (st.getPath().getName() for st in _listed(spark, path) if st.isDirectory())
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of all files of a folder, hidden ones too."""
    return sorted(st.getPath().getName() for st in _listed(spark, path) if st.isFile())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total bytes of the data files below a folder."""
    p, fs = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the path, size and modification time of every file below the given paths.

    Two equal digests mean the inputs were not rewritten in between, so anything derived from
    them can be reused. A missing path is part of the digest too.
    """
    digest = hashlib.sha256()
    for path in sorted(paths):
        p, fs = _fs(spark, path)
        digest.update(path.encode("utf-8"))
        if not fs.exists(p):
            digest.update(b"\0missing")
            continue
        entries = []
        files = fs.listFiles(p, True)
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(b"\0" + entry.encode("utf-8"))
    return digest.hexdigest()[:24]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (overwriting an existing one)."""
    p, fs = _fs(spark, path)
    fs.create(p, True).close()
