"""Session helpers: recommended settings and shipping this package to the Python workers."""

from __future__ import annotations

import hashlib
import os
import uuid
import zipfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

from huddle.sources.lake import session_lake_root

# Settings the jobs are tuned for; applied only where the session leaves them unset.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

_shipped: set[int] = set()


def apply_defaults(spark: SparkSession) -> None:
    for key, value in RECOMMENDED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@lru_cache
def code_digest() -> str:
    """A digest of this package's source, so that tables stored by an older version are not taken for current ones."""
    found = hashlib.sha256()
    for file in sorted(Path(__file__).parent.rglob("*.py")):
        found.update(file.read_bytes())
    return found.hexdigest()[:8]


def _local_path(path: str) -> str | None:
    if path.startswith("file:"):
        return path[len("file:"):].replace("///", "/", 1) if path.startswith("file:///") else path[len("file:"):]
    return None if "://" in path else path


def ship_package(spark: SparkSession) -> None:
    """Make `huddle` importable in Python workers (its Arrow helpers live in the package).

    On a local lake root the package is zipped there once per session and added with addPyFile,
    as `--py-files` would; on a cluster lake the package is expected to be deployed with the job.
    """
    key = id(spark.sparkContext)
    if key in _shipped:
        return
    _shipped.add(key)
    base = _local_path(session_lake_root(spark))
    if base is None:
        return
    os.makedirs(os.path.join(base, "_pkg"), exist_ok=True)
    pkg = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(base, "_pkg", f"huddle-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    spark.sparkContext.addPyFile(target)
