"""The lake: a landing folder of raw feeds plus staged and curated zones of Parquet datasets.

Each write of a dataset makes a version folder of its own, and an empty file named for that version
then makes it the current one. Creating a file is one step on every file system, so readers find a whole
table at any moment, and a job that stops leaves the earlier version current. Earlier versions stay
readable for queries that have begun on them, and for rollback.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from huddle.sources import fs

STAGED = "staged"
CURATED = "curated"
ZONES = (STAGED, CURATED)

LAKE_ROOT_CONF = "huddle.lake.root"


def checkpoint_base(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    return spark.conf.get("spark.checkpoint.dir", None)


def session_lake_root(spark: SparkSession) -> str:
    """Root folder for lakes written by this session.

    `huddle.lake.root` if set, else a folder below the checkpoint folder, else below the SQL
    warehouse folder -- all shared locations on a cluster.
    """
    root = spark.conf.get(LAKE_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    base = checkpoint_base(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise RuntimeError(f"set {LAKE_ROOT_CONF} or spark.checkpoint.dir for the lake")
    return base.rstrip("/") + "/huddle-lake"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise `df` and continue from the stored copy: a reliable checkpoint when the session has a
    checkpoint folder, else a Parquet table written below the lake root."""
    spark = df.sparkSession
    if checkpoint_base(spark) and spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    path = f"{session_lake_root(spark)}/_lineage/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_seen: dict[tuple[int, str], str] = {}


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet path as it is now.

    Spark recognises a cached plan by its path alone. If the files changed since this session last read
    them, everything cached from them is dropped first, so no later query sees the old rows.
    """
    key, now = (id(spark.sparkContext), path), fs.fingerprint(spark, [path])
    if _seen.get(key, now) != now:
        spark.catalog.refreshByPath(path)
    _seen[key] = now
    return spark.read.parquet(path)


class Landing:
    """Raw feeds as landed: one `<name>.parquet` per feed in one folder, but for those that `elsewhere` gives a path."""

    def __init__(self, spark: SparkSession, folder: str, elsewhere: dict[str, str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.elsewhere = elsewhere or {}

    def path(self, name: str) -> str:
        return self.elsewhere.get(name, f"{self.folder}/{name}.parquet")

    def exists(self, name: str) -> bool:
        return fs.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return read_current(self.spark, self.path(name))


class Lake:
    """Staged and curated zones below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: dict[tuple[str, str], list[str]] = {}  # version folders that this object wrote

    @classmethod
    def fresh(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """A new, empty lake below `root` (default: the session's lake root)."""
        base = (root or session_lake_root(spark)).rstrip("/")
        return cls(spark, f"{base}/lake-{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}")

    @classmethod
    def for_inputs(cls, spark: SparkSession, kind: str, inputs_digest: str, root: str | None = None) -> "Lake":
        """The lake of derived tables of one kind built from inputs with the given digest.

        Derived state (a built lake, a graph) is a pure function of its inputs, so a complete one
        found here can be read instead of rebuilt; see :meth:`is_complete`.
        """
        base = (root or session_lake_root(spark)).rstrip("/")
        return cls(spark, f"{base}/{kind}-{inputs_digest}")

    def mark_complete(self, step: str) -> None:
        """Record that `step` wrote all of its tables (written last, after every table)."""
        fs.mkdirs(self.spark, self.root)
        fs.touch(self.spark, f"{self.root}/_complete-{step}")

    def is_complete(self, step: str) -> bool:
        return fs.exists(self.spark, f"{self.root}/_complete-{step}")

    def _pointers(self, zone: str, name: str) -> list[list[str]]:
        """Number, version and origin of every version that was ever current, oldest first."""
        names = fs.list_files(self.spark, f"{self.root}/{zone}/{name}")
        return sorted(n[1:].split(".") for n in names if n.startswith("_"))

    def _point_to(self, zone: str, name: str, version: str, origin: str) -> None:
        last = self._pointers(zone, name)[-1:]
        number = int(last[0][0]) + 1 if last else 1
        fs.touch(self.spark, f"{self.root}/{zone}/{name}/_{number:08}.{version}.{origin}")

    def _version_path(self, zone: str, name: str, version: str) -> str:
        return f"{self.root}/_versions/{zone}/{name}/{version}"

    def path(self, zone: str, name: str) -> str:
        """The folder that holds the current version of a dataset."""
        pointers = self._pointers(zone, name)
        if not pointers:
            raise KeyError(f"no dataset named {name!r} in the {zone} zone")
        return self._version_path(zone, name, pointers[-1][1])

    def exists(self, zone: str, name: str) -> bool:
        """Whether the dataset was written; it is always complete then."""
        return bool(self._pointers(zone, name))

    def origin(self, zone: str, name: str) -> str | None:
        """What the writer of the current version said it was made from; None if there is no version."""
        pointers = self._pointers(zone, name)
        return pointers[-1][2] if pointers else None

    def note_origin(self, zone: str, name: str, origin: str) -> None:
        """Keep the current version, but state anew what it was made from."""
        self._point_to(zone, name, self._pointers(zone, name)[-1][1], origin)

    def roll_back(self, zone: str, name: str) -> DataFrame:
        """Make the version before the current one current again, and return it."""
        pointers = self._pointers(zone, name)
        earlier = [p for p in pointers if p[1] != pointers[-1][1]]
        if not earlier:
            raise KeyError(f"no earlier version of {name!r} in the {zone} zone")
        self._point_to(zone, name, *earlier[-1][1:])
        return self.read(zone, name)

    def datasets(self, zone: str) -> list[str]:
        return [name for name in fs.list_dirs(self.spark, f"{self.root}/{zone}") if self.exists(zone, name)]

    def read(self, zone: str, name: str) -> DataFrame:
        return read_current(self.spark, self.path(zone, name))

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Store a small table about a step beside the zones, under `reports`, and return it as stored."""
        path = f"{self.root}/reports/{name}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def find(self, name: str) -> tuple[str, DataFrame]:
        """Look a dataset up in staged first, then curated."""
        for zone in ZONES:
            if self.exists(zone, name):
                return zone, self.read(zone, name)
        raise KeyError(f"no dataset named {name!r} in the lake")

    def write(
        self, df: DataFrame, zone: str, name: str, partition_by: list[str] | None = None, origin: str = ""
    ) -> DataFrame:
        """Write `df` as dataset `name` of `zone`, replacing any earlier version at once when all is written.

        `origin` (letters, digits and dashes) may tell what the table was made from. Returns the stored table.
        """
        version = uuid.uuid4().hex[:12]
        path = self._version_path(zone, name, version)
        try:
            df.write.partitionBy(*partition_by or []).parquet(path)
        except Exception:
            fs.remove_own(self.spark, path)
            raise
        self._point_to(zone, name, version, origin)
        # Of this run's versions the last two stay, as plans made before this write still read the replaced one.
        own = self.made.setdefault((zone, name), [])
        own.append(path)
        if len(own) > 2:
            fs.remove_own(self.spark, own.pop(0))
        return self.read(zone, name)

    def replace_partitions(self, df: DataFrame, zone: str, name: str, partition_col: str, values: list) -> DataFrame:
        """Replace the partitions `values` by the rows of `df`, which has no others; all other partitions stay.

        Spark's dynamic partition overwrite replaces exactly the partition folders the job writes. A listed
        partition without new rows is moved aside.
        """
        path = self.path(zone, name)
        filled = {row[0] for row in df.select(partition_col).distinct().collect()}  # some of `values`
        for value in set(values) - filled:
            if fs.exists(self.spark, f"{path}/{partition_col}={value}"):
                fs.mkdirs(self.spark, f"{path}-emptied")
                fs.rename(self.spark, f"{path}/{partition_col}={value}", f"{path}-emptied/{value}-{uuid.uuid4().hex[:12]}")
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_col)
            .parquet(path)
        )
        return self.read(zone, name)
