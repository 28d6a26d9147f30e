"""A versioned table store with atomic multi-table commits.

Parquet has no MERGE and overwriting a path that is being read deletes its
files before the read finishes.  The store therefore writes every new table
state to a fresh version directory and then appends one commit record naming
the new versions of all tables written together.  Readers resolve names
through the newest commit, so they never see a review table without its
matching line table, and a job stopped between writing and committing leaves
only unreferenced directories behind.

The commit log is a folder of small JSON datasets written by Spark, one per
commit and named by its sequence number.  A commit takes the number after the
state it was built on.  If another writer has taken it, the commit is refused
with :class:`StoreMoved`, as it would undo that writer's changes; the caller opens
the store again and repeats its work.  Every ``SNAPSHOT_EVERY`` commits a snapshot of
the whole state is written; a reader lists the commit files, reads the newest
snapshot and only the commits after it.  The log is the only thing read on
the driver.
"""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("table", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("meta", T.StringType()),
])


def work_root(spark: SparkSession) -> str:
    """Shared folder for written tables: the session's ``spark.checkpoint.dir``.

    Only a local session without that setting gets a private temporary folder
    (and the setting is then filled in with it).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before writing tables")
        root = tempfile.mkdtemp(prefix="reviewhouse-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work root for one run of a job."""
    return f"{work_root(spark)}/reviewhouse/{job}-{uuid.uuid4().hex[:12]}"


class StoreMoved(RuntimeError):
    """Another writer has changed the store since this one read it."""


class TableStore:
    """Named tables whose current versions are given by the newest commit.

    ``initial`` maps names to existing Parquet paths used until a commit
    replaces them (for example the stored tables of a data folder).
    """

    def __init__(self, spark: SparkSession, root: str, initial: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.initial = dict(initial or {})
        self._cache: tuple[int, dict[str, str], list[dict]] | None = None

    # -- log ---------------------------------------------------------------
    SNAPSHOT_EVERY = 50

    def _log_path(self) -> str:
        return f"{self.root}/_log/commits"

    def _snapshot_path(self) -> str:
        return f"{self.root}/_log/snapshots"

    def _log_folders(self) -> tuple[dict[int, str], dict[int, str]]:
        """(commits, snapshots): seq -> folder for numbered log folders holding a written file.

        One listing of the log with Spark's ``binaryFile`` source (paths only,
        no contents).  A write that failed half-way leaves only hidden
        temporary files, so its folder is not listed.
        """
        try:
            found = (self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                     .load(f"{self.root}/_log").select("path").collect())
        except AnalysisException:
            return {}, {}
        commits, snapshots = {}, {}
        for row in found:
            folder, _ = row["path"].rsplit("/", 1)
            kind, name = folder.rsplit("/", 2)[-2:]
            if name.isdigit():
                (commits if kind == "commits" else snapshots)[int(name)] = folder
        return commits, snapshots

    def _read_rows(self, paths: list[str]) -> list:
        if not paths:
            return []
        return self.spark.read.schema(LOG_SCHEMA).json(paths).collect()

    def _read_log(self) -> tuple[int, dict[str, str], list[dict]]:
        all_commits, snapshots = self._log_folders()
        base = max(snapshots) if snapshots else 0
        commits = {n: p for n, p in all_commits.items() if n > base}
        rows = self._read_rows(([snapshots[base]] if base else []) + [p for _, p in sorted(commits.items())])
        seq = max([base] + list(commits))
        current = dict(self.initial)
        metas: list[tuple[int, dict]] = []
        for r in sorted(rows, key=lambda r: r["seq"]):
            if r["table"]:
                current[r["table"]] = r["path"]
            if r["meta"]:
                metas.append((r["seq"], json.loads(r["meta"])))
        return seq, current, [m for _, m in sorted(metas, key=lambda x: x[0])]

    def _write_snapshot(self, seq: int) -> None:
        _, current, metas = self._state()
        rows = [(seq, name, path, None) for name, path in current.items() if name not in self.initial
                or current[name] != self.initial[name]]
        rows += [(i, None, None, json.dumps(m, sort_keys=True)) for i, m in enumerate(metas, start=1)]
        frame = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
        frame.write.mode("errorifexists").json(f"{self._snapshot_path()}/{seq:012d}")

    def refresh(self) -> None:
        self._cache = self._read_log()

    def _state(self):
        if self._cache is None:
            self.refresh()
        return self._cache

    @property
    def seq(self) -> int:
        return self._state()[0]

    def paths(self) -> dict[str, str]:
        return dict(self._state()[1])

    def metas(self) -> list[dict]:
        """Metadata of every commit, oldest first (used to record progress)."""
        return list(self._state()[2])

    # -- tables --------------------------------------------------------------
    def has(self, name: str) -> bool:
        return name in self._state()[1]

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._state()[1][name])

    def stage(self, name: str, df: DataFrame, partition_by: str | None = None) -> str:
        """Write a frame to a new, not yet committed version folder and return its path.

        Most of a stored row are ids of hexadecimal digits, which Zstandard halves and Spark's default codec doesn't.
        """
        path = f"{self.root}/{name}/v{self.seq + 1:06d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path, partitionBy=partition_by, compression="zstd")
        return path

    def commit_paths(self, written: dict[str, str], meta: dict | None = None) -> int:
        """Make staged versions current together, in one commit record.

        A commit folder is never overwritten: the number of a write that failed
        half-way is passed over, and that of another writer's commit raises
        :class:`StoreMoved`.
        """
        seq = self.seq
        for _ in range(100):
            seq += 1
            rows = [(seq, name, path, None) for name, path in written.items()]
            rows.append((seq, None, None, json.dumps(meta or {}, sort_keys=True)))
            log = self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1)
            try:
                log.write.mode("errorifexists").json(f"{self._log_path()}/{seq:012d}")
                break
            except AnalysisException as e:
                if "PATH_ALREADY_EXISTS" not in str(e) and "already exists" not in str(e):
                    raise
                if seq in self._log_folders()[0]:
                    raise StoreMoved(f"commit {seq} under {self._log_path()} belongs to another writer") from e
        else:
            raise RuntimeError(f"no free commit number after {seq} under {self._log_path()}")
        _, current, metas = self._state()
        current.update(written)
        self._cache = (seq, current, metas + [dict(meta or {})])
        if seq % self.SNAPSHOT_EVERY == 0:
            self._write_snapshot(seq)
        return seq

    def commit(self, frames: dict[str, DataFrame], meta: dict | None = None) -> int:
        """Write each frame to a new version folder, then record them in one commit."""
        return self.commit_paths({name: self.stage(name, df) for name, df in frames.items()}, meta)
