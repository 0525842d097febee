"""Where jobs keep what they write: tables, lakes, stream checkpoints.

Jobs write below the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach.  Each job run takes its own sub-folder, so
concurrent or repeated runs never overwrite each other's files and no run has
to delete anything.  Only a local-mode session without that setting gets a
fresh temporary folder of its own (and records it as its checkpoint folder).

A job that should continue from its last run is given a storage root instead:
it then finds the same folder and database every time.
"""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors (for example on HDFS or an object store)"
            )
        root = tempfile.mkdtemp(prefix="sparkmarts-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


class Workspace:
    """The folder and database of one job run, or of all runs over one storage root."""

    def __init__(self, root: str, run_id: str | None = None):
        self.root = root.rstrip("/")
        self.run_id = run_id or uuid.uuid4().hex[:12]

    @classmethod
    def for_run(cls, spark: SparkSession, job: str, store: str | None = None) -> Workspace:
        """A fresh folder, or the one that ``job`` always has below ``store``."""
        if store:
            root = f"{store.rstrip('/')}/{job}"
            return cls(root, hashlib.sha256(root.encode()).hexdigest()[:12])
        run_id = uuid.uuid4().hex[:12]
        return cls(f"{checkpoint_root(spark)}/sparkmarts/{job}-{run_id}", run_id)

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def database(self, spark: SparkSession) -> str:
        """A catalog database stored in this folder, so a run in a fresh
        folder never meets tables of earlier runs."""
        name = f"sparkmarts_{self.run_id}"
        if not spark.catalog.databaseExists(name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{self.path('catalog')}'")
        return name
