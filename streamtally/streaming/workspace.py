"""Where streaming jobs keep checkpoints and outputs.

Every job run gets its own folder under the shared folder the cluster names
in ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory), so
that state and outputs survive the loss of any executor.  Only a local-mode
session without that setting falls back to a fresh temporary folder; on a
cluster the setting is required, since a machine-local folder would not be
visible to other nodes.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="streamtally-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


@dataclass(frozen=True)
class RunDirs:
    """Folders of one job run: ``checkpoint/<query>`` and ``out/<output>``."""

    root: str

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> RunDirs:
        """A new, empty run folder for ``job``."""
        return cls(f"{shared_root(spark)}/streamtally/{job}/{uuid.uuid4().hex}")

    @classmethod
    def resume(cls, root: str) -> RunDirs:
        """The folders of an earlier run, to restart it from its checkpoints."""
        return cls(root.rstrip("/"))

    def checkpoint(self, query: str = "main") -> str:
        return f"{self.root}/checkpoint/{query}"

    def out(self, name: str) -> str:
        return f"{self.root}/out/{name}"
