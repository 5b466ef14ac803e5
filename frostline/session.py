"""Session construction and the shared work folder.

Jobs that store tables or keep streaming checkpoints write below the folder named by
``spark.checkpoint.dir``. On a cluster that setting must name a shared file system; the library
only picks a local folder itself when the session runs in local mode and the setting is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Local work folders chosen for sessions that run without the setting, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def build_session(app_name: str = "frostline", master: str | None = None, **conf) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        # Adaptive execution re-plans joins from measured sizes, merges small shuffle
        # partitions and splits skewed ones (a container can hold a large share of readings).
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        "spark.sql.session.timeZone": "UTC",
        # Devices may repeat a key that no reading uses; the last value counts.
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder from ``spark.checkpoint.dir``.

    If it is unset and the session is local, a fresh local folder is created and registered,
    which is what tests need. On a cluster an unset value is an error: a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_DIR_KEY, None) or _LOCAL_ROOTS.get(sc.applicationId)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running frostline jobs"
            )
        # The setting cannot change once the session runs; remember a fresh folder instead.
        root = tempfile.mkdtemp(prefix="frostline-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the work folder for one run of a job."""
    return os.path.join(checkpoint_root(spark), "frostline", f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """Materialise a DataFrame reliably (checkpoint to the shared folder) to cut its lineage.

    The checkpoint survives the loss of executors, unlike a local checkpoint or a cache.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
