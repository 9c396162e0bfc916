"""Session settings the jobs rely on, and the shared folder for job state.

Job state (stream checkpoints, staged tables, per-run outputs) lives under the
cluster's shared checkpoint folder, `spark.checkpoint.dir`. On a cluster that
setting must name shared storage; in local mode, when it is unset, a fresh local
folder is taken and registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that make JSON decoding match the service's JSON reader: a repeated key
# keeps its last value instead of failing the whole document.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}


def apply_json_settings(spark: SparkSession) -> None:
    """Set the session options decoding depends on (see JSON_SETTINGS)."""
    for key, value in JSON_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, taking a local one in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aqflow-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aqflow/{job}-{uuid.uuid4().hex}"
