"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def session_zone(spark: SparkSession) -> str:
    """The session time zone, used to render instants in a fixed zone."""
    return spark.conf.get("spark.sql.session.timeZone") or "UTC"


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    This is ``spark.checkpoint.dir`` as set on the session or its context.
    Only a local-mode session without one gets a fresh folder of its own,
    which is then also set as the context's checkpoint folder.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="keyedstreams-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"
