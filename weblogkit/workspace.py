"""Where jobs put intermediate tables and outputs that have no caller-given path.

The shared folder is the cluster's ``spark.checkpoint.dir``. Only a local session may run
without one; it then gets a fresh folder of its own, made once per session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new local folder only for local sessions."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not current:
        current = spark.conf.get(_CONF, None) or sc.getConf().get(_CONF, None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="weblogkit-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read back.

    For intermediates that a plan reads several times: each reader starts from the
    written copy instead of recomputing its lineage, and the copy survives the loss of
    the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
