"""Spark session settings and the shared working folder of a job.

Jobs that write (reports, ledgers, streaming state) place their files under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), never on a
machine-local temporary path.  Only a local session, as in tests, may go without such a
folder: a private one is then created.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC so that stamps render as stored, and AQE
# so that shuffle partitions are coalesced or split at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "barflow") -> SparkSession:
    """A session with the library's recommended settings.

    ``master=None`` leaves the master to the environment (``spark-submit``);
    ``shuffle_partitions=None`` leaves the shuffle width to the cluster's setting.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session without one gets a private folder only where driver and executors share a
    machine (a ``local`` master); on a cluster that is an error, as executors could not see
    each other's files.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="barflow-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_workspace(spark: SparkSession, label: str) -> str:
    """The path of a new folder for one run's written tables, under the checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/barflow-work/{label}-{uuid.uuid4().hex[:12]}"


# Largest driver-built table (rows) that joins broadcast; beyond it they shuffle.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_small(df, rows: int, limit: int = BROADCAST_ROW_LIMIT):
    """``df`` marked for broadcast when its known row count is within ``limit``.

    Only for tables whose row count is known before the join (built on the
    driver from plans or run lists); otherwise the join is left to the planner
    and adaptive execution, which shuffle both sides.
    """
    from pyspark.sql import functions as F

    return F.broadcast(df) if rows <= limit else df
