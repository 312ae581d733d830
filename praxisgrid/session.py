"""Session settings and the shared work folder.

``configure`` applies settings the jobs are designed for (adaptive execution with skew
handling, Arrow batches sized for HTML pages, UTC session time).  ``work_dir`` returns
the shared folder that streaming checkpoints, snapshot tables and lineage cuts live in:
the cluster's ``spark.checkpoint.dir``.  Only when that is unset on a local session is a
fresh private folder created (tests and single-machine runs).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Pages are 1-80 KB; Arrow batches of a few MB keep the Python workers small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
    # Stored HTML is about a ninth of its size and is read at a few MB a second per core, so scan
    # splits of 16 MB keep tasks under a minute and even out the cores' work; a 1 MB open cost
    # lets small inputs still split into about one task per core instead of a few 4 MB chunks.
    "spark.sql.files.maxPartitionBytes": str(16 * 1024 * 1024),
    "spark.sql.files.openCostInBytes": str(1024 * 1024),
}


def configure(spark: SparkSession, **overrides: str) -> SparkSession:
    for k, v in {**RECOMMENDED, **overrides}.items():
        spark.conf.set(k, v)
    return spark


_LOCAL_DIRS: dict[str, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``, or the folder
    already given to ``SparkContext.setCheckpointDir``)."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        jdir = sc._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            path = jdir.get()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        path = _LOCAL_DIRS.setdefault(sc.applicationId, tempfile.mkdtemp(prefix="praxisgrid-"))
    if not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
