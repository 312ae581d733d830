"""praxisgrid: Spark jobs that turn captured physician-directory pages into linked
physician, specialty and location tables, and work out which pages are still missing.

Layout:

* ``sources``    declared-schema readers, lookup files, CSV directory export/import
* ``functions``  Column functions (text, URLs, contacts) and the HTML repair helper
* ``operators``  DataFrame operators: record splitting, site extractors, discovery,
                 joins over requests and captures, directory assembly, sketches
* ``plans``      whole jobs taking ``(spark, root)``, one per report or table
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

from __future__ import annotations

import io
import os
import uuid
import zipfile

__all__ = ["ship"]

_SHIPPED: set = set()


def _package_zip() -> bytes:
    root = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(root):
            if "__pycache__" in dirpath:
                continue
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(dirpath, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(root)))
    return buf.getvalue()


def ship(spark=None) -> None:
    """Make this package importable on executors (once per SparkContext).

    Python UDFs of this package are pickled by reference, so executors import
    ``praxisgrid``.  The package is zipped in memory, written to the shared work folder
    (``spark.checkpoint.dir``) and added with ``addPyFile``."""
    from pyspark.sql import SparkSession

    from .session import work_dir

    spark = spark or SparkSession.getActiveSession()
    if spark is None:
        return
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    path = f"{work_dir(spark)}/code/praxisgrid-{uuid.uuid4().hex[:12]}.zip"
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(_package_zip()))
    finally:
        out.close()
    sc.addPyFile(path)
    _SHIPPED.add(key)
