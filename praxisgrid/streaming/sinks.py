"""Sinks for incremental jobs: a per-batch change log and a runner for bounded streams.

Stateful streaming aggregations emit, per micro-batch, the rows whose state changed
(update mode).  ``ChangeLog`` adds each batch to its ``batch_id=<n>`` folder; the current table is the
newest emitted row per key.  A batch replayed after a restart gives the same rows again,
which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ..session import fresh_dir


class ChangeLog:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{self.path}/batch_id={batch_id}")

    def exists(self) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(conf).exists(p)

    def rows(self) -> DataFrame | None:
        return self.spark.read.parquet(self.path) if self.exists() else None

    def latest(self, keys: list[str], schema: str) -> DataFrame:
        """Newest emitted row per key (by batch id); ``schema`` types an empty log."""
        df = self.rows()
        if df is None:
            return self.spark.createDataFrame([], schema)
        cols = [c for c in df.columns if c not in keys and c != "batch_id"]
        return (
            df.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select(*keys, *[F.col(f"r.{c}") for c in cols])
        )


class StreamRun:
    """Folders for one run of a bounded stream: ``checkpoint`` and ``out``.  Pass the
    same ``base`` again to restart from the checkpoint."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.spark = spark
        self.base = (base or fresh_dir(spark, name)).rstrip("/")
        self.checkpoint = f"{self.base}/checkpoint"
        self.out = f"{self.base}/out"

    def run(self, writer: DataStreamWriter) -> None:
        """Process everything available now, then stop."""
        q = writer.option("checkpointLocation", self.checkpoint).trigger(availableNow=True).start()
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
