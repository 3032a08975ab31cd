"""Restartable batched load of the landing table.

The source is read once and set aside in batches by a hash of row_id; a row
of the plan names the complete copy, which every restart uses.  Each batch is
de-duplicated (copies share a row_id, so they fall into one batch) and written
to its own attempt folder; only then is a commit row appended to the batch
log.  Readers union the committed attempts only, so a half-written batch is
never visible, and a restart skips every committed batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from starweave.schema import LANDING_COLUMNS, LANDING_SCHEMA


class BatchedLoad:
    def __init__(self, spark: SparkSession, root: str, n_batches: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.n_batches = n_batches

    def _read(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/{name}")
        except AnalysisException:
            return None

    def plan(self, source: DataFrame) -> tuple[str, int]:
        """Folder of the source's rows by batch and the number of batches, settled once and kept with the load."""
        plan = self._read("_plan")
        if plan is None:
            path = f"{self.root}/source-{uuid.uuid4().hex[:8]}"
            batch = F.pmod(F.xxhash64("row_id"), F.lit(self.n_batches)).cast("int")
            source.select(*LANDING_COLUMNS, batch.alias("batch")).write.partitionBy("batch").parquet(path)
            # One file, moved into place when complete; what a stopped run left beside it is never read.
            self.spark.createDataFrame([(path, self.n_batches)], "path string, n int").coalesce(1).write.mode("append").parquet(f"{self.root}/_plan")
            return path, self.n_batches
        row = plan.first()
        return row["path"], row["n"]

    def committed(self) -> dict[int, str]:
        log = self._read("_commits")
        if log is None:
            return {}
        out: dict[int, str] = {}
        for r in log.orderBy("batch", "committed_at").collect():
            out.setdefault(r["batch"], r["path"])
        return out

    def run(self, source: DataFrame, stop_after: int | None = None) -> int:
        """Load every uncommitted batch; ``stop_after`` ends the run early (a planned stop).

        Returns the number of batches written by this run.
        """
        rows, n_batches = self.plan(source)
        schema = source.select(*LANDING_COLUMNS).schema.add("batch", "integer")
        done = self.committed()
        written = 0
        for b in range(n_batches):
            if b in done:
                continue
            if stop_after is not None and written >= stop_after:
                break
            path = f"{self.root}/batch={b}/attempt-{uuid.uuid4().hex[:8]}"
            self.spark.read.schema(schema).parquet(rows).filter(F.col("batch") == b).select(*LANDING_COLUMNS).distinct().write.parquet(path)
            self.spark.createDataFrame(
                [(b, path)], "batch int, path string"
            ).withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")
            written += 1
        return written

    def table(self) -> DataFrame:
        """The loaded landing table: the committed attempt of every batch."""
        paths = list(self.committed().values())
        if not paths:
            return self.spark.createDataFrame([], LANDING_SCHEMA)
        return self.spark.read.parquet(*paths).select(*LANDING_COLUMNS)
