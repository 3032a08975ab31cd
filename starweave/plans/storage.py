"""Versioned Parquet tables with atomic publishing.

Plain Parquet tables cannot be updated in place, so every change writes a new
version into its own folder and then appends one row to the table's commit
log (itself a small Parquet table written by Spark).  Readers resolve the
latest logged version, so they see either the old or the new table, never a
partial write: a version whose write fails is never logged and stays
invisible.  A version may go on using files of earlier ones, so an append
writes only the new rows, and a removal only the files that held removed ones.
Only one writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        # folders and files of earlier versions that belong to this one too
        T.StructField("older", T.ArrayType(T.StringType())),
    ]
)


class KeyViolation(ValueError):
    """A table failed its key check and was not published."""


def _key_counts(df: DataFrame, key: list[str], null_group: bool) -> DataFrame:
    """Each key value with its row count and whether it is repeated or, unless ``null_group`` allows it, null."""
    bad = F.col("n_rows") > 1
    for k in key:
        bad = bad | (F.col(k).isNull() & F.lit(not null_group))
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")).withColumn("bad", bad)


class TableStore:
    """A folder of versioned tables: ``<root>/<table>/v-<n>-<id>/`` plus ``_log``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # latest log row of the tables that this object writes; others may change at any time
        self._latest: dict = {}

    def _log_path(self, name: str) -> str:
        return f"{self.root}/{name}/_log"

    def log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self._log_path(name))
        except AnalysisException:
            return None

    def latest(self, name: str):
        """The latest committed log row of a table, or None."""
        if name in self._latest:
            return self._latest[name]
        log = self.log(name)
        rows = log.orderBy(F.col("version").desc()).limit(1).collect() if log is not None else []
        row = rows[0].asDict() if rows else None
        return row

    def exists(self, name: str) -> bool:
        return self.latest(name) is not None

    def tag(self, name: str) -> str | None:
        r = self.latest(name)
        return r["tag"] if r else None

    def read(self, name: str) -> DataFrame:
        r = self.latest(name)
        if r is None:
            raise KeyError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(*(r["older"] or []), r["path"])

    def row_count(self, name: str) -> int:
        return int(self.latest(name)["row_count"])

    def publish(
        self,
        name: str,
        df: DataFrame,
        *,
        key: list[str] | None = None,
        tag: str | None = None,
        files: int | None = None,
        sort_by: list[str] | None = None,
        null_group: bool = False,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the next version of ``name`` and commit it.

        With ``key`` the written rows are checked for null or repeated keys
        first; a violation raises ``KeyViolation`` and nothing is committed.
        ``null_group`` allows one row with a null key, as in a table of groups.
        ``check`` sees the written rows too and may raise for the same effect.
        ``files`` bounds the number of data files (range-partitioned on
        ``sort_by`` when given) and ``sort_by`` sorts rows inside each file.
        Returns the committed table.
        """
        path = self._new_path(name)
        out = df
        if files is not None:
            out = out.repartitionByRange(files, *sort_by) if sort_by else out.repartition(files)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
        out.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        written = self.spark.read.parquet(path)
        if key:
            counts = _key_counts(written, key, null_group)
            n, bad = counts.agg(F.coalesce(F.sum("n_rows"), F.lit(0)), F.count_if("bad")).first()
            if bad:
                some = counts.filter("bad").drop("bad").limit(5).collect()
                raise KeyViolation(f"{name}: key {key} violated, e.g. {[r.asDict() for r in some]}")
        else:
            n = written.count()
        if check:
            check(written)
        return self._commit(name, path, n, tag)

    def _new_path(self, name: str) -> str:
        last = self.latest(name)
        return f"{self.root}/{name}/v-{(last['version'] if last else 0) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def _commit(self, name: str, path: str, rows: int, tag: str | None = None, older: list[str] | None = None) -> DataFrame:
        last = self.latest(name)
        entry = [((last["version"] if last else 0) + 1, path, tag, rows, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), older)]
        self.spark.createDataFrame(entry, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self._log_path(name))
        self._latest[name] = dict(zip(LOG_SCHEMA.fieldNames(), entry[0]))
        return self.read(name)

    def append(self, name: str, df: DataFrame, *, key: list[str] | None = None, tag: str | None = None) -> DataFrame:
        """Commit a version that holds the table's rows and those of ``df``; only the latter are written.

        Columns go by name and take the table's types. With ``key`` the new rows' keys
        must be set, different, and not in the table yet. A table that does not exist is
        published.
        """
        last = self.latest(name)
        if last is None:
            return self.publish(name, df, key=key, tag=tag)
        table, path = self.read(name), self._new_path(name)
        df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in table.schema]).write.mode("errorifexists").option("compression", "zstd").parquet(path)
        written = self.spark.read.parquet(path)
        if key:
            known = written.select(*key).join(table.select(*key), key, "left_semi").limit(5)
            some = [r.asDict() for r in _key_counts(written, key, False).filter("bad").select(*key).limit(5).union(known).collect()]
            if some:
                raise KeyViolation(f"{name}: key {key} violated by appended rows, e.g. {some}")
        return self._commit(name, path, last["row_count"] + written.count(), tag, [*(last["older"] or []), last["path"]])

    def remove(self, name: str, keys: DataFrame, on: str) -> DataFrame:
        """Commit a version without the rows whose ``on`` is among ``keys``; files without such rows stay as they are.

        Null keys match nothing. If no row matches, nothing is written.
        """
        table = self.read(name)
        marks = keys.select(on).where(F.col(on).isNotNull()).distinct().withColumn("__hit", F.lit(1))
        # One row for each data file.
        files = table.select(on, F.col("_metadata.file_path").alias("__file")).join(marks, on, "left").groupBy("__file").agg(
            F.count("__hit").alias("hits"), F.count(F.lit(1)).alias("n")).collect()
        hit = [unquote(f["__file"]) for f in files if f["hits"]]
        if not hit:
            return table
        path = self._new_path(name)
        self.spark.read.parquet(*hit).join(marks, on, "left_anti").select(*table.columns).write.mode("errorifexists").option("compression", "zstd").parquet(path)
        return self._commit(name, path, sum(f["n"] - f["hits"] for f in files), older=[unquote(f["__file"]) for f in files if not f["hits"]])


class BatchLog:
    """A table that only grows: each batch is a folder of its own, committed by a row of a log.

    A batch appended again under the same name changes nothing, and a write that
    stopped halfway is never seen. After every ``compact_after`` batches their
    folders are joined into one, so a read opens few files and no batch rewrites
    the whole table. Only one writer is assumed.
    """

    def __init__(self, spark: SparkSession, root: str, compact_after: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.compact_after = compact_after

    def batches(self) -> dict[str, str]:
        """The folder that holds each committed batch."""
        try:
            log = self.spark.read.schema("batch string, path string, version int").parquet(f"{self.root}/_commits")
        except AnalysisException:
            return {}
        return {r["batch"]: r["path"] for r in log.orderBy("version").collect()}

    def _commit(self, names: list[str], rows: DataFrame, version: int) -> None:
        path = f"{self.root}/rows-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(path)
        entry = self.spark.createDataFrame([(n, path, version) for n in names], "batch string, path string, version int")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def append(self, batch: str, rows: DataFrame) -> None:
        known = self.batches()
        if batch in known:
            return
        self._commit([batch], rows, 0)
        shared = Counter(known.values())
        single = [b for b, path in known.items() if shared[path] == 1]
        if len(single) >= self.compact_after:
            self._commit(single, self.spark.read.parquet(*[known[b] for b in single]), 1)

    def read(self, without: str | None = None) -> DataFrame | None:
        """All rows but those of the batch ``without``; None if there is no batch."""
        paths = {path for batch, path in self.batches().items() if batch != without}
        return self.spark.read.parquet(*sorted(paths)) if paths else None
