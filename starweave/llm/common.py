"""Helpers shared by the text and vector operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.session import checkpoint_root

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(text: str) -> Column:
    """The text with null read as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    return F.regexp_count(text_of(text), F.lit(WORD)).cast("long")


def held_out(doc_id: str) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_total(df: DataFrame, value: str, name: str, group: list[str], bucket: str, order: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the group.

    ``bucket`` must rise with ``order``. Totals per bucket give each bucket its
    starting value, so no task sorts more than one bucket of one group.
    """
    keys = [*group, bucket]
    before = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(F.sum(value).alias("__v")).select(
        *keys, F.coalesce(F.sum("__v").over(before), F.lit(0)).alias("__start"))
    return df.join(starts, keys).withColumn(
        name, F.col("__start") + F.coalesce(F.sum(value).over(inside), F.lit(0))).drop("__start")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of (``a``, ``b``) links: one row (``node``, ``component``) per linked node.

    The component is the smallest node reachable. Each round links larger
    neighbours to the smallest one of their neighbourhood and then smaller ones
    likewise, until only stars around the smallest nodes are left; the number of
    rounds grows with the logarithm of the longest chain. Every minimum is taken
    in a partial aggregation and every join is one that Spark can split by key,
    so a node with very many links is no bottleneck.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        links = least.select("a", F.col("m").alias("b")).union(
            links.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated runs [start, start + length)."""
    ends = np.cumsum(lengths, dtype=np.int64)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total, dtype=np.int64) + np.repeat(starts - (ends - lengths), lengths)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of an Arrow string or binary column, end to end, and the offset of each value; null values are empty."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"") if texts.null_count else texts
    wide = "large" in str(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def training_documents(docs: DataFrame, labels: DataFrame, label: str, doc_id: str, sizes: dict[int, int]) -> DataFrame:
    """``docs`` with ``label``: at most ``sizes[value]`` documents of each label value, picked by a hash of their id.

    Held-out documents are never among them. The picked ids are few and bounded, so they go to the texts and no text moves.
    """
    rows = labels.where(F.col(label).isNotNull() & ~held_out(doc_id)).select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("__label"))
    picked = None
    for value, most in sizes.items():
        part = rows.where(F.col("__label") == value).orderBy(F.xxhash64("__id"), "__id").limit(most)
        picked = part if picked is None else picked.union(part)
    return docs.join(F.broadcast(picked), F.col(doc_id) == F.col("__id")).drop("__id")
