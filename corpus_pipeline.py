"""Prepares a corpus for training: drops toxic texts and near copies, masks secrets, mixes the sources and tokenizes.

Each stage takes ``(spark, docs, tables)`` with ``docs`` as a stored table of the
columns of ``documents``, and works on all that the stage before it kept. All but
the last return those columns. Empty tables pass through; null texts count as empty.
Rows are told apart by their place in the stored table, so different documents
that share a ``doc_id``, or have none, are all kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starweave.llm import byte_pairs, mixing, secrets, simhash, toxicity
from starweave.llm.common import word_count
from starweave.session import stored


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``: a number for each row of the stored table, the same in every read."""
    path = F.col("_metadata.file_path")
    files = docs.select(path.alias("__file")).distinct().withColumn("__number", F.row_number().over(Window.orderBy("__file")).cast("long"))
    placed = docs.select("*", path.alias("__file"), F.col("_metadata.row_index").alias("__index"))
    return placed.join(F.broadcast(files), "__file").select(*docs.columns, (F.col("__number") * 2**40 + F.col("__index")).alias("__row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity score is below the threshold of their language."""
    scored = toxicity.toxicity_scores(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return scored.where(~F.col("toxic")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document of smallest id of each group whose fingerprints link at three bits or fewer; of repeated rows, one."""
    rows = numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.col("__row").alias("row"))
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "text"), shingle=3, max_bits=3, doc_id="key")
    copies = groups.where("doc_id.row <> component_id.row").select(F.col("doc_id.row").alias("__row"))
    return rows.join(copies, "__row", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with the values of their secrets masked."""
    rows = numbered(docs)
    owned = rows.withColumn("repository", F.concat_ws("/", "source", "lang"))
    return secrets.redact(rows, secrets.find_secrets(owned, doc_id="__row", owner="source"), doc_id="__row").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Whole documents as often as the mix takes them: up to twice, or not at all where a source is above its target.

    Documents without words have no weight in the mix and stay as they are.
    """
    rows = numbered(docs)
    sized = rows.select("__row", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("content"))
    pieces, _ = mixing.mix(sized, [3, 1, 2], share=1.5, cap=2.0, doc_id="__row", shuffle_by="content")
    taken = pieces.groupBy(F.col("doc").alias("__row")).agg(F.sum("n_words").alias("__taken"))
    times = F.when(word_count("text") == 0, 1).otherwise(F.coalesce(F.round(F.try_divide("__taken", word_count("text"))).cast("int"), F.lit(0)))
    return rows.join(taken, "__row", "left").withColumn("__time", F.explode(F.array_repeat(F.lit(1), times))).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """(``doc_id``, ``n_tokens``, ``ids``, ``text``) with the text as decoded from the ids."""
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_pairs.decode(byte_pairs.encode(docs, ranks, chunk_bytes=12 << 20), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("bytes").cast("string").alias("text"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
