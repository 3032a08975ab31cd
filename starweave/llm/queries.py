"""Named queries over a folder of tables: each applies one operator to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm import alignment, byte_pairs, mixing, quality, repeats, secrets, sharding, simhash, toxicity, vector_dedup, vector_search
from starweave.llm.common import held_out, text_of, word_count


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of each document; half is the line between low and high."""
    scores = quality.quality_scores(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of each document, with a common line at 0.7 and the calibrated one of its language."""
    scores = toxicity.toxicity_scores(_documents(spark, tables), spark.read.parquet(f"{tables}/labels.parquet"))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "threshold", "toxic")


def token_digests(spark: SparkSession, tables: str, ranks: str | None = None) -> DataFrame:
    """Number of tokens of each document, with digests of its ids and of the text decoded from them."""
    known = byte_pairs.load_ranks(ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = byte_pairs.decode(byte_pairs.encode(_documents(spark, tables), known), known)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, sources weighing 3, 1, 2 in turn."""
    docs = _documents(spark, tables).select("doc_id", "source", word_count("text").alias("size"))
    pieces, sources = mixing.mix(docs, [3, 1, 2], share=1.5, cap=2.0)
    taken = pieces.groupBy(F.col("doc").alias("doc_id")).agg(F.sum("n_words").alias("taken"))
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("~"))
    return docs.withColumn("name", named).join(sources, "name").join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def vector_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Links and groups of vectors with one label and a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"), cosine=0.93)


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The twenty nearest vectors by inner product for every twentieth vector."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def byte_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Documents in eight shards of nearly equal bytes, equal texts together."""
    out = sharding.shard_by_bytes(_documents(spark, tables), 8)
    return out.select("doc_id", "size", F.crc32(text_of("text")).alias("text_crc32"), F.lit("bytes").alias("law"),
                      "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash over three-word shingles and the group of documents linked at three bits or fewer."""
    return simhash.near_duplicates(_documents(spark, tables), shingle=3, max_bits=3)


def _listed(rows: Column) -> Column:
    """Spans as kind:start:end, by start and then kind."""
    return F.concat_ws(",", F.transform(F.array_sort(rows), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets of each document; a source counts as an owner and each of its languages as a repository."""
    docs = _documents(spark, tables).withColumn("repository", F.concat_ws("/", "source", "lang"))
    found = secrets.find_secrets(docs, owner="source")
    span = F.struct("start", "rank", "kind", "end")
    base = F.col("kind") != "generic"
    counts = [F.sum((F.col("kind") == k).cast("long")).alias(f"n_{k}") for k in secrets.KINDS]
    by_doc = found.groupBy("doc_id").agg(
        *counts, F.sum(F.col("live").cast("long")).alias("n_live"),
        F.collect_list(F.when(base, span)).alias("base"), F.collect_list(span).alias("all"))
    names = [f"n_{k}" for k in secrets.KINDS] + ["n_live"]
    empty = F.lit("")
    return docs.select("doc_id").join(by_doc, "doc_id", "left").select(
        "doc_id", *[F.coalesce(n, F.lit(0)).alias(n) for n in names],
        F.sha2(F.coalesce(_listed(F.col("base")), empty), 256).alias("base_sha256"), F.coalesce(_listed(F.col("all")), empty).alias("spans"))


def repeated_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Words of each document that are left when windows of twenty words found earlier are removed."""
    return repeats.remove_repeats(_documents(spark, tables), width=20).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, tables: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary line up in each document, and how usual its links are."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    ranks = alignment.load_byte_level(byte_level or os.path.join(folder, "byte_bpe_50k.json"))
    with open(pieces or os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    return alignment.link_counts(_documents(spark, tables), ranks, model).select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
