"""Mixing sources to target weights with a low-discrepancy schedule of equal blocks of words."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.functions.keys import sequence_number
from starweave.llm.common import running_total
from starweave.session import stored

BLOCK_WORDS = 64
LEAST_BLOCKS = 32
GRID = 1024
SLOT_CHUNK = 4096
# The golden ratio's fraction, and the fraction of 2**20 times it, so that large slot numbers keep their precision.
GOLDEN = 0.6180339887498949
GOLDEN_20 = math.fmod(2**20 * 6180339887498948482045868343656 / 10**31, 1.0)


def source_targets(sources: DataFrame, share: float, cap: float) -> DataFrame:
    """Add ``target``: ``share`` times all words, split by ``weight``, none above ``cap`` times the source's ``source_size``.

    What a capped source can't take is shared again by weight, until no source is above its cap.
    """
    capped, level = F.lit(False), 0.0
    before = -1
    while True:
        r = sources.agg(F.sum("source_size"), F.sum(F.when(capped, F.col("source_size"))),
                        F.sum(F.when(~capped, F.col("weight"))), F.sum(capped.cast("long"))).first()
        total, full, weight, n = (x or 0 for x in r)
        if n == before or not weight:
            break
        level, before = (share * float(total) - cap * float(full)) / float(weight), n
        capped = cap * F.col("source_size") <= level * F.col("weight")
    return sources.withColumn("target", F.when(capped, cap * F.col("source_size")).otherwise(level * F.col("weight")).cast("double"))


def mix(docs: DataFrame, weights: list[float], *, share: float = 1.5, cap: float = 2.0, doc_id: str = "doc_id",
        source: str = "source", size: str = "size", shuffle_by: str | None = None, seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """A mix of all sources: (``pieces``, ``sources``).

    Sources in code point order, null last, take ``weights`` in turn. ``sources``
    has ``name``, ``source_size`` and ``target`` in words. ``pieces`` lists the mix
    in order: ``slot``, ``doc``, ``first_word`` and ``n_words``.

    Each source's documents, shuffled by a hash of ``shuffle_by`` (else of their id), form one stream of words that is
    cut into equal blocks, shorter ones in a small source, so that it too has many.
    Its target over its mean block is the number of slots it needs. Slot i of the
    mix falls on the point i * golden ratio (mod 1) of the sources' cumulative
    needs, so every stretch of the mix holds the sources in proportion; the slot's
    rank within its source names the block, and a source that is used up starts
    again. Documents of ``size`` 0 or null
    give no piece. Reruns over the same rows agree.
    """
    spark = docs.sparkSession
    name = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("~"))  # "~" sorts after "=": null last
    rows = stored(docs.select(F.col(doc_id).alias("doc"), name.alias("name"), F.coalesce(F.col(size), F.lit(0)).cast("long").alias("words"),
                              F.xxhash64(F.lit(seed), F.col(shuffle_by or doc_id)).alias("at")), "mix-sizes")
    sources = sequence_number(rows.groupBy("name").agg(F.sum("words").alias("source_size")), ["name"], "n")
    turn = F.element_at(F.lit([float(w) for w in weights]), (F.pmod(F.col("n") - 1, F.lit(len(weights))) + 1).cast("int"))
    sources = source_targets(stored(sources.withColumn("weight", turn), "mix-sources"), share, cap)
    length = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.col("source_size") / LEAST_BLOCKS)))
    sources = sources.withColumn("length", length).withColumn("blocks", F.ceil(F.col("source_size") / F.col("length")))
    sources = stored(sources.withColumn("need", F.col("target") * F.col("blocks") / F.greatest("source_size", F.lit(1))), "mix-targets")
    needed, documents = float(sources.agg(F.sum("need")).first()[0] or 0), rows.count()

    shares = running_total(sources.withColumn("part", F.col("need") / (needed or 1.0)).withColumn("group", F.floor(F.col("n") / 65536)),
                           "part", "low", [], "group", ["n"])
    shares = shares.select("name", "low", (F.col("low") + F.col("part")).alias("high"), "blocks", F.explode(F.sequence(
        F.floor(F.col("low") * GRID), F.floor((F.col("low") + F.col("part")) * GRID))).alias("cell")).where("high > low")
    i = F.col("id")
    point = (F.pmod(i, F.lit(2**20)) * GOLDEN + F.floor(i / 2**20) * GOLDEN_20) % 1.0
    slots = spark.range(round(needed)).select(i.alias("slot"), F.floor(i / SLOT_CHUNK).alias("chunk"), point.alias("point"), F.floor(point * GRID).alias("cell"))
    slots = slots.join(shares, "cell").where("point >= low and point < high").select("slot", "chunk", "name", "blocks", F.lit(1).alias("one"))
    slots = running_total(slots, "one", "rank", ["name"], "chunk", ["slot"]).where(F.col("rank") < cap * F.col("blocks"))
    slots = slots.select("slot", "name", F.pmod("rank", "blocks").alias("block"))

    bits = max(10, math.ceil(math.log2(max(1, documents) / 10_000)))
    stream = running_total(rows.where("words > 0").withColumn("bucket", F.shiftright("at", 64 - bits)), "words", "start", ["name"], "bucket", ["at", "doc", "words"])
    cut = stream.join(sources.select("name", "length"), "name").select("name", "doc", "start", "words", "length", F.explode(F.sequence(
        F.floor(F.col("start") / F.col("length")), F.floor((F.col("start") + F.col("words") - 1) / F.col("length")))).alias("block"))
    first = F.greatest(F.col("block") * F.col("length") - F.col("start"), F.lit(0))
    last = F.least((F.col("block") + 1) * F.col("length") - F.col("start"), F.col("words"))
    pieces = cut.join(slots, ["name", "block"]).select("slot", "doc", first.alias("first_word"), (last - first).alias("n_words"))
    return pieces, sources.select("name", "source_size", "target")
