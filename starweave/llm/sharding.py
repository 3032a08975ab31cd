"""Shards of nearly equal bytes by histogram sort: find exact key boundaries first, then exchange the rows once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.common import partitions, text_of
from starweave.session import stored

STEP_BITS = 10
HEAVY_SHARE = 0.01


def _levels(heavy: list[int], light: int) -> list[float]:
    """Bytes of light groups for each shard such that the fullest shards are as even as can be."""
    order = sorted(range(len(heavy)), key=lambda i: heavy[i])
    below = 0
    for n, i in enumerate(order, 1):
        below += heavy[i]
        level = (light + below) / n
        if n == len(order) or level <= heavy[order[n]]:
            return [max(0.0, level - h) for h in heavy]
    return []


def splitters(groups: DataFrame, targets: list[float], tolerance: float) -> list[int]:
    """Key boundaries with ``targets`` bytes below them, to within ``tolerance`` bytes or one group.

    ``groups`` has ``key`` (a 64-bit hash) and ``bytes``. Each round counts the
    exact bytes in 1024 equal key ranges of every open bracket and narrows the
    bracket around its target; at most 1024 counts a boundary reach the caller.
    """
    found: dict[int, int] = {}
    bracket = {i: (0, 0) for i in range(len(targets))}
    bits = 0
    while bracket:
        rows = groups
        if bits:
            rows = groups.where(F.shiftright("key", 64 - bits).isin([p for p, _ in set(bracket.values())]))
        step = min(STEP_BITS, 64 - bits)
        bits += step
        counts = sorted((r["p"], int(r["n"])) for r in rows.groupBy(
            F.shiftright("key", 64 - bits).alias("p") if bits < 64 else F.col("key").alias("p")).agg(F.sum("bytes").alias("n")).collect())
        for i, (prefix, below) in list(bracket.items()):
            inside = counts if bits == step else [c for c in counts if c[0] >> step == prefix]
            seen, at = below, None
            for p, n in inside:
                at = (p, seen)
                if seen + n > targets[i]:
                    break
                seen += n
            else:
                found[i] = ((inside[-1][0] if inside else prefix << step) + 1) << (64 - bits)
                del bracket[i]
                continue
            p, seen = at
            n = dict(inside)[p]
            if targets[i] - seen <= tolerance or bits == 64:
                found[i] = p << (64 - bits)
            elif seen + n - targets[i] <= tolerance:
                found[i] = (p + 1) << (64 - bits)
            else:
                bracket[i] = (p, seen)
                continue
            del bracket[i]
    return [found[i] for i in range(len(targets))]


def shard_by_bytes(docs: DataFrame, shards: int = 8, *, doc_id: str = "doc_id", text: str = "text", tolerance: float = 0.002) -> DataFrame:
    """Add ``size``, ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard).

    A document's size is its UTF-8 bytes plus one. Rows with equal texts form a
    group and share a shard; a null text counts as empty. Shards differ by about
    ``tolerance`` of a shard unless one group alone is larger than a shard. Groups
    above one hundredth of a shard (a bounded number) are placed first, the
    fullest shard last; the others follow the order of their text's hash between
    boundaries counted exactly. Rows then move once, spread over many buckets of
    each shard. Columns of the same names are replaced; an empty table stays empty.
    """
    size = (F.octet_length(text_of(text)) + 1).cast("long")
    rows = stored(docs.select(F.col(doc_id).alias("id"), F.xxhash64(text_of(text)).alias("key"), size.alias("bytes")), "shard-sizes")
    groups = stored(rows.groupBy("key").agg(F.sum("bytes").alias("bytes")), "shard-groups")
    total = int(groups.agg(F.sum("bytes")).first()[0] or 0)
    share = total / shards
    large = [(int(r["bytes"]), r["key"]) for r in groups.where(F.col("bytes") > share * HEAVY_SHARE).collect()]
    load, placed = [0] * shards, {}
    for n, key in sorted(large, reverse=True):
        placed[key] = load.index(min(load))
        load[placed[key]] += n
    light = groups.where(F.col("bytes") <= share * HEAVY_SHARE)
    levels = _levels(load, total - sum(load))
    targets = [sum(levels[:i]) for i in range(1, shards)]
    bounds = splitters(light, targets, share * tolerance / 2) if total else []

    def shard(key):
        at = sum(((key >= F.lit(b)).cast("int") if b < 2**63 else F.lit(0) for b in bounds), F.lit(0))
        if not placed:
            return at
        fixed = F.map_from_arrays(F.lit(list(placed)), F.lit(list(placed.values())))
        return F.coalesce(F.element_at(fixed, key), at).cast("int")

    def bucket(ident):
        return F.pmod(F.xxhash64(ident), F.lit(4 * partitions(docs.sparkSession)))

    counts = rows.groupBy(shard(F.col("key")).alias("shard"), bucket(F.col("id")).alias("__bucket")).count()
    before = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and bucket: its size follows from the numbers of shards and partitions, not from the data.
    starts = counts.select("shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("shard", "__bucket").orderBy(doc_id, "__key")
    return (docs.withColumn("size", size).withColumn("__key", F.xxhash64(text_of(text)))
            .withColumn("shard", shard(F.col("__key"))).withColumn("__bucket", bucket(F.col(doc_id)))
            .join(F.broadcast(starts), ["shard", "__bucket"])
            .withColumn("slot", F.row_number().over(inside) - 1 + F.col("__start"))
            .drop("__key", "__bucket", "__start"))
