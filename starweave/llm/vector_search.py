"""Nearest vectors through low-dimensional stable projections and a kd-tree."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.vectors import matrix, usable_vectors
from starweave.session import stored

PROJECTIONS = 8
LEAF_ROWS = 64
LEAVES_AT_ONCE = 8
BLOCK_ROWS = 16_384
QUERY_ROWS = 2048


def chi_square(x: np.ndarray, degrees: int) -> np.ndarray:
    """Distribution function for an even number of degrees of freedom."""
    h = np.minimum(x / 2, 700)
    term, total = np.ones_like(h), np.ones_like(h)
    for i in range(1, degrees // 2):
        term = term * h / i
        total += term
    return 1 - np.exp(-h) * total


def leaves(points: np.ndarray) -> list[np.ndarray]:
    """A kd-tree's leaves: rows split at the median of their widest dimension."""
    done, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF_ROWS:
            done.append(rows)
            continue
        p = points[rows]
        axis = np.argmax(np.ptp(p, axis=0))
        order = np.argpartition(p[:, axis], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return done


class ProjectedTree:
    """Vectors for search by inner product.

    Vectors are scaled by the largest length and get one more component that
    makes all lengths one, so the largest product is the smallest distance.
    """

    def __init__(self, x: np.ndarray, longest: float, seed: int = 12):
        self.random = np.random.default_rng(seed).normal(size=(x.shape[1] + 1, PROJECTIONS))
        scaled = x / longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1, keepdims=True)))
        p = np.concatenate([scaled, rest], 1) @ self.random
        parts = leaves(p)
        self.rows = np.concatenate(parts)
        self.ends = np.cumsum([len(r) for r in parts])
        self.low, self.high = np.array([p[r].min(0) for r in parts]), np.array([p[r].max(0) for r in parts])
        self.x, self.longest = x[self.rows], longest

    def search(self, q: np.ndarray, k: int, recall: float) -> tuple[np.ndarray, np.ndarray]:
        """Rows and products of about the ``k`` largest products with ``q``, ties of the last one included.

        Leaves come in the order of their projected distance. A true neighbour
        within distance D is projected within d with the chi-square probability of
        (d / D) squared; once that reaches ``recall`` for the next leaf, none of
        the others is visited.
        """
        size = math.sqrt(q @ q)
        at = np.append(q / size, 0) @ self.random
        gap = (np.maximum(0, np.maximum(self.low - at, at - self.high))**2).sum(1)
        order = np.argsort(gap, kind="stable")
        rows, products = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), LEAVES_AT_ONCE):
            if len(products) >= k:
                distance = max(2 - 2 * products.min() / (self.longest * size), 1e-12)
                if chi_square(gap[order[i]] / distance, PROJECTIONS) >= recall:
                    break
            part = order[i:i + LEAVES_AT_ONCE]
            at = np.concatenate([np.arange(self.ends[j - 1] if j else 0, self.ends[j]) for j in part])
            rows, products = np.concatenate([rows, at]), np.concatenate([products, self.x[at] @ q])
            if len(products) > k:
                keep = products >= np.partition(products, len(products) - k)[len(products) - k]
                rows, products = rows[keep], products[keep]
        return self.rows[rows], products


def _nearest(good: DataFrame, asked: DataFrame, k: int, recall: float) -> DataFrame:
    """The answer for rows (``id``, ``v``) and queries of one length."""
    first = Window.partitionBy("v").orderBy("id")
    points = stored(good.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy("v").agg(
        F.min("id").alias("id"), F.array_sort(F.collect_list("id")).alias("ids")), "search-points")
    size = F.aggregate("v", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double"))
    total, longest = points.agg(F.count("*"), F.sqrt(F.max(size))).first()
    blocks, chunks = max(1, math.ceil(total / BLOCK_ROWS)), max(1, math.ceil(asked.count() / QUERY_ROWS))
    spread = points.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                           F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"), "id", "v", F.lit(False).alias("asks"))
    spread = spread.union(asked.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                                       F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int").alias("chunk"), "id", "v", F.lit(True).alias("asks")))

    def answer(t: pa.Table) -> pa.Table:
        asks, ids, x = t.column("asks").to_numpy(), t.column("id").to_numpy(), matrix(t.column("v"))
        out = [[], [], []]
        if not asks.all():
            tree, known = ProjectedTree(x[~asks], longest), ids[~asks]
            for i in np.flatnonzero(asks):
                at, products = tree.search(x[i], k + 1, recall)
                for o, v in zip(out, (np.full(len(at), ids[i]), known[at], products)):
                    o.append(v)
        return pa.table({n: np.concatenate(o) if o else np.zeros(0, d) for n, o, d in zip(("query_id", "point", "score"), out, (np.int64, np.int64, float))})

    found = spread.groupBy("block", "chunk").applyInArrow(answer, "query_id long, point long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "point")
    found = found.withColumn("n", F.rank().over(best)).where(F.col("n") <= k + 1)
    each = found.join(points.select(F.col("id").alias("point"), "ids"), "point").select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id")
    final = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return each.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(rows: DataFrame, queries: DataFrame, *, k: int = 20, vec_id: str = "vec_id", vector: str = "embedding", recall: float = 0.97) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``): about the ``k`` largest inner products for each query, nearest first.

    Equal scores go by the smaller id, and a query does not find its own row.
    Vectors that are null, zero or not finite take no part; the others are searched
    among those of their own length.
    All rows are dealt to blocks, each block builds its own tree and answers all
    queries in chunks, and the blocks' answers are merged. Equal vectors are one
    point with its ``k`` + 1 smallest ids, which is all that any query can return.
    """
    good, asked = (df.select(F.col(vec_id).alias("id"), F.col(vector).alias("v")) for df in (rows, queries))
    parts = {length: part for part, length in usable_vectors(asked, "v")}
    found = [_nearest(part, parts[length], k, recall) for part, length in usable_vectors(good, "v") if length in parts]
    return reduce(DataFrame.union, found) if found else _nearest(good.limit(0), asked.limit(0), k, recall)
