"""Near-duplicate vectors through an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import components
from starweave.llm.vectors import matrix, usable_vectors
from starweave.session import stored

SAMPLE = 20_000
CELL_ROWS = 100
BLOCK_ROWS = 2048


def codebook(x: np.ndarray, k: int, rounds: int = 8, seed: int = 2) -> np.ndarray:
    """k-means centres."""
    r = np.random.default_rng(seed)
    c = x[r.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        near = np.argmin((c**2).sum(1) - 2 * x @ c.T, 1)
        n = np.bincount(near, minlength=k)
        sums = np.zeros_like(c)
        np.add.at(sums, near, x)
        c = np.where(n[:, None] > 0, sums / np.maximum(n, 1)[:, None], c)
    return c


def traversal(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], cells: int) -> np.ndarray:
    """The ``cells`` nearest cells of the product grid for each vector, nearest first.

    A cell's distance is the sum of its two centres' distances. Among the nearest
    n cells, the one at place (i, j) of the two sorted centre lists has
    (i + 1) * (j + 1) - 1 cells before it, so only places below n are merged.
    """
    half, k = x.shape[1] // 2, len(books[0])
    d = [(c**2).sum(1) - 2 * part @ c.T for c, part in zip(books, (x[:, :half], x[:, half:]))]
    near = [np.argsort(a, 1, kind="stable") for a in d]
    i, j = np.divmod(np.arange(k * k), k)
    i, j = i[(i + 1) * (j + 1) <= cells], j[(i + 1) * (j + 1) <= cells]
    first, second = np.take_along_axis(d[0], near[0], 1), np.take_along_axis(d[1], near[1], 1)
    order = np.argsort(first[:, i] + second[:, j], 1, kind="stable")[:, :cells]
    rows = np.arange(len(x))[:, None]
    return near[0][rows, i[order]] * k + near[1][rows, j[order]]


def cells_for_recall(x: np.ndarray, books: tuple[np.ndarray, np.ndarray], cosine: float, recall: float) -> int:
    """How many cells to visit so that neighbours exactly at the cosine limit are met with at least this recall."""
    noise = np.random.default_rng(6).normal(size=x.shape)
    noise -= (noise * x).sum(1, keepdims=True) * x
    noise /= np.linalg.norm(noise, axis=1, keepdims=True)
    own = traversal(cosine * x + math.sqrt(1 - cosine**2) * noise, books, 1)
    every = len(books[0]) ** 2
    cells = 4
    while cells < every and (traversal(x, books, min(cells, every)) == own).any(1).mean() < recall:
        cells = math.ceil(cells * 1.3)
    return min(cells, every)


def _stars(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every linked row and column to the smallest id it reaches within the block."""
    top = np.iinfo(np.int64).max
    a = rows.copy()
    while True:
        b = np.minimum(columns, np.where(linked, a[:, None], top).min(0))
        new = np.minimum(a, np.where(linked, b, top).min(1))
        if (new == a).all():
            used = linked.any(0)
            return np.concatenate([rows, columns[used]]), np.concatenate([a, b[used]])
        a = new


def _visited(cells: pa.ListArray, homes: np.ndarray) -> np.ndarray:
    """For each of the sorted ``homes`` and each list of cells, whether the list has it."""
    out = np.zeros((len(homes), len(cells)), bool)
    if out.size:
        cell, row = cells.flatten().to_numpy(), pc.list_parent_indices(cells).to_numpy()
        at = np.minimum(np.searchsorted(homes, cell), len(homes) - 1)
        hit = homes[at] == cell
        out[at[hit], row[hit]] = True
    return out


def _linked(good: DataFrame, length: int, cosine: float, recall: float) -> DataFrame:
    """(``l``, ``w``, ``n_links``, ``component_id``) of the labels and vectors, all of one length, that link with others."""
    nodes = stored(good.groupBy("label", "v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    total = nodes.count()
    if total and length > 1:
        sample = matrix(nodes.select("v").orderBy(F.xxhash64("node")).limit(SAMPLE).toArrow().column("v"))
        sample /= np.linalg.norm(sample, axis=1, keepdims=True)
        k = max(1, min(math.ceil(math.sqrt(total / CELL_ROWS)), len(sample) // 4 or 1))
        books = codebook(sample[:, :length // 2], k), codebook(sample[:, length // 2:], k)
        cells = cells_for_recall(sample[:2000], books, cosine, recall)
    else:
        books, cells = (np.zeros((1, length // 2)), np.zeros((1, length - length // 2))), 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for i in range(0, len(b), 1024):
                part = b.slice(i, 1024)
                x = matrix(part.column("v"))
                to = traversal(x / np.linalg.norm(x, axis=1, keepdims=True), books, cells)
                yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(list(to.astype(np.int32)), pa.list_(pa.int32()))], ["node", "cells"])

    visits = stored(nodes.select("node", "v").mapInArrow(visit, "node long, cells array<int>"), "vector-cells")
    placed = nodes.join(visits, "node")
    homes = visits.join(nodes.select("node", "label"), "node").groupBy("label", F.element_at("cells", 1).alias("cell")).agg(
        F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))

    def block(n):
        return F.pmod(F.xxhash64("node"), n).cast("int")

    def every(n):
        return F.explode(F.sequence(F.lit(0), n - 1))

    members = placed.withColumn("cell", F.element_at("cells", 1)).join(homes, ["label", "cell"]).select(
        "label", "cell", block(F.col("blocks")).alias("mine"), every(F.col("blocks")).alias("theirs"), "node", "copies", "v", "cells", F.lit(False).alias("asks"))
    askers = placed.select("label", "node", "copies", "v", F.slice("cells", 1, 1).alias("home"), F.explode("cells").alias("cell")).join(homes, ["label", "cell"]).select(
        "label", "cell", every(F.col("blocks")).alias("mine"), block(F.col("blocks")).alias("theirs"), "node", "copies", "v", F.col("home").alias("cells"), F.lit(True).alias("asks"))

    def meet(t: pa.Table) -> pa.Table:
        asks = t.column("asks").to_numpy()
        node, copies, x = t.column("node").to_numpy(), t.column("copies").to_numpy(), matrix(t.column("v"))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        out = [[], [], []]
        members, asking = np.flatnonzero(~asks), np.flatnonzero(asks)
        homes, home = np.unique(t.column("cells").filter(pa.array(asks)).combine_chunks().flatten().to_numpy(), return_inverse=True)
        visited = _visited(t.column("cells").filter(pa.array(~asks)).combine_chunks(), homes)
        for i in range(0, len(asking), BLOCK_ROWS):
            q = asking[i:i + BLOCK_ROWS]
            # Where both visit each other, the meeting that the smaller id asks for counts.
            once = ~visited[home[i:i + BLOCK_ROWS]] | (node[q][:, None] < node[members])
            linked = (x[q] @ x[members].T >= cosine) & once
            q, linked = q[linked.any(1)], linked[linked.any(1)]
            if not len(q):
                continue
            a, b = _stars(linked, node[q], node[members])
            found = np.concatenate([linked @ copies[members], (copies[q] @ linked)[linked.any(0)]])
            for o, v in zip(out, (a, b, found)):
                o.append(v)
        return pa.table({n: np.concatenate(o) if o else np.zeros(0, np.int64) for n, o in zip(("node", "other", "found"), out)})

    met = stored(members.union(askers).groupBy("label", "cell", "mine", "theirs").applyInArrow(meet, "node long, other long, found long"), "vector-links")
    counts = met.groupBy("node").agg(F.sum("found").alias("found"))
    group = components(met.select(F.col("node").alias("a"), F.col("other").alias("b")))
    return nodes.join(counts, "node", "left").join(group, "node", "left").where("component is not null or copies > 1").select(
        F.col("label").alias("l"), F.col("v").alias("w"), (F.coalesce("found", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))

def near_duplicate_vectors(rows: DataFrame, *, cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                           label: str = "label", recall: float = 0.98) -> DataFrame:
    """(``vec_id``, ``n_links``, ``component_id``, ``kept``) of each vector.

    Vectors of one label and length link at ``cosine`` or more. Rows without a label,
    and vectors that are null, zero or not finite, link with nothing. Equal vectors are one node with a count. Two codebooks, learnt on a
    bounded sample for the halves of the vectors, form a grid of cells; every
    vector is stored in its own cell and visits the nearest cells up to ``recall``
    of the neighbours at the limit itself (nearer ones are met more often). Each
    pair that meets is verified once, in double precision, and counts for both of
    its vectors, also if only one of them visits the other. Full cells are split
    into blocks, so a large group of near copies is spread over tasks, and a block
    reports counts and a spanning set of links, not its pairs.
    """
    ids = rows.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.col(vector).alias("v"))
    linked = reduce(DataFrame.union, [_linked(*part, cosine, recall) for part in usable_vectors(ids.where("label is not null"), "v")])
    return ids.join(linked, (F.col("label") == F.col("l")) & (F.col("v") == F.col("w")), "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
