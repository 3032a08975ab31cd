"""Near-duplicate texts by SimHash, found through an inverted index on the fingerprints' bytes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import components
from starweave.session import stored

SEED = 42
HASHES_AT_ONCE = 1 << 15


def fingerprint_of(text: str | None, shingle: int) -> int:
    """64 bits; each is 1 if set in over half the hashes of the text's word shingles. No words: 0."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    grams = [words[i:] for i in range(shingle)] if len(words) >= shingle else [[w] for w in words]
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(g), SEED) for g in zip(*grams)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[i:i + HASHES_AT_ONCE].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The SimHash of each whole text as a long."""

    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for t in texts:
            yield pd.Series([fingerprint_of(x, shingle) for x in t], dtype="uint64").astype("int64")

    return of(text)


def _byte(value: Column, i: int) -> Column:
    return F.shiftright(value, 8 * i).bitwiseAND(F.lit(255))


def links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (``a``, ``b``) of different fingerprints ``fp`` at most ``max_bits`` (up to 3) bits apart.

    Such a pair differs in at most three of its 8 positional bytes. Any three
    positions lie in one of the 14 sets of four whose numbers cancel out under
    exclusive or, and the other four form such a set too. The inverted index
    therefore lists each fingerprint under the four bytes of each set, and every pair
    sought meets in a list. With keys of 32 bits the lists stay short. Pairs
    from the lists are tallied: those that share fewer than 8 - ``max_bits``
    bytes go, the others are verified bit by bit.
    """
    sets = [q for q in combinations(range(8), 4) if q[0] ^ q[1] ^ q[2] ^ q[3] == 0]
    keys = F.array(*[F.lit(n).cast("long") * 2**32 + sum(_byte(F.col("fp"), i) * 256**k for k, i in enumerate(q)) for n, q in enumerate(sets)])
    index = prints.select("fp", F.explode(keys).alias("key"))
    other = index.select(F.col("fp").alias("b"), "key")
    apart = F.col("fp").bitwiseXOR(F.col("b"))
    shared = sum(F.when(_byte(apart, i) == 0, 1).otherwise(0) for i in range(8))
    return index.join(other, "key").where((F.col("fp") < F.col("b")) & (shared >= 8 - max_bits) & (F.bit_count(apart) <= max_bits)).select(
        F.col("fp").alias("a"), "b")


def near_duplicates(docs: DataFrame, *, shingle: int = 3, max_bits: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of each document.

    ``component_id`` is the smallest id reachable over links of at most
    ``max_bits`` differing bits. Documents of one fingerprint are one node, so a
    large group of copies costs a single comparison. Null and empty texts have
    fingerprint 0, which links like any other.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text), shingle).alias("fp")), "fingerprints")
    nodes = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "fingerprint-nodes")
    found = components(links(nodes.select("fp"), max_bits))
    group = nodes.join(found.withColumnRenamed("node", "fp"), "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("group"))
    smallest = group.groupBy("group").agg(F.min("first").alias("component_id"))
    return rows.join(group.join(smallest, "group").select("fp", "component_id"), "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
