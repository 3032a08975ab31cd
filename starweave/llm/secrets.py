"""Secrets in texts, told from widely copied examples by who owns the places where each value occurs."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.session import stored

# Kinds in the order in which spans at one place are listed: pattern, group that holds the value, its least length.
KINDS = {
    "assign": (r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "generic": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
# A generic value mixes all of these.
MIXED = [re.compile(p) for p in ("[0-9]", "[A-Z]", "[a-z]")]
EXAMPLE_OWNERS = 3
TEXTS_AT_ONCE = 256
_SPAN = "kind string, rank int, start int, end int, value_start int, value string"
FOUND = pa.schema([("doc_id", pa.int64()), ("repository", pa.string()), ("owner", pa.string()), ("kind", pa.string()), ("rank", pa.int32()),
                   ("start", pa.int32()), ("end", pa.int32()), ("value_start", pa.int32()), ("value", pa.string())])


def spans_in(text: str) -> Iterator[tuple]:
    """(kind, rank, start, end, value start, value) in code points. Generic spans that meet another kind's are left out."""
    taken: list[tuple[int, int]] = []
    for rank, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        if kind == "generic":
            starts, ends = sorted(a for a, _ in taken), sorted(b for _, b in taken)
        for m in re.finditer(pattern, text):
            if m.end(group) - m.start(group) < least:
                continue
            if kind == "generic":
                # Another span meets this one unless all that start before its end have also ended before its start.
                if bisect_left(starts, m.end()) > bisect_right(ends, m.start()) or not all(p.search(m.group()) for p in MIXED):
                    continue
            taken.append(m.span())
            yield kind, rank, m.start(), m.end(), m.start(group), m.group(group)


def candidates(docs: DataFrame, doc_id: str, text: str, repository: str, owner: str) -> DataFrame:
    """One row for each possible secret; the value itself leaves the task only as a hash."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                places = zip(*[c.to_pylist() for c in batch.slice(i, TEXTS_AT_ONCE).columns])
                rows = [(d, r, o, *s) for d, t, r, o in places if t for s in spans_in(t)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), FOUND)], schema=FOUND)

    place = [F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"),
             F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner")]
    found = docs.select(*place).mapInArrow(scan, "doc_id long, repository string, owner string, " + _SPAN)
    return found.withColumn("value", F.xxhash64("value"))


def find_secrets(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", repository: str = "repository",
                 owner: str = "owner", example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row for each secret: ``doc_id``, ``kind``, ``rank``, ``start``, ``end``, ``value_start``, ``repositories``, ``owners``, ``live``.

    Every candidate value is counted over the whole corpus by distinct repository
    and owner. A value of ``example_owners`` or more owners is a copied example;
    fewer mark a live-looking credential. Spans of the fixed patterns are always
    returned with that verdict; long mixed tokens (kind ``generic``) only if they
    look live. Null and empty texts hold nothing; a null owner is one owner.
    """
    found = stored(candidates(docs, doc_id, text, repository, owner), "secret-candidates")
    places = found.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    owners = places.groupBy("value", "owner").agg(F.count("one").alias("repositories"))
    use = owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("repositories").alias("owners"))
    return found.join(use, "value").withColumn("live", F.col("owners") < example_owners).where("live or kind <> 'generic'").select(
        "doc_id", "kind", "rank", "start", "end", "value_start", "repositories", "owners", "live")


def redact(docs: DataFrame, secrets: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each secret's value replaced by ``<secret>``, or by ``<example>`` where it is a copied example.

    Only texts that hold a secret are sent to Python; the others stay where they are.
    """

    @F.pandas_udf("string")
    def masked(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(t, found):
            if t is None or found is None:
                return t
            out, at = [], 0
            for s in sorted(found, key=lambda s: (s["value_start"], -s["end"])):
                if s["end"] > at:
                    out += [t[at:max(at, s["value_start"])], "<secret>" if s["live"] else "<example>"]
                    at = s["end"]
            return "".join(out) + t[at:]

        return pd.Series([one(t, f) for t, f in zip(texts, spans)], dtype=object)

    marks = secrets.groupBy(F.col("doc_id").alias("__doc")).agg(F.collect_list(F.struct("value_start", "end", "live")).alias("__spans"))
    marked = docs.join(marks, F.col(doc_id) == F.col("__doc"), "left")
    held = F.when(F.col("__spans").isNotNull(), F.col(text))
    return marked.withColumn(text, F.when(F.col("__spans").isNull(), F.col(text)).otherwise(masked(held, "__spans"))).select(*docs.columns)
