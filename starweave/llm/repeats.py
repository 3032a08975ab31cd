"""Removal of passages that repeat, word for word, what an earlier document or place has."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starweave.llm.chunks import packed, packed_schema, pieces, placed, unpacked
from starweave.llm.common import ragged, text_bytes

CHUNK_BYTES = 16 << 20
BYTES_AT_ONCE = 1 << 21
PREFIX = 8
EDGE = 4
SPACE = np.zeros(256, bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_r = np.random.default_rng(21)
BYTE, PLACE, STEP, SECOND = (_r.integers(1, 2**63, n).astype(np.uint64) * np.uint64(2) + np.uint64(1) for n in (256, 1 << 14, 32, 256))


def word_codes(data: np.ndarray, offsets: np.ndarray, byte: np.ndarray = BYTE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word of the texts, end to end, and each text's number of words. ``byte`` gives the codes of bytes."""
    codes, counts = [], np.zeros(len(offsets) - 1, np.int64)
    i = 0
    while i < len(data):
        end = min(i + BYTES_AT_ONCE, len(data))
        while end < len(data) and not SPACE[data[end - 1]]:
            end += 1
        b = data[i:end]
        inside = ~SPACE[b]
        starts = inside & np.concatenate([[True], ~inside[:-1]])
        cuts = offsets[(offsets > i) & (offsets < end)] - i  # a text may end without white space
        starts[cuts] = inside[cuts]
        starts = np.flatnonzero(starts)
        if len(starts):
            b, inside = b[starts[0]:], inside[starts[0]:]
            at = starts - starts[0]
            place = np.arange(len(b)) - np.repeat(at, np.diff(np.append(at, len(b))))
            factor = PLACE[place % len(PLACE)]
            if place.max() >= len(PLACE):
                factor = factor * STEP[0] ** (place // len(PLACE)).astype(np.uint64)
            codes.append(np.add.reduceat(np.where(inside, byte[b] * factor, np.uint64(0)), at))
            counts += np.bincount(np.searchsorted(offsets, starts + i, "right") - 1, minlength=len(counts))
        i = end
    codes = np.concatenate(codes) if codes else np.zeros(0, np.uint64)
    return codes ^ (codes >> np.uint64(32)), counts


def _joined(codes: np.ndarray, width: int) -> np.ndarray:
    """A code for each run of ``width`` words."""
    n = max(0, len(codes) - width + 1)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out += codes[k:k + n] * STEP[k]
    out ^= out >> np.uint64(31)
    return out * STEP[-1]


def windows(codes: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of all windows of ``width`` words within one text, each one's prefix code, and that code's place.

    Of the ``PREFIX``-word runs inside a window the first with the least code
    stands for it. Equal windows have equal ones, and neighbouring windows mostly
    share theirs.
    """
    ends = np.cumsum(counts)
    starts = ragged(ends - counts, np.maximum(0, counts - width + 1))
    runs = _joined(codes, PREFIX)
    n = max(0, len(codes) - width + 1)
    least, place = runs[:n].copy(), np.arange(n)
    for k in range(1, width - PREFIX + 1):
        less = np.flatnonzero(runs[k:k + n] < least)
        least[less] = runs[k + less]
        place[less] = k + less
    return starts, least[starts], place[starts]


def deep_nodes(codes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code for the window of ``width`` words at each start, built from codes of several words at once.

    Equal windows have equal codes in every chunk. No tree is built.
    """
    edges, node = _joined(np.concatenate([codes, np.zeros(EDGE, np.uint64)]), EDGE), np.zeros(len(starts), np.uint64)
    for depth in range(0, width - EDGE + 1, EDGE):
        node = (node ^ (node >> np.uint64(29))) * STEP[7] + edges[starts + depth]
    if width % EDGE:
        node = (node ^ (node >> np.uint64(29))) * STEP[7] + edges[starts + width - EDGE]
    return node


def remove_repeats(docs: DataFrame, *, width: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``n_words``, ``n_removed``, ``kept``): texts without the words of repeated windows.

    A window is ``width`` (8 or more) consecutive words of one document. Words of
    a window go if the same words also start earlier: in a document of smaller id,
    or before it in the same one. Kept words are joined by single spaces. Null and
    empty texts stay empty. ``docs`` must be a stored table.

    Windows are first filtered by prefixes: only those whose prefix code occurs
    twice in the corpus can repeat. Each chunk of documents then computes a code of
    each such window. Where several windows of a chunk have one code, all but the
    first are settled there; first ones meet those of the other chunks in a shuffle
    by code. A passage that a third of all documents share thus sends one window a
    chunk, not one a document. Windows are equal if two codes of 64 bits are, which
    start from different codes of their bytes.
    """
    rows = placed(docs, doc_id, text)
    kind = rows.schema["doc_id"].dataType.simpleString()

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in groupby(pieces(batches, CHUNK_BYTES), key=lambda p: p[0]):
            # Neighbouring windows that share the place of their prefix count once.
            found = []
            for _, _, part in parts:
                _, codes, place = windows(*word_codes(*text_bytes(part.column("text"))), width)
                found.append(codes[np.diff(place, prepend=-1) != 0])
            codes, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(np.full(len(codes), chunk)), pa.array(n > 1)], ["prefix", "chunk", "again"])

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, piece, part in pieces(batches, CHUNK_BYTES):
            data, offsets = text_bytes(part.column("text"))
            yield packed(part.column("doc_id"), np.diff(offsets), data.tobytes(), chunk, piece)

    def grow(documents: pa.Table, repeated: pa.Table) -> pa.Table:
        known = np.sort(repeated.column("prefix").to_numpy()).view(np.uint64)
        known.sort()
        ids, at, nodes, checks, base = [], [], [], [], 0
        for _, doc, sizes, data in unpacked(documents):
            text = np.frombuffer(data, np.uint8), np.concatenate([[0], np.cumsum(sizes)])
            codes, counts = word_codes(*text)
            starts, prefix, _ = windows(codes, counts, width)
            if len(known):
                starts = starts[known[np.minimum(np.searchsorted(known, prefix), len(known) - 1)] == prefix]
                first = np.cumsum(counts) - counts
                row = np.searchsorted(first + counts, starts, "right")
                ids.append(doc.take(pa.array(row)))
                at.append(((row + base) << 32) + starts - first[row])
                nodes.append(deep_nodes(codes, starts, width))
                checks.append(deep_nodes(word_codes(*text, SECOND)[0], starts, width))
            base += len(doc)
        chunk = documents.column("chunk")[0].as_py() if documents.num_rows else 0
        found = pa.table({"doc_id": pa.chunked_array(ids, documents.schema.field("ids").type.value_type), "at": np.concatenate(at) if at else np.zeros(0, np.int64),
                          **{name: (np.concatenate(v) if v else np.zeros(0, np.uint64)).view(np.int64) for name, v in (("node", nodes), ("check", checks))}})
        found = found.take(pa.compute.sort_indices(found, sort_keys=[("doc_id", "ascending"), ("at", "ascending")], null_placement="at_start"))
        node, check = found.column("node").to_numpy(), found.column("check").to_numpy()
        order = np.lexsort((check, node))
        later = np.zeros(len(node), bool)
        later[order[1:]] = (node[order[1:]] == node[order[:-1]]) & (check[order[1:]] == check[order[:-1]])
        first = np.flatnonzero(~later)
        # Later ones are settled: neighbouring windows make one row with a negative count, and a code that only spreads them.
        done = np.sort(found.column("at").to_numpy()[later])
        cut = np.flatnonzero(np.concatenate([[True], done[1:] != done[:-1] + 1])) if len(done) else np.zeros(0, np.int64)
        ahead = found.take(pa.array(first))
        n = np.concatenate([np.ones(len(first), np.int64), -np.diff(np.append(cut, len(done)))])
        spread = pa.array((done[cut].view(np.uint64) * STEP[0]).view(np.int64))
        return pa.table({
            **{name: pa.concat_arrays([ahead.column(name).combine_chunks(), spread]) for name in ("node", "check")},
            "doc_id": pa.concat_arrays([ahead.column("doc_id").combine_chunks(), pa.nulls(len(cut), ahead.schema.field("doc_id").type)]),
            "chunk": np.full(len(n), chunk), "at": np.concatenate([ahead.column("at").to_numpy(), done[cut]]), "n": n.astype(np.int32)})

    def cut(documents: pa.Table, removed: pa.Table) -> pa.Table:
        at, n = removed.column("at").to_numpy(), removed.column("n").to_numpy()
        order = np.argsort(at)
        at, n = at[order], n[order]
        base, out = 0, [[], [], [], []]
        for _, doc, sizes, data in unpacked(documents):
            ends = np.cumsum(sizes)
            for row, (a, b) in enumerate(zip(ends - sizes, ends), base):
                words = data[a:b].split()
                i, j = np.searchsorted(at, [row << 32, (row + 1) << 32])
                gone = 0
                if i < j:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, at[i:j] & 0xFFFFFFFF, 1)
                    np.add.at(change, (at[i:j] & 0xFFFFFFFF) + n[i:j] + width - 1, -1)
                    keep = np.cumsum(change[:-1]) == 0
                    gone = int(len(words) - keep.sum())
                    out[3].append(b" ".join([w for w, k in zip(words, keep) if k]))
                else:
                    out[3].append(b" ".join(words))
                out[1].append(len(words))
                out[2].append(gone)
            base += len(doc)
            out[0].append(doc)
        return pa.table({"doc_id": pa.chunked_array(out[0], documents.schema.field("ids").type.value_type), "n_words": pa.array(out[1], pa.int64()),
                         "n_removed": pa.array(out[2], pa.int64()), "kept": pa.array(out[3], pa.binary()).cast(pa.string())})

    every = rows.mapInArrow(prefixes, "prefix long, chunk long, again boolean")
    repeated = every.withColumn("n", F.count("*").over(Window.partitionBy("prefix"))).where("n > 1 or again").select("prefix", "chunk")
    documents = rows.mapInArrow(texts, packed_schema(rows))
    found = documents.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(
        grow, f"node long, check long, doc_id {kind}, chunk long, at long, n int")
    # Settled rows take the same way as the others, so that no window is written more than once.
    place = F.struct("doc_id", "chunk", "at")
    first = F.min(F.when(F.col("n") > 0, place)).over(Window.partitionBy("node", "check"))
    removed = found.withColumn("first", first).where((F.col("n") < 0) | (place != F.col("first"))).select("chunk", "at", F.abs("n").alias("n"))
    return documents.groupBy("chunk").cogroup(removed.groupBy("chunk")).applyInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")
