"""Alignment of two tokenizers over the same texts: where tokens end together, and how often each pair of tokens does."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.byte_pairs import split
from starweave.llm.common import ragged, text_bytes
from starweave.session import stored

BYTES_AT_ONCE = 2 << 20
LANE_BYTES = 1024
MARK = "▁"


def load_byte_level(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE file in JSON, without its added tokens.

    Ids must rise in the order of the merges, as they do in the published
    vocabularies; then they are the ranks by which bytes merge.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    # The visible stand-ins of bytes: printable Latin-1 characters are themselves, the others follow from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    added = {t["content"] for t in spec["added_tokens"]}
    vocab = spec["model"]["vocab"]
    merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: token ids do not follow the order of the merges")
    return {bytes(byte[c] for c in token): i for token, i in vocab.items() if token not in added}


def _slices(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of rows whose sizes add up to ``most``, or single larger rows."""
    total, i = np.cumsum(sizes, dtype=np.int64), 0
    while i < len(sizes):
        j = max(i + 1, int(np.searchsorted(total, (total[i - 1] if i else 0) + most, "right")))
        yield i, j
        i = j


def piece_bytes(coder: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes that each piece of a sentencepiece model stands for."""
    pieces = [coder.id_to_piece(i) for i in range(coder.get_piece_size())]
    return [bytes([int(p[3:-1], 16)]) if coder.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]


def space_runs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Runs of spaces with the characters up to the next run, end to end, and their number in each text. Texts start with a space."""
    data, offsets = text_bytes(texts)
    start = data == 32
    start[1:] &= ~start[:-1]
    start[offsets[:-1][np.diff(offsets) > 0]] = True
    starts = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(starts, offsets))


def encoded(texts: pa.Array, cut: Callable, code: Callable, table: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All token ids end to end, the number of tokens of each text, and whether they give each text's bytes back.

    ``cut`` splits texts into words that no token crosses, and each distinct word is encoded once.
    """
    words, counts = cut(texts)
    coded = words.dictionary_encode()
    known, at = coded.dictionary, coded.indices.to_numpy()
    lists = code(known.to_pylist())
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    flat = np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum()))
    given, given_ends = text_bytes(known)
    back, back_ends = text_bytes(table.take(pa.array(flat)))
    back_ends = back_ends[np.append(0, np.cumsum(sizes))]
    right = np.diff(given_ends) == np.diff(back_ends)
    if not (right.all() and (given == back).all()):
        given, back = given.tobytes(), back.tobytes()
        spans = zip(given_ends[:-1], given_ends[1:], back_ends[:-1], back_ends[1:])
        right = np.array([given[a:b] == back[c:d] for a, b, c, d in spans], bool)
    ids = flat[ragged((np.cumsum(sizes) - sizes)[at], sizes[at])]
    ends = np.append(0, np.cumsum(counts))
    tokens, wrong = np.append(0, np.cumsum(sizes[at])), np.append(0, np.cumsum(~right[at]))
    return ids, np.diff(tokens[ends]), np.diff(wrong[ends]) == 0


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the A and B tokens that end at the same byte.

    ``starts`` are the first bytes of the documents, which lie end to end, and every
    document has one pointer to its A and one to its B tokens. In each step the
    pointer whose token ends first moves on, or both do where the tokens end
    together, which is a link. All documents step at once and finished ones are taken
    out. A long document has pointers for every ``LANE_BYTES`` bytes, so that it is
    done as soon as the others.
    """
    total = int(a_ends[-1]) if len(a_ends) else 0
    lanes = np.unique(np.concatenate([starts, np.arange(0, total, LANE_BYTES), [total]]))
    i, j = (np.searchsorted(ends, lanes, "right") for ends in (a_ends, b_ends))
    i, last_i, j, last_j = i[:-1], i[1:], j[:-1], j[1:]
    a_links, b_links = np.zeros(len(a_ends), bool), np.zeros(len(b_ends), bool)
    while True:
        going = (i < last_i) & (j < last_j)
        if not going.all():
            i, last_i, j, last_j = i[going], last_i[going], j[going], last_j[going]
        if not len(i):
            break
        a, b = a_ends[i], b_ends[j]
        together = a == b
        a_links[i[together]] = b_links[j[together]] = True
        i, j = i + (a <= b), j + (b <= a)
    # Links do not cross, so both sides have them in the same order.
    return np.flatnonzero(a_links), np.flatnonzero(b_links)


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values.astype(np.int32)))


def _aligner(docs: DataFrame, ranks: dict[bytes, int], model: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for tasks: batches of (``doc_id``, ``text``) to batches of alignments, each of at most ``BYTES_AT_ONCE`` of text."""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))  # as large as the vocabularies

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, model = shared.value
        a_coder = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        b_coder = sentencepiece.SentencePieceProcessor(model_proto=model)
        a_table = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, i in ranks.items():
            a_table[i] = token
        b_table, space = piece_bytes(b_coder), [b_coder.piece_to_id(MARK)]
        a_size, b_size = (np.array([len(t) for t in table]) for table in (a_table, b_table))
        a_tokens, b_tokens = pa.array(a_table, pa.binary()), pa.array(b_table, pa.binary())
        # Only where no piece has a space after another character can texts be cut before spaces.
        apart = not any(b" " in t.lstrip(b" ") for t in b_table)

        def whole(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            return texts.filter(pc.greater(pc.binary_length(texts), 0)), (pc.binary_length(texts).to_numpy() > 0).astype(np.int64)

        def pieces(words: list[str]) -> list[list[int]]:
            return [ids or space for ids in b_coder.encode([w[1:] for w in words], num_threads=1)]

        for batch in batches:
            for start, stop in _slices(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False), BYTES_AT_ONCE):
                part = batch.slice(start, stop - start)
                given = pc.fill_null(part.column("text"), "")
                texts = pc.if_else(pc.equal(given, ""), "", pc.binary_join_element_wise(" ", given, ""))
                a, n_a, a_right = encoded(texts, split, lambda words: list(map(a_coder.encode_ordinary, words)), a_tokens)
                b, n_b, b_right = encoded(texts, space_runs if apart else whole, pieces, b_tokens)
                right = a_right & b_right
                a, b = a[np.repeat(right, n_a)], b[np.repeat(right, n_b)]
                n_a, n_b = n_a * right, n_b * right
                length = pc.binary_length(texts).to_numpy() * right
                i, j = lockstep(np.cumsum(a_size[a]), np.cumsum(b_size[b]), np.cumsum(length) - length)
                groups = np.diff(np.searchsorted(i, np.append(0, np.cumsum(n_a))))
                del texts, given, right
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), _lists(a, n_a), _lists(b, n_b), _lists(np.diff(i, prepend=-1), groups), _lists(np.diff(j, prepend=-1), groups)],
                    ["doc_id", "a_ids", "b_ids", "a_counts", "b_counts"])

    return aligned


def align(docs: DataFrame, ranks: dict[bytes, int], model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(``doc_id``, ``a_ids``, ``b_ids``, ``a_counts``, ``b_counts``): the tokens of each text by two tokenizers, in groups.

    A is a byte-level BPE (``ranks``) of the text after a space, B a sentencepiece
    ``model``, which adds that space itself. Groups end where an A and a B token end at
    the same byte: group g has ``a_counts[g]`` tokens of A and ``b_counts[g]`` of B.
    Null and empty texts have no tokens, nor has a text whose bytes the tokens of
    either side do not give back. Repeated rows and null ids stay as they are.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_aligner(docs, ranks, model), f"doc_id {kind}, a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>")


def _written(a_ids: pa.Array, b_ids: pa.Array, a_counts: pa.Array, b_counts: pa.Array) -> Iterator[bytes]:
    """Each alignment as ``a1,a2|b1;a3|b2,b3``."""
    a, b, n, m = (x.flatten().to_numpy() for x in (a_ids, b_ids, a_counts, b_counts))
    before_a, before_b = np.cumsum(n) - n, np.cumsum(m) - m
    # A group's A tokens come first. Every token is followed by a comma, the last of A by a bar and the last of B by a semicolon.
    order = np.zeros(len(a) + len(b), np.int32)
    order[np.arange(len(a)) + np.repeat(before_b, n)] = a * 3
    order[np.arange(len(b)) + np.repeat(before_a + n, m)] = b * 3
    order[before_a + before_b + n - 1] += 1
    order[before_a + before_b + n + m - 1] += 2
    written = pa.array([f"{i}{mark}" for i in range(int(order.max(initial=-1)) // 3 + 1) for mark in ",|;"], pa.large_string())
    data, ends = text_bytes(written.take(pa.array(order)))
    at = ends[np.append(0, np.cumsum(pc.list_value_length(a_ids).to_numpy() + pc.list_value_length(b_ids).to_numpy()))]
    return (data[i:max(i, j - 1)].tobytes() for i, j in zip(at[:-1], at[1:]))


def link_counts(docs: DataFrame, ranks: dict[bytes, int], model: bytes, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Aligns each text as ``align`` does and tells how often the corpus has its links.

    Each group ends with a link of an A and a B token. ``n_a``, ``n_b`` and ``n_links``
    count a text's tokens and links. ``count_sum`` adds up, over its links, how many links
    of the whole corpus have the same pair of ids, and ``n_best`` counts the links whose
    pair is the most frequent one of its B id, ties included. ``groups_sha256`` is the
    SHA-256 of the alignment written as ``a1,a2|b1;a3|b2,b3``, or empty without tokens.

    Texts are stored in chunks, each with its distinct pairs. Only these meet the
    corpus' counts, so a frequent pair sends one row a chunk and not one an occurrence.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    aligned = _aligner(docs, ranks, model)
    per_text = ["doc_id", "groups_sha256", "n_a", "n_b", "n_links"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in aligned(batches):
            lists = [batch.column(c) for c in ("a_ids", "b_ids", "a_counts", "b_counts")]
            a, b, n, m = lists
            digests = pa.array([hashlib.sha256(t).hexdigest() if t else "" for t in _written(*lists)], pa.string())
            last_a, last_b = (ids.flatten().to_numpy()[np.cumsum(sizes.flatten().to_numpy()) - 1].astype(np.int64) for ids, sizes in ((a, n), (b, m)))
            pairs, links, times = np.unique(last_b << 32 | last_a, return_inverse=True, return_counts=True)
            # The four bytes of the numbers lie in planes: the higher ones are nearly constant.
            data = pa.compress(links.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)
            values = [batch.column("doc_id"), digests, *[pc.list_value_length(c) for c in (a, b, n)], pa.array(pairs), pa.array(times)]
            one = [pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v) for v in values]
            yield pa.RecordBatch.from_arrays([*one, pa.array([data])], [*per_text, "pairs", "times", "links"])
            del batch, lists, a, b, n, m, links, values, one
            pa.default_memory_pool().release_unused()

    chunk = f"doc_id array<{kind}>, groups_sha256 array<string>, n_a array<int>, n_b array<int>, n_links array<int>, pairs array<bigint>, times array<bigint>, links binary"
    chunks = stored(rows.mapInArrow(packed, chunk).withColumn("chunk", F.monotonically_increasing_id()), "aligned-chunks")
    pairs = chunks.select("chunk", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("chunk", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    b_id = F.shiftright("pair", 32)
    known = stored(pairs.groupBy("pair").agg(F.sum("times").alias("count")), "link-counts")
    best = known.groupBy(b_id.alias("b")).agg(F.max("count").alias("most"))
    known = known.join(best, b_id == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = pairs.select(F.col("chunk").alias("to"), "pair").join(known, "pair")

    def counted(documents: pa.Table, answers: pa.Table) -> pa.Table:
        row = {c: documents.column(c).combine_chunks().flatten() for c in per_text}
        answers = answers.take(pc.sort_indices(answers.column("pair")))
        size = int(pc.sum(row["n_links"]).as_py() or 0)
        planes = pa.decompress(documents.column("links")[0].as_py(), decompressed_size=4 * size, codec="zstd", asbytes=True)
        links = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()
        ends = np.append(0, np.cumsum(row["n_links"].to_numpy()))
        sums = [np.diff(np.append(0, np.cumsum(answers.column(c).to_numpy().astype(np.int64)[links]))[ends]) for c in ("best", "count")]
        return pa.table([*[row[c] if c in per_text[:2] else row[c].cast(pa.int64()) for c in per_text], *map(pa.array, sums)], [*per_text, "n_best", "count_sum"])

    documents = chunks.select("chunk", *per_text, "links")
    return documents.groupBy("chunk").cogroup(answers.groupBy("to")).applyInArrow(
        counted, f"doc_id {kind}, groups_sha256 string, n_a long, n_b long, n_links long, n_best long, count_sum long")
