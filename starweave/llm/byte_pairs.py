"""Byte-level byte-pair encoding and decoding, each distinct word of the corpus encoded once."""

from __future__ import annotations

import base64
import unicodedata
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

from starweave.llm.chunks import packed, packed_schema, pieces, placed, unpacked
from starweave.llm.common import text_bytes

CHUNK_BYTES = 32 << 20
# The published split pattern of these vocabularies, with Unicode white space spelt out.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACE, LETTER, NUMBER, OTHER, UNCOMMON = range(5)


def _kind(c: str) -> int:
    if c in " \t\n\v\f\r":
        return SPACE
    if c.isspace():
        return UNCOMMON
    return {"L": LETTER, "N": NUMBER}.get(unicodedata.category(c)[0], OTHER)


# Kinds of ASCII and other Latin characters, which have at most two bytes: by their first byte or by both.
ONE_BYTE = np.array([_kind(chr(i)) for i in range(128)] + [UNCOMMON] * 128, np.uint8)
TWO_BYTES = np.array([_kind(chr(i)) if 128 <= i < 0x250 else UNCOMMON for i in range(0x800)], np.uint8)


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file (base64 token and id on each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words that are encoded separately, end to end, and the number of words of each text.

    The split pattern's matches cover a text without gaps. For Latin texts their
    starts follow from the kinds of neighbouring characters; texts with any other
    character go through the pattern itself.
    """
    data, offsets = text_bytes(texts)
    kind = ONE_BYTE[data]
    lead = np.flatnonzero((data[:-1] >= 0xC2) & (data[:-1] < 0xCA))
    kind[lead] = kind[lead + 1] = TWO_BYTES[(data[lead].astype(np.int64) & 0x1F) << 6 | (data[lead + 1] & 0x3F)]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    space = kind == SPACE
    start = first.copy()
    start[1:] |= (kind[1:] != kind[:-1]) & (data[:-1] != 32)
    start[1:] |= space[1:] & ~space[:-1]
    start[:-1] |= space[:-1] & ~space[1:] & ~first[1:]  # the last white space before a word stands alone or joins it
    # English contractions, where the apostrophe starts a word.
    quote = np.flatnonzero((data == 39) & start)
    ends = offsets[np.searchsorted(offsets, quote, "right")] if len(quote) else quote
    at = np.concatenate([data, np.zeros(2, np.uint8)])
    one, two = at[quote + 1], at[quote + 2]
    size = np.where(np.isin(one, list(b"stmd")), 2, np.where(((one == 114) | (one == 118)) & (two == 101) | (one == 108) & (two == 108), 3, 0))
    cut = (size > 0) & (quote + size <= ends)
    quote, size, ends = quote[cut], size[cut], ends[cut]
    start[quote + 1] = False
    more = quote[quote + size < ends] + size[quote + size < ends]
    start[more] |= kind[more] == LETTER
    for i in np.unique(np.searchsorted(offsets, np.flatnonzero(kind == UNCOMMON), "right") - 1):
        a, b = offsets[i], offsets[i + 1]
        sizes = [len(w.encode()) for w in SPLIT.findall(data[a:b].tobytes().decode())]
        start[a:b] = False
        start[a + np.cumsum([0, *sizes[:-1]])] = True
    starts = np.flatnonzero(start)
    words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    return words, np.diff(np.searchsorted(starts, offsets))


def _numbered(parts: Iterator[tuple[int, int, pa.RecordBatch]]) -> tuple[list, pa.Array, list[np.ndarray]]:
    """A chunk's (piece, ids, words of each text), its distinct words, and each piece's words as numbers of these."""
    about, words = [], []
    for _, piece, part in parts:
        found, counts = split(part.column("text"))
        about.append((piece, part.column("doc_id"), counts))
        words.append(found)
    coded = pa.chunked_array(words).dictionary_encode().unify_dictionaries()
    return about, coded.chunk(0).dictionary, [c.indices.to_numpy() for c in coded.chunks]


def encode(docs: DataFrame, ranks: dict[bytes, int], *, doc_id: str = "doc_id", text: str = "text",
           chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """(``doc_id``, ``ids``): the token ids of each whole text, without special tokens.

    The distinct words of each chunk of documents are shuffled by word, so that
    each distinct word of the corpus is encoded in one place and once. The ids
    return to the chunk and are put together by the positions at which the chunk's
    documents hold each word. Null and empty texts have no ids; repeated rows stay.
    ``docs`` must be a stored table. Smaller chunks need less memory in a task and
    shuffle more words.
    """
    rows = placed(docs, doc_id, text)
    spark = docs.sparkSession
    table = spark.sparkContext.broadcast(ranks)  # as large as the vocabulary

    width = np.dtype("<u2" if max(ranks.values(), default=0) < 1 << 16 else "<u4")

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in groupby(pieces(batches, chunk_bytes), key=lambda p: p[0]):
            found = pa.chunked_array([split(part.column("text"))[0] for _, _, part in parts]).unique()
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), chunk)), pa.array(np.arange(len(found), dtype=np.int32)), found], ["chunk", "number", "word"])
            del found
            pa.default_memory_pool().release_unused()

    def positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in groupby(pieces(batches, chunk_bytes), key=lambda p: p[0]):
            about, _, numbers = _numbered(parts)
            for (piece, ids, counts), found in zip(about, numbers):
                # The four bytes of the numbers lie in planes: the higher ones are nearly constant.
                yield packed(ids, counts, found.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), chunk, piece)
            del about, numbers, found
            pa.default_memory_pool().release_unused()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One pattern that takes a whole string: the words are split already.
        coder = tiktoken.Encoding("words", pat_str=r"(?s).+", mergeable_ranks=table.value, special_tokens={})
        last, last_ids = None, b""
        for b in batches:
            ids = []
            for w in b.column("word").to_pylist():
                if w != last:
                    last, last_ids = w, np.array(coder.encode_ordinary(w), width).tobytes()
                ids.append(last_ids)
            yield pa.RecordBatch.from_arrays([b.column("chunk"), b.column("number"), pa.array(ids, pa.binary())], ["chunk", "number", "ids"])

    def assemble(texts: pa.Table, known: pa.Table) -> pa.Table:
        number = known.column("number").to_numpy()
        order = np.argsort(number)
        if (number[order] != np.arange(len(number))).any():
            raise RuntimeError("the documents changed between two reads; store them first")
        lists = known.column("ids").combine_chunks().take(pa.array(order)) if len(number) else pa.array([], pa.binary())
        out = []
        for _, ids, counts, data in unpacked(texts):
            at = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel()
            found, ends = text_bytes(lists.take(pa.array(at)))
            ends = ends[np.concatenate([[0], np.cumsum(counts)])] // width.itemsize
            out.append(pa.table({"doc_id": ids, "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(found.view(width).astype(np.int32)))}))
        return pa.concat_tables(out) if out else pa.table({"doc_id": pa.array([], texts.schema.field("ids").type.value_type), "ids": pa.array([], pa.list_(pa.int32()))})

    kind = rows.schema["doc_id"].dataType.simpleString()
    distinct = rows.mapInArrow(words, "chunk long, number int, word string")
    known = distinct.repartition("word").sortWithinPartitions("word").mapInArrow(encoded, "chunk long, number int, ids binary")
    texts = rows.mapInArrow(positions, packed_schema(rows))
    return texts.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(assemble, f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, ranks: dict[bytes, int], *, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``bytes``: the bytes of its ids, looked up in the table of the vocabulary. Null ids decode to nothing."""
    parts = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        parts[rank] = token
    shared = tokens.sparkSession.sparkContext.broadcast(parts)  # as large as the vocabulary
    names = [c for c in tokens.columns if c != "bytes"]

    def lookup(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for b in batches:
            for i in range(0, len(b), 1024):
                part = b.slice(i, 1024)
                lists = part.column(ids)
                found, ends = text_bytes(table.take(lists.flatten()))
                sizes = pa.compute.fill_null(pa.compute.list_value_length(lists), 0).to_numpy()
                ends = ends[np.concatenate([[0], np.cumsum(sizes)])]
                out = pa.Array.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(found))]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([*[part.column(n) for n in names], out], [*names, "bytes"])

    schema = tokens.select(*names).schema.add("bytes", "binary")
    return tokens.select(*names).mapInArrow(lookup, schema)
