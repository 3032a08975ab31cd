"""Chunks of neighbouring documents, for operators that send a chunk's distinct keys out and get answers back.

A corpus has far fewer distinct (chunk, key) pairs than occurrences. An operator
therefore reads the documents twice: once for the distinct keys of each chunk,
which are shuffled by key, and once for the documents themselves, which meet the
answers by chunk. Both reads cut the same chunks, as long as the input is a stored
table; an operator raises an error if they did not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE_BYTES = 4 << 20


def placed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    return docs.select(F.spark_partition_id().alias("part"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))


def pieces(batches: Iterator[pa.RecordBatch], chunk_bytes: int) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """(chunk, piece, rows): consecutive rows of at most ``chunk_bytes`` of text a chunk, in smaller pieces; a longer text is a chunk of its own."""
    chunk = piece = filled = 0
    for b in batches:
        sizes = np.cumsum(pc.fill_null(pc.binary_length(b.column("text")), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        i = done = 0
        while i < len(b):
            # At least one row, then as many as the chunk and the piece have room for.
            j = max(i + 1, int(np.searchsorted(sizes, done + min(PIECE_BYTES, chunk_bytes - filled), "right")))
            size = int(sizes[j - 1]) - done
            if filled and filled + size > chunk_bytes:
                chunk, piece, filled = chunk + 1, 0, 0
                continue
            yield (b.column("part")[i].as_py() << 24) + chunk, piece, b.slice(i, j - i)
            i, done, filled, piece = j, done + size, filled + size, piece + 1


def packed(ids: pa.Array, sizes: np.ndarray, data: bytes, chunk: int, piece: int) -> pa.RecordBatch:
    """One compressed row that holds a piece's documents: their ids, the size of each one's part of ``data``, and ``data``."""
    one = pa.array([0, len(ids)], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array([chunk]), pa.array([piece], pa.int32()), pa.ListArray.from_arrays(one, ids),
         pa.ListArray.from_arrays(one, pa.array(sizes.astype(np.int64))), pa.array([len(data)]), pa.array([pa.compress(data, codec="zstd", asbytes=True)])],
        ["chunk", "piece", "ids", "sizes", "length", "data"])


def packed_schema(rows: DataFrame) -> str:
    return f"chunk long, piece int, ids array<{rows.schema['doc_id'].dataType.simpleString()}>, sizes array<long>, length long, data binary"


def unpacked(rows: pa.Table) -> Iterator[tuple[int, pa.Array, np.ndarray, bytes]]:
    """(piece, ids, sizes, data) in order."""
    for i in np.argsort(rows.column("piece").to_numpy(), kind="stable"):
        row = rows.slice(int(i), 1).combine_chunks()
        flat = [row.column(n).combine_chunks().flatten() if row.num_rows else None for n in ("ids", "sizes")]
        yield (row.column("piece")[0].as_py(), flat[0], flat[1].to_numpy(),
               pa.decompress(row.column("data")[0].as_py(), decompressed_size=row.column("length")[0].as_py(), codec="zstd", asbytes=True))
