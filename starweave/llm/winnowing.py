"""Document fingerprints by winnowing: a few character runs of each text, picked so that long matches always share one."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 16
WINDOW = 32
STRETCH = 1 << 18
BASE = 0x9E3779B97F4A7C15


def rolling_hashes(chars: np.ndarray, gram: int) -> np.ndarray:
    """A 32-bit polynomial hash of each run of ``gram`` characters.

    Hashes of runs of 1, 2, 4 … characters come from those of half the length. Two
    runs of the last length, overlapping if need be, cover the gram.
    """
    run, length = chars * np.uint32(BASE & 0xFFFFFFFF), 1

    def joined(step: int) -> np.ndarray:
        return run[:-step] * np.uint32(pow(BASE, length, 1 << 32)) + run[step:]

    while length * 2 <= gram:
        run, length = joined(length), length * 2
    if length < gram:
        run = joined(gram - length)
    run = (run ^ (run >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    return run ^ (run >> np.uint32(13))


def least_places(hashes: np.ndarray, window: int, starts: np.ndarray) -> np.ndarray:
    """Places that have the least hash of some window of ``window`` hashes, the rightmost one of equal ones.

    ``starts`` is true where a window starts that lies within one text.
    """
    least, length = hashes, 1
    while length * 2 <= window:
        least, length = np.minimum(least[:-length], least[length:]), length * 2
    if length < window:
        least = np.minimum(least[:length - window], least[window - length:])
    newest = hashes[window - 1:] == least
    picked = np.append(np.zeros(window - 1, bool), newest & starts)
    # A window whose least hash is greater than that of the one before has lost it at its left end.
    lost = starts & ~newest
    lost[1:] &= (least[1:] > least[:-1]) | ~starts[:-1]
    lost = np.flatnonzero(lost)
    equal = hashes[lost[:, None] + np.arange(window)[::-1]] == least[lost][:, None]
    picked[lost + window - 1 - np.argmax(equal, 1)] = True
    return np.flatnonzero(picked)


def _winnowed(chars: np.ndarray, sizes: np.ndarray, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Picked places in texts that lie end to end, and a 64-bit hash of the gram at each."""
    ends = np.cumsum(sizes)
    reach = gram + window - 1
    found = []
    if len(chars) >= reach:
        open_ends = np.zeros(len(chars) + 1, np.int32)  # windows that would reach past the end of their text
        np.add.at(open_ends, np.maximum(ends - sizes, ends - reach + 1), 1)
        np.add.at(open_ends, ends, -1)
        starts = np.cumsum(open_ends)[:len(chars) - reach + 1] == 0
        found.append(least_places(rolling_hashes(chars, gram), window, starts))
    length = np.full(sum(map(len, found)), gram)
    for i in np.flatnonzero((sizes < reach) & (sizes > 0)):
        size = min(gram, sizes[i])
        found.append(ends[i] - sizes[i] + least_places(rolling_hashes(chars[ends[i] - sizes[i]:ends[i]], size), sizes[i] - size + 1, np.ones(1, bool)))
        length = np.append(length, size)
    places = np.concatenate(found) if found else np.zeros(0, np.int64)
    order = np.argsort(places, kind="stable")
    places, length = places[order], length[order]
    hashes, padded = np.zeros(len(places), np.uint64), np.append(chars, np.zeros(gram, np.uint32)).astype(np.uint64)
    for i in range(gram):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(BASE) + np.where(i < length, padded[places + i] + np.uint64(1), np.uint64(0))
    return hashes, places


def winnow(texts: list[str], gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes and places (in code points) of the grams that stand for each text, in order, and their number per text.

    Of every ``window`` neighbouring grams the one of least rolling hash is picked, so
    texts with a common run of ``window + gram - 1`` characters share a picked gram. A
    text with fewer grams is one window, one shorter than a gram is a single gram, and
    an empty text has none. Short texts are worked through many at once, a long one in
    overlapping stretches.
    """
    hashes, places, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], np.zeros(len(texts), np.int64)
    sizes = np.array([len(t) for t in texts], np.int64)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(np.cumsum(sizes[i:]), STRETCH, "right")) + i)
        chars = np.frombuffer("".join(texts[i:j]).encode("utf-32-le", "surrogatepass"), np.uint32)
        last = -1
        for start in range(0, max(1, len(chars) - gram - window + 2), STRETCH if j == i + 1 else len(chars) + 1):
            part = chars[start:start + STRETCH + gram + window - 2] if j == i + 1 else chars
            h, p = _winnowed(part, sizes[i:j] if j > i + 1 else np.array([len(part)]), gram, window)
            h, p = h[p + start > last], p[p + start > last] + start
            text = np.searchsorted(np.cumsum(sizes[i:j]), p, "right")
            counts[i:j] += np.bincount(text, minlength=j - i)
            hashes.append(h)
            places.append(p - (np.cumsum(sizes[i:j]) - sizes[i:j])[text])
            last = max(last, int(p[-1])) if len(p) else last
        i = j
    return np.concatenate(hashes), np.concatenate(places), counts


def fingerprint(text: str | Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """A struct for each text: ``hashes`` and ``places`` of its picked grams, and ``code``, the hashes as base64 text.

    Equal texts have equal fingerprints; a null text counts as empty.
    """
    kind = "struct<code: string, hashes: array<bigint>, places: array<int>>"

    @F.arrow_udf(kind)
    def winnowed(texts: pa.Array) -> pa.Array:
        hashes, places, counts = winnow([t or "" for t in texts.to_pylist()], gram, window)
        ends = np.append(0, np.cumsum(counts))
        data = hashes.astype(">u8").tobytes()
        codes = [base64.b64encode(data[8 * a:8 * b]).decode() for a, b in zip(ends[:-1], ends[1:])]
        at = pa.array(ends, pa.int32())
        return pa.StructArray.from_arrays(
            [pa.array(codes, pa.string()), pa.ListArray.from_arrays(at, pa.array(hashes.view(np.int64))), pa.ListArray.from_arrays(at, pa.array(places.astype(np.int32)))],
            ["code", "hashes", "places"])

    return winnowed(text)


def likeness(a: Column, b: Column) -> Column:
    """Share of the different hashes of two fingerprints that both have: 1 for equal ones, also for two empty ones."""
    every = F.size(F.array_union(a["hashes"], b["hashes"]))
    return F.when(every == 0, 1.0).otherwise(F.size(F.array_intersect(a["hashes"], b["hashes"])) / every)
