"""Fingerprints by winnowing against a plain version, and the match they guarantee."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starweave.llm import winnowing

# made-up texts with ties, repeats, other scripts and lengths around one gram and one window
TEXTS = ["", "a", "a" * 300, "ab" * 150, "x" * 16, "x" * 47, "grüße 日本 𐍈 " * 20, " ".join(f"word{i * i % 97}" for i in range(90))]


def plain(text, gram, window):
    chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(chars):
        return []
    hashes = winnowing.rolling_hashes(chars, min(gram, len(chars))).tolist()
    window = min(window, len(hashes))
    return sorted({max(i for i in range(s, s + window) if hashes[i] == min(hashes[s:s + window])) for s in range(len(hashes) - window + 1)})


@pytest.mark.parametrize("stretch", [100, 1000, 1 << 18])
@pytest.mark.parametrize("gram,window", [(16, 32), (5, 7), (1, 1)])
def test_picks_the_rightmost_least_gram_of_every_window(monkeypatch, stretch, gram, window):
    monkeypatch.setattr(winnowing, "STRETCH", stretch)
    hashes, places, counts = winnowing.winnow(TEXTS, gram, window)
    ends = np.append(0, np.cumsum(counts))
    for text, a, b in zip(TEXTS, ends[:-1], ends[1:]):
        assert places[a:b].tolist() == plain(text, gram, window)
        assert hashes[a:b].tolist() == winnowing.winnow([text], gram, window)[0].tolist()


def test_a_common_run_of_guaranteed_length_is_always_found():
    r = np.random.default_rng(4)
    letters = np.array(list("abcdefghij"))
    for _ in range(50):
        one, other, common = ("".join(r.choice(letters, n)) for n in (200, 300, 16 + 32 - 1))
        a, b = one + common + other, other + common + one[:7]
        (ha, pa, _), (hb, pb, _) = winnowing.winnow([a]), winnowing.winnow([b])
        inside = {a[p:p + 16] for p in pa if 200 <= p <= 231} & {b[p:p + 16] for p in pb if 300 <= p <= 331}
        assert inside and set(ha.tolist()) & set(hb.tolist())


def test_fingerprints_and_likeness(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, TEXTS[-1]])]
    found = spark.createDataFrame(rows, "id int, text string").repartition(3).select("id", winnowing.fingerprint("text").alias("f"))
    other = found.select(F.col("id").alias("to"), F.col("f").alias("g"))
    pairs = {(r.id, r.to): r for r in found.join(other, F.lit(True)).select("id", "to", winnowing.likeness(F.col("f"), F.col("g")).alias("near"), (F.col("f") == F.col("g")).alias("same")).collect()}
    texts = [t or "" for _, t in rows]
    for (a, b), r in pairs.items():
        assert r.same == (texts[a] == texts[b]) and 0 <= r.near <= 1
        if r.same:
            assert r.near == 1
    assert pairs[0, 1].near == 0 and pairs[6, 7].near == 0
    assert found.limit(0).collect() == []
