"""Operators on texts against plain single-process versions, on small made-up tables with odd rows."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import Window
from pyspark.sql import functions as F

from starweave.llm import byte_pairs, mixing, quality, repeats, secrets, sharding, simhash, toxicity
from starweave.session import stored

WORDS = ["alpha", "Beta", "γάμμα", "naïve", "it's", "42", "x_y", "漢字", "--", "end."]


def corpus(spark, n=120, seed=1):
    """Documents with copies, a long text, an empty and a null one, and columns named like the operators' own."""
    r = random.Random(seed)
    texts = [" ".join(r.choices(WORDS, k=r.randint(1, 60))) for _ in range(n)]
    texts += texts[:10] + [texts[0] + "\n\t " + texts[1], " ".join(r.choices(WORDS, k=6000)), "", None, " \n "]
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, "mine") for i, t in enumerate(texts)]
    names = "doc_id long, text string, lang string, source string, shard string"
    return stored(spark.createDataFrame(rows, names).repartition(3), "made-up"), rows


def empty(spark):
    return stored(spark.createDataFrame([], "doc_id long, text string, lang string, source string"), "nothing")


def test_tokens_round_trip(spark):
    docs, rows = corpus(spark)
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    import tiktoken
    whole = tiktoken.Encoding("whole", pat_str=byte_pairs.SPLIT.pattern.replace(r"\p{White_Space}", r"\s").replace(
        r"\P{White_Space}", r"\S"), mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert len(found) == len(rows)
    for i, text, *_ in rows:
        assert found[i].ids == whole.encode_ordinary(text or "") and bytes(found[i].bytes) == (text or "").encode()
    assert byte_pairs.decode(byte_pairs.encode(empty(spark), ranks), ranks).count() == 0


def test_word_starts_match_the_pattern():
    r = random.Random(2)
    parts = ["'s", "'t", "'re", "'ll", "'", " ", "  ", "\n", "a", "É", "ß", "1", "²", "_", "-", "…", "\xa0", "漢", "😀", "l", "٣", "×", "\x1c"]
    texts = ["".join(r.choices(parts, k=r.randint(0, 12))) for _ in range(3000)]
    words, counts = byte_pairs.split(pa.array(texts))
    words, at = words.to_pylist(), 0
    for text, n in zip(texts, counts):
        assert words[at:at + n] == byte_pairs.SPLIT.findall(text)
        at += n


def test_repeated_windows_go(spark):
    docs, rows = corpus(spark)
    seen, found = set(), {r.doc_id: r for r in repeats.remove_repeats(docs, width=20).collect()}
    for i, text, *_ in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), sum(gone))
        assert found[i].kept == b" ".join(w for w, g in zip(words, gone) if not g).decode()
    assert repeats.remove_repeats(empty(spark)).count() == 0


def test_repeated_windows_are_not_stored(spark, monkeypatch):
    # Texts made up for the test: all have the same forty words.
    text = " ".join(f"w{i}" for i in range(40))
    docs = stored(spark.range(6).select(F.col("id").alias("doc_id"), F.lit(text).alias("text")), "copies")
    monkeypatch.setattr(repeats, "stored", lambda *_: 1 / 0, raising=False)
    assert sorted(r.n_removed for r in repeats.remove_repeats(docs).collect()) == [0, 40, 40, 40, 40, 40]


def test_long_words_that_differ_are_no_repeat(spark):
    rest = " ".join(f"w{i}" for i in range(19))
    one, other = "a" * (1 << 14), "b" * (1 << 14)
    texts = [f"{one}{other} {rest}", f"{other}{one} {rest}", f"{one}{other} {rest}"]
    docs = stored(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "made-up")
    found = {r.doc_id: (r.n_removed, r.kept) for r in repeats.remove_repeats(docs, width=20).collect()}
    assert found == {0: (0, texts[0]), 1: (0, texts[1]), 2: (20, "")}


def test_simhash_groups(spark):
    docs, rows = corpus(spark)

    def plain(text):
        words = ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()]
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: plain(t) for i, t, *_ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        new = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if new == group:
            break
        group = new
    for r in simhash.near_duplicates(docs).collect():
        assert int(r.fingerprint, 16) == prints[r.doc_id] and r.component_id == group[r.doc_id]
    assert simhash.near_duplicates(empty(spark)).count() == 0


def test_simhash_links_every_close_pair(spark):
    r = random.Random(4)
    first = [r.getrandbits(64) for _ in range(60)]
    prints = sorted({x ^ sum(1 << b for b in r.sample(range(64), k)) for x in first for k in (0, 1, 3, 4)})
    signed = np.array(prints, np.uint64).astype(np.int64).tolist()
    found = {(x.a, x.b) for x in simhash.links(spark.createDataFrame([(x,) for x in signed], "fp long")).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3}


def test_secrets_and_examples(spark):
    # made-up credentials; the second one is copied by three owners
    own, copied, mixed = "password: hunter2hunter2", "AKIA" + "EXAMPLE0" * 2, "Zk3" + "aB9x" * 6
    rows = [(1, f"é {own} end", "r1", "a"), (2, copied, "r1", "a"), (3, copied, "r2", "b"), (4, copied, "r3", "c"), (5, f"x {mixed}", "r1", None), (6, None, None, None), (7, "token=ab", "r", "a")]
    docs = stored(spark.createDataFrame(rows, "doc_id long, text string, repository string, owner string"), "made-up")
    found = secrets.find_secrets(docs)
    assert {(r.doc_id, r.kind, r.start, r.end, r.live) for r in found.collect()} == {
        (1, "assign", 2, 26, True), (2, "access", 0, 20, False), (3, "access", 0, 20, False), (4, "access", 0, 20, False), (5, "generic", 2, 29, True)}
    clean = {r.doc_id: r.text for r in secrets.redact(docs, found).collect()}
    assert clean[1] == "é password: <secret> end" and clean[2] == "<example>" and clean[6] is None and clean[7] == "token=ab"


def test_shards_are_even_and_keep_copies_together(spark):
    docs, rows = corpus(spark, n=4000)
    found = sharding.shard_by_bytes(docs, 4).collect()
    assert len(found) == len(rows)
    sizes, where = {}, {}
    for r in found:
        sizes.setdefault(r.shard, []).append((r.slot, r["size"]))
        assert where.setdefault(r.text or "", r.shard) == r.shard
    totals = [sum(s for _, s in x) for x in sizes.values()]
    assert len(totals) == 4 and max(totals) < 1.02 * min(totals)
    assert all(sorted(n for n, _ in x) == list(range(len(x))) for x in sizes.values())
    assert sharding.shard_by_bytes(empty(spark), 4).count() == 0


def test_mix_meets_targets(spark):
    r = random.Random(3)
    rows = [(i, ["a", "b", None][i % 3], r.choice([0, 5, 300, 900])) for i in range(900)]
    docs = stored(spark.createDataFrame(rows, "doc_id long, source string, size long"), "made-up")
    pieces, sources = mixing.mix(docs, [3, 1, 2])
    taken = {x.doc: x.n for x in pieces.groupBy("doc").agg(F.sum("n_words").alias("n")).collect()}
    total = sum(s for *_, s in rows)
    targets = {x.name: x.target for x in sources.collect()}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for name, key in (("=a", "a"), ("=b", "b"), ("~", None)):
        assert sum(taken.get(i, 0) for i, s, _ in rows if s == key) == pytest.approx(targets[name], rel=0.01)
    assert all(taken.get(i, 0) <= 2 * size for i, _, size in rows)
    assert mixing.mix(docs.limit(0), [1])[0].count() == 0


def test_mix_meets_targets_of_small_sources(spark):
    sizes = {"a": 20, "b": 65, "c": 130, "d": 1, "e": 700, "f": 50_000}
    docs = stored(spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate(sizes.items())], "doc_id long, source string, size long"), "made-up")
    pieces, sources = mixing.mix(docs, [1])
    taken = {x.doc: x.n for x in pieces.groupBy("doc").agg(F.sum("n_words").alias("n")).collect()}
    targets = {x.name: x.target for x in sources.collect()}
    for i, s in enumerate(sizes):
        assert taken.get(i, 0) == pytest.approx(targets[f"={s}"], rel=0.1)


@pytest.mark.parametrize("score, good, bad", [
    (quality.quality_scores, "plain words that follow each other. ", "SHOUT!! ### $$$ | | "), (toxicity.toxicity_scores, "plain words that insult nobody. ", "you blorgface "),
])
def test_classifiers_on_held_out_texts(spark, score, good, bad):
    r = random.Random(5)  # "blorgface" is an insult made up for this test
    filler = ["one", "two", "three", "tree", "lake", "stone", "walks", "under"]
    rows = [(i, " ".join(r.choices(filler, k=30)) + " " + (bad if i % 4 == 0 else good) * (3 if i % 4 == 0 else 1), "en") for i in range(400)]
    docs = spark.createDataFrame(rows + [(400, None, None), (401, "", "en")], "doc_id long, text string, lang string")
    name = "quality" if score is quality.quality_scores else "toxic"
    labels = spark.createDataFrame([(i, int((i % 4 == 0) == (name == "toxic"))) for i in range(400)], f"doc_id long, {name} int")
    found = {x.doc_id: x.score for x in score(docs, labels).collect()}
    assert len(found) == 402 and all(0 <= s <= 1 for s in found.values())
    right = [(found[i] >= 0.5) == ((i % 4 == 0) == (name == "toxic")) for i in range(400)]
    assert np.mean(right) > 0.95


def test_only_texts_with_secrets_are_sent_to_python(spark):
    # Credentials made up for the test.
    docs = spark.createDataFrame([(1, "password: hunter22 end", "r", "o"), (2, "nothing here", "r", "o"), (3, None, "r", "o")], "doc_id long, text string, repository string, owner string")
    clean = secrets.redact(docs, secrets.find_secrets(docs))
    assert {r.doc_id: r.text for r in clean.collect()} == {1: "password: <secret> end", 2: "nothing here", 3: None}
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"masked\(CASE WHEN isnotnull\(__spans#\d+\) THEN text#\d+ END", plan)


def test_toxicity_learns_from_every_labelled_document(spark):
    # Insults made up for the test. The second one is only in documents that come after the first ten of each label.
    ids = spark.range(4000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("toxic"))
    place = F.row_number().over(Window.partitionBy("toxic", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1)).orderBy(F.xxhash64("doc_id")))
    word = F.when(F.col("toxic") == 0, "friend").when(place <= 100, "blorgface").otherwise("snarkhead")
    docs = stored(ids.select("doc_id", "toxic", F.concat(F.lit("hello you "), word, F.lit(" of the house")).alias("text"), F.lit("en").alias("lang")), "insults")
    scored = toxicity.toxicity_scores(docs.drop("toxic"), docs.select("doc_id", "toxic"), first_per_label=10)
    means = {r.word: r.score for r in scored.groupBy(F.split("text", " ")[2].alias("word")).agg(F.avg("score").alias("score")).collect()}
    assert means["friend"] < 0.3 and means["blorgface"] > 0.7 and means["snarkhead"] > 0.7
