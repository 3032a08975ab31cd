"""Toxic texts by a convolutional classifier over hashed word embeddings."""

from __future__ import annotations

import copy
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import held_out, ragged, text_bytes, training_documents
from starweave.session import stored

WORD_ROWS, STEM_ROWS, DIM = 1 << 18, 1 << 14, 8
WIDTHS, FILTERS = (1, 2, 3), 8
STEM_BYTES = 4
BLANKED = 0.4
BYTES_AT_ONCE = 1 << 19
TEXTS_AT_ONCE = 256
LEARN_AT_ONCE = 2048
CONTEXT = max(WIDTHS) - 1
MIX = np.random.default_rng(9).integers(1, 2**63, 256).astype(np.uint64) | np.uint64(1)
PLACE = np.random.default_rng(10).integers(1, 2**63, 64).astype(np.uint64) | np.uint64(1)
LETTER = np.zeros(256, bool)
LETTER[np.frombuffer(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", np.uint8)] = True
LETTER[128:] = True


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of every word (two of its hash, one of its first bytes) and each text's first word.

    Words are runs of letters and digits; case is folded for ASCII and Latin
    letters. ``CONTEXT`` blank words (rows of -1) follow each text, so that no
    filter reaches over its end.
    """
    data, offsets = text_bytes(texts)
    ids, owners = [], []
    i = 0
    while i < len(data):
        end = min(i + BYTES_AT_ONCE, len(data))
        while end < len(data) and LETTER[data[end]] and LETTER[data[end - 1]]:
            end += 1
        b = data[i:end].copy()
        b[(b >= 65) & (b <= 90)] += 32
        accented = np.flatnonzero((b[:-1] == 0xC3) & (b[1:] >= 0x80) & (b[1:] <= 0x9E)) + 1
        b[accented] += 32
        inside = LETTER[b]
        inner = offsets[(offsets > i) & (offsets < end)] - i
        begins = inside & np.concatenate([[True], ~inside[:-1]])
        begins[inner] = inside[inner]
        starts = np.flatnonzero(begins)
        if len(starts):
            place = np.arange(len(b)) - np.repeat(starts, np.diff(np.append(starts, len(b)))) if starts[0] == 0 else \
                np.concatenate([np.zeros(starts[0], np.int64), np.arange(starts[0], len(b)) - np.repeat(starts, np.diff(np.append(starts, len(b))))])
            value = np.where(inside, MIX[b] * PLACE[place & 63], np.uint64(0))
            word = np.add.reduceat(value, starts)
            stem = np.add.reduceat(np.where(place < STEM_BYTES, value, np.uint64(0)), starts)
            word ^= word >> np.uint64(29)
            word *= np.uint64(0xBF58476D1CE4E5B9)
            stem ^= stem >> np.uint64(31)
            stem *= np.uint64(0xBF58476D1CE4E5B9)
            ids.append(np.stack([word >> np.uint64(46), (word >> np.uint64(20)) & np.uint64(WORD_ROWS - 1), stem >> np.uint64(50)], 1).astype(np.int32))
            owners.append(np.searchsorted(offsets, starts + i, "right") - 1)
        i = end
    found = np.concatenate(ids) if ids else np.zeros((0, 3), np.int32)
    counts = np.bincount(np.concatenate(owners), minlength=len(texts)) if owners else np.zeros(len(texts), np.int64)
    first = np.cumsum(counts + CONTEXT) - counts - CONTEXT
    out = np.full((len(found) + CONTEXT * len(texts), 3), -1, np.int32)
    out[ragged(first, counts)] = found
    return out, first


def texts_apart(texts: pa.Array) -> list[np.ndarray]:
    """The rows of ``tokens``, one array for each text."""
    x, first = tokens(texts)
    return [x[i:j] for i, j in zip(first, np.append(first[1:], len(x)))]


class ConvolutionModel:
    """Word rows and stem rows, one filter bank for each width, and a logistic output over the pooled maxima."""

    def __init__(self, seed: int = 4):
        r = np.random.default_rng(seed)
        # One more row at the end of each table stays zero: blank words.
        self.words = r.normal(0, 0.02, (WORD_ROWS + 1, DIM)).astype(np.float32)
        self.stems = r.normal(0, 0.02, (STEM_ROWS + 1, DIM)).astype(np.float32)
        self.words[-1] = self.stems[-1] = 0
        self.filters = [r.normal(0, 0.4, (w, 3 * DIM, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.bias = np.zeros((len(WIDTHS), FILTERS), np.float32)
        self.out, self.base = np.full(len(WIDTHS) * FILTERS, 0.2, np.float32) * r.choice([-1, 1], len(WIDTHS) * FILTERS).astype(np.float32), np.float32(0)
        self.sums: dict[str, np.ndarray] = {}

    def parameters(self) -> np.ndarray:
        """All parameters as rows of ``DIM`` values."""
        base = np.zeros((1, DIM), np.float32)
        base[0, 0] = self.base
        return np.concatenate([self.words, self.stems, *[f.reshape(-1, DIM) for f in self.filters], self.bias, self.out.reshape(-1, DIM), base])

    def set_parameters(self, rows: np.ndarray) -> None:
        sizes = [len(self.words), len(self.stems), *[f.size // DIM for f in self.filters], len(self.bias), len(self.out) // DIM]
        self.words, self.stems, *filters, self.bias, out, base = np.split(rows.astype(np.float32), np.cumsum(sizes))
        self.filters = [f.reshape(old.shape) for f, old in zip(filters, self.filters)]
        self.out, self.base = out.reshape(-1), base[0, 0]

    def embed(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([self.words[ids[:, 0]], self.words[ids[:, 1]], self.stems[ids[:, 2]]], 1)

    def responses(self, x: np.ndarray) -> np.ndarray:
        """Filter responses at each word that has room for the widest filter."""
        n = len(x) - CONTEXT
        return np.concatenate([sum(x[k:k + n] @ f[k] for k in range(len(f))) + b for f, b in zip(self.filters, self.bias)], 1)

    def scores(self, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
        if not len(first):
            return np.zeros(0)
        best = np.full((len(first), len(self.out)), -np.inf, np.float32)
        doc = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
        step = 1 << 14
        for i in range(0, len(ids) - CONTEXT, step):
            r = self.responses(self.embed(ids[i:i + step + CONTEXT]))
            d = doc[i:i + len(r)]
            # The last blank words of a text see the next text and are left out.
            keep = np.concatenate([doc[i + CONTEXT:i + CONTEXT + len(r)] == d])
            r, d = r[keep], d[keep]
            if len(d):
                at = np.flatnonzero(np.concatenate([[True], d[1:] != d[:-1]]))
                best[d[at]] = np.maximum(best[d[at]], np.maximum.reduceat(r, at))
        pooled = np.maximum(np.where(np.isfinite(best), best, 0), 0)
        return 1 / (1 + np.exp(-np.clip((pooled @ self.out + self.base).astype(float), -30, 30)))


def fit(bags: list[np.ndarray], labels: np.ndarray, passes: int = 8, least: int = 40_000, batch: int = 32, rate: float = 0.05,
        model: ConvolutionModel | None = None) -> ConvolutionModel:
    """Adagrad on the log loss, over ``passes`` passes and ``least`` documents at least.

    Each filter learns from the one place of a text where it responds most.
    Words of fewer than three texts are blank, and each pass blanks some others,
    so that a small sample teaches telling words and not single texts. A given
    ``model`` learns on from where it is.
    """
    spread = np.bincount(np.concatenate([np.unique(b[:, :2]) for b in bags]) + 1, minlength=WORD_ROWS + 1)
    bags = [np.where((spread[b[:, :1] + 1] >= 3) & (spread[b[:, 1:2] + 1] >= 3), b, -1) for b in bags]
    m = model or ConvolutionModel()
    r = np.random.default_rng(8)
    sums = m.sums

    def move(name: str, at, value: np.ndarray, g: np.ndarray) -> None:
        s = sums.setdefault(name, np.full(value.shape, 1e-3, np.float32))
        s[at] += g * g
        value[at] -= rate * g / np.sqrt(s[at])

    for _ in range(max(passes, -(-least // max(1, len(bags))))):
        order = r.permutation(len(bags))
        for i in range(0, len(order), batch):
            part = order[i:i + batch]
            g_filters, g_bias = [np.zeros_like(f) for f in m.filters], np.zeros_like(m.bias)
            g_out, g_base, rows, grads = np.zeros_like(m.out), 0.0, [], []
            for j in part:
                ids = np.where(r.random((len(bags[j]), 1)) < BLANKED, -1, bags[j])
                x = m.embed(ids)
                y = m.responses(x)
                if not len(y):
                    continue
                top = y.argmax(0)
                peak = np.maximum(y[top, np.arange(len(top))], 0)
                error = np.float32(1 / (1 + np.exp(-np.clip(peak @ m.out + m.base, -30, 30))) - labels[j]) / len(part)
                g_out += error * peak
                g_base += error
                d = error * m.out * (peak > 0)
                for k, f in enumerate(m.filters):
                    dk, tk = d[k * FILTERS:(k + 1) * FILTERS], top[k * FILTERS:(k + 1) * FILTERS]
                    g_bias[k] += dk
                    for w in range(len(f)):
                        g_filters[k][w] += x[tk + w].T * dk
                        rows.append(ids[tk + w])
                        grads.append((f[w] * dk).T)
            for k, f in enumerate(m.filters):
                move(f"f{k}", slice(None), f, g_filters[k])
            move("bias", slice(None), m.bias, g_bias)
            move("out", slice(None), m.out, g_out)
            m.base -= np.float32(rate * g_base)
            if rows:
                ids, g = np.concatenate(rows), np.concatenate(grads)
                for name, table, cols in (("words", m.words, (0, 1)), ("stems", m.stems, (2,))):
                    at = np.concatenate([ids[:, c] for c in cols])
                    gs = np.concatenate([g[:, c * DIM:(c + 1) * DIM] for c in cols])[at >= 0]
                    used, back = np.unique(at[at >= 0], return_inverse=True)
                    total = np.zeros((len(used), DIM), np.float32)
                    np.add.at(total, back, gs)
                    move(name, used, table, total)
    for name, table in (("words", m.words), ("stems", m.stems)):
        if name in sums:
            table[sums[name].max(1) <= np.float32(1e-3)] = 0  # never moved: nothing is known of these words
    return m


def learn_from_all(model: ConvolutionModel, known: DataFrame) -> ConvolutionModel:
    """``model`` after one more pass over all rows (``label``, ``text``) of ``known``.

    Each task learns on from the same model with its own rows. A parameter then moves by the
    mean of the tasks that moved it, weighted by their documents, so the result that is
    gathered is as large as the model, whatever the number of documents.
    """
    start = known.sparkSession.sparkContext.broadcast(model)
    values = [f"d{i}" for i in range(DIM)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m, n = copy.deepcopy(start.value), 0
        for b in batches:
            for i in range(0, len(b), LEARN_AT_ONCE):
                part = b.slice(i, LEARN_AT_ONCE)
                fit(texts_apart(part.column("text")), part.column("label").to_numpy(zero_copy_only=False).astype(float), passes=1, least=0, model=m)
                n += len(part)
        moved = m.parameters() - start.value.parameters()
        at = np.flatnonzero(moved.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(np.full(len(at), n)), *[pa.array(moved[at, i]) for i in range(DIM)]],
                                         ["parameter", "documents", *values])

    moves = known.select("label", "text").mapInArrow(learn, "parameter int, documents long, " + ", ".join(f"{v} float" for v in values))
    mean = moves.groupBy("parameter").agg(*[(F.sum(F.col(v) * F.col("documents")) / F.sum("documents")).alias(v) for v in values]).toArrow()
    rows = model.parameters().astype(float)
    rows[mean.column("parameter").to_numpy()] += np.stack([mean.column(v).to_numpy() for v in values], 1)
    learned = copy.deepcopy(model)
    learned.set_parameters(rows)
    return learned


def calibrate(scores: np.ndarray, labels: np.ndarray, fallback: float, counts: np.ndarray | None = None) -> float:
    """The score that best separates the labels, halfway between its neighbours; ``fallback`` below ten of one label.

    ``counts`` tells how many documents each pair of score and label stands for.
    """
    counts = np.ones(len(scores)) if counts is None else counts.astype(float)
    if min(counts[labels == 0].sum(), counts[labels == 1].sum()) < 10:
        return fallback
    order = np.argsort(scores, kind="stable")
    s, y, n = scores[order], labels[order], counts[order]
    wrong = np.concatenate([[0], np.cumsum(y * n)]) + np.concatenate([np.cumsum(((1 - y) * n)[::-1])[::-1], [0]])
    wrong[1:-1][s[1:] == s[:-1]] = np.inf  # no threshold parts equal scores
    edges = np.concatenate([[0], (s[1:] + s[:-1]) / 2, [1]])
    best = np.flatnonzero(wrong == wrong.min())
    return float(edges[best[np.argmin(abs(edges[best] - fallback))]])


def toxicity_scores(docs: DataFrame, labels: DataFrame, *, label: str = "toxic", doc_id: str = "doc_id", text: str = "text",
                    lang: str = "lang", first_per_label: int = 2500, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score``, ``threshold`` and ``toxic``, which replace older columns of these names.

    The score depends on the text alone. The filters learn from three quarters of all
    labelled documents: many times from the first ``first_per_label`` of each label, which
    gives all tasks one model to go on from, and then from every one of them. ``toxic``
    compares the score with the threshold of the document's language, calibrated on the other
    quarter; ``threshold`` serves languages that have too few. Held-out documents are
    never used. Null and empty texts get a score; without labels all scores are 0.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).cast("string").alias("lang"))
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1) & ~held_out("doc_id"))
    # Once stored, the labels' size is known: they go to the texts while they fit a broadcast.
    known = stored(known, "known-labels")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in texts_apart(texts)], pa.binary())

    first = training_documents(rows, known.where(~aside), "label", "doc_id", {0: first_per_label, 1: first_per_label})
    found = first.select(F.col("__label").alias("label"), features("text").alias("x")).toArrow()
    bags = [np.frombuffer(x, np.int32).reshape(-1, 3) for x in found.column("x").to_pylist()]
    model = fit(bags, np.array(found.column("label").to_pylist(), float)) if bags else None
    if model and known.where(~aside).groupBy("label").count().where(F.col("count") > first_per_label).count():
        # Only labelled texts move, so that every task learns from a mix of them, however the table is sorted.
        model = learn_from_all(model, rows.where(~held_out("doc_id") & ~aside).join(known, "doc_id").repartition("doc_id"))
    if model:
        model.sums = {}
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        m = shared.value
        parts = [m.scores(*tokens(texts.slice(i, TEXTS_AT_ONCE))) if m else np.zeros(min(TEXTS_AT_ONCE, len(texts) - i)) for i in range(0, len(texts), TEXTS_AT_ONCE)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    limits = {}
    if model:
        # Scores to four decimals: at most 20,002 rows for each language.
        scored = rows.where(~held_out("doc_id") & aside).select("doc_id", "lang", F.round(score("text"), 4).alias("score"))
        seen = scored.join(known, "doc_id").groupBy("lang", "score", "label").count().orderBy("score", "label").toPandas()
        limits = {str(k): calibrate(g["score"].to_numpy(), g["label"].to_numpy(), threshold, g["count"].to_numpy()) for k, g in seen.groupby("lang", dropna=False)}

    # One entry for each language of the labelled documents.
    limit = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.coalesce(F.col(lang).cast("string"), F.lit("None"))), F.lit(threshold)) if limits else F.lit(threshold)
    return docs.withColumn("score", score(F.col(text))).withColumn("threshold", limit).withColumn("toxic", F.col("score") >= F.col("threshold"))
