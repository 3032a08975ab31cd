"""Text quality by attention-based multiple-instance learning over passages."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starweave.llm.common import ragged, text_bytes, training_documents

PASSAGE_BYTES = 512
PASSAGES_AT_ONCE = 1024
HIDDEN, ATTENTION = 24, 12
# Each byte belongs to the first class that lists it; letters outside ASCII are the last class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\v\f\r", b".", b",;:", b"!?", b"|", b"#*$%&@~^_+=", b"()[]{}<>\"'`/\\-"]
KIND = np.full(256, len(CLASSES), np.int64)
KIND[128:] = len(CLASSES) + 1
for _n, _c in enumerate(CLASSES):
    KIND[np.frombuffer(_c, np.uint8)] = _n
N_KINDS = len(CLASSES) + 2
N_FEATURES = N_KINDS + 4
SIGNS = np.random.default_rng(5).integers(1, 2**62, 256).astype(np.uint64)


def _describe(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Features of passages that lie end to end: shares of byte classes, repeated characters and words, words, length."""
    sizes = np.diff(np.append(starts, len(data)))
    n = len(starts)
    out = np.zeros((n, N_FEATURES), np.float32)
    if not len(data):
        return out
    at = np.repeat(np.arange(n), sizes)
    kind = KIND[data]
    out[:, :N_KINDS] = np.bincount(at * N_KINDS + kind, minlength=n * N_KINDS).reshape(n, N_KINDS)
    same = np.flatnonzero((data[1:] == data[:-1]) & (kind[1:] != 3)) + 1
    out[:, N_KINDS] = np.bincount(at[same], minlength=n)
    space = (kind == 3) | (kind == 4)
    words = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    if len(words):
        signs = np.add.reduceat(np.where(space, np.uint64(0), SIGNS[data]), words)
        again = np.flatnonzero(signs[1:] == signs[:-1]) + 1
        out[:, N_KINDS + 1] = np.bincount(at[words[again]], minlength=n) * 5
        out[:, N_KINDS + 2] = np.bincount(at[words], minlength=n)
    out /= np.maximum(sizes, 1)[:, None]
    out[:, N_KINDS + 3] = np.log1p(sizes) / 8
    return out


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages of whole texts, and each text's first row. An empty text is one empty passage."""
    data, offsets = text_bytes(texts)
    counts = np.maximum(1, -(-np.diff(offsets) // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    starts = np.repeat(offsets[:-1], counts) + PASSAGE_BYTES * ragged(np.zeros(len(counts), np.int64), counts)
    ends = np.append(starts[1:], len(data))
    parts = [_describe(data[starts[i]:ends[min(i + PASSAGES_AT_ONCE, len(starts)) - 1]], starts[i:i + PASSAGES_AT_ONCE] - starts[i])
             for i in range(0, len(starts), PASSAGES_AT_ONCE)]
    return np.concatenate(parts) if parts else np.zeros((0, N_FEATURES), np.float32), first


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Gated attention over encoded passages; all weights are small arrays."""

    def __init__(self, features: np.ndarray, seed: int = 3):
        r = np.random.default_rng(seed)
        f = features.shape[1]
        self.mean, self.scale = features.mean(0), features.std(0) + 1e-3
        self.w = {"E": r.normal(0, f**-0.5, (f, HIDDEN)), "e": np.zeros(HIDDEN), "V": r.normal(0, 0.2, (HIDDEN, ATTENTION)),
                  "U": r.normal(0, 0.2, (HIDDEN, ATTENTION)), "a": r.normal(0, 0.2, ATTENTION), "o": r.normal(0, 0.2, HIDDEN), "b": np.zeros(1)}

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict:
        w, doc = self.w, np.repeat(np.arange(len(first)), np.diff(np.append(first, len(x))))
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        h = np.tanh(x @ w["E"] + w["e"])
        t, g = np.tanh(h @ w["V"]), _sigmoid(h @ w["U"])
        a = (t * g) @ w["a"]
        p = np.exp(a - np.maximum.reduceat(a, first)[doc])
        p /= np.add.reduceat(p, first)[doc]
        z = np.add.reduceat(p[:, None] * h, first)
        return {"x": x, "doc": doc, "h": h, "t": t, "g": g, "p": p, "z": z, "y": _sigmoid(z @ w["o"] + w["b"])}

    def gradients(self, s: dict, error: np.ndarray) -> dict:
        w, doc, h, p = self.w, s["doc"], s["h"], s["p"]
        dz = error[:, None] * w["o"]
        dp = (dz[doc] * h).sum(1)
        da = p * (dp - np.bincount(doc, p * dp, len(error))[doc])
        dt, dg = da[:, None] * w["a"] * s["g"] * (1 - s["t"]**2), da[:, None] * w["a"] * s["t"] * s["g"] * (1 - s["g"])
        dh = (p[:, None] * dz[doc] + dt @ w["V"].T + dg @ w["U"].T) * (1 - h**2)
        return {"E": s["x"].T @ dh, "e": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "a": (s["t"] * s["g"]).T @ da, "o": s["z"].T @ error, "b": error.sum(keepdims=True)}


def fit(bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, batch: int = 128, rate: float = 0.01) -> AttentionModel:
    """Adam on the log loss of whole documents; only documents carry labels, the attention finds the telling passages."""
    model = AttentionModel(np.concatenate(bags))
    r, m, v, step = np.random.default_rng(7), {}, {}, 0
    for epoch in range(epochs):
        order = r.permutation(len(bags))
        for i in range(0, len(order), batch):
            part = order[i:i + batch]
            sizes = np.array([len(bags[j]) for j in part])
            s = model.forward(np.concatenate([bags[j] for j in part]), np.cumsum(sizes) - sizes)
            step += 1
            for k, g in model.gradients(s, (s["y"] - labels[part]) / len(part)).items():
                g = g + 1e-5 * model.w[k]
                m[k] = 0.9 * m.get(k, 0) + 0.1 * g
                v[k] = 0.999 * v.get(k, 0) + 0.001 * g * g
                model.w[k] = model.w[k] - rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.999**step)) + 1e-8)
    return model


def quality_scores(docs: DataFrame, labels: DataFrame, *, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
                   most_per_label: int = 3000) -> DataFrame:
    """``docs`` with ``score``: how likely each whole text is labelled 1.

    The model learns from at most ``most_per_label`` documents of each label,
    never from held-out ones. Texts are cut into passages of 512 bytes; null and
    empty texts are one empty passage and get a score too. Without any label
    every score is 0.5. Repeated rows score alike; an older column ``score`` is replaced.
    """
    known = labels.select(F.col(doc_id).alias("doc_id"), F.col(label).alias("label"))

    @F.arrow_udf("binary")
    def features(texts: pa.Array) -> pa.Array:
        x, first = passages(texts)
        return pa.array([x[i:j].astype("<f4").tobytes() for i, j in zip(first, np.append(first[1:], len(x)))], pa.binary())

    sample = training_documents(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), known, "label", "doc_id",
                                {0: most_per_label, 1: most_per_label})
    found = sample.select("__label", features("text").alias("x")).toArrow()
    bags = [np.frombuffer(x, "<f4").reshape(-1, N_FEATURES) for x in found.column("x").to_pylist()]
    model = fit(bags, np.array(found.column("__label").to_pylist(), float)) if bags else None

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.forward(*passages(texts))["y"] if model and len(texts) else np.full(len(texts), 0.5), pa.float64())

    return docs.withColumn("score", score(F.col(text)))
