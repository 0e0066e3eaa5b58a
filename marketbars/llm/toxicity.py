"""Toxicity from a bidirectional gated recurrent network with attention over windows of words."""

from __future__ import annotations

import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from marketbars.llm.common import read_documents
from marketbars.llm.quality import labelled_sample, scored

WINDOW, STRIDE = 32, 16
HIDDEN = 8
EPOCHS = 20
FOLDS = 4
#: Lengths of the character n-grams; the longer ones catch word stems.
GRAMS = (3, 5, 7)
CACHED_WORDS = 300_000
#: Words and n-grams are counted by checksum, in tables of this size.
BUCKETS = 1 << 21
EDGES = ".,;:!?*#$%&|()\"'"


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def bucket(item: str) -> int:
    return zlib.crc32(item.encode("utf-8", "surrogatepass")) % BUCKETS


def grams(word: str) -> list[int]:
    padded = f"<{word}>"
    return [bucket(padded[i:i + n]) for n in GRAMS for i in range(len(padded) - n + 1)]


def letter_checksums(n: int) -> np.ndarray:
    """What each byte at each of ``n`` places adds to a checksum: those of all places, joined by xor, give the whole one."""
    blank = zlib.crc32(bytes(n))
    out = np.array([[zlib.crc32(bytes(k) + bytes([b]) + bytes(n - k - 1)) ^ blank for b in range(256)] for k in range(n)], np.uint32)
    out[0] ^= np.uint32(blank)
    return out


LETTER_CHECKSUMS = [letter_checksums(n) for n in GRAMS]


def ascii_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of many ASCII words at once, as :func:`grams` gives them, and the number of each one's word."""
    letters = np.frombuffer("".join([f"<{w}>" for w in words]).encode(), np.uint8)
    sizes = np.array([len(w) + 2 for w in words], np.int64)
    owner = np.repeat(np.arange(len(words)), sizes)
    rest = np.cumsum(sizes)[owner] - np.arange(len(letters))
    found, owners = [], []
    for tables in LETTER_CHECKSUMS:
        at = np.flatnonzero(rest >= len(tables))
        total = tables[0][letters[at]]
        for k in range(1, len(tables)):
            total ^= tables[k][letters[at + k]]
        found.append(total % np.uint32(BUCKETS))
        owners.append(owner[at])
    return np.concatenate(found), np.concatenate(owners)


def evidence(counts: np.ndarray, toxic: float) -> np.ndarray:
    """Log-odds of standing in a toxic document, against those of any document, from ``counts`` of clean and toxic ones.

    Three documents of the usual mix are added to every count, so rare items say
    little; those in fewer than three documents say nothing.
    """
    clean, bad = counts.astype(np.float32)
    odds = np.log((bad + 3 * toxic) / (clean + 3 * (1 - toxic)) * (1 - toxic) / toxic)
    return np.where(clean + bad >= 3, odds, 0).astype(np.float32)


def document_counts(texts: list[str], labels: np.ndarray) -> np.ndarray:
    """Documents by ``[table, fold, label, bucket]`` that have a word (table 0) or n-gram (table 1); one text is held at a time."""
    counts = np.zeros((2, FOLDS, 2, BUCKETS), np.uint16)
    for i, (text, label) in enumerate(zip(texts, labels)):
        words = {w.strip(EDGES) for w in text.lower().split()}
        counts[0, i % FOLDS, label, list({bucket(w) for w in words})] += 1
        counts[1, i % FOLDS, label, list({g for w in words for g in grams(w)})] += 1
    return counts


@dataclass
class Network:
    """Input tables and weights; ``weights`` holds two GRU directions, attention and output."""

    words: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    grams: np.ndarray = field(default_factory=lambda: np.zeros(BUCKETS, np.float32))
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    cache: dict[str, bytes] = field(default_factory=dict)

    def learn_inputs(self, words: list[str]) -> None:
        """Remember the inputs of new words: own evidence, and the strongest and mean evidence of the character n-grams."""
        keys = [w.lower().strip(EDGES) for w in words]
        plain = [k if k.isascii() else "" for k in keys]
        found, owner = ascii_grams(plain)
        others = [(g, i) for i, k in enumerate(keys) if not k.isascii() for g in grams(k)]
        if others:
            more = np.array(others)
            found, owner = np.concatenate([found, more[:, 0]]), np.concatenate([owner, more[:, 1]])
        values, count = self.grams[found], np.bincount(owner, minlength=len(keys))
        strongest = np.where(count > 0, -np.inf, 0)
        np.maximum.at(strongest, owner, values)
        own = self.words[[bucket(k) for k in keys]]
        mean = np.bincount(owner, values, len(keys)) / np.maximum(count, 1)
        rows = np.stack([own, strongest, mean, own != 0, np.ones(len(keys))], axis=1).astype(np.float32).tobytes()
        self.cache.update(zip(words, [rows[i:i + 20] for i in range(0, len(rows), 20)]))

    def windows(self, text: str) -> np.ndarray:
        """All overlapping windows of a text, the last one padded with zeros; one window at least."""
        words = text.split()
        if len(self.cache) >= CACHED_WORDS:
            self.cache.clear()
        new = set(words).difference(self.cache)
        if new:
            self.learn_inputs(list(new))
        rows = np.frombuffer(b"".join(map(self.cache.__getitem__, words)), np.float32).reshape(-1, 5)
        count = max(-(-(len(rows) - WINDOW) // STRIDE), 0) + 1
        padded = np.zeros(((count - 1) * STRIDE + WINDOW, 5), np.float32)
        padded[:len(rows)] = rows
        return np.lib.stride_tricks.sliding_window_view(padded, WINDOW, axis=0)[::STRIDE].transpose(0, 2, 1)

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, dict]:
        """Log-odds of every window ``(window, word, input)``, and what the gradient needs."""
        w, trace, states = self.weights, {}, []
        for d, order in (("f", range(x.shape[1])), ("b", range(x.shape[1] - 1, -1, -1))):
            h, steps, out = np.zeros((len(x), HIDDEN), x.dtype), [], np.empty((*x.shape[:2], HIDDEN), x.dtype)
            projected = x @ w["x" + d] + w["c" + d]
            for t in order:
                gates = sigmoid(projected[:, t, :2 * HIDDEN] + h @ w["h" + d][:, :2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                n = np.tanh(projected[:, t, 2 * HIDDEN:] + (r * h) @ w["h" + d][:, 2 * HIDDEN:])
                steps.append((t, h, z, r, n))
                h = (1 - z) * h + z * n
                out[:, t] = h
            trace[d] = steps
            states.append(out)
        joined = np.concatenate(states, axis=2)
        attention = np.exp(np.clip(joined @ w["a"], -30, 30))
        attention /= attention.sum(axis=1, keepdims=True)
        pooled = (joined * attention[..., None]).sum(axis=1)
        trace.update(joined=joined, attention=attention, pooled=pooled)
        return pooled @ w["o"] + w["bias"][0], trace

    def gradient(self, x: np.ndarray, trace: dict, error: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weights for ``error``, the loss gradient at each window's log-odds."""
        w, joined, attention = self.weights, trace["joined"], trace["attention"]
        pooled = error[:, None] * w["o"]
        inner = (joined * pooled[:, None, :]).sum(axis=2)
        weight = attention * (inner - (attention * inner).sum(axis=1, keepdims=True))
        grad = {"o": error @ trace["pooled"], "bias": np.array([error.sum()]), "a": np.einsum("nt,nth->h", weight, joined)}
        back = attention[..., None] * pooled[:, None, :] + weight[..., None] * w["a"]
        for k, d in enumerate("fb"):
            u = w["h" + d]
            gx, gh, gc, carried = np.zeros_like(w["x" + d]), np.zeros_like(u), np.zeros_like(w["c" + d]), 0.0
            for t, h, z, r, n in reversed(trace[d]):
                up = back[:, t, k * HIDDEN:(k + 1) * HIDDEN] + carried
                dn = up * z * (1 - n * n)
                reset = dn @ u[:, 2 * HIDDEN:].T
                gates = np.concatenate([up * (n - h) * z * (1 - z), reset * h * r * (1 - r)], axis=1)
                carried = up * (1 - z) + reset * r + gates @ u[:, :2 * HIDDEN].T
                gh[:, :2 * HIDDEN] += h.T @ gates
                gh[:, 2 * HIDDEN:] += (r * h).T @ dn
                both = np.concatenate([gates, dn], axis=1)
                gx += x[:, t].T @ both
                gc += both.sum(axis=0)
            grad.update({"x" + d: gx, "h" + d: gh, "c" + d: gc})
        return grad

    def score(self, texts: list[str]) -> np.ndarray:
        """Highest window score of each text."""
        out = []
        for at in range(0, len(texts), 32):
            parts = [self.windows(t) for t in texts[at:at + 32]]
            flat = np.concatenate(parts)
            odds = np.concatenate([self.forward(flat[i:i + 4096])[0] for i in range(0, len(flat), 4096)])
            out.append(np.maximum.reduceat(odds, np.cumsum([0] + [len(p) for p in parts[:-1]])))
        return sigmoid(np.concatenate(out).astype(float)) if out else np.zeros(0)


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> Network:
    """Train on document labels: each epoch learns from the highest-scoring window of every document."""
    rng, y = np.random.default_rng(3), np.array(labels, int)
    toxic = (y.sum() + 1) / (len(y) + 2)
    counts = document_counts(texts, y)
    model = Network(*(evidence(c.sum(axis=0), toxic) for c in counts))
    shapes = {"a": (2 * HIDDEN,), "o": (2 * HIDDEN,), "bias": (1,)}
    for d in "fb":
        shapes |= {"x" + d: (5, 3 * HIDDEN), "h" + d: (HIDDEN, 3 * HIDDEN), "c" + d: (3 * HIDDEN,)}
    model.weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    if not len(y):
        return model
    # Documents are read with the evidence of the other folds, as unseen ones will be.
    parts: list[np.ndarray] = [np.zeros(0)] * len(y)
    for f in range(FOLDS):
        reader = Network(*(evidence(np.delete(c, f, axis=0).sum(axis=0), toxic) for c in counts))
        for i in range(f, len(y), FOLDS):
            parts[i] = reader.windows(texts[i])
    # Before the network has learnt anything, the window with the strongest word stands for its document.
    chosen = np.stack([p[p[:, :, 0].max(axis=1).argmax()] for p in parts])
    moments = {k: [0.0, 0.0] for k in shapes}
    step = 0
    for epoch in range(epochs):
        if epoch and epoch % 10 == 0:
            chosen = np.stack([p[model.forward(p)[0].argmax()] for p in parts])
        for batch in np.array_split(rng.permutation(len(y)), -(-len(y) // 64)):
            step += 1
            odds, trace = model.forward(chosen[batch])
            grads = model.gradient(chosen[batch], trace, ((sigmoid(odds) - y[batch]) / len(batch)).astype(np.float32))
            for k, g in grads.items():
                m = moments[k]
                m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
                model.weights[k] -= (0.01 * (m[0] / (1 - 0.9 ** step)) / (np.sqrt(m[1] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    model.cache.clear()
    return model


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on labelled documents outside the held-out fifth."""
    sample = labelled_sample(docs, labels, "toxic", 5, 0)
    return fit(sample["text"].to_list(), sample["y"].to_list())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document."""
    docs = read_documents(spark, data_dir)
    return scored(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), 5, 0)
