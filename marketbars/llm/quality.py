"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

TRAINING_DOCUMENTS = 6000
EPOCHS = 60
WORD = re.compile(r"\w+")


def line_features(line: str, seen: set[int]) -> list[float]:
    """Shape of one line: case, symbols, repetition, word and line length, and whether it came before."""
    size, words = max(len(line), 1), line.split()
    count = max(len(words), 1)
    letters = sum(map(len, WORD.findall(line)))
    key = hash(line)
    repeated = key in seen
    seen.add(key)
    return [1.0, sum(map(str.isupper, words)) / count, 1 - (letters + line.count(" ")) / size, 1 - len(set(words)) / count,
            sum(a == b for a, b in zip(words, words[1:])) / count, min(size / count, 30) / 10, min(np.log1p(size), 10) / 5,
            float(line.rstrip()[-1:] in ".!?"), float(repeated), float(bool(re.search(r"https?:|www\.|[|<>{}]", line))),
            sum(map(line.count, "0123456789")) / size]


def document_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, and the lines' lengths; one line at least."""
    seen: set[int] = set()
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    own = np.array([line_features(line, seen) for line in lines])
    edge = np.zeros((1, own.shape[1]))
    return (np.hstack([own, np.vstack([edge, own[:-1]]), np.vstack([own[1:], edge])]),
            np.array([max(len(line), 1) for line in lines], float))


def marginals(emissions: list[np.ndarray], transitions: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Forward-backward over many chains at once: P(state) per line, and summed transition marginals.

    Chains are processed longest first, so each step touches only those still running.
    """
    order = sorted(range(len(emissions)), key=lambda i: -len(emissions[i]))
    sizes = np.array([len(emissions[i]) for i in order])
    live = [int(np.searchsorted(-sizes, -t, side="left")) for t in range(sizes[0])]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    flat = np.concatenate([emissions[i] for i in order])
    flat = np.exp(flat - flat.max(axis=1, keepdims=True))
    forward, backward, step = np.empty_like(flat), np.ones_like(flat), np.exp(transitions)
    for t, n in enumerate(live):
        at = starts[:n] + t
        a = flat[at] * (forward[at - 1] @ step if t else 1.0)
        forward[at] = a / a.sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in range(len(live) - 1, 0, -1):
        at = starts[:live[t]] + t
        ahead = flat[at] * backward[at]
        b = ahead @ step.T
        backward[at - 1] = b / b.sum(axis=1, keepdims=True)
        joint = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    state = forward * backward
    state /= state.sum(axis=1, keepdims=True)
    found: list[np.ndarray] = [state[:0]] * len(order)
    for i, s, n in zip(order, starts, sizes):
        found[i] = state[s:s + n]
    return found, pairs


@dataclass
class LineModel:
    """Weights of the field, and the logistic curve from good share to document score."""

    weights: np.ndarray
    transitions: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    def good_share(self, features: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Length-weighted mean probability that a line is good, as log-odds."""
        state, _ = marginals([x @ self.weights for x, _ in features], self.transitions)
        share = np.array([np.average(p[:, 1], weights=size) for p, (_, size) in zip(state, features)])
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return np.log(share / (1 - share))

    def score(self, texts: list[str]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        return 1 / (1 + np.exp(-self.slope * self.good_share([document_features(t) for t in texts]) - self.offset))


def fit(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> LineModel:
    """Train on documents whose lines all take the document's label (likelihood gradient, Adam)."""
    if not texts:
        return LineModel(np.zeros((33, 2)), np.zeros((2, 2)))
    features, y = [document_features(t) for t in texts], np.array(labels)
    flat, sizes = np.concatenate([x for x, _ in features]), [len(x) for x, _ in features]
    # Both classes, and long and short documents, weigh the same.
    balance = len(y) / (2 * np.maximum(np.bincount(y, minlength=2), 1))
    weight = np.repeat(balance[y] / np.array(sizes), sizes)[:, None]
    truth = np.eye(2)[np.repeat(y, sizes)]
    kept = np.zeros((2, 2))
    np.add.at(kept, (y, y), np.array(sizes) - 1)
    model = LineModel(np.zeros((flat.shape[1], 2)), np.zeros((2, 2)))
    params, moments = [model.weights, model.transitions], [[0.0, 0.0], [0.0, 0.0]]
    for epoch in range(1, epochs + 1):
        state, pairs = marginals([x @ model.weights for x, _ in features], model.transitions)
        grads = [flat.T @ (weight * (truth - np.concatenate(state))) / len(y) - 1e-4 * model.weights,
                 (kept - pairs) / max(kept.sum(), 1) - 0.05 * model.transitions]
        for p, g, m in zip(params, grads, moments):
            m[0], m[1] = 0.9 * m[0] + 0.1 * g, 0.99 * m[1] + 0.01 * g * g
            p += 0.1 * (m[0] / (1 - 0.9 ** epoch)) / (np.sqrt(m[1] / (1 - 0.99 ** epoch)) + 1e-8)
    share = model.good_share(features)
    curve = np.array([1.0, 0.0])
    inputs = np.stack([share, np.ones_like(share)], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(inputs @ curve, -30, 30)))
        hessian = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.01 * np.eye(2)
        curve += np.clip(np.linalg.solve(hessian, inputs.T @ (y - p) - 0.01 * curve), -1, 1)
    model.slope, model.offset = map(float, curve)
    return model


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int,
                    limit: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """At most ``limit`` labelled documents outside the held-out fold, chosen by a hash of their id."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("y"))
    known = known.where(fold(folds) != held).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    sample = texts(docs).join(known, "doc_id").groupBy("doc_id").agg(F.min("text").alias("text"), F.first("y").alias("y"))
    return sample.toPandas().sort_values("doc_id")


def fold(folds: int):
    return F.crc32(F.col("doc_id").cast("string")) % folds


def train(docs: DataFrame, labels: DataFrame) -> LineModel:
    """Fit on labelled documents outside the held-out third."""
    sample = labelled_sample(docs, labels, "quality", 3, 1)
    return fit(sample["text"].to_list(), sample["y"].to_list())


def scorer(model):
    """Column function that scores every whole text in blocks; null counts as empty."""
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            whole = batch.fillna("").to_list()
            yield pd.Series(np.concatenate([model.score(whole[i:i + 256]) for i in range(0, len(whole), 256)] or [np.zeros(0)]))

    return score


def scored(docs: DataFrame, model, folds: int, held: int) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``."""
    found = texts(docs).select("doc_id", F.coalesce(fold(folds) == held, F.lit(False)).alias("held_out"), scorer(model)("text").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document."""
    docs = read_documents(spark, data_dir)
    return scored(docs, train(docs, spark.read.parquet(f"{data_dir}/labels.parquet")), 3, 1)
