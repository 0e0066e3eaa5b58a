"""Passages that repeat across documents, found through compact windows of min-hashes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import discard, read_documents, stored

SHINGLE_WORDS = 5
PASSAGE_WORDS = 50
SIMILARITY = 0.8
#: Two texts that have 0.8 of each other's shingles agree on one hash with probability 0.67, and on one of 16 pairs of
#: hashes with 0.9999.
HASH_PAIRS = 16
#: Texts worked on at once in a task.
TEXTS_AT_ONCE = 500
#: Whether a code point is white space; the last entry stands for all higher ones.
SPACES = np.array([chr(c).isspace() for c in range(0x3002)])
WORD_MIXER = np.uint64(0x9E3779B97F4A7C15)
LETTER_MIXER = np.uint64(0xBF58476D1CE4E5B9)
#: Multiplying by one and then the other gives a 32-bit number back.
SCATTER = np.uint32(0x9E3779B1)
GATHER = np.uint32(pow(int(SCATTER), -1, 2**32))
MIXERS = np.random.default_rng(7).integers(1, 2**32, 2 * HASH_PAIRS, dtype=np.uint32) | np.uint32(1)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def word_places(codes: np.ndarray) -> np.ndarray:
    """Start and end of every word."""
    inside = ~SPACES[np.minimum(codes, len(SPACES) - 1)]
    return np.flatnonzero(np.diff(inside, prepend=False, append=False)).reshape(-1, 2)


def shingles(text: str) -> np.ndarray:
    """Hash of the lower-cased five words from each position on, combined from one hash per word.

    A word's hash is the sum of its letters' hashes, each mixed with its place in the word.
    """
    codes = code_points(text.lower())
    places = word_places(codes)
    if len(places) < SHINGLE_WORDS:
        return np.zeros(0, np.uint64)
    codes, places = codes[places[0, 0]:places[-1, 1]], places - places[0, 0]
    starts = places[:, 0]
    within = np.arange(len(codes)) - np.repeat(starts, np.diff(starts, append=len(codes)))
    letters = (codes.astype(np.uint64) + (within.astype(np.uint64) << np.uint64(21)) + np.uint64(1)) * WORD_MIXER
    letters ^= letters >> np.uint64(29)
    letters *= LETTER_MIXER
    letters ^= letters >> np.uint64(32)
    words = np.add.reduceat(letters, places.ravel()[:-1])[::2]
    out = words[:len(words) - SHINGLE_WORDS + 1]
    for k in range(1, SHINGLE_WORDS):
        out = (out ^ (out >> np.uint64(32))) * WORD_MIXER + words[k:k + len(out)]
    return out


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is one of ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    known = np.sort(known)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values along the last axis."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[..., :-span], values[..., span:]), 2 * span
    rest = width - span
    return np.minimum(values[..., :-rest], values[..., rest:]) if rest else values


def unbroken_run(least: int, similarity: float) -> tuple[int, int]:
    """Length of a run of common shingles that every near copy of ``least`` shingles keeps, and how often it fits in.

    An added or removed word breaks four shingles, so the share of shingles that
    may differ leaves only a few pieces.
    """
    common = math.ceil(similarity * least - 1e-9)
    pieces = (least - common) // (SHINGLE_WORDS - 1) + 1
    run = max(common // pieces, 1)
    return run, common - pieces * (run - 1)


def run_marks(docs: DataFrame, least: int, run: int) -> DataFrame:
    """``(mark, doc_id)``: the smallest of every ``run`` consecutive shingles, in texts as long as a passage."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                marks = [np.unique(sliding_minima(base, run)) if len(base) >= least else base[:0] for base in map(shingles, part["text"])]
                yield pd.DataFrame({"mark": np.concatenate(marks).view(np.int64), "doc_id": np.repeat(part["doc_id"].to_numpy(), [len(m) for m in marks])})

    return docs.mapInPandas(found, "mark long, doc_id long")


def promising_regions(base: np.ndarray, shared: np.ndarray, least: int, similarity: float) -> list[np.ndarray]:
    """The parts of a text's shingles in which a stretch of ``least`` has enough marks that other texts share."""
    run, needed = unbroken_run(least, similarity)
    if len(base) < least:
        return []
    held = np.r_[0, np.cumsum(among(sliding_minima(base, run), shared))]
    fits = least - run + 1
    starts = np.flatnonzero(held[fits:] - held[:-fits] >= needed)
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(starts) else []
    return [base[r[0]:r[-1] + least] for r in runs]


def compact_windows(values: np.ndarray, bounds: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Compact windows of the regions between ``bounds``: the first stretch that each one covers, and its minimum.

    The Cartesian trees of all regions grow together, one level at a time: the
    minimum of a part is its root and splits it in two. All stretches inside the
    part that hold the root share it as their minimum, and form one window.
    Parts shorter than ``least`` hold no stretch and are not split further. Of
    equal minima a scattered position comes first, so that texts that repeat
    themselves give no deep trees.
    """
    scattered = np.arange(len(values), dtype=np.uint32) * SCATTER
    placed = np.r_[(values.astype(np.uint64) << np.uint64(32)) | scattered, np.uint64(0)]
    left, right = bounds[:-1], bounds[1:]
    firsts, minima = [left[:0]], [values[:0]]
    while len(left):
        root = np.minimum.reduceat(placed, np.stack([left, right], 1).ravel())[::2]
        at = (root.astype(np.uint32) * GATHER).astype(np.int64)
        firsts.append(np.maximum(left, at - least + 1))
        minima.append((root >> np.uint64(32)).astype(np.uint32))
        left, right = np.concatenate([left, at + 1]), np.concatenate([at, right])
        long = np.flatnonzero(right - left >= least)
        # From the last part to the first, so that nothing between two parts is looked through.
        long = long[np.argsort(-left[long])]
        left, right = left[long], right[long]
    first, low = np.concatenate(firsts), np.concatenate(minima)
    order = np.argsort(first)
    return first[order], low[order]


def joined_windows(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interval join of two hashes' compact windows: where each overlap begins, and both minima in one number.

    The windows of either hash cover every stretch once, so an overlap begins
    wherever a window of either begins.
    """
    at = np.sort(np.concatenate([one[0], two[0]]), kind="stable")
    at = at[np.diff(at, prepend=-1) > 0]
    low = [w[1][np.searchsorted(w[0], at, "right") - 1].astype(np.int64) for w in (one, two)]
    return at, (low[0] << 32) | low[1]


def window_keys(regions: list[np.ndarray], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per pair of hashes, the region and the key of every overlap of their compact windows."""
    bounds = np.r_[0, np.cumsum([len(r) for r in regions], dtype=np.int64)]
    base = (np.concatenate(regions) >> np.uint64(32)).astype(np.uint32)

    def windows(k: int) -> tuple[np.ndarray, np.ndarray]:
        mixed = base * MIXERS[k]
        mixed ^= mixed >> np.uint32(15)
        return compact_windows(mixed * MIXERS[-1 - k], bounds, least)

    for k in range(0, 2 * HASH_PAIRS, 2):
        at, keys = joined_windows(windows(k), windows(k + 1))
        yield np.searchsorted(bounds, at, "right") - 1, keys


def keyed_windows(docs: DataFrame, least: int, similarity: float) -> DataFrame:
    """``(key, doc_id)`` of the promising regions of ``(doc_id, text, marks)``."""
    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[at:at + TEXTS_AT_ONCE]
                regions, owners = [], []
                for doc_id, text, marks in zip(part["doc_id"], part["text"], part["marks"]):
                    own = promising_regions(shingles(text), np.asarray(marks, np.int64).view(np.uint64), least, similarity)
                    regions += own
                    owners += [doc_id] * len(own)
                if regions:
                    ids = np.array(owners, np.int64)
                    for region, keys in window_keys(regions, least):
                        yield pd.DataFrame({"key": keys, "doc_id": ids[region]}).drop_duplicates()

    return docs.select("doc_id", "text", "marks").mapInPandas(found, "key long, doc_id long")


def held_by_several(rows: DataFrame, key: str) -> DataFrame:
    """``(key, source_id)``: the keys that more than one document has, with the smallest of these documents."""
    return rows.groupBy(key).agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id")).where("source_id < last_id").drop("last_id")


def dense_stretches(run: np.ndarray, least: int, similarity: float) -> list[tuple[int, int]]:
    """First and last position of the stretches of ``run`` that reach the length and the share of hits.

    ``run`` holds the ascending positions of hits. Stretches begin and end with
    a hit; those that overlap are joined.
    """
    # From hit a to hit b the share is reached where ends[b] is not below starts[a].
    starts = np.arange(len(run)) - similarity * run
    ends = starts + 1 - similarity
    highest = np.maximum.accumulate(ends[::-1])
    furthest = run[len(run) - 1 - np.searchsorted(highest, starts - 1e-9)]
    enough = furthest - run + 1 >= least
    first, last = run[enough], np.maximum.accumulate(furthest[enough])
    apart = np.flatnonzero(first[1:] > last[:-1])
    return list(zip(first[np.r_[0, apart + 1]], last[np.r_[apart, -1]])) if len(first) else []


def matching_spans(text: str, source: np.ndarray, passage_words: int, similarity: float) -> list[dict]:
    """Stretches of ``text`` of enough words whose shingles, by ``similarity``, are among those of ``source``."""
    hits = np.flatnonzero(among(shingles(text), source))
    out, least = [], passage_words - SHINGLE_WORDS + 1
    if len(hits) < similarity * least:
        return out
    places = word_places(code_points(text))
    # A changed word breaks five shingles, so hits belong together across gaps of up to two changes.
    for run in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * SHINGLE_WORDS + 1) + 1):
        for first, last in dense_stretches(run, least, similarity):
            out.append({"start": int(places[first, 0]), "end": int(places[last + SHINGLE_WORDS - 1, 1])})
    return out


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """``(doc_id, source_id, start, end)``: passages that an earlier document has too.

    Texts are first narrowed to the regions that share runs of shingles with
    another text. There, overlapping compact windows of two hashes give the
    keys. Documents with an equal key are tied to the smallest doc_id that has
    it, never to each other. A line that many documents have seldom decides both
    hashes. Every tied pair is verified on its whole texts. Offsets are code
    points, end exclusive. Rows without doc_id or text take no part; of rows
    that share a doc_id, the first text counts.
    """
    least = passage_words - SHINGLE_WORDS + 1
    whole = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    marks = stored(run_marks(whole, least, unbroken_run(least, similarity)[0]))
    several = stored(held_by_several(marks, "mark"))
    shared = marks.join(several, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    keys = stored(keyed_windows(whole.join(shared, "doc_id"), least, similarity))
    discard(marks, several)
    first = stored(held_by_several(keys, "key"))
    pairs = stored(keys.join(first, "key").where("doc_id > source_id").select("doc_id", "source_id").distinct())
    discard(keys, first)

    @F.pandas_udf("array<struct<start:int,end:int>>")
    def verified(text: pd.Series, source: pd.Series) -> pd.Series:
        # Many documents share a source, so each one is hashed once a batch.
        known = {s: shingles(s) for s in source.unique()}
        return pd.Series([matching_spans(a, known[b], passage_words, similarity) for a, b in zip(text, source)])

    sources = whole.select(F.col("doc_id").alias("source_id"), F.col("text").alias("source"))
    return (pairs.join(whole, "doc_id").join(sources, "source_id")
            .select("doc_id", "source_id", F.explode(verified("text", "source")).alias("p"))
            .select("doc_id", "source_id", "p.*").distinct())


def without_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``docs`` with the given passages cut from their texts; other columns and rows stay."""
    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for t, found in zip(text, spans):
            if t is not None and found is not None:
                parts, at = [], 0
                for s in sorted(found, key=lambda s: s["start"]):
                    parts.append(t[at:s["start"]] if s["start"] > at else "")
                    at = max(at, s["end"])
                t = "".join(parts) + t[at:]
            out.append(t)
        return pd.Series(out, dtype=object)

    cuts = passages.groupBy(F.col("doc_id").alias("cut_id")).agg(F.collect_set(F.struct("start", "end")).alias("cuts"))
    joined = docs.select(F.struct("*").alias("row")).join(cuts, F.col("row.doc_id") == F.col("cut_id"), "left")
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(cut("row.text", "cuts"))
    return joined.select(*(text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns))


def repeated_passage_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    return repeated_passages(read_documents(spark, data_dir))
