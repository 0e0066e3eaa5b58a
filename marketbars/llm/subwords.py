"""Subword encoding with merge-type sentencepiece vocabularies."""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

CACHED_CHUNKS = 500_000
#: Longer chunks are rare and are neither remembered nor merged by looking through all their pairs.
SHORT_CHUNK = 64
#: From this many new chunks on, merging them together in arrays is faster than one by one.
MANY_CHUNKS = 100
#: Chunks up to each of these lengths share arrays, so that few places in them stay empty.
WIDTHS = (7, 11, 19, SHORT_CHUNK)
#: Texts of about this many characters are encoded together, which bounds the memory for their chunks.
CHARACTERS_TOGETHER = 1_000_000
#: Symbol numbers of places that hold none, and of characters that are in no piece.
NOTHING, FOREIGN = 0, 1
NEVER = np.iinfo(np.int32).max
NO_PIECE = float("-inf")
SPACE = "▁"
#: No piece joins a letter to a following space mark, so merges never cross these chunks.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def cut(text: str) -> list[str]:
    """The chunks of a normalized text, and maybe empty ones."""
    if " " in text or 2 * SPACE in text:
        return CHUNK.findall(text)
    # Splitting at single marks is several times faster than the expression.
    return text.replace(SPACE, f" {SPACE}").split(" ")


class ChunkIds(dict):
    """Ids of short chunks as bytes of 32-bit integers, each merged once."""

    def __init__(self, encoder: MergeEncoder):
        super().__init__()
        self.encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        if len(chunk) > SHORT_CHUNK:
            return np.array(self.encoder.merge(chunk), np.int32).tobytes()
        ids = self[chunk] = np.array(self.encoder.merge_short(chunk), np.int32).tobytes()
        return ids

    def learn(self, chunks: set[str]) -> None:
        """Merge the new ones of many chunks together; a few are left until they are looked up."""
        if len(self) >= CACHED_CHUNKS:
            # The chunks met first are the common ones, so the newer half goes.
            older = list(islice(self.items(), CACHED_CHUNKS // 2))
            self.clear()
            self.update(older)
        new = sorted([c for c in chunks if c not in self], key=len)
        ends = [bisect_right(new, length, key=len) for length in (0, *WIDTHS)]
        for alike in (new[a:b] for a, b in zip(ends, ends[1:])):
            if len(alike) >= MANY_CHUNKS:
                self.update(zip(alike, self.encoder.merge_many(alike)))


class PairTable:
    """Pieces and their characters as numbered symbols, with the piece that each pair of symbols joins to."""

    def __init__(self, ids: dict[str, int], scores: dict[str, float]):
        symbols = dict(zip(dict.fromkeys(chain(chain.from_iterable(ids), ids)), range(FOREIGN + 1, NEVER)))
        self.count = len(symbols) + FOREIGN + 1
        self.ids = np.array([-1, -1, *(ids.get(s, -1) for s in symbols)], np.int32)
        self.characters = np.full(0x110000, FOREIGN, np.int32)
        for symbol, number in symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = number
        ranks = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [(symbols[p[:k]] * self.count + symbols[p[k:]], symbols[p], ranks[scores[p]])
                 for p in ids for k in range(1, len(p)) if p[:k] in symbols and p[k:] in symbols]
        keys, joined, order = np.array(pairs, np.int64).reshape(-1, 3).T
        self.keys = pd.Index(keys)
        # The last entry is the one of pairs that are no piece.
        self.joined, self.order = np.append(joined, NOTHING).astype(np.int32), np.append(order, NEVER).astype(np.int32)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(left.astype(np.int64) * self.count + right)


class MergeEncoder:
    """Encoder over the pieces and scores of a loaded sentencepiece processor."""

    def __init__(self, processor):
        self.processor = processor
        pieces = range(processor.get_piece_size())
        self.ids = {processor.id_to_piece(i): i for i in pieces
                    if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        self.scores = {p: processor.get_score(i) for p, i in self.ids.items()}
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.pairs = PairTable(self.ids, self.scores)
        self.decimals = np.array([f"{i}," for i in pieces], "S")
        self.cache = ChunkIds(self)

    def merge(self, chunk: str) -> tuple[int, ...]:
        """Join the best-scored adjacent pair, leftmost on ties, until no pair is a piece."""
        symbols: list[str] = list(chunk)
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols):
                pair = symbols[left] + symbols[right]
                if pair in self.scores:
                    heapq.heappush(agenda, (-self.scores[pair], left, right, pair))

        for i in range(len(symbols) - 1):
            propose(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue  # one side was merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            propose(before[left], left)
            propose(left, after[left])
        return self.symbol_ids(list(filter(None, symbols)))

    def merge_short(self, chunk: str) -> tuple[int, ...]:
        """As :meth:`merge`, by looking through all pairs each time, which is faster for the few pairs of a word."""
        symbols, score = list(chunk), self.scores.get
        pairs = [score(a + b, NO_PIECE) for a, b in zip(chunk, chunk[1:])]
        while pairs and (best := max(pairs)) > NO_PIECE:
            i = pairs.index(best)
            symbols[i] += symbols.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = score(symbols[i - 1] + symbols[i], NO_PIECE)
            if i < len(pairs):
                pairs[i] = score(symbols[i] + symbols[i + 1], NO_PIECE)
        return self.symbol_ids(symbols)

    def merge_many(self, chunks: list[str]) -> list[bytes]:
        """As :meth:`merge` for each short chunk, with one pair of every chunk joined at a time."""
        lengths = np.fromiter(map(len, chunks), np.int64, len(chunks))
        # One row a chunk, and at least one empty place after each. Places are counted through all rows.
        width = int(lengths.max()) + 1
        points = np.array(chunks, f"<U{width}").view("<u4")
        symbols = self.pairs.characters[points]
        symbols.reshape(-1, width)[np.arange(width) >= lengths[:, None]] = NOTHING
        after, before = np.arange(1, len(points) + 1), np.arange(-1, len(points) - 1)
        order, joined = np.full(len(points), NEVER, np.int32), np.zeros(len(points), np.int32)

        def propose(left: np.ndarray, right: np.ndarray) -> None:
            found = self.pairs.find(symbols[left], symbols[right])
            order[left], joined[left] = self.pairs.order[found], self.pairs.joined[found]

        left = np.flatnonzero((symbols[:-1] > FOREIGN) & (symbols[1:] > FOREIGN))
        propose(left, left + 1)
        rows = np.arange(len(chunks))
        while len(rows):
            left = order.reshape(-1, width)[rows].argmin(axis=1) + rows * width
            some = order[left] < NEVER
            rows, left = rows[some], left[some]
            right = after[left]
            following = after[right]
            symbols[left], symbols[right], order[right] = joined[left], NOTHING, NEVER
            after[left], before[following] = following, left
            # The place before a row is the last one of another, which is empty.
            propose(before[left], left)
            propose(left, following)

        held = symbols != NOTHING
        ids = self.pairs.ids[symbols[held]]
        spelled = points[held][ids < 0].tobytes().decode("utf-32-le")
        sizes = np.ones(len(ids), np.int64)
        sizes[ids < 0] = [len(c.encode()) for c in spelled]
        ends = np.append(0, sizes.cumsum())[held.reshape(-1, width).sum(axis=1).cumsum()] * 4
        ids = np.repeat(ids, sizes)
        ids[ids < 0] = np.array(self.bytes, np.int32)[np.frombuffer(spelled.encode(), np.uint8)]
        flat, ends = ids.tobytes(), ends.tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def symbol_ids(self, symbols: list[str]) -> tuple[int, ...]:
        """The piece of every symbol, or its bytes if it is none."""
        try:
            return tuple([self.ids[s] for s in symbols])
        except KeyError:
            return tuple(chain.from_iterable([self.ids[s]] if s in self.ids else [self.bytes[b] for b in s.encode("utf-8")] for s in symbols))

    def encode(self, text: str) -> list[int]:
        return next(self.encode_many([text])).tolist()

    def encode_many(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text; chunks that are new in any of them are merged together."""
        chunks = [cut(self.processor.normalize(text)) for text in texts]
        self.cache.learn(set().union(*chunks))
        for found in chunks:
            yield np.frombuffer(b"".join(map(self.cache.__getitem__, found)), np.int32)

    def decimal(self, ids: np.ndarray) -> bytes:
        """The ids in decimal digits, joined by commas."""
        return self.decimals[ids].tobytes().translate(None, b"\0")[:-1]


@lru_cache(maxsize=2)
def encoder(model_file: str) -> MergeEncoder:
    """One encoder per worker process and file, so that later tasks know the chunks of earlier ones."""
    import sentencepiece
    return MergeEncoder(sentencepiece.SentencePieceProcessor(model_file=model_file))


def encoded(docs: DataFrame, model_file: str) -> DataFrame:
    """Ids' count and digest, and the digest of the decoded text, for every row; null text is empty.

    Each Arrow batch is encoded by the library too; a difference fails the job.
    """
    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        merges = encoder(model_file)
        processor = merges.processor
        for batch in batches:
            rows = []
            for _, together in batch.groupby(batch.str.len().cumsum() // CHARACTERS_TOGETHER):
                for text, ids in zip(together, merges.encode_many(together)):
                    if not np.array_equal(ids, processor.EncodeAsNumpy(text)):
                        raise ValueError(f"encoding differs from the library's for {text[:80]!r}")
                    rows.append((len(ids), hashlib.sha256(merges.decimal(ids)).hexdigest(),
                                 hashlib.sha256(processor.decode(ids).encode()).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return texts(docs).select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def subword_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subword encoding of every document."""
    return encoded(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
