"""Byte-pair encoding with word-end vocabularies, over an index of pair positions."""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

CACHED_WORDS = 1_000_000
CACHED_LENGTH = 80
SLICE_CHARS = 2_000_000
#: In texts of these characters, which composition leaves as they are, lower-casing and this pattern give the words.
PLAIN = re.compile("[\x00-\u024f\u2010-\u2027]*")
LETTERS, NUMBERS, SPACES = "a-zªµºß-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
WORD = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")
#: Other texts are normalized and split by the library, in chunks that no word crosses.
CHUNK = re.compile("[^ \n\t]+")
#: How byte-level vocabularies write a byte: as itself if it is printable, the others in order from 256 on.
PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = {b: chr(b) for b in PRINTED} | {b: chr(256 + k) for k, b in enumerate(sorted({*range(256)} - {*PRINTED}))}
GONE, WORD_END = -2, -1


class PairEncoder:
    """Encoder of a tokenizer file whose model is BPE with an end-of-word suffix.

    Normalization and the split into words are the file's own. The merges run
    here: all new words of a slice of texts are laid out in one row of symbols,
    an index maps each pair to its positions, and ranks are applied in ascending
    order, each to all its positions at once.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, self.suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        self.vocab = vocab
        self.rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.ranks = {a << 32 | b: rank for rank, (a, b, _) in enumerate(self.rules)}
        self.pairs = np.array(sorted(self.ranks), np.int64)
        self.pair_ranks = np.array([self.ranks[int(p)] for p in self.pairs], np.int64)
        self.starts = {c: vocab[c] for c in BYTES.values() if c in vocab}
        self.ends = {c: vocab[c + self.suffix] for c in BYTES.values() if c + self.suffix in vocab}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.marks = re.compile("|".join(map(re.escape, self.added))) if self.added else None
        self.tokens = [""] * (max([*vocab.values(), *self.added.values()]) + 1)
        for token, i in [*vocab.items(), *self.added.items()]:
            self.tokens[i] = token
        self.known: dict[str, bytes] = {t: i.to_bytes(4, "little") for t, i in self.added.items()}

    def ranked(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair of neighbours, -1 where the vocabulary doesn't join them."""
        pair = np.where((first < 0) | (second < 0), -1, first << 32 | second)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        symbols: list[int] = []
        for word in words:
            symbols.extend(map(self.starts.get, word[:-1]))
            symbols.append(self.ends.get(word[-1]))
            symbols.append(WORD_END)
        row = np.array([s for s in symbols if s is not None] if None in symbols else symbols, np.int64)
        symbols = row.tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))
        rank_of, positions = self.ranked(row[:-1], row[1:]), {}
        order = np.argsort(rank_of, kind="stable")
        order = order[np.searchsorted(rank_of[order], 0):]
        for at in np.split(order, np.flatnonzero(np.diff(rank_of[order])) + 1) if len(order) else []:
            positions[int(rank_of[at[0]])] = at.tolist()
        active, ranks = sorted(positions), self.ranks
        while active:
            # A merged symbol only takes part in later ranks, so no rank comes back.
            rank = heapq.heappop(active)
            first, second, joined = self.rules[rank]
            for i in sorted(positions.pop(rank)):
                j = after[i]
                if symbols[i] != first or symbols[j] != second:
                    continue  # a merge to the left has taken one of them
                symbols[i], symbols[j] = joined, GONE
                after[i] = k = after[j]
                before[k] = i
                left, right = symbols[h := before[i]], symbols[k]
                for at, new in ((h, left >= 0 and ranks.get(left << 32 | joined)), (i, right >= 0 and ranks.get(joined << 32 | right))):
                    if new:  # rank 0 joins two single characters
                        if new in positions:
                            positions[new].append(at)
                        else:
                            positions[new] = [at]
                            heapq.heappush(active, new)
        left = np.array(symbols, np.int64)
        left = left[left != GONE]
        ends = np.flatnonzero(left == WORD_END)
        ids = left.astype("<u4").tobytes()
        return [ids[4 * a:4 * b] for a, b in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist())]

    def split(self, text: str) -> list[str]:
        """Parts of a text that are encoded independently: words, or chunks with other characters or added tokens."""
        if PLAIN.fullmatch(text) and not (self.marks and self.marks.search(text)):
            return WORD.findall(text.lower())
        return CHUNK.findall(text)

    def words(self, part: str) -> list[str]:
        """The words of a part as the vocabulary writes them, and the added tokens that stand in it."""
        if part == part.lower() and WORD.fullmatch(part) and PLAIN.fullmatch(part):
            return [part.encode().decode("latin-1").translate(BYTES)]
        mark = self.marks and self.marks.search(part)
        if mark:
            return [*self.words(part[:mark.start()]), mark[0], *self.words(part[mark.end():])]
        return [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)) if w]

    def learn(self, parts: list[str]) -> None:
        split = {part: self.words(part) for part in parts}
        new = list({w for words in split.values() for w in words if w not in self.added})
        ids = dict(zip(new, self.merge(new))) if new else {}
        for part, words in split.items():
            self.known[part] = b"".join([ids[w] if w in ids else self.known[w] for w in words])

    def encode(self, batch: list[str]) -> Iterator[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in batch:
            held.append(self.split(text))
            size += len(text)
            if size > SLICE_CHARS:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, held: list[list[str]]) -> Iterator[bytes]:
        new = [part for part in set().union(*held) if part not in self.known]
        self.learn(new)
        for parts in held:
            yield b"".join(map(self.known.__getitem__, parts))
        for part in new:
            if len(part) > CACHED_LENGTH:
                del self.known[part]
        if len(self.known) > CACHED_WORDS:
            # The words met first are the common ones, so the newer half goes.
            self.known = dict(islice(self.known.items(), CACHED_WORDS // 2))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces, as the library does for files without a decoder."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> PairEncoder:
    """One encoder per worker process and file, so that later tasks know the words of earlier ones."""
    return PairEncoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """``struct<ids: binary, decoded: string>`` of a text column without nulls."""
    @F.pandas_udf("ids binary, decoded string")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pairs = encoder(tokenizer_file)
        for batch in batches:
            ids = list(pairs.encode(batch.to_list()))
            yield pd.DataFrame({"ids": ids, "decoded": [pairs.decode(i) for i in ids]}, columns=["ids", "decoded"])

    return encode(text)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, decoded)`` of every row: ids as little-endian unsigned 32-bit integers.

    A null text is empty, an empty one has no ids. Repeated rows give repeated rows.
    """
    return texts(docs).select("doc_id", token_ids(F.col("text"), tokenizer_file).alias("e")).select("doc_id", "e.*")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document."""
    rows = encode_documents(read_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return rows.select("doc_id", F.expr("length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
