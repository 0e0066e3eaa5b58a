"""Fill-in-the-middle training texts: cuts at token boundaries found by rank queries."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, texts

SLICE_CHARS = 4_000_000
#: Character classes: within a word, last of a word, white space, white space that ends the text.
INNER, WORD_END, SPACE, TEXT_END = range(4)
MARKS = ("<P>", "<S>", "<M>")


class BitVector:
    """Packed bits with a running count per 64 of them."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, "<u8")
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        mask = (np.uint64(1) << (at % 64).astype(np.uint64)) - np.uint64(1)
        return self.before[at // 64] + np.bitwise_count(self.words[at // 64] & mask)


class WaveletMatrix:
    """Ranks of small symbols in a sequence: one bit vector per bit, zeros sorted first at each level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones), int(len(ones) - np.count_nonzero(ones))))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``symbol`` before each position."""
        start = np.zeros(1, np.int64)
        for bit, ones, zeros in self.levels:
            if symbol >> bit & 1:
                start, at = zeros + ones.rank(start), zeros + ones.rank(at)
            else:
                start, at = start - ones.rank(start), at - ones.rank(at)
        return at - start


def classes(text: str) -> np.ndarray:
    """The class of every character; the text is read in slices."""
    out = np.empty(len(text), np.uint8)
    for a in range(0, len(text), SLICE_CHARS):
        codes = np.frombuffer(text[a:a + SLICE_CHARS + 1].encode("utf-32-le", "surrogatepass"), "<u4")
        space = (codes == 32) | (codes - np.uint32(9) <= 4)
        last = np.append(space[1:], True)
        n = min(SLICE_CHARS, len(text) - a)
        out[a:a + n] = np.where(space, SPACE, np.where(last, WORD_END, INNER))[:n]
    if len(out) and out[-1] == SPACE:
        out[-1] = TEXT_END
    return out


def cuts(batch: list[str], draws: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and the two characters where its prefix and middle end.

    A token is a word with the white space before it, or white space at the end
    of the text. The two draws choose how many tokens lie before each cut.
    """
    lengths = np.array([len(t) for t in batch], np.int64)
    matrix = WaveletMatrix(np.concatenate([classes(t) for t in batch]), 2)
    ends = np.cumsum(lengths)
    starts = ends - lengths

    def boundaries(at: np.ndarray) -> np.ndarray:
        return matrix.rank(WORD_END, at) + matrix.rank(TEXT_END, at)

    before = boundaries(starts)
    tokens = boundaries(ends) - before
    wanted = np.sort(draws % (tokens + 1)[:, None], axis=1) + before[:, None]
    low, high = np.repeat(starts[:, None], 2, 1), np.repeat(ends[:, None], 2, 1)
    while (low < high).any():
        # The least position with as many boundaries before it as wanted.
        middle = (low + high) // 2
        enough = boundaries(middle.ravel()).reshape(middle.shape) >= wanted
        low, high = np.where(enough, low, np.minimum(middle + 1, high)), np.where(enough, middle, high)
    return tokens, low - starts[:, None]


def token_cuts(text: str, one: str, two: str) -> Column:
    """``struct<n, first, second>`` of :func:`cuts` for a text column and two columns of draws."""
    @F.pandas_udf("n long, first long, second long")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for text, one, two in batches:
            draws, out, start, size = np.stack([one, two], axis=1).astype(np.int64), [], 0, 0
            values = text.to_list()
            for i, value in enumerate(values, 1):
                size += len(value)
                if size > SLICE_CHARS or i == len(values):
                    tokens, at = cuts(values[start:i], draws[start:i])
                    out.append(pd.DataFrame({"n": tokens, "first": at[:, 0], "second": at[:, 1]}))
                    start, size = i, 0
            yield pd.concat(out) if out else pd.DataFrame({"n": [], "first": [], "second": []}, dtype="int64")

    return cut(text, one, two)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    prefix = F.substring_index(F.substring_index(output, "<P>", -1), "<S>", 1)
    middle = F.substring_index(output, "<M>", -1)
    suffix = F.substring_index(F.substring_index(output, "<S>", -1), "<M>", 1)
    spm_suffix = F.substring_index(F.substring_index(output, "<S>", -1), "<P>", 1)
    spm_prefix = F.substring_index(F.substring_index(output, "<P>", -1), "<M>", 1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(prefix, middle, suffix)).otherwise(
        F.concat(spm_prefix, middle, spm_suffix))


def fill_in_middle(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` of every row.

    ``rate`` percent of the texts are cut in three and reordered, ``spm_rate``
    percent of those with the suffix first; draws come from a digest of seed and
    doc_id. Null texts are empty. Empty texts, and texts that contain a mark,
    stay plain. A null doc_id draws as an empty one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long") for k in range(4)]
    rows = texts(docs).select("doc_id", "text", *[d.alias(f"h{k}") for k, d in enumerate(draw, 1)])
    rows = rows.select("*", token_cuts("text", "h1", "h2").alias("c"))
    marked = F.contains("text", F.lit(MARKS[0])) | F.contains("text", F.lit(MARKS[1])) | F.contains("text", F.lit(MARKS[2]))
    form = F.when((F.col("text") == "") | marked | (F.col("h3") % 100 >= rate), "plain").when(F.col("h4") % 100 < spm_rate, "spm").otherwise("psm")
    first, second = F.col("c.first").cast("int"), F.col("c.second").cast("int")
    prefix, middle = F.substring("text", F.lit(1), first), F.substring("text", first + 1, second - first)
    suffix = F.substring("text", second + 1, F.length("text") - second)
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        "doc_id", "c.n", "form", F.when(cut, F.col("c.first")).alias("prefix_chars"), F.when(cut, F.col("c.second") - F.col("c.first")).alias("middle_chars"),
        F.when(~cut, F.col("text")).when(F.col("form") == "psm", F.concat(F.lit("<P>"), prefix, F.lit("<S>"), suffix, F.lit("<M>"), middle))
        .otherwise(F.concat(F.lit("<S>"), suffix, F.lit("<P>"), prefix, F.lit("<M>"), middle)).alias("output"))


def middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of every document with digests of the training text and of the text restored from it."""
    rows = fill_in_middle(read_documents(spark, data_dir))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
