"""Near-duplicate documents by SimHash fingerprints within a few bits of each other."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import components, read_documents, salted_join, stored, texts

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42


def simhash(text: str, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of all word shingles, repeats included; 0 without words.

    Only A-Z is lower-cased and only ASCII white space separates words. A bit
    is set when more than half of the shingles' XXH64 hashes have it.
    """
    tokens = text.encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    width = min(words, len(tokens))
    hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED)
                          for s in zip(*(tokens[i:] for i in range(width)))), np.uint64)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at:at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, fp)`` for every row; a null text counts as empty."""
    @F.pandas_udf("long")
    def fingerprint(column: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in column], dtype="int64")

    return texts(docs).select("doc_id", fingerprint("text").alias("fp"))


def ball(bits: int) -> list[int]:
    """Signed masks that flip up to ``bits`` of 64 bits."""
    masks = [sum(1 << b for b in flipped) for n in range(bits + 1) for flipped in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(fps: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints at most ``max_bits`` apart.

    Each fingerprint emits every variant within half the distance, rounded up,
    so two close ones meet on a variant. A variant is met by no more distinct
    fingerprints than the ball has masks. All of them are linked for even
    distances, when links to the smallest are enough; for odd ones each pair
    is verified.
    """
    half = (max_bits + 1) // 2
    masks = F.array(*[F.lit(m).cast("long") for m in ball(half)])
    met = (fps.select("fp").distinct()
           .select("fp", F.explode(masks).alias("mask"))
           .groupBy(F.col("fp").bitwiseXOR(F.col("mask")).alias("variant"))
           .agg(F.array_sort(F.collect_list("fp")).alias("fps")).where(F.size("fps") > 1))
    firsts = F.slice("fps", 1, 1) if max_bits == 2 * half else F.col("fps")
    pairs = met.select("fps", F.explode(firsts).alias("a")).select("a", F.explode("fps").alias("b"))
    return pairs.where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fp, component_id)``: the smallest doc_id reachable over close fingerprints.

    One row per input row. Rows without a doc_id keep a null id and take the
    group of their fingerprint. Documents without words share fingerprint 0.
    """
    marked = stored(fingerprints(docs, words))
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = components(links(firsts, max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(firsts.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp")))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_fp = salted_join(rooted.select("fp", "root"), groups, "root").select("fp", "component_id")
    return salted_join(marked, of_fp, "fp").select("doc_id", "fp", "component_id")


def one_per_group(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with only the smallest doc_id of each group, once; rows without doc_id all stay."""
    named = docs.where("doc_id is not null")
    kept = near_duplicate_groups(named, words, max_bits).select(F.col("component_id").alias("doc_id")).distinct()
    return named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id is null"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_documents(spark, data_dir))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
