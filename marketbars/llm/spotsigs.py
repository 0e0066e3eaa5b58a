"""Document fingerprints from chains of content words that follow common words."""

from __future__ import annotations

import re
from bisect import bisect_left

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.common import read_documents, stored, texts

CHAIN_WORDS = 2
SIMILARITY = 0.8
PARTS = 1000
#: Common words of English, German, French and Spanish, after which a chain starts.
ANCHORS = frozenset("""the a an and of to in is was it that for with on as by be are this from or at
der die das und den dem ein eine von zu im ist mit auf für des sich nicht als auch
le la les un une et de du dans est que qui par sur pour au aux en
el los las una y del por con para se no es al lo""".split())
WORD = re.compile(r"\w+")


def signatures(text: str, chain: int = CHAIN_WORDS) -> list[int]:
    """Sorted distinct 32-bit hashes of each anchor with the next ``chain`` content words.

    The start of the text is an anchor too, and chains may end early with the
    text. A text without content words has itself as its only signature, an
    empty text has none.
    """
    words = WORD.findall(text.lower())
    content = [i for i, w in enumerate(words) if w not in ANCHORS]
    if not content:
        return [xxhash.xxh32_intdigest(text.encode("utf-8", "surrogatepass"))] if text else []
    found = {" ".join(["", *(words[i] for i in content[:chain])])}
    for i, word in enumerate(words):
        if word in ANCHORS:
            at = bisect_left(content, i)
            if at < len(content):
                found.add(" ".join([word, *(words[j] for j in content[at:at + chain])]))
    return sorted({xxhash.xxh32_intdigest(s) for s in found})


def likeness(a: list[int], b: list[int], least: float = 0.0) -> float:
    """Jaccard similarity of two signature sets; 0 as soon as their sizes rule out ``least``.

    Two empty sets are alike.
    """
    if not a or not b:
        return float(len(a) == len(b))
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    shared = len(set(a).intersection(b))
    return shared / (len(a) + len(b) - shared)


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``(class_id, doc_id, other_id)``: each document with its class of equal fingerprints, and the
    classes (by smallest doc_id) whose fingerprints are alike by ``similarity``; null without one.

    A set is compared only within partitions of set length that can reach the
    similarity, and only with sets that share one of its rarest signatures, of
    which two similar sets must have one in common.
    """
    @F.pandas_udf("array<long>")
    def signed(column: pd.Series) -> pd.Series:
        return pd.Series([signatures(t) for t in column])

    marked = stored(texts(docs).select("doc_id", signed("text").alias("sigs")).withColumn("key", F.sha2(F.array_join("sigs", ","), 256)))
    classes = marked.groupBy("key").agg(F.min("doc_id").alias("class_id"))
    sets = stored(marked.join(classes, "key").where("doc_id = class_id").dropDuplicates(["class_id"]).select("class_id", "sigs", F.size("sigs").alias("n")))
    each = sets.select("class_id", "n", F.explode("sigs").alias("sig"))
    ranked = (each.join(each.groupBy("sig").count(), "sig").groupBy("class_id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("count", "sig"))).alias("rare")))
    prefix = F.col("n") - F.ceil(F.col("n") * similarity) + 1
    # Lengths grow by 1/similarity from one partition to the next, so similar sets are at most one apart.
    part = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / similarity)) + 1e-9)
    probes = stored(ranked.select("class_id", "n", part.alias("part"), F.explode(F.slice("rare", 1, prefix.cast("int"))["sig"]).alias("sig")))
    left = probes.select(F.col("class_id").alias("a"), F.col("n").alias("n_a"), "sig", F.explode(F.array(F.col("part") - 1, "part", F.col("part") + 1)).alias("part"))
    pairs = (left.join(probes, ["sig", "part"]).where((F.col("a") < F.col("class_id")) & (F.least("n", "n_a") >= similarity * F.greatest("n", "n_a")))
             .select("a", F.col("class_id").alias("b")).distinct())
    of = lambda name: sets.select(F.col("class_id").alias(name), F.col("sigs").alias(f"sigs_{name}"))
    shared = F.size(F.array_intersect("sigs_a", "sigs_b"))
    alike = pairs.join(of("a"), "a").join(of("b"), "b").where(shared >= similarity * (F.size("sigs_a") + F.size("sigs_b") - shared))
    return marked.join(classes, "key").select("class_id", "doc_id").join(
        alike.select(F.col("a").alias("class_id"), F.col("b").alias("other_id")), "class_id", "left")


def edited_fingerprints(docs: DataFrame, parts: int = PARTS) -> DataFrame:
    """Fingerprint every text and a copy whose second half is the start of the next document.

    Documents are dealt by ranges of doc_id and read in order. The first
    document of each range also goes to the range before it, so every task sees
    the successor of its last row. Rows that share a doc_id follow each other by
    text; rows without doc_id come first.
    """
    whole = texts(docs).withColumn("place", F.coalesce("doc_id", F.lit(-2**63)))
    ends = whole.agg(F.percentile_approx("place", [i / parts for i in range(parts + 1)], 100 * parts)).first()[0]
    starts = sorted(set(ends or [0]))[1:]
    edges = F.array(*[F.lit(s).cast("long") for s in starts]).cast("array<long>")
    # The number of range starts up to the place; the array is a constant of bounded length.
    part = F.when(F.lit(not starts), 0).otherwise(F.size(F.filter(edges, lambda e: e <= F.col("place"))))
    dealt = whole.withColumn("part", part)
    heads = dealt.groupBy("part").agg(F.min("place").alias("place")).collect()
    heads = sorted((r["part"], r["place"]) for r in heads)
    if not heads:
        heads = [(0, 0)]
    # At most one head per range; the first document also follows the last one.
    before = {place: heads[i - 1][0] for i, (_, place) in enumerate(heads)}
    lookup = docs.sparkSession.createDataFrame([(p, b) for p, b in before.items()], "place long, part int")
    copies = (whole.join(F.broadcast(lookup), "place").groupBy("part", "place").agg(F.min("text").alias("text"), F.min("doc_id").alias("doc_id"))
              .select("doc_id", "text", "place", "part", F.lit(True).alias("successor")))
    rows = dealt.withColumn("successor", F.lit(False)).unionByName(copies)

    def compared(batches):
        import hashlib
        last = None
        for batch in batches:
            out = []
            for doc_id, text, part, successor in zip(batch["doc_id"], batch["text"], batch["part"], batch["successor"]):
                sigs = signatures(text)
                if last and last[2] == part:
                    own_id, own, _, own_sigs = last
                    half = len(own) // 2
                    edited = own[:len(own) - half] + text[:half]
                    edited_sigs = signatures(edited)
                    out.append((own_id, len(own), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(), written(own_sigs),
                                written(edited_sigs), likeness(own_sigs, edited_sigs), likeness(own_sigs, sigs)))
                last = None if successor else (doc_id, text, part, sigs)
            frame = pd.DataFrame(out, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            yield frame.astype({"doc_id": "Int64"})

    ordered = rows.repartition("part").sortWithinPartitions("part", "successor", "place", "text")
    return ordered.select(F.col("doc_id"), "text", "part", "successor").mapInPandas(
        compared, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def written(sigs: list[int]) -> str:
    """The signature set as text: eight hex digits each, ascending."""
    return "".join(f"{s:08x}" for s in sigs)


def fingerprint_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with their likeness."""
    return edited_fingerprints(read_documents(spark, data_dir))
