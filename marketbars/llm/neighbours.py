"""Approximate nearest neighbours by largest inner product: inverted lists with adaptive dimension scans."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.window import Window

from marketbars.llm.common import salted_join, stored

NEIGHBOURS = 20
QUERY_STEP = 20
SAMPLE_VECTORS = 20_000
MOST_LISTS = 1000
#: Share of true neighbours in the sample that the probed lists must hold.
COVERAGE = 0.97
TRIAL_QUERIES = 200
BLOCK_DIMENSIONS = 16
#: Width of the hypothesis test: larger values abandon fewer candidates wrongly.
CONFIDENCE = 2.1
BLOCK_VECTORS, BLOCK_QUERIES = 20_000, 5_000


def centroids(sample: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means over the sample."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), count, replace=False)]
    for _ in range(rounds):
        nearest = closest(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def closest(vectors: np.ndarray, centres: np.ndarray, count: int) -> np.ndarray:
    """Indexes of the ``count`` centres nearest to each vector."""
    distance = (centres ** 2).sum(axis=1) - 2 * vectors @ centres.T
    return np.argpartition(distance, min(count, len(centres)) - 1, axis=1)[:, :count]


def lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """One more dimension that gives all vectors one length, so the nearest have the largest product."""
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


def stretched(queries: np.ndarray, longest: float) -> np.ndarray:
    """Queries brought to the common length, which changes no order, with a zero for the added dimension."""
    return np.hstack([queries * (longest / np.linalg.norm(queries, axis=1))[:, None], np.zeros((len(queries), 1))])


def probed_lists(queries: np.ndarray, longest: float, centres: np.ndarray, held: np.ndarray, count: int, wanted: int) -> list[np.ndarray]:
    """The ``count`` nearest lists of each query, and further ones until they hold ``wanted`` vectors."""
    order = np.argsort((centres ** 2).sum(axis=1) - 2 * stretched(queries, longest) @ centres.T, axis=1)
    enough = (held[order].cumsum(axis=1) < wanted).sum(axis=1) + 1
    return [lists[:max(count, n)].astype("int32") for lists, n in zip(order, enough)]


def probes_needed(sample: np.ndarray, longest: float, centres: np.ndarray, neighbours: int, coverage: float) -> int:
    """Lists to probe so that trial queries from the sample meet enough of their true neighbours there."""
    trial = sample[:TRIAL_QUERIES]
    wanted = min(neighbours + 1, len(sample))
    true = np.argpartition(-(trial @ sample.T), wanted - 1, axis=1)[:, :wanted]
    holder = closest(lifted(sample, longest), centres, 1)[:, 0]
    distance = (centres ** 2).sum(axis=1) - 2 * stretched(trial, longest) @ centres.T
    place = np.argsort(np.argsort(distance, axis=1), axis=1)
    return int(np.quantile(np.take_along_axis(place, holder[true], axis=1), coverage)) + 1


def rotation(dimensions: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(9).normal(size=(dimensions, dimensions)))[0]


def adaptive_scan(query: np.ndarray, rows: np.ndarray, wanted: int) -> np.ndarray:
    """Indexes of likely nearest rows, at least ``wanted`` where there are so many.

    The first rows give a distance to beat. The others are read in blocks of
    rotated dimensions, and left as soon as their partial distance makes a
    smaller whole distance unlikely.
    """
    head = min(len(rows), 8 * wanted)
    known = ((rows[:head] - query) ** 2).sum(axis=1)
    if head == len(rows):
        return np.arange(head)
    limit = np.partition(known, wanted - 1)[wanted - 1]
    live, partial = np.arange(head, len(rows)), np.zeros(len(rows) - head)
    size = rows.shape[1]
    for at in range(0, size, BLOCK_DIMENSIONS):
        done = min(at + BLOCK_DIMENSIONS, size)
        partial = partial + ((rows[live, at:done] - query[at:done]) ** 2).sum(axis=1)
        slack = (1 + CONFIDENCE / np.sqrt(done)) ** 2 if done < size else 1 + 1e-9
        stay = partial * size / done <= limit * slack
        live, partial = live[stay], partial[stay]
    return np.concatenate([np.flatnonzero(known <= limit * (1 + 1e-9)), live])


def nearest(vectors: DataFrame, neighbours: int = NEIGHBOURS, query_step: int = QUERY_STEP,
            coverage: float = COVERAGE) -> DataFrame:
    """``(query_id, rank, vec_id, score)`` for every row whose vec_id ``query_step`` divides.

    Equal vectors are searched once, with the smallest ids that can rank. Lists
    are fitted on a bounded sample, which also tells how many to probe, and hold every vector; long lists and their
    queries are split into blocks. Vectors that are null, zero, without id or
    with null or non-finite components take no part; nor do those whose length
    differs from the most common one.
    """
    spark, kept = vectors.sparkSession, neighbours + 1
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
            .where(F.col("vec_id").isNotNull() & finite & F.exists("v", lambda x: x != 0)).distinct())
    rows = stored(rows)
    sizes = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    output = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], output)
    rows = rows.where(F.size("v") == sizes["n"])
    order = Window.partitionBy("v").orderBy("vec_id")
    classes = stored(rows.withColumn("r", F.row_number().over(order)).where(F.col("r") <= kept)
                     .groupBy("v").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")).withColumn("class_id", F.col("ids")[0]))
    queries = stored(salted_join(rows.where(F.col("vec_id") % query_step == 0), classes.select("v", "class_id"), "v").select("vec_id", "class_id"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    total, longest = classes.agg(F.count("*"), F.max(norm)).first()
    sample = np.array([r["v"] for r in classes.orderBy(F.xxhash64("v")).limit(SAMPLE_VECTORS).select("v").collect()])
    centres = centroids(lifted(sample, longest), max(1, min(int(np.sqrt(total)), MOST_LISTS, len(sample))))
    probes = probes_needed(sample, longest, centres, neighbours, coverage)

    def blocks(column: pd.Series) -> np.ndarray:
        return np.stack(column.to_list()) if len(column) else np.zeros((0, sizes["n"]))

    @F.pandas_udf("int")
    def home(column: pd.Series) -> pd.Series:
        return pd.Series(closest(lifted(blocks(column), longest), centres, 1)[:, 0].astype("int32"))

    members = stored(classes.select("class_id", "v", "ids", home("v").alias("list")))
    held = np.zeros(len(centres), np.int64)
    for row in members.groupBy("list").agg(F.sum(F.size("ids")).alias("n")).collect():
        held[row["list"]] = row["n"]

    @F.pandas_udf("array<int>")
    def probed(column: pd.Series) -> pd.Series:
        return pd.Series(probed_lists(blocks(column), longest, centres, held, probes, kept), dtype=object)

    asked = classes.join(queries.select("class_id").distinct(), "class_id", "left_semi")
    asked = stored(asked.select("class_id", "v", F.explode(probed("v")).alias("list")))
    # At most MOST_LISTS rows of counts.
    splits = members.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("blocks")).join(
        asked.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("parts")), "list")
    splits = stored(splits)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.join(splits, "list").withColumn(own[:-1], F.pmod(F.xxhash64("class_id"), F.col(own)))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("blocks", "parts"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            whole, asking = np.stack(right["v"].to_list()), np.stack(left["v"].to_list())
            turn, firsts, ids = rotation(whole.shape[1] + 1), right["class_id"].to_numpy(), right["ids"].to_list()
            turned = lifted(whole, longest) @ turn
            starts = stretched(asking, longest) @ turn
            for query_id, query, start in zip(left["class_id"], asking, starts):
                found = adaptive_scan(start, turned, kept)
                scores = whole[found] @ query
                for i in np.lexsort((firsts[found], -scores))[:kept]:
                    out.append((query_id, float(scores[i]), ids[found[i]]))
        return pd.DataFrame(out, columns=["class_id", "score", "ids"])

    keys = ["list", "block", "part"]
    found = dealt(asked, "parts", "blocks").groupBy(*keys).cogroup(dealt(members, "blocks", "parts").groupBy(*keys)).applyInPandas(
        search, "class_id long, score double, ids array<long>")
    best = Window.partitionBy("class_id").orderBy(F.desc("score"), "vec_id")
    top = (found.select("class_id", "score", F.explode("ids").alias("vec_id")).withColumn("r", F.row_number().over(best)).where(F.col("r") <= kept)
           .groupBy("class_id").agg(F.array_sort(F.collect_list(F.struct("r", "vec_id", "score"))).alias("top")))
    answers = salted_join(queries.withColumnRenamed("vec_id", "query_id"), stored(top), "class_id")
    others = F.slice(F.filter("top", lambda t: t["vec_id"] != F.col("query_id")), 1, neighbours)
    return answers.select("query_id", F.posexplode(others).alias("at", "t")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "t.vec_id", "t.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
