"""Reading documents, cutting lineage and linking records, shared by the jobs of this package."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.session import checkpoint_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where the tables written by this process lie.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` alone, with a null text read as empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. A single machine may go without the setting and gets a temporary one."""
    context = spark.sparkContext
    named = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not named and context.master.split("[")[0] == "local":
        context.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return checkpoint_dir(spark).rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Lost executors then cost a re-read, and results of sampling or numbering
    cannot change between uses. The written table takes the place of the shuffle
    files that it came from, so those are removed at once.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/stored-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` wrote in this process, once nothing reads them any more."""
    for table in tables:
        spark, path = table.sparkSession, _folders.pop(table)
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def salted_join(many: DataFrame, one: DataFrame, key: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """Join rows of ``many`` to the row of ``one`` with their key, dealing each key over ``salts`` tasks."""
    salted = many.withColumn("_salt", F.pmod(F.xxhash64(*many.columns), F.lit(salts)))
    copies = one.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)``; root is the smallest node reachable.

    Alternates the large-star and small-star steps until the links stop
    changing. Every step is a grouped minimum and a salted join, so no
    component is ever gathered in one place.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.union(links.select(F.col("b"), F.col("a")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = salted_join(both, low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        large = stored(large.where("a <> b"))
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = salted_join(large, low, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e"))
        links = stored(small.select("e.*").where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
