"""Decode candle pages continuously as they land.

Two streaming queries read the landed responses: one appends accepted candles
to the bar sink, the other appends rejects to the rejects sink. Both use
Spark's Parquet file sink, whose commit log under the sink folder makes every
micro-batch exactly-once; each query's checkpoint records source progress, so a
stopped job restarts where it left off without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas
from marketbars.operators import ingest
from marketbars.session import accept_repeated_keys


def read_responses_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Landed responses as a stream of new files. ``source`` is the table's
    folder, or a single Parquet file, in which case its folder is watched for
    files of that name."""
    accept_repeated_keys(spark)
    reader = spark.readStream.schema(schemas.KLINE_RESPONSES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def start_decode(spark: SparkSession, source: str, bars_sink: str, rejects_sink: str,
                 checkpoint: str, available_now: bool = True, max_files: int | None = None,
                 partitions: int | None = None):
    """Start both queries; returns them. ``available_now`` processes what has
    landed and stops; otherwise they run every minute. ``partitions`` spreads
    each micro-batch's pages over that many tasks before parsing, for sources
    that land few large files."""
    stream = read_responses_stream(spark, source, max_files)
    if partitions:
        stream = stream.repartition(partitions)
    pages = ingest.parse_pages(stream)
    bars = ingest.accepted_candles(pages).select(*ingest.KLINE_COLUMNS)
    rejects = ingest.rejects_of(pages)
    started = []
    for name, df, sink in (("bars", bars, bars_sink), ("rejects", rejects, rejects_sink)):
        writer = df.writeStream.format("parquet").outputMode("append") \
            .option("checkpointLocation", f"{checkpoint}/{name}").option("path", sink)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        started.append(writer.start())
    return started


def kline_decode_stream(spark: SparkSession, source: str, bars_sink: str, rejects_sink: str,
                        checkpoint: str, partitions: int | None = None) -> DataFrame:
    """Run the decode over everything landed so far and return the bar sink."""
    for query in start_decode(spark, source, bars_sink, rejects_sink, checkpoint, partitions=partitions):
        query.awaitTermination()
    return spark.read.schema(schemas.KLINE_ROW).parquet(bars_sink)
