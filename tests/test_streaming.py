"""Streaming jobs across micro-batches and restarts.

The landed responses are split by response id into several files that arrive
between runs; the final results must equal the batch jobs over the whole table,
with nothing written twice.
"""

import os

from pyspark.sql import functions as F

from marketbars.operators import ingest
from marketbars.plans import upkeep
from marketbars.streaming import decode, update
from tests.conftest import data_root

TABLES = ("instruments", "daily_bars", "kline_responses", "exchange_info")


def _split(spark, target_dir, parts=3):
    """Write the landed responses as ``parts`` files by response id range."""
    responses = spark.read.parquet(os.path.join(data_root(), "sf0.001", "kline_responses.parquet"))
    ids = sorted(r.response_id for r in responses.select("response_id").collect())
    bounds = [ids[len(ids) * i // parts] for i in range(parts)] + [ids[-1] + 1]
    chunks = []
    for lo, hi in zip(bounds, bounds[1:]):
        chunks.append(responses.filter((F.col("response_id") >= lo) & (F.col("response_id") < hi)))
    return responses, chunks


def _land(chunk, folder, name):
    # One landed file per arrival, written beside earlier ones.
    staging = folder + f"_incoming_{name}"
    chunk.coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.link(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_decode_stream_resumes_without_loss_or_repeats(spark, scratch):
    responses, chunks = _split(spark, scratch)
    source = os.path.join(scratch, "landed")
    args = (source, f"{scratch}/bars", f"{scratch}/rejects", f"{scratch}/cp")
    _land(chunks[0], source, "a")
    for q in decode.start_decode(spark, *args):
        q.awaitTermination()
    _land(chunks[1], source, "b")
    _land(chunks[2], source, "c")
    # Restart with the same checkpoint, one file per micro-batch.
    for q in decode.start_decode(spark, *args, max_files=1):
        q.awaitTermination()
    got = spark.read.parquet(f"{scratch}/bars")
    want = ingest.parse_kline_pages(responses)
    assert got.count() == want.count()
    assert got.select("response_id", "pos").distinct().count() == got.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    rejects = spark.read.parquet(f"{scratch}/rejects")
    assert rejects.count() == ingest.kline_rejects(responses).count()


def test_update_stream_matches_batch_update(spark, scratch):
    responses, chunks = _split(spark, scratch)
    root = os.path.join(scratch, "store")
    batch_root = os.path.join(scratch, "batch")
    for name in TABLES:
        if name == "kline_responses":
            continue
        src = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet"))
        src.write.parquet(os.path.join(root, f"{name}.parquet"))
        src.write.parquet(os.path.join(batch_root, f"{name}.parquet"))
    responses.write.parquet(os.path.join(batch_root, "kline_responses.parquet"))
    landed = os.path.join(root, "kline_responses.parquet")
    _land(chunks[0], landed, "a")
    query, _ = update.start_update(spark, root, f"{scratch}/cp")
    query.awaitTermination()
    _land(chunks[1], landed, "b")
    _land(chunks[2], landed, "c")
    appended = update.update_daily_bars_stream(spark, root, f"{scratch}/cp")
    expected = upkeep.update_daily_bars(spark, batch_root)
    cols = ["coin_id", "opentime", "openprice", "highprice", "lowprice", "closeprice", "volume"]
    assert appended.count() == expected.count()
    assert appended.select(*cols).exceptAll(expected.select(*cols)).count() == 0
