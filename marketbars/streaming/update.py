"""Run the daily bar update continuously over landed update pages.

The instrument table and each coin's mark are fixed when the job first starts
and kept beside its checkpoint. Each
micro-batch decodes its pages, keeps bars after the marks, resolves
disagreements within the batch (latest fetch, then greatest response id), drops
keys the bar table already holds and appends the rest in one write. Because of
that anti join, a replayed micro-batch (after a failure between the write and
the commit of the batch) appends nothing twice; the checkpoint records source
progress for restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars import schemas
from marketbars.operators import ingest, tables
from marketbars.session import checkpoint_dir
from marketbars.sources.store import TableStore, path_exists
from marketbars.streaming.decode import read_responses_stream


def start_update(spark: SparkSession, root: str, checkpoint: str, available_now: bool = True,
                 max_files: int | None = None):
    store = TableStore(spark, root)
    checkpoint_dir(spark)
    marks = starting_marks(spark, store, checkpoint)
    source = store.path("kline_responses")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        pages = ingest.parse_pages(batch.filter(F.col("cursor_kind") == "startTime"))
        rows = tables.rows_after_marks(marks, pages).checkpoint()
        earliest = rows.agg(F.min("opentime")).first()[0]
        if earliest is not None:
            # Only bars as new as the batch's own can be repeats of them.
            fresh = tables.not_stored(rows, store.read_bars_since(earliest))
            store.append("daily_bars", fresh.select(*schemas.DAILY_BARS.fieldNames()))

    stream = read_responses_stream(spark, source, max_files)
    writer = stream.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(), marks


def starting_marks(spark: SparkSession, store: TableStore, checkpoint: str) -> DataFrame:
    """Each coin's mark as stored when the job first started.

    Written once beside the query checkpoint and read back on every restart:
    recomputing them from the bar table would move them past bars this job
    appended and skip older bars still to arrive in later pages.
    """
    path = f"{checkpoint}/_starting_marks"
    if not path_exists(spark, path):
        marks = tables.coin_marks(store.read("daily_bars"), store.read("instruments"))
        marks.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def update_daily_bars_stream(spark: SparkSession, root: str, checkpoint: str) -> DataFrame:
    """Process every landed page and return the rows the job appended: the
    stored bars after each coin's starting mark."""
    query, marks = start_update(spark, root, checkpoint)
    query.awaitTermination()
    after = TableStore(spark, root).read("daily_bars")
    return after.join(marks.select("coin_id", "last_opentime"), "coin_id").filter(F.col("opentime") > F.col("last_opentime")) \
        .select(*schemas.DAILY_BARS.fieldNames())
