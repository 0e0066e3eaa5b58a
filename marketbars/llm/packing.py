"""Packing tokenized documents into training sequences by hierarchical best fit."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from marketbars.llm.bytepairs import encoder
from marketbars.llm.common import read_documents, stored, texts

SEQUENCE_TOKENS = 2048
ID_BYTES = 4
ITEMS_PER_TASK = 200_000
PIECE = "struct<doc_id:long,piece:int,start:long,length:long,ids_crc32:long>"


def token_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece: a document's ids and a closing 0, cut only where longer than ``size``."""
    @F.pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = encoder(tokenizer_file)
        for batch in batches:
            out = []
            for ids in tokenizer.encode(batch.to_list()):
                ids += bytes(ID_BYTES)  # the closing 0
                cut = [ids[s:s + ID_BYTES * size] for s in range(0, len(ids), ID_BYTES * size)]
                out.append([{"piece": k, "start": k * size, "length": len(c) // ID_BYTES, "ids_crc32": zlib.crc32(c)} for k, c in enumerate(cut)])
            yield pd.Series(out)

    return texts(docs).select("doc_id", F.explode(pieces("text")).alias("p")).select("doc_id", "p.*")


def best_fit(lengths: np.ndarray, size: int) -> list[list[int]]:
    """Indexes of the items in each bin: longest first, each into the fullest bin with room."""
    by_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms, bins = 0, []
    for item in np.argsort(-lengths, kind="stable"):
        need = int(lengths[item])
        fits = rooms >> need
        if fits:
            room = need + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[at].append(int(item))
        else:
            room, at = size, len(bins)
            bins.append([int(item)])
        if room - need:
            by_room[room - need].append(at)
            rooms |= 1 << (room - need)
    return bins


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Pack ``pieces`` into bins of at most ``size`` tokens: ``(used, members)``.

    Each task packs its own items best-fit. Bins with less room than the
    shortest piece are finished; the others become the items of the next round,
    on fewer tasks. A bin holds at most ``size`` pieces, so carrying its members
    is bounded, and so is the number of items a task holds. When a round saves
    less than a hundredth of the bins, those over half full are set aside too:
    any two of the others fit together, so rounds always come down to one task.
    """
    shortest = pieces.agg(F.min("length")).first()[0] or 1

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def flush(held: list[pd.DataFrame]) -> pd.DataFrame:
            items = pd.concat(held, ignore_index=True)
            used, members = items["used"].to_numpy(), items["members"].to_list()
            bins = best_fit(used, size)
            return pd.DataFrame({"used": [int(used[b].sum()) for b in bins],
                                 "members": [[m for i in b for m in members[i]] for b in bins]})

        held, count = [], 0
        for batch in batches:
            held.append(batch)
            count += len(batch)
            if count >= items_per_task:
                yield flush(held)
                held, count = [], 0
        if count:
            yield flush(held)

    schema = f"used long, members array<{PIECE}>"
    items = pieces.select(F.col("length").alias("used"), F.array(F.struct("doc_id", "piece", "start", "length", "ids_crc32")).alias("members"))
    count, done = pieces.count(), None
    while True:
        tasks = -(-count // items_per_task) or 1
        bins = stored(items.repartition(tasks).mapInPandas(packed, schema))
        if tasks == 1:
            return bins if done is None else done.union(bins)
        limit = size - shortest
        left = bins.where(F.col("used") <= limit).count()
        if left > 0.99 * count:
            limit = min(limit, size // 2)
            left = bins.where(F.col("used") <= limit).count()
        open_bins, full = bins.where(F.col("used") <= limit), bins.where(F.col("used") > limit)
        done = full if done is None else done.union(full)
        items, count = open_bins, left


def placed(bins: DataFrame) -> DataFrame:
    """One row per piece with its sequence and its gapless place there."""
    numbered = stored(bins.select(F.monotonically_increasing_id().alias("sequence_id"), "members"))
    rows = numbered.select("sequence_id", "members", F.posexplode("members").alias("at", "m"))
    before = F.aggregate(F.slice("members", 1, F.col("at")), F.lit(0).cast("long"), lambda s, m: s + m["length"])
    return rows.select("m.*", "sequence_id", before.alias("offset"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_documents(spark, data_dir))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, cut and pack ``docs``; a null text is one closing token."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return placed(pack(stored(token_pieces(docs, os.path.join(folder, "word_bpe_49k.json")))))
