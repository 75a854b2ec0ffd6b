"""Deal documents to shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone, without a table of
shards. When a shard is appended, only the documents that it takes over move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from burnwatch.operators.ordering import with_position

SHARDS = 16
# Linear congruential generator of jump consistent hashing, modulo 2 ** 64.
FACTOR = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each unsigned 64-bit key.

    Each key jumps forward through growing numbers of shards, to the next number at which it
    would move; the last stop below ``shards`` is its shard.
    """
    keys = keys.astype(np.uint64)
    stop, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        stop[moving] = ahead[moving]
        keys[moving] = keys[moving] * FACTOR + np.uint64(1)
        share = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(float)
        ahead[moving] = ((stop[moving] + 1) * (float(1 << 31) / share)).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return stop


def shard_of(key, shards: int):
    """Column with the shard, 0 to ``shards - 1``, of a column of ids. Ids of any type are
    hashed first, so that neighbouring ids part; null ids share one shard."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def deal(keys: pd.Series) -> pd.Series:
        return pd.Series(jump(keys.to_numpy().view(np.uint64), shards)).astype("int32")

    return deal(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: its id as ``doc_id``, ``size`` (bytes of the text and one for its
    end), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, its shard if there were one
    more.

    Slots number the documents of a shard from 0 without gaps. Equal texts of one shard lie side
    by side, so that a shard packs well. A null text counts as empty; rows that repeat an id
    share its shard, each in a slot of its own; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    sized = docs.select(F.col(id_col).alias("doc_id"),
                        (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
    # Sorted by shard, a slot is a row's place less that of its shard's first row. The id splits
    # a text that very many documents share over several tasks.
    dealt = with_position(
        sized.withColumns({"shard": shard_of(F.col("doc_id"), shards),
                           "grown_shard": shard_of(F.col("doc_id"), shards + 1)})
        .orderBy("shard", "_text", "doc_id"), "_place")
    firsts = dealt.groupBy("shard").agg(F.min("_place").alias("_first"))
    return (dealt.join(F.broadcast(firsts), "shard")       # one row per shard
            .select("doc_id", "size", "text_crc32", "shard",
                    (F.col("_place") - F.col("_first")).alias("slot"), "grown_shard"))
