"""Streaming jobs: decode, consume to JSON lines, score and store predictions, count
message quality and drain a backlog in bounded micro-batches.

Every job runs with ``trigger(availableNow=True)``: it processes everything present at
start in micro-batches bounded by the source limit, then stops. Progress is kept in
``checkpoint``; a restart on the same checkpoint skips committed batches, and the sinks
make a replay of an uncommitted batch overwrite its earlier attempt.
"""

from __future__ import annotations

import datetime as dt
import os
from concurrent.futures import ThreadPoolExecutor
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from burnwatch.functions import payload as pl
from burnwatch.functions.scoring import ModelParams
from burnwatch.plans.scoring import decode, score_messages
from burnwatch.streaming.sink import PredictionTable

# How streams store their progress. Spark's default starts several processes for each small file in
# a local or shared folder; this way, which also ends with a rename, starts one or two.
CHECKPOINT_FILES = "spark.sql.streaming.checkpointFileManagerClass"
QUICK_FILES = ("org.apache.spark.sql.execution.streaming.checkpointing."
               "FileSystemBasedCheckpointFileManager")


def run_available(writer, timeout_s: float | None = None) -> None:
    """Run a query over all that is present, then stop; its failure is raised here."""
    q = writer.trigger(availableNow=True).start()
    try:
        q.awaitTermination(timeout_s)
    finally:
        if q.isActive:
            q.stop()
    if q.exception() is not None:
        raise q.exception()


def side_by_side(job: Callable[[DataFrame, str, str], None], streams: list[DataFrame], out: str,
                 checkpoint: str) -> list[str]:
    """Run ``job(stream, out, checkpoint)`` for all ``streams`` at once, each with the folders
    ``part=0``, ``part=1`` ... below ``out`` and ``checkpoint``; returns those below ``out``.

    A small batch mostly waits for its progress to be stored. Where batches must stay small, a
    backlog that is divided among several streams is done sooner. Progress is stored the quick way,
    unless the session has chosen another."""
    parts = [f"part={i}" for i in range(len(streams))]
    outs = [os.path.join(out, p) for p in parts]
    conf = streams[0].sparkSession.conf
    chosen = conf.get(CHECKPOINT_FILES, None)
    conf.set(CHECKPOINT_FILES, chosen or QUICK_FILES)
    try:
        with ThreadPoolExecutor(len(streams)) as pool:
            list(pool.map(job, streams, outs, [os.path.join(checkpoint, p) for p in parts]))
    finally:
        if chosen is None:
            conf.unset(CHECKPOINT_FILES)
    return outs


def decode_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Decoded features of every message, appended by Spark's exactly-once file sink."""
    run_available(decode(stream).writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def message_line(payload) -> F.Column:
    """The payload's own JSON value when it is UTF-8 JSON, else {"_raw_message": text}."""
    v = pl.payload_json(payload)
    raw = F.to_json(F.struct(pl.payload_text(payload).alias("_raw_message")))
    return F.when(v.isNotNull(), F.to_json(v)).otherwise(raw)


def consume_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Write the messages as JSON lines, one line per received message:
    {"message_id":..., "redelivery_count":..., "message": <payload value>}. Spark's file sink
    keeps each batch exactly once, also when it is replayed."""
    pl.allow_repeated_keys(stream.sparkSession)
    line = F.concat(F.lit('{"message_id":'), F.col("message_id").cast("string"),
                    F.lit(',"redelivery_count":'), F.col("redelivery_count").cast("string"),
                    F.lit(',"message":'), message_line(F.col("payload")), F.lit("}"))
    run_available(stream.select(line.alias("value")).writeStream.format("text").option("path", out)
                  .option("checkpointLocation", checkpoint).outputMode("append"))


def read_consumed(spark: SparkSession, out: str) -> DataFrame:
    """message_id, redelivery_count and line (the message's JSON text) of written lines."""
    v = F.parse_json(F.col("value"))
    return spark.read.text(out).select(
        F.variant_get(v, "$.message_id", "bigint").alias("message_id"),
        F.variant_get(v, "$.redelivery_count", "int").alias("redelivery_count"),
        F.to_json(F.variant_get(v, "$.message", "variant")).alias("line"))


def score_stream(stream: DataFrame, params: ModelParams, table: PredictionTable,
                 checkpoint: str, at: dt.datetime | None = None,
                 after_write: Callable[[int], None] | None = None) -> None:
    """Score each micro-batch with ``params`` and store it as its own batch of the
    prediction table (ids above earlier batches, one batch time). ``after_write`` is
    called after a batch is stored and before its progress is committed."""
    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(score_messages(batch, params), batch_id, at)
        if after_write is not None:
            after_write(batch_id)
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def drain_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Record the ``rows`` of every micro-batch in its folder ``batch_id=N`` below ``out`` while
    draining the backlog."""
    def write(batch: DataFrame, batch_id: int) -> None:
        # Only the folder has the number: as a value in the query it would make Spark compile
        # every batch anew.
        (batch.agg(F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(os.path.join(out, f"batch_id={batch_id}")))
    run_available(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint))


def quality_counts(messages: DataFrame) -> DataFrame:
    """Per topic and publish day: messages, redelivered, bad_utf8, not_json, not_object
    and valid. Works on batch and streaming frames."""
    pl.allow_repeated_keys(messages.sparkSession)
    ok = pl.utf8_ok(F.col("payload"))
    v = pl.payload_json(F.col("payload"))
    obj = pl.is_object(v, F.col("payload").cast("string"))
    return (messages.groupBy("topic", F.to_date("publish_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(F.col("redelivery_count") > 0).alias("redelivered"),
                 F.count_if(~ok).alias("bad_utf8"),
                 F.count_if(ok & v.isNull()).alias("not_json"),
                 F.count_if(v.isNotNull() & ~obj).alias("not_object"),
                 F.count_if(obj).alias("valid")))


def quality_stream(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Running quality counts; state is one row per (topic, day), so late messages still
    count under their publish day. Each trigger rewrites the current totals."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)
    run_available(quality_counts(stream).writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint))
