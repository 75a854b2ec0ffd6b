"""Mix sources to target weights by Sainte-Laguë apportionment.

The words to take are cut into blocks of equal size. Blocks go to sources by highest quotient
(target / (2 * blocks so far + 1)), and a source's blocks go to its shards in the same way.
Each shard then takes its quota as whole passes over its documents plus a run of blocks that
starts at a seeded place in a seeded order of its documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from burnwatch.llm.words import whole_rows
from burnwatch.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
# Blocks that the whole mix is cut into, and shards that all documents are dealt to. Both set
# how finely targets are met, whatever the size of the input.
BLOCKS, SHARDS = 200_000, 1_000


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """``source``, ``source_size`` and ``target``: sources by name, null last, weigh
    ``weights`` in turn and share ``share`` times all words. No target exceeds ``most`` times
    its source; what is over goes to the others by weight.

    The windows run over one row per source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
             .withColumn("place", (F.row_number().over(order) - 1) % len(weights))
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                (F.col("place") + 1).cast("int")))
             .withColumn("limit", F.col("source_size") * most))
    # By rising limit per weight, a source is full if the words left at its turn reach it.
    full = Window.orderBy(F.col("limit") / F.col("weight"), "place",
                          F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    onwards = full.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum("limit").over(before), F.lit(0.0))
    return (table.withColumn("level", left / F.sum("weight").over(onwards))
            .withColumn("open", F.col("limit") / F.col("weight") > F.col("level"))
            .withColumn("level", F.max(F.when(F.col("open"), F.col("level"))).over(everything))
            .select("source", "source_size", F.when(
                F.col("open"), F.col("weight") * F.col("level")).otherwise(
                F.col("limit")).alias("target")))


def apportion(table: DataFrame, key: str, weight, seats, within: list[str]) -> DataFrame:
    """``within`` + ``key`` and its ``seats``: the highest quotients ``weight / (2 s + 1)`` of
    each group ``within`` get its ``seats``. Quotients are listed to one over twice a key's
    proportional share, which no key exceeds while keys are fewer than seats."""
    group = Window.partitionBy(*within)
    most = F.ceil(2 * F.col("_seats") * F.col("_weight") / F.sum("_weight").over(group)) + 1
    return (table.select(*within, key, weight.cast("double").alias("_weight"),
                         seats.cast("long").alias("_seats"))
            .withColumn("_most", F.when(F.col("_weight") > 0, most).otherwise(0))
            .where("_most > 0")
            .select(*within, key, "_seats", "_weight",
                    F.explode(F.sequence(F.lit(0).cast("long"), F.col("_most") - 1)).alias("_s"))
            .withColumn("_place", F.row_number().over(group.orderBy(
                (F.col("_weight") / (2 * F.col("_s") + 1)).desc(), key)))
            .where("_place <= _seats")
            .groupBy(*within, key).agg(F.count(F.lit(1)).alias("seats")))


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source", weights: tuple = WEIGHTS, share: float = 1.5,
        most: float = 2.0, seed: int = 17) -> DataFrame:
    """One row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` of its
    source, and ``taken``, the words that the mix takes from it, repeats counted.

    A null or empty text has size 0 and gives nothing; a null source is a source of its own;
    the choice depends on ids and ``seed`` alone, so reruns agree. Rows that repeat an id are
    separate documents of the mix. Other columns are ignored.
    """
    words = F.size(F.regexp_extract_all(
        F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+"), 0))
    sizes = materialize(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias(
        "source"), words.cast("long").alias("size")))
    everything = Window.partitionBy()
    targets = materialize(
        source_targets(sizes, weights, share, most)
        .withColumn("all_size", F.sum("source_size").over(everything))
        .withColumn("block", F.greatest(F.lit(1.0), F.col("all_size") * share / BLOCKS))
        .withColumn("blocks", F.round(F.sum("target").over(everything) / F.col("block")))
        .withColumn("shards", F.greatest(F.lit(1), F.ceil(
            F.col("source_size") * SHARDS / F.greatest(F.lit(1), "all_size"))).cast("int"))
        .withColumn("all", F.lit(0)))

    dealt = (sizes.join(targets.withColumnRenamed("source", "its_source"),
                        F.col("source").eqNullSafe(F.col("its_source")))
             .withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
             .select("doc_id", "source", "size", "source_size", "target", "block", "shard"))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    by_source = apportion(targets, "source", F.col("target"), F.col("blocks"), ["all"])
    quotas = apportion(
        shards.join(by_source.select(F.col("source").alias("its_source"), "seats"),
                    F.col("source").eqNullSafe(F.col("its_source"))),
        "shard", F.col("shard_size"), F.col("seats"), ["source"])
    quotas = quotas.select(F.col("source").alias("its_source"), F.col("shard").alias("its_shard"),
                           F.col("seats").alias("quota"))

    shard = Window.partitionBy("source", "shard")
    line = shard.orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    laid = (dealt.withColumn("end", F.sum("size").over(line))
            .withColumn("shard_size", F.sum("size").over(shard))
            .withColumn("n", F.greatest(F.lit(1), F.round(F.col("shard_size") / F.col("block")))
                        .cast("long"))
            .join(quotas, F.col("source").eqNullSafe(F.col("its_source"))
                  & (F.col("shard") == F.col("its_shard")), "left")
            .withColumn("quota", F.least(F.coalesce("quota", F.lit(0)), F.col("n") * int(most))))
    # The rest of the quota is a run of blocks that may wrap round the end of the shard.
    first = F.pmod(F.xxhash64("source", "shard", F.lit(seed + 2)), F.col("n"))
    last = F.col("first") + F.col("quota") % F.col("n")
    cut = lambda block: F.floor(block * F.col("shard_size") / F.col("n"))
    start = F.col("end") - F.col("size")
    overlap = lambda a, b: F.greatest(F.lit(0), F.least("end", cut(b)) - F.greatest(start, cut(a)))
    return (laid.withColumn("first", first).withColumn("last", last)
            .select("doc_id", "size", "source_size", "target", (
                F.floor(F.col("quota") / F.col("n")) * F.col("size")
                + overlap(F.col("first"), F.least("last", "n"))
                + overlap(F.lit(0), F.greatest(F.lit(0), F.col("last") - F.col("n")))
            ).cast("long").alias("taken")))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             source_col: str = "source", **how) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, each as many times as the mix takes it:
    its words taken over its size, rounded. Documents without words are left out."""
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    chosen = (mix(docs, id_col, text_col, source_col, **how).where("size > 0")
              .select(F.col("doc_id").alias("chosen"), times.alias("times"))
              .where("times > 0").groupBy("chosen").agg(F.max("times").alias("times")))
    return (whole_rows(docs, doc_id=F.col(id_col))
            .join(chosen, F.col("doc_id").eqNullSafe(F.col("chosen")))
            .select("row", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
            .select("row.*"))
