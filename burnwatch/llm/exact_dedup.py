"""Exact deduplication by merging sorted runs of text digests as a tree.

Each run starts with the digests of some partitions, sorted and with one row per digest. In each
round a run exchanges digests with a few partners, those whose numbers differ from its own in the
round's bits only, and merges what it gets with what it keeps. For every digest only the best row
and the number of rows move on. Once all bits are settled, each run holds one range of digests.

A text shared by a third of all rows is thus reduced where its rows are: no run ever gets more
than one row of it from each partner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from burnwatch.llm.words import whole_rows
from burnwatch.session import materialize

# Rows that a run should hold, and how many bits of its number a round settles: with 4 bits, 16
# runs exchange their digests.
ROWS_PER_RUN, ROUND_BITS = 1_000_000, 4
LEAST_BITS, MOST_BITS = 3, 20


def without_space(text_col: str):
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", "")


def digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the SHA-256 of the text without white space (``digest``, binary), and the
    text's length with and without it. A null text counts as empty."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    plain = without_space(text_col)
    return (docs.select(F.col(id_col).alias("doc_id"), F.length(text).alias("length"),
                        plain.alias("plain"))
            .select("doc_id", "length", F.length("plain").alias("plain_length"),
                    F.unhex(F.sha2("plain", 256)).alias("digest")))


def merge_runs(rows: DataFrame, rows_per_run: int = ROWS_PER_RUN, round_bits: int = ROUND_BITS) -> DataFrame:
    """One row per text: ``digest``, ``plain_length``, the ``doc_id`` that stays as
    ``keep_id`` and ``group_size``. The longest original text stays, then the smallest id;
    a null id comes last. Digests only merge while the lengths of their texts agree too."""
    bits = min(max((rows.count() // rows_per_run).bit_length(), LEAST_BITS), MOST_BITS)
    best = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"),
                    F.col("doc_id"))
    leading = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")

    def merged(table: DataFrame) -> DataFrame:
        # Rows are already where their run is, so this sorts and merges without another shuffle.
        return (table.repartitionById(2 ** bits, "run").groupBy("run", "digest", "plain_length")
                .agg(F.min("best").alias("best"), F.sum("n").alias("n")))

    table = merged(rows.select(F.pmod(F.spark_partition_id(), F.lit(2 ** bits)).alias("run"), "digest",
                               "plain_length", best.alias("best"), F.lit(1).cast("long").alias("n")))
    for settled in range(0, bits, round_bits):
        mask = 2 ** min(settled + round_bits, bits) - 2 ** settled
        partner = F.shiftright(leading, 32 - bits).cast("int").bitwiseAND(F.lit(mask))
        table = merged(table.withColumn("run", F.col("run").bitwiseAND(F.lit(~mask)).bitwiseOR(partner)))
    return table.select("digest", "plain_length", F.col("best.doc_id").alias("keep_id"),
                        F.col("n").alias("group_size"))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal when they are identical without white space.

    Null and empty texts form one group. Rows that repeat an id and a text are one document:
    each counts in ``group_size``, and all of them are kept or none. Other columns are
    ignored.
    """
    rows = materialize(digests(docs, id_col, text_col))
    groups = merge_runs(rows)
    return (rows.join(groups, ["digest", "plain_length"])
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose document stays among its copies.
    Other texts under the id of a copy, or without an id like it, stay too."""
    gone = find_copies(docs, id_col, text_col).where(~F.col("kept")).select(
        F.col("doc_id").alias("gone"), F.col("text_sha256").alias("gone_text")).distinct()
    rows = whole_rows(docs, doc_id=F.col(id_col), text=F.sha2(without_space(text_col), 256))
    return rows.join(gone, F.col("doc_id").eqNullSafe(F.col("gone"))
                     & (F.col("text") == F.col("gone_text")), "left_anti").select("row.*")
