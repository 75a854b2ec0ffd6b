"""Near-duplicate texts by order MinHash, verified by banded alignment.

For each of several tables, a text's sketch is made of its smallest word shingles (labelled by
occurrence) in the order in which they stand in the text, so texts collide when they share
passages in the same order. A text is not compared with all others of its bucket but with the
centres of the bucket's two largest groups, and only if its own group is smaller. One link is
enough to join a group, so the work grows with the number of texts.

Buckets that still hold several groups afterwards are crowded: by many versions of one text, or by
unlike texts that share a passage. Their texts are sketched anew with more shingles in more
tables, which joins most versions of one text around other centres. What is left is found exactly:
two similar texts always share one of their rarest shingles, so all texts of crowded buckets that
do, and are in different groups, are compared. A comparison aligns the two texts' shingles within
a band and links texts of which at least ``SIMILARITY`` of all shingles agree in order.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from burnwatch.llm.components import connected_components
from burnwatch.llm.words import mixed, shingles, whole_rows, word_hashes
from burnwatch.session import materialize

SIMILARITY = 0.8
# Shingles in a sketch, and tables, by round. Two texts that share 0.8 of their shingles agree in a
# sketch of n with probability 0.8 ** n: a round misses fewer than 1 such pair in 5,000.
ROUNDS = ((3, 12), (5, 24))
# Centres that the texts of a bucket are compared with. In a bucket of one text more, all pairs are.
CENTRES = 2
CELLS = 1 << 18                 # shingles drawn from at once
# Texts from which the common shingles are learnt, and the most that are kept.
SAMPLE, COMMON = 10_000, 200_000


def sketches(words: np.ndarray, sampled: int = ROUNDS[0][0], tables: int = ROUNDS[0][1]) -> np.ndarray:
    """One value per table; none for a text without words."""
    found = shingles(words)
    if len(found) == 0:
        return np.zeros(0, np.int64)
    seeds = mixed(np.arange(1, tables + 1, dtype=np.uint64) + np.uint64(sampled << 32))
    count = min(sampled, len(found))
    chosen = np.tile(np.arange(count), (tables, 1))
    if len(found) > count:
        step = max(1, CELLS // len(found))
        for i in range(0, tables, step):
            drawn = mixed(found ^ seeds[i:i + step, None])
            chosen[i:i + step] = np.argpartition(drawn, count - 1, axis=1)[:, :count]
    chosen.sort(axis=1)
    out = seeds.copy()
    for column in found[chosen].T:
        out = mixed(out + column)
    return out.view(np.int64)


def alignment(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of the shingles of two texts (as word hashes) that agree in the same order: their
    number over that of all different ones. Shingles farther apart than texts of similarity
    ``least`` can shift are outside the band and do not count."""
    a, b = shingles(a), shingles(b)
    most = len(a) + len(b)
    band = most - 2 * least / (1 + least) * most
    if not most or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, at, to = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    to = to[np.argsort(at)]
    near = np.abs(np.sort(at) - to) <= band
    to = to[near]
    if len(to) > 1 and (np.diff(to) < 0).any():
        ends: list[int] = []        # the longest chain that rises in both texts
        for x in to.tolist():
            k = bisect_left(ends, x)
            ends[k:k + 1] = [x]
        matched = len(ends)
    else:
        matched = len(to)
    return matched / (most - matched)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, ``words_id`` (equal for texts of equal words) and ``sketches``."""
    def run(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1):
                words = word_hashes(text.as_py() or "")
                rows.append((hashlib.blake2b(words.tobytes(), digest_size=16).digest(),
                             sketches(words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r[0] for r in rows], pa.binary()),
                 pa.array([r[1] for r in rows], pa.list_(pa.int64()))],
                names=["doc_id", "words_id", "sketches"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, words_id binary, sketches array<long>")


def hash_words(docs: DataFrame, id_col: str, text_col: str, ids: DataFrame) -> DataFrame:
    """``id`` and ``words``, packed word hashes, of the documents in ``ids`` (column ``id``)."""
    def run(batches):
        for batch in batches:
            words = [word_hashes(t.as_py() or "").tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.binary())],
                                             names=["id", "words"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.join(ids, "id", "left_semi").mapInArrow(
        run, f"id {kind}, words binary").dropDuplicates(["id"])


def similar_pairs(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose texts are similar."""
    def run(batches):
        for batch in batches:
            near = [alignment(np.frombuffer(x.as_py(), np.uint32), np.frombuffer(y.as_py(), np.uint32))
                    >= SIMILARITY for x, y in zip(batch.column(2), batch.column(3))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)],
                                             names=["a", "b"]).filter(pa.array(near, pa.bool_()))

    both = (pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("x")), "a")
            .join(words.select(F.col("id").alias("b"), F.col("words").alias("y")), "b")
            .select("a", "b", "x", "y"))
    kind = pairs.schema["a"].dataType.simpleString()
    return both.mapInArrow(run, f"a {kind}, b {kind}")


def sketch_again(words: DataFrame, sampled: int, tables: int) -> DataFrame:
    """``first`` and ``bucket`` of every text in ``words``, once per table."""
    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 1_000):
                part = batch.slice(i, 1_000)
                found = [sketches(np.frombuffer(w.as_py(), np.uint32), sampled, tables) for w in part.column(1)]
                row = np.repeat(np.arange(len(found)), [len(x) for x in found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(np.concatenate(found))],
                    names=["first", "bucket"])

    kind = words.schema["id"].dataType.simpleString()
    return words.mapInArrow(run, f"first {kind}, bucket long")


def in_groups(rows: DataFrame, key: str, groups: DataFrame) -> DataFrame:
    """``rows`` with the ``group`` of the text that column ``key`` names; one without links is its own."""
    found = groups.select(F.col("id").alias("_id"), "component")
    return rows.join(found, F.col(key) == F.col("_id"), "left").withColumn(
        "group", F.coalesce("component", key)).drop("_id", "component")


def shared_buckets(members: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Those of ``members`` (``first``, ``bucket``) whose bucket holds several groups, with the
    ``group`` of each text, the ``texts`` of its group in the bucket and those of the bucket."""
    rows = members.withColumn("group", F.col("first")) if groups is None else in_groups(
        members, "first", groups)
    sizes = rows.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("texts"))
    mixed_ones = sizes.groupBy("bucket").agg(F.sum("texts").alias("bucket_texts"), F.count(F.lit(1)).alias(
        "groups")).where("groups > 1")
    return rows.join(sizes, ["bucket", "group"]).join(mixed_ones, "bucket").drop("groups")


def candidates(rows: DataFrame, central) -> DataFrame:
    """Pairs (``a``, ``b``) of a text and the centre of one of its bucket's two largest groups, if
    this is larger than its own; the one with the highest ``central`` is a group's centre."""
    place = F.struct("texts", "group")
    centres = (rows.groupBy("bucket", "group").agg(
        F.max_by("first", F.struct(central, "first")).alias("centre"), F.max("texts").alias("texts"),
        F.max(central).alias("central")))
    # Of groups of equal size, as all are at first, the most central one counts as the largest.
    order = Window.partitionBy("bucket").orderBy(F.desc("texts"), F.desc("central"), F.desc("group"))
    centres = centres.withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= CENTRES).select("bucket", "rank", "centre", F.col("group").alias("to"))
    tops = centres.groupBy("bucket").agg(F.collect_list(F.struct("rank", "centre", "to")).alias("tops"))
    own = F.aggregate("tops", F.lit(CENTRES + 1), lambda found, t: F.when(
        t["to"] == F.col("group"), t["rank"]).otherwise(found))
    return (rows.join(tops, "bucket").withColumn("own", own)
            .select("first", F.explode(F.filter("tops", lambda t: t["rank"] < F.col("own"))).alias("top"))
            .select(F.col("first").alias("a"), F.col("top.centre").alias("b")).distinct())


def needed(size: int) -> int:
    """Shingles that a text of ``size`` shares with every similar one, at least."""
    return math.ceil(SIMILARITY * size - 1e-6)


def common_shingles(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Shingles that come up in several of at most ``SAMPLE`` texts, sorted, and in how many."""
    def run(batches):
        found = [shingles(np.frombuffer(w.as_py(), np.uint32)) for b in batches for w in b.column(0)]
        values, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
        top = np.sort(np.argsort(-counts, kind="stable")[:min(COMMON, (counts > 1).sum())])
        yield pa.RecordBatch.from_arrays(
            [pa.array([values[top].tobytes()]), pa.array([counts[top].astype(np.int64).tobytes()])],
            names=["shingles", "counts"])

    few = words.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("words").repartition(1)
    row = few.mapInArrow(run, "shingles binary, counts binary").first()
    return (np.zeros(0, np.uint64), np.zeros(0, np.int64)) if row is None else (
        np.frombuffer(row[0], np.uint64), np.frombuffer(row[1], np.int64))


def rare_shingles(words: DataFrame) -> DataFrame:
    """The rarest shingles of each text, so many that two similar texts share at least one:
    ``shingle``, its ``place`` among those of the text from rare to common, ``size``, the number
    of them all, and ``id``.

    How rare a shingle is comes from a sample. That decides only how few pairs share one: any
    order that is the same for all texts finds all similar pairs.
    """
    known, counts = common_shingles(words)

    def run(batches):
        for batch in batches:
            for i in range(0, len(batch), 1_000):
                part = batch.slice(i, 1_000)
                rows, places, sizes, values = [], [], [], []
                for row, text in enumerate(part.column(1)):
                    found = shingles(np.frombuffer(text.as_py(), np.uint32))
                    often = np.zeros(len(found), np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                        often = np.where(known[at] == found, counts[at], 0)
                    first = np.lexsort((found, often))[:len(found) - needed(len(found)) + 1]
                    values.append(found[first].view(np.int64))
                    rows.append(np.full(len(first), row))
                    places.append(np.arange(len(first), dtype=np.int32))
                    sizes.append(np.full(len(first), len(found), np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(np.concatenate(rows))), *[
                        pa.array(np.concatenate(x)) for x in (values, places, sizes)]],
                    names=["id", "shingle", "place", "size"])

    kind = words.schema["id"].dataType.simpleString()
    return words.mapInArrow(run, f"id {kind}, shingle long, place int, size int")


def possible_pairs(rare: DataFrame, groups: DataFrame) -> DataFrame:
    """All pairs (``a``, ``b``) of texts in different groups that can be similar."""
    rows = in_groups(rare, "id", groups)
    a, b = (rows.select("shingle", *[F.col(c).alias(f"{side}_{c}") for c in ("id", "group", "place", "size")])
            for side in "ab")
    # Shingles shared before this one would have brought the two texts together already.
    most = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    least = SIMILARITY / (1 + SIMILARITY) * (F.col("a_size") + F.col("b_size")) - 1e-6
    return (a.join(b, "shingle").where((F.col("a_id") < F.col("b_id")) & (F.col("a_group") != F.col("b_group"))
                                       & (most >= least))
            .select(F.col("a_id").alias("a"), F.col("b_id").alias("b")).distinct())


def group_near_copies(docs: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (smallest id of its group of texts that
    are similar, directly or through others) and ``kept`` (whether it is that one).

    Texts of equal words are always in one group. Null texts and texts without words are
    groups of their own, and so are rows with a null id. Rows that repeat an id are one
    document. Other columns are ignored.
    """
    rows = materialize(sketch_documents(docs, id_col, text_col))
    worded = rows.where((F.size("sketches") > 0) & F.col("doc_id").isNotNull())
    firsts = worded.groupBy("words_id").agg(F.min("doc_id").alias("first"),
                                            F.min("sketches").alias("sketches"))
    members = firsts.select("first", F.explode("sketches").alias("bucket"))
    words, groups, links, compared, unsettled = None, None, None, None, None
    for i, (sampled, tables) in enumerate(ROUNDS):
        if i:
            members = sketch_again(words.join(crowded, "id", "left_semi"), sampled, tables)
        mates = materialize(shared_buckets(members, groups))
        if i:
            central = F.xxhash64("first", "bucket")
        else:
            central = F.col("shared")           # a text that shares many buckets is a likely hub
            shared = mates.groupBy("first").agg(F.sum("bucket_texts").alias("shared"))
            mates = materialize(mates.join(shared, "first"))
            words = materialize(hash_words(docs, id_col, text_col, shared.select(
                F.col("first").alias("id"))))
        pairs = candidates(mates, central)
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = materialize(pairs)
        compared = pairs if compared is None else compared.union(pairs)
        found = materialize(similar_pairs(pairs, words))
        links = found if links is None else links.union(found)
        groups = connected_components(links)
        if i and i + 1 == len(ROUNDS):
            break
        crowded = shared_buckets(
            mates.where(F.col("bucket_texts") > CENTRES + 1).select("first", "bucket"), groups)
        crowded = materialize(crowded.select(F.col("first").alias("id")).distinct())
        if unsettled is None:
            unsettled = crowded
        if crowded.isEmpty():
            break
    if not unsettled.isEmpty():
        rare = materialize(rare_shingles(words.join(unsettled, "id", "left_semi")))
        pairs = materialize(possible_pairs(rare, groups).join(compared, ["a", "b"], "left_anti").join(
            compared.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti"))
        groups = connected_components(links.union(similar_pairs(pairs, words)))

    classes = firsts.select("words_id", F.col("first").alias("class"))
    classes = classes.join(groups, F.col("class") == F.col("id"), "left").select(
        "words_id", F.coalesce("component", "class").alias("class"))
    mine = F.when((F.size("sketches") > 0) & F.col("doc_id").isNotNull(), F.col("class"))
    return (rows.join(classes, "words_id", "left")
            .select("doc_id", F.coalesce(mine, "doc_id").alias("class_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id"))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that are the first of their group. An id whose
    rows hold several texts goes only if none of them is the first of its group."""
    gone = group_near_copies(docs, id_col, text_col).groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept")).where(~F.col("kept")).select("doc_id")
    return whole_rows(docs, doc_id=F.col(id_col)).join(gone, "doc_id", "left_anti").select("row.*")
