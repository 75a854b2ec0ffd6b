"""Near-duplicate vectors by product quantisation.

An inverted-file index deals vectors to coarse lists and stores what remains of each as one
code per subspace. A vector is looked up in its own list and all that begin near it; distances to
the codes come from small tables, and pairs that may be close enough are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from burnwatch.llm.components import connected_components
from burnwatch.session import materialize

COSINE = 0.93
# The index is fitted on this many vectors at most, chosen by a hash of their ids.
SAMPLE = 20_000
SUBSPACES, CODES = 8, 64
# Lists grow with the vectors, so that each holds about ROWS_PER_LIST, as far as the sample can
# tell them apart.
LEAST_LISTS, MOST_LISTS, ROWS_PER_LIST = 64, 2_048, 2_000
# How far across the border of its own list a vector is looked for, as a share of the largest
# distance of a link. Links point in all directions, so few cross a border farther than this.
REACH = 0.4
# Vectors of one list compared in one task; a larger list is split.
BLOCK = 2_000
CELLS = 2_000_000


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    step = max(1, CELLS // len(centres))
    half = (centres ** 2).sum(1) / 2
    return np.concatenate([np.argmax(x[i:i + step] @ centres.T - half, axis=1)
                           for i in range(0, max(1, len(x)), step)])


def kmeans(x: np.ndarray, k: int, seed: int, rounds: int = 12) -> np.ndarray:
    """At most ``k`` centres of the rows of ``x``."""
    rows = np.unique(x, axis=0)
    centres = np.random.default_rng(seed).permutation(rows)[:k].copy()
    for _ in range(rounds):
        at = nearest(x, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, at, x)
        count = np.bincount(at, minlength=len(centres))[:, None]
        centres = np.where(count > 0, sums / np.maximum(count, 1), centres)
    return centres


def fit_index(sample: np.ndarray, n_lists: int) -> dict:
    """``lists``, at most ``n_lists`` centres of unit vectors, and ``books``, the codes' centres by subspace."""
    lists = kmeans(sample, n_lists, 1)
    rest = sample - lists[nearest(sample, lists)]
    parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
    return {"lists": lists, "parts": parts,
            "books": [kmeans(rest[:, p], CODES, 2 + i) for i, p in enumerate(parts)]}


def rows_of(column, width: int) -> np.ndarray:
    """A column of lists as a matrix of unit vectors in double precision. Lists shorter than
    ``width`` end in zeros, which changes no product of two of equal length."""
    length = column.value_lengths().to_numpy(zero_copy_only=False)
    x = np.zeros((len(column), width))
    x[np.arange(width) < length[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def probes(x: np.ndarray, lists: np.ndarray, distance: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) of a row's own list and every other one whose border, the plane between the
    two lists' centres, is within ``distance`` of the row."""
    size = (lists ** 2).sum(1)
    apart = np.sqrt(np.maximum(size[:, None] - 2 * lists @ lists.T + size, 1e-18))
    step = max(1, CELLS // len(lists))
    found = []
    for start in range(0, len(x), step):
        squares = size - 2 * x[start:start + step] @ lists.T
        margin = 2 * distance * apart[squares.argmin(1)] + 1e-9
        row, at = np.nonzero(squares - squares.min(1)[:, None] <= margin)
        found.append((row + start, at))
    return np.concatenate([row for row, _ in found]), np.concatenate([at for _, at in found])


def linked_pairs(queries: np.ndarray, members: np.ndarray, codes: np.ndarray,
                 centre: np.ndarray, index: dict, cosine: float):
    """Yield arrays of (query, member) of pairs with at least ``cosine``."""
    decoded = np.concatenate([b[c] for b, c in zip(index["books"], codes.T)], axis=1)
    wrong = np.linalg.norm(members - centre - decoded, axis=1)
    limit = (np.sqrt(2 - 2 * cosine) + wrong + 1e-9) ** 2
    step = max(1, CELLS // max(1, len(members)))
    for start in range(0, len(queries), step):
        rest = queries[start:start + step] - centre
        far = np.zeros((len(rest), len(members)))
        for part, book, code in zip(index["parts"], index["books"], codes.T):
            table = ((rest[:, None, part] - book[None]) ** 2).sum(2)
            far += table[:, code]
        q, m = np.nonzero(far <= limit)
        for i in range(0, len(q), CELLS // 64):
            a, b = q[i:i + CELLS // 64] + start, m[i:i + CELLS // 64]
            near = np.einsum("ij,ij->i", queries[a], members[b]) >= cosine
            yield a[near], b[near]


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links ``a``-``b`` and the smallest id that the links reach from it."""
    ids, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = np.split(at, 2)
    root = np.arange(len(ids))
    while True:
        least = np.minimum(root[x], root[y])
        new = root.copy()
        np.minimum.at(new, x, least)
        np.minimum.at(new, y, least)
        np.minimum.at(new, root[x], least)
        np.minimum.at(new, root[y], least)
        new = new[new]
        if (new == root).all():
            return ids, ids[root]
        root = new


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", cosine: float = COSINE, rows_per_list: int = ROWS_PER_LIST) -> DataFrame:
    """One row per input row: ``vec_id``, ``n_links`` (other vectors of the same label with at
    least ``cosine``), ``component_id`` (smallest id that links reach) and ``kept``.

    Vectors that are null, empty, zero or hold null or non-finite numbers, and those without
    label or id, link with nothing. Equal vectors are looked up once and counted as often as
    they occur. Only vectors of equal length are compared. Other columns are ignored.
    """
    spark = vectors.sparkSession
    values = F.col(vector_col).cast("array<double>")
    fine = lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))
    usable = (F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & F.forall(values, fine)
              & F.exists(values, lambda v: v != 0))
    rows = vectors.where(usable).select(F.col(id_col).cast("long").alias("id"),
                                        F.struct(F.col(label_col).alias("label"), F.size(
                                            values).alias("length")).alias("label"),
                                        values.alias("v"))
    width = rows.agg(F.max("label.length")).first()[0]
    everything = vectors.select(F.col(id_col).alias("vec_id"))
    if width is None:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col(
            "vec_id").cast("long").alias("component_id"), F.lit(True).alias("kept"))
    distinct = materialize(rows.groupBy("label", "v").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    chosen = distinct.select("v", "first").orderBy(F.xxhash64("first"), "first").limit(SAMPLE)
    sample = rows_of(chosen.select("v").toArrow().column(0).combine_chunks(), width)
    n_lists = min(max(distinct.count() // rows_per_list, LEAST_LISTS), MOST_LISTS)
    shared = spark.sparkContext.broadcast(fit_index(sample, n_lists))
    kind = rows.schema["label"].dataType.simpleString()

    def deal(batches):
        index = shared.value
        for batch in batches:
            if not len(batch):
                continue
            x = rows_of(batch.column("v"), width)
            own = nearest(x, index["lists"])
            rest = x - index["lists"][own]
            codes = np.stack([nearest(rest[:, p], b) for p, b in zip(
                index["parts"], index["books"])], axis=1).astype(np.uint8)
            row, at = probes(x, index["lists"], REACH * np.sqrt(2 - 2 * cosine))
            take = np.concatenate([np.arange(len(x)), row])
            out = batch.take(pa.array(take))
            stored = [c.tobytes() for c in codes] + [None] * len(row)
            yield pa.RecordBatch.from_arrays(
                [*out.columns, pa.array(np.concatenate([own, at]), pa.int32()),
                 pa.array(stored, pa.binary())],
                names=[*out.schema.names, "list", "code"])

    def search(group: pa.Table) -> pa.Table:
        index = shared.value
        code = group.column("code").combine_chunks()
        is_member = code.is_valid().to_numpy(zero_copy_only=False)
        x = rows_of(group.column("v").combine_chunks(), width)
        ids, n = group.column("first").to_numpy(), group.column("n").to_numpy()
        stored = np.frombuffer(b"".join(code.drop_null().to_pylist()), np.uint8)
        members, queries = np.flatnonzero(is_member), np.flatnonzero(~is_member)
        centre = index["lists"][group.column("list")[0].as_py()]
        links = np.zeros(len(ids), np.int64)
        a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if len(members):
            for q, m in linked_pairs(x[queries], x[members], stored.reshape(len(members), -1),
                                     centre, index, cosine):
                q, m = queries[q], members[m]
                other = ids[q] != ids[m]
                q, m = q[other], m[other]
                np.add.at(links, q, n[m])
                ends = roots(np.concatenate([*a, ids[q]]), np.concatenate([*b, ids[m]]))
                a, b = [ends[0]], [ends[1]]
        found = links > 0
        return pa.table({
            "a": np.concatenate([ids[found], *a]), "b": np.concatenate([ids[found], *b]),
            "links": np.concatenate([links[found], np.zeros(len(a[0]), np.int64)])})

    dealt = materialize(distinct.select("label", "v", "first", "n").mapInArrow(
        deal, f"label {kind}, v array<double>, first long, n long, list int, code binary"))
    sizes = dealt.where("code is not null").groupBy("label", "list").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Members go to one block of their list, lookups to all of them.
    own_block = F.array(F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    found = materialize(
        dealt.join(sizes, ["label", "list"]).withColumn("block", F.explode(
            F.when(F.col("code").isNotNull(), own_block).otherwise(every_block)))
        .groupBy("label", "list", "block").applyInArrow(search, "a long, b long, links long"))

    totals = found.where("links > 0").groupBy("a").agg(F.sum("links").alias("links"))
    same = rows.join(distinct, ["label", "v"]).select("id", "first", "n")
    same = materialize(same)
    components = connected_components(found.select("a", "b").union(same.select("id", "first").toDF("a", "b")))
    counted = (same.join(totals, F.col("first") == F.col("a"), "left")
               .select(F.col("id").alias("counted"), (F.col("n") - 1 + F.coalesce(
                   "links", F.lit(0))).alias("n_links")))
    return (everything.join(counted, F.col("vec_id") == F.col("counted"), "left")
            .join(components, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").cast("long").alias("component_id"),
                    F.col("component").isNull().alias("kept")))
