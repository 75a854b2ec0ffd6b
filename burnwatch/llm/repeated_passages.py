"""Remove passages that repeat anywhere in a corpus, by a distributed sorted suffix array.

Only suffixes at anchors are sorted: byte positions whose next bytes hash lowest within some
stretch as long as a passage. Equal passages have equal anchors, so two copies always meet at
one. Anchors whose leading bytes occur once are dropped; the others are dealt to buckets by
splitters sampled from their leading bytes. Each bucket sorts suffixes forwards and the text
before them backwards by multikey quicksort. Two passages that contain an anchor are equal when
both texts agree far enough, which the lengths of common prefixes between neighbours tell.
Where a run of equal leading bytes crosses a border between buckets, their passages are
compared across it by fingerprint.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from burnwatch.llm.words import mixed
from burnwatch.session import materialize

PASSAGE = 400                   # bytes in the shortest passage that counts as repeated
LEADING = 100                   # bytes that two suffixes share at least
BEFORE = PASSAGE - LEADING      # bytes before an anchor that a passage can reach
BLOCK = 1 << 20                 # bytes of one text hashed at once
SMALL = 64                      # suffixes sorted by plain comparison
BASE = 0x9E3779B97F4A7C15 | 1
ROOT = pow(BASE, -1, 1 << 64)


def powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))


class Hashes:
    """Hashes of all stretches of a fixed length in a block of bytes."""

    def __init__(self, longest: int = BLOCK + PASSAGE):
        self.up, self.down = powers(BASE, longest), powers(ROOT, longest)

    def of(self, data: np.ndarray, length: int) -> np.ndarray:
        """``data`` may hold several texts as rows; hashes run along the last axis."""
        n = data.shape[-1]
        total = np.zeros((*data.shape[:-1], n + 1), np.uint64)
        np.cumsum((data + np.uint64(1)) * self.up[:n], axis=-1, out=total[..., 1:])
        count = n - length + 1
        return mixed((total[..., length:] - total[..., :count]) * self.down[:count])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbours."""
    n = len(values)
    rows = -(-n // width)
    padded = np.full(rows * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(rows, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def anchors(data: np.ndarray, hashes: Hashes):
    """Anchors of a text with the hash of their leading bytes, and spans (start, end) known to
    repeat because the text has a short period there; of such a run only the first and last
    anchor are needed."""
    width = PASSAGE - LEADING + 1
    places, values = [], []
    for start in range(0, max(0, len(data) - PASSAGE) + 1, BLOCK):
        part = data[start:start + BLOCK + PASSAGE - 1]
        if len(part) < PASSAGE:
            break
        hashed = hashes.of(part, LEADING)
        least = sliding_min(hashed, width)
        edge = np.full(width - 1, np.uint64(0))
        highest = ~sliding_min(~np.concatenate([edge, least, edge]), width)
        found = np.flatnonzero(hashed == highest)
        places.append(found + start)
        values.append(hashed[found])
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), []
    at, first = np.unique(np.concatenate(places), return_index=True)
    value = np.concatenate(values)[first]
    gap = np.diff(at)
    period = (value[1:] == value[:-1]) & (gap < LEADING)
    inside = np.zeros(len(at), bool)
    inside[1:-1] = period[1:] & period[:-1] & (gap[1:] == gap[:-1])
    ends, spans = np.flatnonzero(~inside), []
    for a, b in zip(ends, ends[1:]):
        if b == a + 1:
            continue
        step, start, end = int(gap[a]), int(at[a]), int(at[b]) + LEADING
        while start > 0 and data[start - 1] == data[start - 1 + step]:
            start -= 1
        while end < len(data) and data[end] == data[end - step]:
            end += 1
        if end - start >= PASSAGE + step:
            spans.append((start, end))
            inside[a + 1] = False   # has a whole period before it, so any phase finds a partner
        else:                       # no passage repeats within the run itself
            inside[a + 1:b] = False
    return at[~inside], value[~inside], spans


def multikey_quicksort(texts: list[bytes]) -> np.ndarray:
    """Order of texts, by three-way partition on eight bytes at a time."""
    width = -(-max(map(len, texts), default=1) // 8) * 8
    keys = np.frombuffer(b"".join([t.ljust(width, b"\0") for t in texts]), ">u8").reshape(
        len(texts), -1)
    order, stack = np.arange(len(texts)), [(0, len(texts), 0)]
    while stack:
        low, high, depth = stack.pop()
        part = order[low:high]
        if high - low <= SMALL or depth == keys.shape[1]:
            order[low:high] = sorted(part.tolist(), key=texts.__getitem__)
            continue
        column = keys[part, depth]
        pivot = np.sort(column[:: max(1, len(column) // 9)])[4]
        less, same = column < pivot, column == pivot
        order[low:high] = np.concatenate([part[less], part[same], part[~(less | same)]])
        a = low + int(less.sum())
        b = a + int(same.sum())
        stack += [(low, a, depth), (a, b, depth + 1), (b, high, depth)]
    return order


def sorted_texts(texts: list[bytes], width: int):
    """Order of texts and the common prefix of each with the one before it in that order."""
    order = multikey_quicksort(texts)
    cells = np.frombuffer(b"".join([texts[i].ljust(width, b"\0") for i in order]),
                          np.uint8).reshape(len(texts), width)
    differ = np.ones((len(texts) - 1, width + 1), bool)
    np.not_equal(cells[1:], cells[:-1], out=differ[:, :-1])
    sizes = np.array([len(texts[i]) for i in order])
    common = np.minimum(differ.argmax(1), np.minimum(sizes[1:], sizes[:-1]))
    return order, np.append(0, common)


def repeated_windows(before: list[bytes], after: list[bytes]) -> np.ndarray:
    """For each anchor and each number of bytes ``d`` up to ``BEFORE``, whether the passage that
    starts ``d`` bytes before the anchor equals that of another anchor."""
    n = len(after)
    out = np.zeros((n, BEFORE + 1), bool)
    if n < 2:
        return out
    forwards, next_to = sorted_texts(after, PASSAGE)
    backwards, behind = sorted_texts(before, BEFORE)
    # The longest match of each on either side; a passage needs enough of both.
    ahead_most, behind_most = np.zeros(n, int), np.zeros(n, int)
    ahead_most[forwards] = np.maximum(next_to, np.append(next_to[1:], 0))
    behind_most[backwards] = np.maximum(behind, np.append(behind[1:], 0))
    run, back = np.zeros(n, np.int64), np.zeros(n, np.int64)
    for d in range(BEFORE + 1):
        able = np.flatnonzero((ahead_most >= PASSAGE - d) & (behind_most >= d))
        if len(able) < 2:
            continue
        run[forwards] = np.cumsum(next_to < PASSAGE - d)
        back[backwards] = np.cumsum(behind < d)
        pair = run[able] * n + back[able]
        order = np.argsort(pair)
        same = np.diff(pair[order]) == 0
        out[able[order], d] = np.append(same, False) | np.append(False, same)
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of every run of true cells."""
    edges = np.diff(np.pad(flags, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    return row, first, np.nonzero(edges == -1)[1] - 1


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   with_text: bool = False) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes`` of its text in UTF-8, ``n_removed`` bytes
    in ``n_spans`` stretches that are covered by passages of ``PASSAGE`` bytes which also start
    anywhere else, and ``kept_sha256`` of the remaining bytes, which ``with_text`` adds as
    ``kept`` (binary, as a cut may fall within a character).

    All copies of a passage are removed, overlapping ones included; matches never cross texts.
    A null text counts as empty. Equal texts, also in rows that repeat an id, are copies of each
    other: one of them is searched for all.
    Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text).alias("key"),
                        text.alias("text"))

    def find(batches):
        hashes = Hashes()
        for batch in batches:
            rows = [[np.zeros(0, np.int64)] for _ in range(4)]
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, lead, spans = anchors(np.frombuffer(value.as_buffer(), np.uint8), hashes)
                # The text as a whole, should it have copies, stands at -1.
                whole = [(-1, len(value.as_buffer()))]
                starts, ends = np.array(spans + whole, np.int64).T
                rows[0].append(np.full(len(at) + len(starts), key))
                rows[1].append(np.concatenate([at, starts]))
                rows[2].append(np.concatenate([lead.view(np.int64), starts * 0]))
                rows[3].append(np.concatenate([at * 0, ends]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(r)) for r in rows],
                                             names=["key", "at", "lead", "until"])

    def cut(batches):
        for batch in batches:
            rows = []
            done = None
            for key, value, places in zip(batch.column(0).to_pylist(), batch.column(1),
                                          batch.column(2)):
                if key == done:         # copies of a text follow each other
                    continue
                done = key
                data = value.as_buffer().to_pybytes()
                rows += [(key, at, data[max(0, at - BEFORE):at][::-1], data[at:at + PASSAGE])
                         for at in places.as_py()]
            for i in range(0, len(rows), 20_000):
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(context.names, r)) for r in rows[i:i + 20_000]], context)

    def stretches(key, at, repeated):
        """Bytes covered by the repeated passages around each anchor."""
        row, first, last = runs(repeated)
        return pa.RecordBatch.from_arrays(
            [pa.array(key[row]), pa.array(at[row] - last), pa.array(at[row] - first + PASSAGE),
             pa.nulls(len(row), pa.int32()), pa.nulls(len(row), pa.binary())],
            names=["key", "start", "end", "part", "prints"])

    def match(batches):
        table = pa.Table.from_batches(batches, context)
        if not len(table):
            return
        once = np.unique(np.stack([table.column(c).to_numpy() for c in ("key", "at")]), axis=1,
                         return_index=True)[1]
        table = table.take(pa.array(once))
        key, at = table.column("key").to_numpy(), table.column("at").to_numpy()
        before, after = table.column("before").to_pylist(), table.column("after").to_pylist()
        same = repeated_windows(before, after)
        yield stretches(key, at, same)
        # Suffixes that may have equals in the buckets next to this one.
        leads = [a[:LEADING] for a in after]
        ends = {min(leads), max(leads)}
        open_ones = np.array([i for i, lead in enumerate(leads) if lead in ends])
        hashes = Hashes(PASSAGE + BEFORE)
        for part in np.array_split(open_ones, -(-len(open_ones) // 2_000)):
            cells = np.zeros((len(part), BEFORE + PASSAGE), np.uint8)
            for line, i in zip(cells, part):
                line[BEFORE - len(before[i]):BEFORE + len(after[i])] = np.frombuffer(
                    before[i][::-1] + after[i], np.uint8)
            prints = hashes.of(cells, PASSAGE).view(np.int64)
            d = BEFORE - np.arange(BEFORE + 1)
            whole = (np.array([len(before[i]) for i in part])[:, None] >= d) & (
                np.array([len(after[i]) for i in part])[:, None] >= PASSAGE - d)
            row, column = np.nonzero(whole)
            cells = np.stack([prints[row, column], key[part[row]],
                              at[part[row]] - BEFORE + column], axis=1)
            # One place of each passage stands for all. Those that met at no common anchor here,
            # as can happen in periodic text, are told now.
            _, once, passage = np.unique(cells[:, 0], return_index=True, return_inverse=True)
            several = np.zeros(len(once), bool)
            several[passage[(cells != cells[once][passage]).any(axis=1)]] = True
            told = several[passage] & ~same[part[row], BEFORE - column]
            if told.any():
                more = np.zeros((len(part), BEFORE + 1), bool)
                more[row[told], BEFORE - column[told]] = True
                yield stretches(key[part], at[part], more)
            cells = cells[once]
            goes_to = cells[:, 0] % parts
            cells = cells[np.argsort(goes_to, kind="stable")]
            used, first = np.unique(np.sort(goes_to), return_index=True)
            packed = [c.tobytes() for c in np.split(cells, first[1:])]
            empty = pa.nulls(len(used), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [empty, empty, empty, pa.array(used, pa.int32()), pa.array(packed, pa.binary())],
                names=["key", "start", "end", "part", "prints"])

    def meet(group: pa.Table) -> pa.Table:
        """Spans of passages that have the same fingerprint at different places."""
        cells = np.frombuffer(b"".join(group.column("prints").to_pylist()), np.int64)
        # The same passage may come from two of its anchors.
        cells = np.unique(cells.reshape(-1, 3), axis=0)
        same = np.diff(cells[:, 0]) == 0
        found = cells[np.append(same, False) | np.append(False, same)]
        return pa.table({"key": found[:, 1], "start": found[:, 2], "end": found[:, 2] + PASSAGE})

    def remove(batches):
        for batch in batches:
            rows = []
            for value, spans in zip(batch.column(1), batch.column(2)):
                data, kept, end, count = value.as_buffer().to_pybytes(), [], 0, 0
                for a, b in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                    if a > end or not count:
                        kept.append(data[end:a])
                        count += 1
                    end = max(end, b)
                kept = b"".join([*kept, data[end:]])
                rows.append((len(data), len(data) - len(kept), count,
                             hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            a, b, c, digest, kept = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(c, pa.int64()), pa.array(digest, pa.string()),
                 *[pa.array(kept, pa.binary())] * with_text], names=names)

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    context = pa.schema([("key", pa.int64()), ("at", pa.int64()), ("before", pa.binary()),
                         ("after", pa.binary())])
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *["kept"] * with_text]
    found = materialize(texts.select("key", "text").mapInArrow(
        find, "key long, at long, lead long, until long"))
    suffixes = found.where("until = 0 and at >= 0").select("key", "at", "lead")
    place = F.xxhash64("key", "at")
    repeated = suffixes.groupBy("lead").agg(F.min(place).alias("one"), F.max(place).alias(
        "other")).where("one != other")
    places = suffixes.join(repeated, "lead", "left_semi").groupBy("key").agg(
        F.collect_set("at").alias("places"))
    contexts = texts.select("key", "text").join(places, "key").mapInArrow(
        cut, "key long, at long, before binary, after binary")
    # The second column spreads suffixes with the same leading bytes over several buckets.
    buckets = contexts.repartitionByRange(F.substring("after", 1, LEADING), F.xxhash64("key", "at"))
    matches = materialize(buckets.mapInArrow(
        match, "key long, start long, end long, part int, prints binary"))
    across = matches.where("part is not null").select("part", "prints").groupBy(
        "part").applyInArrow(meet, "key long, start long, end long")
    copies = (found.where(F.col("at") == -1).groupBy("key", "until").agg(
        F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) & (F.col("until") >= PASSAGE)))
    spans = (matches.where("part is null").select("key", "start", "end").union(across)
             .union(found.where("until > 0 and at >= 0").select("key", "at", "until"))
             .union(copies.select("key", F.lit(0).cast("long"), "until"))
             .groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))
    schema = (f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
              + ", kept binary" * with_text)
    return texts.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        remove, schema)
