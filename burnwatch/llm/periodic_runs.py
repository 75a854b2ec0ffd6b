"""Periodic runs of words: stretches that repeat with a fixed distance, such as looped output.

Words arrive one by one. Every block of a power of two words that is complete becomes a catcher:
it waits for itself at a distance of about two to four times its length, which is where a block
inside the first half of a square (a passage written twice in a row) comes up again. For each
length, only two catchers can meet the suffix that an arriving word completes, so a word costs a
number of comparisons that grows with the logarithm of the text's length. A catch is followed
word by word to both sides, and catches that belong together merge into one run.

Texts are laid end to end, longest first, with a separator between them that equals nothing, and
the words of a whole batch are compared at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

LEAST = 12                      # words in a run at least
FIRST_BLOCK = 4                 # catchers of this length and its doubles; they catch 7 words apart
ODD = np.uint64(0x9E3779B97F4A7C15)
CELLS = 1 << 21                 # words compared at once
BATCH_WORDS = 1 << 19           # words searched together; a longer text is searched alone


def doubled(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the windows of ``2 * size`` words, from those of ``size``."""
    out = hashes[:-size] * ODD + hashes[size:]
    return (out ^ (out >> np.uint64(32))) * ODD


def stretches(same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of each stretch of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], same, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def merged(low: np.ndarray, high: np.ndarray, period: np.ndarray, size: int):
    """Join catches of one period that overlap."""
    shift = period * (size + 1)
    order = np.argsort(low + shift)
    low, high, shift, period = (x[order] for x in (low, high, shift, period))
    reach = np.maximum.accumulate(high + shift)
    first = np.flatnonzero(np.append(True, (low + shift)[1:] > reach[:-1]))
    return low[first], np.maximum.reduceat(high, first), period[first]


def follow(words: np.ndarray, at: np.ndarray, period: np.ndarray, block: int):
    """How far words equal those ``period`` later, up to a block before and after the block that
    starts at each ``at``. Catches whose block differs after all come back empty."""
    low, high = [at[:0]], [at[:0]]
    for i in range(0, len(at), max(1, CELLS // (3 * block))):
        a, p = at[i:i + max(1, CELLS // (3 * block))], period[i:i + max(1, CELLS // (3 * block))]
        place = a[:, None] + np.arange(-block, 2 * block)
        other = place + p[:, None]
        differ = (place < 0) | (other >= len(words))
        differ |= words[np.maximum(place, 0)] != words[np.minimum(other, len(words) - 1)]
        before, after = differ[:, block - 1::-1], differ[:, block:]
        left = np.where(before.any(1), before.argmax(1), block)
        right = np.where(after.any(1), after.argmax(1), 2 * block)
        low.append(np.where(right < block, a, a - left))
        high.append(np.where(right < block, a, a + right))
    return np.concatenate(low), np.concatenate(high)


def catch(hashes: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """(start of the catcher, distance) of all windows that equal one of the two catchers whose
    distance is at least ``2 * block - 1`` and less than ``4 * block - 1``."""
    skip = 2 * block - 1
    arriving = hashes[skip:]
    catchers = np.repeat(hashes[::block], block)[:len(arriving)]
    near = np.flatnonzero(arriving == catchers[:len(arriving)])
    far = np.flatnonzero(arriving[block:] == catchers[:len(arriving) - block]) + block \
        if len(arriving) > block else near[:0]
    at = np.concatenate([near // block * block, (far // block - 1) * block])
    return at, np.concatenate([near, far]) + skip - at


def split_periodic(at, period, block, runs):
    """Settle catches whose block itself is periodic, without comparing words.

    Such a block lies in one known run of short period, and so does the place where it comes up
    again. Inside one run there is nothing new. Between two runs, the stretch is known exactly
    unless the runs begin or end at the same distance. Returns the stretches that are known and
    which catches are left to follow.
    """
    starts, ends, periods = runs
    short = np.flatnonzero(periods <= block // 2)
    nothing = (at[:0], at[:0], at[:0])
    if not len(short) or not len(at):
        return nothing, np.ones(len(at), bool)
    short = short[np.argsort(starts[short], kind="stable")]
    starts, ends = starts[short], ends[short]
    widest = np.maximum.accumulate(ends * len(ends) + np.arange(len(ends))) % len(ends)

    def cover(x):
        last = np.searchsorted(starts, x, "right") - 1
        run = widest[np.maximum(last, 0)]
        return run, (last >= 0) & (ends[run] >= x + block)

    (a, in_a), (b, in_b) = cover(at), cover(at + period)
    both = in_a & in_b
    aligned = (ends[b] - ends[a] == period) | (starts[b] - starts[a] == period)
    known = both & ~aligned & (a != b)
    low = np.maximum(starts[a], starts[b] - period)[known]
    high = np.minimum(ends[a], ends[b] - period)[known]
    return (low, high, period[known]), ~both | (aligned & (a != b))


def runs_of(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs in texts laid end to end.

    ``words`` holds a number per word and a different negative one after each text; ``sizes``
    are the texts' words, falling.
    """
    found = []
    for period in range(1, min(2 * FIRST_BLOCK - 1, len(words))):
        low, high = stretches(words[:-period] == words[period:])
        long = high - low >= LEAST - period
        found.append(np.stack([low[long], high[long] + period, np.full(long.sum(), period)]))
    runs = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)

    hashes = (words.astype(np.uint64) ^ (words.astype(np.uint64) >> np.uint64(31))) * ODD
    block = 1
    ends = np.cumsum(sizes + 1)
    while True:
        # Only texts that can hold a square of the next catchers matter from here on.
        count = np.searchsorted(-sizes, -max(LEAST, 8 * block - 2), "right")
        if not count:
            break
        size = ends[count - 1]
        hashes = doubled(hashes[:size], block)
        block *= 2
        if block < FIRST_BLOCK:
            continue
        at, period = catch(hashes, block)
        known, left = split_periodic(at, period, block, runs)
        low, high = follow(words[:size], at[left], period[left], block)
        low, high, period = (np.concatenate(x) for x in zip((low, high, period[left]), known))
        square = high > low
        if square.any():
            low, high, period = merged(low[square], high[square], period[square], len(words))
            square = high - low >= period
            runs = np.concatenate([runs, np.stack([low, high + period, period])[:, square]], axis=1)
    # A run also repeats with multiples of its period; the smallest one counts.
    runs = runs[:, np.lexsort((runs[2], runs[1], runs[0]))]
    new = np.append(True, (np.diff(runs[:2], axis=1) != 0).any(0))[:runs.shape[1]]
    return runs[:, new].T


def search(texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """For each text its runs (start, length, period) and the text without repetitions."""
    split = [t.split() for t in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(split[i]))
    numbers, line = {}, []
    for place, i in enumerate(order, 1):
        line += [numbers.setdefault(w, len(numbers)) for w in split[i]]
        line.append(-place)
    sizes = np.array([len(split[i]) for i in order], np.int64)
    runs = runs_of(np.array(line, np.int64), sizes)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    owner = np.searchsorted(firsts, runs[:, 0], "right") - 1
    cuts = np.searchsorted(owner, np.arange(len(order) + 1))
    out = [None] * len(texts)
    for place, i in enumerate(order):
        own, words = runs[cuts[place]:cuts[place + 1]] - [firsts[place], firsts[place], 0], split[i]
        if len(own):
            marks = np.zeros(len(words) + 1, np.int64)
            np.add.at(marks, own[:, 0] + own[:, 2], 1)
            np.add.at(marks, own[:, 1], -1)
            words = [words[j] for j in np.flatnonzero(np.cumsum(marks[:-1]) == 0)]
        out[i] = (own - own[:, :1] * [0, 1, 0], b" ".join(words))
    return out


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: its id as ``doc_id``, ``n_words``, ``runs``, a list of (``start``,
    ``length``, ``period``) in words by start and period, and ``collapsed``, the words left when
    each run keeps only its first period, joined by a blank.

    A run is a stretch of at least 12 words and two periods in which words one period apart are
    equal; it is as long as it can be and its period as short. Words are what white space
    (ASCII) separates. Null and empty texts have no words and no runs; repeated rows give
    repeated results; other columns are ignored. A text is searched in one task, whatever its
    length.
    """
    def run(batches):
        for batch in batches:
            texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1)]
            done, group, size = [], [], 0
            for i, text in enumerate(texts):
                group.append(text)
                size += len(text) // 6
                if size >= BATCH_WORDS or i == len(texts) - 1:
                    done += search(group)
                    group, size = [], 0
            table = np.concatenate([r for r, _ in done]) if done else np.zeros((0, 3), np.int64)
            runs = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0] + [len(r) for r, _ in done]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in table.T],
                                           names=["start", "length", "period"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.split()) for t in texts], pa.int64()), runs,
                 pa.array([t for _, t in done], pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, n_words long, "
             "runs array<struct<start: long, length: long, period: long>>, collapsed string")
