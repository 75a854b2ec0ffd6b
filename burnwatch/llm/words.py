"""Characters, words and shingles of a text as numpy arrays, and models fitted on a few texts."""

from __future__ import annotations

import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SHINGLE = 5                                 # words in a shingle
ODD = np.uint64(0x9E3779B97F4A7C15)


def letters(text: str) -> np.ndarray:
    """Code points of a text in lower case; all that is no letter or digit becomes a blank,
    and one blank stands at either end."""
    spaced = "".join([" ", text.lower(), " "])
    codes = np.frombuffer(spaced.encode("utf-32-le", "surrogatepass"), np.uint32)
    if spaced.isascii():
        plain = (codes - 97 < 26) | (codes - 48 < 10)
    else:
        kinds, at = np.unique(codes, return_inverse=True)
        plain = np.array([chr(c).isalnum() for c in kinds])[at]
    return np.where(plain, codes, 32).astype(np.uint32)


def ngrams(codes: np.ndarray, n: int, buckets: int) -> np.ndarray:
    """Bucket of the character n-gram that starts at each of ``letters``; 0 for those that reach
    over the blank on either side of a word."""
    if len(codes) < n:
        return np.zeros(len(codes), np.int32)
    size = len(codes) - n + 1
    mixed = np.full(size, n, np.uint32)
    for i in range(n):
        mixed = (mixed ^ codes[i:i + size]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    inside = codes[1:] != 32
    whole = np.ones(size, bool)
    for i in range(n - 2):
        whole &= inside[i:i + size]
    found = np.zeros(len(codes), np.int32)
    found[:size] = np.where(whole, mixed % np.uint32(buckets - 1) + 1, 0)
    return found


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, so that equal ones stay equal and others look random."""
    values = (values ^ (values >> np.uint64(31))) * ODD
    return values ^ (values >> np.uint64(29))


def word_hashes(text: str) -> np.ndarray:
    """A 32-bit hash of each word, a run of letters and digits in any case."""
    return word_hashes_of(letters(text))


def word_hashes_of(codes: np.ndarray) -> np.ndarray:
    """``word_hashes`` of ``letters`` of a text."""
    edges = np.diff((codes != 32).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1) + 1, np.flatnonzero(edges == -1) + 1
    if not len(starts):
        return np.zeros(0, np.uint32)
    place = np.arange(len(codes)) - np.repeat(np.append(0, starts), np.diff(
        np.concatenate([[0], starts, [len(codes)]])))
    values = np.where(codes == 32, np.uint64(0), mixed(codes + (place.astype(np.uint64) << np.uint64(32))))
    return (mixed(np.add.reduceat(values, starts)) >> np.uint64(32)).astype(np.uint32)


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, labelled by its occurrence: the second
    time that a run comes up it counts as another shingle. A shorter text is one shingle."""
    if not len(words):
        return np.zeros(0, np.uint64)
    count = max(1, len(words) - size + 1)
    out = np.full(count, min(len(words), size), np.uint64)
    for i in range(min(size, len(words))):
        out = mixed(out + words[i:i + count])
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    if not new.all():
        at = np.arange(count)
        occurrence = at - np.maximum.accumulate(np.where(new, at, 0))
        out[order] = np.where(occurrence, mixed(ranked + occurrence.astype(np.uint64)), ranked)
    return out


def fit_on(docs: DataFrame, labels: dict, id_col: str, text_col: str, fit):
    """``fit(texts, labels)`` over the documents whose ids ``labels`` gives, in order of id; a
    null text is empty. The few texts meet in one task, so training costs no memory where the
    job was started."""
    def run(batches):
        rows = sorted((i, t or "") for batch in batches
                      for i, t in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        model = fit([t for _, t in rows], [labels[i] for i, _ in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())],
                                         names=["model"])

    rows = docs.where(F.col(id_col).isin(list(labels))).select(
        id_col, F.col(text_col).cast("string")).repartition(1)
    found = rows.mapInArrow(run, "model binary").collect() if labels else []
    return pickle.loads(found[0]["model"]) if found else fit([], [])


def whole_rows(docs: DataFrame, **keys) -> DataFrame:
    """``docs`` as one column ``row`` beside the given keys, so that no name of a key can clash
    with a column; ``select("row.*")`` gives the rows back."""
    row = F.struct(*[F.col("`" + c.replace("`", "``") + "`") for c in docs.columns])
    return docs.select(row.alias("row"), *[key.alias(name) for name, key in keys.items()])
