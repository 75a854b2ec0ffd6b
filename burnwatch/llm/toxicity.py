"""Score texts for toxicity with averaged subword vectors and a linear softmax.

Every character n-gram has a vector; a passage of text is the average of its n-grams' vectors,
and a linear softmax gives the probability that it is toxic. Vectors and softmax are trained
jointly. As n-grams are shared between words, a misspelt insult scores like the word it comes
from. A text is as toxic as its most toxic passage, so one insult counts as much in a long
text as in a short one; training, which only knows labels of whole texts, follows the same
passage.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from burnwatch.llm.words import fit_on, letters, ngrams

NGRAMS = (3, 4, 5)
PASSAGE = 24                    # characters in a passage
BUCKETS, DIMENSIONS = 1 << 19, 4
EPOCHS, STEP, SHRINK = 50, 0.1, 1e-4
BLOCK = 1 << 20                 # characters of one text scored at once
# Documents of each label that a model is fitted on at most.
TOXIC_SAMPLE, CLEAN_SAMPLE = 1_000, 3_000


def passage_sums(values: np.ndarray) -> np.ndarray:
    """Sum over the passage that starts at each character."""
    width = min(PASSAGE, len(values))
    total = np.zeros(len(values) + 1)
    np.cumsum(values, out=total[1:])
    return (total[width:] - total[:-width]).astype(np.float32)


def blocks_of(texts: list[str], labels: list[int]) -> list[dict]:
    """Texts laid end to end in blocks of about a million characters, as n-gram buckets. The
    blanks between texts end every n-gram."""
    out, codes, known = [], [], []
    for i, (text, label) in enumerate(zip(texts, labels), 1):
        codes.append(letters(text))
        known.append(label)
        if sum(map(len, codes)) < BLOCK and i < len(texts):
            continue
        starts = np.concatenate([[0], np.cumsum([len(c) for c in codes])])
        joined = np.concatenate(codes)
        grams = [ngrams(joined, n, BUCKETS) for n in NGRAMS]
        counts = sum((g > 0).astype(np.int8) for g in grams)
        out.append({
            "grams": grams, "labels": np.array(known, float),
            "sizes": np.maximum(passage_sums(counts), 1.0),
            # Passages of a text end within it; a short text is one passage.
            "firsts": starts[:-1], "lasts": np.maximum(starts[:-1] + 1, starts[1:] - PASSAGE + 1),
        })
        codes, known = [], []
    return out


def slope_of(block: dict, folded: np.ndarray, bias: float) -> tuple[np.ndarray, float]:
    """Sum over a block's texts of the loss's slope by n-gram score and by bias, each text
    standing for its most toxic passage."""
    grams, sizes = block["grams"], block["sizes"]
    values = folded[grams[0]]
    for g in grams[1:]:
        values += folded[g]
    means = passage_sums(values)
    means /= sizes
    end = len(means)
    best = np.array([min(a, end - 1) + np.argmax(means[min(a, end - 1):b])
                     for a, b in zip(block["firsts"], block["lasts"])])
    error = 1 / (1 + np.exp(-means[best] - bias)) - block["labels"]
    cells = np.minimum(best[:, None] + np.arange(PASSAGE), len(values) - 1)
    share = np.repeat(error / sizes[best], PASSAGE)
    pull = sum(np.bincount(g[cells].ravel(), share, BUCKETS) for g in grams)
    pull[0] = 0
    return pull, error.sum()


def fit(texts: list[str], toxic: list[int], seed: int = 5) -> dict:
    """Train on texts with labels 0 and 1. Returns ``scores``, each n-gram's share in the
    logit of a passage that it belongs to, and ``bias``."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    # The difference between the softmax weights of the two classes is all that counts.
    softmax = np.append(np.ones(DIMENSIONS), -2.0)
    blocks = blocks_of(texts, toxic)

    def folded():
        out = vectors @ softmax[:-1].astype(np.float32)
        out[0] = 0
        return out

    means, squares = [0.0, 0.0], [0.0, 0.0]
    for epoch in range(1, EPOCHS + 1 if blocks else 1):
        scores = folded()
        parts = [slope_of(b, scores, softmax[-1]) for b in blocks]
        pull = sum(p[0] for p in parts) / len(texts)
        slopes = [np.outer(pull, softmax[:-1]).astype(np.float32) + SHRINK / BUCKETS * vectors,
                  np.append(pull @ vectors, sum(p[1] for p in parts) / len(texts))]
        scale = STEP * np.sqrt(1 - 0.99 ** epoch) / (1 - 0.9 ** epoch)
        for i, (of, slope) in enumerate(zip((vectors, softmax), slopes)):
            means[i] = 0.9 * means[i] + 0.1 * slope
            squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
            of -= scale * means[i] / (np.sqrt(squares[i]) + 1e-8)
    return {"scores": folded(), "bias": float(softmax[-1])}


def score(text: str, model: dict) -> float:
    """Probability that the most toxic passage of a text is toxic; of a text without words,
    that of an empty passage."""
    best = -np.inf
    for start in range(0, max(1, len(text)), BLOCK):
        codes = letters(text[start:start + BLOCK + PASSAGE])
        grams = [ngrams(codes, n, BUCKETS) for n in NGRAMS]
        sizes = np.maximum(passage_sums(sum((g > 0).astype(np.int8) for g in grams)), 1.0)
        sums = passage_sums(sum(model["scores"][g] for g in grams))
        best = max(best, (sums / sizes).max())
    return float(1 / (1 + np.exp(-best - model["bias"])))


def learn(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, allowed,
          toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> dict:
    """A model of labelled texts among ``docs``, chosen by a hash of the id: at most
    ``toxic_sample`` toxic and ``clean_sample`` clean ones."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select(
        F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("toxic")).where(
        allowed("_id")).join(docs.select(F.col(id_col).alias("_id")), "_id", "left_semi")
    order = F.xxhash64("_id", F.lit(3))
    chosen = {r["_id"]: r["toxic"] for toxic, most in ((1, toxic_sample), (0, clean_sample))
              for r in known.where(F.col("toxic") == toxic).orderBy(order, "_id").limit(
                  most).collect()}
    return fit_on(docs, chosen, id_col, text_col, fit)


def score_documents(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", allowed=lambda _: F.lit(True),
                    toxic_sample: int = TOXIC_SAMPLE, clean_sample: int = CLEAN_SAMPLE) -> DataFrame:
    """One row per input row: ``doc_id`` and ``score``, 0 to 1.

    The model is learnt from ``labels`` (``doc_id``, ``toxic``) whose id fulfils the condition
    ``allowed(name of the id column)``: from at most ``toxic_sample`` toxic and
    ``clean_sample`` clean documents. Labels other than 0 and 1 are ignored, and without
    labels every score is near the starting value of 0.12. Null texts count as empty; repeated
    rows give repeated results; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        learn(docs, labels, id_col, text_col, allowed, toxic_sample, clean_sample))

    def run(batches):
        for batch in batches:
            scores = [score(t.as_py() or "", model.value) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, score double")


def drop_toxic(docs: DataFrame, labels: DataFrame, least: float, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text scores below ``least``. Null and
    empty texts stay as long as an empty passage does."""
    model = docs.sparkSession.sparkContext.broadcast(
        learn(docs, labels, id_col, text_col, lambda _: F.lit(True)))

    # Only texts go to Python, and only scores come back.
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([score(t or "", model.value) for t in texts], dtype=float)

    return docs.where(scores(F.col(text_col).cast("string")) < least)
