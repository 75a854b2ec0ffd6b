"""Identify languages word by word with a linear-chain conditional random field.

Each word gets a score per language from its character n-grams, its first and last letters and
the word itself; learned transitions tie neighbouring words together, so a text may switch
languages and a foreign name does not. Forward-backward gives every word's probabilities, and
the language of a text is the one that most of it is in. The chains of a whole batch of texts
run side by side: each is cut into stretches whose effect on any start is worked out at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from burnwatch.llm.words import fit_on, letters, ngrams, word_hashes_of

UNKNOWN = "und"
NGRAMS = (2, 3, 4)              # those that hold a blank are a word's first or last letters
BUCKETS = 1 << 18
SAMPLE = 1_000                  # documents that a model is fitted on at most
SWITCH = 25                     # words between changes of language in training texts
EPOCHS, STEP = 25, 0.1
CHARACTERS = 2_000_000          # of texts labelled side by side


def chain(emitted: np.ndarray, first: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Forward messages of chains laid end to end, each scaled to sum to one. ``emitted`` has a
    row of weights per word, ``first`` marks where a chain starts, ``moves[i, j]`` weighs the
    step from label i to j."""
    n, labels = emitted.shape
    steps = max(1, int(np.sqrt(n)))
    lanes = -(-n // steps)
    # Cells are laid out as (step, label, lane), so that each step is one product of matrices.
    cells = np.ones((lanes * steps, labels))
    cells[:n] = emitted
    cells = np.ascontiguousarray(cells.reshape(lanes, steps, labels).transpose(1, 2, 0))
    starting = np.ones(lanes * steps, bool)
    starting[:n] = first
    starting = [np.flatnonzero(s) for s in starting.reshape(lanes, steps).T]

    def step(message: np.ndarray, t: int) -> np.ndarray:
        """``message`` has the label first and the lane last."""
        moved = (moves.T @ message.reshape(labels, -1)).reshape(message.shape)
        new = starting[t]
        if len(new):
            moved[..., new] = message[..., new].sum(0)
        return moved

    # What each stretch makes of any message that enters it.
    through = np.repeat(np.eye(labels)[:, :, None], lanes, axis=2)
    for t in range(steps):
        through = step(through, t) * cells[t][:, None]
        if t % 8 == 7 or t == steps - 1:
            through /= through.sum((0, 1))
    entering = np.empty((labels, lanes))
    message = np.full(labels, 1 / labels)
    for lane in range(lanes):
        entering[:, lane] = message
        message = through[:, :, lane] @ message
        message /= message.sum()
    out = np.empty_like(cells)
    message = entering
    for t in range(steps):
        message = step(message, t) * cells[t]
        message /= message.sum(0)
        out[t] = message
    return out.transpose(2, 0, 1).reshape(-1, labels)[:n]


def posteriors(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray):
    """Probability of each label for each word, and the expected number of steps between
    labels within chains."""
    emitted = np.exp(scores - scores.max(1, keepdims=True)) + 1e-12
    moves = np.exp(transitions - transitions.max())
    forward = chain(emitted, first, moves)
    last = np.append(first[1:], True)
    backward = chain(emitted[::-1], last[::-1], moves.T)[::-1]
    each = forward * backward / emitted
    inner = np.flatnonzero(~first)
    pairs = forward[inner - 1][:, :, None] * moves * backward[inner][:, None]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return each / each.sum(1, keepdims=True), pairs.sum(0)


def features(texts: list[str]):
    """Buckets of the n-grams at each character of the texts laid end to end, the first
    character of each word, the words' own buckets, and the number of words per text."""
    codes = [letters(t) for t in texts]
    joined = np.concatenate(codes)
    edges = np.diff((joined != 32).astype(np.int8))
    starts = np.flatnonzero(edges == 1)         # the blank before a word belongs to it
    ends = np.cumsum([len(c) for c in codes])
    counts = np.diff(np.append(0, np.searchsorted(starts, ends)))
    whole = (word_hashes_of(joined) % np.uint32(BUCKETS - 1) + 1).astype(np.int32)
    return [ngrams(joined, n, BUCKETS) for n in NGRAMS], starts, whole, counts


def word_scores(found, weights: np.ndarray) -> np.ndarray:
    grams, starts, whole, _ = found
    if not len(starts):
        return np.zeros((0, weights.shape[1]))
    values = weights[grams[0]]
    for g in grams[1:]:
        values += weights[g]
    return np.add.reduceat(values, starts, axis=0).astype(float) + weights[whole]


def mixed_texts(texts: list[str], labels: list[int], seed: int = 11):
    """Stretches of all texts in random order, as one text that switches between languages,
    with the label of each stretch."""
    parts = []
    for text, label in zip(texts, labels):
        words = text.split()
        parts += [(" ".join(words[i:i + SWITCH]), label) for i in range(0, len(words), SWITCH)]
    order = np.random.default_rng(seed).permutation(len(parts))
    return [parts[i][0] for i in order], np.array([parts[i][1] for i in order], int)


def fit(texts: list[str], languages: list[str]) -> dict:
    """Train by gradient steps on the likelihood of all words' labels."""
    names = sorted(set(languages))
    if not names:
        return {"names": [], "weights": None, "transitions": None}
    parts, labels = mixed_texts(texts, [names.index(x) for x in languages])
    found = features(parts or [""])
    grams, starts, whole, counts = found
    truth = np.repeat(labels, counts) if len(labels) else np.zeros(0, int)
    weights = np.zeros((BUCKETS, len(names)), np.float32)
    transitions = np.zeros((len(names), len(names)))
    if len(truth) < 2:
        return {"names": names, "weights": weights, "transitions": transitions}
    first = np.arange(len(truth)) == 0
    steps = np.zeros_like(transitions)
    np.add.at(steps, (truth[:-1], truth[1:]), 1)
    # The n-grams of a word share its error; those between words have bucket 0.
    word = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(grams[0]))))
    lead = starts[0]
    squares = np.zeros_like(weights)
    for _ in range(EPOCHS):
        each, pairs = posteriors(word_scores(found, weights), first, transitions)
        each[np.arange(len(truth)), truth] -= 1
        slope = np.empty_like(weights)
        for k in range(len(names)):
            error = each[:, k]
            slope[:, k] = np.bincount(whole, error, BUCKETS) + sum(
                np.bincount(g[lead:], error[word], BUCKETS) for g in grams)
        slope[0] = 0
        squares += slope ** 2
        weights -= STEP * slope / (np.sqrt(squares) + 1e-6)
        transitions += STEP * 10 * (steps - pairs) / len(truth)
    return {"names": names, "weights": weights, "transitions": transitions}


def predict(texts: list[str], model: dict) -> list[tuple[str, float]]:
    """Language and its share of each text; unknown with 0 for a text without letters."""
    if not model["names"]:
        return [(UNKNOWN, 0.0)] * len(texts)
    found = features(texts)
    counts = found[3]
    ends = np.cumsum(counts)
    first = np.zeros(int(ends[-1]), bool)
    first[(ends - counts)[counts > 0]] = True
    out = []
    if len(first):
        each, _ = posteriors(word_scores(found, model["weights"]), first, model["transitions"])
        total = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
    for text, n, end in zip(texts, counts, ends):
        if not n or not any(map(str.isalpha, text)):
            out.append((UNKNOWN, 0.0))
            continue
        shares = (total[end] - total[end - n]) / n
        best = int(shares.argmax())
        out.append((model["names"][best], float(min(1.0, max(0.0, shares[best])))))
    return out


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", allowed=lambda _: F.lit(True),
                       sample: int = SAMPLE) -> DataFrame:
    """One row per input row: ``doc_id``, ``lang_pred`` and ``score``, the share of the text's
    words in that language by their probabilities.

    The model is learnt from documents with a language whose id fulfils the condition
    ``allowed(name of the id column)``: from ``sample`` of them at most, dealt to the languages
    in turn, so that all documents of a rare language are among them. Texts that are null or
    have no letter are ``und`` with score 0, and so is every text when no document has a
    language. Repeated rows give repeated results; other columns are ignored.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull() & allowed(id_col))
    order = [F.xxhash64(id_col, F.lit(5)), F.col(id_col)]
    turn = F.row_number().over(Window.partitionBy(lang_col).orderBy(*order)).alias("turn")
    rows = (known.select(id_col, lang_col, turn).where(F.col("turn") <= sample)
            .orderBy("turn", *order, lang_col).limit(sample).collect())
    languages = {r[0]: r[1] for r in rows}
    model = docs.sparkSession.sparkContext.broadcast(
        fit_on(known, languages, id_col, text_col, fit))

    def run(batches):
        for batch in batches:
            texts, found, size = [], [], 0
            for text in batch.column(1):
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size > CHARACTERS:
                    found += predict(texts, model.value)
                    texts, size = [], 0
            found += predict(texts, model.value) if texts else []
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())],
                names=["doc_id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")
