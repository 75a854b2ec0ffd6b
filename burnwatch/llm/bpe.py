"""Byte-pair encoding and decoding with a stored vocabulary of word-end tokens.

Texts are normalised and split as the tokenizer file says (composed characters, lower case,
white space dropped). Each word is merged with a segment tree over the ranks of its adjacent
pairs: the root names the leftmost pair of lowest rank, merging it updates three leaves in
logarithmic time, and the word is done when no pair can merge. A word of ``n`` bytes thus
costs ``n log n`` steps however long it is. The trees of many words are kept side by side in
one array, so that a step of all of them is a few array operations.
"""

from __future__ import annotations

import hashlib
import json
import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

WORD_END = "</w>"
# Contractions, runs of letters, single digits, runs of other visible characters.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# The same split for texts of Latin letters and common signs, where it is much faster.
LATIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")
NOT_LATIN = re.compile("[^\t-\r\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2010-\u2027\u20ac]")
# Words whose encoding a worker remembers before it starts afresh, texts encoded at once, and
# array cells that hold the trees of words merged side by side.
REMEMBERED_WORDS, CHARACTERS_AT_ONCE, CELLS_AT_ONCE = 200_000, 500_000, 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary: visible
    Latin-1 characters stand for themselves, the rest take the characters from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(0x100 + hidden.index(b)) for b in range(256)]


def read_vocabulary(path: str | None = None) -> dict:
    """The tokenizer file as plain tables. ``pairs`` holds the pairs that merge as
    ``left id * 2**32 + right id`` in ascending order, ``ranks`` the rank of each and
    ``merged`` the resulting id by rank; ``inside`` and ``last`` give the id of each byte
    within and at the end of a word, ``tokens`` the text of each id, ``special`` the ids of
    special tokens by their text."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    ids = stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    texts = {i: t for t, i in ids.items()} | {i: t for t, i in special.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
    pairs = np.array([(ids[a] << 32) + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return {
        "pairs": pairs[order], "ranks": order,
        "merged": np.array([ids[a + b] for a, b in merges], np.int64),
        "inside": np.array([ids[c] for c in byte_symbols()], np.int64),
        "last": np.array([ids[c + WORD_END] for c in byte_symbols()], np.int64),
        "tokens": [texts.get(i, "") for i in range(max(texts) + 1)],
        "special": special,
    }


def merge_words(words: list[bytes], vocabulary: dict) -> list[bytes]:
    """Ids of each non-empty word after all merges, as little-endian 32-bit integers."""
    out: list = [None] * len(words)
    by_width: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_width.setdefault(max(4, 1 << (len(word) + 1).bit_length()), []).append(i)
    for width, members in by_width.items():
        step = max(1, CELLS_AT_ONCE // width)
        for start in range(0, len(members), step):
            part = members[start:start + step]
            for i, ids in zip(part, merge_side_by_side([words[i] for i in part], width,
                                                       vocabulary)):
                out[i] = ids
    return out


def merge_side_by_side(words: list[bytes], width: int, vocabulary: dict) -> list[bytes]:
    """``merge_words`` for words of at most ``width - 2`` bytes; ``width`` is a power of two.

    Symbols stand at positions 1 to n of a row, between cells of -1. Leaf ``p`` of a row's
    tree is ``rank * width + p`` of the pair that starts at ``p``, so the smallest value is
    the lowest rank and, among equals, the leftmost."""
    pairs, merged = vocabulary["pairs"], vocabulary["merged"]
    never = np.int64(len(pairs)) * width
    sizes = np.array([len(w) for w in words])
    ids = np.full((len(words), width), -1, np.int64)
    columns = np.arange(width)
    inside = (columns >= 1) & (columns <= sizes[:, None])
    data = np.frombuffer(b"".join(words), np.uint8)
    ids[inside] = vocabulary["inside"][data]
    ends = np.cumsum(sizes) - 1
    ids[np.arange(len(words)), sizes] = vocabulary["last"][data[ends]]

    def leaf(left, right, at):
        key = (left << 32) + right
        found = np.minimum(np.searchsorted(pairs, key), len(pairs) - 1)
        fits = (pairs[found] == key) & (left >= 0) & (right >= 0)
        return np.where(fits, vocabulary["ranks"][found] * width + at, never)

    tree = np.full((len(words), 2 * width), never, np.int64)
    tree[:, width:-1] = leaf(ids[:, :-1], ids[:, 1:], columns[:-1])
    level = width
    while level > 1:
        tree[:, level // 2:level] = tree[:, level:2 * level].reshape(len(words), -1, 2).min(2)
        level //= 2
    # From here on, cells are addressed in flat arrays: that of a row's column, or tree node.
    after = np.tile(np.minimum(columns + 1, width - 1), len(words))
    before = np.tile(np.maximum(columns - 1, 0), len(words))
    tree, ids = tree.ravel(), ids.ravel()

    row = np.arange(len(words))
    while True:
        root = tree.take(2 * width * row + 1)
        going = root < never
        row, root = row[going], root[going]
        if not len(row):
            break
        cell, node = width * row, 2 * width * row
        at = root % width
        gone = after.take(cell + at)
        right, left = after.take(cell + gone), before.take(cell + at)
        new = merged.take(root // width)
        ids[cell + at], ids[cell + gone] = new, -1
        after[cell + at], before[cell + right] = right, at
        tree[node + width + gone] = never
        tree[node + width + at] = leaf(new, ids.take(cell + right), at)
        tree[node + width + left] = leaf(ids.take(cell + left), new, left)
        for p in (gone + width, at + width, left + width):
            for _ in range(width.bit_length() - 1):
                smaller = np.minimum(tree.take(node + p), tree.take(node + (p ^ 1)))
                p = p >> 1
                tree[node + p] = smaller
    ids = ids.reshape(len(words), width)
    keep = ids >= 0
    flat = ids[keep].astype("<u4").tobytes()
    ends = [0, *(4 * np.cumsum(keep.sum(1))).tolist()]
    return [flat[a:b] for a, b in zip(ends, ends[1:])]


def split_words(text: str, special: dict) -> list[str]:
    """Words of a text after normalisation. A special token written out in the text is one
    word, marked by a leading blank, which no other word holds."""
    parts = [text]
    if "<|" in text:
        parts = re.split("(" + "|".join(map(re.escape, special)) + ")", text)
    words: list[str] = []
    for part in parts:
        if part in special:
            words.append(" " + part)
        elif NOT_LATIN.search(part):
            cleaned = normalizers.Sequence(
                [normalizers.NFC(), normalizers.Lowercase()]).normalize_str(part)
            split = pre_tokenizers.Split(Regex(WORDS), "removed", invert=True)
            words += [w for w, _ in split.pre_tokenize_str(cleaned)]
        else:
            words += LATIN_WORDS.findall(part.lower())
    return words


def decode(ids: bytes, vocabulary: dict) -> str:
    """Token texts of encoded ids, separated by blanks: what a file that names no decoder
    defines as decoded text."""
    tokens = vocabulary["tokens"]
    return " ".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()])


def encode_texts(texts: list[str], vocabulary: dict, known: tuple[dict, dict]):
    """Yield the ids of each text (little-endian unsigned 32-bit integers) and the decoded
    text. ``known`` remembers the ids and the decoded form of words met before."""
    special = vocabulary["special"]
    split = [split_words(text, special) for text in texts]
    ids_of, text_of = known
    if len(ids_of) > REMEMBERED_WORDS:
        ids_of.clear()
        text_of.clear()
    new = list(set().union(*split).difference(ids_of)) if split else []
    ordinary = [w for w in new if w[0] != " "]
    ids_of.update(zip(ordinary, merge_words([w.encode() for w in ordinary], vocabulary)))
    ids_of.update((w, special[w[1:]].to_bytes(4, "little")) for w in new if w[0] == " ")
    text_of.update((w, decode(ids_of[w], vocabulary)) for w in new)
    for words in split:
        yield b"".join([ids_of[w] for w in words]), " ".join([text_of[w] for w in words])


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     vocabulary_path: str | None = None, with_ids: bool = True) -> DataFrame:
    """Encode and decode every text.

    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (binary, little-endian
    unsigned 32-bit integers; left out without ``with_ids``), ``ids_sha256`` and
    ``decoded_sha256``. A null text counts as empty and has no tokens; repeated rows give
    repeated results; other columns of ``docs`` are ignored. The vocabulary, read once where
    the job starts and sent to the workers, has a fixed size.
    """
    # Each worker's copy of the broadcast also keeps the words it has encoded, across tasks.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"vocabulary": read_vocabulary(vocabulary_path), "known": ({}, {})})

    def run(batches):
        vocabulary, known = shared.value["vocabulary"], shared.value["known"]
        for batch in batches:
            for start, texts in slices(batch.column(1)):
                rows = [(len(ids) // 4, ids if with_ids else None,
                         hashlib.sha256(ids).hexdigest(),
                         hashlib.sha256(decoded.encode()).hexdigest())
                        for ids, decoded in encode_texts(texts, vocabulary, known)]
                n, ids, a, b = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(n, pa.int64()),
                     *[pa.array(ids, pa.binary())] * with_ids,
                     pa.array(a, pa.string()), pa.array(b, pa.string())], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "n_tokens", *["ids"] * with_ids, "ids_sha256", "decoded_sha256"]
    schema = (f"doc_id {kind}, n_tokens long, " + "ids binary, " * with_ids
              + "ids_sha256 string, decoded_sha256 string")
    return docs.select(F.col(id_col), F.col(text_col).cast("string")).mapInArrow(run, schema)


def slices(column, characters: int = CHARACTERS_AT_ONCE):
    """Cut a column of texts into runs of about ``characters``, each with its first row."""
    start, texts, size = 0, [], 0
    for text in column:
        texts.append(text.as_py() or "")
        size += len(texts[-1])
        if size >= characters:
            yield start, texts
            start, texts, size = start + len(texts), [], 0
    if texts:
        yield start, texts
