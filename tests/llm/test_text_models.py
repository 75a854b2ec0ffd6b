"""Tokenizer, language and toxicity models on small texts made up for the tests."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from burnwatch.llm import bpe, language, toxicity

ODD_TEXTS = ["", "  ", None, "Hello, World's 123 ½²", "ΑΣ ΣΑΣ. İstanbul", "a<|endoftext|>b", "é x\x1cz",
             "日本語 テキスト", "ab" * 3000, "!!!!" * 500, "ﬁ ß ẞ", "can't I'LL we'Ve"]


def test_encoding_equals_the_tokenizers_library(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng = random.Random(1)
    texts = ODD_TEXTS + ["".join(chr(rng.randrange(32, 0x3000)) for _ in range(50)) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in bpe.encode_documents(docs).collect()}
    vocabulary = bpe.read_vocabulary()
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert bpe.decode(found[i].ids, vocabulary) == tokenizer.decode(ids, skip_special_tokens=False)


def test_word_probabilities_equal_those_over_all_labellings():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(6, 3)), rng.normal(size=(3, 3))
    first = np.array([True, False, False, True, False, False])
    expected = np.zeros((6, 3))
    for labels in itertools.product(range(3), repeat=6):
        weight = np.exp(sum(scores[i, y] for i, y in enumerate(labels)) + sum(
            moves[labels[i - 1], labels[i]] for i in range(1, 6) if not first[i]))
        expected[np.arange(6), labels] += weight
    expected /= expected.sum(1, keepdims=True)
    assert np.allclose(language.posteriors(scores, first, moves)[0], expected)


def test_languages_of_odd_texts(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(20)]
    rows += [(i, "der Hund und die Katze", "de") for i in range(20, 40)]
    rows += [(40, None, "en"), (41, "123 !", "de"), (42, "und die Katze", None), (42, "the dog", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = sorted((r.doc_id, r.lang_pred) for r in language.identify_languages(docs).collect())
    assert found[40:] == [(40, "und"), (41, "und"), (42, "de"), (42, "en")]
    unlabelled = language.identify_languages(docs.where("lang is null"))
    assert {r.lang_pred for r in unlabelled.collect()} == {"und"}


def test_rare_languages_are_learnt(spark):
    rows = [(i, "the cat and the dog", "en") for i in range(300)]
    rows += [(1000 + i, "ten kot i ten pies", "pl") for i in range(3)] + [(2000, "kot i pies", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(docs, sample=40).collect()}
    assert found[2000] == found[1000] == "pl" and found[0] == "en"


def test_toxicity_knows_misspelt_words(spark):
    clean = ["a quiet walk by the lake", "we had soup for lunch", "the train was late again"]
    rows = [(i, f"{clean[i % 3]} {'you grumblefoot' if i % 2 else ''} {clean[(i + 1) % 3]}", i % 2)
            for i in range(60)]
    docs = spark.createDataFrame(
        [(i, t) for i, t, _ in rows] + [(90, "what a grumblefooot he is"), (91, "soup by the lake"),
                                        (92, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r.score for r in toxicity.score_documents(docs, labels).collect()}
    assert found[90] > 0.5 > found[91] and 0 <= found[92] <= 1
    kept = toxicity.drop_toxic(docs, labels, 0.5)
    assert kept.columns == docs.columns and {91} <= {r.doc_id for r in kept.collect()}
    assert toxicity.score_documents(docs, labels.limit(0)).count() == 63
