"""Periodic runs against a search of every period, on word sequences made up for the test."""

import random

from burnwatch.llm.periodic_runs import find_runs, search


def plain_runs(words: list) -> list[tuple]:
    """Every maximal stretch of at least 12 words and two periods, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            end = i
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - i >= max(12, 2 * period):
                found.setdefault((i, end + period), period)
            i = end + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain_collapsed(words: list, runs: list[tuple]) -> str:
    gone = {i for a, n, p in runs for i in range(a + p, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def made_up_texts(rng: random.Random) -> list[list[str]]:
    texts = [[], ["a"], ["a"] * 11, ["a"] * 12, ["a"] * 900, list("ab") * 6 + list("b" * 30)]
    for letters in (1, 2, 3, 30):
        for _ in range(60):
            words = [f"w{rng.randrange(letters)}" for _ in range(rng.randrange(120))]
            for _ in range(rng.randrange(4)):
                at = rng.randrange(len(words) + 1)
                piece = words[at:at + rng.randrange(1, 60)]
                words[at:at] = piece * rng.randrange(1, 5)
            texts.append(words)
    # Runs of runs, whose blocks are periodic themselves.
    for n in (5, 17, 40, 130):
        texts.append((["a"] * n + ["b"]) * 5 + ["a"] * (n // 2))
        texts.append((["a", "b"] * n + ["a"] * n) * 3 + ["c"])
        texts.append(["a"] * n + ["b"] + ["a"] * (n + 3) + ["b"] + ["a"] * n + ["b"] + ["a"] * 9)
        texts.append((["a"] * n + ["b"] * (n + 1)) * 2 + ["a"] * (2 * n))
    return texts


def test_runs_equal_search_of_all_periods():
    for seed in range(4):
        texts = made_up_texts(random.Random(seed))
        for words, (runs, left) in zip(texts, search([" ".join(t).encode() for t in texts])):
            expected = plain_runs(words)
            assert [tuple(r) for r in runs.tolist()] == expected, words
            assert left.decode() == plain_collapsed(words, expected)


def test_long_periodic_texts_take_no_square_of_their_length():
    many = 200_000
    (a, _), (b, _), (c, _) = search([b"x " * many, b"a b c " * many, (b"a " * 9_999 + b"b ") * 20])
    assert a.tolist() == [[0, many, 1]] and b.tolist() == [[0, 3 * many, 3]]
    assert [0, 200_000, 10_000] in c.tolist() and len(c) == 21


def test_rows_with_null_empty_and_repeated_texts(spark):
    # A no-break space is part of a word; only ASCII white space separates words.
    text = "start " + "one two\tthree\n" * 5 + "end\u00a0here"
    rows = [(1, text, 5), (1, text, 6), (None, text, 7), (2, None, 8), (3, "", 9), (4, " \t", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = sorted(find_runs(docs).collect(), key=lambda r: (r.doc_id or 0, r.n_words))
    assert [(r.doc_id, r.n_words, [tuple(x) for x in r.runs]) for r in found] == [
        (None, 17, [(1, 15, 3)]), (1, 17, [(1, 15, 3)]), (1, 17, [(1, 15, 3)]), (2, 0, []),
        (3, 0, []), (4, 0, [])]
    assert found[0].collapsed == "start one two three end\u00a0here" and found[4].collapsed == ""
    assert find_runs(docs.limit(0)).count() == 0
