"""Shards and whitened vectors against plain Python and numpy, on rows made up for the tests."""

from collections import Counter, defaultdict

import numpy as np

from burnwatch.llm.sharding import assign_shards, jump
from burnwatch.llm.whitening import whiten, whole_numbers


def plain_jump(key: int, shards: int) -> int:
    """Jump consistent hashing of one key, number by number."""
    stop, ahead = -1, 0
    while ahead < shards:
        stop = ahead
        key = (key * 2862933555777941757 + 1) % 2 ** 64
        ahead = int((stop + 1) * (2 ** 31 / ((key >> 33) + 1)))
    return stop


def test_jumps_equal_those_of_single_keys_and_few_move():
    keys = np.random.default_rng(1).integers(0, 2 ** 63, 20_000).astype(np.uint64) * np.uint64(2)
    before = jump(keys.copy(), 16)
    assert [plain_jump(int(k), 16) for k in keys[:3_000]] == before[:3_000].tolist()
    for shards in (1, 2, 17, 40):
        few, more = jump(keys.copy(), shards), jump(keys.copy(), shards + 1)
        moved = few != more
        assert (more[moved] == shards).all() and abs(moved.mean() - 1 / (shards + 1)) < 0.02
    assert max(Counter(before.tolist()).values()) < 1_450


def test_slots_have_no_gaps_and_equal_texts_lie_together(spark):
    rows = [(i, "same text" if i % 3 else f"text {i} é", i) for i in range(900)]
    rows += [(7, "same text", 1), (7, "other", 2), (None, None, 3), (None, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    found = assign_shards(docs, 5).collect()
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    by_shard = defaultdict(dict)
    for r in found:
        by_shard[r.shard][r.slot] = r.text_crc32
        assert r.grown_shard in (r.shard, 5)
    for slots in by_shard.values():
        assert sorted(slots) == list(range(len(slots)))
        same = [i for i, crc in slots.items() if crc == Counter(slots.values()).most_common(1)[0][0]]
        assert max(same) - min(same) == len(same) - 1
    assert len({r.shard for r in found if r.doc_id == 7}) == 1
    assert {r.size for r in found if r.doc_id is None} == {1}
    assert assign_shards(docs.limit(0)).count() == 0


def check_against_eigenvectors(found, x: np.ndarray, components: int):
    n, away = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(away.T @ away / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == n * min(components, x.shape[1])
    signs = {}
    for r in sorted(found, key=lambda r: (r.component, -abs(r.whitened))):
        e = values[r.component - 1]
        expected = away[r.vec_id] @ axes[:, r.component - 1] / np.sqrt(e)
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert abs(r.whitened - sign * expected) < 1e-8
        assert abs(r.explained - e / values.sum()) < 1e-10 and r.identity_error < 1e-9
        assert r.n == n and r.deviation == sum(
            (n * int(a) - int(s)) ** 2 for a, s in zip(x[r.vec_id], x.sum(0)))


def test_whitened_vectors_equal_eigenvectors(spark):
    rng = np.random.default_rng(3)
    for n, d, block in ((300, 40, 1.0), (50, 3, 5.0), (400, 12, 0.0)):
        x = (rng.normal(size=(n, d)) * 100 * np.exp(-block * np.arange(d) / d)).astype(int) + 100_000
        rows = [(i, v.tolist(), 1) for i, v in enumerate(x)]
        vectors = spark.createDataFrame(rows, "vec_id long, embedding array<long>, n int")
        check_against_eigenvectors(whiten(vectors).collect(), x, 8)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [0.5, 1.0]), (2, [1.5, 1.0]), (2, [1.5, 1.0]), (3, None), (4, [nan, 1.0]), (5, []),
            (6, [None, 1.0]), (7, [inf, 1.0]), (8, [1.0, 2.0, 3.0]), (None, [0.25, 1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors = vectors.withColumn("embedding", whole_numbers(vectors.embedding))
    found = whiten(vectors).collect()
    assert Counter((r.vec_id, r.n) for r in found) == {(1, 4): 2, (2, 4): 4, (8, 1): 3, (None, 4): 2}
    # Nothing varies along the second dimension, nor among vectors of which there is one.
    assert all((r.whitened is None) == (r.component > 1 or r.vec_id == 8) for r in found)
    assert whiten(vectors.limit(0)).count() == 0
