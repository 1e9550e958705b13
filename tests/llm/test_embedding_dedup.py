import numpy as np

from tidewater.llm import embedding_dedup
from tidewater.llm.embedding_dedup import near_duplicate_vectors


def brute_force(vectors, least=0.95):
    usable = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and np.any(v) and len(v) == 16}
    ids = sorted(usable)
    unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
    near = unit @ unit.T >= least
    label = np.arange(len(ids))
    for _ in ids:
        label = np.array([label[row].min() for row in near])
    out = {i: (i, 0, i, True) for i, _ in vectors}
    return out | {i: (i, int(near[n].sum()) - 1, ids[label[n]], label[n] == n) for n, i in enumerate(ids)}


def made_up(rng, n):
    centres = rng.normal(size=(n // 4, 16))
    rows = [(i, (centres[rng.integers(len(centres))] + rng.normal(size=16) * rng.choice([0, 0.1, 0.2])).tolist()) for i in range(n)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0] * 3]
    return rows + [(n + k, v) for k, v in enumerate(odd)]


def check(spark, rows):
    found = {r.vec_id: tuple(r) for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    expected = brute_force(rows)
    assert found.keys() == expected.keys()
    return found, expected


def test_one_leaf_finds_every_link(spark):
    found, expected = check(spark, made_up(np.random.default_rng(1), 300))
    assert found == expected


def test_forest_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 60)
    monkeypatch.setattr(embedding_dedup, "BLOCK", 25)
    found, expected = check(spark, made_up(np.random.default_rng(2), 900))
    assert all(found[i][1] <= expected[i][1] for i in found)  # no pair is counted twice
    assert sum(f[1] for f in found.values()) >= 0.9 * sum(e[1] for e in expected.values())


def test_each_length_has_its_own_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 60)
    rng, rows, expected = np.random.default_rng(6), [], {}
    for width, n in ((16, 600), (24, 300), (3, 7), (1, 4)):
        centres = rng.normal(size=(n // 3 + 1, width))
        vectors = (centres[rng.integers(len(centres), size=n)] + rng.normal(size=(n, width)) * 0.05).astype(np.float32)
        unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
        links = (unit @ unit.T >= 0.95).sum(1) - 1
        expected |= {len(rows) + i: int(k) for i, k in enumerate(links)}
        rows += [(len(rows) + i, v) for i, v in enumerate(vectors.tolist())]
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    assert found.keys() == expected.keys() and all(found[i] <= expected[i] for i in found)
    assert all(found[i] == expected[i] for i in range(900, 911))  # too few to be split
    for first, end in ((0, 600), (600, 900)):
        assert sum(found[i] for i in range(first, end)) >= 0.95 * sum(expected[i] for i in range(first, end)) > 0


def test_large_group_of_near_copies_keeps_its_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "LEAF", 100)
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + rng.normal(size=(1000, 64)) * 0.175 * np.linalg.norm(vectors[0]) / 8
    vectors = vectors.astype(np.float32)
    unit = vectors / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<float>")
    found = {r.vec_id: r.n_links for r in near_duplicate_vectors(rows).collect()}
    assert expected.sum() > 500_000
    assert [found[i] for i in range(3000)] == expected.tolist()


def test_no_vectors(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert near_duplicate_vectors(empty).count() == 0
