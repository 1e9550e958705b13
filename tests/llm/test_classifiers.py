import itertools
import random

import numpy as np
import pyarrow as pa

from tidewater.llm import quality_crf, toxicity
from tidewater.llm.quality_crf import MEASURES, LineChain
from tidewater.llm.textscan import text_slices


def made_up(n=800):
    """Documents made up for the test: some insulting, some mostly of signs, with labels for both."""
    rng = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("pa", "ro", "vine", "da", "sel")]
    rows, labels = [], []
    for i in range(n):
        toxic, good = int(rng.random() < 0.3), int(rng.random() < 0.7)
        lines = []
        for _ in range(rng.randint(1, 8)):
            line = [rng.choice(words) for _ in range(rng.randint(4, 30))]
            lines.append(" ".join(line) + "." if good or rng.random() < 0.2 else " ".join(w + "##" for w in line))
        if toxic:
            lines[-1] += " you wretched blockhead"
        rows.append((i, "\n".join(lines)))
        labels.append((i, good, toxic))
    rows += [(n, None), (n + 1, ""), (n + 2, " \n"), (None, "ka lo.")]
    return rows, [*labels, (n, None, None), (n + 9, 1, 1)]


def test_held_out_accuracy(spark):
    rows, labels = made_up()
    documents = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    truth = {i: (good, toxic) for i, good, toxic in labels}
    for module, score, folds, held, limit, which in ((quality_crf, "score_quality", 4, 2, 0.7, 0),
                                                     (toxicity, "score_toxicity", 5, 0, 0.5, 1)):
        scores = getattr(module, score)(documents, module.fit_on_sample(documents, labels_df, folds, held))
        found = scores.withColumn("held", module.held_out(folds, held)).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
        tested = [r for r in found if r.held and r.doc_id < 800]
        assert len(tested) > 100
        assert np.mean([(r.score >= limit) == truth[r.doc_id][which] for r in tested]) > 0.97


def test_without_labels_or_documents(spark):
    documents = spark.createDataFrame([(1, "some text here.", "x"), (2, None, None)], "doc_id bigint, text string, score string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert quality_crf.score_quality(documents, quality_crf.fit_on_sample(documents, labels)).count() == 2
    assert toxicity.score_toxicity(documents.limit(0), toxicity.fit_on_sample(documents, labels)).count() == 0


def test_chances_match_all_labellings():
    rng = np.random.default_rng(1)
    features, first = rng.normal(size=(9, 3 * MEASURES + 1)), np.array([0, 4, 4, 5, 9])
    chain = LineChain(rng.normal(size=3 * MEASURES + 1) / 3, rng.normal(size=(2, 2)))
    chances, pairs = chain.chances(features, first)
    expected, expected_pairs = np.zeros(9), np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        labellings = list(itertools.product((0, 1), repeat=b - a))
        weight = np.array([np.exp(sum(y * (features[a + k] @ chain.weights) for k, y in enumerate(ys))
                                  + sum(chain.follow[i, j] for i, j in zip(ys, ys[1:]))) for ys in labellings])
        for w, ys in zip(weight / weight.sum(), labellings):
            expected[a:b] += w * np.array(ys)
            for i, j in zip(ys, ys[1:]):
                expected_pairs[i, j] += w
    assert np.allclose(chances, expected) and np.allclose(pairs, expected_pairs)


def test_long_texts_are_learned_from_in_runs():
    first, good = quality_crf.cut_into_runs(np.array([0, 3, 3, 403, 604]), np.array([True, False, False, True]))
    assert first.tolist() == [0, 3, 203, 403, 603, 604] and good.tolist() == [True, False, False, True, True]
    rng = np.random.default_rng(2)
    bounds = np.array([0, 40_000, 40_005, 80_000])  # two texts of 40,000 lines: their label shows in the first measure
    measures = rng.random((80_000, MEASURES))
    measures[40_000:, 0] -= 1
    chain = quality_crf.fit(measures, bounds, np.array([True, False, False]), steps=60)
    chances = chain.chances(quality_crf.with_neighbours(measures[39_900:40_100], np.array([0, 100, 200])), np.array([0, 100, 200]))[0]
    assert (chances[:100] > 0.5).all() and (chances[100:] < 0.5).all()


def test_grams_are_of_characters():
    def grams(texts):
        found = [set() for _ in texts]
        for part in text_slices(pa.array(texts)):
            for text, bucket in zip(*toxicity.present_grams(part)):
                found[part.first_row + text].add(int(bucket))
        return found

    texts = ["", "abc", "über", "Straße 漢字かな", "🙂🙂🙂", "aaaaaaaa", "ABCD", "abcd", None, "né" * 9]
    alone = {}
    for n in toxicity.ORDERS:
        for gram in {(t or "")[i:i + n] for t in texts for i in range(len(t or "") - n + 1)}:
            alone[gram] = grams([gram])[0]
    expected = [set().union(*(alone[(t or "")[i:i + n]] for n in toxicity.ORDERS for i in range(len(t or "") - n + 1))) for t in texts]
    assert grams(texts) == expected
    assert [len(g) for g in expected[:8]] == [0, 0, 1, 8 + 6, 0, 2, 1, 1] and expected[6] == expected[7]
