"""The language model against directly computed sums. All texts are made up for the test."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tidewater.llm import log_bilinear as lm

WORDS = "one two Two three four fünf　sechs seven. eight, nine\x0bten x\x00y".split(" ") + ["z" * 100, "Z" * 100]


def made_up_texts(seed: int, size: int) -> list[str | None]:
    """Words mostly follow the one they always follow."""
    draw, texts = random.Random(seed), []
    for _ in range(size):
        at, words = draw.randrange(len(WORDS)), []
        for _ in range(draw.choice([1, 20, 100])):
            at = (at + 1) % len(WORDS) if draw.random() < 0.9 else draw.randrange(len(WORDS))
            words.append(WORDS[at])
        texts.append(draw.choice([" ", "\n", " \t"]).join(words))
    return [*texts, "", None, " ", "unseen words only"]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text, "clash") for text in made_up_texts(1, 300)]
    return lm.learn(spark.createDataFrame(rows, "text string, word string").repartition(2))


def tokens(text):
    return [w.decode() for w in (text or "").encode().lower().split()] + [None]


def test_word_frequencies(spark, model):
    counts = Counter(t for text in made_up_texts(1, 300) for t in tokens(text))
    total, types = sum(counts.values()), len(counts)
    assert (model.tokens, model.types) == (total, types)
    given = [(i // 2 if i > 1 else None, text, 1.5) for i, text in enumerate(made_up_texts(2, 50))]
    found = lm.score_texts(spark.createDataFrame(given, "doc_id int, text string, row double").repartition(3), model).collect()
    want = [(i, len(tokens(t)), sum(counts[w] > 0 for w in tokens(t)),
             sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (types + 1))) for w in tokens(t))) for i, t, _ in given]
    key = lambda r: (str(r[0]), r[1], r[3])
    for got, due in zip(sorted(found, key=key), sorted(want, key=key)):
        assert tuple(got)[:3] == due[:3] and math.isclose(got.base_score, due[3], rel_tol=1e-9)
    assert sum(r.score for r in found) > 0.9 * sum(r.base_score for r in found)  # nearer to zero: learnt from order


def test_probabilities_add_up_to_one(model):
    classes = np.arange(len(model.class_weights))
    context = np.repeat(np.random.default_rng(0).integers(0, len(classes) + 1, (lm.CONTEXT, 1)), len(classes), axis=1)
    assert math.isclose(np.exp(lm.class_log_probabilities(model.vectors, classes, context)).sum(), 1, rel_tol=1e-5)
    own = lm.common_classes(model.common)[1]
    shares = Counter({k: 0.1 for k in range(lm.OWN_CLASSES, len(classes))})
    for row in model.counts.collect():
        place = model.common.index(bytes(row.word))
        shares[int(own[place])] += row.n + 0.1
    assert all(math.isclose(model.class_weights[k], share) for k, share in shares.items())


def test_classes_are_the_same_in_spark(spark):
    words = [b"a", b"", b"ab", b"abc", "été".encode(), lm.END]
    rows = spark.createDataFrame([(w,) for w in words], "word binary").select("word", lm.spark_class(lm.F.col("word")).alias("k"))
    assert all(r.k == lm.shared_class(bytes(r.word)) for r in rows.collect())


def test_long_texts_keep_their_context(monkeypatch):
    """Cut into small pieces and stretches, texts give the same classes and contexts."""
    texts = [((i,), (t or "").encode()) for i, t in enumerate(made_up_texts(3, 40))]
    numbers, classes = lm.common_classes([b"two", b"three", lm.END])

    def contexts():
        found = []
        for part in lm.stretches(iter(texts), numbers, classes):
            at = np.arange(part.carried, len(part.classes))
            found.append(np.vstack([part.classes[at], lm.context_classes(part.classes, part.begins, at)]))
        return np.concatenate(found, axis=1)

    whole = contexts()
    monkeypatch.setattr(lm, "CHUNK_BYTES", 9)
    monkeypatch.setattr(lm, "CHUNK_TOKENS", 3)
    assert (contexts() == whole).all()


def test_every_place_teaches(spark):
    """A few texts are enough to learn which word follows which."""
    texts = made_up_texts(1, 40)
    chance = np.full(lm.OWN_CLASSES + lm.SHARED_CLASSES, 1 / (lm.OWN_CLASSES + lm.SHARED_CLASSES))
    vectors = lm.Vectors(*(np.ones(shape, np.float32) for shape in (
        (len(chance) + 1, lm.DIMENSIONS), (lm.CONTEXT, lm.DIMENSIONS), (len(chance) + lm.GROUPS, lm.DIMENSIONS), len(chance) + lm.GROUPS)))
    parts = lm.stretches((((i,), (t or "").encode()) for i, t in enumerate(texts)), *lm.common_classes([b"two", lm.END]))
    assert lm.train_on(parts, vectors, chance, np.random.default_rng(0)) == sum(len(tokens(t)) for t in texts)
    learnt = lm.learn(spark.createDataFrame([(t,) for t in texts], "text string").repartition(2))
    found = lm.score_texts(spark.createDataFrame(list(enumerate(made_up_texts(2, 50))), "doc_id int, text string"), learnt).collect()
    assert sum(r.score for r in found) > 0.8 * sum(r.base_score for r in found)


def test_nothing_learnt(spark):
    model = lm.learn(spark.createDataFrame([], "text string"))
    found = lm.score_texts(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id int, text string"), model).collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in sorted(found)] == [(1, 3, 0, 0.0), (2, 1, 0, 0.0)]
    assert all(math.isfinite(r.score) for r in found)
    assert lm.score_texts(spark.createDataFrame([], "doc_id int, text string"), model).collect() == []
