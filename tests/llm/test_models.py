import os
import random

import numpy as np
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from leadspark.llm import language_model, quality, token_counts
from llm.helpers import ODD, SCHEMA, documents, prose


def test_quality_on_held_out_texts(spark):
    rng = random.Random(5)
    texts = prose(400)
    bad = set(range(0, 400, 5))
    for i in bad:  # made-up junk: signs after words, or repeated words
        texts[i] = " ".join(w + rng.choice(["###", "$$$"]) if i % 2 else f"{w} {w}" for w in texts[i].split())
    docs = documents(spark, texts + ODD)
    rows = [(i, int(i not in bad)) for i in range(300)] + [(None, 1), (1, None), (400, 1), (2, 7)]
    model = quality.train_quality_model(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
    scored = {r.doc_id: r.quality_score for r in quality.with_quality(docs, model).collect()}
    assert len(scored) == len(texts) + len(ODD) and all(0 <= s <= 1 for s in scored.values())
    right = [(scored[i] >= 0.3) == (i not in bad) for i in range(300, 400)]
    assert np.mean(right) > 0.95


def test_quality_without_labels_is_one_half(spark):
    docs = documents(spark, ["a", None])
    model = quality.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.quality_score for r in quality.with_quality(docs, model).collect()] == [0.5, 0.5]
    assert quality.with_quality(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_hinge_descent_reaches_the_optimum():
    rng = np.random.default_rng(0)
    rows = [np.sort(rng.choice(8, 3, replace=False)) for _ in range(60)]
    good = np.array([r[0] < 2 for r in rows])
    values = [np.full(3, 3 ** -0.5) for _ in rows]
    w = quality.hinge_descent(rows, values, good, passes=3000)

    def loss(w):
        y, n = np.where(good, 1, -1), len(good)
        cost = np.where(good, n / 2 / good.sum(), n / 2 / (~good).sum())
        return w @ w / 2 + (cost * np.maximum(0, 1 - y * np.array([w[r] @ v for r, v in zip(rows, values)]))).sum()
    least = loss(w)
    for _ in range(200):
        step = np.zeros_like(w)
        step[:8] = rng.normal(0, 0.05, 8)
        assert loss(w + step) >= least - 0.02


def test_language_model_counts_and_gain(spark):
    rng = random.Random(1)
    # Two made-up languages: the word before tells which words can follow.
    texts = [" ".join(rng.choices([f"{'AB'[i % 2]}{k}" for k in range(30)], k=40)) for i in range(300)]
    train, rest = texts[:200], texts[200:] + ODD
    model = language_model.train_language_model(documents(spark, train), frequent=20)
    words = [w for t in train for w in language_model.words_of(t)]
    counts = {w: words.count(w) for w in set(words)}
    assert (model.tokens, model.distinct) == (len(words), len(counts))
    found = {r.doc_id: r for r in language_model.score_texts(documents(spark, rest), model).collect()}
    assert len(found) == len(rest)
    for i, text in enumerate(rest):
        own = language_model.words_of(text)
        base = sum(np.log10((counts.get(w, 0) + 0.5) / (len(words) + 0.5 * (len(counts) + 1))) for w in own)
        assert found[i].n_tokens == len(own) and found[i].n_known == sum(w in counts for w in own)
        assert np.isclose(found[i].base_score, base)
    gain = np.mean([(found[i].score - found[i].base_score) / found[i].n_tokens for i in range(100)])
    assert gain > 0.2  # knowing the language halves the choice: log10(2) is 0.3


def test_language_model_is_normalised():
    pairs = np.random.default_rng(0).poisson(2, (language_model.UNITS, language_model.UNITS)).astype(float)
    logs = language_model.train_bilinear(pairs, steps=5)
    assert np.allclose(np.exp(logs).sum(1), 1, atol=1e-4)


def test_language_model_of_nothing(spark):
    model = language_model.train_language_model(spark.createDataFrame([], SCHEMA))
    assert language_model.score_texts(spark.createDataFrame([], SCHEMA), model).count() == 0
    row = language_model.score_texts(documents(spark, ["a b"]), model).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)


def library_counter(vocabulary):
    theirs = Tokenizer(models.Unigram(vocabulary, 0, False))
    theirs.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.Split(Regex("[ \\t-\\r]+"), "removed"),
                                                    pre_tokenizers.Metaspace(prepend_scheme="always", split=False)])
    return lambda text: len(theirs.encode(text, add_special_tokens=False).ids)


def test_token_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [t[:5000] if t else t for t in ODD] + prose(30) + ["☃☃☃ a☃b ☃", "\U0001f600 x"]
    count = library_counter(token_counts.ranked_vocabulary(path))
    found = {r.doc_id: r.n_tokens for r in token_counts.count_tokens(documents(spark, texts), path).collect()}
    assert [found[i] for i in range(len(texts))] == [count(t or "") for t in texts]


def test_token_counts_with_many_ties():
    rng = random.Random(3)
    pieces = {"".join(rng.choices("▁abc", k=rng.randint(1, 4))) for _ in range(30)}
    vocabulary = [("<unk>", 0.0), *((p, -float(rng.randint(1, 3))) for p in sorted(pieces))]
    ours, count = token_counts.UnigramCounter(vocabulary), library_counter(vocabulary)
    for _ in range(500):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 12)))
        assert ours.text(word)[1] == count(word)


def test_repeated_ids_do_not_raise_the_number_of_rows_learnt_from(spark, monkeypatch):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(300)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")
    learnt = []
    monkeypatch.setattr(quality, "fit", lambda rows, good: learnt.append(len(rows)))
    quality.train_quality_model(docs, labels, sample=10)
    assert learnt == [10]
