"""The perplexity of texts against a plain Kneser-Ney model. All texts are made up for the tests."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import SparkContext

from marketfold.llm import perplexity
from marketfold.llm.perplexity import END, ORDER, START

SCHEMA = "doc_id long, text string, lang string"


def plain_model(texts):
    """log2 of the likelihood of a text, by the recursive definition."""
    counts = {ORDER: Counter(s[i:i + ORDER] for t in texts for s in [START * (ORDER - 1) + t + END] for i in range(len(s) - ORDER + 1))}
    for size in range(ORDER - 1, 0, -1):
        counts[size] = Counter(gram[1:] for gram in counts[size + 1])
    total, left = Counter(), defaultdict(float)
    off = {}
    for size, found in counts.items():
        taken = perplexity.discounts(*(sum(n == k for n in found.values()) for k in (1, 2, 3, 4)))
        for gram, n in found.items():
            off[gram] = taken[min(n, 3) - 1]
            total[gram[:-1]] += n
            left[gram[:-1]] += off[gram]

    def likely(gram):
        shorter = likely(gram[1:]) if gram else 0
        if not gram:
            return 1 / (len(counts[1]) + 1)
        context = gram[:-1]
        if not total[context]:
            return shorter
        n = counts[len(gram)][gram]
        return (n - off[gram] if n else 0) / total[context] + left[context] / total[context] * shorter

    def cost(text):
        s = START * (ORDER - 1) + text + END
        return -sum(math.log2(likely(s[i:i + ORDER])) for i in range(len(s) - ORDER + 1))
    return cost


@pytest.mark.parametrize("frequent", [perplexity.FREQUENT_GRAMS, 50])
def test_costs_equal_a_plain_model(spark, monkeypatch, frequent):
    monkeypatch.setattr(perplexity, "FREQUENT_GRAMS", frequent)
    trusted = ["the cat sat on the mat", "the dog sat on the log", "a cat and a dog", "\u00fcber den Wolken", "the cat"] * 2
    others = ["the cat sat on a dog", "xyz qqq", "t", "\U0001f600 \u00fcber", "the the the the", "the cat sat on a dog"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(trusted + others)] + [(15, others[5], "en")], SCHEMA)
    rows, key = perplexity.keyed(docs)
    model = perplexity.train(docs.where("doc_id < 10"), docs.where("doc_id < 10").select("doc_id"))
    found = {r.doc_id: (r.symbols, r.bits * r.symbols) for r in perplexity.levels(rows, key, model).join(rows, key).where("doc_id >= 10").collect()}
    cost = plain_model(trusted)
    assert found == {10 + i: (len(t) + 1, pytest.approx(cost(t), rel=1e-4)) for i, t in enumerate(others)}


def test_shuffled_letters_and_foreign_scripts_are_rejected(spark):
    draw = np.random.default_rng(5)
    syllables = {"en": ["tha", "ing", "er", "on", "st", "re"], "ru": ["\u043e\u0441\u0442", "\u0435\u043d", "\u043f\u0440\u043e", "\u043a\u0430", "\u0442\u044c"]}
    write = lambda lang: " ".join("".join(draw.choice(syllables[lang], 3)) for _ in range(60))
    good = [(i, write(lang), lang) for i, lang in enumerate(["en", "ru"] * 100)]
    shuffled = [(1000 + i, "".join(draw.permutation(list(text))), lang) for i, text, lang in good[:20]]
    docs = spark.createDataFrame(good + shuffled + [(2000, None, "en"), (2001, "", None)], SCHEMA)
    rated = perplexity.rate_quality(docs, perplexity.fit_quality(docs, docs.where("doc_id < 150"))).collect()
    assert {r.doc_id for r in rated if not r.keep} == {i for i, _, _ in shuffled} and len(rated) == len(good) + 22


def test_the_model_is_sent_once(spark, monkeypatch):
    sent, send = [], SparkContext.broadcast
    monkeypatch.setattr(SparkContext, "broadcast", lambda context, value: sent.append(value) or send(context, value))
    docs = spark.createDataFrame([(i, f"made up text number {i}", "en") for i in range(20)], SCHEMA)
    assert perplexity.rate_quality(docs, perplexity.fit_quality(docs, docs.where("doc_id < 10"))).count() == 20
    assert len(sent) == 1
