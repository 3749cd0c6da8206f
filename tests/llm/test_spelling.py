"""Spelling variants compared with edit distances between all pairs of words."""

import random
from collections import Counter

from quayflow.llm import spelling


def one_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(words):
    counts = {w: n for w, n in Counter(words).items() if n > 1 and len(w) > 6}
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(found, key=lambda v: (-counts[v], v)) for w, found in near.items() if found}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_words(rng):
    """Made-up words with made-up misspellings, and chains of forms."""
    stems = ["".join(rng.choice("abcé") for _ in range(rng.randrange(6, 12))) for _ in range(150)]
    words = [stem for stem in stems for _ in range(rng.choice((1, 2, 30)))]
    for stem in stems:
        at = rng.randrange(len(stem))
        words += [stem[:at] + rng.choice(("", "x", stem[at] + "a")) + stem[at + 1 :]] * rng.choice((1, 2, 3))
    chain = ["chained", "chainee", "chaineef", "chaineeff"]
    return words + [w for i, w in enumerate(chain) for _ in range(2 * 11**i)]


def test_variants_equal_brute_force(spark, monkeypatch):
    words = made_words(random.Random(4))
    long = "z" * 40_000
    texts = [" ".join(words), None, "", "ÀÉÎ×÷ø Zebraed zebraed zebraed, x1zebraed", f"{long}a {long}a {long}b {long}b"]
    docs = spark.createDataFrame([(t, 1, "other") for t in [*texts, texts[3]]], "text string, word int, n string")
    wanted = expected(words + ["zebraed"] * 8 + ["ÀÉÎ×÷ø" ] * 2 + [long + "a"] * 2 + [long + "b"] * 2)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == wanted
    # The same with many small boxes.
    monkeypatch.setattr(spelling, "BOX_BYTES", 100)
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == wanted


def test_empty_table(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
