"""Repeated passages of words compared with a count of all runs of words."""

import random
from collections import Counter

import pytest

from quayflow.llm import word_passages


def expected(texts, length):
    split = [(text or "").encode().split() for text in texts]
    runs = lambda words: [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
    counts = Counter(run for words in split for run in runs(words))
    found = []
    for words in split:
        gone = {i + j for i, run in enumerate(runs(words)) if counts[run] > 1 for j in range(length)}
        found.append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return found


def made_texts(rng):
    """Texts put together from shared passages, some of which begin alike or repeat themselves."""
    word = lambda: rng.choice(("a", "b", "é", "\x1cd", " e")) + str(rng.randrange(30))
    shared = [[word() for _ in range(rng.randrange(5, 90))] for _ in range(12)]
    shared += [s[: len(s) // 2] + [word() for _ in range(30)] for s in shared[:6]] + [["la"] * 60, ["do", "re"] * 40]
    texts = []
    for _ in range(120):
        parts = [rng.choice(shared) if rng.random() < 0.5 else [word() for _ in range(rng.randrange(40))] for _ in range(rng.randrange(6))]
        texts.append(rng.choice((" ", "\n", " \t ")).join(w for part in parts for w in part))
    return texts


@pytest.mark.parametrize("length", [35, 13])
def test_removal_equals_brute_force(spark, length):
    texts = made_texts(random.Random(length))
    texts += [None, "", " \n", *texts[:5], texts[0] + " more", " ".join(map(str, range(30_000))), " ".join(map(str, range(9, 29_000)))]
    docs = spark.createDataFrame([(i or None, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, row string").repartition(7)
    found = word_passages.without_passages(docs, length).collect()
    rows = [(r["doc_id"], r["n_words"], sum(s["end"] - s["start"] for s in r["spans"]), r["kept"]) for r in found]
    assert sorted(rows, key=str) == sorted([(i or None, *row) for i, row in enumerate(expected(texts, length))], key=str)


def test_empty_table(spark):
    assert word_passages.passage_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
