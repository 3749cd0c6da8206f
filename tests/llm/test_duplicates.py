"""Near duplicates, repeated lines and repeated passages against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from quayflow.llm import lines, passages, simhash

ALPHABET = "abcdefgh é"


def noise(rng, length):
    return "".join(rng.choice(ALPHABET) for _ in range(length))


def edited(rng, text, edits):
    characters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(characters) + 1)
        characters[at : at + 1] = rng.choice([[], ["x"], [*characters[at : at + 1], "y"]])
    return "".join(characters)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def roots(count, links):
    parent = list(range(count))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    return [root(i) for i in range(count)]


def plain_fingerprint(text):
    text = "".join(c.lower() if c < "\x80" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", text)
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("flips", [0, 1, 2, 3])
def test_close_fingerprints_share_a_key(flips):
    rng = random.Random(flips)
    values = np.array([rng.getrandbits(64) for _ in range(500)], np.uint64)
    others = values ^ np.array([sum(1 << b for b in rng.sample(range(64), flips)) for _ in values], np.uint64)
    keys = [set(zip(*(x.tolist() for x in simhash.link_keys(v.view(np.int64), simhash.GOLAY)))) for v in (values, others)]
    assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


@pytest.mark.parametrize("count", [2, 12])
def test_links_whose_highest_bit_differs(count):
    values = np.array([5, 5 ^ 1 << 63 ^ 1, *(5 ^ 0b1111 << 4 * i for i in range(1, count - 1))], np.uint64).view(np.int64)
    assert [set(x.tolist()) for x in simhash.links_within(np.zeros(count, np.int64), values)] == [{5}, {int(values[1])}]


def test_one_document_of_each_group_is_kept(spark):
    rng = random.Random(6)
    a, b, c, d, e = (noise(rng, 900) for _ in range(5))
    rows = [(None, a, 1), (None, b, 2), (None, b, 2), (3, c, 3), (3, d, 4), (2, d, 5), (None, d, 6), (7, e, 7), (7, e, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row["key"] for row in kept.collect()) == [1, 2, 3, 5, 7]


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    base = [noise(rng, 900) for _ in range(6)]
    texts = [edited(rng, rng.choice(base), rng.randrange(4)) for _ in range(150)] + [None, "", " ", "one", "One", noise(rng, 50)]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, bits int")
    prints = [plain_fingerprint(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    expected = {(i, f"{p:016x}", r) for i, (p, r) in enumerate(zip(prints, roots(len(texts), links)))}
    assert {tuple(row) for row in simhash.near_duplicates(docs).collect()} == expected


def test_banded_distance():
    rng = random.Random(3)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randrange(9)))
        b = edited(rng, a, rng.randrange(4)) if a else "ab"
        for edits in (1, 2, 3):
            assert lines.within_edits(a, b, edits) == (distance(a, b) <= edits)


def test_repeated_lines_equal_all_pairs(spark):
    rng = random.Random(4)
    base = [noise(rng, rng.randrange(20, 50)) for _ in range(20)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.randrange(4)) if rng.random() < 0.8 else "" for _ in range(5)), 0) for i in range(60)]
    rows += [(70, None, 0), (71, "", 0), (72, f"{base[0]}\n{base[0]}\nshort\nshort", 0)]
    distinct = sorted({line for _, text, _ in rows for line in (text or "").split("\n") if line})
    near = [(i, j) for i, a in enumerate(distinct) for j, b in enumerate(distinct[:i]) if min(len(a), len(b)) >= 20 and distance(a, b) <= 2]
    root = dict(zip(distinct, roots(len(distinct), near)))
    seen, expected = set(), {}
    for number, text, _ in rows:
        kept = []
        for line in (text or "").split("\n"):
            if not line or root[line] not in seen:
                kept.append(line)
            seen.add(root.get(line))
        expected[number] = None if text is None else "\n".join(kept)
    docs = spark.createDataFrame(rows, "doc_id long, text string, links int")
    assert lines.near_lines(docs).count() == len(near)
    assert {row["doc_id"]: row["text"] for row in lines.without_repeated(lines.repeated_lines(docs)).collect()} == expected


def test_lines_of_a_common_template_meet_in_blocks(spark):
    rng = random.Random(9)
    start = noise(rng, 30)
    texts = sorted({start + "".join(rng.choices("ab", k=8)) for _ in range(90)})
    near = sum(distance(a, b) <= 2 for i, a in enumerate(texts) for b in texts[:i])
    docs = spark.createDataFrame([("\n".join(texts),)] * 3, "text string")
    for block in (7, 1000):
        assert lines.near_lines(docs, block=block).count() == near
    rows = spark.createDataFrame([(1, line, 0, 10) for line in range(1000)], "key long, line long, letters long, blocks long")
    cells = {}
    for row in lines.in_blocks(rows).collect():
        cells.setdefault(row["key"], ([], []))[row["line"] % 2].append(row["line"])
    met = [(a, b) for indexed, looked_up in cells.values() for a in indexed for b in looked_up]
    assert len(met) == len(set(met)) == 500 * 500 and max(len(a) + len(b) for a, b in cells.values()) < 200


def test_passages_equal_all_windows(spark):
    rng, length = random.Random(5), passages.LENGTH
    shared = [noise(rng, n) for n in (380, 399, 400, 401, 700)]
    texts = [noise(rng, rng.randrange(400)) + rng.choice(shared) + rng.choice(shared)[rng.randrange(60) :] for _ in range(60)]
    texts += ["a" * 1500, "a" * 400, "a" * 399, "ab" * 500, "", None, texts[0], texts[1][:500] + "Z" + texts[1][501:]]
    data = [(t or "").encode() for t in texts]
    windows = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    expected = []
    for number, text in enumerate(data):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if windows[text[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((number, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(map(tuple, passages.passage_report(docs).collect())) == expected
