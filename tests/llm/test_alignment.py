"""Token alignment compared with a plain loop over the same vocabulary files."""

import os
import random
from bisect import bisect_left
from collections import Counter

import numpy as np
import pytest

from quayflow.llm import alignment
from quayflow.llm.perfect_hash import PerfectHash

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = tuple(os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_files = pytest.mark.skipif(not all(map(os.path.exists, FILES)), reason="needs TOKENIZER_DIR")


def test_numbers_are_dense_and_distinct():
    keys = np.unique(np.random.default_rng(1).integers(-(1 << 60), 1 << 60, 20_000))
    for some in (keys, keys[:1], keys[:0]):
        assert sorted(PerfectHash(some)(some)) == list(range(len(some)))


def texts():
    rng = random.Random(2)
    made = [" ".join(rng.choice(("alignment", "Tokens", "été", "naïve", "日本", "x1", "the", "a b", "😀")) for _ in range(rng.randrange(80))) for _ in range(150)]
    return [None, "", " ", "a", "<|endoftext|> and <s></s>", "two  spaces\n\n\tand more ", "\0", "word " * 30_000, "▁ mark", *made]


def spans(pieces):
    end, found = 0, []
    for number, size in pieces:
        found.append((number, end, end + size))
        end += size
    return found


def expected(rows):
    """Rows by brute force, with the libraries that publish the files' formats."""
    tokenizers, sentencepiece = pytest.importorskip("tokenizers"), pytest.importorskip("sentencepiece")
    first = tokenizers.Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    characters = alignment.byte_characters()

    def piece_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    linked, counts = [], Counter()
    for text in rows:
        a = [(i, len(bytes(characters[c] for c in first.id_to_token(i)))) for i in first.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = second.encode(text) if text else []
        if b"".join(map(piece_bytes, b)) != (" " + (text or "")).encode():
            a, b = [], []
        a, b = spans(a), spans([(i, len(piece_bytes(i))) for i in b])
        links, j = [], 0
        for i, start, end in a:
            while j and b[j - 1][2] > start:
                j -= 1
            while j < len(b) and b[j][1] < end:
                if b[j][2] > start:
                    links.append((i, b[j][0]))
                j += 1
        counts.update(links)
        both = sorted({end for *_, end in a} & {end for *_, end in b})
        groups, start = [], 0
        sides = [{end: [] for end in both} for _ in "ab"]
        for side, tokens in zip(sides, (a, b)):
            for i, _, end in tokens:
                side[both[bisect_left(both, end)]].append(str(i))
        groups = ";".join(",".join(sides[0][end]) + "|" + ",".join(sides[1][end]) for end in both)
        linked.append((len(a), len(b), len(both), links, groups))
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    return [(na, nb, ng, len(ls), sum(counts[x] == most[x[1]] for x in ls), sum(counts[x] for x in ls), groups) for na, nb, ng, ls, groups in linked]


@needs_files
def test_alignment_equals_brute_force(spark, monkeypatch):
    rows = texts()
    rows += rows[-3:]
    docs = spark.createDataFrame([(i or None, text, 7) for i, text in enumerate(rows)], "doc_id long, text string, n_a int").repartition(20)
    wanted = [(i or None, *row) for i, row in enumerate(expected(rows))]
    found = [tuple(r) for r in alignment.align(docs, *FILES).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)
    # The same by joins, as for more pairs than a task can hold.
    monkeypatch.setattr(alignment, "MOST_BROADCAST", 10)
    found = [tuple(r) for r in alignment.align(docs, *FILES).collect()]
    assert sorted(found, key=str) == sorted(wanted, key=str)


@needs_files
def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.alignment_digests(docs, *FILES).collect() == []
