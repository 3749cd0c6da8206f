"""Encoding and decoding, compared with the library that reads the same vocabulary."""

import hashlib
import os
import random

import pytest

from quayflow.llm import bpe

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="needs TOKENIZER_DIR")


def texts() -> list:
    rng = random.Random(1)
    made = ["".join(rng.choice("abeinort .\n") for _ in range(200)) for _ in range(100)]
    made += ["".join(chr(rng.choice([rng.randrange(32, 127), rng.randrange(0xA0, 0x3000)])) for _ in range(60)) for _ in range(100)]
    return [None, "", " ", "a b", "\0 x", "trail ", " lead", "x\n\n  y\t\tz", "a" * 5000, "<|endoftext|>it's <|endoftext|>", "日本語　x 😀", "\x85\x1c a", *made]


def test_ids_and_texts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(VOCABULARY)
    rows = [(i if i else None, text, "extra") for i, text in enumerate(texts())]
    docs = spark.createDataFrame(rows + rows[5:7], "doc_id long, text string, ids string")
    found = bpe.token_digests(docs, VOCABULARY).collect()
    assert len(found) == len(rows) + 2
    expected = {}
    for number, text, _ in rows:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        expected[number] = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    assert all(tuple(row)[1:] == expected[row["doc_id"]] for row in found)


def test_words_are_kept_up_to_a_number():
    small, large = bpe.Vocabulary(VOCABULARY, kept_words=1), bpe.Vocabulary(VOCABULARY)
    for text in ("some words", "other words", "some words again"):
        assert small.encode([text]) == large.encode([text])


def test_one_pass_gives_the_same_as_encoding_then_decoding(spark):
    docs = spark.createDataFrame(list(enumerate(texts())), "doc_id long, text string")
    apart = bpe.decode(bpe.encode(docs, VOCABULARY), VOCABULARY)
    together = bpe.encode_and_decode(docs, VOCABULARY)
    assert together.schema == apart.schema
    assert sorted(together.collect()) == sorted(apart.collect())
