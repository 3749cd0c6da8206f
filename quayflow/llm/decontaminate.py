"""Finding benchmark passages in training documents, and taking them out.

The benchmark's windows of consecutive normalised words are few next to the
corpus, so they are broadcast as a hash set while the documents are only
scanned, without a shuffle.  A benchmark of more than ``block_words`` words is
broadcast and scanned in several blocks of that size, so no broadcast grows
beyond it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import id_and_text, map_batches, schema_like, utf8_texts

WINDOW = 13
#: A document is contaminated if at least one in this many of its words is hit.
SHARE = 20
#: ASCII letters in lower case, digits and all non-ASCII bytes are kept; the rest separates words.
NORMAL = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
FOUND = "n_words bigint, spans array<struct<first:bigint,last:bigint>>, items array<string>"


class WindowSet:
    """The windows of a block of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.numbers = {word: i + 1 for i, word in enumerate(dict.fromkeys(w for _, words in items for w in words))}
        self.items: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
        for item, words in items:
            for i in range(max(1, len(words) - window + 1)):
                self.items[tuple(words[i : i + window])].add(item)
        hashes = defaultdict(set)
        for words in self.items:
            hashes[len(words)].add(int(rolling(np.array([self.numbers[w] for w in words], np.uint64), len(words))[0]))
        self.hashes = {length: np.array(sorted(values), np.uint64) for length, values in hashes.items()}

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Word count, word ranges of all hits, and the items they belong to."""
        words = text.translate(NORMAL).split()
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words))
        unknown = np.concatenate(([0], np.cumsum(numbers == 0)))
        spans, items = [], set()
        for length, hashes in self.hashes.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(words) >= length else []
            if len(at):
                for i in at[np.isin(rolling(numbers, length)[at], hashes)].tolist():
                    if of := self.items.get(tuple(words[i : i + length])):
                        items |= of
                        spans.append((i, i + length))
        return len(words), spans, items


def rolling(numbers: np.ndarray, length: int) -> np.ndarray:
    """A hash of each run of ``length`` numbers."""
    value = np.zeros(len(numbers) - length + 1, np.uint64)
    for i in range(length):
        value = value * FACTOR + numbers[i : i + len(value)] * numbers[i : i + len(value)] + numbers[i : i + len(value)]
    return value


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Ranges that overlap or touch, joined; in order."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined


def blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, block_words: int) -> Iterator[WindowSet]:
    """The benchmark in blocks of at most ``block_words`` words (or one item)."""
    items, size = [], 0
    rows = id_and_text(benchmark, id_col, text_col).where("id is not null and text is not null")
    for item, text in rows.select(F.col("id").cast("string"), "text").toLocalIterator():
        words = text.encode().translate(NORMAL).split()
        if items and size + len(words) > block_words:
            yield WindowSet(items, window)
            items, size = [], 0
        if words:
            items.append((item, words))
            size += len(words)
    yield WindowSet(items, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_words: int = 2_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Where benchmark passages occur in each document.

    Returns ``id_col``, the document's text, ``n_words``, ``spans`` (merged word
    ranges, end exclusive), ``n_hit`` (words within them), ``items`` (ids of the
    benchmark items found, sorted as text) and ``contaminated``.  An item shorter
    than a window is one window; items without words or without an id are left
    out.  Documents without text have no words.  Repeated rows are judged alike.
    """
    spark = docs.sparkSession
    found = id_and_text(docs, id_col, text_col).selectExpr("id", "text", "0L n_words", "cast(array() as array<struct<first:bigint,last:bigint>>) spans", "cast(array() as array<string>) items")
    schema = schema_like(found, ["id"], f"text string, {FOUND}")
    for block in blocks(benchmark, item_col, item_text_col, window, block_words):
        shared = spark.sparkContext.broadcast(block)

        def run(batch: pa.RecordBatch, shared=shared) -> dict:
            counts, spans, items = [], [], []
            for text, old_spans, old_items in zip(utf8_texts(batch["text"]), batch["spans"].to_pylist(), batch["items"].to_pylist()):
                count, new_spans, new_items = shared.value.scan(text)
                counts.append(count)
                spans.append([{"first": a, "last": b} for a, b in merged([(s["first"], s["last"]) for s in old_spans] + new_spans)])
                items.append(sorted(new_items.union(old_items)))
            kinds = {name: batch.schema.field(name).type for name in ("spans", "items")}
            return {"id": batch["id"], "text": batch["text"], "n_words": pa.array(counts, pa.int64()), "spans": pa.array(spans, kinds["spans"]), "items": pa.array(items, kinds["items"])}

        found = map_batches(found, run, schema)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])
    return found.select(
        F.col("id").alias(id_col),
        F.col("text").alias(text_col),
        "n_words",
        "spans",
        n_hit.alias("n_hit"),
        "items",
        ((n_hit > 0) & (SHARE * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def cut_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows of :func:`find_passages` with the hit words cut out of the text."""
    others = [name for name in found.columns if name != text_col]

    def run(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, spans in zip(batch[text_col].to_pylist(), batch["spans"].to_pylist()):
            if spans:
                words = [m.span() for m in WORD.finditer(text)]
                for s in reversed(spans):
                    text = text[: words[s["first"]][0]] + text[words[s["last"] - 1][1] :]
            texts.append(text)
        return {name: batch[name] for name in others} | {text_col: pa.array(texts, pa.string())}

    return map_batches(found, run, found.schema)


def items_digest(items: Column) -> Column:
    return F.sha2(F.array_join(items, ","), 256)


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document: words, words hit, benchmark items found, verdict."""
    return find_passages(docs, benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items_digest(F.col("items")).alias("items_sha256"), "contaminated"
    )
