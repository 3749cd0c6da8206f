"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts, up to three bytes long, with the
counts of the bytes that followed them in a sample of its texts.  A byte's
probability comes from the longest known context; a byte not seen there costs
an escape to the next shorter one, where the bytes already ruled out are
excluded.  The statistics stay frozen while texts are scored, so a byte's exact
code length depends on the last three bytes alone and can be tabulated.  A
text's language is the one that gives it the shortest code.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.arrow import id_and_text, map_batches, schema_like

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
ORDER = 3
PIECE = 1 << 20


def as_bytes(text: str | None) -> np.ndarray:
    """The text in lower case after one line end for each context byte."""
    return np.frombuffer(b"\n" * ORDER + (text or "").lower().encode(), np.uint8)


def windows(data: np.ndarray) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    wide = data.astype(np.uint32)
    return wide[:-3] << 24 | wide[1:-2] << 16 | wide[2:-1] << 8 | wide[3:]


class ContextTrees:
    """Code lengths in bits of every byte after every known context."""

    def __init__(self, languages: list[str], of: np.ndarray, grams: np.ndarray, counts: np.ndarray, least: int = 2):
        """``of``: the language number of each four-byte gram; ``least``: how often
        the longest contexts must have been seen to be kept."""
        self.languages = languages
        self.counts = (of, grams, counts)
        self.least = least
        self.tables: tuple[np.ndarray, np.ndarray] | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"tables": None}  # small when sent; executors tabulate for themselves

    def tabulate(self) -> tuple[np.ndarray, np.ndarray]:
        """The node of each three-byte context, and each node's code lengths by
        byte and language."""
        of, grams, counts = self.counts
        seen = np.zeros(1 << 24, np.int64)
        np.add.at(seen, grams >> 8, counts)
        long = np.flatnonzero(seen >= self.least)
        short = np.unique(long & 0xFFFF)
        nodes = np.zeros(1 << 24, np.int32)
        first_short, first_long = 257, 257 + len(short)
        pairs = np.tile(np.arange(1, 257, dtype=np.int32), 256)  # fall back to one byte
        pairs[short] = first_short + np.arange(len(short))
        nodes[:] = np.tile(pairs, 256)
        nodes[long] = first_long + np.arange(len(long))
        bits = np.empty((first_long + len(long), 256, len(self.languages)), np.float32)
        for number in range(len(self.languages)):
            own = of == number
            gram, count = grams[own], counts[own]
            root = self.blend(np.bincount(gram & 0xFF, count, 256)[None, :], np.full((1, 256), 1 / 256))
            singles = np.zeros((256, 256))
            np.add.at(singles, (gram >> 8 & 0xFF, gram & 0xFF), count)
            singles = self.blend(singles, np.repeat(root, 256, 0))
            doubles = self.level(gram & 0xFFFFFF, count, short, singles[short & 0xFF])
            where = np.zeros(1 << 16, np.int64)
            where[short] = np.arange(len(short))
            triples = self.level(gram, count, long, doubles[where[long & 0xFFFF]])
            bits[:, :, number] = -np.log2(np.concatenate((root, singles, doubles, triples)))
        return nodes, bits.reshape(-1, len(self.languages))

    def level(self, grams: np.ndarray, counts: np.ndarray, contexts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Probabilities after each of the sorted ``contexts``."""
        table = np.zeros((len(contexts), 256))
        at = np.searchsorted(contexts, grams >> 8)
        known = at < len(contexts)
        known[known] = contexts[at[known]] == grams[known] >> 8
        np.add.at(table, (at[known], grams[known] & 0xFF), counts[known])
        return self.blend(table, shorter)

    @staticmethod
    def blend(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Seen bytes share total / (total + distinct); the rest is the escape."""
        total, distinct = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
        left = np.where(counts > 0, 0, shorter)
        left_sum = left.sum(1, keepdims=True)
        escape = np.where(total > 0, distinct / np.maximum(total + distinct, 1), 1)
        escape = np.where(left_sum > 0, escape, 0)
        seen = counts / np.maximum(total, 1) * (1 - escape)
        return seen + escape * left / np.where(left_sum > 0, left_sum, 1)

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that each language needs for the whole text."""
        if self.tables is None:
            self.tables = self.tabulate()
        nodes, bits = self.tables
        data, total = as_bytes(text), np.zeros(len(self.languages))
        for start in range(0, len(data) - ORDER, PIECE):
            grams = windows(data[start : start + PIECE + ORDER])
            total += bits[nodes[grams >> 8].astype(np.int64) << 8 | grams & 0xFF].sum(0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and how sure it is, from 0 to 1."""
        if not text or not self.languages or not LETTER.search(text):
            return UNKNOWN, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        # Bytes depend on each other, so evidence grows with the root of the length.
        odds = np.exp2(-(lengths - lengths[best]) / np.sqrt(len(text)))
        return self.languages[best], float(1 / odds.sum())


def train(labelled: DataFrame, docs_per_language: int = 400, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> ContextTrees:
    """Context trees from a bounded sample of labelled texts.

    Takes the ``docs_per_language`` texts of each language whose hashed ids come
    first, whole; rows without a language or text are left out.  Only counts of
    four-byte grams reach the driver.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = rows.select("id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_per_language)
    sample = rows.join(chosen.select("id", "lang").distinct(), ["id", "lang"], "left_semi")

    def run(batch: pa.RecordBatch) -> dict:
        lang, gram, n = [], [], []
        texts = batch["text"].to_pylist()
        for language in sorted(set(own := batch["lang"].to_pylist())):
            grams, counts = np.unique(np.concatenate([windows(as_bytes(t)) for t, x in zip(texts, own) if x == language]), return_counts=True)
            lang += [language] * len(grams)
            gram.append(grams.astype(np.int64))
            n.append(counts)
        join = lambda parts: pa.array(np.concatenate(parts) if parts else np.empty(0, np.int64), pa.int64())
        return {"lang": pa.array(lang, pa.string()), "gram": join(gram), "n": join(n)}

    counted = map_batches(sample.select("text", "lang"), run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(table["lang"].unique())
    of = np.searchsorted(np.array(languages, object), table["lang"].to_numpy(object)) if languages else np.empty(0, np.int64)
    return ContextTrees(languages, of.astype(np.int16), table["gram"].to_numpy(np.int64), table["n"].to_numpy(np.int64))


def identify(df: DataFrame, trees: ContextTrees, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: ``id_col``, ``lang_pred`` and ``score``.

    A text that is null or has no letter is ``und`` with score 0; so is every
    text if the trees know no language.  Rows are judged one by one.
    """
    shared = df.sparkSession.sparkContext.broadcast(trees)

    def run(batch: pa.RecordBatch) -> dict:
        found = [shared.value.predict(text) for text in batch["text"].to_pylist()]
        return {"id": batch["id"], "lang_pred": pa.array([x for x, _ in found], pa.string()), "score": pa.array([x for _, x in found], pa.float64())}

    docs = id_and_text(df, id_col, text_col)
    return map_batches(docs, run, schema_like(docs, ["id"], "lang_pred string, score double")).withColumnRenamed("id", id_col)


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from 0 on, from a document's id."""
    return F.crc32(F.col(id_col).cast("string")) % folds


def document_languages(docs: DataFrame) -> DataFrame:
    """Languages of all documents, learned without the held-out quarter of them."""
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    trees = train(docs.where(~held_out))
    return identify(docs, trees).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
