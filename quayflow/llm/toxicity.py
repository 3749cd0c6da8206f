"""Toxicity scores from compression distance.

Two zstandard dictionaries are made from labelled texts: one of ordinary words,
one that also holds the fragments that set toxic texts apart.  A text is cut into
short windows and each is compressed with both.  Where the toxic dictionary saves
bytes, the window resembles toxic text; the bytes saved over the whole text are
its evidence, set against the root of its length, as chance savings add up in long
texts.  How much evidence makes which score is calibrated on the labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayflow.llm.arrow import id_and_text, map_batches, schema_like
from quayflow.llm.language import fold
from quayflow.session import ensure_checkpoint_dir

FRAGMENT = 5
WINDOW = re.compile(rb"(?s:.{1,24})\S*\s?")
#: The compressor looks for no match in the last bytes of its input.
PADDING = b"\n" * 12
#: A window saves this many bytes by chance.
CHANCE = 1
MOST_EVIDENCE = 40
#: Steps of evidence for each byte saved in a text of one window.
STEPS = 8
THRESHOLD = 0.7
MATCHING = {
    "compression_level": 3, "strategy": zstandard.STRATEGY_GREEDY, "min_match": FRAGMENT, "window_log": 14, "hash_log": 14,
    "chain_log": 14, "search_log": 5, "target_length": 32, "write_content_size": False, "write_checksum": False, "write_dict_id": False,
}


def words(text: str) -> list[bytes]:
    return [b" " + word + b" " for word in text.lower().encode().split()]


def fragments(word: bytes) -> list[bytes]:
    return [word[i : i + FRAGMENT] for i in range(len(word) - FRAGMENT + 1)]


def telling_parts(word: bytes, telling: dict[bytes, int]) -> list[bytes]:
    """The stretches of a word made of fragments that tell toxic texts apart,
    without those that are much rarer than the word's best: they are its ending."""
    counts = [telling.get(f, 0) for f in fragments(word)]
    least, parts, start = max([1, *counts]) / 3, [], None
    for i, count in enumerate([*counts, 0]):
        if count >= least and start is None:
            start = i
        elif count < least and start is not None:
            parts.append(word[start : i + FRAGMENT - 1])
            start = None
    return parts


class Scorer:
    """The two dictionaries and the score for each amount of evidence."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = ordinary, toxic
        self.scores = np.zeros(MOST_EVIDENCE + 1)
        self.compressors: list[zstandard.ZstdCompressor] = []

    def __getstate__(self) -> dict:
        return self.__dict__ | {"compressors": []}

    def sizes(self, number: int, windows: list[bytes]) -> np.ndarray:
        if not self.compressors:
            # Equal length keeps the ordinary words at the same distance in both.
            for content in (b"\1" * len(self.toxic) + self.ordinary, self.toxic + self.ordinary):
                made = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self.compressors.append(zstandard.ZstdCompressor(dict_data=made, compression_params=zstandard.ZstdCompressionParameters(**MATCHING)))
        return np.fromiter(map(len, self.compressors[number].multi_compress_to_buffer(windows, threads=1)), np.int64, len(windows))

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Bytes that the toxic dictionary saves beyond chance, for the text's length,
        in steps up to a most."""
        counts, windows, total = [], [], np.zeros(len(texts), np.int64)
        first = 0
        for i, text in enumerate(texts):
            found = WINDOW.findall(b" " + (text or "").lower().encode())
            windows += [window + PADDING for window in found]
            counts.append(len(found))
            if len(windows) > 100_000 or i + 1 == len(texts):
                saved = np.maximum(self.sizes(0, windows) - self.sizes(1, windows) - CHANCE, 0)
                saved = np.add.reduceat(saved, np.concatenate(([0], np.cumsum(counts[:-1]))).astype(np.int64))
                total[first : i + 1] = np.ceil(STEPS * saved / np.sqrt(counts))
                first, counts, windows = i + 1, [], []
        return np.minimum(total, MOST_EVIDENCE)


def train(
    docs: DataFrame,
    labels: DataFrame,
    toxic_docs: int = 1000,
    ordinary_docs: int = 4000,
    least_share: float = 0.02,
    least_ratio: float = 7,
    ordinary_words: int = 400,
) -> Scorer:
    """A scorer from a bounded sample of labelled documents.

    ``toxic_docs`` and ``ordinary_docs`` bound the sample: the labelled ids whose
    hashes come first, with whole texts.  A fragment is telling if at least
    ``least_share`` of the toxic texts have it, and it is ``least_ratio`` times as
    frequent in them as in the others.  All its occurrences count: what toxic texts
    repeat may appear now and then in any text of that language.  Without labelled
    texts of both kinds every score is 0.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)").distinct()
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = known.withColumn("place", place).where(F.col("place") <= F.when(F.col("toxic") == 1, toxic_docs).otherwise(ordinary_docs)).drop("place")
    # Bounded by the two parameters, so it can be sent to every scan task.
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null").dropDuplicates(["text"]).select("text", "toxic").checkpoint()
    sizes = {row["toxic"]: row for row in sample.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(sizes) < 2:
        return Scorer(b"", b"")

    def count(function, least: int) -> DataFrame:
        """In how many texts of each label each part occurs, and how often in all."""

        def run(batch: pa.RecordBatch) -> dict:
            found, times = (Counter(), Counter()), (Counter(), Counter())
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                parts = Counter(function(text, toxic))
                found[toxic].update(parts.keys())
                times[toxic].update(parts)
            parts = list(found[0] | found[1])
            numbers = {name: pa.array([of[p] for p in parts], pa.int64()) for name, of in zip(names, (*found, *times))}
            return {"part": pa.array(parts, pa.binary()), **numbers}

        names = ("ordinary", "toxic", "ordinary_times", "toxic_times")
        counted = map_batches(sample, run, "part binary, " + ", ".join(f"{name} bigint" for name in names))
        return counted.groupBy("part").agg(*(F.sum(name).alias(name) for name in names)).where(F.greatest("ordinary", "toxic") >= least)

    least = max(3, int(least_share * sizes[1]["texts"]))
    ratio = (F.col("toxic_times") / max(1, sizes[1]["bytes"])) / ((F.col("ordinary_times") + 1) / max(1, sizes[0]["bytes"]))
    found = count(lambda text, _: (f for w in words(text) for f in fragments(w)), least).where((F.col("toxic") >= least) & (ratio >= least_ratio))
    telling = {bytes(row["part"]): row["toxic"] for row in found.collect()}
    parts = count(lambda text, toxic: (p for w in words(text) for p in telling_parts(w, telling)) if toxic else (), least).orderBy(F.desc("toxic"), "part").collect()
    content, left = [], set(telling)
    for part in (bytes(row["part"]) for row in parts):
        if left.intersection(fragments(part)):
            left.difference_update(fragments(part))
            content.append(part)
    common = count(lambda text, toxic: () if toxic else words(text), 2).orderBy(F.desc("ordinary"), "part").limit(ordinary_words).collect()
    scorer = Scorer(b"".join(bytes(row["part"])[1:] for row in common[::-1]), b"".join(part + b"\0" for part in content[::-1]))
    calibrate(scorer, sample)
    return scorer


def calibrate(scorer: Scorer, sample: DataFrame) -> None:
    """Scores that rise with the evidence, as the labelled texts had it."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"evidence": pa.array(scorer.evidence(batch["text"].to_pylist()), pa.int64()), "toxic": batch["toxic"]}

    seen = np.zeros((2, MOST_EVIDENCE + 1))
    for row in map_batches(sample, run, "evidence bigint, toxic int").groupBy("evidence", "toxic").count().collect():
        seen[row["toxic"], row["evidence"]] = row["count"]
    # The share of toxic texts among those with about as much evidence; both labels count alike.
    shares = seen / seen.sum(1, keepdims=True)
    near = np.array([[row[max(0, i - 1) : i + 2].sum() if i else row[0] for i in range(len(row))] for row in shares])
    share = (near[1] + 1e-4) / (near.sum(0) + 2e-4)
    steps = np.arange(len(share)) / len(share)
    scorer.scores = 0.99 * np.maximum.accumulate(share) + 0.01 * steps


def score(df: DataFrame, scorer: Scorer, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Toxicity of every whole text: ``id_col`` and ``score`` from 0 to 1.

    Null and empty texts have no evidence and get the lowest score.  Rows are
    scored one by one, so repeated rows get equal scores.
    """
    shared = df.sparkSession.sparkContext.broadcast(scorer)

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch["id"], "score": pa.array(shared.value.scores[shared.value.evidence(batch["text"].to_pylist())], pa.float64())}

    docs = id_and_text(df, id_col, text_col)
    return map_batches(docs, run, schema_like(docs, ["id"], "score double")).withColumnRenamed("id", id_col)


def document_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learned without the labels of a held-out third."""
    scorer = train(docs, labels.where(fold("doc_id", 3) != 1))
    return score(docs, scorer).select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
