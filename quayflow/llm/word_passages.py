"""Removal of passages of many words that occur more than once, with a De Bruijn graph.

Runs of ``WORDS`` words are the edges of a graph whose nodes are the runs one word
shorter; a text is a path through it.  An edge that is passed twice is a repeated passage.

* Edges next to each other mostly share a mark, a short run of words that depends on
  nothing but the words between.  Such a bundle of edges is one row from the start.
  Bundles whose mark occurs once in the corpus repeat nothing, and are the bulk of it.
* Bundles that always follow each other are one path without branches.  Joins hang each
  under the one before it, twice as far every round, until all know the head of their
  path; only heads are kept.
* Where texts part, a bundle is taken apart into its edges.
* Paths and edges are then read at their places in the texts.  What has the same words
  in two places is removed, so equal hashes alone never are.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayflow.llm.arrow import map_batches, schema_like, utf8_texts
from quayflow.llm.joins import join_counted
from quayflow.llm.parts import PartHashes
from quayflow.llm.passages import in_pieces, joined_by_row
from quayflow.session import ensure_checkpoint_dir, work_dir

WORDS = 35
#: Words of a mark.
MARK = 12
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


@contextmanager
def tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes rows which are read more than once as a table.

    Packed, a table is far smaller than a checkpoint.  At the end the tables are removed."""
    folder = work_dir(spark, "tables")

    def written(rows: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path)
        return spark.read.parquet(path)

    try:
        yield written
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of texts laid end to end, and where each text's words end."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    space = (data == 32) | (data - np.uint8(9) < 5)
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1])))
    ends = np.flatnonzero(space & np.concatenate(([False], ~space[:-1])))
    return PartHashes(data).of(starts, ends - starts), np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))


def bundles(words: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Edges by bundle: text number, first and last start, the mark's hash and that of all words."""
    begins = np.concatenate(([0], ends[:-1]))
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, ends) if b - a >= length] or [np.empty(0, np.int64)])
    if not len(starts):
        return (np.empty(0, np.int64),) * 5
    parts, mark = PartHashes(words), min(MARK, length)
    places = np.arange(len(words) - mark + 1)
    marks = parts.of(places, mark)
    # The mark of an edge is the run with the lowest hash in it, of equals the first.
    lowest = marks >> np.uint64(32) << np.uint64(32) | places.astype(np.uint64)
    reach, step = length - mark + 1, 1
    while 2 * step <= reach:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    if step < reach:
        lowest = np.minimum(lowest[: step - reach], lowest[reach - step :])
    at = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, starts, side="right")
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    at, text = at[new], text[new]
    whole = parts.of(first, last + length - first, at - first)
    return text, first - begins[text], last - begins[text], marks[at].view(np.int64), whole.view(np.int64)


def shared_bundles(docs: DataFrame, length: int, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Bundles whose mark occurs elsewhere, with their neighbours in the text.

    ``forks`` tells whether the mark also stands among other words; ``before`` and
    ``after`` are null where the neighbour is not shared."""

    def find(batch: pa.RecordBatch) -> dict:
        rows, seen, found = batch["row"].to_numpy(), set(), []
        # One copy of a text is enough to compare it with others.
        texts = [b"" if row in seen or seen.add(row) else text for row, text in zip(rows.tolist(), utf8_texts(batch["text"]))]
        for number, some in in_pieces(texts):
            text, first, last, mark, bundle = bundles(*words_of(some), length)
            found.append((rows[text + number], first, last, mark, bundle))
        columns = map(np.concatenate, zip(*found, (np.empty(0, np.int64),) * 5))
        return dict(zip(("row", "first", "last", "mark", "bundle"), map(pa.array, columns)))

    found = map_batches(docs, find, "row bigint, first bigint, last bigint, mark bigint, bundle bigint").withColumns({c: F.col(c).cast("int") for c in ("first", "last")})
    with tables(docs.sparkSession) as briefly:
        return written(with_neighbours(briefly(found)))


def with_neighbours(found: DataFrame) -> DataFrame:
    """The bundles whose mark occurs more than once, and the bundles beside them."""
    marks = found.groupBy("mark").agg(F.count("*").alias("n"), (F.min("bundle") != F.max("bundle")).alias("forks")).where("n > 1").checkpoint()
    shared = join_counted(found, marks, "mark", "n", found.count())
    texts = shared.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last", "bundle", "forks"))).alias("all"))
    neighbours = """transform(all, (b, i) -> named_struct('first', b.first, 'last', b.last, 'bundle', b.bundle, 'forks', b.forks,
        'before', IF(get(all, i - 1).last + 1 = b.first, get(all, i - 1).bundle, NULL),
        'after', IF(get(all, i + 1).first = b.last + 1, get(all, i + 1).bundle, NULL)))"""
    return texts.select("row", F.inline(F.expr(neighbours)))


def paths(shared: DataFrame) -> DataFrame:
    """Repeated bundles put together to paths without branches: ``bundle``, the head of
    each, how often it occurs (``n``) and how many edges the path has (``edges``)."""

    def only(column: str):
        """The neighbour that all have in this place, if there is one."""
        return F.when((F.count(column) == F.count("*")) & (F.min(column) == F.max(column)), F.min(column))

    # Only one of the equal bundles says how many edges they have.
    nodes = shared.groupBy("bundle").agg(F.count("*").alias("n"), only("before").alias("before"), only("after").alias("after"), F.max(F.col("last") - F.col("first") + 1).alias("edges")).where("n > 1").checkpoint()
    follows = nodes.where("after IS NOT NULL").select(F.col("bundle").alias("before"), F.col("after").alias("bundle"))
    heads = nodes.join(follows, ["bundle", "before"], "left_semi").select("bundle", F.col("before").alias("head")).checkpoint()
    while True:
        # A path that ends where it began has no head; texts end somewhere, so there is none.
        further = heads.select(F.col("bundle").alias("head"), F.col("head").alias("further"))
        moved = heads.join(further, "head", "left").select("bundle", F.coalesce("further", "head").alias("head"), F.col("further").isNotNull().alias("moved")).checkpoint()
        heads = moved.select("bundle", "head")
        if moved.where("moved").isEmpty():
            break
    headed = nodes.join(heads, "bundle", "left").select(F.coalesce("head", "bundle").alias("head"), "n", "edges")
    return headed.groupBy(F.col("head").alias("bundle")).agg(F.max("n").alias("n"), F.sum("edges").alias("edges"))


def repeated_edges(docs: DataFrame, length: int, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Runs of edges that are passed more than once: ``row``, ``first`` and ``last`` start."""
    shared = shared_bundles(docs, length, written)
    whole = join_counted(shared.select("row", "first", "bundle"), paths(shared).checkpoint(), "bundle", "n", shared.count())
    # Of equal bundles one is taken apart, to be compared with the others of its mark.
    apart = shared.where("forks").groupBy("bundle").agg(F.min(F.struct("row", "first", "last")).alias("one")).select("one.*")
    places = whole.select("row", "first", (F.col("first") + F.col("edges") - 1).alias("last"), F.lit(False).alias("apart")).unionByName(apart.withColumn("apart", F.lit(True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The words at each place, as a digest."""
        for batch in batches:
            found = []
            for row, text, places in zip(batch["row"].to_pylist(), utf8_texts(batch["text"]), batch["places"].to_pylist()):
                words, runs = text.split(), set()
                for p in places:
                    runs.update(((s, s) for s in range(p["first"], p["last"] + 1)) if p["apart"] else [(p["first"], p["last"])])
                found += [(row, a, b, blake2b(b" ".join(words[a : b + length]), digest_size=16).digest()) for a, b in runs]
            types = (pa.int64(), pa.int32(), pa.int32(), pa.binary())
            columns = zip(*found) if found else [()] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["row", "first", "last", "words"])

    listed = places.groupBy("row").agg(F.collect_set(F.struct("first", "last", "apart")).alias("places"))
    # Equal texts have the same words in the same places, so one of them is enough.
    texts = joined_by_row(docs, listed, "inner").dropDuplicates(["row"])
    seen = written(texts.mapInArrow(read, "row bigint, first int, last int, words binary"))
    twice = seen.groupBy("words").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    return join_counted(seen, twice, "words", "n", seen.count()).select("row", "first", "last")


def without_passages(docs: DataFrame, length: int = WORDS) -> DataFrame:
    """Every text without the words of passages of ``length`` words that occur more than once.

    Words are separated by ASCII white space and compared as they are.  A word goes if
    any such passage that covers it also starts elsewhere, in the same text or another;
    overlaps count, and all copies go.  Returns ``doc_id``, ``n_words``, ``spans`` (of the
    words removed, end exclusive) and ``kept`` (the other words, one space between them).
    A null text counts as an empty one.  Equal rows are copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.xxhash64("text").alias("row"), "doc_id", "text")
    # All of a text that has a copy repeats; the run is cut to its length below.
    copied = rows.groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row", F.lit(0).alias("first"), F.lit((1 << 31) - 1).alias("last"))
    with tables(docs.sparkSession) as written:
        runs = repeated_edges(rows.select("row", "text"), length, written).unionByName(copied)
        listed = runs.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("runs"))
        # The lists are a checkpoint from here on and need no table.
        joined = joined_by_row(rows, listed, "left")

    def cut(batch: pa.RecordBatch) -> dict:
        sizes, spans, kept = [], [], []
        for text, runs in zip(utf8_texts(batch["text"]), batch["runs"].to_pylist()):
            words, joined = text.split(), []
            for run in runs or () if len(words) >= length else ():
                end = min(run["last"] + length, len(words))
                if joined and run["first"] <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], end)
                else:
                    joined.append({"start": run["first"], "end": end})
            edges = [0, *(edge for span in joined for edge in (span["start"], span["end"])), len(words)]
            sizes.append(len(words))
            spans.append(joined)
            kept.append(b" ".join(word for a, b in zip(edges[::2], edges[1::2]) for word in words[a:b]).decode())
        return {"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()), "spans": pa.array(spans, SPANS), "kept": pa.array(kept, pa.string())}

    schema = schema_like(docs, ["doc_id"], "n_words bigint, spans array<struct<start:bigint,end:bigint>>, kept string")
    return map_batches(joined, cut, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """How many words of each document repeat passages, and a digest of the others."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return without_passages(docs).select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
