"""Groups of spelling variants: words one letter apart, led by their most frequent form.

One edit changes the letter counts of a word by little: two at most when a letter is
replaced, one when it is inserted or deleted.  So the words of each length lie in a k-d
tree over their letter counts.  A word searches the trees of its own length and of the
next shorter and longer one, passing over every box that is too far away, and only the
words left are compared letter by letter.

The top of each tree cuts the words of a length into boxes of limited size, and Spark
brings every box together with the words that must search it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import map_batches, utf8_texts
from quayflow.session import ensure_checkpoint_dir, ensure_package_shipped

#: A word is a run of these, all of Latin-1.
LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 7
LONG_WORD = re.compile(f"[{LETTERS}]{{{SHORTEST},}}")
LEAST_COUNT = 2
#: How many times more frequent the form of a word must be.
LEAD = 10
#: Bytes of words in a box, about; larger lengths are cut into several.
BOX_BYTES = 1 << 19
#: Words that the cuts are chosen from, at most; they don't affect the result.
SAMPLE = 50_000
LEAF = 32
#: Words that search a box together, about: so many share the walk over its tree.
ROWS_AT_ONCE = 200_000
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
LOW_BITS = np.uint64(0x7F7F7F7F7F7F7F7F)
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """Letter counts of words of equal length, one word a row, as 64 bits.

    Letters fall into 32 kinds with two bits each: whether there is one, and whether
    there are two.  The number of bits that differ is never more than the distance of
    the counts.  A box's lower and upper corner are the bits that all, or any, have.
    """
    once = np.zeros(len(letters), np.uint64)
    twice = once.copy()
    for column in letters.T:
        bit = np.uint64(1) << (column.astype(np.uint64) % np.uint64(32) * np.uint64(2))
        twice |= (once & bit) << np.uint64(1)
        once |= bit
    return once | twice


def within_reach(counts: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> np.ndarray:
    """Whether one edit can lead from words into a box of words that are ``longer`` by -1, 0 or 1.

    A replaced letter adds one letter and takes one away; the other edits do only one of both."""
    return (np.bitwise_count(low & ~counts) <= (longer >= 0)) & (np.bitwise_count(counts & ~high) <= (longer <= 0))


def most_even_bit(counts: np.ndarray) -> np.uint64:
    """The letter and number that cut the words best in two; 0 if nothing does."""
    some = counts[:: 1 + len(counts) // 1024]
    share = np.abs((some[:, None] & BITS != 0).mean(0) - 0.5)
    if share.min() < 0.5:
        return BITS[share.argmin()]
    differing = np.bitwise_or.reduce(counts) & ~np.bitwise_and.reduce(counts)
    return differing & (~differing + np.uint64(1))


def boxes(counts: np.ndarray, number: int, low=np.uint64(0), high=ALL) -> list[tuple]:
    """About ``number`` boxes that share out all possible words, cut where a sample is densest."""
    bit = most_even_bit(counts) if number > 1 and len(counts) > 1 else 0
    if not bit:
        return [(low, high)]
    has = counts & bit != 0
    return boxes(counts[~has], number // 2, low, high & ~bit) + boxes(counts[has], number - number // 2, low | bit, high)


class Tree:
    """A k-d tree over the letter counts of words of one length, most frequent first."""

    def __init__(self, letters: np.ndarray):
        self.letters, self.counts, self.packed = letters, letter_counts(letters), eight_at_once(letters)
        self.root = self.node(np.arange(len(letters)))

    def node(self, rows: np.ndarray) -> tuple:
        counts = self.counts[rows]
        low, high = np.bitwise_and.reduce(counts), np.bitwise_or.reduce(counts)
        if len(rows) <= LEAF or low == high:
            return low, high, rows, ()
        has = counts & most_even_bit(counts) != 0
        return low, high, None, (self.node(rows[~has]), self.node(rows[has]))

    def near(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a given word and a word of the tree that are one edit apart."""
        longer = self.letters.shape[1] - letters.shape[1]
        reach = 2 - abs(longer)
        counts, packed = letter_counts(letters), eight_at_once(letters)
        waiting = [(self.root, np.arange(len(letters)))]
        while waiting:
            (low, high, rows, children), asking = waiting.pop()
            asking = asking[within_reach(counts[asking], low, high, longer)]
            if not len(asking):
                continue
            waiting += [(child, asking) for child in children]
            if rows is not None:
                step = max(1, (1 << 22) // len(rows))
                for some in (asking[i : i + step] for i in range(0, len(asking), step)):
                    mine, found = np.nonzero(np.bitwise_count(counts[some][:, None] ^ self.counts[rows]) <= reach)
                    mine, found = some[mine], rows[found]
                    most = max(1, (1 << 24) // letters.shape[1])
                    for i in range(0, len(mine), most):
                        a, b = mine[i : i + most], found[i : i + most]
                        right = one_edit(letters[a], self.letters[b]) if longer else one_replaced(packed, a, self.packed, b)
                        yield a[right], b[right]


def eight_at_once(letters: np.ndarray) -> np.ndarray:
    """Words of equal length as columns of 64-bit numbers of eight letters each."""
    padded = np.pad(letters, ((0, 0), (0, -letters.shape[1] % 8)))
    return np.ascontiguousarray(padded.view(np.uint64).T)


def one_replaced(a: np.ndarray, rows: np.ndarray, b: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether words given by ``eight_at_once`` and their rows differ in exactly one letter."""
    differing = np.zeros(len(rows), np.int64)
    for x, y in zip(a, b):
        change = x[rows] ^ y[others]
        # The highest bit of each byte tells whether anything in it is set.
        differing += np.bitwise_count(((change & LOW_BITS) + LOW_BITS | change) & ~LOW_BITS)
    return differing == 1


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in equal rows differ by one letter inserted or deleted."""
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    # Up to some place they are equal, and after it once the longer is moved by one.
    same_before = np.logical_and.accumulate(short == long[:, :-1], axis=1).sum(1)
    same_after = np.logical_and.accumulate((short == long[:, 1:])[:, ::-1], axis=1).sum(1)
    return same_before + same_after >= short.shape[1]


def runs(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[tuple[tuple, pa.Table]]:
    """Sorted batches as runs of rows with equal keys.  Long runs come in several parts."""
    here, waiting, rows = None, [], 0
    for batch in batches:
        values = np.stack([batch[name].to_numpy() for name in keys])
        edges = [0, *(1 + np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0))).tolist(), batch.num_rows]
        for start, end in zip(edges[:-1], edges[1:] if batch.num_rows else []):
            key = tuple(values[:, start].tolist())
            if waiting and (key != here or rows > ROWS_AT_ONCE):
                yield here, pa.Table.from_batches(waiting)
                waiting, rows = [], 0
            here, rows = key, rows + end - start
            waiting.append(batch.slice(start, end - start))
    if waiting:
        yield here, pa.Table.from_batches(waiting)


def as_letters(words: pa.Array, length: int) -> np.ndarray:
    return np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8).reshape(len(words), length)


def lower_case(text: bytes) -> str:
    """A text with A to Z, and no other letters, in lower case."""
    return text.lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``, for runs of ``SHORTEST`` or more letters that occur at least
    ``LEAST_COUNT`` times in all texts."""

    def count(batch: pa.RecordBatch) -> dict:
        found = Counter(chain.from_iterable(LONG_WORD.findall(lower_case(text)) for text in utf8_texts(batch["text"])))
        return {"word": pa.array(found.keys(), pa.string()), "n": pa.array(found.values(), pa.int64())}

    counted = map_batches(docs.select(F.col(text_col).alias("text")), count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def boxes_by_length(words: DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Lower and upper corners of the boxes, for lengths with more than one."""
    length = F.length("word")
    sizes = words.groupBy(length.alias("length")).agg(F.count("*").alias("words")).where(F.col("length") * F.col("words") > BOX_BYTES).collect()
    if not sizes:
        return {}
    share = min(1.0, SAMPLE / sum(r["words"] for r in sizes))
    sample = words.where(length.isin([r["length"] for r in sizes])).sample(share, seed=1).groupBy(length.alias("length")).agg(F.collect_list("word").alias("words"))
    number = {r["length"]: -(-r["length"] * r["words"] // BOX_BYTES) for r in sizes}
    found = {r["length"]: boxes(letter_counts(as_letters(pa.array(r["words"]), r["length"])), number[r["length"]]) for r in sample.collect()}
    return {length: tuple(np.array(corners, np.uint64).T) for length, corners in found.items()}


def near_words(words: DataFrame) -> DataFrame:
    """For ``word`` and ``n``: also ``n_near``, how many words are one edit away, and the
    most frequent of them as ``best`` (``n`` negative, ``word``); null if there is none."""
    corners = words.sparkSession.sparkContext.broadcast(boxes_by_length(words))
    one_box = np.zeros(1, np.uint64), np.array([ALL])

    def place(batch: pa.RecordBatch) -> dict:
        """Every word in its own box, and once more for each box that it must search."""
        lengths = pc.utf8_length(batch["word"]).to_numpy()
        rows, columns = [np.empty(0, np.int64)], {"length": [], "box": [], "asking": []}
        for length in np.unique(lengths).tolist():
            mine = np.flatnonzero(lengths == length)
            counts = letter_counts(as_letters(batch["word"].take(pa.array(mine)), length))
            for other in (length - 1, length, length + 1):
                low, high = corners.value.get(other, one_box)
                wanted = [(within_reach(counts[:, None], low, high, other - length), length)]
                if other == length:
                    wanted.append(((counts[:, None] & low == low) & (counts[:, None] & ~high == 0), 0))
                for inside, asking in wanted:
                    which, box = np.nonzero(inside)
                    rows.append(mine[which])
                    for name, values in (("length", np.full(len(which), other)), ("box", box), ("asking", np.full(len(which), asking))):
                        columns[name].append(values)
        at = pa.array(np.concatenate(rows))
        placed = {name: pa.array(np.concatenate([np.empty(0, np.int64), *values]), pa.int32()) for name, values in columns.items()}
        return {"word": batch["word"].take(at), "n": batch["n"].take(at), **placed}

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """In each box, its own words come first, most frequent first; then those that search it."""
        here, tree, points = None, None, None
        for (length, box, asking), part in runs(batches, ("length", "box", "asking")):
            if here != (length, box):
                here, tree = (length, box), None
            if not asking:
                points = part if tree is None else pa.concat_tables([points, part])
                tree = Tree(as_letters(points["word"], length))
                continue
            number, best = np.zeros(part.num_rows, np.int64), np.full(part.num_rows, 1 << 60)
            for a, b in tree.near(as_letters(part["word"], asking)) if tree else ():
                np.add.at(number, a, 1)
                np.minimum.at(best, a, b)
            at = pa.array(best, mask=number == 0)
            found = [points[name].take(at) if tree else pa.nulls(part.num_rows, part[name].type) for name in ("n", "word")]
            yield from pa.table([part["word"], part["n"], pa.array(number), *found], ["word", "n", "near", "best_n", "best_word"]).combine_chunks().to_batches()

    ensure_package_shipped(words.sparkSession)
    placed = map_batches(words, place, "word string, n bigint, length int, box int, asking int")
    ordered = placed.repartition("length", "box").sortWithinPartitions("length", "box", "asking", F.desc("n"), "word")
    found = ordered.mapInArrow(search, "word string, n bigint, near bigint, best_n bigint, best_word string")
    best = F.min(F.when(F.col("near") > 0, F.struct((-F.col("best_n")).alias("n"), F.col("best_word").alias("word"))))
    return found.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best.alias("best"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of the chain of forms that begins at the word.

    Each form is several times as frequent as the one before it, so chains are short;
    every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Every word of a corpus with the form that it is probably a variant of.

    Returns ``word``, ``form`` (the most frequent word one edit away, if it is ``LEAD``
    times as frequent; of equals the first in order; else null), ``root`` (the last form
    reached from word to form), ``n``, ``n_near`` (words one edit away) and ``form_n``.
    Null and empty texts have no words; repeated rows count again; columns other than the
    text are not read.  An empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = near_words(word_counts(docs, text_col).checkpoint())
    leads = -F.col("best.n") >= LEAD * F.col("n")
    found = found.select("word", F.when(leads, F.col("best.word")).alias("form"), "n", "n_near", F.when(leads, -F.col("best.n")).alias("form_n")).checkpoint()
    roots = last_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
