"""Near duplicates by SimHash fingerprints, found through Golay codewords.

Two 64-bit fingerprints are linked if at most three bits differ.  A fingerprint is
cut into three segments.  Of three errors, either each segment has one, or some two
segments have at most one between them, so one of the two is equal.

A segment with at most one error is found with the perfect (23, 12) Golay code,
which assigns every 23-bit word to the one codeword within three bits.  One flipped
bit can lead to another codeword, so a segment has several keys: the codewords of
itself and of all words one bit away, six at most.  As one error changes the
parity, only segments of even weight need them all; the others have just their own.

Fingerprints that share a combined key are compared.  All keys hold at least 33 bits
of the fingerprint, so unrelated ones rarely meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import id_and_text, map_batches, schema_like, utf8_texts, whole_groups
from quayflow.llm.components import smallest_reachable
from quayflow.session import ensure_checkpoint_dir

SHINGLE = 3
SEED = 42
MOST_BITS = 3
#: First bit and width of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
SMALL_GROUP = 8


def fingerprint(text: bytes, shingle: int = SHINGLE) -> int:
    """Each bit says what most of the text's shingle hashes have there; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), (ends[min(shingle, len(words)) - 1 :] - 1).tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, 1 << 16):
        ones += np.unpackbits(hashes[start : start + (1 << 16), None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``bits``, the fingerprint of the whole text as a signed number."""

    def run(batch: pa.RecordBatch) -> dict:
        values = np.array([fingerprint(text, shingle) for text in utf8_texts(batch["text"])], np.uint64)
        return {"id": batch["id"], "bits": pa.array(values.view(np.int64))}

    rows = id_and_text(docs, id_col, text_col)
    return map_batches(rows, run, schema_like(rows, ["id"], "bits bigint")).withColumnRenamed("id", id_col)


class Golay:
    """Nearest codewords of 23-bit words."""

    def __init__(self) -> None:
        words = np.arange(1 << 12, dtype=np.int64)
        self.low, self.high = self.remainder(words), self.remainder(words << 11)
        self.errors = np.zeros(1 << 11, np.int64)
        one = 1 << np.arange(23)
        for errors in (one, one[:, None] | one, one[:, None, None] | one[:, None] | one):
            self.errors[self.remainder(errors.ravel())] = errors.ravel()
        self.errors[0] = 0

    @staticmethod
    def remainder(words: np.ndarray) -> np.ndarray:
        words = words.copy()
        for bit in range(22, 10, -1):
            words ^= np.where(words >> bit & 1, GENERATOR << bit - 11, 0)
        return words

    def index(self, words: np.ndarray) -> np.ndarray:
        """The 12-bit number of the codeword within three bits."""
        syndrome = self.low[words & 0x7FF] ^ self.high[words >> 11]
        return (words ^ self.errors[syndrome]) >> 11

    def keys(self, words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and codeword numbers, such that words of ``width`` bits with at most
        one differing bit share a number."""
        own = self.index(words)
        even = np.flatnonzero(np.bitwise_count(words) % 2 == 0)
        near = np.sort(self.index(words[even, None] ^ 1 << np.arange(width)), axis=1)
        new = np.concatenate((np.ones((len(even), 1), bool), near[:, 1:] != near[:, :-1]), axis=1) & (near != own[even, None])
        at, column = np.nonzero(new)
        return np.concatenate((np.arange(len(words)), even[at])), np.concatenate((own, near[at, column]))


GOLAY = Golay()


def crossed(rows: np.ndarray, keys: np.ndarray, more_rows: np.ndarray, more_keys: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Every key of a row with every further key of the same row."""
    order = np.argsort(more_rows, kind="stable")
    sizes = np.bincount(more_rows, minlength=count)
    firsts = np.concatenate(([0], np.cumsum(sizes)))
    repeats = sizes[rows]
    within = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats)
    chosen = order[np.repeat(firsts[rows], repeats) + within]
    return np.repeat(rows, repeats), np.repeat(keys, repeats) << 12 | more_keys[chosen]


def link_keys(values: np.ndarray, golay: Golay) -> tuple[np.ndarray, np.ndarray]:
    """Rows and keys, such that values with at most three differing bits share a key."""
    parts = [values >> first & (1 << width) - 1 for first, width in SEGMENTS]
    near = [golay.keys(part, width) for part, (_, width) in zip(parts, SEGMENTS)]
    rows, keys = crossed(*near[0], *near[1], len(values))
    rows, keys = crossed(rows, keys, *near[2], len(values))
    all_rows, all_keys = [rows], [keys]
    for equal in range(3):
        for other in range(3):
            if equal != other:
                rows, keys = near[other]
                all_rows.append(rows)
                all_keys.append((3 * equal + other + 1) << 40 | parts[equal][rows] << 12 | keys)
    return np.concatenate(all_rows), np.concatenate(all_keys)


def close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether at most three bits differ.  Of a signed number, numpy would count the
    bits of its absolute value."""
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MOST_BITS


def links_within(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the values of each group as closely as all links would.

    ``groups`` is sorted.  Small groups are compared in full.  In a larger one each
    value that is reached is compared with those not reached yet, so a group of
    close values takes few comparisons and gives no more links than it has values.
    """
    starts = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1])))
    sizes = np.diff(np.concatenate((starts, [len(groups)])))
    size = np.repeat(sizes, sizes)
    place = np.arange(len(groups)) - np.repeat(starts, sizes)
    left, right = [], []
    for step in range(1, SMALL_GROUP):
        at = np.flatnonzero((size <= SMALL_GROUP) & (place + step < size))
        at = at[close(values[at], values[at + step])]
        left.append(values[at])
        right.append(values[at + step])
    for start, count in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        rest = values[start : start + count]
        reached: list[np.ndarray] = []
        while len(rest) or reached:
            if not reached:
                reached, rest = [rest[:1]], rest[1:]
            front = reached.pop()
            for value in front:
                near = close(rest, value)
                if near.any():
                    right.append(rest[near])
                    left.append(np.full(len(right[-1]), value))
                    reached.append(rest[near])
                    rest = rest[~near]
    return np.concatenate(left), np.concatenate(right)


def near_links(values: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints ``bits`` that connect all
    those with at most three differing bits."""

    def with_keys(batch: pa.RecordBatch) -> dict:
        bits = batch["bits"].to_numpy()
        rows, keys = link_keys(bits, GOLAY)
        return {"key": pa.array(keys), "bits": pa.array(bits[rows])}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            a, b = links_within(group["key"].to_numpy(), group["bits"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    keyed = map_batches(values.select("bits"), with_keys, "key bigint, bits bigint")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns for each row ``id_col``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable over links between fingerprints.
    Null and empty texts have fingerprint zero and are linked like any other; so are
    repeated rows.  Equal fingerprints become one before they are compared, so a
    group of copies costs one comparison however large it is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    distinct = marked.groupBy("bits").agg(F.min(id_col).alias("first_id"))
    roots = smallest_reachable(near_links(distinct))
    rooted = distinct.join(roots, F.col("bits") == F.col("node"), "left").withColumn("root", F.coalesce("root", "bits"))
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of = rooted.select("bits", "root").join(component, "root").select("bits", "component_id")
    return marked.join(of, "bits").select(id_col, F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
