"""Removal of lines that occur before, exactly or with a few edits.

Two lines with at most k edits between them share a piece: when one is cut into k + 1
segments, an edit can spoil only one of them.  So each line is indexed by its segments,
and looks for the segments of lines as long or a little shorter among those of its own
substrings that can still match, given its length and the edits that are left.  Lines
that meet are compared by their letters, and the remaining pairs by their edit distance
in a band of bits.  Near lines and equal lines form classes; the first line of each
class in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import map_batches, schema_like, whole_groups
from quayflow.llm.components import smallest_reachable
from quayflow.llm.parts import PartHashes
from quayflow.llm.sketches import once
from quayflow.session import ensure_checkpoint_dir

EDITS = 2
#: Shorter lines must be equal: so many characters for each edit allowed.
CHARACTERS_PER_EDIT = 10
PIECE = 1 << 20
#: Rows of one key that are compared in one task; more are dealt out in blocks.
BLOCK = 4096
MOST_BROADCAST_ROWS = 1_000_000


class Lines:
    """All lines of some texts, with hashes of any part of them."""

    def __init__(self, texts: list[str]):
        self.characters = np.frombuffer("\n".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        ends = np.append(np.flatnonzero(self.characters == 10), len(self.characters))
        self.starts = np.concatenate(([0], ends[:-1] + 1))
        self.lengths = ends - self.starts
        self.part = PartHashes(self.characters).of
        self.hashes = self.part(self.starts, self.lengths)

    def letters(self) -> np.ndarray:
        """Whether each letter, and each pair of letters, occurs an odd number of
        times, in 32 bits each.  An edit changes at most two and four of them."""
        one = np.uint64(1)
        codes = self.characters.astype(np.uint64)
        bits = one << codes % np.uint64(32)
        inner = (self.characters[1:] != 10) & (self.characters[:-1] != 10)
        bits[1:] ^= np.where(inner, one << np.uint64(32) + (codes[:-1] * np.uint64(7) + codes[1:]) % np.uint64(32), 0).astype(np.uint64)
        bits[self.characters == 10] = 0
        return np.bitwise_xor.reduceat(np.append(bits, np.uint64(0)), self.starts)


def in_pieces(texts: list[str | None]) -> Iterator[list[str]]:
    """The texts in runs of limited length; a long text is cut at line ends."""
    run, size = [], 0
    for text in texts:
        while text is not None:
            cut = text.find("\n", PIECE) if len(text) > PIECE else -1
            head, text = (text, None) if cut < 0 else (text[:cut], text[cut + 1 :])
            run.append(head)
            size += len(head)
            if size > PIECE:
                yield run
                run, size = [], 0
    if run:
        yield run


def segment_keys(lines: Lines, edits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys under which the lines are indexed and looked up: number of the line, key,
    and 1 for a lookup."""
    chosen = np.unique(lines.hashes, return_index=True)[1]
    chosen = chosen[lines.lengths[chosen] >= edits * CHARACTERS_PER_EDIT]
    starts, lengths = lines.starts[chosen], lines.lengths[chosen]
    rows, keys, lookups = [], [], []
    for shorter in range(edits + 1):
        indexed = lengths - shorter
        for i in range(edits + 1):
            first, last = i * indexed // (edits + 1), (i + 1) * indexed // (edits + 1)
            shifts = range(max(-i, shorter - edits + i), min(i, shorter + edits - i) + 1)
            for shift, lookup in [(0, 0)] * (shorter == 0) + [(shift, 1) for shift in shifts]:
                rows.append(chosen)
                keys.append(lines.part(starts + first + shift, last - first, indexed * 8 + i))
                lookups.append(np.full(len(chosen), lookup))
    return np.concatenate(rows), np.concatenate(keys), np.concatenate(lookups)


def near_in_groups(keys: np.ndarray, lines: np.ndarray, letters: np.ndarray, edits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different lines under one key whose letters differ little enough.
    The last bit of ``lines`` says whether the line is looked up or indexed."""
    left, right = [], []
    at = np.arange(len(keys))
    step = 1
    while True:
        at = at[: np.searchsorted(at, len(keys) - step)]
        at = at[keys[at] == keys[at + step]]
        if not len(at):
            break
        a, b = lines[at], lines[at + step]
        differing = letters[at] ^ letters[at + step]
        near = (a ^ b) & 1 == 1
        near &= a | 1 != b | 1
        near &= (np.bitwise_count(differing & 0xFFFFFFFF) <= 2 * edits) & (np.bitwise_count(differing >> 32 & 0xFFFFFFFF) <= 4 * edits)
        left.append(np.minimum(a, b)[near] | 1)
        right.append(np.maximum(a, b)[near] | 1)
        step += 1
    empty = np.empty(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def group_sizes(keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, how many are equal to it."""
    starts = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    sizes = np.diff(np.append(starts, len(keys)))
    return np.repeat(sizes, sizes)


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows of large keys, dealt out so that each indexed line meets each looked-up one
    under exactly one new key.  ``blocks`` says in how many blocks a key's lines are cut."""
    own, other = F.expr("pmod(xxhash64(line), blocks)"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("other")
    dealt = rows.select("key", "line", "letters", own.alias("own"), other)
    lookup = F.col("line").bitwiseAND(1) == 1
    cell = F.xxhash64("key", F.when(lookup, F.col("other")).otherwise(F.col("own")), F.when(lookup, F.col("own")).otherwise(F.col("other")))
    return dealt.select(cell.alias("key"), "line", "letters")


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether the edit distance is at most ``edits``.

    Bit i of the band stands for the row i - edits below the diagonal.  The vectors say
    where the distance rises or falls from one row to the next; as the band moves down
    with each column, they move by one bit.
    """
    off = len(a) - len(b)
    if abs(off) > edits:
        return False
    full = (1 << 2 * edits + 1) - 1
    rises, falls = full << edits + 1 & full, (1 << edits + 1) - 1
    places: dict[str, int] = {}
    for i, character in enumerate(a):
        places[character] = places.get(character, 0) | 1 << i + edits
    distance = abs(off)
    for column, character in enumerate(b):
        rises, falls = rises >> 1 | 1 << 2 * edits, falls >> 1
        equal = places.get(character, 0) >> column & full
        same = ((equal & rises) + rises ^ rises | equal | falls) & full
        up, down = falls | ~(same | rises) & full, same & rises
        up, down = up << 1 | 1, down << 1
        falls, rises = up & same, (down | ~(same | up)) & full
        if column + 1 + off >= 1 and not same >> edits + off & 1:
            distance += 1
            if distance > edits + abs(off):
                return False
    return distance <= edits


def near_lines(docs: DataFrame, edits: int = EDITS, block: int = BLOCK) -> DataFrame:
    """Pairs ``a``, ``b`` of hashes of different lines at most ``edits`` edits apart.

    ``docs`` has ``text``.  Equal lines become one before they get keys, so a frequent
    line costs no more than others.  Keys with more than ``block`` rows are compared in
    blocks, each pair of blocks by itself.  Texts are fetched for lines that passed the
    comparison of letters.
    """

    def keyed(batch: pa.RecordBatch) -> dict:
        keys, hashes, letters = [], [], []
        for texts in in_pieces(batch["text"].to_pylist()):
            lines = Lines(texts)
            rows, key, lookup = segment_keys(lines, edits)
            keys.append(key)
            hashes.append(lines.hashes[rows] >> np.uint64(1) << np.uint64(1) | lookup.astype(np.uint64))
            letters.append(lines.letters()[rows])
        join = lambda parts: pa.array(np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64))
        return {"key": join(keys), "line": join(hashes), "letters": join(letters)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Near pairs, and the rows of large keys as they are."""
        for group in whole_groups(batches, "key"):
            rows = [group[name].to_numpy() for name in ("key", "line", "letters")]
            sizes = group_sizes(rows[0])
            a, b = near_in_groups(*(column[sizes <= block] for column in rows), edits)
            yield pa.RecordBatch.from_arrays([pa.array(np.zeros_like(a)), pa.array(a), pa.array(b), pa.array(np.zeros_like(a))], found)
            large = sizes > block
            yield pa.RecordBatch.from_arrays([pa.array(column[large]) for column in (*rows, -(-sizes // block))], found)

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            a, b = near_in_groups(*(group[name].to_numpy() for name in ("key", "line", "letters")), edits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def texts_of(batch: pa.RecordBatch) -> dict:
        found: dict[int, str] = {}
        for texts in in_pieces(batch["text"].to_pylist()):
            lines = Lines(texts)
            of = "\n".join(texts).split("\n")
            found.update((h | 1, of[i]) for i, h in enumerate(lines.hashes.view(np.int64).tolist()))
        return {"line": pa.array(found, pa.int64()), "words": pa.array(found.values(), pa.string())}

    def verify(batch: pa.RecordBatch) -> dict:
        near = [within_edits(a, b, edits) for a, b in zip(batch["left"].to_pylist(), batch["right"].to_pylist())]
        return {name: batch[name].filter(pa.array(near, pa.bool_())) for name in ("a", "b")}

    ensure_checkpoint_dir(docs.sparkSession)
    found = ["key", "line", "letters", "blocks"]
    distinct = docs.select(F.explode(F.split("text", "\n")).alias("text")).where(F.length("text") >= edits * CHARACTERS_PER_EDIT).distinct()
    keys = map_batches(distinct, keyed, "key bigint, line bigint, letters bigint")
    compared = keys.repartition("key").sortWithinPartitions("key").mapInArrow(compare, "key bigint, line bigint, letters bigint, blocks bigint").checkpoint()
    dealt = in_blocks(compared.where("blocks > 0")).repartition("key").sortWithinPartitions("key").mapInArrow(compare_blocks, "a bigint, b bigint")
    pairs = compared.where("blocks = 0").select(F.col("line").alias("a"), F.col("letters").alias("b")).union(dealt).distinct().checkpoint()
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("line")).distinct()
    small = pairs.count() <= MOST_BROADCAST_ROWS
    # One row per line: the first text found stands for all equal ones.
    texts = map_batches(docs.select("text"), texts_of, "line bigint, words string").join(F.broadcast(wanted) if small else wanted, "line").groupBy("line").agg(F.first("words").alias("words"))
    both = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
    return map_batches(both, verify, "a bigint, b bigint")


def line_hashes(docs: DataFrame) -> DataFrame:
    """``row``, ``doc_id`` and the hashes of the row's lines, in order."""

    def run(batch: pa.RecordBatch) -> dict:
        found = []
        for text in batch["text"].to_pylist():
            hashes = np.concatenate([np.empty(0, np.int64), *(np.where(of.lengths > 0, of.hashes.view(np.int64) | 1, 0) for of in map(Lines, in_pieces([text])))])
            found.append(hashes)
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in found]))).astype(np.int32)
        lines = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *found])))
        return {"row": batch["row"], "doc_id": batch["doc_id"], "lines": lines}

    return map_batches(docs.select("row", "doc_id", "text"), run, schema_like(docs, ["row", "doc_id"], "lines array<bigint>"))


def repeated_lines(docs: DataFrame, edits: int = EDITS) -> DataFrame:
    """Per document: which of its lines repeat an earlier one.

    ``docs`` has ``doc_id`` and ``text``.  Returns the columns of ``docs`` and
    ``n_lines``, ``repeated`` (numbers of the lines to remove, from 0), ``classes`` (of
    each line that has equal or near lines elsewhere: its number, the class, named by
    its first document, and how many different near lines it has).  Earlier means a
    smaller ``doc_id``, then an earlier line.  Empty lines never repeat.  A null text
    has no lines.  Rows with equal id and text are one document, given back as often as
    they came.  Other columns pass through.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    hashed = line_hashes(keyed.where("text is not null")).dropDuplicates(["row"]).checkpoint()
    links = near_lines(docs, edits).checkpoint()
    roots = smallest_reachable(links)
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("links"))
    near = degrees.join(roots, "node", "left").select(F.col("node").alias("line"), F.coalesce("root", "node").alias("class"), "links")
    each = hashed.select("row", "doc_id", F.posexplode("lines").alias("place", "line")).where("line != 0")
    each = each.join(near, "line", "left").withColumn("class", F.coalesce("class", "line")).drop("line")
    first = each.groupBy("class").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "row", "place")).alias("first")).where("n > 1")
    shared = each.join(first, "class")
    again = ~((F.col("row") == F.col("first.row")) & (F.col("place") == F.col("first.place")))
    member = F.struct("place", F.col("first.doc_id").alias("class"), F.coalesce("links", F.lit(0)).alias("links"))
    found = shared.groupBy("row").agg(F.sort_array(F.collect_list(F.when(again, F.col("place")))).alias("repeated"), F.sort_array(F.collect_list(member)).alias("classes"))
    listed = hashed.select("row", F.size("lines").alias("n_lines")).join(found, "row", "left")
    none = {name: F.expr(f"cast(array() as {found.schema[name].dataType.simpleString()})") for name in ("repeated", "classes")}
    joined = keyed.join(listed, "row", "left").drop("row")
    return joined.withColumns({name: F.coalesce(name, none[name]) for name in none}).withColumn("n_lines", F.coalesce("n_lines", F.lit(0)))


def without_repeated(found: DataFrame) -> DataFrame:
    """The rows of :func:`repeated_lines` with the repeated lines taken out of ``text``."""
    places = F.array_except(F.sequence(F.lit(0), F.greatest("n_lines", F.lit(1)) - 1), "repeated")
    kept = once(F.split("text", "\n"), lambda lines: F.array_join(F.transform(places, lambda i: F.get(lines, i)), "\n"))
    return found.withColumn("text", F.when(F.size("repeated") > 0, kept).otherwise(F.col("text")))
