"""Removal of long byte strings that occur more than once, by induced suffix sorting.

Of all suffixes only a sample is sorted in full; the order of the others follows from
it, one byte further left at a time, and the length of the prefix that neighbours have
in common is carried along.  That is how suffix arrays are induced, here for a corpus
of which no machine could hold one:

* Every position belongs to an anchor not far right of it, which depends on nothing but
  the bytes between.  So equal strings have anchors at equal places.
* The bytes that a repeated string must have after its anchor are hashed.  Anchors
  without a partner are done with; they are the bulk of any text.
* Where an anchor's whole surroundings occur twice, so does every string around it.
* What is left, around the ends of repeated passages, is sorted by the bytes after the
  anchor.  Spark's sorter is the queue on disk: it merges runs much larger than memory.
  The suffixes left of the anchors are then induced level by level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import map_batches, schema_like, utf8_texts, whole_groups
from quayflow.llm.parts import PartHashes
from quayflow.session import ensure_checkpoint_dir

LENGTH = 400
#: Positions among which the anchor of a string is chosen; a power of two.
REACH = 128
#: An anchor is where the hash of so many bytes is smallest.
GRAM = 16
PIECE = 1 << 20
#: Array elements sent to all executors at most, of up to 64 bytes each.
MOST_BROADCAST = 1_000_000
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
#: What is known of an anchor: all its strings repeat; it must be compared; both.
DONE, OPEN, PARTNER = 0, 1, 2


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Anchors in texts put end to end: text number, position, the first and last start
    of the strings they stand for, the hash after them and that of the surroundings."""
    begins = np.concatenate(([0], ends[:-1]))
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(begins, ends) if b - a >= length] or [np.empty(0, np.int64)])
    if not len(starts):
        return (np.empty(0, np.int64),) * 4 + (np.empty(0, np.uint64),) * 2
    parts = PartHashes(data)
    lowest = parts.of(np.arange(len(data) - GRAM + 1), GRAM) >> np.uint64(32) << np.uint64(32) | np.arange(len(data) - GRAM + 1, dtype=np.uint64)
    step = 1
    while step < REACH:
        lowest = np.minimum(lowest[:-step], lowest[step:])
        step *= 2
    at = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.searchsorted(ends, starts, side="right")
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (text[1:] != text[:-1]))))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    at, text = at[new], text[new]
    surroundings = parts.of(first, last + length - first, at - first)
    return text, at - begins[text], first - begins[text], last - begins[text], parts.of(at, length - REACH + 1), surroundings


def in_pieces(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of limited size, with the number of the first."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size > PIECE or i + 1 == len(texts):
            yield first, texts[first : i + 1]
            first, size = i + 1, 0


def sort_out(keys: np.ndarray, surroundings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of anchors sorted by key and surroundings: those with a partner, and their state."""
    edge = np.concatenate(([True], keys[1:] != keys[:-1]))
    alone = edge & np.append(edge[1:], True)
    new = edge | np.concatenate(([True], surroundings[1:] != surroundings[:-1]))
    single = new & np.append(new[1:], True)
    kinds = np.add.reduceat(new.astype(np.int64), np.flatnonzero(edge))[np.cumsum(edge) - 1]
    state = np.where(single, OPEN, np.where(new & (kinds > 1), PARTNER, DONE))
    chosen = np.flatnonzero(~alone)
    return chosen, state[chosen]


def lowest_between(values: np.ndarray, after: np.ndarray, until: np.ndarray) -> np.ndarray:
    """The least of ``values`` from ``after`` + 1 to ``until``, for each pair."""
    found = np.empty(len(after), values.dtype)
    span = until - after
    table, width = values, 1
    while True:
        now = (span >= width) & (span < 2 * width)
        found[now] = np.minimum(table[after[now] + 1], table[until[now] - width + 1])
        if not (span >= 2 * width).any():
            return found
        table = np.minimum(table[:-width], table[width:])
        width *= 2


def induce(groups: np.ndarray, common: np.ndarray, before: np.ndarray, needed: int) -> np.ndarray:
    """Whether the string that begins i bytes before each anchor occurs again, for all i.

    ``groups`` and ``common`` follow the order of the suffixes at the anchors: their
    group, and how many bytes each shares with the one before it, beyond those that all
    of the group share.  ``before`` holds the bytes left of the anchors, nearest first.
    A string repeats if its suffix shares ``needed`` bytes with a neighbour in order.
    """
    count, levels = before.shape
    repeats = np.zeros((count, levels + 1), bool)
    order = np.arange(count)
    for level in range(levels + 1):
        if level:
            byte = before[order, level - 1].astype(np.int64)
            moved = np.argsort(groups[order] << 10 | byte, kind="stable")
            same = np.concatenate(([False], (groups[order[moved[1:]]] == groups[order[moved[:-1]]]) & (byte[moved[1:]] == byte[moved[:-1]])))
            shared = np.zeros(count, common.dtype)
            at = np.flatnonzero(same)
            shared[at] = 1 + lowest_between(common, moved[at - 1], moved[at])
            order, common = order[moved], shared
        enough = common >= needed
        repeats[order, level] = enough | np.append(enough[1:], False)
    return repeats


def repeated_starts(docs: DataFrame, length: int) -> DataFrame:
    """Runs of positions at which repeated strings start: ``row``, ``first``, ``last``."""
    beyond = REACH - 1

    def sample(batch: pa.RecordBatch) -> dict:
        rows, found = batch["row"].to_numpy(), []
        # Two copies of a text prove that it repeats; more would crowd its keys.
        copies: Counter[int] = Counter()
        enough = []
        for row, text in zip(rows.tolist(), utf8_texts(batch["text"])):
            copies[row] += 1
            enough.append(text if copies[row] <= 2 else b"")
        for number, texts in in_pieces(enough):
            text, at, first, last, key, around = anchors(np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts]), length)
            found.append((rows[text + number], at, first, last, key.view(np.int64), around.view(np.int64)))
        empty = np.empty(0, np.int64)
        return {name: pa.array(np.concatenate([empty, *column])) for name, column in zip(("row", "at", "first", "last", "key", "around"), zip(*found) if found else [()] * 6)}

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            chosen, state = sort_out(group["key"].to_numpy(), group["around"].to_numpy())
            kept = group.drop_columns(["around"]).take(pa.array(chosen)).append_column("state", pa.array(state.astype(np.int32)))
            yield from kept.combine_chunks().to_batches()

    def surroundings(batch: pa.RecordBatch) -> dict:
        """The bytes that tell the surroundings of anchors with equal keys apart."""
        columns: dict[str, list] = {name: [] for name in ("row", "at", "first", "last", "key", "state", "after", "before")}
        for row, text, places in zip(batch["row"].to_pylist(), utf8_texts(batch["text"]), batch["places"].to_pylist()):
            for place in places:
                at, end = place["at"], place["at"] + length - beyond
                columns["row"].append(row)
                for name in ("at", "first", "last", "key", "state"):
                    columns[name].append(place[name])
                columns["after"].append(text[end : end + beyond])
                columns["before"].append(text[place["first"] : at][::-1])
        kinds = {"state": pa.int32(), "after": pa.binary(), "before": pa.binary()}
        return {name: pa.array(values, kinds.get(name, pa.int64())) for name, values in columns.items()}

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "key"):
            keys = group["key"].to_numpy()
            after, before = (padded(group[name].to_pylist(), beyond) for name in ("after", "before"))
            numbers = np.cumsum(np.concatenate(([False], keys[1:] != keys[:-1])))
            alike = np.logical_and.accumulate((after[1:] == after[:-1]) & (after[1:] < 256), axis=1).sum(1)
            common = np.concatenate(([0], np.where(numbers[1:] == numbers[:-1], alike, -REACH)))
            repeats = induce(numbers, common, before, beyond)
            at, first, last = (group[name].to_numpy() for name in ("at", "first", "last"))
            level = np.arange(REACH)
            mine = (level >= (at - last)[:, None]) & (level <= (at - first)[:, None]) & (group["state"].to_numpy() == OPEN)[:, None]
            # A run of levels is a run of starts, the last of them nearest to the anchor.
            changes = np.diff(np.pad(repeats & mine, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (which, near), (_, far) = np.nonzero(changes > 0), np.nonzero(changes < 0)
            yield pa.RecordBatch.from_arrays([pa.array(group["row"].to_numpy()[which]), pa.array(at[which] - far + 1), pa.array(at[which] - near)], ["row", "first", "last"])

    keyed = map_batches(docs, sample, "row bigint, at bigint, first bigint, last bigint, key bigint, around bigint")
    kept = keyed.repartition("key").sortWithinPartitions("key", "around").mapInArrow(pair, "row bigint, at bigint, first bigint, last bigint, key bigint, state int").checkpoint()
    places = kept.where(F.col("state") != DONE).groupBy("row").agg(F.collect_list(F.struct("at", "first", "last", "key", "state")).alias("places"))
    # Equal texts have equal surroundings, so one of them is enough.
    wanted = joined_by_row(docs, places, "inner").dropDuplicates(["row"])
    around = map_batches(wanted, surroundings, "row bigint, at bigint, first bigint, last bigint, key bigint, state int, after binary, before binary")
    induced = around.repartition("key").sortWithinPartitions("key", "after").mapInArrow(settle, "row bigint, first bigint, last bigint")
    return kept.where(F.col("state") != OPEN).select("row", "first", "last").union(induced)


def padded(parts: list[bytes], width: int) -> np.ndarray:
    """Bytes in rows of equal width.  Past a part's end stands 256 or more, another
    value in rows next to each other, so that ends never count as equal."""
    filled = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width).astype(np.int16)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return np.where(np.arange(width) < sizes[:, None], filled, 256 + np.arange(len(parts))[:, None] % 512)


def joined_by_row(docs: DataFrame, lists: DataFrame, how: str) -> DataFrame:
    """``lists``, a ``row`` and an array, joined to the texts.

    The texts, which are much larger, are not moved while the arrays hold little in all.
    """
    lists = lists.checkpoint()
    size = lists.agg(F.sum(F.size(lists.columns[1]))).first()[0] or 0
    return docs.join(F.broadcast(lists) if size <= MOST_BROADCAST else lists, "row", how)


def merged(starts: DataFrame, length: int) -> DataFrame:
    """The bytes covered by strings that begin in the given runs: ``row`` and ``spans``."""

    def run(batch: pa.RecordBatch) -> dict:
        spans = []
        for runs in batch["starts"].to_pylist():
            joined: list[dict] = []
            for first, last in sorted((r["first"], r["last"]) for r in runs):
                if joined and first <= joined[-1]["end"]:
                    joined[-1]["end"] = max(joined[-1]["end"], last + length)
                else:
                    joined.append({"start": first, "end": last + length})
            spans.append(joined)
        return {"row": batch["row"], "spans": pa.array(spans, SPANS)}

    listed = starts.groupBy("row").agg(F.collect_set(F.struct("first", "last")).alias("starts"))
    return map_batches(listed, run, "row bigint, spans array<struct<start:bigint,end:bigint>>")


def without_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every text without the bytes of repeated strings of ``length`` bytes.

    A byte goes if any such string that covers it also starts elsewhere, in the same
    text or another; overlaps count, and all copies go.  Returns ``doc_id``, ``n_bytes``,
    ``spans`` (of the bytes removed, end exclusive) and ``kept`` (the remaining bytes put
    together).  A null text counts as an empty one.  Equal rows are copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.xxhash64("text").alias("row"), "doc_id", "text")
    spans = merged(repeated_starts(rows.select("row", "text"), length), length)

    def cut(batch: pa.RecordBatch) -> dict:
        kept, texts = [], utf8_texts(batch["text"])
        for text, removed in zip(texts, batch["spans"].to_pylist()):
            edges = [0, *(edge for span in removed or () for edge in (span["start"], span["end"])), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return {"doc_id": batch["doc_id"], "n_bytes": pa.array(map(len, texts), pa.int64()), "spans": pa.array([s or [] for s in batch["spans"].to_pylist()], SPANS), "kept": pa.array(kept, pa.binary())}

    schema = schema_like(docs, ["doc_id"], "n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary")
    return map_batches(joined_by_row(rows, spans, "left"), cut, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """How much of each document is repeated passages, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return without_passages(docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
