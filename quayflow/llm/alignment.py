"""Alignment of two tokenizers: which of their tokens cover the same text, and how often.

Every text is cut by both tokenizers.  Two tokens are linked where they share bytes, and
the places where both end cut a text into groups.  How often two token ids are linked in
the whole corpus tells which of them stand for each other.

The distinct pairs of ids get numbers without gaps from minimal perfect hashes, so that
every task counts into plain vectors, which are summed in a tree of a few rounds.  A
second pass aligns the documents again and looks the counts up, comparing the pair that
lies at a number with the one asked for.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import as_lists, in_runs, map_batches, schema_like, whole_groups
from quayflow.llm.bpe import WORD, byte_characters
from quayflow.llm.joins import join_counted
from quayflow.llm.perfect_hash import PerfectHash
from quayflow.session import ensure_checkpoint_dir, ensure_package_shipped, work_dir

#: A pair of ids as one number.
SIDE = 1 << 32
#: Bytes of text that are aligned at once, about.
PIECE = 1 << 21
TEXTS_AT_ONCE = 128
#: Rows of a batch of results.
ROWS_AT_ONCE = 1024
#: Distinct pairs that a task holds while it counts; with more it hands on what it has.
HELD_PAIRS = 400_000
#: Pairs in one hash, about.
BLOCK = 1 << 16
#: Vectors summed by one task in a round.
FAN_IN = 16
#: Pairs sent to all executors at most, of 16 bytes each; with more, counts are joined.
MOST_BROADCAST = 4_000_000


class Tokenizers:
    """A byte-level vocabulary (``a``) and a sentencepiece model (``b``).

    They are opened in the tasks, from the files' contents: no file is read there."""

    def __init__(self, byte_vocabulary: str, piece_model: str):
        with open(byte_vocabulary, encoding="utf-8") as file:
            content = json.load(file)
        of_character, special = byte_characters(), {t["id"] for t in content.get("added_tokens", [])}
        self.ranks = {bytes(map(of_character.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if i not in special}
        with open(piece_model, "rb") as file:
            self.model = file.read()
        self.opened = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"opened": None}

    def open(self) -> tuple:
        """Both encoders, and the bytes of the second one's tokens."""
        if self.opened is None:
            import sentencepiece
            import tiktoken

            pieces = sentencepiece.SentencePieceProcessor(model_proto=self.model)
            # Control tokens stand for no text.
            written = [
                bytes([int(piece[3:-1], 16)]) if pieces.is_byte(i) else b"" if pieces.is_control(i) else piece.replace("▁", " ").encode()
                for i, piece in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))
            ]
            self.opened = tiktoken.Encoding("bytes", pat_str=WORD.pattern, mergeable_ranks=self.ranks, special_tokens={}), pieces, written
        return self.opened

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both for each text; none for a text that they don't both give back."""
        whole, pieces, written = self.open()
        a = [whole.encode_ordinary(" " + text) if text else [] for text in texts]
        b = pieces.encode([text or "" for text in texts], num_threads=1)
        for i, text in enumerate(texts):
            if not text or b"".join(map(written.__getitem__, b[i])) != b" " + text.encode():
                a[i], b[i] = [], []
        return [np.array(ids, np.int32) for ids in a], [np.array(ids, np.int32) for ids in b]

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of bytes of every token."""
        of_a = np.zeros(1 + max(self.ranks.values()), np.int64)
        of_a[list(self.ranks.values())] = list(map(len, self.ranks))
        return of_a, np.array(list(map(len, self.open()[2])), np.int64)


class Alignment:
    """The links of some texts laid end to end: for each its two tokens and whether a group ends."""

    def __init__(self, a: np.ndarray, b: np.ndarray, lengths: tuple[np.ndarray, np.ndarray]):
        self.a, self.b = a, b
        ends = [np.cumsum(size[ids]) for size, ids in zip(lengths, (a, b))]
        ending = np.zeros(1 + (int(ends[0][-1]) if len(a) else 0), np.uint8)
        ending[ends[0]] |= 1
        ending[ends[1]] |= 2
        # A link ends where either of its tokens does.
        ending = ending[np.flatnonzero(ending)]
        self.ends_a, self.ends_b, self.ends_group = ending & 1 > 0, ending & 2 > 0, ending == 3
        self.at_a, self.at_b = (np.cumsum(e) - e for e in (self.ends_a, self.ends_b))
        self.pairs = a[self.at_a].astype(np.int64) * SIDE + b[self.at_b]

    def written(self, last_a: np.ndarray, last_b: np.ndarray) -> list[str]:
        """The groups of each text as ``a1,a2|b1;a3|b2``, given how many tokens end with it."""
        group = np.cumsum(self.ends_group) - self.ends_group
        group_a, group_b = group[self.ends_a], group[self.ends_b]
        groups = int(self.ends_group.sum()) + 1
        upto_a, upto_b = (np.cumsum(np.bincount(g, minlength=groups)) for g in (group_a, group_b))
        # Each group's tokens of one side come after those of the other.
        place_a = np.arange(len(self.a)) + np.concatenate(([0], upto_b))[group_a]
        place_b = np.arange(len(self.b)) + upto_a[group_b]
        rows = np.zeros((len(self.a) + len(self.b), DIGITS.shape[1] + 1), np.uint8)
        for place, ids, closes, sign in ((place_a, self.a, self.ends_group[self.ends_a], "|"), (place_b, self.b, self.ends_group[self.ends_b], ";")):
            rows[place, :-1] = DIGITS[ids]
            rows[place, -1] = np.where(closes, ord(sign), ord(","))
        used = rows != 0
        edges = np.concatenate(([0], np.cumsum(used.sum(1))))[np.concatenate(([0], last_a + last_b))]
        text = rows[used].tobytes().decode("ascii")
        return [text[start : end - 1] if end > start else "" for start, end in zip(edges[:-1].tolist(), edges[1:].tolist())]


def decimal_digits(numbers: int, width: int) -> np.ndarray:
    """The digits of 0, 1, ... as characters, zero bytes after them."""
    return np.array([str(i) for i in range(numbers)], f"S{width}").view(np.uint8).reshape(numbers, width)


DIGITS = decimal_digits(1 << 17, 6)


def in_pieces(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows at a time: the rows, the ids of both sides end to end, and where each row's end."""
    sizes = np.cumsum(np.diff(batch["a"].offsets.to_numpy())) * 4
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + PIECE, side="right")))
        rows = batch.slice(start, end - start)
        sides = [(rows[name].flatten().to_numpy(), np.cumsum(np.diff(rows[name].offsets.to_numpy()))) for name in ("a", "b")]
        yield rows, sides[0][0], sides[1][0], sides[0][1], sides[1][1]
        start = end


def tokens(docs: DataFrame, tokenizers) -> DataFrame:
    """Every text cut by both tokenizers, written down: ``row``, ``id``, ``a`` and ``b``."""

    def cut(batch: pa.RecordBatch) -> dict:
        # As Python objects ids take many times their size, so few texts are cut at once.
        found = [tokenizers.value.encode(some) for some in in_runs(batch["text"], TEXTS_AT_ONCE)]
        a, b = (as_lists(list(chain.from_iterable(side))) for side in zip(*found)) if found else (as_lists([]),) * 2
        return {"row": batch["row"], "id": batch["id"], "a": a, "b": b}

    path = work_dir(docs.sparkSession, "tokens")
    map_batches(docs, cut, schema_like(docs, ["row", "id"], "a array<int>, b array<int>"), ROWS_AT_ONCE).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def counted_in_tasks(cut: DataFrame, lengths) -> DataFrame:
    """How often each pair of ids is linked, by task: ``part``, ``pair`` and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pairs = n = np.empty(0, np.int64)

        def as_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), part, np.int32)), pa.array(pairs), pa.array(n)], ["part", "pair", "n"])

        for batch in batches:
            for _, a, b, _, _ in in_pieces(batch):
                more, times = np.unique(Alignment(a, b, lengths.value).pairs, return_counts=True)
                pairs, at = np.unique(np.concatenate([pairs, more]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, times]), len(pairs)).astype(np.int64)
                if len(pairs) > HELD_PAIRS:
                    yield as_batch()
                    pairs = n = np.empty(0, np.int64)
        yield as_batch()

    return cut.select("a", "b").mapInArrow(count, "part int, pair bigint, n bigint").checkpoint()


def block_of(pairs: np.ndarray, blocks: int) -> np.ndarray:
    """Which of the hashes holds each pair."""
    return (pairs * np.int64(0x9E3779B97F4A7C1 | 1) >> 20) % blocks


def hashed(counted: DataFrame, pairs: int) -> tuple[int, DataFrame]:
    """A minimal perfect hash over each block of distinct pairs, with the pairs in its order."""
    blocks = -(-pairs // BLOCK)

    def deal(batch: pa.RecordBatch) -> dict:
        return {"block": pa.array(block_of(batch["pair"].to_numpy(), blocks).astype(np.int32)), "pair": batch["pair"]}

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "block"):
            block, pair = group["block"].to_numpy(), group["pair"].to_numpy()
            for some in np.unique(block):
                keys = pair[block == some]
                ordered = np.empty_like(keys)
                ordered[PerfectHash(keys)(keys)] = keys
                yield pa.RecordBatch.from_arrays([pa.array([some], pa.int32()), pa.array([ordered.tobytes()])], ["block", "pairs"])

    dealt = map_batches(counted.select("pair").distinct(), deal, "block int, pair bigint")
    return blocks, dealt.repartition("block").sortWithinPartitions("block").mapInArrow(build, "block int, pairs binary")


class Numbers:
    """The numbers of pairs, over all blocks."""

    def __init__(self, blocks: int, pairs_of: dict[int, np.ndarray]):
        self.blocks, self.pairs_of = blocks, pairs_of
        self.hashes = {block: PerfectHash(pairs) for block, pairs in pairs_of.items()}

    def of(self, pairs: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block: which of the pairs lie there and their numbers.  Unknown pairs are left out."""
        block = block_of(pairs, self.blocks)
        for some in np.unique(block).tolist():
            at = np.flatnonzero(block == some)
            if some in self.hashes:
                number = self.hashes[some](pairs[at])
                known = self.pairs_of[some][number] == pairs[at]
                yield some, at[known], number[known]


def summed_in_tree(counted: DataFrame, numbers) -> DataFrame:
    """Counts of all tasks as one vector for each block: ``block`` and ``counts``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs, n, parts = (batch[name].to_numpy() for name in ("pair", "n", "part"))
            for block, at, number in numbers.value.of(pairs):
                vector = np.bincount(number, n[at], len(numbers.value.pairs_of[block])).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([parts[0]], pa.int32()), pa.array([vector.tobytes()])], ["block", "part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, total = None, None
        for batch in batches:
            for key, vector in zip(zip(batch["block"].to_pylist(), batch["part"].to_pylist()), batch["counts"]):
                vector = np.frombuffer(vector.as_buffer(), np.int64)
                if key != here and here is not None:
                    yield as_row(here, total)
                here, total = key, vector if key != here else total + vector
        if here is not None:
            yield as_row(here, total)

    def as_row(key: tuple[int, int], vector: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()), pa.array([vector.tobytes()])], ["block", "part", "counts"])

    schema = "block int, part int, counts binary"
    vectors, parts = counted.mapInArrow(spread, schema), counted.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // FAN_IN)
        nearer = vectors.withColumn("part", F.expr(f"CAST(part DIV {FAN_IN} AS INT)"))
        vectors = nearer.repartition("block", "part").sortWithinPartitions("block", "part").mapInArrow(add, schema)
    return vectors.select("block", "counts")


class PairCounts:
    """How often pairs are linked in the corpus, and the most for each id of side ``b``."""

    def __init__(self, numbers: Numbers, counts_of: dict[int, np.ndarray]):
        self.numbers, self.counts_of = numbers, counts_of
        self.best = np.zeros(1 + max((int((p % SIDE).max()) for p in numbers.pairs_of.values()), default=0), np.int64)
        for block, pairs in numbers.pairs_of.items():
            np.maximum.at(self.best, pairs % SIDE, counts_of[block])

    def of(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each pair's count, and whether no other pair of its ``b`` has more."""
        distinct, at = np.unique(pairs, return_inverse=True)
        counts = np.zeros(len(distinct), np.int64)
        for block, which, number in self.numbers.of(distinct):
            counts[which] = self.counts_of[block][number]
        return counts[at], (counts == self.best[distinct % SIDE])[at]


def pair_counts(counted: DataFrame, pairs: int) -> PairCounts:
    """The counts of all pairs, of which there are few enough to be sent to every task."""
    sc = counted.sparkSession.sparkContext
    blocks, built = hashed(counted, pairs)
    numbers = Numbers(blocks, {r["block"]: np.frombuffer(r["pairs"], np.int64) for r in built.collect()})
    sent = sc.broadcast(numbers)
    return PairCounts(numbers, {r["block"]: np.frombuffer(r["counts"], np.int64) for r in summed_in_tree(counted, sent).collect()})


REPORT = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string"


def per_text(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over the parts that end at ``ends``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[np.concatenate(([0], ends))])


def aligned(cut: DataFrame, lengths, counts) -> DataFrame:
    """The second pass: alignment and counts of every text.  Without ``counts`` (a broadcast)
    each text's pairs and how often they occur are returned instead, as ``links``."""
    more = "n_best bigint, count_sum bigint" if counts else "links array<struct<pair:bigint,n:bigint>>"

    def report(batch: pa.RecordBatch) -> dict:
        columns: dict[str, list] = {name: [] for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum", "links")}
        for _, a, b, last_a, last_b in in_pieces(batch):
            links = Alignment(a, b, lengths.value)
            ends = np.concatenate(([0], np.cumsum(links.ends_a)))
            # The links of a text end with the last of its tokens.
            last = np.searchsorted(ends, last_a, side="left")
            columns["groups"] += links.written(last_a, last_b)
            found = {"n_a": np.diff(last_a, prepend=0), "n_b": np.diff(last_b, prepend=0), "n_groups": per_text(links.ends_group, last), "n_links": np.diff(last, prepend=0)}
            if counts:
                n, best = counts.value.of(links.pairs)
                found |= {"n_best": per_text(best, last), "count_sum": per_text(n, last)}
            else:
                for some in np.split(links.pairs, last[:-1]):
                    columns["links"].append([{"pair": p, "n": n} for p, n in zip(*(x.tolist() for x in np.unique(some, return_counts=True)))])
            for name, values in found.items():
                columns[name] += values.tolist()
        links = pa.array(columns.pop("links"), pa.list_(pa.struct([("pair", pa.int64()), ("n", pa.int64())])))
        return {"row": batch["row"], "id": batch["id"], "links": links, "groups": pa.array(columns.pop("groups"), pa.string())} | {name: pa.array(v, pa.int64()) for name, v in columns.items()}

    return map_batches(cut, report, schema_like(cut, ["row", "id"], f"{REPORT}, {more}"), ROWS_AT_ONCE)


def joined_counts(found: DataFrame, counted: DataFrame) -> DataFrame:
    """``n_best`` and ``count_sum`` of every text by joins, for more pairs than fit into a task."""
    counts = counted.groupBy("pair").agg(F.sum("n").alias("count"))
    best = counts.groupBy((F.col("pair") % SIDE).alias("b")).agg(F.max("count").alias("most"))
    # One row for each id of a vocabulary.
    counts = counts.join(F.broadcast(best), F.col("pair") % SIDE == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best")).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    links = join_counted(found.select("row", F.inline("links")), counts, "pair", "count", total)
    sums = links.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return found.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def align(df: DataFrame, byte_vocabulary: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How the tokens of two vocabulary files cover every text.

    Returns ``id_col``, the numbers of tokens of both (``n_a``, ``n_b``), of groups and of
    links, ``groups`` (ids as text, ``a1,a2|b1;a3|b2``), ``n_best`` (links of a pair that is
    linked most often of all pairs with its ``b`` id) and ``count_sum`` (over all links, how
    often their pair is linked in the corpus).  The first tokenizer gets a space before the
    text, as the second one adds it itself.

    A null or empty text, and one that the tokens don't give back byte by byte, has no
    tokens: zeros and an empty text.  Repeated rows count again and come back as often.
    Other columns are not read; an empty table gives no rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    ensure_package_shipped(spark)
    tokenizers = Tokenizers(byte_vocabulary, piece_model)
    lengths = spark.sparkContext.broadcast(tokenizers.lengths())
    docs = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    cut = tokens(docs, spark.sparkContext.broadcast(tokenizers))
    counted = counted_in_tasks(cut, lengths)
    pairs = counted.select("pair").distinct().count()
    if pairs > MOST_BROADCAST:
        found = joined_counts(aligned(cut, lengths, None), counted)
    else:
        found = aligned(cut, lengths, spark.sparkContext.broadcast(pair_counts(counted, pairs)))
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def alignment_digests(df: DataFrame, byte_vocabulary: str, piece_model: str) -> DataFrame:
    """The same with a digest in place of the groups, to compare with another system."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return align(df, byte_vocabulary, piece_model).withColumn("groups", digest).withColumnRenamed("groups", "groups_sha256")
