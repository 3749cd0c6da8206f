"""Byte-pair encoding and decoding with a given vocabulary.

Words are encoded through a prefix trie.  In byte-pair encoding every prefix of
a word has exactly one last token that can stand in its encoding, so a trie
node needs to hold just that token: it is found from the nodes above it, and
words that share a prefix share the work.  The trie is walked depth first as
the sorted list of a batch's distinct words, whose neighbours share their
longest common prefixes, so only the current path is held in memory.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayflow.llm.arrow import as_lists, id_and_text, in_runs, map_batches, schema_like

#: How byte-level vocabularies cut text into words, as published with them.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACES = re.compile(r"\s\s")
ROWS_AT_ONCE = 512
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """Vocabulary files write each byte as one printable character: printable
    Latin-1 bytes as themselves, the others as characters from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merge ranks and special tokens of one vocabulary file."""

    def __init__(self, path: str, kept_words: int = 250_000):
        """``kept_words``: words and pieces remembered by a task before it starts anew,
        at about 180 bytes each."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        of_character = byte_characters()
        as_bytes = lambda token: bytes(map(of_character.__getitem__, token))
        self.ids = {as_bytes(token): i for token, i in content["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
        size = 1 + max([*self.ids.values(), *self.special.values()])
        self.bytes_of = [b""] * size
        for token, i in self.ids.items():
            self.bytes_of[i] = token
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.rank, self.parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            a, b = as_bytes(left), as_bytes(right)
            pair, merged = (self.ids[a], self.ids[b]), self.ids[a + b]
            self.rank.setdefault(pair, rank)
            self.parts.setdefault(merged, (*pair, rank))
        #: Texts of tokens that merging can produce.
        self.reachable = {t: i for t, i in self.ids.items() if len(t) == 1 or i in self.parts}
        self.beginnings = {token[:i] for token in self.reachable for i in range(len(token) + 1)}
        self.state_text, self.state_tokens, self.state_of = [b""], [[]], {b"": 0}
        self.steps: dict[int, int] = {}
        self.kept_words = kept_words
        #: Ids of words, and of the pieces that texts are cut into, each id as the character
        #: of that number: short strings are small and quick to put together.  A word of letters
        #: after a space is also a piece, and is kept only as that.
        self.known: dict[str, str] = {}
        self.pieces: dict[str, str] = {}
        self.stable: dict[int, bool] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of ``token`` while it is being merged, from a
        single byte up, each with the rank of the merge that ends it."""
        steps, until = [], NEVER
        while True:
            steps.append((token, until))
            if token not in self.parts:
                return steps[::-1]
            *pair, until = self.parts[token]
            token = pair[side]

    def can_follow(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is merged.

        Merges happen by rank.  They stay apart unless, at some moment, the
        pieces that touch have a merge of their own that comes first; between
        equal merges the one further left comes first.
        """
        lefts, rights = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (a, a_until), (b, b_until) = lefts[i], rights[j]
            rank = self.rank.get((a, b), NEVER)
            if rank < a_until and rank <= b_until:
                return False
            if a_until == b_until == NEVER:
                return True
            if a_until <= b_until:
                i += 1
            else:
                j += 1

    def after(self, state: int, byte: int) -> int:
        """The next state of the path: the longest end of its text that begins a token."""
        text = self.state_text[state] + bytes((byte,))
        while text not in self.beginnings:
            text = text[1:]
        if text not in self.state_of:
            self.state_of[text] = len(self.state_text)
            self.state_text.append(text)
            self.state_tokens.append([(self.reachable[end], len(end)) for i in range(len(text)) if (end := text[i:]) in self.reachable])
        return self.state_of[text]

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by a depth-first walk over their prefix trie, and keep their ids."""
        stable, steps, tokens_at, size = self.stable, self.steps, self.state_tokens, len(self.bytes_of)
        before = b""
        states, last = [0], [(-1, 0)]  # of each prefix of the path: its state, its last token and that token's length
        for word in sorted(map(str.encode, words)):
            shared = 0
            for x, y in zip(before, word):
                if x != y:
                    break
                shared += 1
            del states[shared + 1 :], last[shared + 1 :]
            state = states[-1]
            for end in range(shared, len(word)):
                step = state << 8 | word[end]
                state = steps.get(step)
                if state is None:
                    state = steps[step] = self.after(step >> 8, word[end])
                states.append(state)
                for found in tokens_at[state]:
                    start = end + 1 - found[1]
                    if not start:
                        break
                    pair = last[start][0] * size + found[0]
                    apart = stable.get(pair)
                    if apart is None:
                        apart = stable[pair] = self.can_follow(last[start][0], found[0])
                    if apart:
                        break
                last.append(found)
            ids, end = [], len(word)
            while end:
                token, length = last[end]
                ids.append(token)
                end -= length
            ids.reverse()
            text = word.decode()
            if is_piece(text):
                self.pieces[text[1:]] = as_characters(ids)
            else:
                self.known[text] = as_characters(ids)
            before = word

    def ids_of(self, word: str) -> str | None:
        """The ids of a word that was learned before."""
        return self.pieces.get(word[1:]) if is_piece(word) else self.known.get(word)

    def encode(self, texts: list[str]) -> list[str]:
        """Token ids of each text, as characters; special tokens written in a text get their own id.

        Texts are cut at single spaces and line ends first, because a cut there
        never changes the words, and most pieces are known from before.
        """
        if len(self.known) + len(self.pieces) > self.kept_words:
            for kept in (self.known, self.pieces, self.stable):
                kept.clear()
        parts = [[text] for text in texts]
        if self.special:
            special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
            parts = [special.split(text) if any(s in text for s in self.special) else [text] for text in texts]
        cut = [[self.cut(part) for part in split[::2]] for split in parts]
        new = set().union(*(pieces for split in cut for pieces in split)).difference(self.pieces)
        # Most pieces are one word of letters after a space.
        plain = {" " + piece for piece in new if piece.isalpha()}
        mixed = {piece: WORD.findall(piece[1:] if piece[:1] == " " else piece if piece[:1] == "\n" else " " + piece) for piece in new if not piece.isalpha()}
        self.learn(plain.union(word for word in set().union(*mixed.values()) if self.ids_of(word) is None))
        for piece, found in mixed.items():
            self.pieces[piece] = "".join(map(self.ids_of, found))
        encoded = []
        for split, pieces in zip(parts, cut):
            ids = list(map(self.pieces.__getitem__, pieces[0]))
            for token, more in zip(split[1::2], pieces[1:]):
                ids.append(chr(self.special[token]))
                ids.extend(map(self.pieces.__getitem__, more))
            encoded.append("".join(ids))
        return encoded

    def cut(self, text: str) -> list[str]:
        """Pieces of a text.  The first is marked by a space; the others begin with
        a line end or had one space before them.  A text with white space in a row
        stays whole."""
        if SPACES.search(text):
            return [" " + text]
        first, *others = text.replace("\n", " \n").split(" ")
        return [" " + first, *others]


def is_piece(word: str) -> bool:
    """Whether a word is one of letters after a space."""
    return word[:1] == " " and word[1:].isalpha()


def as_characters(ids: list[int]) -> str:
    return "".join(map(chr, ids))


def from_characters(ids: str) -> np.ndarray:
    return np.frombuffer(ids.encode("utf-32-le", "surrogatepass"), np.int32)


def as_ids(texts: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of every text of a column."""
    return as_lists([from_characters(ids) for some in in_runs(texts, ROWS_AT_ONCE) for ids in vocabulary.encode([text or "" for text in some])])


class TokenTexts:
    """The bytes of all tokens, end to end."""

    def __init__(self, bytes_of: list[bytes]):
        self.data = np.frombuffer(b"".join(bytes_of), np.uint8)
        self.sizes = np.array(list(map(len, bytes_of)), np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Texts of a column of token ids; bytes that are no UTF-8 become U+FFFD."""
        return pa.concat_arrays([self.decode_some(ids.slice(i, ROWS_AT_ONCE)) for i in range(0, max(len(ids), 1), ROWS_AT_ONCE)])

    def decode_some(self, ids: pa.ListArray) -> pa.Array:
        tokens = ids.flatten().to_numpy()
        sizes = self.sizes[tokens]
        ends = np.concatenate(([0], np.cumsum(sizes)))
        data = self.data[np.arange(ends[-1]) + np.repeat(self.starts[tokens] - ends[:-1], sizes)]
        counts = pc.fill_null(pc.list_value_length(ids), 0).to_numpy()
        edges = ends[np.concatenate(([0], np.cumsum(counts)))].astype(np.int32)
        texts = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(edges), pa.py_buffer(data)])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def encode(df: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id_col`` and ``ids array<int>``.

    A null or empty text has no ids.  Rows are encoded one by one, so repeated
    rows and null keys simply pass through; other columns are not read.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_file))

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch["id"], "ids": as_ids(batch["text"], vocabulary.value)}

    docs = id_and_text(df, id_col, text_col)
    return map_batches(docs, run, schema_like(docs, ["id"], "ids array<int>"), ROWS_AT_ONCE).withColumnRenamed("id", id_col)


def decode(df: DataFrame, vocabulary_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of token ids: ``id_col``, ``ids`` and ``text``; null ids give an empty text."""
    texts = df.sparkSession.sparkContext.broadcast(TokenTexts(Vocabulary(vocabulary_file).bytes_of))

    def run(batch: pa.RecordBatch) -> dict:
        return {"id": batch["id"], "ids": batch["ids"], "text": texts.value.decode(batch["ids"])}

    rows = df.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    return map_batches(rows, run, schema_like(rows, ["id"], "ids array<int>, text string"), ROWS_AT_ONCE).withColumnRenamed("id", id_col)


def encode_and_decode(df: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The same as ``decode`` of ``encode``, in one pass: the ids of every text and the
    text that they stand for, without a second set of Python workers."""
    opened = Vocabulary(vocabulary_file)
    sent = df.sparkSession.sparkContext.broadcast((opened, TokenTexts(opened.bytes_of)))

    def run(batch: pa.RecordBatch) -> dict:
        vocabulary, token_texts = sent.value
        ids = as_ids(batch["text"], vocabulary)
        return {"id": batch["id"], "ids": ids, "text": token_texts.decode(ids)}

    docs = id_and_text(df, id_col, text_col)
    return map_batches(docs, run, schema_like(docs, ["id"], "ids array<int>, text string"), ROWS_AT_ONCE).withColumnRenamed("id", id_col)


def token_digests(df: DataFrame, vocabulary_file: str) -> DataFrame:
    """Token counts of documents, with digests of their ids and of the decoded text.

    Two systems that encode the same corpus can compare these rows instead of
    the ids themselves.
    """
    return encode_and_decode(df, vocabulary_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
