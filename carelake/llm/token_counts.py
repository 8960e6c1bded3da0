"""Token counts of whole texts through a compiled finite-state tokenizer.

The tokenizer is a byte-pair encoding with word ends: text is normalised,
split into pieces, and each piece is merged by rank.  :class:`TokenTransducer`
compiles the merge rules into a deterministic transducer over bytes whose
transitions carry the change in the number of tokens, so the count of a piece
is the sum along its path and no token is ever built.  States and transitions
are compiled when text first needs them and then kept.

Long texts are cut into chunks.  White space returns the tokenizer to its
start state whatever came before, so a chunk acts on the state as a
:class:`ChunkMap`: the text it adds to the open piece before its first white
space, the tokens between, and the piece it leaves open.  These maps compose
associatively, and a pairwise scan folds them into the count of the text.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import Counter
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from carelake.llm.workers import send_library
from carelake.sources.tables import read_source

END = 256  # added to a piece's last byte
CHUNK_CHARS = 1 << 16
KEPT_WORDS = 400_000  # word counts and transitions remembered by a worker before it starts afresh
KEPT_TRANSITIONS = 3_000_000

# White space as the tokenizer's patterns define it (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
PIECES = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
FIRST_SPACE = regex.compile(f"[{SPACE}]")
NOT_SPACE = "\x1c\x1d\x1e\x1f"  # str.split() takes these for white space, the tokenizer does not
NEWER_CAPITALS = (("\ua7cb", "\u0264"), ("\ua7dc", "\u019b"))  # the tokenizer lower-cases these, older versions of Python do not
LAST_SPACE = regex.compile(f"(?r)[{SPACE}]")


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, with its byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shifted = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(shifted)}


class TokenTransducer:
    """Counts the tokens of pieces for one vocabulary; transitions are compiled on demand."""

    def __init__(self, spec: dict):
        model = spec["model"]
        byte_of, suffix = _byte_symbols(), model["end_of_word_suffix"]
        vocab = model["vocab"]
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.symbols: dict[int, tuple[int, ...]] = {}
        self.trie: dict[int, int] = {}
        self.token_at = [-1]
        for text, token in vocab.items():
            ends = text.endswith(suffix) and len(text) > len(suffix)
            path = [byte_of[c] for c in (text[: -len(suffix)] if ends else text)]
            if ends:
                path[-1] += END
            self.symbols[token] = tuple(path)
            node = 0
            for symbol in path:
                node = self.trie.setdefault(node << 9 | symbol, len(self.token_at))
                if node == len(self.token_at):
                    self.token_at.append(-1)
            self.token_at[node] = token
        self.single = {path[0]: token for token, path in self.symbols.items() if len(path) == 1}
        self.merged = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(model["merges"])}
        self.adjacent: dict[tuple[int, int], bool] = {}
        self._forget_states()
        self.counts: dict[str, int] = {}

    def _forget_states(self) -> None:
        start = ((0, -1, 0),)
        self.states, self.ids = [start], {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the merge rules leave the tokens ``left`` and ``right`` as they are when they meet."""
        known = self.adjacent.get((left, right))
        if known is None:
            if len(self.adjacent) > KEPT_TRANSITIONS:
                self.adjacent.clear()
            tokens = [self.single[s] for s in self.symbols[left] + self.symbols[right]]
            while True:
                best = min((self.merged[pair][0] for pair in zip(tokens, tokens[1:]) if pair in self.merged), default=None)
                if best is None:
                    break
                out: list[int] = []
                for token in tokens:
                    rule = self.merged.get((out[-1], token)) if out else None
                    if rule and rule[0] == best:
                        out[-1] = rule[1]
                    else:
                        out.append(token)
                tokens = out
            known = self.adjacent[left, right] = tokens == [left, right]
        return known

    def _compile(self, state: int, symbol: int) -> tuple[int, int]:
        """The state that follows, and by how much the token count changes.

        A state lists every position from which a token may still be growing:
        its place in the trie, the token that ends there, and the count there
        relative to now.  Exactly one token that ends at the new symbol can
        follow the token before it unmerged, which fixes the new count.
        """
        live, last, change = [], None, 0
        for node, before, count in self.states[state]:
            node = self.trie.get(node << 9 | symbol)
            if node is None:
                continue
            live.append((node, before, count))
            token = self.token_at[node]
            if last is None and token >= 0 and (before < 0 or self._stay_apart(before, token)):
                last, change = token, count + 1
        if symbol >= END:
            return 0, change
        following = tuple((node, before, count - change) for node, before, count in live) + ((0, last, 0),)
        target = self.ids.setdefault(following, len(self.states))
        if target == len(self.states):
            self.states.append(following)
        return target, change

    def count_piece(self, piece: str) -> int:
        """Tokens of one piece."""
        if len(self.steps) > KEPT_TRANSITIONS:
            self._forget_states()
        data = piece.encode("utf-8", "surrogatepass")
        state = total = 0
        steps = self.steps
        for symbol in (*data[:-1], data[-1] + END):
            step = steps.get(state << 9 | symbol)
            if step is None:
                step = steps[state << 9 | symbol] = self._compile(state, symbol)
            state = step[0]
            total += step[1]
        return total

    def count_pieces(self, text: str) -> int:
        """Tokens of a text without special tokens, which starts and ends at a piece's bounds."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
            for capital, small in NEWER_CAPITALS:
                text = text.replace(capital, small)
        text = text.lower()
        words = PIECES.findall(text) if any(mark in text for mark in NOT_SPACE) else text.split()
        total = 0
        for word, times in Counter(words).items():
            tokens = self.counts.get(word)
            if tokens is None:
                if len(self.counts) > KEPT_WORDS:
                    self.counts.clear()
                tokens = self.counts[word] = sum(map(self.count_piece, PIECES.findall(word)))
            total += times * tokens
        return total

    def chunk_map(self, chunk: str) -> "ChunkMap":
        first = FIRST_SPACE.search(chunk)
        if first is None:
            return ChunkMap(chunk, None, "")
        last = LAST_SPACE.search(chunk).start()
        return ChunkMap(chunk[: first.start()], self.count_pieces(chunk[first.start() : last]), chunk[last:])

    def compose(self, left: "ChunkMap", right: "ChunkMap") -> "ChunkMap":
        if left.inner is None:
            return ChunkMap(left.head + right.head, right.inner, right.tail)
        if right.inner is None:
            return ChunkMap(left.head, left.inner, left.tail + right.head)
        return ChunkMap(left.head, left.inner + self.count_pieces(left.tail + right.head) + right.inner, right.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """Tokens of a whole text; the strings of special tokens count as one token each."""
        total = 0
        for special in self.special:
            if special in text:
                parts = text.split(special)
                return total + len(parts) - 1 + sum(self.count(part, chunk_chars) for part in parts)
        if len(text) <= chunk_chars:
            return self.count_pieces(text)
        maps = [self.chunk_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        while len(maps) > 1:
            pairs = [self.compose(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[len(pairs) * 2 :]
        head, inner, tail = maps[0]
        return self.count_pieces(head) + (inner or 0) + self.count_pieces(tail)


class ChunkMap(NamedTuple):
    """How a chunk of text changes the tokenizer's state: ``inner`` is None if it has no white space."""

    head: str
    inner: int | None
    tail: str


@lru_cache(maxsize=2)
def _compiled(spec: str) -> TokenTransducer:
    return TokenTransducer(json.loads(spec))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of ``text`` (null counts as empty) for a vocabulary file on the driver.

    The file's contents travel to the executors as a broadcast variable; their
    size is that of a vocabulary and does not depend on the data.
    """
    send_library()
    with open(vocabulary, encoding="utf-8") as source:
        spec = spark.sparkContext.broadcast(source.read())

    @F.pandas_udf(LongType())
    def count(texts: pd.Series) -> pd.Series:
        transducer = _compiled(spec.value)
        return pd.Series([transducer.count(t) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")))


def count_tokens(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", limit: int = 2048
) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether the tokens exceed ``limit``.

    One row per input row, repeated ids included.  A null text counts as
    empty: no bytes, no tokens.  Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    counted = docs.select(
        F.col(id_col).alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(docs.sparkSession, F.col(text_col), vocabulary).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, to size training runs and find texts beyond the context length."""
    return count_tokens(read_source(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
