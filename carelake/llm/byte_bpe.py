"""Byte-level BPE encoding and decoding that spreads long texts over the cluster.

Short texts are encoded where they lie.  A long text is cut into parts, at a
word boundary if one is near and anywhere else if not, and the parts are encoded
in parallel.  A tree of joins then puts neighbouring parts together: the text
around each join is encoded anew in a growing window until the new tokens agree
with those of both sides, which makes the result equal to encoding the text at
once.  The same holds within a piece that the tokenizer's pattern leaves unsplit.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carelake.llm.workers import send_library
from carelake.sources.tables import read_source

PART_CHARS = 1 << 15  # texts up to twice as long are encoded in one go
PIECE_BYTES = 1 << 12  # longer pieces are encoded by halves
KEPT_WORDS = 250_000  # encodings remembered by a worker before it starts afresh
KEPT_WORD_CHARS = 64
LOOKAHEAD = 2  # characters after a piece that the tokenizer's pattern may look at

# White space as the tokenizer's pattern defines it (Unicode White_Space).
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A word with the space before it, or white space up to that.  The pattern never joins two of these.
WORDS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
WORD_START = re.compile(f"(?<=[^{SPACE}]) (?=[^{SPACE}])")
# The tokenizer's pattern on a word of ASCII characters alone; the library splits all others.
ASCII_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9 \\t-\\r]+|[ \\t-\\r]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


ENCODED = "tokens array<int>, decoded string"
PART_NUMBERS = {"ends": pa.int64(), "tokens": pa.int32(), "token_ends": pa.int64()}


class Encoded(NamedTuple):
    """A part of a text: where its pieces end, in characters, and its tokens, with the number up to each piece's end."""

    text: str
    ends: np.ndarray
    tokens: np.ndarray
    token_ends: np.ndarray


class WordTokens(dict):
    """The tokens of words met so far, each as the bytes of 32-bit numbers."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        tokens = np.array(self.encode(word), np.int32).tobytes()
        if len(self) >= KEPT_WORDS:
            self.clear()
        if len(word) <= KEPT_WORD_CHARS:
            self[word] = tokens
        return tokens


class ByteBpe:
    """Encoder for one tokenizer file's contents."""

    def __init__(self, spec: str):
        library = Tokenizer.from_str(spec)
        self.model, self.pattern = library.model, library.pre_tokenizer
        self.special = {token.content: i for i, token in library.get_added_tokens_decoder().items()}
        self.symbols = [library.id_to_token(i) for i in range(library.get_vocab_size())]
        self.symbol_of = dict(enumerate(byte_symbols()))
        self.words = WordTokens(self.encode_word)

    # One piece: text that the tokenizer's pattern leaves unsplit, as byte symbols

    def encode_piece(self, piece: str) -> list[int]:
        if len(piece) <= PIECE_BYTES:
            return [token.id for token in self.model.tokenize(piece)]
        half = len(piece) // 2
        return self.join_tokens(self.encode_piece(piece[:half]), self.encode_piece(piece[half:]))

    def join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of a piece from those of its two parts.

        Neighbouring tokens that the merge rules leave alone stay as they are
        whatever surrounds them, so the rest holds once the outermost tokens agree.
        """
        width = 1
        while True:
            a, b = left[-width:], right[:width]
            window = [token.id for token in self.model.tokenize("".join(self.symbols[i] for i in chain(a, b)))]
            if (len(a) == len(left) or window[0] == a[0]) and (len(b) == len(right) or window[-1] == b[-1]):
                return left[: len(left) - len(a)] + window + right[len(b) :]
            width *= 2

    # Whole texts

    def pieces(self, word: str) -> list[str]:
        if word.isascii():
            return [piece.translate(self.symbol_of) for piece in ASCII_PIECES.findall(word)]
        return [piece for piece, _ in self.pattern.pre_tokenize_str(word)]

    def encode_word(self, word: str) -> list[int]:
        return [token for piece in self.pieces(word) for token in self.encode_piece(piece)]

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a text that holds no special string."""
        return np.frombuffer(b"".join(map(self.words.__getitem__, WORDS.findall(text))), np.int32)

    def encode_any(self, text: str) -> np.ndarray:
        return np.concatenate([self._encode_section(s) for s in self.sections(text)] or [np.empty(0, np.int32)])

    def _encode_section(self, section: str) -> np.ndarray:
        return np.array([self.special[section]], np.int32) if section in self.special else self.encode(section)

    def sections(self, text: str) -> list[str]:
        """The text's special strings and what lies between them."""
        if not any(special in text for special in self.special):
            return [text] if text else []
        return [s for s in re.split(f"({'|'.join(map(re.escape, self.special))})", text) if s]

    # Parts of long texts

    def parts(self, text: str, part_chars: int = PART_CHARS) -> list[dict]:
        """The text in parts; ``open`` ones begin where the pattern may not split."""
        found = []
        for section in self.sections(text):
            start, is_open = 0, False
            while section not in self.special and len(section) - start > 2 * part_chars:
                boundary = WORD_START.search(section, start + part_chars, start + 2 * part_chars)
                end = boundary.start() if boundary else start + part_chars
                found.append({"part": section[start:end], "open": is_open})
                start, is_open = end, boundary is None
            found.append({"part": section[start:], "open": is_open})
        return found

    def encode_part(self, text: str) -> Encoded:
        pieces = self.pattern.pre_tokenize_str(text)
        tokens = [self.encode_piece(piece) for piece, _ in pieces]
        return Encoded(
            text,
            np.array([end for _, (_, end) in pieces], np.int64),
            np.fromiter(chain.from_iterable(tokens), np.int32),
            np.cumsum([len(t) for t in tokens], dtype=np.int64),
        )

    def join(self, left: Encoded, right: Encoded) -> Encoded:
        """The encoding of two neighbouring parts as one text."""
        # Pieces that end at least LOOKAHEAD characters before the join are not affected by what follows.
        kept = int(np.searchsorted(left.ends, len(left.text) - LOOKAHEAD, "right"))
        start = int(left.ends[kept - 1]) if kept else 0
        first_token = int(left.token_ends[kept - 1]) if kept else 0
        tail = len(left.text) - start
        taken = 1
        while True:
            taken = min(taken, len(right.ends))
            whole = taken == len(right.ends)
            window = left.text[start:] + right.text[: right.ends[taken - 1]]
            pieces = self.pattern.pre_tokenize_str(window)
            ends = np.array([end for _, (_, end) in pieces], np.int64)
            sure = ends if whole else ends[ends <= len(window) - LOOKAHEAD]
            agreed = np.intersect1d(sure[sure >= tail], right.ends[:taken] + tail)
            if len(agreed):
                break
            taken *= 2
        end = int(agreed[0])
        used = int(np.searchsorted(right.ends, end - tail)) + 1 if end > tail else 0
        new = pieces[: int(np.searchsorted(ends, end)) + 1]
        if len(new) == 1 and kept == len(left.ends) - 1 and used == 1:
            tokens = [self.join_tokens(left.tokens[first_token:].tolist(), right.tokens[: right.token_ends[0]].tolist())]
        else:
            tokens = [self.encode_piece(piece) for piece, _ in new]
        middle = np.fromiter(chain.from_iterable(tokens), np.int32)
        skipped = int(right.token_ends[used - 1]) if used else 0
        before = first_token + len(middle)
        return Encoded(
            left.text + right.text,
            np.concatenate([left.ends[:kept], start + ends[: len(new)], right.ends[used:] + len(left.text)]),
            np.concatenate([left.tokens[:first_token], middle, right.tokens[skipped:]]),
            np.concatenate([left.token_ends[:kept], first_token + np.cumsum([len(t) for t in tokens]), right.token_ends[used:] - skipped + before]),
        )

    def join_all(self, parts: list[Encoded]) -> Encoded:
        while len(parts) > 1:
            joined = [self.join(a, b) for a, b in zip(parts[::2], parts[1::2])]
            parts = joined + parts[2 * len(joined) :]
        return parts[0]


@lru_cache(maxsize=2)
def _compiled(spec: str) -> ByteBpe:
    return ByteBpe(spec)


@lru_cache(maxsize=2)
def token_bytes(spec: str) -> list[bytes]:
    """The bytes that each token stands for; all that decoding needs to keep."""
    contents = json.loads(spec)
    byte_of = {symbol: bytes([b]) for b, symbol in enumerate(byte_symbols())}
    found = {i: b"".join(byte_of[c] for c in symbols) for symbols, i in contents["model"]["vocab"].items()}
    found |= {token["id"]: token["content"].encode() for token in contents["added_tokens"]}
    return [found[i] for i in range(len(found))]


def decode_tokens(tokens: np.ndarray, bytes_of: list[bytes]) -> str:
    return b"".join(map(bytes_of.__getitem__, tokens.tolist())).decode("utf-8", "replace")


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rows]))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rows) if rows else np.empty(0, np.int32), pa.int32()))


def _joined_text(bpe: ByteBpe, parts: pa.Table) -> np.ndarray:
    """Tokens of one text from its encoded parts."""
    runs: list[list[Encoded]] = []
    for part in parts.sort_by("pos").to_batches():
        columns = [part.column(c) for c in ("open", "part", "ends", "tokens", "token_ends")]
        for is_open, text, *numbers in zip(*columns):
            encoded = Encoded(text.as_py(), *(n.values.to_numpy() for n in numbers))
            if is_open.as_py():
                runs[-1].append(encoded)
            else:
                runs.append([encoded])
    return np.concatenate([bpe.join_all(run).tokens for run in runs])


class TextCodec:
    """Encodes and decodes columns with a tokenizer file that lies on the driver.

    The file's contents travel to the executors as a broadcast variable; their
    size is that of a vocabulary and does not depend on the data.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        send_library()
        with open(tokenizer_file, encoding="utf-8") as source:
            self.spec = spark.sparkContext.broadcast(source.read())

    def encode(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_chars: int = PART_CHARS, with_decoded: bool = False
    ) -> DataFrame:
        """(doc_id, tokens, decoded) for every row; strings of special tokens become those tokens.

        ``decoded`` is the text that the tokens decode to, made in the same
        pass if ``with_decoded``, else null.
        A null text counts as empty and has no tokens.  Rows that share an id
        are encoded each for itself.  Other columns are ignored.
        """
        spec = self.spec

        def result(rows: list[np.ndarray]) -> pa.StructArray:
            texts = [decode_tokens(row, token_bytes(spec.value)) if with_decoded else None for row in rows]
            return pa.StructArray.from_arrays([_lists(rows), pa.array(texts, pa.string())], ["tokens", "decoded"])

        @F.arrow_udf(ENCODED)
        def encode_text(texts: pa.Array) -> pa.Array:
            bpe = _compiled(spec.value)
            return result([bpe.encode_any(t.as_py()) for t in texts])

        @F.arrow_udf("array<struct<part string, open boolean>>")
        def cut(texts: pa.Array) -> pa.Array:
            bpe = _compiled(spec.value)
            return pa.array([bpe.parts(t.as_py(), part_chars) for t in texts], pa.list_(pa.struct([("part", pa.string()), ("open", pa.bool_())])))

        @F.arrow_udf("ends array<bigint>, tokens array<int>, token_ends array<bigint>")
        def encode_part(texts: pa.Array, joined: pa.Array) -> pa.Array:
            bpe = _compiled(spec.value)
            none = np.empty(0, np.int64)
            parts = [
                bpe.encode_part(t.as_py()) if j.as_py() else Encoded("", none, bpe.encode_any(t.as_py()), none) for t, j in zip(texts, joined)
            ]
            numbers = [pa.array([getattr(p, name) for p in parts], pa.list_(kind)) for name, kind in PART_NUMBERS.items()]
            return pa.StructArray.from_arrays(numbers, list(PART_NUMBERS))

        id_type = docs.schema[id_col].dataType.simpleString()

        def join(parts: pa.Table) -> pa.Table:
            tokens, decoded = result([_joined_text(_compiled(spec.value), parts)]).flatten()
            return pa.table({"doc_id": parts.column("doc_id").slice(0, 1), "tokens": tokens, "decoded": decoded})

        text = F.coalesce(F.col(text_col), F.lit(""))
        texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
        encode_text = encode_text.asNondeterministic()  # or each use of the tokens would encode again
        is_long = F.char_length("text") > 2 * part_chars
        cuts = texts.filter(is_long).select("doc_id", F.monotonically_increasing_id().alias("row"), cut("text").alias("parts"))
        follows_open = F.coalesce(F.get("parts", F.col("pos") + 1)["open"], F.lit(False))
        parts = cuts.select("doc_id", "row", F.posexplode("parts").alias("pos", "p"), "parts")
        parts = parts.select("doc_id", "row", "pos", "p.*", (F.col("p.open") | follows_open).alias("joined"))
        tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        encoded = parts.repartition(tasks, "row", "pos").withColumn("e", encode_part("part", "joined"))
        long = encoded.select("doc_id", "row", "pos", "open", "part", "e.*").groupBy("row").applyInArrow(join, f"doc_id {id_type}, {ENCODED}")
        return texts.filter(~is_long).select("doc_id", encode_text("text").alias("e")).select("doc_id", "e.*").union(long)

    def decode(self, tokens: Column) -> Column:
        """The text of an array of tokens; null gives null, invalid UTF-8 replacement characters."""
        spec = self.spec

        @F.arrow_udf("string")
        def decode(lists: pa.Array) -> pa.Array:
            bytes_of = token_bytes(spec.value)
            return pa.array([decode_tokens(row.values.to_numpy(), bytes_of) if row.is_valid else None for row in lists], pa.string())

        return decode(tokens)


def encoding_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, checksums of them and of the text decoded from them, to compare corpora between systems."""
    codec = TextCodec(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = codec.encode(read_source(spark, data_dir, "documents"), with_decoded=True)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
