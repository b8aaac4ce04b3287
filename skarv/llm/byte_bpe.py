"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

Every prefix of a byte string has one valid encoding, so it has one valid last
token.  ``Encoding`` stores that token for each prefix.  The token that ends a
longer prefix is the one that fits the stored token before it, so bytes can be
appended exactly without encoding the rest again, and after an edit only the
prefixes behind it are worked out anew.

A text is split by ``PATTERN`` first and each match is encoded by itself.
Defined results: a null text counts as an empty one and gives no tokens;
special tokens are never produced, their names are ordinary text.
"""

from __future__ import annotations

import base64
import os
import re
import unicodedata
from array import array
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Split pieces whose tokens a Python worker remembers at a time.
REMEMBERED = 500_000


class Vocabulary:
    """Ranks of byte strings, and the two tokens that each longer one was merged from."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.longest = max(map(len, ranks))
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.left = list(range(len(self.tokens)))
        self.right = list(range(len(self.tokens)))
        self.merged: dict[tuple[int, int], int] = {}
        for rank, token in enumerate(self.tokens):
            for cut in range(1, len(token)):
                a, b = ranks.get(token[:cut], rank), ranks.get(token[cut:], rank)
                if a < rank and b < rank and self.fits(a, b):
                    self.left[rank], self.right[rank] = a, b
                    self.merged[a, b] = rank
                    break
        self.sizes = list(map(len, self.tokens))
        self.fitting = Fitting(self.fits, len(self.tokens))
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read lines of a base64 token and its rank."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def fits(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` stay two tokens when their bytes are encoded together.

        The merges that made them are undone from the latest one back; if some
        pair at the seam would have merged before, the two don't stay apart.
        """
        made = len(self.tokens)
        while True:
            if self.merged.get((a, b), made) < made:
                return False
            whole_a, whole_b = self.left[a] == a, self.left[b] == b
            if whole_a and whole_b:
                return True
            if whole_b or not whole_a and a > b:
                made, a = a, self.right[a]
            else:
                # Of equal pairs the left one merges first.
                made, b = b + (a != b or whole_a), self.left[b]


    def extend(self, last: list[int], data: bytes, offset: int = 0) -> None:
        """Add the last tokens of the prefixes that end in ``data``, which starts at ``offset``."""
        fitting, put, done, base = self.fitting, last.append, len(last), len(self.tokens)
        # Finds every token that ends at each byte; only one of them fits there.
        for end, (token, length) in self.finder.iter(data.decode("latin-1")):
            end += offset
            if end == done:
                start = end - length
                if start < 0 or fitting[last[start] * base + token]:
                    put(token)
                    done += 1

    def chosen(self, last: list[int]) -> list[int]:
        """The encoding that ends with the last of these tokens."""
        found, end, sizes = [], len(last) - 1, self.sizes
        while end >= 0:
            token = last[end]
            found.append(token)
            end -= sizes[token]
        found.reverse()
        return found


class Encoding:
    """The tokens of a byte string that is appended to and edited."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def append(self, data: bytes) -> None:
        done = len(self.last)
        before = self.data[max(0, done + 1 - self.vocabulary.longest):]
        self.vocabulary.extend(self.last, before + data, done - len(before))
        self.data += data

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``; earlier prefixes keep their tokens."""
        rest = data + self.data[end:]
        self.data = self.data[:start]
        del self.last[start:]
        self.append(rest)

    def ids(self) -> list[int]:
        return self.vocabulary.chosen(self.last)


class Fitting(dict):
    """Remembered answers of ``Vocabulary.fits``; the tokens ``a`` and ``b`` have the key ``a * base + b``."""

    def __init__(self, fits: Callable[[int, int], bool], base: int):
        super().__init__()
        self.fits = fits
        self.base = base

    def __missing__(self, pair: int) -> bool:
        if len(self) >= 2 * REMEMBERED:
            self.clear()
        answer = self[pair] = self.fits(*divmod(pair, self.base))
        return answer


class Pieces(dict):
    """Splits and encodes texts; remembers the tokens of the pieces it meets, four bytes each."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, piece: str) -> bytes:
        last: list[int] = []
        self.vocabulary.extend(last, piece.encode())
        ids = self[piece] = array("i", self.vocabulary.chosen(last)).tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        """The token ids of a text, four bytes each."""
        if len(self) >= REMEMBERED:
            self.clear()
        return b"".join(map(self.__getitem__, split(text)))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        ids = [self.encode(text or "") for text in texts.to_pylist()]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))


class TokenBytes:
    """The bytes that tokens stand for."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = np.frombuffer(b"".join(vocabulary.tokens), np.uint8)
        self.sizes = np.array(vocabulary.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        texts = []
        for own in ids:
            own = np.asarray(own.values)
            size = self.sizes[own]
            first = self.starts[own] - np.cumsum(size) + size
            texts.append(self.data[np.repeat(first, size) + np.arange(size.sum())].tobytes())
        return pa.array(texts, pa.binary())


_SPLIT = regex.compile(PATTERN)
#: The same pattern in the faster built-in engine, whose letters include the
#: numbers that aren't decimal digits and whose spaces include four separators.
_PLAIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_NOT_PLAIN = {chr(c) for c in range(0x110000) if unicodedata.category(chr(c)) in ("Nl", "No")} | set("\x1c\x1d\x1e\x1f")


def split(text: str) -> list[str]:
    """All matches of ``PATTERN``."""
    plain = text.isascii() and text.isprintable() or _NOT_PLAIN.isdisjoint(text)
    return (_PLAIN_SPLIT if plain else _SPLIT).findall(text)


def encode(vocabulary: Vocabulary, spark: SparkSession):
    """A column function from texts to token ids (``array<int>``)."""
    # The vocabulary has a fixed size, so it can be broadcast whatever the corpus.  A broadcast
    # lives as long as the Python worker, and so do the pieces that its tasks have met.
    shared = spark.sparkContext.broadcast(Pieces(vocabulary))

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        return shared.value.encode_all(texts)

    return ids


def decode(vocabulary: Vocabulary, spark: SparkSession):
    """A column function from token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(TokenBytes(vocabulary))

    @F.arrow_udf("binary")
    def text(ids: pa.Array) -> pa.Array:
        return shared.value.decode_all(ids)

    return text


def joined_ids(ids: Column) -> Column:
    """Decimal ids with one space between them."""
    return F.concat_ws(" ", ids.cast("array<string>"))


def tokenise(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the tokens of each text, and ``decoded``, the bytes these stand for.

    Input columns of these names are replaced.
    """
    vocabulary = Vocabulary.from_file(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((Pieces(vocabulary), TokenBytes(vocabulary)))

    # One function for both: Spark would encode a second time to decode the result of ``encode``.
    @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
    def there_and_back(texts: pa.Array) -> pa.Array:
        pieces, token_bytes = shared.value
        ids = pieces.encode_all(texts)
        return pa.StructArray.from_arrays([ids, token_bytes.decode_all(ids)], ["ids", "decoded"])

    both = there_and_back(F.col(text_col))
    return docs.withColumns({"ids": both["ids"], "decoded": both["decoded"]})


def document_tokens(spark: SparkSession, base_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the decoded bytes.

    The vocabulary defaults to the one in the folder that ``TOKENIZER_DIR`` names.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return tokenise(docs, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(joined_ids(F.col("ids")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
