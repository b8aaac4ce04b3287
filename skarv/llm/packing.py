"""Packing tokenised documents into training sequences of equal attention cost.

A sequence takes a fixed number of tokens, but its cost also grows with the square
of each document in it, as tokens attend to those of their own document.  Documents
are placed from the longest down, each in the sequence of least cost so far that has
room for it.  One that has room nowhere is cut: it fills the emptiest sequence and its
rest is placed as a shorter document.

Each task packs the documents it reads, a few million tokens at a time, so nothing is
shuffled and no group of documents has to meet anywhere.  What doesn't fill a sequence
waits for the task's next documents.  At the end of a task the rest goes to sequences
whose lengths are powers of two, which need no padding; so no token of padding is left.

Defined results: a null text counts as an empty one and gives the end token alone; a
null id stays null; each of several equal rows is packed by itself; an empty table
gives no pieces; columns other than id and text aren't read.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

SEQUENCE = 4096
END_TOKEN = 2
#: A document of this many tokens costs as much for attention as for everything else;
#: in a transformer this is about six times the width of its layers.
EVEN_COST = 6 * 1024
#: Tokens that a task packs at a time.
HELD_TOKENS = 1 << 21
#: Texts that are tokenised at a time.
TEXTS = 1024
#: Words whose tokens a Python worker remembers at a time.
REMEMBERED = 750_000
#: Puts a space before the mark at the end of a word, which has tokens of its own.  In lower case
#: the letter left out here ends in a dot above it, which stays with the mark.
_APART = r"([^\P{L}İ])([.,;:!?])( |$)", r"\1 \2\3"


class WordTokens:
    """Token ids of texts, for tokenizers that lower capitals and part words, white space and marks.

    It remembers the ids of the words it meets.  Shared as a broadcast, it lives as
    long as the Python worker, over all of its tasks.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}
        self.special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        #: Tokens that stand at the end of a word only.
        self.last = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.last[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids as unsigned little-endian 32-bit numbers."""
        # Arrow finds the different words; Python looks at each of them once, not at every place.
        written = pa.array(texts, pa.large_string())
        lowered = pc.ascii_lower(written)
        for name in self.special:
            # These are told from ordinary text by their capitals.
            lowered = pc.if_else(pc.match_substring(lowered, name), written, lowered)
        spaced = pc.replace_substring_regex(pc.replace_substring(lowered, "\n", " "), *_APART)
        parted = pc.split_pattern(spaced, " ")
        places = parted.flatten().dictionary_encode()
        words = places.dictionary.to_pylist()
        self._learn(words)
        found = pa.array(list(map(self.known.__getitem__, words)), pa.large_binary()).take(places.indices)
        _, ends, ids = found.buffers()
        cuts = np.frombuffer(ends, np.int64)[np.asarray(parted.offsets)].tolist()
        ids = memoryview(ids or b"")
        return [bytes(ids[a:b]) for a, b in zip(cuts, cuts[1:])]

    def _learn(self, words: list[str]) -> None:
        """Find out the ids of words that aren't known."""
        if len(self.known) >= REMEMBERED:
            self.known = {}
        new = [word for word in words if word not in self.known]
        letters = [word for word in new if word.isalpha()]
        others = [word for word in new if not word.isalpha()]
        self.known.update(zip(letters, self._words(letters)))
        self.known.update(zip(others, self._each(others)))

    def _each(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes()
                for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, words: list[str]) -> list[bytes]:
        """The same, faster: all words in one text, cut at the tokens that end a word."""
        whole = self._each([" ".join(words)])[0]
        ends = (4 * (np.flatnonzero(self.last[np.frombuffer(whole, "<u4")]) + 1)).tolist()
        if len(ends) != len(words):
            return self._each(words)
        return [whole[a:b] for a, b in zip([0, *ends], ends)]


def cost(length: np.ndarray) -> np.ndarray:
    return length + length * length / EVEN_COST


def place(lengths: np.ndarray, rooms: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put documents into sequences with these rooms, which are all filled if there is enough.

    Gives the pieces as arrays: document, start in it, length, sequence, offset there.
    Whatever has no piece didn't fit; of a document that is its end.
    """
    left, costs = rooms.astype(np.int64), np.zeros(len(rooms))
    pieces = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        start, rest = 0, int(lengths[document])
        while rest:
            fits = np.flatnonzero(left >= rest)
            sequence = int(fits[costs[fits].argmin()] if len(fits) else left.argmax())
            size = min(rest, int(left[sequence]))
            if not size:
                break
            pieces.append((document, start, size, sequence, int(rooms[sequence] - left[sequence])))
            left[sequence] -= size
            costs[sequence] += cost(size)
            start, rest = start + size, rest - size
    return tuple(np.array(pieces, np.int64).reshape(-1, 5).T)


def _powers_of_two(total: int) -> list[int]:
    return [1 << bit for bit in reversed(range(total.bit_length())) if total >> bit & 1]


class _Packer:
    """Documents, or ends of documents, that wait for a sequence."""

    def __init__(self, sequence: int, first: int):
        self.sequence, self.next = sequence, first
        self.waiting: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.waiting.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Fill whole sequences; the rest waits, or fills shorter ones if it is the ``last``."""
        cut = []
        for doc_id, start, total, ids in self.waiting:
            while len(ids) >= self.sequence:
                yield doc_id, start, ids[:self.sequence], total, self.next, 0
                self.next += 1
                start, ids = start + self.sequence, ids[self.sequence:]
            cut.append((doc_id, start, total, ids))
        lengths = np.array([len(ids) for *_, ids in cut], np.int64)
        total = int(lengths.sum())
        rooms = [self.sequence] * (total // self.sequence) + (_powers_of_two(total % self.sequence) if last else [])
        placed = np.zeros(len(cut), np.int64)
        for document, start, size, sequence, offset in zip(*place(lengths, np.array(rooms, np.int64))) if rooms else ():
            doc_id, before, whole, ids = cut[document]
            yield doc_id, before + start, ids[start: start + size], whole, self.next + sequence, offset
            placed[document] += size
        self.next += len(rooms)
        self.waiting = [(doc_id, start + done, whole, ids[done:])
                        for (doc_id, start, whole, ids), done in zip(cut, placed.tolist()) if done < len(ids)]
        self.tokens = sum(len(ids) for *_, ids in self.waiting)


def pack(docs: DataFrame, tokenizer: Tokenizer, id_col: str = "doc_id", text_col: str = "text",
         sequence: int = SEQUENCE, end_token: int = END_TOKEN) -> DataFrame:
    """The pieces that documents are cut into, with their places in the sequences.

    Columns: the id; ``start`` (tokens of the document before the piece), ``length``, ``ids``
    (unsigned little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset``.
    Sequences hold ``sequence`` tokens, a power of two, or a smaller power of two.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordTokens(tokenizer))
    end = np.array([end_token], "<u4").tobytes()
    id_type = docs.schema[id_col].dataType.simpleString()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A task has one core; more threads would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        packer = _Packer(sequence, TaskContext.get().partitionId() << 33)

        def packed(id_array_type: pa.DataType, last: bool = False) -> Iterator[pa.RecordBatch]:
            rows = list(packer.pack(last))
            if rows:
                ids, start, tokens, whole, number, offset = zip(*rows)
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, id_array_type), pa.array(start, pa.int64()), pa.array(map(len, tokens), pa.int64()),
                    pa.array([t.tobytes() for t in tokens], pa.binary()), pa.array(whole, pa.int64()),
                    pa.array(number, pa.int64()), pa.array(offset, pa.int64())], names)

        kind = None
        for batch in batches:
            kind = batch.column(0).type
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                texts = [text or "" for text in some.column(1).to_pylist()]
                for doc_id, ids in zip(some.column(0).to_pylist(), shared.value.encode(texts)):
                    packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
                    if packer.tokens >= HELD_TOKENS:
                        yield from packed(kind)
        if kind is not None:
            yield from packed(kind, last=True)

    schema = f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema)


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where each piece of every document stands, with a checksum of its token ids.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return pack(docs, Tokenizer.from_file(path)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
