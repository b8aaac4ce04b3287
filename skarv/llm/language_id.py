"""Language identification by cross-parsing.

For every language a suffix automaton of labelled text recognises all of that
text's substrings.  A new text is parsed into the longest phrases that occur in
the labelled text; in its own language few phrases cover it.  Each phrase costs
the bits needed to point into the labelled text, so that languages with less of
it aren't favoured or held back, and the language with the least cost wins.

Texts are compared by their letters: ASCII and Latin-1 capitals are lowered and
each run of other ASCII characters counts as one separator.  Whole texts are
parsed, as pieces of ``PIECE`` bytes side by side.

Defined results: a null text, or one without a letter, gets ``und`` and the
score 0; ties go to the language that sorts first; columns ``lang_pred`` and
``score`` of the input are replaced.  The labelled text is a bounded sample:
``SAMPLE_BYTES`` for each language, taken from rows spread over all labelled
rows by hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skarv.llm.text_arrays import binary_column, slices

PIECE = 512
SAMPLE_BYTES = 24_000
EXCERPT = 200

_FOLD = np.full(256, ord(" "), dtype=np.uint8)
_FOLD[0x80:] = np.arange(0x80, 256)
_FOLD[ord("a"): ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A"): ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


def folded(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters with single separators, and the new text bounds."""
    out = _FOLD[data]
    # In UTF-8, Latin-1 capitals are C3 80 to C3 9E, 32 below their small letters; C3 97 is a sign.
    after = np.flatnonzero(data[:-1] == 0xC3) + 1
    after = after[(data[after] <= 0x9E) & (data[after] != 0x97)]
    out[after] += 0x20
    keep = np.ones(len(out), dtype=bool)
    keep[1:] = (out[1:] != 0x20) | (out[:-1] != 0x20)
    return out[keep], np.r_[0, np.cumsum(keep)][bounds]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``text``."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for byte in text:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        at = last
        while at >= 0 and byte not in moves[at]:
            moves[at][byte] = new
            at = link[at]
        if at >= 0:
            target = moves[at][byte]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                link.append(link[target])
                length.append(length[at] + 1)
                link[target] = link[new] = copy
                while at >= 0 and moves[at].get(byte) == target:
                    moves[at][byte] = copy
                    at = link[at]
        last = new
    return moves


class LanguageModel:
    """One transition table for the automata of all languages."""

    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = {}
        for name in self.languages:
            data = np.frombuffer(samples[name], np.uint8)
            texts[name] = folded(data, np.array([0, len(data)]))[0].tobytes()
        known = sorted(set(b"".join(texts.values())))
        #: Symbol 0 stands for all bytes that no labelled text has.
        self.symbols = np.zeros(256, dtype=np.int32)
        self.symbols[known] = np.arange(1, len(known) + 1)
        rows, self.roots = [], []
        for name in self.languages:
            self.roots.append(len(rows))
            moves = suffix_automaton(texts[name])
            table = np.full((len(moves), len(known) + 1), -1, dtype=np.int32)
            for state, own in enumerate(moves):
                for byte, to in own.items():
                    table[state, self.symbols[byte]] = to + len(rows)
            rows.extend(table)
        self.table = np.array(rows, dtype=np.int32)
        self.bits = np.log2([max(2, len(texts[name])) for name in self.languages])

    def phrases(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Phrases that each text needs in each language."""
        data, bounds = folded(data, bounds)
        pieces = -(-np.diff(bounds) // PIECE)
        text = np.repeat(np.arange(len(pieces)), pieces)
        start = bounds[text] + PIECE * (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        size = np.minimum(bounds[text + 1] - start, PIECE)
        order = np.argsort(-size, kind="stable")  # pieces that end early stand last
        text, start, size = text[order], start[order], size[order]
        symbols = self.symbols[data]
        roots = np.array(self.roots, dtype=np.int64)[:, None]
        width = self.table.shape[1]
        flat = self.table.ravel()
        state = np.repeat(roots, len(text), axis=1)
        count = np.ones((len(roots), len(text)), dtype=np.int64)
        lanes = np.searchsorted(-size, -np.arange(PIECE), side="left") if len(size) else np.zeros(PIECE, np.int64)
        for step, n in enumerate(lanes.tolist()):
            if not n:
                break
            symbol = symbols[start[:n] + step]
            to = flat[state[:, :n] * width + symbol]
            ended = to < 0
            # The phrase ends; the next one begins with this symbol.
            first = flat[roots * width + symbol]
            count[:, :n] += ended
            state[:, :n] = np.where(ended, np.where(first < 0, roots, first), to)
        return np.stack([np.bincount(text, weights=row, minlength=len(pieces)) for row in count], axis=1)

    def predict(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Best language (its number) and score of each text."""
        best, score = [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, data, bounds in slices(binary_column(column)):
            cost = self.phrases(data, bounds) * self.bits
            best.append(cost.argmin(axis=1))
            if cost.shape[1] > 1:
                low = np.partition(cost, 1, axis=1)
                score.append(1 - low[:, 0] / np.maximum(low[:, 1], 1e-9))
            else:
                score.append(np.ones(len(cost)))
        return np.concatenate(best), np.clip(np.concatenate(score), 0, 1)


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
          sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Fit the automata on excerpts of labelled rows; rows without text or language are left out.

    The rows are found by a hash threshold that follows each language's number
    of different texts, so the driver receives a few excerpts per language,
    whatever the input's size and however often a text is repeated.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where(
        "lang is not null and text is not null")
    counts = dict(rows.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64("text"))).collect())
    if not counts:
        return LanguageModel({})
    wanted = 4 * sample_bytes // EXCERPT
    share = F.create_map(*[F.lit(x) for k, v in counts.items() for x in (k, min(1.0, wanted / v))])
    spread = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    picked = (rows.where(spread < share[F.col("lang")] * (1 << 30))
              .select("lang", F.xxhash64("text", F.lit(1)).alias("order"), F.expr(
                  f"substr(text, 1 + cast(pmod(xxhash64(text, 2), greatest(1, length(text) - {EXCERPT})) as int), {EXCERPT})")
                  .alias("excerpt"))
              .distinct())
    samples: dict[str, bytes] = {}
    for lang, _, excerpt in sorted(map(tuple, picked.collect())):
        if len(samples.setdefault(lang, b"")) < sample_bytes:
            samples[lang] += excerpt.encode() + b"\n"
    return LanguageModel(samples)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, judged by the text alone."""
    languages = model.languages
    if not languages:
        return docs.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: int, score: double>")
    def parse(texts: pa.Array) -> pa.Array:
        best, score = shared.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(best, pa.int32()), pa.array(score)], ["lang", "score"])

    # Spark repeats a deterministic function for every filter on its result, in a Python worker of its own.
    parse = parse.asNondeterministic()
    names = F.array(*map(F.lit, languages))
    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    guess = docs.withColumn("lang_pred", parse(F.col(text_col)))
    return guess.withColumns({
        "score": F.when(lettered, F.col("lang_pred.score")).otherwise(0.0),
        "lang_pred": F.when(lettered, names[F.col("lang_pred.lang")]).otherwise("und")})


def held_out(id_col: str = "doc_id"):
    """True for the fifth of all rows that models don't learn from."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")
