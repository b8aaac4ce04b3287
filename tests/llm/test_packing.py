"""Packed sequences hold every token once, on small made-up texts."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from skarv.llm import packing

SCHEMA = "doc_id long, text string, start string, ids string"


@pytest.fixture(scope="module")
def tokenizer():
    """One token for each lower-case letter."""
    made = Tokenizer(models.BPE(vocab={chr(97 + i): i + 3 for i in range(26)}, merges=[]))
    made.normalizer = normalizers.Lowercase()
    made.pre_tokenizer = pre_tokenizers.Whitespace()
    return made


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: short, longer than several sequences, null, blank, without an id and a row twice."""
    rng = random.Random(8)
    texts = ["".join(rng.choice("abc \nXYZ") for _ in range(rng.choice([1, 20, 90, 300]))) for _ in range(200)]
    texts += [None, "", " \n ", "ab cd\t" * 900]
    rows = [(i, text, "clash", "clash") for i, text in enumerate(texts)] + [(None, "no id", "clash", "clash")]
    return spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3)


def test_every_token_has_one_place(docs, tokenizer):
    rows = packing.pack(docs, tokenizer, sequence=64).collect()
    tokens, sequences = {}, {}
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.length > 0
        tokens.setdefault(row.doc_id, []).append((row.start, ids))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    want = {}
    for row in docs.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        want.setdefault(row.doc_id, []).append(ids)
    for doc_id, copies in want.items():
        pieces = sorted(tokens.pop(doc_id))
        if len(copies) == 1:
            assert [start for start, _ in pieces] == np.cumsum([0, *(len(ids) for _, ids in pieces[:-1])]).tolist()
            assert [x for _, ids in pieces for x in ids] == copies[0]
        else:
            assert sum(len(ids) for _, ids in pieces) == sum(map(len, copies))
    assert not tokens
    short = 0
    for places in sequences.values():
        places.sort()
        total = sum(length for _, length in places)
        assert [offset for offset, _ in places] == np.cumsum([0, *(length for _, length in places[:-1])]).tolist()
        assert total in (1, 2, 4, 8, 16, 32, 64)
        short += total < 64
    assert short <= 3 * 6  # only at the end of a task


def test_costs_are_balanced():
    lengths = np.array([60] * 10 + [6] * 100 + [2] * 20)
    _, _, size, sequence, _ = packing.place(lengths, np.full(10, 128))
    costs = np.bincount(sequence, weights=packing.cost(size))
    assert size.sum() == lengths.sum() and np.bincount(sequence, weights=size).max() <= 128
    assert costs.max() - costs.min() <= packing.cost(6)


def test_words_by_themselves_give_the_tokens_of_the_text(docs, tokenizer):
    texts = [row.text or "" for row in docs.collect()]
    found = packing.WordTokens(tokenizer).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def test_capitals_and_marks_make_no_new_words(tokenizer):
    found = packing.WordTokens(tokenizer)
    found.encode(["Ab ab, AB.", "aB\nab; \u0130. ab"])
    assert set(found.known) == {"ab", ",", ".", ";", "\u0130."}


def test_names_of_special_tokens_in_capitals_are_ordinary_text(tokenizer):
    special = Tokenizer.from_str(tokenizer.to_str())
    special.add_special_tokens(["<|end|>"])
    texts = ["ab <|END|> Cd", "ab <|end|> Cd"]
    found = packing.WordTokens(special).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        special.encode(text, add_special_tokens=False).ids for text in texts]


def test_no_documents_give_no_pieces(docs, tokenizer):
    assert packing.pack(docs.limit(0), tokenizer).collect() == []
