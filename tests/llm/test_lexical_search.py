"""Lexical search against scores of every document for every item, on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from skarv.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def invented(rng, n):
    """Words of skewed frequency, some with marks between and beyond ASCII."""
    return "".join(f"{rng.choice(['', 'É', 'B'])}{int(rng.paretovariate(0.7)) % 400}{rng.choice([' ', '-', ', '])}"
                   for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(4)
    texts = [invented(rng, rng.choice([2, 10, 40, 200])) for _ in range(700)]
    texts += [None, "", " -- ", "7 7 7 7", invented(rng, 20_000)] + texts[:5] * 8
    docs = [(i, text, "clash", 1) for i, text in enumerate(texts)] + [(None, texts[0], "clash", 1)]
    items = [(i, invented(rng, rng.choice([1, 5, 30]))) for i in range(90)]
    items += [(90, None), (91, ""), (92, "unheard words"), (93, "7 7 7"), (93, "7 7 7"), (94, texts[3])]
    return (spark.createDataFrame(items, "item_id long, text string"),
            spark.createDataFrame(docs, "doc_id long, text string, item_id string, score int"))


def expected(items, docs, k):
    counted = [(row.doc_id, Counter(terms(row.text))) for row in docs.collect()]
    n_docs = sum(1 for _, own in counted if own)
    length = sum(sum(own.values()) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    found = []
    for item_id, text in set(map(tuple, items.collect())):
        scores = []
        for doc_id, own in counted:
            norm = 100 - 25 + 25 * sum(own.values()) * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * own[t] // (1000 * own[t] + 12 * norm)) for t in terms(text) if t in own)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("k, cells", [(20, 1 << 22), (3, 2000)])
def test_results_equal_a_full_comparison(tables, monkeypatch, k, cells):
    """Also with items in several blocks."""
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", cells)
    got = lexical_search.search(*tables, k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == expected(*tables, k)


def test_empty_tables_give_no_results(tables):
    items, docs = tables
    assert lexical_search.search(items.limit(0), docs).collect() == []
    assert lexical_search.search(items, docs.limit(0)).collect() == []
