"""Collocations against a plain count of all phrases, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from skarv.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"
ASCII_LOWER = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts of few words; with runs of one word, a fixed phrase, nulls, blanks and a row twice."""
    rng = random.Random(3)
    words = ["an", "Bé", "co", "da", "É", "fi", "go"]
    texts = []
    for _ in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", "  ", "\t", ", ", ".", "\n", " "]) for _ in range(80))
        texts.append(text + rng.choice(["hic et nunc", "Hic Et nunc vel", "da da da da da da"]))
    texts += [None, "", " \t", ".,;", "single", "an " * 3000]
    rows = [(i, text, [None, "x", "y"][i % 3], "clash", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def expected(rows, least, longest, top):
    count, total = defaultdict(Counter), Counter()
    for row in rows:
        lang = "und" if row.lang is None else row.lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (row.text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    count[lang][tuple(words[i:i + k])] += 1
    found = []
    for lang, n in count.items():
        frequent = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if a >= n[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in covered:
                score, _, left, right = min((1000 * a * total[lang] // (n[p[:k]] * n[p[k:]]), k, n[p[:k]], n[p[k:]])
                                            for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least, longest, top", [(5, 5, 2000), (20, 3, 10), (2, 4, 50)])
def test_scores_equal_a_plain_count(docs, least, longest, top):
    got = phrases.collocations(docs, least=least, longest=longest, top=top)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    want = expected(docs.collect(), least, longest, top)
    assert want and sorted(map(tuple, got.collect())) == want


def test_no_texts_give_no_phrases(docs):
    assert phrases.collocations(docs.limit(0)).collect() == []
    assert phrases.collocations(docs.where("text is null")).collect() == []


@pytest.mark.parametrize("held", [1 << 19, 4])
def test_a_task_hands_over_each_phrase_once(monkeypatch, held):
    """Unless there are more phrases than it may hold; no occurrence is lost then either."""
    monkeypatch.setattr(phrases, "HELD_PHRASES", held)
    texts = [[1, 2, 3, i % 2] for i in range(5 * phrases.HELD_TEXTS)]
    batch = pa.RecordBatch.from_pydict({"place": pa.array([[0, 1, 2, 3]] * len(texts), pa.list_(pa.int32())),
                                        "phrase": pa.array(texts, pa.list_(pa.int64()))})
    every = SimpleNamespace(value=SimpleNamespace(repeated=lambda keys: np.ones(len(keys), dtype=bool)))
    rows = [row for found in phrases._joined_parts(every)(iter([batch, batch])) for row in found.to_pylist()]
    count = Counter()
    for row in rows:
        count[row["first"], row["second"]] += row["n"]
    assert count == {(1, 2): 10_000, (2, 3): 10_000, (3, 0): 5000, (3, 1): 5000}
    assert len(rows) == 4 or held == 4


def test_rare_phrases_cost_few_bytes_and_frequent_ones_are_found():
    """A million names that occur once, and some that occur ``least`` times over two tasks."""
    rng = np.random.default_rng(7)
    rare = rng.integers(0, 1 << 63, 1_000_000).astype(np.uint64) * np.uint64(2)
    often = rare[:50] + np.uint64(1 << 40)
    count = phrases.count_cells(lambda batch: [rare[batch.num_rows::2], np.repeat(often, 150)])
    sent = [found for rows in (0, 1) for found in count([pa.RecordBatch.from_pydict({"row": [0] * rows})])]
    assert sum(found.column("cells").nbytes for found in sent) < 3.5 * len(rare)
    found = pa.Table.from_batches(sent).sort_by("block").combine_chunks().to_batches()
    cells = np.concatenate([np.asarray(rows.column(0)) for rows in phrases.frequent_cells(300)(found)])
    assert sorted(cells) == sorted(set((often >> phrases.CELL).tolist()))


def test_parts_of_a_share_travel_in_one_row():
    """Rows grow with tasks, not with tasks times phrases; all are counted exactly."""
    rng = np.random.default_rng(8)
    first, second = rng.integers(0, 1 << 62, (2, 100_000)).astype(np.uint64)
    parts = phrases._summed(phrases.joined_key(first, second), first, second, np.full(len(first), 3))
    batch = pa.RecordBatch.from_pydict(dict(zip(("id", "first", "second", "n"), [
        *(pa.array(values.view(np.int64)) for values in parts[:3]), pa.array(parts[3])])))
    sent = [*phrases._dealt(iter)([batch, batch.slice(0, 70_000)])]
    assert sum(rows.num_rows for rows in sent) <= 2 * 4096
    sent = pa.Table.from_batches(sent).sort_by("share").combine_chunks().to_batches(max_chunksize=999)
    got = pa.Table.from_batches(phrases._frequent_parts(6)(sent))
    assert got.sort_by("id") == pa.Table.from_batches([batch.slice(0, 70_000)]).set_column(
        3, "n", pa.array([6] * 70_000)).sort_by("id")


def test_words_of_a_share_travel_in_one_row():
    """Each task names its many words in a bounded number of rows; counts and totals stay exact."""
    texts = [" ".join(f"w{(i * 7 + j) % 20_000}" for j in range(2000)) for i in range(0, 2500, 50)]
    batch = pa.RecordBatch.from_pydict({"lang": ["x", "y"] * 25, "text": texts})
    every = SimpleNamespace(value=SimpleNamespace(repeated=lambda keys: np.ones(len(keys), dtype=bool)))
    sent = [rows for _ in range(2) for rows in phrases._named_words(every)([batch])]
    assert sum(rows.num_rows for rows in sent) <= 2 * 4096
    sent = pa.Table.from_batches(sent).sort_by("share").combine_chunks().to_batches(max_chunksize=999)
    got = [row for rows in phrases._frequent_words(6)(sent) for row in rows.to_pylist()]
    count = Counter((lang, word) for lang, text in zip(["x", "y"] * 25, texts) for word in text.split() * 2)
    want = {name: n for name, n in count.items() if n >= 6} | {("x", None): 100_000, ("y", None): 100_000}
    assert len(got) == len(want) and {(r["lang"], r["phrase"]): r["n"] for r in got} == want
