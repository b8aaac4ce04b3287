"""Corpus operators against brute force, on small made-up tables with odd rows."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skarv.llm import byte_bpe, fixity, language_id, mixing, near_duplicates, nearest, repeat_groups, substring_dedup
from skarv.llm import toxicity, vector_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: copies, near copies, a shared passage, repeats, a very long text, nulls and blanks."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 6))) for _ in range(3000)]
    text = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, base = text(60), text(300)
    near = list(base)
    near[150] = "changed"
    texts = [" ".join(t) for t in (base, base, near, text(50) + passage + text(40), passage + text(30), text(20) * 6,
                                   text(20_000), ["one"], ["same"] * 90, text(200))]
    texts += [None, "", " \n\t ", "One", "12 34 !"]
    rows = [(i, t, "xy"[i % 2], [None, "b", "a"][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[3:4], SCHEMA)  # one row twice


def words(text):
    return WORD.findall(text or "")


def test_repeated_windows_are_cut(docs):
    rows = docs.collect()
    count = {}
    for r in rows:
        w = words(r.text)
        for i in range(len(w) - 34):
            count[tuple(w[i:i + 35])] = count.get(tuple(w[i:i + 35]), 0) + 1
    want = []
    for r in rows:
        w, gone = words(r.text), set()
        for i in range(len(w) - 34):
            if count[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want.append((r.doc_id, len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    got = [(r.doc_id, r.n_words, r.n_removed, r.text or "") for r in
           substring_dedup.remove_repeats(docs, joined=True).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("length, crowd", [(200, 4096), (200, 1), (90, 3), (40, 4096)])
def test_repeated_bytes_are_cut(docs, length, crowd):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    count = {}
    for _, b in rows:
        for i in range(len(b) - length + 1):
            count[b[i:i + length]] = count.get(b[i:i + length], 0) + 1
    want = []
    for i, b in rows:
        gone = np.zeros(len(b) + 1, dtype=bool)
        for j in range(len(b) - length + 1):
            if count[b[j:j + length]] > 1:
                gone[j:j + length] = True
        spans = int((gone[:-1] & ~gone[1:]).sum())
        want.append((i, len(b), int(gone.sum()), spans, bytes(x for x, g in zip(b, gone) if not g)))
    got = repeat_groups.remove_repeats(docs, length=length, crowd=crowd).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(want)


def test_intervals_hold_every_common_prefix():
    rows = np.frombuffer(b"abaa" b"abab" b"abab" b"acaa" b"bbbb" b"bbba", np.uint8).reshape(-1, 4)
    order, shared = repeat_groups.common_prefixes(rows)
    found = {(d, frozenset(order[a:b + 1].tolist())) for d, a, b in repeat_groups.prefix_intervals(shared, 1)}
    assert found == {(1, frozenset({0, 1, 2, 3})), (3, frozenset({0, 1, 2})), (4, frozenset({1, 2})), (3, frozenset({4, 5}))}


@pytest.mark.parametrize("n, percent", [(3, 90), (5, 80)])
def test_near_duplicate_groups(docs, n, percent):
    sets = {}
    for r in docs.collect():
        w = words(re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
        sets[r.doc_id] = {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= percent * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates.near_duplicates(docs, n=n, percent=percent).collect()
    assert {(r.doc_id, r.n_grams, r.group_id) for r in got} == {(i, len(sets[i]), group[i]) for i in sets}
    assert len(got) == docs.count()


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_first_gram(percent):
    rng = np.random.default_rng(1)
    for size in [*range(1, 120), 500, 501]:
        for _ in range(5):
            one = np.unique(rng.integers(0, 2 ** 63, size, dtype=np.uint64))
            common = rng.permutation(one)[-(-len(one) * percent // 100):]
            other = np.setdiff1d(one, common[:len(one) * (100 - percent) // 100])
            common = np.intersect1d(one, other)
            extra = len(common) * 100 // percent - len(one)  # as many more as the threshold still allows
            other = np.union1d(other, rng.integers(0, 2 ** 63, max(0, extra), dtype=np.uint64))
            assert 100 * len(common) >= percent * len(np.union1d(one, other))
            # Every common n-gram counts as repeated, and so may any other.
            chance = rng.random()
            busy = np.union1d(common, np.union1d(one, other)[rng.random(len(np.union1d(one, other))) < chance])
            keys = [near_duplicates.first_shared(s, np.isin(s, busy), percent) for s in (one, other)]
            assert len(np.intersect1d(*keys))


def test_mixing_nears_its_targets_and_repeats(docs):
    got = mixing.copies(docs).select("doc_id", "source", "words", "target", "copies").collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.copies(docs.repartition(5)).select(
        "doc_id", "source", "words", "target", "copies").collect()))
    assert all(0 <= r.copies <= 3 and r.words == len(words(docs.where(F.col("doc_id") == r.doc_id).first().text))
               for r in got)
    assert mixing.targets({None: 10, "b": 100, "a": 10}) == {"a": 30.0, "b": 60.0, None: 30.0} or sum(
        mixing.targets({None: 10, "b": 100, "a": 10}).values()) == pytest.approx(120)


@pytest.mark.parametrize("bucket", [50, 20_000])
def test_small_sources_come_near_their_targets(spark, monkeypatch, bucket):
    """Made-up texts, most of them short and some very long."""
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket)
    rng = np.random.default_rng(3)
    sizes = np.minimum(rng.lognormal(3.5, 1.3, 400).astype(int) + 1, 5000)
    rows = [(i, "w " * int(n), "abcd"[min(3, i % 9)]) for i, n in enumerate(sizes)]
    got = mixing.copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    for r in got.groupBy("source", "target").agg(F.sum(F.expr("words * copies")).alias("taken")).collect():
        assert abs(r.taken - r.target) <= 0.005 * r.target


def test_pairs_keep_the_sum_of_words():
    rng = np.random.default_rng(2)
    size, share = rng.integers(1, 900, 500), rng.random(500)
    rounded = mixing.round_in_pairs(size, share, rng.random(500))
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1
    assert rounded @ size == pytest.approx(share @ size)


def test_tokens_equal_the_tokenizer_library(spark, docs):
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.Vocabulary.from_file(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})
    extra = spark.createDataFrame([(99, "x² \x1c½ <|endoftext|> 日本 🎉  \n\n it's" + "a" * 900, "", "", "")], SCHEMA)
    for r in byte_bpe.tokenise(docs.unionByName(extra), path).collect():
        assert r.ids == known.encode_ordinary(r.text or "")
        assert bytes(r.decoded) == (r.text or "").encode()
    growing = byte_bpe.Encoding(vocabulary, b"hello wor")
    growing.append(b"ld again")
    growing.replace(3, 5, b"p me")
    assert growing.ids() == byte_bpe.Encoding(vocabulary, b"help me world again").ids()


def test_languages_and_toxicity_of_held_out_texts(spark):
    # Invented languages with letters of their own, and one invented insult.
    rng = random.Random(3)
    rows = []
    for i in range(400):
        lang, letters = (("aa", "abcdo"), ("bb", "stuvo"))[i % 2]
        text = [("".join(rng.choice(letters) for _ in range(4))) for _ in range(30)]
        rows.append((i, " ".join(text + ["zogwort"] * (i % 5 == 0)), lang, int(i % 5 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    test = table.where("doc_id >= 300").unionByName(spark.createDataFrame(
        [(900, None, None, None), (901, "12 !", None, None)], table.schema))
    model = language_id.train(table.where("doc_id < 300"))
    for r in language_id.identify(test, model).collect():
        assert r.lang_pred == (r.lang or "und") and 0 <= r.score <= 1
    weights = toxicity.train(table.where("doc_id < 300"))
    for r in toxicity.score(test, weights).collect():
        assert r.predicted == (r.toxic or 0) and 0 <= r.score <= 1
    assert language_id.identify(test, language_id.train(table.limit(0))).where("lang_pred <> 'und'").count() == 0


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 8))
    rows = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.05, base[:5], base[:5]])
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] + [1.0] * 7), (204, [1.0])]
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)] + odd, "vec_id long, embedding array<double>")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    links = {r.vec_id: r.n_links for r in vector_join.similar_vectors(table).collect()}
    assert links == {**dict(enumerate((near >= 0.95).sum(axis=1).tolist())), **{i: 0 for i, _ in odd}}
    found = nearest.search(table, F.col("vec_id") % 10 == 0).collect()
    best = {(q, i) for q in range(0, len(rows), 10) for i in np.lexsort((np.arange(len(rows)), -near[q].round(12)))[:5]}
    assert len(best & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(best)


def test_every_length_of_vectors_is_joined_over_many_tiles(spark, monkeypatch):
    """Made-up vectors of two lengths; blocks of 16 give several tiles."""
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", 16)
    rng = np.random.default_rng(8)
    want, rows = {}, []
    for first, size, length in ((0, 300, 6), (1000, 90, 3)):
        some = rng.normal(size=(size, length))
        some[size // 2:] = some[: size - size // 2] + rng.normal(size=(size - size // 2, length)) * 0.2
        unit = some / np.linalg.norm(some, axis=1, keepdims=True)
        near = unit @ unit.T >= 0.95
        label = np.arange(size)
        for _ in range(size):
            label = np.where(near, label, size).min(axis=1)
        rows += [(first + i, v.tolist()) for i, v in enumerate(some)]
        want |= {first + i: (int(near[i].sum()) - 1, first + int(label[i]), label[i] == i) for i in range(size)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_join.similar_vectors(table).collect()}
    assert got == want


def test_copies_of_a_vector_leave_other_queries_their_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(1500, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    often = frame.orderBy(F.xxhash64("embedding", F.lit(3))).first()
    copies = spark.range(10_000, 13_000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, often.embedding)).alias("embedding"))
    found = nearest.search(frame.unionByName(copies), F.col("vec_id") < 300).collect()
    units = points / np.linalg.norm(points, axis=1, keepdims=True)
    near = units @ units.T
    np.fill_diagonal(near, -2)
    near[:, often.vec_id] = -2
    asked = [q for q in range(300) if q != often.vec_id]
    want = {(q, int(r)) for q in asked for r in np.argsort(-near[q])[:5]}
    # The copies displace neighbours of the few queries close to them.
    crowded = {r.query_id for r in found if r.vec_id >= 10_000 or r.vec_id == often.vec_id}
    want = {(q, r) for q, r in want if q not in crowded}
    assert len(want) > 1000
    assert len(want & {(r.query_id, r.vec_id) for r in found}) >= 0.9 * len(want)


def test_a_word_that_one_shard_has_counts_in_full(spark, monkeypatch):
    """Made-up words; rows are dealt in turn, so that of ten shards only the first gets texts with the rare one."""
    monkeypatch.setattr(toxicity, "SHARD_ROWS", 100)
    rows = [("calm" if i // 10 % 2 else "common" if i % 10 else "rare", 1 - i // 10 % 2) for i in range(1000)]
    weigh = lambda some: toxicity.train(spark.createDataFrame(some, "text string, toxic int").coalesce(1))
    rare = toxicity.features(pa.array(["rare"]))[0][1]
    alone = weigh(rows[::10])[rare]
    assert alone > 0
    assert weigh(rows)[rare] > 0.5 * alone


def test_damaged_records_are_located(spark):
    schema = "file string, offset long, payload string"
    good = [(f, o * 40_000, f"{f}{o}") for f in ("a", "b") for o in range(300)] + [(None, None, None), ("c", 0, "")]
    bad = [r for r in good if r[:2] != ("a", 80_000)] + [("b", 7, "new")]
    bad[5] = (*bad[5][:2], "flipped")
    tables = [spark.createDataFrame(rows, schema) for rows in (good, bad)]
    got = {(r.file, r.offset, r.problem) for r in fixity.audit(*tables).collect()}
    assert got == {("a", 80_000, "missing"), ("b", 7, "added"), (*bad[5][:2], "changed")}
    assert fixity.audit(tables[0], tables[0]).count() == 0
    assert fixity.audit(tables[0].limit(0), tables[0].limit(0)).count() == 0


def test_empty_tables(docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeats(none).count() == 0
    assert repeat_groups.remove_repeats(none).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.copies(none).count() == 0


def test_copies_of_a_text_leave_its_language_learnt(spark):
    """Invented languages; in one of them almost all rows repeat one text."""
    rows = [("aa", "abc cab dac " * 5 if i < 4000 else f"abd dab cab {'abcd'[i % 4] * 3}") for i in range(4020)]
    rows += [("bb", f"xyz zyx wxy {'wxyz'[i % 4] * 3}") for i in range(40)]
    for seed in "abcd":
        table = spark.createDataFrame([(lang, f"{text} {'abcd' if lang == 'aa' else 'wxyz'}{seed * (lang == 'aa')}")
                                       for lang, text in rows], "lang string, text string")
        assert language_id.train(table, sample_bytes=3000).languages == ["aa", "bb"]


def test_labelled_documents_are_sampled_by_id(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 > 0, 1).alias("toxic"))
    assert toxicity.labelled_sample(docs, labels).count() == 3000
    assert 400 < toxicity.labelled_sample(docs, labels, most=500).count() < 600
    unlearnt = toxicity.train(docs.limit(0).join(labels, "doc_id"))
    assert all(row.score < 1e-9 for row in toxicity.score(docs.limit(2), unlearnt).collect())


def test_repeated_rows_leave_a_query_different_neighbours(spark):
    points = np.random.default_rng(6).normal(size=(200, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)], "vec_id long, embedding array<double>")
    often = frame.unionByName(frame.where("vec_id < 50")).unionByName(frame.where("vec_id < 50"))
    once = nearest.search(frame, F.col("vec_id") < 20).collect()
    assert len(once) == 100 and sorted(nearest.search(often, F.col("vec_id") < 20).collect()) == sorted(once)


@pytest.mark.parametrize("percent", [80, 90])
def test_the_sketch_gets_no_more_than_it_can_tell_apart(percent):
    """A larger corpus puts a smaller share of its n-grams in, never less than it can use."""
    small, large = (int(near_duplicates.sketched_below(size, percent)) / 2 ** 64 for size in (10 ** 6, 6 * 10 ** 9))
    assert small == pytest.approx(2.5 * (100 - percent) / 100)
    assert large * 10 ** 9 <= 1.001 * 2 ** 27


def test_groups_do_not_depend_on_the_sketch(docs, monkeypatch):
    want = sorted(near_duplicates.near_duplicates(docs).select("doc_id", "group_id").collect())
    kept = sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect())
    monkeypatch.setattr(near_duplicates, "CELLS_LOG2", 2)  # next to nothing enters it
    assert sorted(near_duplicates.near_duplicates(docs).select("doc_id", "group_id").collect()) == want
    assert sorted(r.doc_id for r in near_duplicates.one_of_each(docs).collect()) == kept
