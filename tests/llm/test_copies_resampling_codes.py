"""Exact copies, importance resampling and vector codes against plain Python over all rows."""

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.exact_dedup import copies_report, label_copies
from cohortlens.llm.resampling import Gains, rank_scores, resample, resampling_report, score_importance
from cohortlens.llm.vector_codes import Codebooks, EntryTree, vector_code_report
from tests.llm.conftest import lower

VECTORS = "vec_id long, embedding array<double>, label int"


def copies_by_hand(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(lower(text), []).append(i)
    return {(i, text): (max(groups[lower(text)]), len(groups[lower(text)])) for i, text in rows}


def test_copies_equal_grouping_by_whole_texts(spark, documents):
    long = "é" * 700 + "x" * 20_000
    texts = [None, "", "A", "a", "É", "é", "b" * 64, "B" * 64, "b" * 65, "b" * 63, "b" * 1088, "b" * 1088, "b" * 1089,
             long, long.replace("x", "X"), long + "!", long[:-1] + "y", *["same text " * 10] * 50, "same text " * 9]
    rows = list(enumerate(texts)) + [(3, "a"), (3, "another text of an id that is there already")]
    found = label_copies(documents(rows).selectExpr("*", "1 AS run", "2 AS text_group", "3 AS kept"))
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "run", "text_group", "keep_id", "group_size", "kept"]
    got = found.collect()
    assert {(r.doc_id, r.text): (r.keep_id, r.group_size) for r in got} == copies_by_hand(rows)
    assert len(got) == len(rows) and all(r.kept == (r.doc_id == r.keep_id) and r.run == 1 for r in got)
    assert label_copies(documents([])).count() == 0


def test_copies_without_ids(documents):
    got = label_copies(documents([(None, "x"), (None, "X"), (None, "y"), (4, "y")])).collect()
    assert sorted((r.text, r.keep_id, r.group_size, r.kept) for r in got if r.text != "y") == [("X", None, 2, True), ("x", None, 2, True)]
    assert {(r.doc_id, r.keep_id, r.kept) for r in got if r.text == "y"} == {(None, 4, False), (4, 4, True)}


def test_join_of_many_copies_is_split(documents, split_joins):
    """A third of the rows are copies of one text; the join that labels them must not leave them to one task."""
    found = label_copies(documents(["copy"] * 4000 + [f"text {i}" for i in range(8000)]).repartition(12))
    assert found.where("group_size = 4000 AND keep_id = 3999").count() == 4000
    found.collect()
    assert split_joins(found)


def weights_by_hand(texts, target, longest, buckets=10_000):
    def features(text):
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)

    def counts(column):
        n = [0] * buckets
        for text in column:
            for f in features(text)[0]:
                n[zlib.crc32(f.encode()) % buckets] += 1
        return n

    s, t = counts(texts), counts(target)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for i, text in enumerate(texts):
        f, n_words = features(text)
        weight = sum(gains[zlib.crc32(x.encode()) % buckets] for x in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((n_words, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    return rows


@pytest.fixture(scope="module")
def mixed_texts():
    r = random.Random(5)
    words = ["alpha", "Beta", "gamma's", "naïve", "ÉTÉ", "x1", "die", "der", "\x00", "tab\tbed", "7"]
    return [None, "", "...", *[" ".join(r.choices(words, k=r.choice([3, 19, 20, 60, 400]))) for _ in range(300)]]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_equal_a_loop_over_all_texts(documents, mixed_texts, longest):
    target = ["beta BETA x1 die", None, "Été"]
    docs = documents(mixed_texts)
    gains = Gains.learn(docs, documents(target), longest)
    scored = score_importance(docs, gains).select("doc_id", "importance.*")
    want = weights_by_hand(mixed_texts, target, longest)
    ranked = {r.doc_id: r for r in rank_scores(scored).collect()}
    assert [tuple(ranked[i])[1:5] for i in range(len(mixed_texts))] == want
    order = sorted((-w[3], i) for i, w in enumerate(want) if w[0] >= 20)
    drawn = {i: n for n, (_, i) in enumerate(order[: len(order) // 10], 1)}
    assert {i: r["rank"] for i, r in ranked.items() if r["rank"] is not None} == drawn and drawn
    kept = resample(docs.selectExpr("*", "0 AS importance"), documents(target), longest=longest)
    assert {r.doc_id for r in kept.collect()} == set(drawn) and kept.columns == [*docs.columns, "importance"]


def test_draw_from_few_or_no_documents(documents):
    assert resample(documents([]), documents([])).count() == 0
    assert resample(documents(["too short"]), documents(["x"])).count() == 0
    twice = documents([(None, "word " * 30)] * 10 + [(1, "word " * 30)] * 10)
    ranks = rank_scores(score_importance(twice, Gains.learn(twice, documents([None]))).select("doc_id", "importance.*"))
    assert sorted(r["rank"] for r in ranks.collect() if r["rank"]) == [1, 2]


def codes_by_hand(rows, parts, entries, rounds):
    """Codes, errors and codebooks of rows of one length by comparing every part with every entry."""
    x = np.floor(4096 * np.array([v for _, v in sorted(rows)])).astype(np.int64)
    codes, errors, books = [], 0, []
    for p in np.array_split(x, parts, axis=1):
        book = p[:entries].copy()
        for k in range(rounds + 1):
            away = ((p[:, None] - book) ** 2).sum(axis=2)
            nearest = away.argmin(axis=1)
            if k < rounds:
                for e in set(nearest.tolist()):
                    book[e] = p[nearest == e].sum(axis=0) // (nearest == e).sum()
        codes.append(nearest)
        errors = errors + away.min(axis=1)
        books.append(book)
    return ["".join(f"{c:02x}" for c in row) for row in zip(*codes)], errors.tolist(), books


@pytest.mark.parametrize("entries", [16, 60])
def test_codes_equal_a_comparison_with_every_entry(spark, entries):
    r = np.random.default_rng(4)
    x = r.normal(size=(900, 12))
    x[300:600] = x[7]  # a third are copies, and some entries are equal
    x[:20] = np.round(x[:20])
    long = [(i, v.tolist()) for i, v in enumerate(x)]
    short = [(i, r.normal(size=5).tolist()) for i in range(1000, 1010)]
    unusable = [(2000, None), (2001, [None] * 12), (2002, [float("nan")] * 12), (2003, [float("-inf")] + [0.0] * 11)]
    table = spark.createDataFrame([(i, v, None) for i, v in long + short + unusable], VECTORS).repartition(5)
    books = Codebooks.learn(table, parts=3, entries=entries, rounds=4)
    got = {r.vec_id: (r.code, r.error) for r in books.encode(table.withColumn("code", F.lit(1))).collect()}
    for rows in (long, short):
        codes, errors, want = codes_by_hand(rows, 3, entries, 4)
        assert [got.pop(i) for i, _ in rows] == list(zip(codes, errors))
        assert all((a == b).all() for a, b in zip(books.entries[len(rows[0][1])], want))
    assert not got


def test_tree_finds_the_nearest_entry_and_the_lower_on_ties():
    r = np.random.default_rng(1)
    for size, width, spread in [(1, 3, 5), (40, 1, 4), (200, 2, 3), (250, 6, 1000)]:
        entries, x = r.integers(-spread, spread, (size, width)), r.integers(-spread, spread, (500, width))
        away = ((x[:, None] - entries) ** 2).sum(axis=2)
        number, square = EntryTree(entries).nearest(x)
        assert (number == away.argmin(axis=1)).all() and (square == away.min(axis=1)).all()


def test_codes_of_odd_tables(spark):
    none = spark.createDataFrame([], VECTORS)
    assert Codebooks.learn(none).encode(none).count() == 0
    same = spark.createDataFrame([(None, [1.0], 1), (1, [1.0], 1), (1, [1.0], None), (2, [], 3)], VECTORS)
    assert {(r.code, r.error) for r in Codebooks.learn(same).encode(same).collect()} == {("00" * 8, 0)}
    huge = spark.createDataFrame([(1, [1e9], 1)], VECTORS)
    with pytest.raises(Exception, match="too large"):
        Codebooks.learn(huge)


@pytest.fixture(scope="module")
def small_folder(spark, scratch_dir, mixed_texts):
    folder = f"{scratch_dir}/small-corpus"
    texts = [*mixed_texts, *mixed_texts[:40]]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", "beta x1"), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    x = np.random.default_rng(3).normal(size=(200, 64))
    rows = [(i, v.tolist(), None if i % 5 == 0 else i % 3) for i, v in enumerate(x)]
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{folder}/embeddings.parquet")
    return folder, texts, rows


def test_reports_over_a_folder(spark, small_folder):
    folder, texts, vectors = small_folder
    want = copies_by_hand(list(enumerate(texts)))
    copies = copies_report(spark, folder).collect()
    assert copies[0].__fields__ == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and len(copies) == len(texts)
    for r in copies:
        text = texts[r.doc_id]
        assert (r.keep_id, r.group_size) == want[r.doc_id, text] and r.text_sha256 == hashlib.sha256(lower(text).encode()).hexdigest()
    drawn = resampling_report(spark, folder).collect()
    assert drawn[0].__fields__ == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r.doc_id: tuple(r)[1:4] for r in drawn} == {i: w[1:] for i, w in enumerate(weights_by_hand(texts, ["beta x1", None], 1))}
    codes, errors, books = codes_by_hand([v[:2] for v in vectors], 8, 16, 6)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    of_label = {}
    for (_, _, label), e in zip(vectors, errors):
        of_label[label] = of_label.get(label, 0) + e
    got = {r.vec_id: tuple(r)[1:] for r in vector_code_report(spark, folder).collect()}
    assert got == {i: (c, e, of_label[label], digest) for (i, _, label), c, e in zip(vectors, codes, errors)}
