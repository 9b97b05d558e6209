import random
import re

from cohortlens.llm import decontamination
from cohortlens.llm.decontamination import decontaminate, find_contamination
from tests.llm.conftest import lower

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text, items):
    """Hit positions and items by comparing every window with every place."""
    w = WORD.findall(lower(text or ""))
    hit, found = set(), set()
    for item, body in items:
        b = WORD.findall(lower(body or ""))
        n = min(len(b), 13)
        windows = {tuple(b[i : i + n]) for i in range(len(b) - n + 1)} if n else set()
        for i in range(len(w) - n + 1 if n else 0):
            if tuple(w[i : i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(w), len(hit), sorted(found)


def cases():
    r = random.Random(5)
    vocabulary = ["Sun", "éa", "Éa", "moon", "x9", "tide", "ash", "oak"]
    text = lambda n: r.choice([" ", ", ", "\n"]).join(r.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 13, 14, 12, 5, 1, 60])] + [(7, ""), (8, "?!"), (9, None), (5, "oak oak")]
    items.append((10, items[0][1]))
    texts = [None, "", "...", "sun", "Sun moon"] + [text(r.randint(1, 40)) for _ in range(30)]
    for _ in range(40):
        _, body = r.choice(items[:7])
        parts = re.split(r"(?<=\W)", body)
        i = r.randrange(len(parts))
        texts.append(text(r.randint(0, 50)) + " " + "".join(parts[i : i + r.randint(5, 50)]) + " " + text(r.randint(0, 30)))
    return texts, items


def test_hits_equal_a_comparison_of_all_windows(spark, documents):
    texts, items = cases()
    got = find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_words, row.n_hit, row["items"]) == by_hand(texts[row.doc_id], items)


def test_large_benchmark_is_joined_by_shuffle(spark, documents, monkeypatch):
    texts, items = cases()
    bench = spark.createDataFrame(items, "item_id long, text string")
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", 0)
    got = find_contamination(documents(texts), bench).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: by_hand(t, items) for i, t in enumerate(texts)}


def test_long_items_only(spark, documents):
    texts, items = cases()
    items = [x for x in items if len(WORD.findall(x[1] or "")) >= 13]
    got = find_contamination(documents(texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == {i: by_hand(t, items) for i, t in enumerate(texts)}
    assert any(r.n_hit for r in got)


def test_repeated_rows_and_empty_tables(spark, documents):
    item = " ".join(f"w{i}" for i in range(20))
    docs = documents([(1, item), (1, item), (None, item), (2, "clean text")])
    bench = spark.createDataFrame([(3, item)], "item_id long, text string")
    got = sorted((str(r.doc_id), r.n_hit) for r in find_contamination(docs, bench).collect())
    assert got == [("1", 20), ("1", 20), ("2", 0), ("None", 20)]
    assert {r.n_hit for r in find_contamination(docs, bench.limit(0)).collect()} == {0}
    assert find_contamination(docs.limit(0), bench).count() == 0


def test_removes_documents_or_only_the_passage(spark, documents):
    item = " ".join(f"w{i}" for i in range(15))
    long = " ".join(f"own{i}" for i in range(400))
    texts = [item + " and more", f"«{long}. {item.upper()}! The end.", "Nothing of it,\n here.", None]
    docs = documents(texts).selectExpr("*", "1 AS spans", "2 AS doc_key")
    bench = spark.createDataFrame([(0, item)], "item_id long, text string")
    out = decontaminate(docs, bench)
    assert out.columns == docs.columns
    assert {r.doc_id: r.text for r in out.collect()} == {1: f"«{long}. The end.", 2: texts[2], 3: None}
