import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.language import fit_language, predict_language
from cohortlens.llm.quality import fit_quality, keep_good, score_quality
from cohortlens.llm.url_filter import fit_url_classifier, judge_urls, labelled_urls
from tests.conftest import data_root

SENTENCES = {
    "en": "the house and the river were there when she thought of that",
    "de": "das haus und der fluss waren dort als sie daran dachte nicht",
    "el": "το σπίτι και το ποτάμι ήταν εκεί όταν το σκέφτηκε αυτή",
}


@pytest.fixture(scope="module")
def many(spark):
    r = random.Random(1)
    rows = []
    for i in range(600):
        lang = r.choice(list(SENTENCES))
        rows.append((i, " ".join(r.choices(SENTENCES[lang].split(), k=12)), lang))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_language_of_held_out_texts(spark, many):
    found = predict_language(many, fit_language(many)).join(many, "doc_id").where(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    assert found.where("lang = lang_pred AND score BETWEEN 0 AND 1").count() >= 0.97 * found.count() > 100


def test_language_of_odd_texts(spark, many):
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 :-)"), (None, SENTENCES["el"] * 30_000)], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in predict_language(odd, fit_language(many)).collect()}
    assert got == {1: "und", 2: "und", 3: "und", None: "el"}
    nothing = fit_language(many.where("lang = 'none'"))
    assert {r.lang_pred for r in predict_language(odd, nothing).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    r = random.Random(2)
    words = {f"l{n:03}": ["".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(8)] for n in range(150)}
    rows = [(i, " ".join(r.choices(words[lang], k=20)), lang) for i, lang in enumerate(sorted(words) * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language(docs)
    assert model.languages == sorted(words)
    found = predict_language(docs, model).join(docs, "doc_id")
    assert found.where("lang = lang_pred").count() >= 0.97 * len(rows)


def test_quality_of_held_out_documents(spark):
    folder = f"{data_root()}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_quality(documents.join(labels, "doc_id"), fit_quality(documents, labels)).where(
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2) & F.col("quality").isNotNull()
    ).select("score", "quality").toPandas()
    good, bad = (scored.score[scored.quality == q].to_numpy()[:, None] for q in (1, 0))
    assert np.mean((good > bad.T) + 0.5 * (good == bad.T)) > 0.95


def test_quality_of_odd_input(spark, documents):
    docs = documents([None, "", "fine words"]).selectExpr("*", "0 AS quality_score")
    labels = spark.createDataFrame([(0, None), (None, 1)], "doc_id long, quality int")
    assert keep_good(docs, labels).columns == docs.columns
    assert keep_good(docs, labels).count() == 3  # without labels nothing speaks against a text
    labels = spark.createDataFrame([(i, 0) for i in range(3)], "doc_id long, quality int")
    assert keep_good(docs, labels).count() == 0


def test_url_verdicts(spark):
    urls = [None, "no address", "http://A.Com", "HTTP://a.COM/x", "https://www.example.com/en/1", "https://m.example.com/en/1?q#f",
            "http://example.com?/en/", "ftp://x.net/es/", "http://x.net/de/#/es/", "http://mynet/es/", "https://best-casino-bets.org/a", "https://river-museum.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 AS host", "2 AS features")
    got = {r.page_id: r for r in judge_urls(pages, fit_url_classifier(labelled_urls(spark))).collect()}
    assert [(got[i].host, got[i].path) for i in (0, 1, 2, 3, 5, 6)] == [("", ""), ("", ""), ("a.com", ""), ("a.com", "/x"), ("m.example.com", "/en/1"), ("example.com", "")]
    assert [got[i].rule for i in range(10)] == [None, None, None, "com/", "www.example.com/en/", "example.com/en/", None, "net/es/", None, None]
    assert [got[i].verdict for i in (3, 4, 5, 7, 10, 11)] == ["allow", "allow", "block", "block", "block", "allow"]
    assert judge_urls(pages.limit(0), None).count() == 0


# Made up for the test: no host or path of these stands in the table that the classifier learns from.
UNSEEN_BLOCKED = """
https://grand-casino.example.org/vip http://casino4you.example.com/en/4 https://pokerstarz.example.net/tables http://viagra-now.example.com/
https://cheap-cialis.example.org/de/5 http://xxx-girls.example.net/1 https://porn-tube.example.com/fr/6 http://buy-pills.example.org/checkout
https://slots-online.example.net/es/7 http://replica-shop.example.com/watches https://payday-cash.example.org/loans http://ad-tracker.example.com/click
https://diary.example.com/free-casino-spins http://attic.example.org/buy-viagra-cheap https://lamp.example.net/porn/videos/3 http://barn.example.com/crack-keygen-download
""".split()
UNSEEN_ALLOWED = """
https://city-library.example.org/opening http://museum-of-art.example.com/en/4 https://evening-news.example.net/sports http://gardening.example.com/
https://school-books.example.org/de/5 http://river-research.example.net/1 https://weather-maps.example.com/fr/6 http://bread-recipes.example.org/rye
https://mountain-railway.example.net/es/7 http://history-club.example.com/letters https://university-hospital.example.org/wards http://chess-news.example.com/games
https://diary.example.com/museum-visit http://attic.example.org/garden-tools https://lamp.example.net/school/lessons/3 http://qelvun.example.com/de/918
""".split()


def test_urls_of_unseen_hosts(spark):
    urls = UNSEEN_BLOCKED + UNSEEN_ALLOWED
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, fit_url_classifier(labelled_urls(spark)), rules=()).collect()}
    caught = [u for i, u in enumerate(urls) if got[i] == "block"]
    assert len(set(caught) & set(UNSEEN_BLOCKED)) >= 0.8 * len(UNSEEN_BLOCKED)
    assert len(set(caught) & set(UNSEEN_ALLOWED)) <= 0.05 * len(UNSEEN_ALLOWED)


def test_own_url_table(spark):
    """Labels decide, not words: here gardens are blocked. Null labels and urls are ignored."""
    rows = [(f"http://garden{i}.example.com/", 1) for i in range(9)] + [(f"http://casino{i}.example.com/", 0) for i in range(30)]
    labelled = spark.createDataFrame([*rows, (None, 1), ("http://x.example.com/", None)], "url string, blocked int")
    pages = spark.createDataFrame([(1, "http://my-garden.example.com/"), (2, "http://my-casino.example.com/")], "page_id long, url string")
    assert {r.page_id: r.verdict for r in judge_urls(pages, fit_url_classifier(labelled), ()).collect()} == {1: "block", 2: "allow"}
    assert fit_url_classifier(labelled.where("blocked = 1")) is None
