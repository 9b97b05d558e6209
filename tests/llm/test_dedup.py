import random
import re

from cohortlens.llm.components import connected_components
from cohortlens.llm.line_dedup import remove_repeated_lines, repeated_lines
from cohortlens.llm.near_dedup import keep_one_of_each, near_duplicates
from tests.llm.conftest import lower


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i, i + 1) for i in range(10, 40)]
    edges = chain + [(5, i) for i in range(100, 160)] + [(200, 201), (201, 200), (7, 7)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in range(10, 41)} == {10}
    assert {got[i] for i in range(100, 160)} == {5} == {got[5]}
    assert got[200] == got[201] == 200 and len(got) == 31 + 61 + 2
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text, n):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
    return {tuple(w[i : i + n]) for i in range(max(len(w) - n, 0) + 1)} if w else set()


def components_by_hand(texts, n):
    sets, root = [shingle_set(t, n) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                keep, gone = sorted((root[i], root[j]))
                root = [keep if r == gone else r for r in root]
    return {i: (len(s), root[i]) for i, s in enumerate(sets)}


def edited_texts():
    r = random.Random(8)
    word = lambda: "".join(r.choice("abcdefghé") for _ in range(4))
    texts = [None, "", " \n", "one", "ONE", "one two", "é É", "é É"]
    for _ in range(25):
        base = [word() for _ in range(r.choice([3, 30, 200]))]
        texts.append(" ".join(base))
        for share in (0, 0.02, 0.05, 0.3):
            texts.append(r.choice([" ", "\n\t"]).join(word() if r.random() < share else w for w in base))
    return texts


def test_components_equal_a_comparison_of_all_pairs(spark, documents):
    texts = edited_texts()
    for width in (2, 5):
        got = near_duplicates(documents(texts), width).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components_by_hand(texts, width)
        assert len(got) == len(texts)


def test_large_group_of_edited_copies_keeps_every_link(spark, documents):
    """Copies drift from one another, so that many are only alike to a few others of their bucket."""
    r = random.Random(21)
    base = [f"w{r.randrange(500)}" for _ in range(120)]
    texts = [" ".join(base)]
    for _ in range(400):
        words = r.choice(texts).split()
        for _ in range(r.choice([6, 7, 9])):
            words[r.randrange(len(words))] = f"w{r.randrange(500)}"
        texts.append(" ".join(words))
    got = near_duplicates(documents(texts), 2).collect()
    want = components_by_hand(texts, 2)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want and 3 < len({c for _, c in want.values()}) < 300


def test_one_of_each_stays_with_its_columns(spark, documents):
    texts = edited_texts()
    docs = documents(texts).selectExpr("*", "'x' AS doc_key", "1 AS root")
    out = keep_one_of_each(docs)
    assert out.columns == docs.columns
    assert {r.doc_id for r in out.collect()} == {c for _, c in components_by_hand(texts, 5).values()}
    assert keep_one_of_each(docs.limit(0)).count() == 0


def test_one_of_repeated_rows_stays(spark, documents):
    tale, near = "a tale of two towns by the sea", "A tale of two towns by the sea"
    docs = documents([(1, tale), (1, tale), (2, near), (2, near), (3, "alone"), (3, "alone"), (None, "no id"), (None, "no id"), (4, " "), (4, " ")])
    kept = [(r.doc_id, r.text) for r in keep_one_of_each(docs).collect()]
    assert sorted(kept, key=str) == [(1, tale), (3, "alone"), (4, " "), (4, " "), (None, "no id")]


def test_later_windows_are_removed(spark, documents):
    long = " ".join(f"w{i}" for i in range(60))
    texts = ["a\nb\nc\nd", "x\na\n b \nc\ny", "a\nb", f"own\n{long}", f"{long}\nother", "", None, "\n\n", "a\nb\n\nc", "p\nq\nr\ns\np\nq\nr"]
    docs = documents(texts)
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "x\ny", 2: "a\nb", 3: texts[3], 4: "other", 5: "", 6: None, 7: "\n\n", 9: "p\nq\nr\ns"}
    assert repeated_lines(docs.limit(0)).count() == 0


def test_passage_of_very_many_documents_is_split(documents, split_joins):
    shared = "one\ntwo\nthree"
    docs = documents([f"{shared}\nown {i}" if i % 3 else f"a {i}\nb {i}\nc {i}" for i in range(6000)]).repartition(8)
    found = repeated_lines(docs)
    assert len(found.collect()) == 3999 and split_joins(found)


def test_repeated_rows_are_one_document(spark, documents):
    docs = documents([(3, "a\nb\nc"), (3, "a\nb\nc"), (None, "k\nl\nm"), (4, "k\nl\nm\nn")])
    assert sorted(r.text for r in remove_repeated_lines(docs).collect()) == ["a\nb\nc", "a\nb\nc", "k\nl\nm", "n"]


def test_white_space_around_lines_and_between_words(spark, documents):
    tabbed = "\t".join(f"w{i}" for i in range(50))
    few = "  ".join(f"v{i}" for i in range(30))
    docs = documents(["a\nb\nc\nd", "x\r\n\ta\r\nb\t\r\n\r\nc\r\ny", f"{tabbed}\np\nq\nr", f"s\nt\n{tabbed}\nu", f"{few}\ne\nf\ng", f"h\ni\n{few}\nj", "a\r\nb\r\nc\r\n\t"])
    got = {r.doc_id: r.text for r in remove_repeated_lines(docs).collect()}
    assert got[1] == "x\r\ny" and got[3] == "s\nt\nu" and got[5] == f"h\ni\n{few}\nj" and 6 not in got
