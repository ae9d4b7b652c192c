import re

import pytest

from archivepulse.llm.contamination import contaminated_documents

from .made_rows import EMPTY, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(docs, items, size=10):
    windows = [(i, tuple(w[k : k + size])) for i, t in items for w in [words(t)] for k in range(max(len(w) - size + 1, min(len(w), 1)))]
    out = []
    for doc_id, text in docs:
        own, hit, found = words(text), set(), set()
        for i, window in windows:
            for k in range(len(own) - len(window) + 1):
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found.add(str(i))
        out.append((doc_id, len(own), len(hit), sorted(found), bool(hit)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("block", [5000, 4])
def test_equals_search_word_by_word(spark, block):
    docs = odd_documents(spark, seed=4)
    texts = [r.text for r in docs.collect() if r.text and len(r.text) > 300]
    items = [(10, texts[0][50:250]), (9, texts[1][:120].upper()), (2, "ka"), (3, "ka lo"), (4, ""), (5, None), (6, "…"), (None, texts[2][:99])]
    items += [(100 + k, t[20:160]) for k, t in enumerate(texts[3:9])] + [(10, texts[0][50:250])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contaminated_documents(docs, benchmark, items_per_block=block)
    got = [(r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()]
    assert sorted(got, key=repr) == by_hand([(r.doc_id, r.text) for r in docs.collect()], items)


def test_proximity_allows_a_few_extra_words(spark):
    docs = spark.createDataFrame([(1, "zero one two so three four five"), (2, "five four three two one"), (3, "one two three four five")], "doc_id long, text string")
    item = spark.createDataFrame([(7, "one two three four five")], "item_id long, text string")
    rows = {r.doc_id: r for r in contaminated_documents(docs, item, slop=1).collect()}
    assert [rows[k].near_items for k in (1, 2, 3)] == [["7"], [], ["7"]]
    assert [rows[k].contaminated for k in (1, 2, 3)] == [False, False, True]


def test_empty_tables(spark):
    none, docs = spark.createDataFrame([], "item_id long, text string"), odd_documents(spark)
    assert contaminated_documents(spark.createDataFrame([], EMPTY), none).count() == 0
    assert contaminated_documents(docs, none).where("contaminated").count() == 0
    assert contaminated_documents(docs, none).count() == docs.count()


def test_long_words_that_differ_are_no_hit(spark):
    # Two made-up words whose letters swap places by the parity of each position's bits.
    words = ["".join("ab"[(bin(k).count("1") + flip) % 2] for k in range(4096)) for flip in (0, 1)]
    docs = spark.createDataFrame([(1, words[0]), (2, words[1])], "doc_id long, text string")
    item = spark.createDataFrame([(7, words[0])], "item_id long, text string")
    assert {r.doc_id: r.contaminated for r in contaminated_documents(docs, item).collect()} == {1: True, 2: False}
