import math
from collections import defaultdict

import pytest

from archivepulse.llm.mixing import mix_sources, source_targets

from .made_rows import EMPTY, odd_documents


def test_sources_get_their_target_words(spark):
    docs = odd_documents(spark, seed=6)
    rows = mix_sources(docs).collect()
    sizes = sorted((r.doc_id, len((r.text or "").split()), r.source) for r in docs.where("doc_id is not null").collect())
    assert sorted((r.doc_id, r["size"], r.source) for r in rows if r.doc_id is not None) == sizes
    taken, target, held = defaultdict(int), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source], held[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(held.values()))
    again = mix_sources(docs.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in rows if r.doc_id) == sorted((r.doc_id, r.taken) for r in again if r.doc_id)


def test_longer_texts_have_higher_odds(spark):
    """Measured inclusion odds of two lengths stand in the ratio of their preferences."""
    n, sizes = 20_000, (2, 62)
    docs = spark.range(2 * n).selectExpr("id as doc_id", f"repeat('w ', int(if(id < {n}, {sizes[0]}, {sizes[1]}))) as text", "'a' as source")
    drawn = defaultdict(int)
    seeds = (1, 2, 3)
    for seed in seeds:
        for r in mix_sources(docs, share=0.5, seed=seed).where("taken > 0").groupBy("size").count().collect():
            drawn[r["size"]] += r["count"]
    odds = {s: drawn[s] / (len(seeds) * n - drawn[s]) for s in sizes}
    assert odds[62] / odds[2] == pytest.approx(math.log2(64) / math.log2(4), rel=0.05)


def test_excess_is_dealt_out_again_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10, 3.0), ("b", 100, 1.0), ("c", 40, 2.0), ("d", 0, 3.0)], "source string, source_size long, weight double")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 20, "b": 125, "c": 80, "d": 0})


def test_empty_table_and_texts(spark):
    assert mix_sources(spark.createDataFrame([], EMPTY)).count() == 0
    blank = spark.createDataFrame([(1, None, "a", None), (2, " ", None, None)], EMPTY)
    assert [r.taken for r in mix_sources(blank).collect()] == [0, 0]
