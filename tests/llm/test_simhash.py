import random

import numpy as np
import xxhash

from archivepulse.llm import simhash
from archivepulse.llm.simhash import fingerprint, near_duplicates, near_links

from .made_rows import EMPTY, odd_documents


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\x0b", " ").split()
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def reachable(prints, distance):
    """Smallest member of each value's component, by comparing everything with everything."""
    least = {p: p for p in prints}
    for p in sorted(prints):
        todo = [p] if least[p] == p else []
        while todo:
            at = todo.pop()
            near = [q for q in prints if q > p and least[q] == q and (q ^ at).bit_count() <= distance]
            least |= dict.fromkeys(near, p)
            todo += near
    return least


def test_fingerprint_is_the_majority_of_the_shingle_hashes():
    for text in ("one two three four five six", "One TWO three", "é à ü ñ é à", "", None, "a b c d " * 40):
        assert fingerprint(text) == plain_fingerprint(text)


def test_components_equal_comparison_of_all_pairs(spark):
    docs = odd_documents(spark, seed=2)
    got = sorted(near_duplicates(docs).collect(), key=repr)
    rows = [(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()]
    part = reachable({p for _, p in rows}, 4)
    first = {}
    for i, p in rows:
        if i is not None:
            first[part[p]] = min(first.get(part[p], i), i)
    assert [tuple(r) for r in got] == sorted(((i, f"{p:016x}", first.get(part[p])) for i, p in rows), key=repr)


def test_crowded_keys_keep_every_link(spark, monkeypatch):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(200)}
    for seed in (0x0123456789ABCDEF, 0):  # two dense groups
        prints |= {seed ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))) for _ in range(300)}
    table = spark.createDataFrame([(int(np.uint64(p).astype(np.int64)),) for p in prints], "fingerprint long")
    want = reachable(prints, 4)
    for block in (simhash.BLOCK, 40):
        links = [tuple(int(np.int64(x).astype(np.uint64)) for x in r) for r in near_links(table, block=block).collect()]
        assert all((a ^ b).bit_count() <= 4 for a, b in links)
        label = {p: p for p in prints}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        assert label == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], EMPTY)).count() == 0
