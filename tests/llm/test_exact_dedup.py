import hashlib
import random
import re
from collections import defaultdict

from archivepulse.llm.exact_dedup import PatriciaTrie, exact_duplicates

from .made_rows import EMPTY, odd_documents


def test_equals_grouping_by_text(spark):
    docs = odd_documents(spark, seed=3)
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    groups = defaultdict(list)
    for i, t in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", t)].append((-len(t), i is None, i))
    want = []
    for i, t in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", t)
        keep = min(groups[key])[2]
        want.append((i, keep, len(groups[key]), i == keep, hashlib.sha256(key.encode()).hexdigest()))
    assert sorted(map(tuple, exact_duplicates(docs).collect()), key=repr) == sorted(want, key=repr)


def test_trie_gives_the_same_owners_when_it_spills():
    draw = random.Random(5)
    keys = [b"common start " + bytes(draw.choices(b"ab", k=draw.randint(0, 14))) for _ in range(3000)]
    keys += [b"", b"\0", b"common", b"x" * 5000]
    want = {}
    for n, key in enumerate(keys):
        old = want.get(key, (1, -n, 0))
        want[key] = (1, max(old[1], -n), old[2] + 1)
    for most in (1 << 30, 20_000, 900):
        trie = PatriciaTrie(most)
        for n, key in enumerate(keys):
            trie.insert(key, (1, -n, 1))
        found = list(trie.items())
        assert len(found) == len(want) and dict(found) == want


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], EMPTY)).count() == 0
