from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest

from archivepulse.llm import repeats
from archivepulse.llm.repeats import column_rounds, remove_repeats

from .made_rows import EMPTY, odd_documents


def by_hand(rows, length):
    least = defaultdict(lambda: float("inf"))
    order = lambda i: float("inf") if i is None else i
    data = [(order(i), (t or "").encode()) for i, t in rows]
    for i, t in data:
        for k in range(len(t) - length + 1):
            least[t[k : k + length]] = min(least[t[k : k + length]], i)
    out = []
    for (doc_id, _), (i, t) in zip(rows, data, strict=True):
        gone = bytearray(len(t))
        for k in range(len(t) - length + 1):
            if least[t[k : k + length]] < i:
                gone[k : k + length] = b"\1" * length
        runs = sum(1 for g, _ in groupby(gone) if g)
        out.append((doc_id, len(t), runs, bytes(b for b, g in zip(t, gone, strict=True) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize(("length", "crowd"), [(24, 1 << 14), (50, 1 << 14), (50, 3), (79, 1)])
def test_equals_search_over_all_strings(spark, length, crowd, monkeypatch):
    monkeypatch.setattr("archivepulse.llm.repeats.CROWD", crowd)
    monkeypatch.setattr("archivepulse.llm.repeats.GROUP_BYTES", 20_000)
    monkeypatch.setattr("archivepulse.llm.repeats.PART_BYTES", 30_000)
    docs = odd_documents(spark)
    got = [(r.doc_id, r.n_bytes, len(r.removed), bytes(r.kept)) for r in remove_repeats(docs, length).collect()]
    assert sorted(got, key=repr) == by_hand([(r.doc_id, r.text) for r in docs.collect()], length)


def test_groups_do_not_grow_with_a_common_passage():
    """The largest group of strings stays as it is when twice as many documents hold a passage."""
    passage = b"one passage of some length that every other text of this table holds, word for word"

    def largest(n):
        draw = np.random.default_rng(4)
        texts = [draw.bytes(90).hex() + (passage.decode() if k % 2 else "") + draw.bytes(90).hex() for k in range(n)]
        docs = pa.table({"part": [0] * n, "doc_id": range(n), "tag": [0] * n, "text": texts})
        lists = repeats._shared_anchors(repeats._list_anchors(50, 1)(docs))
        cuts = repeats._cut(50, n)(docs, lists)
        sizes = {}
        for group, blob in zip(cuts.column("part").to_pylist(), cuts.column("cuts").to_pylist(), strict=True):
            if group >= 0:
                sizes[group] = sizes.get(group, 0) + len(repeats._unpack(blob, repeats._CUTS)[0])
        return max(sizes.values())

    with pytest.MonkeyPatch.context() as patch:
        assert largest(2000) > 900
        patch.setattr(repeats, "CROWD", 100)
        # An anchor keeps up to 100 strings together, and few groups get much besides.
        assert all(largest(n) < 200 for n in (2000, 4000, 8000))


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], EMPTY)).count() == 0


def test_rounds_sort_suffixes_and_carry_common_prefixes():
    draw = np.random.default_rng(3)
    strings = draw.integers(97, 100, (60, 12)).astype(np.uint8)
    for column, order, common in column_rounds(lambda c: strings[:, c], 12, 60):
        suffixes = [strings[k, column:].tobytes() for k in order]
        assert suffixes == sorted(suffixes)
        for a, b, n in zip(suffixes, suffixes[1:], common[1:], strict=False):
            assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1] or a == b and n == len(a)
