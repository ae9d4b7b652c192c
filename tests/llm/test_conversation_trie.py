import hashlib
import random

import numpy as np
import pytest

from archivepulse.llm import conversation_trie
from archivepulse.llm.conversation_trie import Parentheses, conversation_prefixes
from archivepulse.llm.conversation_trie import conversation_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_force(conversations):
    """Every node's figures from sets of members; ``conversations`` maps ids to (role, text) turns."""
    members, children = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], set()).add(c)
            children.setdefault(turns[:d], set())
            if d:
                children[turns[: d - 1]].add(turns[:d])
    found = []
    for node, ids in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(ids) if conversations[c] == node)
        found.append((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), len(children[node]),
            sum(not children[n] for n in below),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


def made_turns(seed, n):
    """Made-up chats over few phrases, so that many are equal or begin alike; some have no turns."""
    draw = random.Random(seed)
    phrases = ["", "hé", "ok then", "why?", "🎉 yes"]
    found = {}
    for c in range(n):
        length = draw.choice([0, 1, 1, 2, 3, 5, 9])
        found[c * 7 % 1009] = tuple((draw.choice(["user", "bot", ""]), draw.choice(phrases)) for _ in range(length))
        if c % 3 == 0:  # a third of all conversations are alike
            found[c * 7 % 1009] = (("user", "hé"), ("bot", "why?"))
    return found


@pytest.mark.parametrize("shard_bits", [14, 3, 0])
def test_nodes_equal_brute_force(spark, monkeypatch, shard_bits):
    monkeypatch.setattr(conversation_trie, "SHARD_BITS", shard_bits)
    made = made_turns(shard_bits, 250)
    # One turn has no number and comes first; empty strings may be null.
    rows = [(c, d if d else None, r or None, t or None, "x") for c, turns in made.items() for d, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "of no conversation", "x")], SCHEMA)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    assert sorted(map(tuple, trie(turns, everyone).collect()), key=repr) == sorted(brute_force(made), key=repr)


def test_long_conversations_and_equal_turn_numbers(spark):
    made = {c: tuple(("user", str(d % 7)) for d in range(2000 + c)) for c in range(3)}
    rows = [(c, d, r, t, "x") for c, turns in made.items() for d, (r, t) in enumerate(turns)]
    found = trie(spark.createDataFrame([*rows, (9, 1, "a", "b", "x"), (9, 1, "a", "b", "x")], SCHEMA))
    root = found.where("depth = 0").first()
    assert (root.n_convs, root.n_children, root.n_leaves, root.saved_tokens) == (4, 2, 2, 2 * 2000 + 1)
    assert found.where("depth = 2 and n_convs = 1").first().conv_id == 9


def test_closing_parentheses():
    draw = random.Random(3)
    for n in (1, 5, 64, 3000):
        steps, open_, match, stack = [], 0, {}, []
        while len(steps) < 2 * n:
            left = 2 * n - len(steps)
            up = open_ == 0 or (open_ < left and draw.random() < 0.55)
            stack.append(len(steps)) if up else match.update({stack.pop(): len(steps)})
            steps.append(1 if up else -1)
            open_ += steps[-1]
        tree = Parentheses(np.array(steps))
        opened = np.array(sorted(match))
        assert tree.close(opened).tolist() == [match[i] for i in opened.tolist()]


def test_table_and_empty_table(spark, tmp_path):
    assert trie(spark.createDataFrame([], SCHEMA)).count() == 0
    spark.createDataFrame([(4, 0, "user", "made up", "x")], SCHEMA).write.parquet(f"{tmp_path}/conversations.parquet")
    found = conversation_prefixes(spark, str(tmp_path)).orderBy("depth").collect()
    assert [(r.conv_id, r.parent_conv_id, r.n_leaves) for r in found] == [(4, None, 1), (4, 4, 1)]
