"""The prefix trie against one built from dictionaries. The conversations are made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

from huddle.llm import prefix_trie

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def test_find_close_equals_a_stack():
    r = random.Random(1)
    for n in [1, 2, 30, 64, 65, 500, 9000]:
        opening, depth = [1], 1
        while len(opening) < n or depth > 1:
            up = depth == 1 or (len(opening) < n and r.random() < 0.6)
            opening.append(int(up))
            depth += 1 if up else -1
        opening.append(0)
        stack, closes = [], {}
        for i, is_open in enumerate(opening):
            if is_open:
                stack.append(i)
            else:
                closes[stack.pop()] = i
        opens = np.array(sorted(closes))
        assert prefix_trie.Parentheses(np.array(opening)).find_close(opens).tolist() == [closes[i] for i in opens.tolist()]


def by_dictionaries(rows):
    members, ends = {}, {}
    for conv_id, turns in rows:
        path = tuple((t[0] or "", t[1] or "") for t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(conv_id)
        ends.setdefault(path, []).append(conv_id)
    out = []
    for path, ids in members.items():
        below = [p for p in members if p[: len(path)] == path]
        leaves = [p for p in below if not any(q[:-1] == p and q for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        listed = ",".join(map(str, sorted(ends.get(path, []))))
        parent = min(members[path[:-1]]) if path else None
        children = sum(len(p) == len(path) + 1 for p in below)
        out.append((min(ids), len(path), parent, len(ids), children, len(leaves), saved, sha256(listed.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1 << 18, 40, 1])
def test_equals_a_trie_of_dictionaries(spark, shard):
    r = random.Random(3)
    turns = [("user", "a b"), ("user", "a  b c"), ("bot", "x\ny"), (None, None), ("", "z")]
    rows = [(r.randrange(10**6), [r.choice(turns[: r.randint(1, 5)]) for _ in range(r.randint(0, 5))]) for _ in range(300)]
    rows += [(2000 + i, [turns[0], turns[1]] * 6) for i in range(60)]  # copies that many shards share
    rows += [(1, None), (2, []), (3, [turns[2]] * 90), (-7, [turns[2]] * 70), (2, [])]
    conversations = spark.createDataFrame([(*row, "x") for row in [*rows, (None, [turns[0]])]], SCHEMA)
    got = sorted(map(tuple, prefix_trie.prefix_trie(conversations.repartition(3), shard).collect()), key=str)
    assert got == by_dictionaries(rows)


def test_no_conversations(spark):
    assert prefix_trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
