"""The conversation trie against a plain one, over made-up turns."""

import hashlib
import random
from collections import defaultdict

import pytest

from starweave.llm import conversation_trie as trie


def plain(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    children = defaultdict(list)
    for k in members:
        if k:
            children[k[:-1]].append(k)
    out, leaves, saved = {}, {}, {}
    for k in sorted(members, key=len, reverse=True):
        leaves[k] = sum(leaves[x] for x in children[k]) or 1
        saved[k] = sum(saved[x] for x in children[k]) + ((len(members[k]) - 1) * len(k[-1][1]) if k else 0)
        ends = ",".join(str(c) for c in sorted(members[k]) if len(conversations[c]) == len(k))
        out[min(members[k]), len(k)] = (min(members[k[:-1]]) if k else None, len(members[k]), len(children[k]), leaves[k], saved[k],
                                        hashlib.sha256(ends.encode()).hexdigest())
    return out


@pytest.mark.parametrize("stretch,block", [(2, 3), (4096, 8)])
def test_equals_a_plain_trie(spark, monkeypatch, stretch, block):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "BLOCK", block)
    r = random.Random(5)
    made = {}
    for c in range(1, 90):
        base = made.get(r.randrange(1, c), []) if c > 1 else []
        made[c * 3 - 40] = base[:r.randrange(len(base) + 1)] + [(r.choice(["user", "assistant", ""]), r.choice(["hi", "héé", "", "a:b"])) for _ in range(r.randrange(12))]
        made[c] = made.get(c, made[c * 3 - 40])
    rows = [(c, i + 1, *t) for c, turns in made.items() for i, t in enumerate(turns)]
    r.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, at int, role string, text string").repartition(5)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {(x.conv_id, x.depth): (x.parent_conv_id, x.n_convs, x.n_children, x.n_leaves, x.saved_tokens, x.ends_sha256) for x in trie.summary(turns, ids).collect()}
    assert got == plain(made)


def test_turns_are_numbered_with_nulls_and_repeats(spark):
    rows = [(1, 5, "user", "b", "x"), (1, None, None, None, "x"), (1, 5, "user", "a", "y"), (1, 5, "user", "a", "y"), (None, 0, "user", "lost", "z"), (2, 9, "user", "c", None)]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, at string").repartition(4)
    found = sorted(tuple(r) for r in trie.numbered_turns(turns).collect())
    assert found == [(1, 1, "", ""), (1, 2, "user", "a"), (1, 3, "user", "a"), (1, 4, "user", "b"), (2, 1, "user", "c")]


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert trie.summary(trie.numbered_turns(none)).collect() == []
