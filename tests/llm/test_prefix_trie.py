"""The trie of conversations against one built from plain tuples."""

import hashlib
import random
from collections import defaultdict

from keyflow.llm import prefix_trie as p
from tests.llm.texts import WORD

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(convs):
    members = defaultdict(list)
    for c, turns in sorted(convs.items()):
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
    out = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = {other for other in below if len(other) == len(node) + 1}
        leaves = [a for a in below if not any(len(b) > len(a) and b[: len(a)] == a for b in below)]
        saved = sum((len(members[b]) - 1) * len(WORD.findall(b[-1][1])) for b in below if b)
        ends = ",".join(str(c) for c in ids if len(convs[c]) == len(node))
        out.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def rows_of(convs):
    return [(c, i, role, text, "x") for c, turns in convs.items() for i, (role, text) in enumerate(turns)]


SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def test_equals_a_plain_trie(spark, monkeypatch):
    """Made-up chats, in shards of seven, with copies, a long one and some without turns."""
    monkeypatch.setattr(p, "SHARD", 7)
    rng = random.Random(8)
    convs = {c: tuple((rng.choice("ua"), rng.choice(["", "hi", "how are you", " a\tb "])) for _ in range(rng.randrange(0, 6))) for c in range(-5, 150)}
    convs |= {1000 + k: convs[9] for k in range(40)}
    convs[2000] = tuple(("u", f"turn {i}") for i in range(600))
    convs[2001] = convs[2000][:500]
    turns = spark.createDataFrame(rows_of(convs), SCHEMA).repartition(5)
    found = p.prefix_trie(turns, spark.createDataFrame([(c,) for c in [*convs, 3, None]], "id long"))
    assert found.columns == COLUMNS
    rows = found.collect()
    assert {tuple(r) for r in rows} == plain_trie(convs) and len(rows) == len(set(rows))


def test_order_nulls_and_no_rows(spark):
    rows = [(1, None, "u", "first", ""), (1, 0, None, None, ""), (2, 5, "", "", ""), (2, 3, "u", "first", ""), (None, 0, "u", "x", ""), (3, 1, "u1", ":", ""), (4, 1, "u", "1::", "")]
    convs = {1: (("u", "first"), ("", "")), 3: (("u1", ":"),), 4: (("u", "1::"),)}
    convs[2] = convs[1]
    assert {tuple(r) for r in p.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()} == plain_trie(convs)
    none = spark.createDataFrame([], SCHEMA)
    assert p.prefix_trie(none).count() == 0
    assert [r.n_convs for r in p.prefix_trie(none, spark.createDataFrame([(7,), (8,)], "c long")).collect()] == [2]


def test_hashes_of_many_ids(spark):
    ids = spark.range(30000).selectExpr("cast(cast(id % 2 as string) as binary) as key", "id as conv").repartition(4)
    found = {int(r.key): r.ends_sha256 for r in p.end_hashes(ids).collect()}
    for odd in (0, 1):
        assert found[odd] == hashlib.sha256(",".join(map(str, range(odd, 30000, 2))).encode()).hexdigest()
