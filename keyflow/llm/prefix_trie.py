"""A trie of the turns that conversations begin with.

Conversations are indexed in shards: for every pair of position and turn a
bitmap says which of the shard's conversations have that turn there. The
members of a node are a bitmap too; cut with the bitmap of a turn at the next
position, it gives the members of a child. So a shard's part of the trie is
walked depth first, with counts of bits for sizes, and without comparing texts.

A node is known by a hash of its turns, by which the shards' parts are added up.
What a whole subtree sums up to follows from chains: each node belongs to
its smallest conversation, and the nodes of one conversation lie below each
other, down to its end. Each chain adds its sum to the nodes above it, once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.saved import saved

# Conversations of a shard: a bitmap takes 512 bytes.
SHARD = 4096

ROOT = bytes(16)
_NODES = "key binary, depth long, conv long, n_convs long, n_words long, all_words long, ends array<long>, path binary"


def shard_nodes(ids: list[int], turns: list[list[bytes]], words: list[list[int]]) -> Iterator[tuple]:
    """The nodes of some conversations, whose ids rise.

    A node's ``all_words`` are the words of its last turn and all later ones, for
    all members. The ``path`` of a conversation's last node holds the keys from the root to the
    node before, if no smaller id ends there."""
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, own in enumerate(turns):
        ended[len(own)] = ended.get(len(own), 0) | 1 << i
        for at in enumerate(own):
            postings[at] = postings.get(at, 0) | 1 << i
    rest_words = []
    for own in words:
        sums = [0]
        for n in reversed(own):
            sums.append(sums[-1] + n)
        rest_words.append(sums[::-1])
    nodes: list[list] = []
    parents: list[int] = []
    path: list[bytes] = []
    todo = [((1 << len(ids)) - 1, 0, ROOT, -1)]
    while todo:
        members, depth, key, parent = todo.pop()
        del path[depth:]
        path.append(key)
        first = (members & -members).bit_length() - 1
        ending = members & ended.get(depth, 0)
        n = members.bit_count()
        last_words = words[first][depth - 1] if depth else 0
        above = b"".join(path[:-1]) if ending >> first & 1 else None
        here = len(nodes)
        # A single member's later words are known; others add up from the children.
        own_words = rest_words[first][max(depth - 1, 0)] if n == 1 else n * last_words
        nodes.append([key, depth, ids[first], n, last_words, own_words, [], above])
        parents.append(parent if parent >= 0 and nodes[parent][3] > 1 else -1)
        while ending:
            low = ending & -ending
            nodes[here][6].append(ids[low.bit_length() - 1])
            ending ^= low
        left = members & ~ended.get(depth, 0)
        while left:
            turn = turns[(left & -left).bit_length() - 1][depth]
            child = left & postings[depth, turn]
            left ^= child
            todo.append((child, depth + 1, hashlib.md5(key + turn).digest(), here))
    for i in range(len(nodes) - 1, 0, -1):
        if parents[i] >= 0:
            nodes[parents[i]][5] += nodes[i][5]
    yield from map(tuple, nodes)


def _in_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [c.split(" ")[0] for c in _NODES.split(", ")]
    types = [pa.binary(), *[pa.int64()] * 5, pa.list_(pa.int64()), pa.binary()]
    schema = pa.schema(list(zip(names, types, strict=True)))
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD):
            rows = sorted(batch.slice(at, SHARD).to_pylist(), key=lambda r: r["conv"])
            turns = [[t["turn"] for t in r["turns"]] for r in rows]
            found = list(shard_nodes([r["conv"] for r in rows], turns, [[t["words"] for t in r["turns"]] for r in rows]))
            for lo in range(0, len(found), SHARD):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found[lo : lo + SHARD], strict=True), types, strict=True)], schema=schema)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows (key, conv) to rows (key, first, text): runs of ids, joined by commas."""
    for batch in batches:
        keys, ids = batch["key"].to_pylist(), batch["conv"].to_pylist()
        starts = [i for i in range(len(keys)) if i == 0 or keys[i] != keys[i - 1]]
        texts = [",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)], strict=True)]
        yield pa.RecordBatch.from_pydict({"key": pa.array([keys[i] for i in starts], pa.binary()), "first": [ids[i] for i in starts], "text": texts})


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each key's texts, joined by commas; the rows of a key come in order, over any number of batches."""
    key, hasher = None, None
    for batch in batches:
        keys, sums = [], []
        for k, text in zip(batch["key"].to_pylist(), batch["text"].to_pylist(), strict=True):
            if k == key:
                hasher.update(b"," + text.encode())
                continue
            if hasher:
                keys.append(key)
                sums.append(hasher.hexdigest())
            key, hasher = k, hashlib.sha256(text.encode())
        yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.binary()), "ends_sha256": pa.array(sums, pa.string())})
    if hasher:
        yield pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [hasher.hexdigest()]})


def end_hashes(ends: DataFrame) -> DataFrame:
    """For each key the SHA-256 of its ids (conv) in rising order, joined by commas.

    Ids are sorted and joined by all tasks; only the joined texts of a key meet in one, which
    reads them one by one."""
    ranges = ends.repartitionByRange("key", "conv").sortWithinPartitions("key", "conv")
    runs = ranges.mapInArrow(_joined_ids, "key binary, first long, text string")
    return runs.repartition("key").sortWithinPartitions("key", "first").mapInArrow(_hashed, "key binary, ends_sha256 string")


def digested_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each conversation (conv) with the digests and numbers of words of its turns, in order."""
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role_col, text_col))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(
        F.col(f"`{conv_col}`").cast("long").alias("conv"),
        F.struct(F.col(f"`{turn_col}`").alias("at"), digest.alias("turn"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("t"),
    )
    return rows.where("conv is not null").groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("turns"))


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``conv_id`` is its smallest member (a conversation that begins so), ``depth`` the
    number of turns, ``parent_conv_id`` the smallest member of the beginning without the last turn.
    ``n_convs`` counts members, ``n_children`` the different next turns, and ``n_leaves`` the
    nodes at or below that nothing follows. ``saved_tokens``: words that need not be stored
    again because members share them, at or below the node. ``ends_sha256``: a hash of the
    ids that end here, in rising order, joined by commas.

    Turns are ordered by ``turn_col``, null first, equal ones by their digest; a null role
    or text is empty. ``conversations`` may name further ids in its only column, which have no turns.
    Rows without an id are left out. Without any conversation there is no node. A
    conversation's digests, 20 bytes a turn, are held by one task.
    """
    convs = digested_turns(turns, conv_col, turn_col, role_col, text_col)
    if conversations is not None:
        others = conversations.select(F.col(f"`{conversations.columns[0]}`").cast("long").alias("conv")).where("conv is not null").distinct()
        convs = others.join(convs, "conv", "full_outer")
        convs = convs.select("conv", F.coalesce("turns", F.array().cast(convs.schema["turns"].dataType)).alias("turns"))
    local = saved(convs.mapInArrow(_in_shards, _NODES), "trie-shards")
    merged = local.groupBy("key").agg(
        F.min("conv").alias("conv"),
        F.max("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.max("n_words").alias("n_words"),
        F.sum("all_words").alias("all_words"),
        F.sum(F.size("ends")).alias("n_ends"),
        F.max("path").alias("path"),
    )
    # The nodes of one conversation are a chain from its top down to its end.
    chain = Window.partitionBy("conv")
    below = chain.orderBy(F.desc("depth"))
    nodes = saved(
        merged.select(
            "*",
            F.sum("n_words").over(below).alias("chain_words"),
            F.min("depth").over(chain).alias("top"),
            F.max("depth").over(chain).alias("bottom"),
            F.max((F.col("n_ends") == F.col("n_convs")).cast("long")).over(chain).alias("leaf"),
        ).withColumn("path", F.when(F.col("depth") == F.col("bottom"), F.col("path"))),
        "trie-nodes",
    )
    keys = F.transform(F.sequence(F.lit(0), F.col("top") - 1), lambda i: F.substr("path", (16 * i + 1).cast("int"), F.lit(16)))
    totals = nodes.groupBy("conv").agg(F.max("chain_words").alias("words"), F.max("leaf").alias("leaf"), F.max("path").alias("path"), F.max("top").alias("top")).where("top > 0")
    above = totals.select("conv", "words", "leaf", "top", F.posexplode(keys).alias("at", "key"))
    added = above.groupBy("key").agg(F.sum("words").alias("more_words"), F.sum("leaf").alias("more_leaves"), F.count_if(F.col("at") == F.col("top") - 1).alias("branches"))
    tops = above.where(F.col("at") == F.col("top") - 1).select("key", F.col("conv").alias("branch"))
    owners = tops.join(nodes.select("key", "conv"), "key").select(F.col("branch").alias("conv"), F.col("conv").alias("owner"))
    hashes = end_hashes(local.select("key", F.explode("ends").alias("conv")))

    def or_none(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    rows = nodes.drop("path").join(added, "key", "left").join(hashes, "key", "left").join(owners, "conv", "left")
    return rows.select(
        F.col("conv").alias("conv_id"),
        "depth",
        F.when(F.col("depth") > F.col("top"), F.col("conv")).otherwise(F.col("owner")).alias("parent_conv_id"),
        "n_convs",
        (or_none("branches") + (F.col("depth") < F.col("bottom")).cast("long")).alias("n_children"),
        (or_none("more_leaves") + F.col("leaf")).alias("n_leaves"),
        (F.col("all_words") - F.col("chain_words") - or_none("more_words")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
