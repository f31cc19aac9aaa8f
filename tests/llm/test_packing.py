"""Packing against the tokenizer's own ids and a plain search for the best cuts."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from keyflow.llm import packing as p
from tests.llm.texts import ODD, prose

TOKENIZER = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8").read()


def plain_cost(at, penalty, size):
    """The least cost of windows that end at the last place, trying all pairs of places."""
    best = [0]
    for i in range(1, len(at)):
        found = []
        for j in range(i):
            n = int(at[i] - at[j])
            if n <= size:
                free = n & (n - 1) == 0 and n > p.SHORT
                found.append(best[j] + (0 if free else size - n))
        best.append(min(found) + int(penalty[i]) + p.PER_WINDOW)
    return best


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(30):
        at = np.unique(np.concatenate(([0], rng.integers(1, 6000, 150), np.arange(0, 6001, 200))))
        penalty = rng.choice([0, 4, 32], len(at))
        costs = plain_cost(at, penalty, 512)
        for last in (True, False):
            found = p.cuts(at, penalty, 512, last)
            assert all(0 < b - a <= 512 for a, b in zip(found, found[1:]))
            places = dict(zip(at.tolist(), penalty.tolist(), strict=True))
            if not last:
                sizes = np.diff(found)
                paid = sum(places[b] + p.PER_WINDOW + (0 if n & (n - 1) == 0 and n > p.SHORT else 512 - n) for b, n in zip(found[1:], sizes.tolist(), strict=True))
                assert paid == costs[at.tolist().index(found[-1])] and found[-1] >= 6000 - 512
            else:
                assert found[-1] == 6000


def test_every_token_lies_in_one_place(spark):
    rng = random.Random(2)
    special = ["a <|endoftext|> b", " " * 1_200_000 + "x", "no end " * 30000, "S. " * 3000, "x" * 50000]
    texts = [*ODD, *special, *(prose(rng, rng.randrange(1, 900)).replace("7 ", "7. ") for _ in range(300)), "same", "same"]
    rows = [(i if i < len(texts) - 1 else i - 1, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(3)
    pieces = p.packed_sequences(docs, TOKENIZER).collect()
    expected = Tokenizer.from_str(TOKENIZER)
    by_doc, by_sequence = {}, {}
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        by_doc.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, len(ids)))
    for i, text, _ in rows:
        want = [*expected.encode(text or "", add_special_tokens=False).ids, 1]
        found = sorted(by_doc[i])
        copies = 2 if text == "same" else 1
        assert sum((ids for _, ids, _ in found), []) == want * copies
        assert {n for *_, n in found} == {len(want)}
        if copies == 1:
            assert [start for start, *_ in found] == np.cumsum([0, *(len(ids) for _, ids, _ in found)]).tolist()[:-1]
    padding = total = 0
    for found in by_sequence.values():
        found.sort()
        length = sum(n for _, n in found)
        assert [o for o, _ in found] == np.cumsum([0, *(n for _, n in found)]).tolist()[:-1]
        assert 0 < length <= 2048
        padding, total = padding + (0 if length & (length - 1) == 0 else 2048 - length), total + length
    assert padding < 0.02 * total


def test_no_texts(spark):
    assert p.packed_sequences(spark.createDataFrame([], "doc_id string, text string"), TOKENIZER).count() == 0
