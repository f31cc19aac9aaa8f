"""Benchmark passages against brute force over all alignments."""

import itertools
import random

from keyflow.llm.decontamination import CHANGED, MASKS, PASSAGE, benchmark_passages
from tests.llm.texts import ODD, WORD, edited, prose


def brute_force(docs, items, shortest=1):
    out = {}
    for (d, text), (i, item) in itertools.product(docs, items):
        a, b = WORD.findall((text or "").lower()), WORD.findall((item or "").lower())
        size = min(PASSAGE, len(b))
        if d is None or i is None or size < shortest:
            continue
        for shift in range(size - len(b), len(a) - size + 1):
            same = [0 <= k + shift < len(a) and a[k + shift] == b[k] for k in range(len(b))]
            most = max(sum(same[k : k + size]) for k in range(len(b) - size + 1))
            if most >= (PASSAGE - CHANGED if len(b) >= PASSAGE else size):
                out[d, i] = max(most, out.get((d, i), 0))
    return {(*key, n) for key, n in out.items()}


def test_masks_leave_room_for_every_change():
    for changed in itertools.combinations(range(PASSAGE), CHANGED):
        assert any(all(k + start not in changed for k in mask) for mask in MASKS for start in range(PASSAGE - mask[-1]))


def test_passages_equal_brute_force(spark):
    rng = random.Random(8)
    items = [(i, prose(rng, n, 400)) for i, n in enumerate([5, 9, 11, 12, 13, 14, 20, 40] * 2)] + [(90, None), (None, "x"), (91, "É " * 14)]
    docs = list(enumerate(ODD))
    for i in range(120):
        item = rng.choice(items[:16])[1]
        part = " ".join(item.split(" ")[rng.randrange(4) :])
        docs.append((100 + i, " ".join((prose(rng, rng.randrange(30), 400), edited(rng, rng.choice([item, part]), rng.randrange(5)).upper(), prose(rng, 5, 400)))))
    docs += [(None, items[7][1]), (500, items[7][1] + " " + items[7][1] + "\n" + items[6][1]), (501, "é " * 30)]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    found = benchmark_passages(table, spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_force(docs, items)
    assert benchmark_passages(table.limit(0), table.limit(0)).count() == 0


def test_short_items_occur_in_full(spark):
    rng = random.Random(9)
    items = [(i, prose(rng, 1 + i % 9, 12)) for i in range(36)] + [(40, ""), (41, "one two"), (42, "one two")]
    docs = [*enumerate(ODD), *((100 + i, prose(rng, rng.randrange(1, 60), 12).upper()) for i in range(80)), (300, "one"), (301, "two"), (302, "two one TWO"), (303, None)]
    tables = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    for shortest in (1, 5):
        assert {tuple(r) for r in benchmark_passages(*tables, shortest=shortest).collect()} == brute_force(docs, items, shortest)
