"""Near-duplicate groups against brute force over all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import near_duplicates as nd
from keyflow.llm import wordhash
from tests.llm.texts import ODD, WORD, edited, prose


def shingles(text, size=5):
    words = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, percent=75):
    sets = {i: shingles(t) for i, t in rows}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[:k]:
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(sets[i]), top(i), top(i) == i) for i in ids}


def test_groups_equal_brute_force(spark):
    rng = random.Random(3)
    texts = list(ODD) + ODD[3:6]
    for _ in range(25):
        base = prose(rng, rng.choice([5, 8, 40, 200]))
        texts += [base, base.upper(), base + " tail", *(edited(rng, base, k) for k in (1, 2, 4, 7))]
    chain = prose(rng, 120).split(" ")
    texts += [" ".join(chain[k : k + 80]) for k in range(0, 40, 4)]  # neighbours are linked, the ends aren't
    rows = [(3 * i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    monkeypatch.setattr(nd, "SKETCHES", 16)
    rng = random.Random(6)
    chain = prose(rng, 400).split(" ")
    texts = [" ".join(chain[k : k + 120]) for k in range(0, 240, 5)]
    shared = prose(rng, 100)
    texts += [f"{shared} {prose(rng, 30)}" for _ in range(30)] + [edited(rng, texts[0], 1) for _ in range(20)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_pages_of_one_template_need_no_sets():
    rng = np.random.default_rng(2)
    template = rng.integers(1, 2**62, 200, dtype=np.uint64)
    rows = nd.registers([np.concatenate((template, rng.integers(1, 2**62, 300, dtype=np.uint64))) for _ in range(300)])
    docs = [{"id": i, "component": i, "n": 500, "registers": r.tobytes()} for i, r in enumerate(rows)]
    kind = pa.list_(pa.struct([("id", pa.int64()), ("component", pa.int64()), ("n", pa.int64()), ("registers", pa.binary())]))
    sides = pa.array([docs], kind)
    batch = pa.RecordBatch.from_pydict({"band": pa.array([int(nd.band_hashes(rows)[0, 0])]), "same": pa.array([True]), "docs_a": sides, "docs_b": sides})
    assert sum(len(found) for found in nd._alike(75)(iter([batch]))) == 0


def test_tables_of_the_test_data(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in nd.near_duplicates(docs).collect()} == brute_force(rows)


def test_null_ids_and_clashing_columns(spark):
    rows = [(None, "a b c d e f", "x"), (2, "a b c d e f", None), (1, "a b c d e f", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = {tuple(r) for r in nd.near_duplicates(docs).collect()}
    assert found == {(None, 2, None, True), (1, 2, 1, True), (2, 2, 1, False)}
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_words_match_the_pattern():
    texts = [*ODD, "a b", "b c", "\x0bq\x0c\rr", "end"]
    found = wordhash.words(pa.array(texts))
    cut = [bytes(found.data[a:b]).decode() for a, b in zip(found.starts, found.ends)]
    assert [cut[a:b] for a, b in zip(found.firsts[:-1], found.firsts[1:])] == [WORD.findall(t or "") for t in texts]
    names = {}
    assert all(names.setdefault(h, w) == w for h, w in zip(found.hashes, cut)) and len(names) == len(set(cut))


@pytest.mark.parametrize("overlap", [0.2, 0.5, 0.75, 0.95])
def test_estimate_is_near_the_overlap(overlap):
    rng = np.random.default_rng(5)
    sets = [[], []]
    for _ in range(60):
        common = rng.integers(0, 2**63, int(700 * overlap), dtype=np.uint64)
        own = rng.integers(0, 2**63, (2, (700 - len(common)) // 2), dtype=np.uint64)
        for side in (0, 1):
            sets[side].append(np.concatenate((common, own[side])))
    a, b = nd.registers(sets[0]), nd.registers(sets[1])
    sizes = np.array([len(s) for s in sets[0]])
    guess, fits = nd.plausible(a, b, sizes, sizes, 75)
    assert abs(guess.mean() - overlap) < 0.02
    assert fits.all() == (overlap >= 0.75) and (overlap >= 0.5 or not fits.any())


def test_registers_of_a_union_are_the_larger_ones():
    a, b = np.arange(1, 400, dtype=np.uint64), np.arange(300, 900, dtype=np.uint64)
    each = nd.registers([wordhash.mix(a), wordhash.mix(b), wordhash.mix(np.union1d(a, b))])
    assert (np.maximum(each[0], each[1]) == each[2]).all()
