"""Repeated lines against brute force over all pairs of lines."""

import random

from keyflow.llm.jobs import repeated_document_lines
from keyflow.llm.line_dedup import one_edit_apart, repeated_lines, without_repeated_lines
from tests.llm.texts import ODD, WORD, edited, prose


def one_edit(x, y):
    """By the plain table of edit distances."""
    row = list(range(len(y) + 1))
    for i, p in enumerate(x, 1):
        before, row[0] = row[0], i
        for j, q in enumerate(y, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (p != q))
    return row[-1] <= 1


def brute_force(rows, min_words=4, near_words=8, same=one_edit):
    seen, out = [], set()
    for doc, text in sorted((r for r in rows if r[1] is not None)):
        for number, line in enumerate(text.split("\n")):
            words = WORD.findall(line)
            if len(words) < min_words:
                continue
            for of_doc, of_line, other in sorted(seen, key=lambda s: s[2] != words):
                if words == other or min(len(words), len(other)) >= near_words and abs(len(words) - len(other)) < 2 and same(words, other):
                    out.add((doc, number, of_doc, of_line))
                    break
            seen.append((doc, number, words))
    return out


def sample(seed=1):
    rng = random.Random(seed)
    known, rows = [prose(rng, n, 50) for n in (3, 4, 7, 8, 9, 20, 60) for _ in range(4)], []
    for i in range(60):
        lines = []
        for _ in range(rng.randrange(1, 6)):
            line = rng.choice(known)
            cut = line.split(" ")
            at = rng.randrange(len(cut))
            lines.append(rng.choice([line, " " + line.replace(" ", "  ") + "\r", edited(rng, line, 1), edited(rng, line, 2), " ".join(cut[:at] + cut[at + 1 :]), " ".join([*cut[:at], "more", *cut[at:]]), ""]))
        rows.append((i, "\n".join(lines)))
    return rows + [(100 + i, t) for i, t in enumerate([*ODD, "\n\n", "a b c d\n", "a a a a a a a a a a", "a a a a a a a a a"])]


def test_repeated_lines_equal_brute_force(spark):
    rows = sample()
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").repartition(7))
    assert {tuple(r) for r in found.collect()} == brute_force(rows)


def test_lines_of_the_test_data(spark, small_root):
    docs = spark.read.parquet(f"{small_root}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    assert {tuple(r) for r in repeated_lines(docs).collect()} == brute_force(rows, same=one_edit_apart)


def test_short_lines_are_reported(spark, tmp_path):
    rows = [*sample(3), (200, "Yes.\nall rights reserved"), (201, "all rights reserved\nNo.\nYes.")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {tuple(r) for r in repeated_document_lines(spark, str(tmp_path)).collect()}
    assert found == brute_force(rows, min_words=1) and {(201, 0, 200, 1), (201, 2, 200, 0)} < found


def test_texts_without_repeated_lines(spark):
    rows = [(i, t, "x") for i, t in [*sample(2), (None, "a b c d e"), (500, None)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, line string")
    gone = {r[:2] for r in brute_force([r[:2] for r in rows if r[0] is not None])}
    expected = set()
    for doc, text, x in rows:
        kept = None if text is None else "\n".join(l for k, l in enumerate(text.split("\n")) if (doc, k) not in gone)
        if kept == text or WORD.search(kept):
            expected.add((doc, kept, x))
    out = without_repeated_lines(docs)
    assert out.columns == docs.columns and {tuple(r) for r in out.collect()} == expected
    assert without_repeated_lines(docs.limit(0)).count() == 0


def test_one_edit_apart():
    rng = random.Random(4)
    for _ in range(3000):
        x, y = ([rng.choice("ab") for _ in range(rng.randrange(6))] for _ in range(2))
        assert one_edit_apart(x, y) == one_edit(x, y)
