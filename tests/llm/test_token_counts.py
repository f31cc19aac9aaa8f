"""Token counts against a cut of every word on its own."""

import os
import random

import pytest

from keyflow.llm.token_counts import SPACE, Counter, load_pieces, token_counts
from tests.llm.texts import ODD, WORD, prose


def cut(word, pieces, byte):
    """The fewest-loss cut by a plain table over all pairs of positions."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        ways = [(best[end - 1][0] + byte, best[end - 1][1] + 1)]
        ways += [(best[start][0] + pieces[word[start:end]], best[start][1] + 1) for start in range(end) if word[start:end] in pieces]
        best.append(max(ways, key=lambda way: way[0]))
    return best[-1][1]


def pieces_for_test(rng):
    parts = {SPACE, *(bytes([c]) for c in b"abcdw0123")} | {"".join(rng.choices("abcdw0123", k=rng.randrange(2, 5))).encode() for _ in range(300)}
    return {part: -rng.uniform(2, 9) for part in sorted(parts)} | {SPACE + b"w1": -1.0, "é".encode(): -3.0}


def test_counts_equal_single_cuts(spark):
    rng = random.Random(9)
    pieces = pieces_for_test(rng)
    rows = [(i, prose(rng, 50, 3000)) for i in range(50)] + [(100 + i, t) for i, t in enumerate(ODD)] + [(None, "w1 w1")]
    byte = Counter(pieces).byte
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_words int"), pieces).collect()}
    for i, text in rows:
        words = WORD.findall(text or "")
        assert found[i] == (len(words), sum(cut(SPACE + w.encode(), pieces, byte) for w in words))


def test_a_unigram_model_keeps_its_probabilities(tmp_path):
    sentencepiece = pytest.importorskip("sentencepiece")
    rng = random.Random(5)
    lines = [" ".join("".join(rng.choices(["ka", "lo", "mi", "tu", "ren"], k=rng.randrange(1, 4))) for _ in range(8)) for _ in range(400)]
    sentencepiece.SentencePieceTrainer.train(sentence_iterator=iter(lines), model_prefix=f"{tmp_path}/m", model_type="unigram", vocab_size=60, hard_vocab_limit=False, minloglevel=2)
    model = sentencepiece.SentencePieceProcessor(model_file=f"{tmp_path}/m.model")
    pieces = load_pieces(f"{tmp_path}/m.model")
    assert all(score == model.get_score(model.piece_to_id(piece.decode())) for piece, score in pieces.items())
    words = sorted({word for line in lines for word in line.split()})
    assert Counter(pieces).count([SPACE + word.encode() for word in words]) == [len(model.encode(word)) for word in words]


def test_pieces_of_a_model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("no tokenizer files")
    pieces = load_pieces(os.path.join(folder, "piece_bpe_32k.model"))
    assert len(pieces) > 30000 and all(score < 0 for score in pieces.values())
    assert Counter(pieces).count(sorted([SPACE + b"the", SPACE + b"understanding", SPACE + b"zzxqj"]))[0] == 1
