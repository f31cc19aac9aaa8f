"""How many tokens a unigram tokenizer cuts each text into.

Words are cut one by one, with a mark for the space before them. The distinct
words of a batch are walked in sorted order, which is a walk through their
trie: the best cut of every prefix is computed once and kept for the words
that share it. Counts of words already met are looked up.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import wordhash

SPACE = "▁".encode()
# Counts of at most so many words are kept by a task, 16 bytes each.
KEPT_WORDS = 1 << 22


def load_pieces(path: str) -> dict[bytes, float]:
    """The pieces of a SentencePiece model with the logarithm of their probability.

    A model built by merging has ranks, which are whole numbers, instead of
    probabilities; by Zipf's law the piece of rank r has a probability in
    proportion to 1 / (r + 1)."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    if any(model.get_score(i) % 1 for i in plain):
        return {model.id_to_piece(i).encode(): model.get_score(i) for i in plain}
    total = math.log(sum(1 / (rank + 1) for rank in range(len(plain))))
    ranked = sorted(plain, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i).encode(): -math.log(rank + 1) - total for rank, i in enumerate(ranked)}


class Counter:
    """Counts the tokens in words: the cut with the highest product of probabilities.

    A byte that no piece covers is a token of its own, less likely than any piece."""

    def __init__(self, pieces: dict[bytes, float]) -> None:
        self.pieces = pieces
        self.endings = {piece[i:] for piece in pieces for i in range(len(piece))}  # to stop early
        self.byte = min(pieces.values(), default=0.0) - 10.0

    def count(self, words: list[bytes]) -> list[int]:
        """The number of tokens of each word; words in sorted order share the most work."""
        pieces, endings, out = self.pieces, self.endings, []
        best, tokens, last = [0.0], [0], b""  # of every prefix of the last word
        for word in words:
            same = len(os.path.commonprefix((word, last)))
            del best[same + 1 :], tokens[same + 1 :]
            for end in range(same + 1, len(word) + 1):
                top, number = best[end - 1] + self.byte, tokens[end - 1] + 1
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    score = pieces.get(piece)
                    if score is not None and best[start] + score > top:
                        top, number = best[start] + score, tokens[start] + 1
                    elif score is None and piece not in endings:
                        break
                best.append(top)
                tokens.append(number)
            out.append(tokens[-1])
            last = word
        return out


def _counted(pieces: dict[bytes, float]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(pieces)
        known, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                found = wordhash.words(batch["text"].slice(lo, hi - lo))
                words, first, of = np.unique(found.hashes, return_index=True, return_inverse=True)
                at = np.searchsorted(known, words)
                old = at < len(known)
                old[old] = known[at[old]] == words[old]
                each = np.zeros(len(words), np.int64)
                each[old] = counts[at[old]]
                data, new = found.data.tobytes(), np.flatnonzero(~old)
                spelled = sorted((SPACE + data[found.starts[i] : found.ends[i]], k) for k, i in zip(new, first[new], strict=True))
                each[[k for _, k in spelled]] = counter.count([word for word, _ in spelled])
                if len(known) + len(new) > KEPT_WORDS:
                    known, counts = words, each
                else:
                    known, counts = np.concatenate((known, words[new])), np.concatenate((counts, each[new]))
                    order = np.argsort(known, kind="stable")
                    known, counts = known[order], counts[order]
                sums = np.concatenate(([0], np.cumsum(each[of])))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(lo, hi - lo), pa.array(np.diff(found.firsts)), pa.array(sums[found.firsts[1:]] - sums[found.firsts[:-1]])], names=["id", "n_words", "n_tokens"]
                )

    return run


def token_counts(docs: DataFrame, pieces: dict[bytes, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of words and tokens of every row's whole text: (id, n_words, n_tokens).

    White space only separates words: each begins with the mark of one space,
    however it is set apart. Null and empty texts have none. Rows are counted
    one by one, so ids may be null or repeated."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_counted(pieces), f"id {kind}, n_words long, n_tokens long").withColumnRenamed("id", id_col)
