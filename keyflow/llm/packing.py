"""Packing texts into training sequences of fixed size, in their order.

All texts of a partition form one line of tokens, which is cut into windows. Cuts
may fall where a text or a sentence ends, and inside of a very long sentence. Dynamic
programming finds the cuts with the least padding plus penalties: the cheapest
way to end a window at a place follows from the cheapest ways to end one up to a
window's size before. The least of these is kept at the front of a queue whose
costs only rise, so each place is added and dropped once.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import wordhash

# All costs are in tokens of padding.
INSIDE_TEXT, INSIDE_SENTENCE, PER_WINDOW = 4, 32, 16
# Places to cut inside a sentence: none in one of up to 256 tokens, else every 64.
LONG_SENTENCE, STEP = 256, 64
# Sequences this short, or shorter, are only made at the end of a partition.
SHORT = 128
# Tokens that are packed at once.
CHUNK = 1 << 20

# How byte-level vocabularies split a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _spelled(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The bytes of every token. Bytes without a printable Latin-1 character are spelled by those from 256 on."""
    printable = [b for b in range(256) if chr(b).isprintable() and b != 0x20]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(printable)))}
    return {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}


def encoder(tokenizer: str) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """A function from text to token ids, and which ids end a sentence.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer whose ids follow the
    order of its merges. The faster library gives the same ids; it gives up on very
    long runs of white space, which the other one then takes."""
    import tiktoken
    from tokenizers import Tokenizer

    described = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    ranks = _spelled({t: i for t, i in described["model"]["vocab"].items() if t not in special})
    fast = tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    slow = Tokenizer.from_str(tokenizer)
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode, ends


def places(ids: np.ndarray, stops: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where windows may be cut, from 0 to the last token, and the penalty of each cut.

    ``stops`` are the positions after each text's last token."""
    sentences = np.flatnonzero(ends[ids]) + 1
    at = np.unique(np.concatenate(([0], sentences, stops)))
    wide = np.flatnonzero(np.diff(at) > LONG_SENTENCE)
    inside = [np.arange(at[i] + STEP, at[i + 1], STEP) for i in wide]
    every = np.unique(np.concatenate((at, *inside)))
    penalty = np.full(len(every), INSIDE_SENTENCE)
    penalty[np.searchsorted(every, at)] = INSIDE_TEXT
    penalty[np.searchsorted(every, np.concatenate(([0], stops)))] = 0
    return every, penalty


def _tail(rest: int, size: int) -> tuple[int, list[int]]:
    """The cheapest end of the line: one padded window, or several whose sizes are powers of two."""
    powers = [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]
    split = len(powers) * (PER_WINDOW + INSIDE_SENTENCE)
    return min((split, powers), (size - rest + PER_WINDOW, [rest])) if rest else (0, [])


def cuts(at: np.ndarray, penalty: np.ndarray, size: int, last: bool) -> list[int]:
    """The chosen cuts, from 0 on. Only the ``last`` part of a line is used up to its end."""
    # Windows of these sizes need no padding either.
    exact: dict[int, list[int]] = {}
    power = size // 2
    while power > SHORT:
        from_ = np.searchsorted(at, at - power)
        for i in np.flatnonzero((at >= power) & (at[from_] == at - power)).tolist():
            exact.setdefault(i, []).append(int(from_[i]))
        power //= 2
    position, extra = at.tolist(), penalty.tolist()
    best, before = [0], [0]
    queue = deque([(0, 0, 0)])  # (cost + position, position, index), with rising costs
    for i in range(1, len(position)):
        here = position[i]
        while here - queue[0][1] > size:
            queue.popleft()
        cost, _, source = queue[0]
        cost += size - here
        for j in exact.get(i, ()):
            if best[j] < cost:
                cost, source = best[j], j
        cost += extra[i] + PER_WINDOW
        best.append(cost)
        before.append(source)
        value = cost + here
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, here, i))
    end = position[-1]
    near = range(int(np.searchsorted(at, end - size)), len(position))
    rest: list[int] = []
    if last:
        i = min(near, key=lambda j: best[j] + _tail(end - position[j], size)[0])
        rest = np.cumsum([position[i], *_tail(end - position[i], size)[1]]).tolist()[1:]
    else:
        i = min(near, key=best.__getitem__)
    chosen = []
    while i:
        chosen.append(position[i])
        i = before[i]
    return [0, *reversed(chosen), *rest]


class Line:
    """The tokens of consecutive texts that wait to be packed."""

    def __init__(self, size: int, ends: np.ndarray, first_sequence: int) -> None:
        self.size, self.ends, self.sequence = size, ends, first_sequence
        self.parts: list[np.ndarray] = []
        self.texts: list[tuple[object, int, int]] = []  # (id, position of the first token, number of tokens)
        self.length = 0

    def add(self, text_id: object, ids: np.ndarray) -> None:
        self.texts.append((text_id, self.length, len(ids)))
        self.parts.append(ids)
        self.length += len(ids)

    def pack(self, last: bool) -> dict[str, list]:
        """The pieces of all finished sequences; what is left waits for more texts."""
        ids = np.concatenate(self.parts).astype("<u4")
        first = np.array([t[1] for t in self.texts])
        stops = np.append(first[1:], self.length)
        windows = np.array(cuts(*places(ids, stops, self.ends), self.size, last))
        used = int(windows[-1])
        bounds = np.unique(np.concatenate((windows, stops[stops < used])))
        starts, lengths = bounds[:-1], np.diff(bounds)
        text = np.searchsorted(first, starts, "right") - 1
        window = np.searchsorted(windows, starts, "right") - 1
        data = ids.tobytes()
        out = {
            "id": [self.texts[k][0] for k in text.tolist()],
            "start": starts - first[text],
            "doc_tokens": np.array([t[2] for t in self.texts])[text],
            "sequence_id": self.sequence + window,
            "offset": starts - windows[window],
            "ids": [data[4 * a : 4 * (a + n)] for a, n in zip(starts.tolist(), lengths.tolist(), strict=True)],
        }
        self.sequence += len(windows) - 1
        left = int(np.searchsorted(stops, used, "right"))
        self.texts = [(t, at - used, n) for t, at, n in self.texts[left:]]
        self.parts, self.length = [ids[used:]], self.length - used
        return out


def _packed(tokenizer: str, size: int, end_id: int, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ends = encoder(tokenizer)
        line = Line(size, ends, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                part = batch.slice(lo, hi - lo)
                for text_id, text in zip(part["id"].to_pylist(), part["text"].to_pylist(), strict=True):
                    line.add(text_id, np.append(encode(text or ""), np.uint32(end_id)))
                    if line.length > CHUNK:
                        yield pa.RecordBatch.from_pydict(line.pack(last=False), schema)
        if line.length:
            yield pa.RecordBatch.from_pydict(line.pack(last=True), schema)

    return run


def packed_sequences(docs: DataFrame, tokenizer: str, size: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack the whole text of every row into sequences of at most ``size`` tokens.

    One row for each piece of a text in a sequence: its id, ``start`` (the text's
    tokens before the piece), ``doc_tokens`` (all of the text's), ``sequence_id``, ``offset`` in the
    sequence, and ``ids``: the token ids as unsigned 32-bit numbers, little-endian.
    ``end_id`` is added to each text. A sequence is meant to be padded to ``size``, a
    power of two; one whose length is a power of two stays as it is.

    Each partition is packed by itself, in the order of its rows, without a
    shuffle. Texts without characters, null ones included, are the ``end_id``
    alone. Null and repeated ids stay as they are, each row being a text of its own.
    """
    if size & (size - 1) or size <= LONG_SENTENCE:
        raise ValueError(f"the size of a sequence must be a power of two above {LONG_SENTENCE}, not {size}")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    from pyspark.sql.pandas.types import to_arrow_type

    numbers = ["start", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([("id", to_arrow_type(kind)), *((n, pa.int64()) for n in numbers), ("ids", pa.binary())])
    spark_schema = f"id {kind.simpleString()}, {', '.join(f'{n} long' for n in numbers)}, ids binary"
    return rows.mapInArrow(_packed(tokenizer, size, end_id, schema), spark_schema).withColumnRenamed("id", id_col)
