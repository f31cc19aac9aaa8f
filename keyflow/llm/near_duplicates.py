"""Near-duplicate documents: SetSketch registers, bands, joint estimate, exact check.

A document is the set of its shingles. Every shingle sends points to random
registers at exponentially distributed times; a register keeps its first time,
truncated to a whole power of ``BASE``. Registers of a union are the larger of
each pair, and two documents agree in a register about as often as their sets
overlap. Documents that agree in a whole band of registers are compared: first
by the likelihood of the overlap given all registers and both set sizes, then
on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm import wordhash
from keyflow.llm.components import connected
from keyflow.llm.saved import id_filter, passes, saved

REGISTERS = 256  # a power of two
BASE = 1.1
# First times from about 20 down to 20 / 1.1 ** 254 fit the 8-bit registers.
LATEST = 20.0
# Sets that overlap by 0.75 share one of 51 bands of 5 registers but for 1 case in a million.
BAND = 5
BANDS = REGISTERS // BAND
# Log-likelihood that an overlap may fall short of the best one: five standard deviations.
SLACK = 12.5
# Documents whose sets are compared with those of others at once, and whose registers are.
BLOCK, SKETCHES = 128, 1024


def _first_times(hashes: np.ndarray, owner: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """The earliest time of each owner's registers, infinite where none comes before its limit."""
    first = np.full(len(limits) * REGISTERS, np.inf)
    state, when, last = hashes, np.zeros(len(hashes)), limits[owner]
    while len(state):
        state = state + np.uint64(0x9E3779B97F4A7C15)
        draw = wordhash.mix(state)
        when = when - np.log(((draw >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / REGISTERS
        go = when <= last
        state, when, owner, last, draw = state[go], when[go], owner[go], last[go], draw[go]
        np.minimum.at(first, owner * REGISTERS + (draw & np.uint64(REGISTERS - 1)).astype(np.int64), when)
    return first.reshape(-1, REGISTERS)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 8-bit registers for each set; those of an empty set are 0."""
    sizes = np.array([len(s) for s in sets], np.int64)
    out = np.full((len(sets), REGISTERS), np.inf)
    todo, spare = np.flatnonzero(sizes), 2.0
    while len(todo):  # most sets fill all registers within the first limit
        hashes, owner = np.concatenate([sets[i] for i in todo]), np.repeat(np.arange(len(todo)), sizes[todo])
        out[todo] = _first_times(hashes, owner, (np.log(REGISTERS) + spare) / sizes[todo])
        todo, spare = todo[np.isinf(out[todo]).any(axis=1)], spare * 3
    return np.clip(np.floor(1 - np.log(out / LATEST) / np.log(BASE)), 0, 255).astype(np.uint8)


def band_hashes(rows: np.ndarray) -> np.ndarray:
    """The hash of each band of each row of registers."""
    parts = rows[:, : BANDS * BAND].reshape(len(rows), BANDS, BAND).astype(np.uint64)
    packed = (parts << np.arange(0, 8 * BAND, 8, dtype=np.uint64)).sum(axis=2, dtype=np.uint64)
    return wordhash.mix(packed + (np.arange(1, BANDS + 1, dtype=np.uint64) << np.uint64(8 * BAND))).view(np.int64)


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The most likely overlap of each pair, and whether ``percent`` or more is plausible.

    With the set sizes known, the numbers of registers in which one side is
    larger, or neither, determine the likelihood of every overlap."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    share = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(share, 1 - share) / np.maximum(share, 1 - share)
    overlap = most * np.linspace(0, 1, 101)[None, :]

    def ahead(x: np.ndarray) -> np.ndarray:  # how often a side with this share of its own is larger
        return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

    up, down = ahead(share - (1 - share) * overlap), ahead(1 - share - share * overlap)
    level = more * np.log(up) + less * np.log(down) + (REGISTERS - more - less) * np.log(np.maximum(1 - up - down, 1e-12))
    best = level.max(axis=1)
    near = np.where(overlap >= np.minimum(percent / 100, most) - 0.005, level, -np.inf).max(axis=1)
    return overlap[np.arange(len(a)), level.argmax(axis=1)], (near >= best - SLACK) & (100 * most[:, 0] >= percent - 1e-6)


def _batch(**columns: object) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, hi in wordhash.slices(batch["text"]):
                sets = wordhash.shingle_sets(wordhash.words(batch["text"].slice(lo, hi - lo), lower=True), size)
                with np.errstate(over="ignore"):
                    sums = [np.array([s.sum(dtype=np.uint64), wordhash.mix(s).sum(dtype=np.uint64)]).tobytes() for s in sets]
                yield _batch(
                    id=batch["id"].slice(lo, hi - lo),
                    n=pa.array([len(s) for s in sets], pa.int64()),
                    digest=pa.array(sums, pa.binary()),
                    registers=pa.array([r.tobytes() for r in registers(sets)], pa.binary()),
                )

    return run


def _rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, REGISTERS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield _batch(id=pa.array(np.repeat(batch["id"].to_numpy(), BANDS)), band=pa.array(band_hashes(_rows(batch["registers"])).ravel()))


def _estimate(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            guess, fits = plausible(_rows(batch["registers_a"]), _rows(batch["registers_b"]), batch["n_a"].to_numpy(), batch["n_b"].to_numpy(), percent)
            yield _batch(a=batch["a"], b=batch["b"], guess=pa.array(guess)).filter(pa.array(fits))

    return run


def _sets(size: int, field: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(field, batch["id"].to_numpy())))
            for lo, hi in wordhash.slices(batch["text"]):
                sets = wordhash.shingle_sets(wordhash.words(batch["text"].slice(lo, hi - lo), lower=True), size)
                yield _batch(id=batch["id"].slice(lo, hi - lo), shingles=pa.array([s.tobytes() for s in sets], pa.binary()))

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for x, y in zip(batch["shingles_a"], batch["shingles_b"], strict=True):
                x, y = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                both = np.sort(np.concatenate((x, y)))
                same = int((both[1:] == both[:-1]).sum())
                good.append(100 * same >= percent * (len(both) - same))
            yield _batch(a=batch["a"], b=batch["b"]).filter(pa.array(good, pa.bool_()))

    return run


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of one list has in common with each of the other."""
    each = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (a, b)]
    common, out = np.intersect1d(each[0][0], each[1][0]), np.zeros((len(a), len(b)), np.float32)
    for start in range(0, len(common), 1 << 14):
        part, sides = common[start : start + (1 << 14)], []
        for hashes, owner in each:
            at = np.minimum(np.searchsorted(part, hashes), len(part) - 1)
            has = part[at] == hashes
            side = np.zeros((owner[-1] + 1, len(part)), np.float32)
            side[owner[has], at[has]] = 1
            sides.append(side)
        out += sides[0] @ sides[1].T
    return out


def _meet(percent: int):
    """The pairs of components that have a link between the documents of two blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for x, y in zip(batch["docs_a"], batch["docs_b"], strict=True):
                groups, sets = [], []
                for docs in (x.values, y.values):
                    groups.append(docs.field("component").to_numpy())
                    sets.append([np.frombuffer(s.as_py(), np.uint64) for s in docs.field("shingles")])
                sizes = [np.array([len(s) for s in side]) for side in sets]
                same = overlaps(*sets)
                near = (100 * same >= percent * (sizes[0][:, None] + sizes[1][None] - same)) & (groups[0][:, None] != groups[1][None])
                i, j = np.nonzero(near)
                found.append(np.unique(np.stack((groups[0][i], groups[1][j])), axis=1))
            links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield _batch(a=pa.array(links[0]), b=pa.array(links[1]))

    return run


def _alike(percent: int):
    """The documents of two blocks of a bucket that may be near each other, by their registers.

    Up to ``BLOCK`` documents of either side form a row group with a key of its
    own. A pair that shares several buckets is only taken in its first one."""
    share = percent / 100
    # Registers agree at least as often as sets overlap; six standard deviations below that are out of reach.
    least = REGISTERS * share - 6 * np.sqrt(REGISTERS * share * (1 - share))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.zeros(0, np.int64),) * 4]
            for band, same, *blocks in zip(*(batch[c] for c in ("band", "same", "docs_a", "docs_b")), strict=True):
                ids, groups, sizes = ([docs.values.field(c).to_numpy() for docs in blocks] for c in ("id", "component", "n"))
                rows = [_rows(docs.values.field("registers")) for docs in blocks]
                bands = [band_hashes(r) for r in rows]
                for x in range(0, len(ids[0]), BLOCK):
                    for y in range(x if same.as_py() else 0, len(ids[1]), BLOCK):
                        equal = np.count_nonzero(rows[0][x : x + BLOCK, None] == rows[1][None, y : y + BLOCK], axis=2)
                        i, j = np.nonzero((equal >= least) & (groups[0][x : x + BLOCK, None] != groups[1][None, y : y + BLOCK]))
                        i, j = i + x, j + y
                        first = (bands[0][i] == bands[1][j]).argmax(axis=1)
                        here = bands[0][i, first] == band.as_py()
                        i, j = i[here], j[here]
                        if len(i):
                            fits = plausible(rows[0][i], rows[1][j], sizes[0][i], sizes[1][j], percent)[1]
                            i, j = np.unique(i[fits]), np.unique(j[fits])
                        if len(i):
                            key = wordhash.windows(np.array([band.as_py(), ids[0][i[0]], ids[1][j[0]]]).view(np.uint64), (0, 1, 2))[:1].view(np.int64)
                            side = np.repeat([0, 1], [len(i), len(j)])
                            found.append((np.repeat(key, len(side)), side, np.append(ids[0][i], ids[1][j]), np.append(groups[0][i], groups[1][j])))
            yield _batch(**{name: pa.array(np.concatenate(part)) for name, part in zip(("key", "side", "id", "component"), zip(*found, strict=True), strict=True)})

    return run


def _between(member: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of different components that a link joins.

    ``member`` has (band, id, component) for buckets that hold several
    components. Only documents of one bucket are compared. They are dealt to
    blocks of a bounded size, those of a large component to blocks of their own,
    and all blocks of a bucket meet, but for two of the same component. Blocks
    hold registers; the sets follow for documents that may have a link. No pair
    of documents becomes a row."""
    sizes = member.groupBy("band", "component").agg(F.count("*").alias("many"))
    large = F.col("many") >= SKETCHES // 2
    pools = sizes.groupBy("band").agg(F.sum(F.when(~large, F.col("many"))).alias("pool"))
    number = F.pmod(F.xxhash64("id"), F.ceil(F.when(large, F.col("many")).otherwise(F.col("pool")) / SKETCHES))
    placed = member.join(sizes, ["band", "component"]).join(pools, "band")
    placed = placed.select("band", "id", "component", F.struct(F.when(large, F.col("component")).alias("of"), number.alias("number")).alias("block"))
    docs = F.collect_list(F.struct("id", "component", "n", "registers")).alias("docs")
    blocks = saved(placed.join(sketches, "id").groupBy("band", "block").agg(docs), "blocks")
    names = blocks.select("band", "block")
    pairs = names.join(names.withColumnRenamed("block", "other"), "band").where("block <= other and not (block.of is not null and block.of <=> other.of)")
    pairs = pairs.join(blocks.withColumnRenamed("docs", "docs_a"), ["band", "block"]).join(blocks.toDF("band", "other", "docs_b"), ["band", "other"])
    pairs = pairs.select("band", (F.col("block") == F.col("other")).alias("same"), "docs_a", "docs_b")
    near = saved(pairs.mapInArrow(_alike(percent), "key long, side long, id long, component long"), "alike")
    sides = [F.collect_list(F.when(F.col("side") == k, F.struct("component", "shingles"))).alias(f"docs_{name}") for k, name in enumerate("ab")]
    return near.join(sets, "id").groupBy("key").agg(*sides).select("docs_a", "docs_b").mapInArrow(_meet(percent), "a long, b long")


def _both(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Add the columns of ``table`` for both ids of each pair."""
    for side in ("a", "b"):
        pairs = pairs.join(table.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in table.columns)), side)
    return pairs


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``shingle``-word runs overlap by ``percent`` or more.

    Returns (id, n_shingles, component_id, kept) for every row: the size of its
    set, the smallest id that its links reach, and whether that is its own.
    The case of A to Z is ignored. A text with fewer words has them all as its
    only shingle. One that is null or without words has none and no links; so
    has a row whose id is null, which is kept. Ids are expected to be unique;
    rows that repeat one count as the same document.

    Copies are joined through one of them before any search. Within a bucket
    of equal bands, each document is first compared with the bucket's smallest
    id alone; documents that share a bucket but aren't connected by then are
    compared by their registers, and by their sets if a link is likely. So a large
    group costs one comparison for each member, and no link between groups is
    passed over."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = saved(docs.mapInArrow(_sketch(shingle), "id long, n long, digest binary, registers binary"), "sketches")
    filled = sketches.where("n > 0 and id is not null")
    copies = filled.groupBy("digest", "n").agg(F.min("id").alias("first"))
    chosen = saved(filled.join(copies.select(F.col("first").alias("id")), "id", "leftsemi").select("id", "n", "registers"), "chosen")

    bands = chosen.mapInArrow(_bands, "id long, band long")
    shared = bands.groupBy("band").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    buckets = saved(bands.join(shared.select("band", "first"), "band"), "buckets")

    def likely(pairs: DataFrame) -> DataFrame:
        return _both(pairs.distinct(), chosen).mapInArrow(_estimate(percent), "a long, b long, guess double")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return _both(pairs, sets).select("a", "b", "shingles_a", "shingles_b").mapInArrow(_confirm(percent), "a long, b long")

    # Those that share no bucket need no set.
    field = id_filter(buckets.select("id"))
    sets = saved(docs.where("id is not null").mapInArrow(_sets(shingle, field), "id long, shingles binary"), "sets")

    stars = likely(buckets.where("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")))
    links = saved(confirmed(stars.groupBy("a").agg(F.max_by("b", "guess").alias("b"))), "links")
    groups = connected(links)

    member = buckets.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    split = member.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    member = saved(member.join(split.select("band"), "band"), "split")
    wider = connected(_between(member, chosen, sets, percent))

    named = sketches.select("id", "n", "digest").join(copies, ["digest", "n"], "left")
    named = named.join(groups.toDF("first", "group"), "first", "left").withColumn("group", F.coalesce("group", "first"))
    named = named.join(wider.toDF("group", "component"), "group", "left")
    component = F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.coalesce("component", "group")).otherwise(F.col("id"))
    return named.select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )
