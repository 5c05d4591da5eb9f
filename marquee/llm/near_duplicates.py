"""Near-duplicate documents: SetSketch registers, banding, likelihood estimates and exact checks.

A document's set holds its distinct runs of five lower-cased words.  Documents
are linked when their sets' intersection has at least 75% of the size of their
union, and a component is whatever links connect.

1. Every document gets a sketch: for each of 128 hash functions the smallest
   exponential value over its set, stored as its whole logarithm to base
   ``exp(STEP)`` in two bytes.  Sketches of two sets merge into that of their
   union with an element-wise maximum.
2. Documents with equal sets form one class, and only its smallest doc_id goes on.
3. Documents that agree on the four registers of any of 32 bands meet in a
   bucket.  A pair at 75% is missed by all bands with a probability of 5e-6.
   Unrelated sets agree on a register with a probability of STEP / 4, so
   buckets don't fill up with chance meetings as the corpus grows.
4. Within a bucket the similarity of a pair is estimated jointly from the
   registers that are equal, larger and smaller and from the set sizes, by
   maximum likelihood.  Only sketches are sent for this.  Likely links connect
   documents to families.
5. Within a family, pairs that may reach the limit are confirmed on their full
   sets.  Only links that join two parts of a family leave the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.components import connected
from marquee.llm.store import stored
from marquee.llm.words import Words, mix, text_slices

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4
STEP = 0.001
# Shingles of a family's documents that one task compares with as many others.
BLOCK_SHINGLES = 2_000_000
# The same for sketches, by the number of documents.
BLOCK_DOCUMENTS = 4096
# An estimate has a standard error of about 0.04; pairs estimated below this are not similar.
LEAST_ESTIMATE = 0.58

_FACTORS = np.random.default_rng(77).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; all words as one shingle if there are fewer than five."""
    words = Words(data, offsets, lower=True)
    hashes, whole = words.windows(SHINGLE_WORDS)
    counts, sets = words.counts(), []
    short = {n: words.windows(n)[0] for n in range(1, SHINGLE_WORDS) if (counts == n).any()}
    for first, n in zip(words.first[:-1].tolist(), counts.tolist()):
        if n >= SHINGLE_WORDS:
            values = np.sort(hashes[first:first + n - SHINGLE_WORDS + 1])
            sets.append(values[np.concatenate(([True], values[1:] != values[:-1]))])
        else:
            sets.append(short[n][first:first + 1] if n else hashes[:0])
    return sets


def set_registers(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each non-empty set, one row of bytes each."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    values = np.concatenate(sets)
    least = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    scratch = np.empty_like(values)
    for i, factor in enumerate(_FACTORS):
        np.multiply(values, factor, out=scratch)
        least[:, i] = np.minimum.reduceat(scratch, starts)
    smallest = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64)
    return np.clip((3 - np.log(np.maximum(smallest, 1e-300))) / STEP, 0, 65535).astype("<u2")


_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in text_slices(batch.column(1)):
            sets = shingle_sets(data, offsets)
            filled = [s for s in sets if len(s)]
            registers = iter(set_registers(filled) if filled else ())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, last - first),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64)),
                pa.array(np.array([np.bitwise_xor.reduce(mix(s)) for s in sets], dtype=np.uint64).view(np.int64)),
                pa.array([next(registers).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], names=["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def likely_similarity(larger: np.ndarray, smaller: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Jaccard similarities of highest likelihood, given the registers of a that are larger and smaller
    than b's and both set sizes.

    With shares a and b of the summed sizes and similarity j, a register of a is larger with probability
    a - b * j, smaller with b - a * j, and equal with j; equal registers by chance are too rare at this STEP to
    count.  The likelihood's derivative is zero where a quadratic equation in j is.
    """
    a, b = n_a / (n_a + n_b), n_b / (n_a + n_b)
    equal = REGISTERS - larger - smaller
    linear = (equal + larger) * b * b + (equal + smaller) * a * a
    square = REGISTERS * a * b
    return (linear - np.sqrt(np.maximum(linear * linear - 4 * square * equal * a * b, 0))) / (2 * square)


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets reach the similarity limit, counted exactly."""
    if len(a) > len(b):
        a, b = b, a
    if 100 * len(a) < SIMILAR_PERCENT * len(b):
        return False
    at = np.searchsorted(b, a)
    common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
    return 100 * common >= SIMILAR_PERCENT * (len(a) + len(b) - common)


def _joining_links(group: pa.Table, sets: list[np.ndarray] | None) -> pa.Table:
    """Links within one group that join documents which other links of the group do not join yet.

    With ``sets`` a link is confirmed on them, without it the estimate alone decides.
    """
    ids, blocks, n = (group[c].to_numpy() for c in ("doc_id", "block", "n_shingles"))
    registers = np.frombuffer(b"".join(group["registers"].to_pylist()), "<u2").reshape(-1, REGISTERS)
    part, links = np.arange(len(ids)), []
    two_blocks = blocks.min() != blocks.max()
    for i in range(1, len(ids)):
        open_ = (part[:i] != part[i]) & (100 * np.minimum(n[:i], n[i]) >= SIMILAR_PERCENT * np.maximum(n[:i], n[i]))
        if two_blocks:
            open_ &= blocks[:i] != blocks[i]
        others = np.flatnonzero(open_)
        # An estimate worth a look needs more than half of the registers to be equal.
        others = others[2 * (registers[others] == registers[i]).sum(1) >= REGISTERS]
        if not len(others):
            continue
        theirs = registers[others]
        larger, smaller = (theirs > registers[i]).sum(1), (theirs < registers[i]).sum(1)
        guess = likely_similarity(larger, smaller, n[others], np.full(len(others), n[i]))
        for k in np.argsort(-guess, kind="stable"):
            if guess[k] < LEAST_ESTIMATE:
                break
            j = others[k]
            if part[j] != part[i] and (sets is None or similar(sets[i], sets[j])):
                part[part == part[j]] = part[i]
                links.append((ids[i], ids[j]))
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})


def _likely_links(group: pa.Table) -> pa.Table:
    return _joining_links(group.combine_chunks(), None)


def _confirmed_links(group: pa.Table) -> pa.Table:
    group = group.combine_chunks()
    sets = [s for _, _, data, offsets in text_slices(group["text"]) for s in shingle_sets(data, offsets)]
    return _joining_links(group, sets)


def _buckets(classes: DataFrame) -> DataFrame:
    """(doc_id, family) for the documents of each bucket; buckets of the same documents count once."""
    width = 2 * BAND_REGISTERS
    band = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
        lambda i: F.xxhash64(i, F.substring("registers", i * width + 1, F.lit(width)))))
    bands = classes.select("doc_id", band.alias("family"))
    members = [F.count("*").alias("n"), F.min("doc_id").alias("low"), F.bit_xor(F.xxhash64("doc_id")).alias("all")]
    shared = bands.groupBy("family").agg(*members).where("n > 1").groupBy("n", "low", "all").agg(
        F.min("family").alias("family"))
    return bands.join(shared.select("family"), "family")


def _placed(families: DataFrame, classes: DataFrame, weight: Column, block_weight: int) -> DataFrame:
    """The families' documents, once for each pair of blocks in which they are compared."""
    members = families.join(classes.select("doc_id", "n_shingles", "registers"), "doc_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum(weight) / block_weight).alias("blocks"))
    return members.join(blocks, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "doc_id", "n_shingles", "registers", "family", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    ``component_id`` is the smallest key that links reach from the document,
    itself included; ``kept`` marks the one document of each component that
    has this key.  Keys are unique whole numbers.  A null or blank text has no
    shingles and is linked with nothing, not even another blank one.  Other
    columns are ignored; an empty table gives no rows.

    A family that exceeds ``block_shingles`` is split into blocks and every
    pair of blocks is compared in a task of its own, so no link is lost and no
    task holds more than two blocks.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = stored(texts.mapInArrow(_sketches, _SKETCH), "sketches")
    equal = ["n_shingles", "set_a", "set_b"]
    classes = stored(sketches.where("n_shingles > 0").groupBy(*equal).agg(
        F.min(F.struct("doc_id", "registers")).alias("one")).select(*equal, "one.*"), "text_classes")
    buckets = stored(_buckets(classes), "buckets")

    group = ["family", "low", "high"]
    likely = _placed(buckets, classes, F.lit(1), BLOCK_DOCUMENTS).groupBy(*group).applyInArrow(_likely_links, "a long, b long")
    families = stored(connected(likely).withColumnsRenamed({"node": "doc_id", "component": "family"}), "families")

    placed = _placed(families, classes, F.col("n_shingles"), block_shingles)
    links = texts.join(placed.hint("shuffle_hash"), "doc_id").groupBy(*group).applyInArrow(_confirmed_links, "a long, b long")
    found = connected(links).withColumnRenamed("node", "first_id")

    first = classes.select(*equal, F.col("doc_id").alias("first_id")).join(found, "first_id", "left").select(
        *equal, F.coalesce("component", "first_id").alias("component"))
    named = sketches.drop("registers").join(first, equal, "left")
    component = F.coalesce("component", "doc_id")
    return named.select("doc_id", "n_shingles", component.alias("component_id"),
                        (component == F.col("doc_id")).alias("kept"))
