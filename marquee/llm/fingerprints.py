"""Quartile bucket digests of documents.

Byte triplets of a text are hashed into 256 buckets and counted.  Each bucket's
digit says in which quartile of all buckets its count lies; two more digits hold
the logarithm of the length.  Digests of edited copies stay alike, so they can
be compared without the texts.

The three bytes of a triplet stand apart.  Neighbouring letters mostly show a
text's language, whereas letters at a distance vary with what it says.  Texts too
short for that have triplets of neighbours, with empty places before and after.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.llm.words import text_slices

BUCKETS = 256
# Distances of a triplet's second and third byte from its first.
GAPS = (4, 9)
# Lengths that differ by this factor are one step apart, and how much a step costs.
LENGTH_STEP, STEP_COST, MOST_STEPS = 1.5, 1 / 32, 8

_TABLES = np.stack([np.random.default_rng(i).permutation(256) for i in (5, 6, 7)]).astype(np.uint8)
_EXTRA = np.array([0, 1, 2, 3])


def _bucket(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return _TABLES[0][first] ^ _TABLES[1][second] ^ _TABLES[2][third]


def _short_counts(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Bucket counts of texts of at most ``GAPS[1]`` bytes, one row per text."""
    place = np.arange(GAPS[1])
    padded = np.zeros((len(start), GAPS[1] + 4), dtype=np.uint8)
    inside = place < length[:, None]
    padded[:, 2:-2][inside] = data[(start[:, None] + place)[inside]]
    text, at = np.nonzero(np.arange(GAPS[1] + 2) < np.where(length > 0, length + 2, 0)[:, None])
    bucket = _bucket(padded[text, at], padded[text, at + 1], padded[text, at + 2])
    return np.bincount(text * BUCKETS + bucket, minlength=len(start) * BUCKETS).reshape(-1, BUCKETS)


def digests(texts: pa.Array) -> np.ndarray:
    """One row per text: 256 quartile digits and the length digit.  A null text is an empty one."""
    rows = []
    for first, last, data, offsets in text_slices(texts):
        n, reach = last - first, GAPS[1]
        counts = np.zeros(n * BUCKETS, dtype=np.int64)
        if len(data) > reach:
            bucket = _bucket(data[:-reach], data[GAPS[0]:len(data) - reach + GAPS[0]], data[reach:])
            owner = np.repeat(np.arange(n), np.diff(offsets))
            inside = owner[:-reach] == owner[reach:]
            counts = np.bincount((owner[:-reach] * BUCKETS + bucket)[inside], minlength=n * BUCKETS)
        counts, sizes = counts.reshape(n, BUCKETS), np.diff(offsets)
        short = np.flatnonzero(sizes <= reach)
        counts[short] = _short_counts(data, offsets[short], sizes[short])
        order = np.sort(counts, axis=1)
        digits = sum((counts > order[:, [BUCKETS * q // 4 - 1]]).astype(np.uint8) for q in (1, 2, 3))
        length = np.floor(np.log1p(sizes) / np.log(LENGTH_STEP)).astype(np.uint8)
        rows.append(np.column_stack([digits, length]))
    return np.concatenate(rows) if rows else np.zeros((0, BUCKETS + 1), np.uint8)


def as_text(digest: np.ndarray) -> list[str]:
    """Digests as hexadecimal text: two digits for the length, then two bits for each bucket."""
    bits = np.stack([digest[:, :-1] >> 1, digest[:, :-1] & 1], axis=2).reshape(len(digest), -1)
    packed = np.column_stack([digest[:, -1:], np.packbits(bits, axis=1)])
    return [row.tobytes().hex() for row in packed]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike digests are, row by row: 1 for equal ones, about 0 for unrelated texts.

    The difference is the sum of the buckets' quartile steps over the sum that
    texts with these quartiles would have by chance.  Each step between the
    lengths adds a little, up to a bound.
    """
    x, y = a[:, :-1].astype(np.int64), b[:, :-1].astype(np.int64)
    steps = np.abs(x - y).sum(1)
    share_x = (x[:, :, None] == _EXTRA).mean(1)
    share_y = (y[:, :, None] == _EXTRA).mean(1)
    chance = np.einsum("ni,nj,ij->n", share_x, share_y, np.abs(_EXTRA[:, None] - _EXTRA)) * BUCKETS
    apart = np.where(steps == 0, 0.0, steps / np.maximum(chance, 1e-9))
    apart += np.minimum(np.abs(a[:, -1].astype(np.int64) - b[:, -1]), MOST_STEPS) * STEP_COST
    return np.clip(1 - apart, 0, 1)


def edited_text(text: str, other: str) -> str:
    """``text`` with its last third replaced by the beginning of ``other``."""
    n = len(text) // 3
    return text[:len(text) - n] + other[:n]


_FIELDS = {"doc_id": pa.int64(), "n_chars": pa.int64(), "edited": pa.binary(), "fingerprint": pa.string(),
           "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64()}
_OUT = ("doc_id long, n_chars long, edited binary, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")


def _compared(ids: list[int], texts: list[str], own: np.ndarray, following: np.ndarray, others: list[str]) -> dict:
    import hashlib

    edited = [edited_text(a, b) for a, b in zip(texts, others)]
    theirs = digests(pa.array(edited, pa.string()))
    return {"doc_id": ids, "n_chars": [len(t) for t in texts],
            "edited": [hashlib.sha256(t.encode()).digest() for t in edited], "fingerprint": as_text(own),
            "edited_fingerprint": as_text(theirs), "near_edited": likeness(own, theirs), "near_next": likeness(own, following)}


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each document with the next one; the last of a partition is left open with its text."""
    place, names = TaskContext.get().partitionId(), [*_FIELDS, "place", "head", "tail"]
    held: tuple[int, str] | None = None

    def rows(found: dict, head: list[str | None], tail: list[str | None]) -> pa.RecordBatch:
        n = len(head)
        columns = [pa.array(found.get(k, [None] * n), t) for k, t in _FIELDS.items()]
        return pa.RecordBatch.from_arrays([*columns, pa.array([place] * n, pa.int32()), pa.array(head, pa.string()),
                                           pa.array(tail, pa.string())], names=names)

    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            ids = batch.column(0).slice(at, 512).to_pylist()
            texts = [t or "" for t in batch.column(1).slice(at, 512).to_pylist()]
            if held is None and ids:
                yield rows({"doc_id": ids[:1]}, texts[:1], [None])
            elif ids:
                ids, texts = [held[0], *ids], [held[1], *texts]
            if len(ids) > 1:
                own = digests(pa.array(texts, pa.string()))
                yield rows(_compared(ids[:-1], texts[:-1], own[:-1], own[1:], texts[1:]), [None] * (len(ids) - 1), [None] * (len(ids) - 1))
            if ids:
                held = ids[-1], texts[-1]
    if held is not None:
        yield rows({"doc_id": [held[0]]}, [None], [held[1]])


def _at_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            ids, text, other = (batch.column(i).slice(at, 1).to_pylist() for i in range(3))
            own = digests(pa.array(text + other, pa.string()))
            found = _compared(ids, text, own[:1], own[1:], other)
            yield pa.RecordBatch.from_arrays([pa.array(found[k], t) for k, t in _FIELDS.items()], names=list(_FIELDS))


def fingerprint_neighbours(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's digest, and that of its text with the last third taken from the next document.

    One row per document: doc_id, n_chars, edited (the SHA-256 of the edited
    text), fingerprint, edited_fingerprint, near_edited and near_next, the
    likeness of its digest to the edited text's and to the next document's.
    The next document is the one with the next smaller key; after the smallest
    comes the largest, so a single document is next to itself.  A null text is
    an empty one.  Keys are unique whole numbers, other columns are ignored, and an
    empty table gives no rows.

    The texts are sorted once over all tasks.  Each task leaves its first and
    last text for a second, small step that joins the tasks' edges.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id")).mapInArrow(
        _in_order, f"{_OUT}, place int, head string, tail string")
    found = stored(ordered, "fingerprints")
    # Two rows for each task that had documents.
    heads = found.where("head is not null").select("place", F.col("head").alias("next_text"))
    tails = found.where("tail is not null").select("doc_id", "place", F.col("tail").alias("text"))
    turn = heads.groupBy("place").count().select("place", F.lead("place").over(Window.orderBy("place")).alias("next_place"),
                                                 F.min("place").over(Window.partitionBy(F.lit(1))).alias("first_place"))
    pairs = tails.join(turn, "place").withColumn("place", F.coalesce("next_place", "first_place")).join(heads, "place")
    edges = pairs.select("doc_id", "text", "next_text").mapInArrow(_at_edges, _OUT)
    return found.where("fingerprint is not null").drop("place", "head", "tail").unionByName(edges)
