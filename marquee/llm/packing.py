"""Packing documents into training sequences of fixed length by best fit.

A sequence never holds two texts of one duplicate cluster nor, where asked for,
two documents of one source.  Documents are spread over shards at random, so
that a large source or cluster is spread too, and every shard is packed on its
own: largest pieces first, each into the fullest sequence that has room for it
and holds nothing that it conflicts with.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
SHARD_ROWS = 4096


def best_fit(sizes: list[int], sources: list[int], clusters: list[int], capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) for each item, given largest first; sizes are at most ``capacity``.

    ``sources`` and ``clusters`` are small whole numbers; an item with source -1
    conflicts with no source.  Open bins are kept in order of their free room.
    The search begins at the first bin with enough room and goes on to its
    successors until the bitmaps of one allow the item.
    """
    open_: list[tuple[int, int]] = []
    source_bits: list[int] = []
    cluster_bits: list[int] = []
    placed = []
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = (1 << source if source >= 0 else 0), 1 << cluster
        at = bisect_left(open_, (size, -1))
        while at < len(open_) and (source_bits[open_[at][1]] & s or cluster_bits[open_[at][1]] & c):
            at += 1
        if at < len(open_):
            room, where = open_.pop(at)
        else:
            room, where = capacity, len(source_bits)
            source_bits.append(0)
            cluster_bits.append(0)
        source_bits[where] |= s
        cluster_bits[where] |= c
        placed.append((where, capacity - room))
        if room > size:
            insort(open_, (room - size, where))
    return placed


def _numbered(values: list) -> list[int]:
    known: dict = {}
    return [known.setdefault(v, len(known)) for v in values]


def pack_documents(docs: DataFrame, size: str, source: str | None = "source", cluster: str = "text",
                   key: str = "doc_id", capacity: int = CAPACITY, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, size, shard, bin, bin_offset.

    ``size`` names the column with a document's length, and ``start`` and
    ``size`` say which part of it the piece is.  Documents longer than
    ``capacity`` fill sequences of their own with all but their last piece.
    ``shard`` and ``bin`` name a sequence, and ``bin_offset`` is the piece's place
    in it.  ``cluster`` names a column that is equal for copies; a null cluster
    is nobody's copy, and a null source conflicts with no other.  ``source=None``
    lets a sequence hold many documents of one source.  A null size or one
    below 1 gives no piece.  Repeated rows are packed as often as they come.
    """
    rows = docs.select(
        F.col(key).alias("doc_id"), F.col(size).cast("long").alias("size"),
        (F.col(source) if source else F.lit(None)).cast("string").alias("source"),
        F.xxhash64(cluster).alias("cluster"), F.col(cluster).isNull().alias("alone"),
        F.monotonically_increasing_id().alias("row")).where("size > 0")
    shards = max(1, -(-docs.count() // shard_rows))
    # The row's place, not only its key, is hashed: a document repeated very often must not fill one shard.
    sharded = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id", "row"), F.lit(shards)))

    def packed(group: pa.Table) -> pa.Table:
        found = group.sort_by([("doc_id", "ascending"), ("row", "ascending")]).to_pydict()
        clusters = _numbered([("row", r) if a else c for r, a, c in zip(found["row"], found["alone"], found["cluster"])])
        names = _numbered([s for s in found["source"] if s is not None])
        numbers = iter(names)
        sources = [-1 if s is None else next(numbers) for s in found["source"]]
        out, last = [], []
        for i, total in enumerate(found["size"]):
            pieces = (total - 1) // capacity
            out += [(found["doc_id"][i], p, p * capacity, capacity, -1, 0) for p in range(pieces)]
            last.append((total - pieces * capacity, i, pieces))
        last.sort(key=lambda x: (-x[0], x[1]))
        bins = best_fit([x[0] for x in last], [sources[x[1]] for x in last], [clusters[x[1]] for x in last], capacity)
        used = 1 + max((b for b, _ in bins), default=-1)
        out = [(*x[:4], used + n, 0) for n, x in enumerate(out)]
        out += [(found["doc_id"][i], p, p * capacity, n, *where) for (n, i, p), where in zip(last, bins)]
        shard = group["shard"][0].as_py()
        columns = list(zip(*out))
        return pa.table({
            "doc_id": pa.array(columns[0], group.schema.field("doc_id").type), "piece": pa.array(columns[1], pa.int32()),
            "start": pa.array(columns[2], pa.int64()), "size": pa.array(columns[3], pa.int32()),
            "shard": pa.array([shard] * len(out), pa.int64()), "bin": pa.array(columns[4], pa.int32()),
            "bin_offset": pa.array(columns[5], pa.int32())})

    kind = dict(rows.dtypes)["doc_id"]
    return sharded.groupBy("shard").applyInArrow(
        packed, f"doc_id {kind}, piece int, start long, size int, shard long, bin int, bin_offset int")
