"""A uniform shuffle of a table into shards of exact size.

Rows fall into groups by a hash of their key.  A matrix says how many rows of
each group go to each shard.  It is drawn from the multivariate hypergeometric
distribution, as a uniform shuffle of all rows would give it, under the
condition that every shard gets its exact size.  Each group is then permuted on
its own and cut by its row of the matrix, the rows are exchanged, and each shard
is permuted again.  No step needs more than one group of rows at a time.
"""

from __future__ import annotations

import json
import random
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_ROWS = 20_000
MOST_GROUPS = 4096


def _hypergeometric(draw: random.Random, good: int, bad: int, n: int) -> int:
    """How many of ``n`` balls drawn without return are good, by inversion from the mode outwards."""
    low, high = max(0, n - bad), min(n, good)
    if low == high:
        return low
    mode = min(high, max(low, (n + 1) * (good + 1) // (good + bad + 2)))

    def up(k: int) -> float:  # probability of k + 1 over that of k
        return (good - k) * (n - k) / ((k + 1) * (bad - n + k + 1))

    # Weights relative to the mode's; beyond 1e-18 they no longer change a sum of doubles.
    above, below, w = [], [], 1.0
    for k in range(mode, high):
        w *= up(k)
        if w < 1e-18:
            break
        above.append(w)
    w = 1.0
    for k in range(mode - 1, low - 1, -1):
        w /= up(k)
        if w < 1e-18:
            break
        below.append(w)
    u = draw.random() * (1.0 + sum(above) + sum(below))
    for k, w in enumerate([1.0, *above]):
        u -= w
        if u < 0:
            return mode + k
    for k, w in enumerate(below, 1):
        u -= w
        if u < 0:
            return mode - k
    return mode


def communication_matrix(groups: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each group sends to each shard; shard sizes differ by one at most."""
    draw, total = random.Random(seed), sum(groups)
    room = [total // shards + (i < total % shards) for i in range(shards)]
    matrix = []
    for n in groups:
        rest, row = sum(room), []
        for i, size in enumerate(room):
            row.append(_hypergeometric(draw, size, rest - size, n))
            rest, n, room[i] = rest - size, n - row[-1], size - row[-1]
        matrix.append(row)
    return matrix


def _constant(values: list, kind: str) -> Column:
    """A nested list as one constant of the plan."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def shuffle_into_shards(docs: DataFrame, shards: int = 16, key: str = "doc_id", seed: int = 7) -> DataFrame:
    """The rows of ``docs`` with ``shard`` and ``slot``: a uniform shuffle into shards of equal size.

    Row counts of two shards differ by one at most, and the slots of a shard run
    from 0 without gaps.  The same rows, key and seed give the same result.
    Null keys are rows like any other.  Rows with equal keys are told apart by
    their other columns; rows equal in all columns may swap places.  The columns
    ``shard`` and ``slot`` of the input are replaced.  An empty table gives no rows.
    """
    rows = docs.drop("shard", "slot")
    whole = rows.select(F.struct("*").alias("row"), F.xxhash64(F.lit(seed), *(rows[c] for c in rows.columns)).alias("dice"),
                        F.col(key).alias("key"))
    n_rows = docs.count()
    n_groups = max(1, min(MOST_GROUPS, -(-n_rows // GROUP_ROWS)))
    group = F.pmod(F.xxhash64(F.lit(seed + 1), "dice"), F.lit(n_groups)).cast("int")
    whole = whole.withColumn("group", group)
    counts = dict(whole.groupBy("group").count().collect())
    matrix = communication_matrix([counts.get(g, 0) for g in range(n_groups)], shards, seed)
    # Where each shard's part of a permuted group ends.
    ends = [list(accumulate(row)) for row in matrix]
    place = F.row_number().over(Window.partitionBy("group").orderBy("dice", "key")) - 1
    cuts = F.element_at(_constant(ends, "array<array<bigint>>"), F.col("group") + 1)
    sent = whole.withColumn("place", place).withColumn("shard", F.size(F.filter(cuts, lambda end: end <= F.col("place"))))

    # The second permutation: cells of a shard in fixed order, and a random order within each cell.
    again = F.xxhash64(F.lit(seed + 2), "dice", "place")
    sent = sent.select("row", "shard", again.alias("dice"), "key", "group", "place")
    sent = sent.withColumn("cell", F.pmod(F.xxhash64(F.lit(seed + 3), "dice"), F.lit(n_groups)).cast("int"))
    sizes = sent.groupBy("shard", "cell").count()
    first = {}
    total = [0] * shards
    for shard, cell, n in sorted(sizes.collect()):
        first[shard, cell] = total[shard]
        total[shard] += n
    offsets = [[first.get((s, c), 0) for c in range(n_groups)] for s in range(shards)]
    base = F.element_at(F.element_at(_constant(offsets, "array<array<bigint>>"), F.col("shard") + 1), F.col("cell") + 1)
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("dice", "key", "group", "place")) - 1
    return sent.select("row.*", "shard", (base + rank).alias("slot"))
