"""Nearest neighbours by multi-index hashing of learned binary codes.

A rotation learned on a sample turns each vector into a code of as many bits as
it has components.  Codes are cut into substrings and each substring has its own
table of buckets.  Two codes that differ in at most r bits differ in at most
r / m bits in one of their m substrings, so looking into the buckets that close
finds every code within the radius.  What is found is ranked by the inner product
of the vectors themselves.

The queries go to the rows in blocks of bounded size; every task looks them up in
its part of the index and passes on only the best of each query.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored

SUBSTRING_BITS = 16
# Rows on which the rotation and the radius are learned.
SAMPLE_ROWS = 4096
ROTATION_STEPS = 30
# Share of the sample's neighbours that lie within the radius.
COVERED = 0.98
# Queries sent to all tasks at once, and rows of one part of the index.
QUERY_BLOCK = 65_536
INDEX_ROWS = 200_000
LEAST_PARTS = 16
_ROWS, _QUERIES = 2048, 512


@dataclass
class BinaryCodes:
    """The rotation that gives the codes, and the Hamming radius to search."""

    centre: np.ndarray
    rotation: np.ndarray
    radius: int

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """Codes as rows of 16-bit substrings."""
        bits = (_unit(vectors) - self.centre) @ self.rotation > 0
        wide = -(-bits.shape[1] // SUBSTRING_BITS) * SUBSTRING_BITS
        padded = np.zeros((len(bits), wide), dtype=bool)
        padded[:, :bits.shape[1]] = bits
        return np.packbits(padded, axis=1).view(np.uint16)


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    scaled = vectors / largest
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def learn_codes(sample: np.ndarray, k: int, seed: int = 3) -> BinaryCodes:
    """Rotate centred directions so that their signs lose least, and measure how far neighbours' codes lie apart."""
    unit = _unit(sample)
    centre = unit.mean(axis=0)
    centred, size = unit - centre, sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]
    for _ in range(ROTATION_STEPS):
        u, _, v = np.linalg.svd(np.sign(centred @ rotation).T @ centred)
        rotation = (u @ v).T
    codes = BinaryCodes(centre, rotation, size)
    if len(sample) > k + 1:
        own, asked = codes.of(sample), np.arange(min(len(sample), 512))
        scores = sample[asked] @ sample.T
        scores[asked, asked] = -np.inf
        near = np.argpartition(-scores, k, axis=1)[:, :k]
        apart = np.bitwise_count(own[asked][:, None] ^ own[near]).sum(axis=2)
        codes.radius = int(np.quantile(apart, COVERED, method="higher"))
    return codes


def _within(queries: np.ndarray, rows: np.ndarray, radius: int) -> np.ndarray:
    """Which rows' codes lie within the radius of each query's, found through the substring tables."""
    parts = rows.shape[1]
    found = np.zeros((len(queries), len(rows)), dtype=bool)
    for part in range(parts):
        buckets, bucket_of = np.unique(rows[:, part], return_inverse=True)
        found |= (np.bitwise_count(queries[:, part, None] ^ buckets) <= radius // parts)[:, bucket_of]
    apart = np.zeros(found.shape, dtype=np.uint16)
    for part in range(parts):
        apart += np.bitwise_count(queries[:, part, None] ^ rows[:, part])
    return found & (apart <= radius)


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, query_codes: np.ndarray, ids: np.ndarray,
                  vectors: np.ndarray, codes: np.ndarray, radius: int, k: int, least: np.ndarray) -> tuple[np.ndarray, ...]:
    """(query position, row id, score) of each query's ``k`` best rows in a block that reach its ``least`` score.

    A query with fewer than ``k`` rows within the radius is compared with the whole block.
    """
    scores = queries @ vectors.T
    inside = _within(query_codes, codes, radius)
    own = query_ids[:, None] == ids
    inside |= ((inside & ~own).sum(axis=1) < k)[:, None] & ~np.isfinite(least)[:, None]
    scores[~inside | own] = -np.inf
    # A little below the k-th score, as sums in another order differ in their last digits.
    bound = least if len(ids) <= k else np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
    slack = 1e-9 * np.maximum(1, np.abs(np.where(np.isfinite(bound), bound, 0)))
    q, row = np.nonzero((scores >= (bound - slack)[:, None]) & np.isfinite(scores))
    return q, ids[row], np.einsum("ij,ij->i", queries[q], vectors[row])


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries, best first, ties to the smaller id."""
    order = np.lexsort((ids, -scores, query))
    sorted_ = query[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_, sorted_)
    return order[rank < k]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _usable(vector: str) -> Column:
    """Neither null nor zero, and all components finite numbers."""
    x = F.col(vector)
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return x.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(x, lambda v: v != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            query_block: int = QUERY_BLOCK, index_rows: int = INDEX_ROWS) -> DataFrame:
    """One row per query and neighbour: query_id, rank, vec_id, score.

    ``is_query`` marks the rows to search for; candidates are all rows but the
    query's own.  Neighbours are ranked by inner product, ties by the smaller
    key; a query with fewer than ``k`` candidates gets them all.  Vectors that are
    null or zero, hold null or non-finite components or differ in length from
    most vectors take no part, nor do null keys.  Keys are unique whole numbers.
    Other columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(vector).alias("vector"),
                          is_query.alias("asked")).where(_usable("vector") & F.col("vec_id").isNotNull())
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(
        F.count("*").alias("n"), F.count_if("asked").alias("asked")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == lengths["length"])
    # Of equal vectors only the k + 1 smallest keys can be among a query's k best.
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    parts = max(LEAST_PARTS, -(-lengths["n"] // index_rows))
    index = stored(rows.select("vec_id", "vector", place.alias("place")).where(F.col("place") <= k + 1).drop(
        "place").repartition(parts, "vec_id"), "vector_index")
    sample = index.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS).toArrow().combine_chunks()
    codes = learn_codes(_matrix(sample["vector"].combine_chunks()), k)

    def searched(block: DataFrame) -> DataFrame:
        table = block.select("vec_id", "vector").toArrow()
        shared = spark.sparkContext.broadcast((table["vec_id"].to_numpy(), _matrix(table["vector"].combine_chunks()).astype(np.float32)
                                               if dict(rows.dtypes)["vector"] == "array<float>" else _matrix(table["vector"].combine_chunks())))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            query_ids, queries = shared.value
            best: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
                                                  for _ in range(0, len(query_ids), _QUERIES)]
            least = np.full(len(query_ids), -np.inf)
            query_codes = np.concatenate([codes.of(queries[at:at + _ROWS].astype(np.float64))
                                          for at in range(0, len(queries), _ROWS)])
            for batch in batches:
                for first in range(0, batch.num_rows, _ROWS):
                    part = batch.slice(first, _ROWS)
                    ids, matrix = part.column(0).to_numpy(), _matrix(part.column(1))
                    own = codes.of(matrix)
                    for n, at in enumerate(range(0, len(query_ids), _QUERIES)):
                        some = slice(at, at + _QUERIES)
                        found = best_of_block(query_ids[some], queries[some].astype(np.float64), query_codes[some],
                                              ids, matrix, own, codes.radius, k, least[some])
                        merged = [np.concatenate(x) for x in zip(best[n], found)]
                        chosen = _best(*merged, k)
                        best[n] = q, _, score = tuple(x[chosen] for x in merged)
                        last = np.flatnonzero(np.bincount(q, minlength=1) == k)
                        least[at + last] = score[np.searchsorted(q, last, side="right") - 1]
            for n, (q, ids, score) in enumerate(best):
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[q + n * _QUERIES]), pa.array(ids), pa.array(score)],
                                                 names=["query_id", "vec_id", "score"])

        return index.mapInArrow(search, "query_id long, vec_id long, score double")

    blocks = max(1, -(-lengths["asked"] // query_block))
    asked = rows.where("asked").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    if not lengths["asked"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    found = reduce(DataFrame.unionByName, [searched(asked.where(F.col("block") == b)) for b in range(blocks)])
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
