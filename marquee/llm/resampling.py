"""Importance resampling: draw the documents whose words look most like a target collection.

Every word falls into one of a fixed number of buckets by its CRC-32.  What a
bucket speaks for the target is the log ratio of its frequencies there and in
the documents; a document's weight is the mean over its words.  Adding a
seeded Gumbel noise to each weight and taking the highest sums draws without
replacement, in proportion to the weights.

The documents are read twice, once to count buckets and once to weigh.  Only
the bucket counts, a table of fixed size, pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.checksums import span_checksums
from marquee.llm.store import stored
from marquee.llm.words import SLICE_BYTES, text_slices

BUCKETS = 10_000
PERCENT = 10
LEAST_WORDS = 20
SEED = 2024

#: Lower-case form of each byte, and the bytes of words: digits, letters and all of other scripts.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_IN_WORD = np.zeros(256, dtype=bool)
_IN_WORD[[*range(ord("0"), ord("9") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1),
          *range(0x80, 0x100)]] = True


def _cuts(data: np.ndarray, size: int) -> list[int]:
    """Where to cut a text so that its pieces hold about ``size`` bytes and no word is cut."""
    cuts = [0]
    while len(data) - cuts[-1] > size:
        at = cuts[-1] + size
        while at < len(data):
            ahead = ~_IN_WORD[data[at:at + size]]
            if ahead.any():
                at += int(np.argmax(ahead))
                break
            at += len(ahead)
        cuts.append(at)
    return cuts if cuts[-1] == len(data) else [*cuts, len(data)]


def _word_buckets(texts: pa.Array, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row of a slice, the buckets of its words in order, and each row's first word (with an end)."""
    for row, _, whole, offsets in text_slices(texts):
        # Only a text that fills a slice alone can need more than one piece.
        cuts = _cuts(whole, SLICE_BYTES) if len(offsets) == 2 else [0, len(whole)]
        for low, high in zip(cuts, cuts[1:]):
            data = _LOWER[whole[low:high]]
            bounds = offsets if len(offsets) > 2 else np.array([0, high - low])
            inside = np.concatenate(([False], _IN_WORD[data], [False]))
            change = inside[1:] != inside[:-1]
            opens, closes = change & inside[1:], change & inside[:-1]
            # Where one text ends on a word and the next starts with one, both edges are there.
            touch = bounds[1:-1][inside[bounds[1:-1]] & inside[bounds[1:-1] + 1]]
            opens[touch] = closes[touch] = True
            start, end = np.flatnonzero(opens), np.flatnonzero(closes)
            found = span_checksums(data, start, end) % np.uint32(buckets) if len(start) else np.zeros(0, np.uint32)
            yield row, found, np.searchsorted(start, bounds)


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of a text column fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, found, _ in _word_buckets(batch.column(0), buckets):
                total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    rows = texts.select(text).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, dtype=np.int64)
    counts[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which each bucket speaks for the target: the log ratio of its smoothed frequencies, floored."""
    buckets = float(len(source))
    ratio = (target + 1.0) * (source.sum() + buckets) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray, key: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_features (words) and weight, the floored mean gain of a document's words (0 without words)."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
            for row, found, first in _word_buckets(batch.column(1), len(gains)):
                total = np.concatenate(([0], np.cumsum(gains[found])))
                rows = slice(row, row + len(first) - 1)
                words[rows] += np.diff(first)
                sums[rows] += np.diff(total[first])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), pa.array(sums // np.maximum(words, 1))],
                                             names=["doc_id", "n_features", "weight"])

    return docs.select(F.col(key).cast("long").alias("doc_id"), text).mapInArrow(
        weigh, "doc_id long, n_features long, weight long")


def gumbel_noise(key: str, seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on the seed and the key alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def ranked_draw(scored: DataFrame, may_draw: Column, percent: int) -> DataFrame:
    """``scored`` (doc_id, score, ...) with the rank of the ``percent`` highest scores among rows that may be drawn.

    Ranks start at 1, ties go to the smaller doc_id, and rows not drawn have a
    null rank.  Scores are whole numbers in a narrow range, so a histogram of
    them tells where each score's ranks begin; only drawn rows are shuffled,
    by score.
    """
    counts = scored.where(may_draw).groupBy("score").agg(F.count("*").alias("n"))
    upto = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    begins = counts.select("score", (F.sum("n").over(upto) - F.col("n")).alias("higher"),
                           F.expr(f"sum(n) over () * {int(percent)} div 100").alias("drawn"))
    begins = stored(begins.where("higher < drawn"), "score_ranks")
    marked = scored.withColumn("_may", F.coalesce(may_draw, F.lit(False))).join(F.broadcast(begins), "score", "left")
    inside = F.col("_may") & F.col("higher").isNotNull()
    place = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = marked.where(inside).withColumn("_place", place).withColumn(
        "rank", F.when(F.col("_place") <= F.col("drawn"), F.col("_place")))
    others = marked.where(~inside).withColumn("rank", F.lit(None).cast("long"))
    columns = [*scored.columns, "rank"]
    return drawn.select(columns).unionByName(others.select(columns))


def resample(docs: DataFrame, target: DataFrame, key: str = "doc_id", text: str = "text", target_text: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Every document's doc_id, n_features, weight, score and rank; the rank is null unless it was drawn.

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case.  Of the documents with ``least_words`` words or more,
    ``percent`` of a hundred are drawn (rounded down).  Null and blank texts
    have no words and weight 0.  Keys are whole numbers; a null key has a null
    score and is never drawn, and rows with the same key are drawn one by one.
    Other columns are ignored; an empty table gives no rows, and an empty
    target leaves weights that favour rare words.
    """
    gains = bucket_gains(bucket_counts(docs, text, buckets), bucket_counts(target, target_text, buckets))
    weights = document_weights(docs, gains, key, text)
    scored = stored(weights.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "document_scores")
    return ranked_draw(scored, (F.col("n_features") >= least_words) & F.col("score").isNotNull(), percent)
