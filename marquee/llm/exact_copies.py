"""Exact duplicates, with very frequent texts settled before anything is shuffled.

Texts are compared by their SHA-256 digest.  A page that a third of all
documents repeat would send a third of the table to one task, so the frequent
digests are split off first:

1. every partition keeps Misra-Gries counters of its digests, and their merge
   names each digest that holds more than one in ``COUNTERS`` rows;
2. one aggregation over the rows of these digests alone finds their exact size
   and the row that stays;
3. these winners, at most ``COUNTERS`` rows, are broadcast and joined map-side;
   all other digests meet in an ordinary shuffle, where no group is large.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.store import stored

#: Counters of a Misra-Gries summary; no other digest holds more than this fraction of the rows.
COUNTERS = 1000


def cut_back(counts: Counter, counters: int) -> Counter:
    """Misra-Gries reduction: lower all counts alike until at most ``counters`` are left.

    A value counted n times among N loses less than N / counters by all the
    reductions together, whether summaries were merged before or not.
    """
    if len(counts) <= counters:
        return counts
    least = sorted(counts.values(), reverse=True)[counters]
    return Counter({value: n - least for value, n in counts.items() if n > least})


def _summaries(batches: Iterator[pa.RecordBatch], counters: int) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()
    for batch in batches:
        found = pc.value_counts(batch.column(0))
        held.update(dict(zip(found.field(0).to_pylist(), found.field(1).to_pylist())))
        held = cut_back(held, counters)
    yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.binary()), pa.array(held.values(), pa.int64())],
                                     names=["digest", "n"])


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> list[bytes]:
    """Every value of the column ``digest`` that holds more than one in ``counters`` rows, and perhaps others.

    At most ``counters`` values are returned, the most frequent ones first.
    """
    summaries = digests.select("digest").mapInArrow(lambda b: _summaries(b, counters), "digest binary, n long")
    merged = summaries.groupBy("digest").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "digest").limit(counters + 1)
    counts = Counter({bytes(digest): n for digest, n in merged.collect()})
    return [digest for digest, _ in cut_back(counts, counters).most_common()]


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and digest (SHA-256 of the text, binary).

    Documents with identical texts form a group, in which the largest key
    stays: ``keep_id`` names it and ``kept`` is true for it alone.  Nothing is
    normalised; pass a derived column to compare texts more loosely.  A null
    text equals an empty one.  Rows that repeat the staying key are all kept,
    and a null key stays only in a group without any other.  Other columns are
    ignored; an empty table gives no rows.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    digests = stored(docs.select(F.col(key).alias("doc_id"), digest.alias("digest")), "text_digests")
    found = docs.sparkSession.createDataFrame([(d,) for d in frequent_digests(digests, counters)], "digest binary")
    winners = stored(digests.join(F.broadcast(found), "digest").groupBy("digest").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "frequent_texts")
    frequent = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    others = digests.join(F.broadcast(winners), "digest", "left_anti").withColumns({
        "keep_id": F.max("doc_id").over(group), "group_size": F.count("*").over(group)})
    return frequent.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
