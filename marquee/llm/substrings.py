"""Removal of word sequences that an earlier document already holds.

The operator looks for windows of 13 words level by level.  It starts with
windows of seven words; only those that occur in two documents are extended to
twice that length, which with one shared word is 13.  Longer levels would find
longer repeats but mark no further word, since every window inside a repeat is
itself repeated, so no candidate goes on after 13.

Not every seven-word window needs to be looked up.  Of the seven that lie in a
window of 13, the one with the smallest hash is its anchor.  Equal windows have
equal anchors in equal places, and neighbouring windows mostly share theirs, so
one hash for four words crosses the network at the first level.  At the second
level, a row for each anchor that another document shares carries a signature of
every window that it stands for.

A common phrase can be the anchor of very many different windows.  Such anchors
are looked for in a sample of the documents and taken as shared, and each of
their windows gets a row of its own that is dealt out by the window's hash as
well.  Equal windows still meet, whichever anchors the sample shows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.words import Words, mix, text_slices

WINDOW = 13
HALF = 7
# Bytes of a window's signature, its whole hash; a false match needs equal anchors as well.
SIGNATURE = 8
# One in this many documents is searched for common anchors: those with so many rows in it, the most frequent first.
SAMPLE = 64
COMMON_ROWS = 64
MOST_COMMON = 100_000
# Text whose repeats are settled before anything is sent.
CHUNK_BYTES = 8 << 20

_ANCHORS = "anchor long, doc_id long, first int, place int, open int, settled int, signatures binary"


def _runs(words: Words) -> tuple[np.ndarray, ...]:
    """Start, anchor position and hash of every window, and the anchors' hashes by position."""
    halves, _ = words.windows(HALF)
    hashes, whole = words.windows(WINDOW)
    start = np.flatnonzero(whole)
    least, anchor = halves[start], start.copy()
    for step in range(1, WINDOW - HALF + 1):
        other = halves[start + step]
        lower = other < least
        least[lower], anchor[lower] = other[lower], start[lower] + step
    return start, anchor, hashes[start], halves


def _anchor_rows(parts: list[tuple[np.ndarray, ...]], common: np.ndarray) -> pa.RecordBatch:
    """One row for each anchor of a chunk, with what the chunk alone can settle.

    Of equal windows only those of the smallest document need to be compared
    with other chunks; the others are removed whatever else exists.  Windows of
    the anchors in ``common`` have a row each.
    """
    doc, start, at, hashes, anchor, place = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(hashes, kind="stable")
    opens = np.flatnonzero(np.concatenate(([True], hashes[order][1:] != hashes[order][:-1])))
    least = np.repeat(np.minimum.reduceat(doc[order], opens), np.diff(np.append(opens, len(order))))
    settled = np.empty(len(order), dtype=bool)
    settled[order] = doc[order] > least
    # Windows follow each other by text and place; a run is what one anchor stands for.
    spread = np.isin(anchor, common)
    first = np.flatnonzero(np.concatenate(([True], (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | spread[1:])))
    run = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(order))))
    bit = 1 << (start - start[first][run])
    done = np.bincount(run, weights=bit * settled, minlength=len(first)).astype(np.int64)
    left = np.bincount(run, weights=bit * ~settled, minlength=len(first)).astype(np.int64)
    # A run with nothing left to compare needs no place beside its equals.
    shared = np.where(spread, mix(anchor ^ hashes), anchor)[first]
    key = np.where(left > 0, shared, mix(anchor[first] ^ doc[first].astype(np.uint64) ^ start[first].astype(np.uint64)))
    signatures = np.ascontiguousarray(hashes[~settled]).view(np.uint8).reshape(-1, 8)[:, :SIGNATURE].tobytes()
    ends = np.concatenate(([0], np.cumsum(np.bincount(run, weights=~settled, minlength=len(first))))).astype(np.int32)
    binary = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends * SIGNATURE), pa.py_buffer(signatures)])
    return pa.RecordBatch.from_arrays([
        pa.array(key.view(np.int64)), pa.array(doc[first]), pa.array(at[first].astype(np.int32)),
        pa.array((place - start)[first].astype(np.int32)), pa.array(left.astype(np.int32)),
        pa.array(done.astype(np.int32)), binary,
    ], names=["anchor", "doc_id", "first", "place", "open", "settled", "signatures"])


def _bare_anchors(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every document that holds it, without the common ones."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets)
            start, place, _, halves = _runs(words)
            text, anchor = words.text_of_word()[start], halves[place]
            order = np.lexsort((anchor, text))
            text, anchor = text[order], anchor[order]
            opens = np.ones(len(order), dtype=bool)
            opens[1:] = (text[1:] != text[:-1]) | (anchor[1:] != anchor[:-1])
            opens &= ~np.isin(anchor, common)
            yield pa.RecordBatch.from_arrays([pa.array(anchor[opens].view(np.int64)), pa.array(ids[first:last][text[opens]])],
                                             names=["anchor", "doc_id"])


def _shared(lists: pa.Array, text: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which anchors stand in the list of their text."""
    listed = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False).astype(np.uint64)
    return np.isin(mix(anchor + mix(text.astype(np.uint64))), mix(listed + mix(row)))


def _anchors(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of the anchors to extend: those listed beside their text, and the common ones."""
    parts, size, base = [], 0, 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for first, last, data, offsets in text_slices(batch.column(1)):
            words = Words(data, offsets)
            start, place, hashes, halves = _runs(words)
            text, anchor = words.text_of_word()[start], halves[place]
            open_ = np.flatnonzero(_shared(batch.column(2).slice(first, last - first), text, anchor) | np.isin(anchor, common))
            if len(open_):
                start, place, hashes, text, anchor = (x[open_] for x in (start, place, hashes, text, anchor))
                parts.append((ids[first:last][text], start + base, start - words.first[text], hashes, anchor, place + base))
            size, base = size + len(data), base + len(words.hash)
            if size >= CHUNK_BYTES and parts:
                yield _anchor_rows(parts, common)
                parts, size, base = [], 0, 0
    if parts:
        yield _anchor_rows(parts, common)


def _extended(rows: pa.Table) -> pa.RecordBatch:
    """The windows to remove among rows that hold all occurrences of their anchors, by anchor and document."""
    rows = rows.combine_chunks()
    anchor, doc, first, place, left, settled = (rows[c].to_numpy() for c in rows.column_names[:6])
    edge = np.concatenate(([True], anchor[1:] != anchor[:-1], [True]))
    several = np.flatnonzero(~(edge[1:] & edge[:-1]) & (left > 0))
    removed = settled.astype(np.int64)
    if len(several):
        kept = rows["signatures"].take(pa.array(several)).combine_chunks()
        kept = kept.combine_chunks() if isinstance(kept, pa.ChunkedArray) else kept
        raw = np.frombuffer(b"".join(kept.to_pylist()), np.uint8).reshape(-1, SIGNATURE)
        bits = (left[several, None] >> np.arange(HALF)) & 1 == 1
        row, step = np.nonzero(bits)
        row = several[row]
        # Equal windows have the same anchor at the same distance and the same signature.
        key = mix(anchor[row].view(np.uint64) + mix(raw.view(np.uint64)[:, 0]
                                                    + (place[row] - step).astype(np.uint64)))
        order = np.lexsort((doc[row], key))
        opens = np.flatnonzero(np.concatenate(([True], key[order][1:] != key[order][:-1])))
        least = np.repeat(doc[row][order][opens], np.diff(np.append(opens, len(order))))
        again = order[doc[row][order] > least]
        removed += np.bincount(row[again], weights=1 << step[again], minlength=len(doc)).astype(np.int64)
    found = np.flatnonzero(removed)
    return pa.RecordBatch.from_arrays([pa.array(doc[found]), pa.array(first[found]), pa.array(removed[found].astype(np.int32))],
                                      names=["doc_id", "first", "windows"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor = batch.column(0).to_numpy()
        # The last anchor's rows may go on in the next batch.
        whole = int(np.searchsorted(anchor, anchor[-1]))
        if whole:
            yield _extended(pa.Table.from_batches([*held, batch.slice(0, whole)]))
            held = []
        elif held and held[-1].column(0)[-1].as_py() != anchor[0]:
            yield _extended(pa.Table.from_batches(held))
            held = []
        held.append(batch.slice(whole))
    if held:
        yield _extended(pa.Table.from_batches(held))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each text, leave out the words of removed windows, and join the rest."""
    for batch in batches:
        texts, runs = batch.column(1), batch.column(2)
        for at in range(0, batch.num_rows, 512):
            count, gone, kept = [], [], []
            for text, spans in zip(texts.slice(at, 512).to_pylist(), runs.slice(at, 512).to_pylist()):
                words = (text or "").encode().split()
                count.append(len(words))
                if spans:
                    edges = np.zeros(len(words) + 1, dtype=np.int32)
                    starts = np.concatenate([[s["first"] + i for i in range(HALF) if s["windows"] >> i & 1] for s in spans])
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + WINDOW, -1)
                    words = list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))
                gone.append(count[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, 512), pa.array(count, pa.int64()),
                                              pa.array(gone, pa.int64()), pa.array(kept, pa.string())],
                                             names=["doc_id", "n_words", "n_removed", "kept"])


def _common_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors that many documents of a sample share."""
    sample = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
    rows = sample.mapInArrow(lambda batches: _bare_anchors(batches, np.zeros(0, np.uint64)), "anchor long, doc_id long")
    found = rows.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") >= COMMON_ROWS).orderBy(
        F.desc("n"), "anchor").limit(MOST_COMMON).select("anchor").toArrow()
    return found["anchor"].to_numpy().view(np.uint64)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, its remaining words joined by a space.

    A word is removed when a window of 13 words that covers it also starts in a
    document with a smaller key.  Windows are judged on the texts as they came,
    and a repeat within one document alone removes nothing.  Keys are unique
    whole numbers.  A null, empty or blank text has no words; texts under 13
    words are kept whole.  Other columns are ignored; an empty table gives no rows.
    """
    texts = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    common = docs.sparkSession.sparkContext.broadcast(_common_anchors(texts))
    bare = texts.mapInArrow(lambda batches: _bare_anchors(batches, common.value), "anchor long, doc_id long")
    shared = bare.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1").groupBy("doc_id").agg(
        F.collect_list("anchor").alias("anchors"))
    # Both joins read the same shuffled texts.
    anchors = texts.join(shared.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(
        lambda batches: _anchors(batches, common.value), _ANCHORS)
    repeats = anchors.repartition("anchor").sortWithinPartitions("anchor", "doc_id").mapInArrow(
        _repeats, "doc_id long, first int, windows int")
    spans = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "windows")).alias("spans"))
    return texts.join(spans.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _kept, "doc_id long, n_words long, n_removed long, kept string")
