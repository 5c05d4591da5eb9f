"""Single stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter, defaultdict

import corpus_pipeline


def _docs(spark, texts):
    rows = [(i, t, "en", "web", len(t or ""), "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, kept string")


def test_repeats_are_cut_and_other_columns_stay(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    docs = _docs(spark, [passage, f"my own {passage} words", passage, "short  text", None])
    found = corpus_pipeline.cut_repeats(spark, docs, "")
    assert found.schema == docs.schema
    assert {r.doc_id: (r.text, r.n_chars, r.kept) for r in found.collect()} == {
        0: (passage, len(passage), "clash"), 1: ("my own words", 12, "clash"), 3: ("short  text", 11, "clash"), 4: (None, 0, "clash")}


def test_one_of_each_group_of_near_duplicates_stays(spark):
    words = [f"w{i}" for i in range(80)]
    docs = _docs(spark, [" ".join(words), " ".join([*words[:79], "new"]), "something else entirely", "", None])
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns and {r.doc_id for r in found.collect()} == {0, 2, 3, 4}


def test_toxic_documents_go(spark, scratch):
    # An insult made up for the test marks the toxic texts.
    draw, folder = random.Random(7), os.path.join(scratch, uuid.uuid4().hex)
    plain = ["river", "stone", "walk", "green", "lamp", "paper", "cloud", "seven", "table", "window"]
    texts = [" ".join([*draw.choices(plain, k=30), *["grobnik"] * (i % 8 == 0), *draw.choices(plain, k=9)]) for i in range(1200)]
    docs = _docs(spark, [*texts, "", None])
    spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(900)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    found = corpus_pipeline.drop_toxic(spark, docs, folder)
    kept = {r.doc_id for r in found.collect()}
    assert found.columns == docs.columns and kept == {i for i in range(1200) if i % 8} | {1200, 1201}


def test_mixing_evens_the_sources_out_and_keeps_rows_whole(spark):
    docs = spark.createDataFrame([(i, f"text {i:05}", "web" if i % 10 else "book", i) for i in range(5000)],
                                 "doc_id long, text string, source string, copies long")
    found = corpus_pipeline.mix_to_weights(spark, docs, "")
    rows, known = found.collect(), set(docs.collect())
    assert found.columns == docs.columns and set(rows) <= known
    # Shares go with the root of the bytes: 3 to 1 instead of 9 to 1.
    share = Counter(r.source for r in rows)
    assert abs(share["book"] / len(rows) - 0.25) < 0.03 and abs(len(rows) - 5000) < 500


def test_packing_places_every_byte_once(spark):
    docs = _docs(spark, ["a" * 20_000, "é" * 100, "copy", "copy", "", None])
    pieces = defaultdict(list)
    bins = defaultdict(list)
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        pieces[r.doc_id].append((r.start, r.size))
        bins[r.shard, r.bin].append(r.doc_id)
    assert {d: sum(n for _, n in p) for d, p in pieces.items()} == {0: 20_000, 1: 200, 2: 4, 3: 4}
    assert not any({2, 3} <= set(b) for b in bins.values())
