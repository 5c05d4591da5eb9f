"""Near duplicates, repeated passages and fingerprints against plain versions on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marquee.llm import substrings
from marquee.llm.components import connected
from marquee.llm.fingerprints import edited_text, fingerprint_neighbours
from marquee.llm.near_duplicates import near_duplicates
from marquee.llm.substrings import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, kept string, family string"


def made_up_texts() -> list[tuple]:
    """Random words with copies, edits and odd rows, made up for the tests."""
    draw = random.Random(4)
    words = [f"w{i}é" if i % 7 == 0 else f"W{i}" for i in range(400)]
    base = [[draw.choice(words) for _ in range(draw.choice((3, 12, 13, 14, 60, 200)))] for _ in range(60)]
    texts = [" ".join(x) for x in base]
    for x in base[:30]:
        changed = list(x)
        for _ in range(max(1, len(x) // 40)):
            changed[draw.randrange(len(x))] = "other"
        texts += [" \n".join(changed), " ".join(base[41] + x + base[42][:20])]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "a b c d", "a b c d", "x " * 5000, "x " * 4000, texts[3]]
    draw.shuffle(texts)
    return [(3 * i - 40, t, "clash", None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).persist()


def plain_groups(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """(set size, smallest linked id) of each document, by comparing all pairs."""
    sets = {}
    for key, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    first = {key: key for key in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if first[b] < first[a] and x and 100 * len(x & y) >= 75 * len(x | y):
                    first[a], changed = first[b], True
    return {key: (len(s), first[key]) for key, s in sets.items()}


@pytest.mark.parametrize("block_shingles", [2_000_000, 100])
def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, rows, block_shingles):
    found = near_duplicates(docs, block_shingles=block_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain_groups(rows)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


@pytest.mark.parametrize("common_rows", [64, 2])
def test_repeats_equal_a_search_of_all_windows(docs, rows, monkeypatch, common_rows):
    monkeypatch.setattr(substrings, "SAMPLE", 1)
    monkeypatch.setattr(substrings, "COMMON_ROWS", common_rows)
    first: dict[tuple, int] = {}
    words = {key: WORD.findall(text or "") for key, text, *_ in rows}
    for key in sorted(words):
        for i in range(len(words[key]) - 12):
            first.setdefault(tuple(words[key][i:i + 13]), key)
    expected = {}
    for key, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i:i + 13])] < key for j in range(i, i + 13)}
        expected[key] = len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeats(docs).collect()}
    assert found == expected
    assert sum(x[1] for x in expected.values()) > 1000


def test_windows_around_a_common_phrase_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(substrings, "SAMPLE", 1)
    # Its hash is small, which makes it the anchor of most windows around it.
    phrase = "this greeting stands in all these texts"
    data = [(i, " ".join([*(f"a{i}x{j}" for j in range(6)), phrase, *(f"b{i}x{j}" for j in range(6))])) for i in range(2000)]
    texts = spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
    common = substrings._common_anchors(texts)

    def largest(known) -> int:
        listed = texts.withColumn("anchors", F.array(F.lit(int(common.view("int64")[0]))))
        rows = listed.mapInArrow(lambda batches: substrings._anchors(batches, known), substrings._ANCHORS)
        return rows.groupBy("anchor").count().agg({"count": "max"}).first()[0]

    assert len(common) == 1 and largest(common[:0]) > 100 and largest(common) == 1
    assert remove_repeats(texts).where("n_removed > 0").count() == 0


def test_settled_windows_need_no_comparison():
    rows = pa.table({"anchor": [5, 5], "doc_id": [1, 2], "first": [0, 3], "place": [0, 0], "open": [0, 0], "settled": [1, 2],
                     "signatures": [b"", b""]})
    assert substrings._extended(rows).to_pydict() == {"doc_id": [1, 2], "first": [0, 3], "windows": [1, 2]}


def test_fingerprints_of_edited_neighbours(docs, rows):
    found = {r.doc_id: r for r in fingerprint_neighbours(docs).collect()}
    ordered = sorted(((key, text or "") for key, text, *_ in rows), reverse=True)
    prints: dict[str, str] = {}
    assert len(found) == len(rows)
    for i, (key, text) in enumerate(ordered):
        other = ordered[(i + 1) % len(ordered)][1]
        assert found[key].n_chars == len(text)
        assert bytes(found[key].edited) == hashlib.sha256(edited_text(text, other).encode()).digest()
        assert prints.setdefault(text, found[key].fingerprint) == found[key].fingerprint
        assert 0 <= found[key].near_edited <= 1 and 0 <= found[key].near_next <= 1
        if text == other:
            assert found[key].near_next == found[key].near_edited == 1


def test_a_single_document_is_next_to_itself(spark):
    row = fingerprint_neighbours(spark.createDataFrame([(1, "abcdef ghijkl", "", "")], SCHEMA)).collect()[0]
    assert row.near_next == 1


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeats, fingerprint_neighbours])
def test_empty_tables_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(900, 900)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(101), 0), **dict.fromkeys(range(500, 700), 500)}
