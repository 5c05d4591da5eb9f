"""Exact copies, checksums, importance resampling and spelling variants against plain versions on small rows."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from marquee.llm import resampling, spelling
from marquee.llm.checksums import BLOCK, span_checksums
from marquee.llm.exact_copies import cut_back, exact_copies, frequent_digests
from marquee.llm.resampling import resample
from marquee.llm.spelling import count_words, near_words, pivots, spelling_groups

SCHEMA = "doc_id long, text string, score string, n string, digest int"


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, other scripts, touching words and odd rows; the other columns only clash by name."""
    draw = random.Random(12)
    words = ["Heating", "naïveté", "ÉCLAIR", "Übergang", "слово", "x1", "e-mail", "it's", "42", "a" * 700, "漢字"]
    texts = ["".join(draw.choice(words) + draw.choice((" ", "\n", ", ", "")) for _ in range(draw.randrange(60)))
             for _ in range(150)]
    texts += [None, "", " ", texts[3].lower(), "tail", "Tail"] + ["same text " * 12] * 70 + texts[:40]
    return [(7 * i - 300, text, "s", "n", i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(6)


# ---- exact copies ------------------------------------------------------------

@pytest.mark.parametrize("counters", [1, 5, 1000])
def test_exact_copies_equal_plain_groups(docs, rows, counters):
    groups = defaultdict(list)
    for key, text, *_ in rows:
        groups[text or ""].append(key)
    expected = {(key, max(keys), len(keys), key == max(keys), hashlib.sha256(text.encode()).digest())
                for text, keys in groups.items() for key in keys}
    found = exact_copies(docs, counters=counters).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in found} == expected


def test_no_frequent_value_escapes_the_counters(spark):
    draw = random.Random(2)
    values = [b"hot"] * 400 + [b"warm"] * 130 + [str(draw.random()).encode() for _ in range(700)]
    draw.shuffle(values)
    table = spark.createDataFrame([(bytearray(v),) for v in values], "digest binary").repartition(9)
    found = frequent_digests(table, 10)
    assert found[:2] == [b"hot", b"warm"] and len(found) <= 10
    assert cut_back(Counter(a=5, b=3, c=3, d=1), 2) == Counter(a=2)


def test_exact_copies_of_repeated_rows_null_keys_and_nothing(spark):
    odd = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (5, None), (6, "")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(odd).collect()), key=str)
    assert found == [(1, 1, 3, True), (1, 1, 3, True), (5, 6, 2, False), (6, 6, 2, True), (None, 1, 3, False), (None, None, 1, True)]
    assert exact_copies(odd.limit(0)).collect() == []


# ---- checksums and resampling ------------------------------------------------

def test_span_checksums_equal_crc32():
    data = np.random.default_rng(3).integers(0, 256, 9000, dtype=np.uint8)
    sizes = [1, 2, 3, 4, 5, BLOCK - 1, BLOCK, BLOCK + 1, BLOCK + 3, 2 * BLOCK, 2 * BLOCK + 1, 7 * BLOCK + 9]
    spans = np.array([(start, start + size) for size in sizes for start in (0, 1, 6000)])
    found = span_checksums(data, spans[:, 0], spans[:, 1])
    assert found.tolist() == [crc32(data[a:b].tobytes()) for a, b in spans]


def plain_resample(rows: list[tuple], target: list[str | None], percent: int, least: int, buckets: int) -> dict[int, tuple]:
    def found(text: str | None) -> list[int]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return [crc32(w.encode()) % buckets for w in re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)]

    words = {key: found(text) for key, text, *_ in rows}
    source, wanted = Counter(b for ws in words.values() for b in ws), Counter(b for t in target for b in found(t))
    all_source, all_wanted = sum(source.values()), sum(wanted.values())
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (all_source + buckets) / ((source[b] + 1) * (all_wanted + buckets))))
            for b in range(buckets)]
    result = {}
    for key, ws in words.items():
        weight = sum(gain[b] for b in ws) // len(ws) if ws else 0
        uniform = (int(hashlib.sha256(f"2024:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        result[key] = (len(ws), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None)
    order = sorted((-r[2], key) for key, r in result.items() if r[0] >= least)
    for rank, (_, key) in enumerate(order[:percent * len(order) // 100], 1):
        result[key] = (*result[key][:3], rank)
    return result


@pytest.mark.parametrize("piece", [1 << 20, 50])
def test_resampling_equals_a_plain_version(spark, docs, rows, monkeypatch, piece):
    target = ["Heating e-mail 42", None, "", "éclair слово"]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    # Short pieces cut texts as only very long ones are cut otherwise.
    monkeypatch.setattr(resampling, "SLICE_BYTES", piece)
    found = resample(docs, benchmark, percent=30, least_words=10, buckets=50)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain_resample(rows, target, 30, 10, 50)


def test_long_texts_are_cut_between_words():
    data = np.frombuffer(b"aa " * 50 + b"b" * 400 + b" cc", np.uint8)
    cuts = resampling._cuts(data, 64)
    assert cuts[0] == 0 and cuts[-1] == len(data) and cuts == sorted(set(cuts))
    assert all(data[c] == 32 for c in cuts[1:-1])


def test_resampling_draws_by_score_then_key_and_accepts_nothing(spark):
    scored = spark.createDataFrame([(i, i % 3, i % 5) for i in range(100)], "doc_id long, score long, words int")
    found = resampling.ranked_draw(scored, scored.words > 0, 40).where("rank is not null").orderBy("rank").collect()
    best = sorted((i for i in range(100) if i % 5), key=lambda i: (-(i % 3), i))[:32]
    assert [(r.doc_id, r["rank"]) for r in found] == [(i, k) for k, i in enumerate(best, 1)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).collect() == []
    one = resample(spark.createDataFrame([(None, "a b")], "doc_id long, text string"), empty, least_words=1, percent=100)
    assert [(r.n_features, r.score, r["rank"]) for r in one.collect()] == [(2, None, None)]


# ---- spelling variants -------------------------------------------------------

def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.fixture(scope="module")
def vocabulary():
    """Made-up words of few different letters, with edits of each, so that many are near each other."""
    draw = random.Random(8)
    words = set()
    for _ in range(60):
        word = "".join(draw.choice("aabcdé") for _ in range(draw.randrange(4, 11)))
        words.add(word)
        for _ in range(6):
            at, letter = draw.randrange(len(word)), draw.choice("abcdé")
            words.add(draw.choice((word[:at] + word[at + 1:], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1:])))
    words |= {"aaaaaaa", "aaaaaa", "aaaaaaaa", "abababab", "babababa"}
    return {w: draw.choice((2, 3, 5, 30, 55, 600, 600)) for w in sorted(words) if len(w) >= 4}


def test_near_words_equal_a_comparison_of_all_pairs(spark, vocabulary):
    table = spark.createDataFrame(list(vocabulary.items()), "word string, n long")
    found = [tuple(r) for r in near_words(table).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, vocabulary[a], b, vocabulary[b]) for a in vocabulary for b in vocabulary if one_edit(a, b)}


def test_pivots_are_the_best_disjoint_pair():
    draw = random.Random(5)
    for _ in range(200):
        word = "".join(draw.choice("abc") for _ in range(draw.randrange(4, 12)))
        places = sorted(draw.sample(range(len(word) - 1), draw.randrange(3, len(word))))
        cost = {(i, j): spelling.LEFT_BY_LETTER ** (len(word) - i - 2) + spelling.LEFT_BY_LETTER ** j
                for i in places for j in places if j - i >= 2}
        assert cost[pivots(word, places)] == min(cost.values())


def test_spelling_groups_follow_the_most_frequent_near_word(spark, vocabulary):
    near = {a: [b for b in vocabulary if one_edit(a, b)] for a in vocabulary}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda x: (-vocabulary[x], x), default=None)
        form[word] = best if best and vocabulary[best] >= 10 * vocabulary[word] else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = spelling_groups(spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == {
        w: (n, len(near[w]), form[w], vocabulary.get(form[w]), root(w)) for w, n in vocabulary.items()}
    assert any(form[w] and form[form[w]] for w in form)


def test_words_are_counted_in_whole_texts(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 16)
    monkeypatch.setattr(spelling, "MOST_HELD", 3)
    plain = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), word) for _, text, *_ in rows
                    for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    found = {r.word: r.n for r in count_words(docs, least_letters=5, least_count=3).collect()}
    assert found == {w: n for w, n in plain.items() if len(w) >= 5 and n >= 3}
    assert spelling_groups(count_words(docs.limit(0))).collect() == []
