"""Parts of the corpus operators against plain, slow versions of the same rules."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from marquee.llm import fingerprints
from marquee.llm.licenses import TEMPLATES, LicenseScanner
from marquee.llm.mixing import poisson_counts
from marquee.llm.packing import best_fit
from marquee.llm.sharding import _hypergeometric


def _digits(text: str) -> list[int]:
    data, (second, third) = text.encode(), fingerprints.GAPS
    if len(data) <= third:
        data, second, third = (b"\0\0" + data + b"\0\0" if data else b""), 1, 2
    one, two, three = fingerprints._TABLES.tolist()
    seen = Counter(one[data[i]] ^ two[data[i + second]] ^ three[data[i + third]] for i in range(len(data) - third))
    counts = [seen[b] for b in range(256)]
    return [sum(c > sorted(counts)[64 * q - 1] for q in (1, 2, 3)) for c in counts]


def test_digests_equal_a_plain_count_of_triplets():
    draw = random.Random(1)
    texts = ["".join(draw.choices("abc déf\n木", k=n)) for n in [*range(14), 100, 5000]]
    found = fingerprints.digests(pa.array([*texts, None]))
    assert found[:-1, :-1].tolist() == [_digits(t) for t in texts]
    assert found[-1].tolist() == found[0].tolist()


def test_short_texts_have_digests_of_their_own():
    found = fingerprints.digests(pa.array(["cat", "dog", "act", "cats"]))
    assert len(set(fingerprints.as_text(found))) == 4
    likeness = fingerprints.likeness(found[[0, 0]], found[[1, 3]])
    assert likeness[0] < 0.3 < likeness[1]


def test_edited_texts_are_more_alike_than_others():
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(900)]
    texts = [" ".join(draw.choices(words[i * 300:i * 300 + 300], k=400)) for i in range(3)]
    found = fingerprints.digests(pa.array([texts[0], fingerprints.edited_text(texts[0], texts[1]), texts[2]]))
    edited, other = fingerprints.likeness(found[[0, 0]], found[[1, 2]])
    assert edited > other + 0.2


def test_best_fit_takes_the_tightest_bin_that_allows_the_item():
    draw = random.Random(3)
    for _ in range(200):
        sizes = sorted((draw.randrange(1, 51) for _ in range(40)), reverse=True)
        sources, clusters = [draw.randrange(-1, 5) for _ in sizes], [draw.randrange(12) for _ in sizes]
        bins: list[dict] = []
        for size, source, cluster, (where, offset) in zip(sizes, sources, clusters, best_fit(sizes, sources, clusters, 50)):
            fitting = [b["room"] for b in bins if b["room"] >= size and cluster not in b["clusters"]
                       and (source < 0 or source not in b["sources"])]
            if where == len(bins):
                assert not fitting
                bins.append({"room": 50, "sources": set(), "clusters": set()})
            else:
                assert bins[where]["room"] == min(fitting)
                assert cluster not in bins[where]["clusters"] and (source < 0 or source not in bins[where]["sources"])
            assert offset == 50 - bins[where]["room"]
            bins[where]["room"] -= size
            bins[where]["sources"].add(source)
            bins[where]["clusters"].add(cluster)


def test_draws_between_groups_and_shards_have_exact_chances():
    draw, good, bad, n, times = random.Random(4), 7, 9, 6, 40_000
    seen = Counter(_hypergeometric(draw, good, bad, n) for _ in range(times))
    for k in range(n + 1):
        p = math.comb(good, k) * math.comb(bad, n - k) / math.comb(good + bad, n)
        assert abs(seen[k] - times * p) <= 5 * math.sqrt(times * p * (1 - p)) + 1


def test_copies_follow_the_poisson_chances():
    times, mean = 40_000, 1.7
    seen = Counter(poisson_counts(np.random.default_rng(5).integers(0, 1 << 63, times, dtype=np.uint64), np.full(times, mean)).tolist())
    for k in range(8):
        p = math.exp(-mean) * mean**k / math.factorial(k)
        assert abs(seen[k] - times * p) <= 5 * math.sqrt(times * p * (1 - p)) + 1


@pytest.mark.parametrize("notice, name", [
    # Made up for the test: notices worded a little differently from every template.
    ("This whole work is licensed under the GNU General Public License, version 3", "GPL-3.0-only"),
    ("Permission is hereby granted, without any charge, to any person obtaining a copy of this program and associated "
     "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
     "Software is furnished to do so, subject to these conditions: The above copyright notice and this permission notice "
     "shall be included in all copies or substantial portions of the Software.", "MIT"),
])
def test_reworded_notices_are_ranked_first_and_confirmed(notice, name):
    scanner = LicenseScanner(TEMPLATES)
    words = notice.lower().replace(",", "").replace(".", "").split()
    mark = next(i for i, w in enumerate(words) if w in ("licensed", "copyright"))
    assert scanner.ranked(words, mark, 0)[0][2].name == name
    found = scanner.scan(f"Some words before. {notice} And after.")
    assert [f[1] for f in found] == [name] and found[0][2] > 0 and found[0][3] > 0
