"""Licence notices in documents, named by their wording.

Templates are short notices, the usual file headers, and licence texts or their
openings.  Around every mention of a licence or copyright, the words nearby are
compressed with each template as a zstandard dictionary.  The more a template
shrinks them, the more of them it explains; in this order the templates are
compared with the exact wording, and the first that agrees names the notice.
Neither line breaks nor the length of a line matter.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PERMITTED = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
_REDISTRIBUTED = """Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution. Neither the name of the
copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission."""

#: Wordings by which texts are put under a licence, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
                   compliance with the License. You may obtain a copy of the License at""",
                   "Apache License Version 2.0, January 2004"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.", _PERMITTED),
    "GPL-3.0-only": ("This work is licensed under the GNU General Public License, version 3.",
                     "GNU General Public License Version 3, 29 June 2007"),
    "GPL-3.0-or-later": ("""you can redistribute it and/or modify it under the terms of the GNU General Public License as
                         published by the Free Software Foundation, either version 3 of the License, or (at your option)
                         any later version.""",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "BSD-3-Clause": ("Released under the BSD 3-Clause License.", _REDISTRIBUTED),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "Mozilla Public License Version 2.0"),
}
#: A text without any of these has no notice.
MARKS = r"(?i)licen[cs]e|copyright|all rights reserved"
# Share of a template's words that a notice may lack, add or word differently.
MOST_DIFFERENT = 0.2
LEVEL = 3

_WORD = re.compile(r"[^\W_]+(?:[.\-][^\W_]+)*")
_MARKS = re.compile(MARKS)
# Words that tell licences apart: versions and names in a template, and names that make another licence of a known one.
_NAMED = re.compile(r".*\d.*|apache|mit|gnu|cc|by-.+|bsd|mozilla")
_OTHER = re.compile(r"lesser|affero|library|by-.+")


class _Template:
    def __init__(self, name: str, text: str):
        self.name, self.words = name, [w.lower() for w in _WORD.findall(text)]
        self.counts, self.most = Counter(self.words), int(MOST_DIFFERENT * len(self.words))
        self.never = len(self.words) + 1
        before = ["", *self.words]
        self.price = [self.never if _NAMED.fullmatch(w) or (b, w) == ("cc", "by") else 1 for b, w in zip(before, self.words)]
        self.reach = len(self.words) + self.most
        raw = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=LEVEL)
        self.press = zstandard.ZstdCompressor(dict_data=raw)

    def align(self, own: list[str], mark: int) -> tuple[int, int, int] | None:
        """Differing words, first and last word of the stretch of ``own`` around ``mark`` that is most like the template."""
        if sum((self.counts & Counter(own)).values()) < len(self.words) - self.most:
            return None
        cost, start, best = [0], [0] * (len(self.words) + 1), None
        for price in self.price:
            cost.append(cost[-1] + price)
        for j, word in enumerate(own):
            added = self.never if _OTHER.fullmatch(word) else 1
            corner, corner_start = cost[0], start[0]
            start[0] = j + 1
            for i, (wanted, price) in enumerate(zip(self.words, self.price), 1):
                found = min((corner + (0 if word == wanted else max(price, added)), -corner_start),
                            (cost[i] + added, -start[i]), (cost[i - 1] + price, -start[i - 1]))
                corner, corner_start = cost[i], start[i]
                cost[i], start[i] = found[0], -found[1]
            if cost[-1] <= self.most and start[-1] <= mark <= j and (best is None or cost[-1] < best[0]):
                best = cost[-1], start[-1], j
        return best


class LicenseScanner:
    """Finds the notices of a text; ``scan`` returns all that a template explains and the lines that none does."""

    def __init__(self, templates: dict[str, tuple[str, ...]]):
        self.plain = zstandard.ZstdCompressor(level=LEVEL)
        self.known = [_Template(name, text) for name, texts in sorted(templates.items()) for text in texts]

    def ranked(self, words: list[str], mark: int, start: int) -> list[tuple[int, int, _Template]]:
        """(bytes saved, first word of the block, template), most saved first, for the block around ``mark`` that each template could fill."""
        found = []
        for template in self.known:
            first = max(start, mark - template.reach)
            block = " ".join(words[first:mark + template.reach + 1]).encode()
            found.append((len(self.plain.compress(block)) - len(template.press.compress(block)), first, template))
        return sorted(found, key=lambda x: -x[0])

    def scan(self, text: str) -> list[tuple[int, str | None, int | None, int | None, str]]:
        """(line, licence, bytes saved, differing words, notice) of each notice in the order of the text.

        Version numbers and names that stand in the template must stand in the notice.
        """
        spans = [m.span() for m in _WORD.finditer(text)]
        words, starts = [text[a:b].lower() for a, b in spans], [a for a, _ in spans]
        breaks = [m.start() for m in re.finditer("\n", text)]
        found, open_, explained, done = [], {}, set(), -1
        for match in _MARKS.finditer(text):
            mark = max(bisect_right(starts, match.start()) - 1, 0)
            if mark <= done:
                continue
            for saved, first, template in self.ranked(words, mark, done + 1):
                near = template.align(words[first:mark + template.reach + 1], mark - first)
                if near:
                    different, a, done = near[0], first + near[1], first + near[2]
                    line, last = bisect_right(breaks, spans[a][0]), bisect_right(breaks, spans[done][0])
                    found.append((line, template.name, saved, different, text[spans[a][0]:spans[done][1]]))
                    explained.update(range(line, last + 1))
                    break
            else:
                open_[bisect_right(breaks, match.start())] = None
        lines = text.split("\n") if open_ else []
        found += [(n, None, None, None, lines[n]) for n in open_ if n not in explained]
        return sorted(found, key=lambda x: x[0])


def find_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] | None = None, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """One row per notice: doc_id, line (from 0), license, saved_bytes, different_words, notice.

    ``license`` is the name of the template that explains the notice, which begins
    in ``line`` and may go on in the next ones; ``saved_bytes`` says how much shorter
    its wording makes the words around the notice when they are compressed.  A line that mentions a licence or
    copyright without such a notice is returned whole, and its ``license``,
    ``saved_bytes`` and ``different_words`` are null.  Null and empty texts have no
    notices.  Repeated rows are scanned as often as they come.  Other columns are ignored.
    """
    chosen = dict(TEMPLATES if templates is None else templates)
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where(F.col("text").rlike(MARKS))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(chosen)
        for batch in batches:
            found = [(i, *x) for i, value in enumerate(batch.column(1)) for x in scanner.scan(value.as_py())]
            at, line, name, saved, different, notice = zip(*found) if found else [()] * 6
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(at, pa.int32())), pa.array(line, pa.int32()), pa.array(name, pa.string()),
                pa.array(saved, pa.int32()), pa.array(different, pa.int32()), pa.array(notice, pa.string())],
                names=["doc_id", "line", "license", "saved_bytes", "different_words", "notice"])

    return rows.mapInArrow(scanned, f"doc_id {kind}, line int, license string, saved_bytes int, "
                                    "different_words int, notice string")
