"""Spelling variants: words one edit apart, and the common form that a rare word stands for.

Comparing all words with each other is out of the question, so pairs are found
by letter pairs (bigrams).  Each word is looked up by two pivots without a
common letter, chosen from its rarest bigrams, among the rarest bigrams of the
others.  One edit touches one of the two at most.  What the pivots of one word
miss, the pivots of the other find: it is enough that the word whose rarest
bigrams are rarer looks the other one up.

A spared pivot must stand in the same place, counted from the start or from the
end.  The letters around it that the edit spares too are looked up with it,
which rules out most chance matches before a pair is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.store import stored
from marquee.session import cut_lineage

LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times more frequent a near word must be to count as the proper form.
RATIO = 10
#: Bigrams by which a word can be found, three at least, and the share of words that agree in one more letter.
RAREST = 4
LEFT_BY_LETTER = 1 / 6
# Different words that a task counts before it sends them on, and letters searched at once.
MOST_HELD = 500_000
PIECE = 1 << 20


def _letter_runs(text: str, least: int) -> Iterator[bytes]:
    """All runs of at least ``least`` Latin letters, A-Z in lower case, one byte a letter."""
    # Latin-1 has one byte for each letter of interest; anything beyond it separates words like a question mark.
    letters = text.encode("latin-1", "replace").lower()
    run, rest = re.compile(rb"[a-z\xc0-\xff]{%d,}" % least), re.compile(rb"[a-z\xc0-\xff]*")
    at = 0
    while at < len(letters):
        end = rest.match(letters, min(at + PIECE, len(letters))).end()
        yield from run.findall(letters, at, end)
        at = end


def _counted(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    held: Counter = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in held], pa.string()),
                                           pa.array(held.values(), pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column(0):
            held.update(_letter_runs(text.as_py() or "", least))
            if len(held) > MOST_HELD:
                yield rows()
                held.clear()
    yield rows()


def count_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """word and n: the runs of Latin letters (A-Z in lower case) that are long and frequent enough.

    Runs end at anything but A-Z, a-z and U+00C0 to U+00FF, so words of other
    scripts are left out.  Null and empty texts have no words; other columns
    are ignored.
    """
    counts = docs.select(text).mapInArrow(lambda batches: _counted(batches, least_letters), "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def bigrams(word: str) -> list[str]:
    return [word[i:i + 2] for i in range(len(word) - 1)]


def rarest(word: str, order: dict[str, int]) -> tuple[int, list[int]]:
    """Rank of the last of the word's rarest bigrams, and where all bigrams up to this rank start."""
    ranks = [order[g] for g in bigrams(word)]
    last = sorted(ranks)[min(RAREST, len(ranks)) - 1]
    return last, [i for i, rank in enumerate(ranks) if rank <= last]


def pivots(word: str, places: list[int]) -> tuple[int, int]:
    """The two of these bigrams that share no letter and leave the fewest words to compare.

    An edit that touches the first pivot spares all letters behind it, and an
    edit that touches the second spares all before it; each letter spared
    leaves a fraction of the words.  Goes through the word once: ``before`` is
    the best first pivot that ends before the current bigram starts.
    """
    best, before, waiting = None, None, []
    for i in places:
        while waiting and waiting[0] <= i - 2:
            # Fewer letters stand before an earlier bigram, so more are left behind it.
            before = min(waiting.pop(0), len(word) if before is None else before)
        if before is not None:
            cost = LEFT_BY_LETTER ** (len(word) - before - 2) + LEFT_BY_LETTER ** i
            best = min(best or (cost, before, i), (cost, before, i))
        waiting.append(i)
    return best[1:]


def _lookups(batches: Iterator[pa.RecordBatch], order: dict[str, int], by_pivot: bool) -> Iterator[pa.RecordBatch]:
    """The letters (``beginning|end``) under which each word is found, or (by_pivot) looked up.

    An edit lies at the first pivot, at the second or between them, which
    leaves everything behind the first, before the second, or outside both as
    it is.  A word is found by all beginnings and ends that hold one of its
    rarest bigrams, and by what lies outside each pair of them.  The length of
    the word that is looked for is one letter less, the same, or one more.
    """
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [], [])
        for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            last, places = rarest(word, order)
            if by_pivot:
                first, second = pivots(word, places)
                parts = {f"{word[:second]}|", f"|{word[first + 2:]}", f"{word[:first + 2]}|{word[second:]}"}
                sizes = (len(word) - 1, len(word), len(word) + 1)
            else:
                parts = {f"{word[:i]}|" for i in range(places[0] + 2, len(word))}
                parts |= {f"|{word[i:]}" for i in range(1, places[-1] + 1)}
                parts |= {f"{word[:i + 2]}|{word[j:]}" for i in places for j in places if j >= i + 2}
                sizes = (len(word),)
            rows = len(parts) * len(sizes)
            out[0].extend(part for part in parts for _ in sizes)
            out[1].extend(sizes * len(parts))
            for column, value in zip(out[2:], (last, word, n)):
                column.extend([value] * rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(out, (pa.string(), pa.int32(), pa.int32(), pa.string(), pa.int64()))],
            names=["part", "letters", "last", "word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, near, near_n: every ordered pair of different words that one edit turns into each other.

    ``words`` holds distinct words of four letters or more with their counts n.
    The number of different bigrams is limited by the alphabet, so their
    frequencies fit on the driver however many words there are.
    """
    pairs = F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))
    counted = words.select(pairs.alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    order = {gram: i for i, (gram, _) in enumerate(counted)}
    schema = "part string, letters int, last int, word string, n long"
    found = words.select("word", "n").mapInArrow(lambda b: _lookups(b, order, False), schema)
    asked = words.select("word", "n").mapInArrow(lambda b: _lookups(b, order, True), schema).select(
        "part", "letters", F.col("last").alias("near_last"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    # One edit spares the first or the last half of both words, which is quicker to compare than the distance.
    half = F.floor(F.least(F.length("word"), F.length("near")) / 2).cast("int")
    links = found.join(asked, ["part", "letters"]).where(
        (F.col("near_last") <= F.col("last"))
        & ((F.left("word", half) == F.left("near", half)) | (F.right("word", half) == F.right("near", half)))
        & (F.levenshtein("word", "near", 1) == 1)).select("word", "n", "near", "near_n")
    return links.unionByName(links.select(F.col("near").alias("word"), F.col("near_n").alias("n"),
                                          F.col("word").alias("near"), F.col("n").alias("near_n"))).distinct()


def spelling_groups(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """word, n, n_near, form, form_n and root of every word of ``words``, a table like that of :func:`count_words`.

    ``form`` is the most frequent near word (ties: the first in code-point
    order), if it is at least ``ratio`` times as frequent; else null.  ``root``
    is where following the forms ends, the word itself if it has none.  Counts
    grow by the ratio with each step, so chains are short; every round doubles
    the steps that have been followed.  Words are distinct, not null and have
    four letters at least; an empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variants")
    words = stored(words, "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    proper = -F.col("best.less") >= F.col("n") * ratio
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(proper, F.col("best.near")).alias("form"),
        F.when(proper, -F.col("best.less")).alias("form_n")), "word_forms")
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        on = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = cut_lineage(roots.join(on, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return formed.join(roots.drop("moved"), "word", "left").withColumn("root", F.coalesce("root", "word"))
