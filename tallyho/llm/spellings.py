"""Group the spelling variants of words, and name the form that most texts use.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
Comparing all words would take the square of their number, so each is searched by
rare pairs of letters (bigrams), in one order from rare to common:

* a word's first three bigrams in that order are its prefix;
* two of them that don't overlap are its pivots, chosen so that they occur least often.

One edit changes at most one of two pivots. So of two near words, the one whose prefix
ends earlier has a pivot in the prefix of the other, and the edit moves it by at most one
place. These places and the words' lengths are part of the join key. Every pair found
is verified, and none is missed.

Stored words take little room, but their bigrams are many times as large. So tables
of words are joined by sorting (``hint("merge")``): none is sent through Spark's driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import staged

# Words are runs of basic Latin letters and the characters from U+00C0 to U+00FF; only A to Z are lower-cased.
LETTERS = bytes(code if code >= 0xC0 else ord(chr(code).lower()) if chr(code).isalpha() and code < 128 else 32 for code in range(256))
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A near word is a word's form if it occurs at least so many times as often.
LEAST_RATIO = 5
# Distinct words that a task counts before it hands them on.
WORDS_AT_ONCE = 500_000
EDITS = 1


def count_words(documents: DataFrame, text_column: str = "text", least_letters: int = LEAST_LETTERS) -> DataFrame:
    """``word, n``: how often each word of at least ``least_letters`` letters occurs in whole texts.

    Null and empty texts have no words. Repeated rows count each, and other columns are ignored.
    """
    def count(batches):
        found = Counter()
        taken = lambda: pd.DataFrame({"word": [word.decode("latin-1") for word in found], "n": list(found.values())})
        for batch in batches:
            for text in batch["text"]:
                words = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
                found.update([word for word in words if len(word) >= least_letters])
                if len(found) >= WORDS_AT_ONCE:
                    yield taken()
                    found.clear()
        if found:
            yield taken()

    partial = documents.select(F.col(text_column).alias("text")).mapInPandas(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n"))


def pivots(grams: Sequence[tuple[int, int]], cost: Sequence[int], count: int = EDITS + 1) -> list[tuple[int, int]]:
    """The ``count`` bigrams of (place, gram), in order of their places, that don't overlap and cost least in total.

    ``best[k]`` holds, for the places so far, the cheapest choice of k bigrams; a further one
    joins the cheapest choice of k - 1 that ends two places before it.
    """
    best: list[list] = [[(0, [])] + [None] * count]
    for i, gram in enumerate(grams):
        apart = next((j for j in range(i, 0, -1) if grams[j - 1][0] <= gram[0] - 2), 0)
        row = list(best[i])
        for k in range(1, count + 1):
            before = best[apart][k - 1]
            if before and (row[k] is None or before[0] + cost[gram[1]] < row[k][0]):
                row[k] = (before[0] + cost[gram[1]], [*before[1], gram])
        best.append(row)
    return best[-1][count][1]


def _with_grams(words: DataFrame) -> DataFrame:
    """Words with their length, prefix and pivots; a bigram is named by its rank from rare to common."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    counts = (words.select(F.explode(F.transform(places, lambda i: F.substring("word", i, 2))).alias("gram"))
              .groupBy("gram").count().collect())  # 90 letters give 8,100 bigrams at most
    ordered = sorted((row["count"], row["gram"]) for row in counts)
    ranks, cost = {gram: rank for rank, (_, gram) in enumerate(ordered)}, [count for count, _ in ordered]

    def choose(batches):
        for batch in batches:
            rows = []
            for word, n in zip(batch["word"], batch["n"]):
                grams = [(at, ranks[word[at:at + 2]]) for at in range(len(word) - 1)]
                last = sorted(rank for _, rank in grams)[2 * EDITS]
                prefix = [gram for gram in grams if gram[1] <= last]
                named = lambda chosen: [{"at": at, "gram": gram} for at, gram in chosen]
                rows.append((word, n, len(word), last, named(prefix), named(pivots(prefix, cost))))
            yield pd.DataFrame(rows, columns=["word", "n", "size", "last", "prefix", "pivots"])

    gram = "array<struct<at int, gram int>>"
    return words.mapInPandas(choose, f"word string, n long, size int, last int, prefix {gram}, pivots {gram}")


def near_words(words: DataFrame) -> DataFrame:
    """``a, a_n, b, b_n``: each pair of near words in (word, n) once, with a before b.

    Words must be distinct and have at least four letters.
    """
    grams = staged(_with_grams(words), "word-bigrams")
    left = grams.select(F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("last").alias("a_last"), "size", F.inline("pivots"))
    # The other word is as long, or one letter longer or shorter; the bigram then stands at the same place or one further or nearer.
    shifts = F.array(*[F.struct(F.lit(size).alias("more"), F.lit(at).alias("further")) for size, at in ((0, 0), (1, 0), (1, 1), (-1, 0), (-1, -1))])
    right = (grams.select(F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("last").alias("b_last"), "size", F.inline("prefix"))
             .withColumn("shift", F.explode(shifts))
             .select("b", "b_n", "b_last", "gram", (F.col("size") + F.col("shift.more")).alias("size"), (F.col("at") + F.col("shift.further")).alias("at")))
    near = (F.col("a_last") <= F.col("b_last")) & (F.levenshtein("a", "b", EDITS) == 1)
    found = left.join(right.hint("merge"), ["gram", "size", "at"]).where(near)
    ordered = F.array_sort(F.array(F.struct(F.col("a").alias("word"), F.col("a_n").alias("n")), F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"))))
    return (found.select(ordered.alias("pair")).distinct()
            .select(F.col("pair")[0]["word"].alias("a"), F.col("pair")[0]["n"].alias("a_n"),
                    F.col("pair")[1]["word"].alias("b"), F.col("pair")[1]["n"].alias("b_n")))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` from (word, form), following forms to the last one.

    Each round follows twice as many steps as the one before. Every form is at least
    ``LEAST_RATIO`` times as common as its word, so chains are short.
    """
    found = staged(links.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = staged(found.join(further.hint("merge"), "root", "left")
                      .select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        found = step.drop("moved")
        if step.where("moved").isEmpty():
            return found


def group_spellings(counts: DataFrame, least_count: int = LEAST_COUNT, least_ratio: int = LEAST_RATIO) -> DataFrame:
    """Per word of (word, n) that occurs at least ``least_count`` times, its form among the near words.

    ``form`` is the most common near word (of several, the first in code-point order) if it
    occurs at least ``least_ratio`` times as often, else null; ``form_n`` is its count and ``n_near`` the
    number of near words. ``root`` follows the forms to the last; a word without one is its own root.
    An empty table gives an empty result.
    """
    words = staged(counts.where((F.col("n") >= least_count) & (F.length("word") >= LEAST_LETTERS)), "words")
    both = near_words(words).select(F.inline(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("word")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("word")).alias("near")))))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("near"))
    common = -F.col("near.less") >= least_ratio * F.col("n")
    forms = staged(words.join(best.hint("merge"), "word", "left").select(
        "word", F.when(common, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("near.less")).alias("form_n")), "word-forms")
    roots = _roots(forms.where("form is not null"))
    return forms.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
