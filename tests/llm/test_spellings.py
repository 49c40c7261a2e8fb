"""Spelling variants, compared with all pairs of words."""

from __future__ import annotations

import random
from itertools import combinations

from tallyho.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_pivots_are_the_cheapest_two_apart():
    letters = random.Random(2)
    for _ in range(300):
        cost = [letters.randint(1, 9) for _ in range(12)]
        grams = sorted({at: letters.randrange(12) for at in letters.sample(range(12), letters.randint(3, 7))}.items())
        found = spellings.pivots(grams, cost)
        cheapest = min(cost[a[1]] + cost[b[1]] for a, b in combinations(grams, 2) if b[0] - a[0] >= 2)
        assert found[1][0] - found[0][0] >= 2 and sum(cost[gram] for _, gram in found) == cheapest


def test_forms_equal_those_of_all_pairs(spark):
    letters = random.Random(7)
    words = {"aaaaaa": 900, "aaaaaaa": 40, "aaaaab": 6, "ababab": 50, "bababa": 7, "ababababab": 5}
    for _ in range(120):  # made-up words with chains of ever rarer misspellings
        word, n = "".join(letters.choices("abcdeñé", k=letters.randint(6, 10))), letters.choice([5, 30, 700, 700, 20_000])
        for _ in range(5):
            words.setdefault(word, n)
            at = letters.randrange(len(word))
            word = letters.choice([word[:at] + word[at + 1:], word[:at] + "a" + word[at:], word[:at] + "b" + word[at + 1:]])
            n = max(3, n // letters.choice([2, 5, 6]))
    words["rarest"], words["short"] = 4, 99
    kept = {word: n for word, n in words.items() if n >= 5 and len(word) >= 6}
    near = {word: [other for other in kept if one_edit(word, other)] for word in kept}
    form = {word: min(near[word], key=lambda other: (-kept[other], other), default=None) for word in kept}
    form = {word: best if best and kept[best] >= 5 * kept[word] else None for word, best in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    table = spark.createDataFrame(list(words.items()), "word STRING, n LONG")
    found = {tuple(r) for r in spellings.group_spellings(table).collect()}
    assert found == {(w, form[w], root(w), kept[w], len(near[w]), kept.get(form[w])) for w in kept}
    assert any(form[w] and root(w) != form[w] for w in kept)
    assert spellings.group_spellings(table.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr(spellings, "WORDS_AT_ONCE", 2)
    texts = [None, "", "Straßen, STRAßEN straßen-ÉCOLES écoles×÷ word2vector \uff21bcdef \U0001f600", "letter " * 20_000, "letter"]
    counts = spellings.count_words(spark.createDataFrame([(text, 1) for text in texts], "text STRING, n INT"))
    assert {tuple(r) for r in counts.collect()} == {("straßen", 3), ("Écoles", 1), ("écoles×÷", 1), ("vector", 1), ("letter", 20_001)}


def test_no_table_of_words_passes_through_the_driver(spark):
    words = spark.createDataFrame([("letter", 90), ("leter", 7), ("lettter", 8)], "word STRING, n LONG")
    for found in (spellings.near_words(words), spellings.group_spellings(words)):
        found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
