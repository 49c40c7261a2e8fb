"""Toxicity of documents from their nearest labelled examples.

Examples and documents are TF-IDF vectors over all words of the examples, weighted
with how clearly a word leans to one label: a few insults then count for more than
the prose around them, and no word is left out.

Beginnings of words count as words, since insults are often inflected or compounded.

The examples form an inverted index, and a document's cosines with all of them are the
sum over its words' lists. Words that many examples share come from a matrix product
instead. Most words lean to neither label and weigh little: together they can add no more
than the product of their lengths in both texts. They are summed only for the examples that
this could bring near. So the nearest examples are exact.

Near examples vote with the square of their cosine, together with the share of toxic
documents as a prior. That makes the score a probability, and the examples its evidence.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import fold, read, staged

# Labelled documents that the model learns from, at most.
MOST_EXAMPLES = 20_000
# What a word counts that leans to neither label; clear insults reach hundreds.
LEAST_LEANING = 0.5
NEIGHBOURS = 15
PRIOR_WEIGHT = 0.5
# Letters of a word's beginning.
BEGINNING = 5
# A word in more than this share of the examples is common.
COMMON_SHARE = 1 / 24
# The words that weigh least are light; they hold this share of the examples' squared lengths.
LIGHT_SHARE = 0.01
# Documents that are compared together.
DOCUMENTS = 200
# Entries of the index that are handled together while it is made.
ENTRIES = 1_000_000
# Cosines are rounded to this many places, so that equal examples tie.
PLACES = 6


def word_hashes(text: Column) -> Column:
    """The 64-bit hashes of a text's words, and of the beginnings of longer words; none for null."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    longer = F.filter(words, lambda word: F.length(word) > BEGINNING)
    return F.concat(F.transform(words, lambda word: F.xxhash64(word)),
                    F.transform(longer, lambda word: F.xxhash64(F.substring(word, 1, BEGINNING), F.lit("-"))))


def word_counts(lists: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For lists of hashes: the row, place in the sorted ``vocabulary`` and count of each known word, row by row."""
    hashes = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    if not len(vocabulary):
        return rows[:0], rows[:0], rows[:0]
    # Sorted hashes are found faster, since neighbours share the way through the vocabulary.
    order = np.argsort(hashes)
    hashes, rows = hashes[order], rows[order]
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[at] == hashes
    pairs, counts = np.unique(rows[known] * len(vocabulary) + at[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


def unit_vectors(rows: np.ndarray, words: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weight of each word in its row, where every row has length 1."""
    found = (1 + np.log(counts, dtype=float)) * weights[words]
    return found / np.sqrt(np.bincount(rows, found ** 2))[rows]


def _slices(count: int) -> list[slice]:
    """Slices of ``ENTRIES`` of so many entries, to save memory."""
    return [slice(start, start + ENTRIES) for start in range(0, count, ENTRIES)]


def _places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of all entries of lists, one list after the other."""
    places = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    places += np.arange(len(places))
    return places


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each list, where ``values`` holds one list after the other."""
    sums, filled = np.zeros(len(lengths)), lengths > 0
    if len(values):
        sums[filled] = np.add.reduceat(values, (np.cumsum(lengths) - lengths)[filled], dtype=float)
    return sums


class ExampleIndex:
    """Exact nearest examples by cosine, from the (row, word, weight) of all examples' words.

    ``ids`` and ``labels`` belong to the rows.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, words: np.ndarray, weights: np.ndarray, word_count: int):
        self.ids, self.labels = ids, labels.astype(float)
        lengths, squares = np.bincount(words, minlength=word_count), np.zeros(word_count)
        for held in _slices(len(words)):
            squares += np.bincount(words[held], weights[held].astype(float) ** 2, word_count)
        by_weight = np.argsort(squares / np.maximum(lengths, 1), kind="stable")
        light = np.zeros(word_count, bool)
        light[by_weight[np.cumsum(squares[by_weight]) <= LIGHT_SHARE * squares.sum()]] = True
        # Heavy words get the first numbers, and frequent ones before rare ones. What is often needed so lies close together in memory.
        ranked = np.lexsort((-lengths, light))
        self.numbers = np.empty(word_count, np.int32)
        self.numbers[ranked] = np.arange(word_count)
        self.heavy = word_count - np.count_nonzero(light)
        order = np.argsort(self.numbers[words], kind="stable")
        self.examples, self.weights = rows[order], weights[order].astype(np.float32, copy=False)
        del order
        self.lengths = lengths[ranked]
        # Where the list of each word begins.
        self.starts = np.cumsum(self.lengths) - self.lengths
        # The weights of the common heavy words, which have the first numbers, in all examples.
        self.table = np.zeros((np.count_nonzero(self.lengths[:self.heavy] > COMMON_SHARE * len(ids)), len(ids)), np.float32)
        for word, row in enumerate(self.table):
            held = slice(self.starts[word], self.starts[word] + self.lengths[word])
            row[self.examples[held]] = self.weights[held]
        self._keep_light_words()

    def _keep_light_words(self) -> None:
        """Keep the light words example by example as well, with their length in each."""
        first = self.lengths[:self.heavy].sum()
        order = np.argsort(self.examples[first:], kind="stable")
        self.light_counts = np.bincount(self.examples[first:], minlength=len(self.ids))
        self.light_starts = np.cumsum(self.light_counts) - self.light_counts
        self.light_words = np.repeat(np.arange(len(self.lengths) - self.heavy, dtype=np.int32), self.lengths[self.heavy:])[order]
        self.light_weights = self.weights[first:][order]
        self.light_lengths = np.sqrt(_sums(self.light_weights ** 2, self.light_counts))
        # The light words' weights in the document at hand.
        self.asked = np.zeros(len(self.lengths) - self.heavy, np.float32)

    def _common_part(self, ends: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The common words' part of the cosines of documents with all examples."""
        documents = np.zeros((len(ends) - 1, len(self.table)), np.float32)
        rows, held = np.repeat(np.arange(len(ends) - 1), np.diff(ends)), words < len(self.table)
        documents[rows[held], words[held]] = weights[held]
        return documents @ self.table

    def nearest(self, ends: np.ndarray, words: np.ndarray, weights: np.ndarray, count: int = NEIGHBOURS) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each document the cosines and places of its nearest examples, nearest first; ties go to the smaller id.

        Document i has the words and weights from ``ends[i]`` to ``ends[i + 1]``.
        """
        words = self.numbers[words]
        return [self._nearest(cosines.astype(float), words[start:end], weights[start:end], count)
                for cosines, start, end in zip(self._common_part(ends, words, weights), ends[:-1], ends[1:])]

    def _nearest(self, cosines: np.ndarray, words: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Complete the ``cosines`` of one document by the words that are not in the table."""
        light = words >= self.heavy
        listed = (words >= len(self.table)) & ~light
        cosines += self._listed_part(words[listed], weights[listed])
        places, cosines = self._with_light_part(cosines, words[light], weights[light], count)
        cosines = np.round(cosines, PLACES)
        least = np.partition(cosines, -count)[-count] if len(cosines) > count else 0.0
        held = np.flatnonzero((cosines >= least) & (cosines > 0))
        held = held[np.lexsort((self.ids[places[held]], -cosines[held]))[:count]]
        return cosines[held], places[held]

    def _listed_part(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The part of the ``words`` in the cosines with all examples, from the words' lists."""
        lengths = self.lengths[words]
        at = _places(self.starts[words], lengths)
        return np.bincount(self.examples.take(at), self.weights.take(at) * np.repeat(weights, lengths), len(self.ids))

    def _with_light_part(self, cosines: np.ndarray, words: np.ndarray, weights: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The places of all examples that can be among the nearest, and their ``cosines`` with the light ``words`` added."""
        # What the light words add at most; a little more, for what rounding may add.
        reach = np.sqrt(weights @ weights) * self.light_lengths + 10 * 10.0 ** -PLACES
        least = np.partition(cosines, -count)[-count] if len(cosines) > count else 0.0
        near = np.flatnonzero(cosines + reach >= least)
        if self.light_counts[near].sum() > self.lengths[words].sum():
            return near, cosines[near] + self._listed_part(words, weights)[near]
        self.asked[words - self.heavy] = weights
        added = self._light_part(near)
        self.asked[words - self.heavy] = 0
        return near, cosines[near] + added

    def _light_part(self, examples: np.ndarray) -> np.ndarray:
        """The part of the light words that are ``asked`` in the cosines with some ``examples``."""
        counts = self.light_counts[examples]
        at = _places(self.light_starts[examples], counts)
        return _sums(self.asked.take(self.light_words.take(at)) * self.light_weights.take(at), counts)


class Examples:
    """What tasks need to know of the examples, in few bytes; each Python process makes its index from that."""

    def __init__(self, vocabulary: np.ndarray, weights: np.ndarray, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray,
                 words: np.ndarray, counts: np.ndarray):
        self.vocabulary, self.weights, self.ids, self.labels = vocabulary, weights, ids, labels
        order = np.argsort(words, kind="stable")
        self.rows = rows[order].astype(np.min_scalar_type(len(ids)))
        self.counts = counts[order].astype(np.min_scalar_type(counts.max(initial=0)))
        self.frequencies = np.bincount(words, minlength=len(vocabulary)).astype(np.int32)

    @cached_property
    def index(self) -> ExampleIndex:
        words = np.repeat(np.arange(len(self.vocabulary), dtype=np.int32), self.frequencies)
        # Weighted in slices, since every process of an executor does this at the same time.
        plain = lambda held: (1 + np.log(self.counts[held], dtype=float)) * self.weights[words[held]]
        squares = np.zeros(len(self.ids))
        for held in _slices(len(words)):
            squares += np.bincount(self.rows[held], plain(held) ** 2, len(squares))
        weights, lengths = np.empty(len(words), np.float32), np.sqrt(squares)
        for held in _slices(len(words)):
            weights[held] = plain(held) / lengths[self.rows[held]]
        return ExampleIndex(self.ids, self.labels, self.rows, words, weights, len(self.vocabulary))


def _leanings(toxic: np.ndarray, rows: np.ndarray, words: np.ndarray, word_count: int) -> np.ndarray:
    """How clearly each word's share of examples differs between the labels.

    That is the likelihood ratio of two shares against a single one (G squared), which holds for rare words too.
    """
    ratio, both = np.zeros(word_count), np.bincount(words, minlength=word_count)
    for label in (0, 1):
        of = np.count_nonzero(toxic == label)
        held = np.bincount(words[toxic[rows] == label], minlength=word_count)
        for seen, expected in ((held, both * of / len(toxic)), (of - held, (len(toxic) - both) * of / len(toxic))):
            ratio += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    return np.maximum(ratio, 0)


def _known_words(hashed: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each row of (id, words) with the places of its known words in the ``vocabulary`` and their counts."""

    def known(batches):
        for batch in (batch.slice(start, DOCUMENTS) for batch in batches for start in range(0, len(batch), DOCUMENTS)):
            rows, words, counts = word_counts(batch["words"], vocabulary)
            ends = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(values.astype(np.int32))) for values in (words, counts)]
            yield pa.RecordBatch.from_arrays([batch["id"], *lists], ["id", "words", "counts"])

    return hashed.mapInArrow(known, "id long, words array<int>, counts array<int>")


def _inverse_frequencies(known: DataFrame, word_count: int) -> np.ndarray:
    """The inverse document frequency of each word over all rows of (words)."""

    def count(batches):
        # The last number counts the rows.
        found = np.zeros(word_count + 1, np.int64)
        for batch in batches:
            found += np.bincount(batch["words"].flatten().to_numpy(), minlength=len(found))
            found[-1] += len(batch)
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(found[held])], ["word", "n"])

    found = known.select("words").mapInArrow(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(word_count + 1)
    counts[found["word"].to_numpy()] = found["n"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def score_toxicity(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic") -> DataFrame:
    """Score every text of ``documents`` with examples from ``labels`` (id, label).

    Returns one row per row of ``documents``: the id, ``score`` from 0 to 1, and
    ``evidence``, the ids of up to three nearest examples.

    At most ``MOST_EXAMPLES`` labelled documents, chosen by a hash of their id, make
    up the model; word frequencies count all documents. Null and empty texts, and
    texts without any of the examples' words, get the share of toxic documents among such
    examples. Null labels teach nothing. Without examples every score is 0. Other
    columns are ignored, and an empty table gives no rows.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    hashed = texts.select("id", word_hashes(F.col("text")).alias("words"))
    chosen = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where("id is not null and toxic in (0, 1)")
              .orderBy(F.xxhash64("id"), "id").limit(MOST_EXAMPLES))
    examples = texts.join(F.broadcast(chosen), "id").select("id", word_hashes(F.col("text")).alias("words"), "toxic").toArrow()
    ids, toxic = examples["id"].to_numpy(), examples["toxic"].to_numpy()
    lists = examples["words"].combine_chunks()
    vocabulary = np.unique(lists.flatten().to_numpy())
    # Counted in slices, to save the driver's memory.
    parts = [[part.astype(np.int32) for part in word_counts(lists.slice(start, DOCUMENTS), vocabulary)] for start in range(0, max(len(lists), 1), DOCUMENTS)]
    for i, (rows, _, _) in enumerate(parts):
        rows += i * DOCUMENTS
    del examples, lists
    rows, words, counts = map(np.concatenate, zip(*parts))
    del parts
    # Stored, since both the frequencies and the scores need them.
    known = staged(_known_words(hashed, vocabulary), "known-words", compression="zstd")
    weights = _inverse_frequencies(known, len(vocabulary)) * (_leanings(toxic, rows, words, len(vocabulary)) + LEAST_LEANING)
    prior = toxic.sum() / max(len(toxic), 1)
    silent = toxic[np.bincount(rows, minlength=len(toxic)) == 0]
    without_words = float((silent.sum() + prior) / (len(silent) + 1))
    shared = documents.sparkSession.sparkContext.broadcast(Examples(vocabulary, weights, ids, toxic, rows, words, counts))
    del vocabulary, weights, rows, words, counts

    def score(batches):
        examples = shared.value
        index = examples.index
        for batch in (batch.slice(start, DOCUMENTS) for batch in batches for start in range(0, len(batch), DOCUMENTS)):
            rows = np.repeat(np.arange(len(batch)), batch["words"].value_lengths().to_numpy())
            words, counts = (batch[name].flatten().to_numpy() for name in ("words", "counts"))
            scores, evidence = np.full(len(batch), without_words), [[]] * len(batch)
            held, starts = np.unique(rows, return_index=True)
            found = index.nearest(np.append(starts, len(rows)), words, unit_vectors(rows, words, counts, examples.weights)) if len(held) else []
            for row, (cosines, places) in zip(held, found):
                votes = cosines ** 2
                scores[row] = (votes @ index.labels[places] + PRIOR_WEIGHT * prior) / (votes.sum() + PRIOR_WEIGHT)
                evidence[row] = index.ids[places[:3]].tolist()
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(scores.clip(0, 1)), pa.array(evidence, pa.list_(pa.int64()))],
                                             [id_column, "score", "evidence"])

    return known.mapInArrow(score, f"`{id_column}` long, score double, evidence array<long>")


def toxicity_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labels."""
    held_out = fold("doc_id", 4) == 2
    labels = read(spark, base_dir, "labels", "doc_id", "toxic").where(~held_out)
    scored = score_toxicity(read(spark, base_dir, "documents", "doc_id", "text"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
