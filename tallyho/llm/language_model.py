"""Score documents with a language model: prediction by partial matching.

The model is a trie of byte contexts within words, from five bytes down to
none. A byte is predicted from the longest context in which it was seen. For each
longer context the model pays an escape, whose probability grows with the number
of different bytes seen there, and leaves those bytes out of the shorter
contexts (symbol exclusion). A word ends with a space; an empty word ends the text.

Each group of training texts, such as a language, has a trie of its own. A text's
probability is the mean of those that the tries give to the whole of it, weighted
with the groups' shares of the training texts.

The code length of a word doesn't depend on its neighbours, so each worker
computes it once and keeps it. Words and byte sequences can outgrow any machine: the
most frequent ones are sent to every executor, and the rest is joined.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import fold, read, staged
from tallyho.llm.tokens import slices

ORDER = 5
FREQUENT_WORDS = 200_000
FREQUENT_SEQUENCES = 1_000_000
# Byte sequences that make one part of the tries, about.
PART_SEQUENCES = 500_000
# The groups with most words have tries of their own; all others share one.
MOST_GROUPS = 7
KEPT_WORDS = 300_000
END = b""


def tokens(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case, then the end token."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), END]


def count_words(texts: DataFrame) -> DataFrame:
    """(word, group, n) over all rows of (text, group)."""

    def count(batches):
        groups: dict[str, Counter] = {}

        def counted():
            for group, words in groups.items():
                yield pd.DataFrame({"word": list(words), "group": group, "n": list(words.values())})
            groups.clear()

        for rows in batches:
            for text, group in zip(rows["text"], rows["group"]):
                groups.setdefault(group, Counter()).update(tokens(text))
                if sum(map(len, groups.values())) > KEPT_WORDS:
                    yield from counted()
        yield from counted()

    counts = texts.select("text", "group").mapInPandas(count, "word binary, group string, n long")
    return counts.groupBy("word", "group").agg(F.sum("n").alias("n"))


def _events(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every byte to predict: its word, the length of its context, and context and byte as one number.

    The space before a word belongs to the context.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    data = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8)
    starts = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(starts, lengths)
    context = np.minimum(place + 1, ORDER)
    code = data[1:].astype(np.uint64)
    for back in range(1, ORDER + 1):
        part = np.zeros(len(code), np.uint64)
        part[back - 1:] = data[:len(data) - back]
        code |= np.where(context >= back, part, 0).astype(np.uint64) << np.uint64(8 * back)
    return np.repeat(np.arange(len(words)), lengths), context, code


def _keys(size: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The length of each context, and context and byte, as one number above 0."""
    return size.astype(np.uint64) << np.uint64(56) | code


def _sizes_and_codes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = keys.astype(np.uint64)
    return (keys >> np.uint64(56)).astype(np.int64), keys & np.uint64((1 << 56) - 1)


def count_sequences(words: DataFrame) -> DataFrame:
    """(group, key, n): how often each byte follows its longest context, from (word, group, n)."""

    def count(batches):
        for rows in batches:
            for group, part in rows.groupby("group"):
                of, size, code = _events(list(part["word"]))
                yield (pd.DataFrame({"group": group, "key": _keys(size, code).astype(np.int64), "n": part["n"].to_numpy()[of]})
                       .groupby(["group", "key"], as_index=False).sum())

    return words.mapInPandas(count, "group string, key long, n long").groupBy("group", "key").agg(F.sum("n").alias("n"))


class ContextTrie:
    """Predict bytes by partial matching, from counts of byte sequences.

    A part of a larger trie takes the whole one's ``pairs``: the sorted codes of a byte after
    one other, and their counts.
    """

    def __init__(self, size: np.ndarray, code: np.ndarray, count: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        code, count = code.astype(np.uint64), count.astype(np.float64)
        self.levels = []
        held, held_count = np.empty(0, np.uint64), np.empty(0)
        for order in range(ORDER, -1, -1):  # a shorter context has seen what all longer ones have
            here = size == order
            mask = np.uint64((1 << 8 * (order + 1)) - 1)
            held, where = np.unique(np.concatenate([held & mask, code[here]]), return_inverse=True)
            held_count = np.bincount(where, np.concatenate([held_count, count[here]]), len(held))
            if order == 1 and pairs is not None:
                held, held_count = pairs
            contexts, which, kinds = np.unique(held >> np.uint64(8), return_inverse=True, return_counts=True)
            self.levels.append([held, held_count, contexts, np.bincount(which, held_count, len(contexts)), kinds.astype(float), None])
        self.levels.reverse()
        for order in range(1, ORDER + 1):  # what a context's bytes count in the next shorter one
            held, _, contexts, *_ = self.levels[order]
            below, below_count = self.levels[order - 1][:2]
            at = np.searchsorted(below, held & np.uint64((1 << 8 * order) - 1))
            self.levels[order][5] = np.bincount(np.searchsorted(contexts, held >> np.uint64(8)), below_count[at], len(contexts))
        self._find_longest(size, code)

    def _find_longest(self, size: np.ndarray, code: np.ndarray) -> None:
        """Keep the score of every byte that was seen after its longest context: most bytes need nothing else."""
        keys = _keys(size, code)
        order = np.argsort(keys)
        self.longest, scores = keys[order], np.zeros(len(keys))
        for length in range(1, ORDER + 1):
            held, held_count, contexts, sums, kinds, _ = self.levels[length]
            here = size == length
            at = np.searchsorted(contexts, code[here] >> np.uint64(8))
            scores[here] = np.log10(held_count[np.searchsorted(held, code[here])] / (sums[at] + kinds[at]))
        self.longest_scores = scores[order]

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def scores(self, words: int, of: np.ndarray, size: np.ndarray, code: np.ndarray) -> np.ndarray:
        """The log10 probability of each of ``words`` words with its ending space."""
        at, seen = self._find(self.longest, _keys(size, code))
        total = np.where(seen, self.longest_scores[at] if len(self.longest) else 0.0, 0.0)
        rest = ~seen
        total[rest] = self._escaping(size[rest], code[rest])
        return np.bincount(of, total, words)

    def _escaping(self, size: np.ndarray, code: np.ndarray) -> np.ndarray:
        """Scores of bytes that may need shorter contexts."""
        total, left = np.zeros(len(code)), np.arange(len(code))
        out_count, out_kinds = np.zeros(len(code)), np.zeros(len(code))  # what longer contexts exclude
        for order in range(ORDER, -1, -1):
            held, held_count, contexts, sums, kinds, below = self.levels[order]
            now = left[size[left] >= order]
            keys = code[now] & np.uint64((1 << 8 * (order + 1)) - 1)
            at, known = self._find(contexts, keys >> np.uint64(8))
            now, keys, at = now[known], keys[known], at[known]
            rest_kinds = kinds[at] - out_kinds[now]
            room = np.maximum(sums[at] - out_count[now] + rest_kinds, 1e-9)
            where, seen = self._find(held, keys)
            total[now[seen]] += np.log10(held_count[where[seen]] / room[seen])
            escaped = ~seen & (rest_kinds > 0)
            total[now[escaped]] += np.log10(rest_kinds[escaped] / room[escaped])
            out_kinds[now] = kinds[at]
            if below is not None:
                out_count[now] = below[at]
            done = np.zeros(len(code), bool)
            done[now[seen]] = True
            left = left[~done[left]]
        total[left] -= np.log10(np.maximum(256 - out_kinds[left], 1))
        return total


def predict_sequences(sequences: DataFrame, wanted: DataFrame, groups: list[str], part_size: int = PART_SEQUENCES) -> DataFrame:
    """(key, scores): what the trie of each of ``groups`` gives to the last byte of every ``wanted`` sequence (key).

    ``sequences`` (group, key, n) are dealt out by the last two bytes of their contexts. All
    contexts that end alike then meet in one part, which predicts like the whole trie.
    Only counts of single bytes after one other are needed in every part.
    """
    counts = sequences.groupBy("group", F.col("key").bitwiseAND(0xFFFF).alias("code")).agg(F.sum("n").alias("n")).toPandas().sort_values("code")
    pairs = [(part["code"].to_numpy(np.uint64), part["n"].to_numpy(float)) for part in (counts[counts["group"] == name] for name in groups)]
    shared = sequences.sparkSession.sparkContext.broadcast(pairs)

    def scored(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows.loc[rows["n"] == 0, "key"].to_numpy()
        scores = np.empty((len(asked), len(groups)))
        for i, name in enumerate(groups if len(asked) else []):
            held = rows[rows["group"] == name]
            trie = ContextTrie(*_sizes_and_codes(held["key"].to_numpy()), held["n"].to_numpy(), shared.value[i])
            scores[:, i] = trie.scores(len(asked), np.arange(len(asked)), *_sizes_and_codes(asked))
        # Without an explicit type, a part in which nothing is asked would make a column of numbers instead of lists.
        return pd.DataFrame({"key": asked, "scores": pd.Series(list(scores), dtype=object)})

    def predict(batches):
        waiting, count, enough = [], 0, part_size
        for batch in batches:
            waiting.append(batch)
            count += len(batch)
            if count >= enough:  # the last ending may go on in the next batch
                rows = pd.concat(waiting, ignore_index=True)
                cut = int(rows["ending"].searchsorted(rows["ending"].iat[-1]))
                if cut:
                    yield scored(rows[:cut])
                waiting, count = [rows[cut:]], len(rows) - cut
                enough = max(part_size, 2 * count)
        if waiting:
            yield scored(pd.concat(waiting, ignore_index=True))

    rows = sequences.select("group", "key", "n").union(wanted.select(F.lit(""), "key", F.lit(0)))
    dealt = rows.withColumn("ending", F.shiftright("key", 8).bitwiseAND(0xFFFF)).repartition("ending").sortWithinPartitions("ending")
    return dealt.mapInPandas(predict, "key long, scores array<double>")


def score_documents(documents: DataFrame, training: DataFrame, group_column: str | None = None,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score the whole texts of ``documents`` with a model learnt from ``training``.

    ``group_column`` of ``training`` names groups of similar texts, such as their
    language; a document's own group is never read.

    Returns one row per id: ``n_tokens``, ``n_known`` (tokens that training has),
    ``train_tokens``, ``base_score`` (log10 probability under smoothed word
    frequencies) and ``score`` (log10 probability under the byte model). Divide by
    ``n_tokens`` to compare texts of different lengths.

    A null or empty text is one end token. Without training rows every byte is as
    likely as any other. Rows that repeat an id are summed; a null id is scored
    like any other. Other columns are ignored, and an empty table gives no rows.
    """
    group = F.coalesce(F.col(group_column).cast("string"), F.lit("")) if group_column else F.lit("")
    learnt = training.select(F.col(text_column).alias("text"), group.alias("group"))
    shares = learnt.groupBy("group").count().orderBy(F.desc("count"), "group").limit(MOST_GROUPS).collect()
    large = [row["group"] for row in shares]
    learnt = learnt.withColumn("group", F.when(F.col("group").isin(large), F.concat(F.lit("="), "group")).otherwise("others"))
    grouped = staged(count_words(learnt), "grouped-word-counts")
    texts_of = {row["group"]: row["n"] for row in grouped.where(F.col("word") == F.lit(bytearray(END))).collect()}
    groups = sorted(texts_of) or [""]
    weights = np.log10([texts_of[name] / sum(texts_of.values()) for name in groups]) if texts_of else np.zeros(1)

    words = staged(grouped.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room = total + 0.5 * (kinds + 1)
    sequences = staged(count_sequences(grouped), "byte-sequences")
    usual = sequences.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(FREQUENT_SEQUENCES)
    predicted = staged(predict_sequences(sequences, usual, groups), "frequent-sequences").orderBy("key").toArrow()
    keys = predicted["key"].to_numpy().astype(np.uint64)
    chances = predicted["scores"].combine_chunks().flatten().to_numpy().reshape(-1, len(groups))
    del predicted
    # Written first: sorting for the top rows then keeps them on the executors, and they reach the driver in parts.
    top = staged(words.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS), "frequent-words")
    frequent_logs = {bytes(row["word"]): float(np.log10((row["n"] + 0.5) / room)) for row in top.toLocalIterator()}
    shared = documents.sparkSession.sparkContext.broadcast((keys, chances, frequent_logs))
    del keys, chances
    names = ["id", "row", "word", "key", "n", "n_tokens", "n_known", "base", "scores"]

    def score(batches):
        keys, chances, frequent = shared.value
        place: dict[bytes, int] = {}
        table = np.zeros((0, len(groups)))
        rare_keys: dict[bytes, list[int]] = {}  # the sequences of each word that must be joined
        for batch in batches:
            for rows in slices(batch, 2000):
                counts = [Counter(tokens(text)) for text in rows["text"]]
                if len(place) > KEPT_WORDS:
                    place, table, rare_keys = {}, table[:0], {}
                new = sorted(set().union(*counts).difference(place))
                if new:
                    place.update(zip(new, range(len(place), len(place) + len(new))))
                    of, size, code = _events(new)
                    wanted = _keys(size, code)
                    at, seen = ContextTrie._find(keys, wanted)
                    table = np.concatenate([table, np.stack([np.bincount(of[seen], chances[at[seen], i], len(new)) for i in range(len(groups))], axis=1)])
                    for word, key in zip(of[~seen].tolist(), wanted[~seen].tolist()):
                        rare_keys.setdefault(new[word], []).append(key)
                out = []
                for doc_id, row, words in zip(rows["id"], rows["row"], counts):
                    many = np.fromiter(words.values(), float, len(words))
                    scores = many @ table[np.fromiter(map(place.__getitem__, words), np.int64, len(words))] + weights
                    rare = set(words).difference(frequent)
                    usual = words.keys() - rare
                    out += [(doc_id, row, word, 0, words[word], 0, 0, 0.0, None) for word in rare]
                    out += [(doc_id, row, b"", key, words[word], 0, 0, 0.0, None) for word in words.keys() & rare_keys.keys() for key in rare_keys[word]]
                    # No word holds a space, so this row meets no count in the join.
                    out.append((doc_id, row, b" %d" % row, 0, 0, int(many.sum()), sum([words[w] for w in usual]),
                                sum([frequent[w] * words[w] for w in usual]), scores))
                yield pd.DataFrame(out, columns=names)

    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
    parts = staged(texts.mapInPandas(score, "id long, row long, word binary, key long, n long, n_tokens long, n_known long, base double, scores array<double>"),
                   "scored-words")
    # Each text's score under every trie is complete before the tries are weighed against each other.
    rest = parts.where("key > 0").select("id", "row", "key", "n")
    added = (rest.join(predict_sequences(sequences, rest.select("key").distinct(), groups), "key")
             .select("id", "row", F.transform("scores", lambda score: score * F.col("n"))))
    best = F.array_max("scores")
    mixed = (parts.where("n_tokens > 0").select("id", "row", "scores").union(added).groupBy("id", "row")
             .agg(F.array(*[F.sum(F.get("scores", F.lit(i))) for i in range(len(groups))]).alias("scores"))
             .select("id", (best + F.log10(F.aggregate("scores", F.lit(0.0), lambda total, score: total + F.pow(F.lit(10.0), score - best)))).alias("score")))
    count = F.coalesce("found", F.lit(0))
    counted = parts.where("key = 0").join(words.withColumnRenamed("n", "found"), "word", "left").select(
        "id", "n_tokens", (F.col("n_known") + F.when(count > 0, F.col("n")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.col("n") * F.log10((count + 0.5) / room)).alias("base_score"), F.lit(0.0).alias("score"))
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "n_known", "base_score", "score")]
    return (counted.union(mixed.select("id", F.lit(0), F.lit(0), F.lit(0.0), "score")).groupBy("id").agg(*sums)
            .select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model learnt from four fifths of them."""
    documents = read(spark, base_dir, "documents", "doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 1
    scored = score_documents(documents, documents.where(~held_out), group_column="lang")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
