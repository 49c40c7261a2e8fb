"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its distinct five-word shingles. Two documents are
linked when their sets have a Jaccard similarity of 0.75 or more.

1.  Every text gets a fingerprint of its whole set, and copies with equal sets
    continue as one document.
2.  A signature of 32 MinHash values of 16 bits is split into 8 chunks of 4.
    By the pigeonhole principle, two signatures that differ in at most 15
    values have a chunk with at most one error. Leaving out each value of a
    chunk in turn enumerates those errors, so an equality join on the remaining
    three values finds every such pair. At a similarity of 0.75 a pair has no
    such chunk with a probability of 2 in 100,000.
3.  256 further values of 8 bits estimate the similarity of pairs that share a
    key. Pairs within four standard deviations of the limit go on.
4.  These pairs are confirmed on the full shingle sets. First each document is
    compared with the likeliest earlier one, which joins large groups of copies
    with few comparisons. Then the documents of each bucket that still holds
    several groups meet with their sets, and only links that join groups leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read, staged
from tallyho.llm.components import connected_components

SHINGLE_WORDS = 5
CHUNKS, CHUNK_VALUES, FILTER_VALUES = 8, 4, 256
VALUES = CHUNKS * CHUNK_VALUES
LEAST_ESTIMATE = 0.64
# Documents of one bucket that are compared with each other in one step.
BLOCK = 1024

_random = np.random.default_rng(20240501)
_FACTORS = _random.integers(0, 2**31, VALUES + FILTER_VALUES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _random.integers(0, 2**32, VALUES + FILTER_VALUES, dtype=np.uint32)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a whole text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:count].copy()
    for i in range(1, SHINGLE_WORDS):
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[i:count + i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed)


def _signature(hashes: np.ndarray) -> bytes:
    """32 values of 16 bits, then 256 values of 8 bits."""
    folded = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(_FACTORS), 2**32 - 1, np.uint32)
    for i in range(0, len(folded), 512):
        least = np.minimum(least, (folded[i:i + 512, None] * _FACTORS + _OFFSETS).min(axis=0))
    mixed = least * np.uint32(0x9E3779B1)
    return (mixed[:VALUES] >> np.uint32(16)).astype("<u2").tobytes() + (mixed[VALUES:] >> np.uint32(24)).astype(np.uint8).tobytes()


def _sign(batches):
    for rows in batches:
        sets = [shingles(text) for text in rows["text"]]
        yield pd.DataFrame({
            "id": rows["id"], "n_shingles": [len(s) for s in sets],
            "fingerprint": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
            "signature": [_signature(s) if len(s) else None for s in sets]})


def _key_values(signatures) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), np.uint8).reshape(-1, 2 * VALUES + FILTER_VALUES)


def _chunk_keys(batches):
    """Emit a document under each chunk with each one of its values left out."""
    for rows in batches:
        if not len(rows):
            continue
        values = _key_values(rows["signature"])[:, :2 * VALUES].copy().view("<u2").astype(np.int64)
        ids = rows["id"].to_numpy()
        for chunk in range(CHUNKS):
            for left_out in range(CHUNK_VALUES):
                key = np.full(len(ids), chunk * CHUNK_VALUES + left_out, np.int64)
                for i in range(CHUNK_VALUES):
                    if i != left_out:
                        key = key << 16 | values[:, chunk * CHUNK_VALUES + i]
                yield pd.DataFrame({"key": key, "id": ids})


def _estimates(checks: np.ndarray, i: int) -> np.ndarray:
    """Estimated similarities of document ``i`` of a bucket with all documents before it."""
    return ((checks[:i] == checks[i]).mean(axis=1) - 1 / 256) / (1 - 1 / 256)


def _met_here(group: pd.DataFrame, i: int) -> np.ndarray:
    """Which documents before ``i`` it is to be compared with: where two blocks meet, only those of the other one."""
    block = group["block"].to_numpy()
    return (block[:i] != block[i]) | (group["low"].iat[0] == group["high"].iat[0])


def _likeliest(group: pd.DataFrame) -> pd.DataFrame:
    """The likeliest earlier copy (a) of each document (b) of one bucket, or of two blocks of it."""
    ids, checks, found = group["id"].to_numpy(), _key_values(group["signature"])[:, 2 * VALUES:], []
    for i in range(1, len(group)):
        estimates = np.where(_met_here(group, i), _estimates(checks, i), -1)
        best = int(np.argmax(estimates))
        if estimates[best] >= LEAST_ESTIMATE:
            found.append((ids[best], ids[i], estimates[best]))
    return pd.DataFrame(found, columns=["a", "b", "estimate"])


def _first_shared(values: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The number of the first key that each signature of ``values`` shares with ``other``."""
    errors = (values != other).reshape(-1, CHUNKS, CHUNK_VALUES)
    wrong = errors.sum(axis=2)
    chunk, at = np.argmax(wrong <= 1, axis=1), np.arange(len(values))
    return chunk * CHUNK_VALUES + np.where(wrong[at, chunk] == 1, np.argmax(errors[at, chunk], axis=1), 0)


def _links_between(least_percent: int):
    """Links that join the groups of one bucket, or of two blocks of it, confirmed on full sets.

    Groups that a link has joined are not compared further, so there are fewer links than documents.
    """

    def links(group: pd.DataFrame) -> pd.DataFrame:
        ids, component, matrix = group["id"].to_numpy(), group["component"].to_numpy().copy(), _key_values(group["signature"])
        values, checks = matrix[:, :2 * VALUES].copy().view("<u2"), matrix[:, 2 * VALUES:]
        number = group["key"].iat[0] >> 16 * (CHUNK_VALUES - 1)
        lengths = np.fromiter(map(len, group["shingles"]), np.int64, len(group)) // 8
        kinds, places = np.unique(np.frombuffer(b"".join(group["shingles"]), np.uint64), return_inverse=True)
        sets, held, found = np.split(places, np.cumsum(lengths)[:-1]), np.zeros(len(kinds), bool), []
        for i in range(1, len(group)):
            likely = np.flatnonzero((component[:i] != component[i]) & _met_here(group, i) & (_estimates(checks, i) >= LEAST_ESTIMATE))
            # A pair counts only under the first key that it shares.
            likely = likely[_first_shared(values[likely], values[i]) == number]
            held[sets[i]] = True
            for j in likely:
                if component[j] == component[i]:
                    continue
                shared = np.count_nonzero(held[sets[j]])
                if 100 * shared >= least_percent * (lengths[i] + lengths[j] - shared):
                    found.append((ids[j], ids[i]))
                    component[component == component[j]] = component[i]
            held[sets[i]] = False
        return pd.DataFrame(found, columns=["a", "b"])

    return links


def _in_buckets(members: DataFrame, find, schema: str) -> DataFrame:
    """Apply ``find`` to the documents of each bucket, from rows (key, id, n, signature, ...).

    A bucket of many documents is dealt out in blocks, and every two blocks
    meet in one group of at most about two blocks, so no task holds a bucket.
    """

    def search(batches):
        held = None
        for rows in batches:  # sorted by bucket; a bucket may span batches
            rows = rows if held is None else pd.concat([held, rows], ignore_index=True)
            if not len(rows):
                continue
            where = rows[["key", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (where[1:] != where[:-1]).any(axis=1)])
            found = [find(rows.iloc[a:b]) for a, b in zip(starts[:-1], starts[1:])]
            found = [pairs for pairs in found if len(pairs)]
            held = rows.iloc[starts[-1]:]
            if found:
                yield pd.concat(found)
        if held is not None and len(held):
            found = find(held)
            if len(found):
                yield found

    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = (members.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other", "n"))
    return dealt.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", "id").mapInPandas(search, schema)


def _shingle_sets(batches):
    for rows in batches:
        yield pd.DataFrame({"id": rows["id"], "shingles": [shingles(text).tobytes() for text in rows["text"]]})


def _confirm(least_percent: int):
    def confirm(batches):
        last, last_set = None, None
        for rows in batches:
            linked = []
            for a, text_a, text_b in zip(rows["a"], rows["text_a"], rows["text_b"]):
                if a != last:
                    last, last_set = a, shingles(text_a)
                other = shingles(text_b)
                shared = len(np.intersect1d(last_set, other, assume_unique=True))
                linked.append(100 * shared >= least_percent * (len(last_set) + len(other) - shared))
            yield rows.loc[linked, ["a", "b"]]

    return confirm


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    least_percent: int = 75) -> DataFrame:
    """Group the documents whose shingle sets have a Jaccard similarity of 0.75 or more.

    Returns one row per input row: the id, ``n_shingles``, ``component_id`` (the
    smallest id that links lead to, its own included) and ``kept`` (true for
    the row whose id that is). ``least_percent`` can be raised above 75, the
    similarity that the signatures are made for.

    Null and empty texts and texts without words have no shingles and are
    linked with nothing. Repeated ids with equal texts each get a row; rows
    with a null id are left alone (``component_id`` null, kept). Other columns
    are ignored, and an empty table gives an empty result.
    """
    if least_percent < 75:
        raise ValueError("signatures are made for similarities of 75 percent or more")
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = staged(texts.mapInPandas(_sign, "id long, n_shingles long, fingerprint binary, signature binary"), "signatures")
    copies = (signed.where("fingerprint is not null and id is not null").groupBy("fingerprint")
              .agg(F.min("id").alias("first"), F.min("signature").alias("signature")))
    firsts = staged(copies, "distinct-sets")

    keys = firsts.select(F.col("first").alias("id"), "signature").mapInPandas(_chunk_keys, "key long, id long")
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(keys.join(shared, "key").join(
        firsts.select(F.col("first").alias("id"), "signature"), "id"), "bucket-members")
    involved = members.select("id").distinct()
    compared = staged(texts.join(involved, "id", "left_semi").dropDuplicates(["id"]), "compared-texts")

    # One key per chunk is enough here: this step only saves comparisons, and the next one uses all keys.
    first_keys = members.where(F.shiftright("key", 16 * (CHUNK_VALUES - 1)) % CHUNK_VALUES == 0)
    pairs = (_in_buckets(first_keys, _likeliest, "a long, b long, estimate double")
             .groupBy("b").agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a")))
    links = staged(pairs.join(compared.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
                   .join(compared.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
                   .select("a", "b", "text_a", "text_b").mapInPandas(_confirm(least_percent), "a long, b long"), "links")
    groups = connected_components(links)

    apart = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = apart.groupBy("key").agg(F.min("component").alias("lowest"), F.max("component").alias("highest"))
    apart = staged(apart.join(mixed.where("lowest < highest").select("key"), "key", "left_semi"), "mixed-buckets")
    sets = compared.join(apart.select("id").distinct(), "id", "left_semi").mapInPandas(_shingle_sets, "id long, shingles binary")
    more = staged(_in_buckets(apart.join(sets, "id"), _links_between(least_percent), "a long, b long"), "more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more))

    of_set = (firsts.join(groups.withColumnRenamed("id", "first"), "first", "left")
              .select("fingerprint", F.coalesce("component", "first").alias("component_id")))
    return (signed.join(of_set, "fingerprint", "left")
            .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near copies, and whether it is the one to keep."""
    return near_duplicates(read(spark, base_dir, "documents", "doc_id", "text"))
