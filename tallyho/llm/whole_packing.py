"""Pack documents whole into as few sequences as possible.

At most two documents above a third of a sequence fit together, so these are matched
first: from the longest down, each with the longest that still fits. The
shorter ones then fill the gaps, from the longest down, each the smallest gap that holds
it. Only documents longer than a sequence are cut.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read
from tallyho.llm.tokens import encoder, read_tokenizer, slices

CAPACITY = 2048
# Tokens that a task packs together. With thousands of sequences at a time, the few that stay open don't count.
TOKENS_AT_ONCE = 8_000_000
SCHEMA = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def pack_lengths(lengths: Iterable[int], capacity: int) -> list[list[int]]:
    """Groups of places in ``lengths``; the lengths of a group add up to at most ``capacity``."""
    order = sorted(enumerate(lengths), key=lambda item: item[1])
    large = [item for item in order if 3 * item[1] > capacity]
    small = order[:len(order) - len(large)]
    groups: list[list[int]] = []
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps = 0  # bit n is set where a group has a gap of n

    def place(group: int, gap: int) -> int:
        by_gap[gap].append(group)
        return gaps | 1 << gap

    sizes = [size for _, size in large]
    while large:
        (at, size), _ = large.pop(), sizes.pop()
        partner = bisect_right(sizes, capacity - size) - 1
        groups.append([at])
        gap = capacity - size
        if partner >= 0:
            groups[-1].append(large.pop(partner)[0])
            gap -= sizes.pop(partner)
        gaps = place(len(groups) - 1, gap)
    for at, size in reversed(small):
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            group = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            group, gap = len(groups), capacity
            groups.append([])
        groups[group].append(at)
        gaps = place(group, gap - size)
    return groups


def pack_whole(documents: DataFrame, definition: str, end_id: int, capacity: int = CAPACITY, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Pack the tokens of documents, each followed by ``end_id``, into sequences of at most ``capacity``.

    ``definition`` is the text of a tokenizer file. Returns one row per piece: ``doc_id``, its
    number ``piece`` and ``start`` in the document, ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``sequence_id`` and the ``offset`` there. Only documents longer than ``capacity``
    have several pieces; all but the first are then full. Each task packs its own documents, so nothing is
    shuffled, and a task that runs again gives the same rows.

    A null or empty text is one end token. Repeated rows are packed each, a null id is kept,
    other columns are ignored, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")
    names = [column.split()[0] for column in SCHEMA.split(", ")]

    def pack(batches):
        tokenizer, first = encoder(shared.value), TaskContext.get().partitionId() << 36
        waiting, tokens = [], 0  # (doc_id, piece, start, length, ids)

        def packed():
            nonlocal first
            rows = []
            for number, group in enumerate(pack_lengths([piece[3] for piece in waiting], capacity), first):
                offset = 0
                for at in group:
                    rows.append((*waiting[at], number, offset))
                    offset += waiting[at][3]
            first = rows[-1][5] + 1
            return [pd.DataFrame(part, columns=names).astype({"doc_id": "Int64"}) for part in
                    (rows[i:i + 10_000] for i in range(0, len(rows), 10_000))]

        for batch in batches:
            for rows in slices(batch):
                for doc_id, ids in zip(rows["doc_id"], tokenizer.encode(rows["text"])):
                    ids, doc_id = ids + end, None if pd.isna(doc_id) else int(doc_id)
                    count, start = len(ids) // 4, 0
                    tokens += count
                    for number, stop in enumerate(range((count - 1) % capacity + 1, count + 1, capacity)):
                        waiting.append((doc_id, number, start, stop - start, ids[4 * start:4 * stop]))
                        start = stop
                if tokens >= TOKENS_AT_ONCE:
                    yield from packed()
                    waiting, tokens = [], 0
        if waiting:
            yield from packed()

    rows = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInPandas(pack, SCHEMA)


def whole_packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed whole for a context of 2048 tokens."""
    pieces = pack_whole(read(spark, base_dir, "documents", "doc_id", "text"), read_tokenizer("byte_bpe_50k.json"), end_id=0)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
