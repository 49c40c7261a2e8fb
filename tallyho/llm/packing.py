"""Hierarchical packing of documents into sequences of several lengths.

The windows are 1024, 512, 256 and 128 tokens long. A document first fills
whole windows of the longest kind, and its rest goes to the shortest window that
holds it. Each kind is packed from the longest down: a window opens with its own
longest piece, and shorter pieces fill its gap, the best-fitting first. Only
when none fits whole is one cut. So every window is full, and only the few
pieces left at the end of a task are cut to powers of two.

Windows of one kind form step groups with equal numbers of tokens, so that the
steps of a training run cost the same whichever length they use.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.common import read
from tallyho.llm.tokens import encoder, read_tokenizer, slices

WINDOWS = (1024, 512, 256, 128)
STEP_TOKENS = 65_536
HELD_TOKENS = 2_000_000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long, window int, step_id long")


class Packer:
    """Pack the documents of one task; at most about ``HELD_TOKENS`` tokens wait at a time."""

    def __init__(self, task: int, windows: tuple[int, ...] = WINDOWS, step_tokens: int = STEP_TOKENS):
        self.windows = tuple(sorted(windows, reverse=True))
        self.step_tokens = step_tokens
        self.base = task << 36
        self.sequences = 0
        self.made = dict.fromkeys(self.windows, 0)
        self.pool: list[tuple] = []  # (length, number, doc_id, start, ids, doc_tokens), by length
        self.number = self.waiting = 0
        self.rows: list[tuple] = []

    def _hold(self, piece: tuple) -> None:
        self.number += 1
        insort(self.pool, (piece[0], self.number, *piece[1:]))

    def _emit(self, pieces: list[tuple], window: int) -> None:
        steps = self.made.get(window, 0) * window // self.step_tokens
        if window in self.made:
            self.made[window] += 1
        offset, sequence = 0, self.base + self.sequences
        self.sequences += 1
        for length, _, doc_id, start, ids, doc_tokens in pieces:
            self.rows.append((doc_id, start, length, zlib.crc32(ids), doc_tokens, sequence, offset, window,
                              self.base + steps * len(self.windows) + self.windows.index(window) if window in self.made else None))
            offset += length

    def add(self, doc_id: int, ids: bytes) -> None:
        tokens, longest = len(ids) // 4, self.windows[0]
        for start in range(0, tokens - longest + 1, longest):
            self._emit([(longest, 0, doc_id, start, ids[4 * start:4 * (start + longest)], tokens)], longest)
        rest = tokens % longest
        if rest:
            self._hold((rest, doc_id, tokens - rest, ids[4 * (tokens - rest):], tokens))
            self.waiting += rest

    def _cut(self, piece: tuple, length: int) -> tuple:
        """The first ``length`` tokens of a piece; the rest goes back to the pool."""
        size, _, doc_id, start, ids, doc_tokens = piece
        self._hold((size - length, doc_id, start + length, ids[4 * length:], doc_tokens))
        return length, 0, doc_id, start, ids[:4 * length], doc_tokens

    def pack(self) -> None:
        """Fill windows as long as the waiting pieces fill one."""
        for window, shorter in zip(self.windows, (*self.windows[1:], 0)):
            while self.pool and self.pool[-1][0] > shorter and self.waiting >= window:
                longest = self.pool.pop()
                chosen = [longest if longest[0] <= window else self._cut(longest, window)]
                gap = window - chosen[0][0]
                while gap:
                    at = bisect_right(self.pool, (gap + 1,)) - 1
                    piece = self.pool.pop(at) if at >= 0 else self._cut(self.pool.pop(0), gap)
                    chosen.append(piece)
                    gap -= piece[0]
                self.waiting -= window
                self._emit(chosen, window)

    def finish(self) -> None:
        """Put what is left into sequences whose lengths are powers of two."""
        self.pack()
        while self.waiting:
            length = min(self.windows[0], 1 << self.waiting.bit_length() - 1)
            chosen, gap = [], length
            while gap:
                piece = self.pool.pop()
                piece = piece if piece[0] <= gap else self._cut(piece, gap)
                chosen.append(piece)
                gap -= piece[0]
            self.waiting -= length
            self._emit(chosen, length)

    def take(self) -> pd.DataFrame:
        names = [column.split()[0] for column in SCHEMA.split(", ")]
        rows, self.rows = pd.DataFrame(self.rows, columns=names), []
        return rows.astype({"window": "int32", "step_id": "Int64", "doc_id": "Int64"})


def pack_documents(documents: DataFrame, definition: str, end_id: int, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Pack whole documents, each followed by ``end_id``, into windows without padding.

    ``definition`` is the text of a tokenizer file. Returns one row per piece:
    ``doc_id``, ``start`` and ``length`` in its document, the CRC-32 of its ids,
    the document's tokens, ``sequence_id`` and the ``offset`` there, the
    sequence's ``window`` (its length) and ``step_id`` (null for the odd lengths
    at the end of a task). Each task packs its own documents, so nothing is
    shuffled, and a task that runs again gives the same rows.

    A null or empty text is one end token. Repeated rows are packed each, a null
    id is kept, other columns are ignored, and an empty table gives no rows.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        packer, tokenizer = Packer(TaskContext.get().partitionId()), encoder(shared.value)
        for batch in batches:
            for rows in slices(batch):
                for doc_id, ids in zip(rows["doc_id"], tokenizer.encode(rows["text"])):
                    packer.add(None if pd.isna(doc_id) else int(doc_id), ids + end)
                if packer.waiting > HELD_TOKENS:
                    packer.pack()
                if packer.rows:
                    yield packer.take()
        packer.finish()
        yield packer.take()

    return documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInPandas(pack, SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed for a context of 1024 tokens."""
    return pack_documents(read(spark, base_dir, "documents", "doc_id", "text"), read_tokenizer("byte_bpe_50k.json"), end_id=0)
