"""Token ids stored as compressed bit or byte planes.

The ids of a corpus are written in blocks of a fixed number of ids. Each block
is transposed into planes: the first bytes (or bits) of all its ids, then the
second ones, and so on. High planes of ids hold few different values, so each plane
compresses better alone than the ids do together. Planes are compressed with
zstandard.

The container is Parquet, one row per chunk of whole documents. The small columns
are the chunk index, and a reader that only needs those skips the planes.

| column | meaning |
| --- | --- |
| part, chunk | the chunk's place in the order of the corpus |
| doc_ids, lengths | its documents and their numbers of ids |
| n_ids | its number of ids |
| blocks | for each block, its compressed planes from the lowest up |
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.common import read, staged
from tallyho.llm.tokens import encoder, read_tokenizer, slices

BLOCK_IDS = 65_536
CHUNK_IDS = 262_144
SCHEMA = "part int, chunk int, doc_ids array<long>, lengths array<long>, n_ids long, blocks array<array<binary>>"


def to_planes(ids: np.ndarray, bits: bool = False) -> list[bytes]:
    """The compressed planes of one block of unsigned 32-bit ids."""
    table = np.ascontiguousarray(ids, "<u4").view(np.uint8).reshape(-1, 4)
    if bits:
        table = np.unpackbits(table, axis=1, bitorder="little")
    compress = zstandard.ZstdCompressor(level=1).compress
    return [compress((np.packbits(plane) if bits else plane).tobytes()) for plane in np.ascontiguousarray(table.T)]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ``count`` ids of a block; 32 planes hold bits, 4 hold bytes."""
    expand = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(expand(plane), np.uint8) for plane in planes]
    if len(rows) == 32:
        table = np.packbits(np.stack([np.unpackbits(row, count=count) for row in rows], axis=1), axis=1, bitorder="little")
    else:
        table = np.stack(rows, axis=1)
    return np.ascontiguousarray(table).view("<u4").reshape(-1)


def encode_chunks(documents: DataFrame, definition: str, end_id: int, bits: bool = False,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts in ascending order of their ids, as rows of the file format.

    ``end_id`` follows each document. A null or empty text is that id alone.
    Rows with a null id come first, repeated rows are each kept, other columns
    are ignored, and an empty table gives no chunks.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = end_id.to_bytes(4, "little")

    def encode(batches):
        part, chunk = TaskContext.get().partitionId(), 0
        tokenizer, doc_ids, parts, waiting = encoder(shared.value), [], [], 0

        def made():
            ids = np.frombuffer(b"".join(parts), "<u4")
            blocks = [to_planes(ids[i:i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
            return pd.DataFrame({"part": [part], "chunk": [chunk], "doc_ids": [doc_ids], "lengths": [[len(p) // 4 for p in parts]],
                                 "n_ids": [len(ids)], "blocks": [blocks]})

        for batch in batches:
            for rows in slices(batch, 100):
                for doc_id, ids in zip(rows["doc_id"], tokenizer.encode(rows["text"])):
                    doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                    parts.append(ids + end)
                    waiting += len(parts[-1]) // 4
                    if waiting >= CHUNK_IDS:
                        yield made()
                        chunk, doc_ids, parts, waiting = chunk + 1, [], [], 0
        if parts:
            yield made()

    ordered = documents.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInPandas(encode, SCHEMA)


def read_documents(chunks: DataFrame) -> DataFrame:
    """Decode the file format: per document its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. It comes from the chunk
    index alone: totals per part first, then within each part.
    """
    index = chunks.select("part", "chunk", "n_ids")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (index.withColumn("chunk_start", F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
              .join(parts, "part").select("part", "chunk", (F.col("part_start") + F.col("chunk_start")).alias("first")))

    def decode(batches):
        for batch in batches:
            for doc_ids, lengths, blocks, part, chunk in zip(batch["doc_ids"], batch["lengths"], batch["blocks"], batch["part"], batch["chunk"]):
                total = int(sum(lengths))
                ids = np.concatenate([from_planes(list(planes), min(BLOCK_IDS, total - i * BLOCK_IDS)) for i, planes in enumerate(blocks)])
                ends = np.cumsum(lengths)
                starts = ends - lengths
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in doc_ids], "Int64"), "within": starts, "n_tokens": np.asarray(lengths),
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], "part": part, "chunk": chunk})

    decoded = chunks.mapInPandas(decode, "doc_id long, within long, n_tokens long, ids_crc32 long, part int, chunk int")
    return (decoded.join(starts, ["part", "chunk"])
            .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))


def token_file_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents' token ids to files and report what the files hold."""
    documents = read(spark, base_dir, "documents", "doc_id", "text")
    return read_documents(staged(encode_chunks(documents, read_tokenizer("word_bpe_49k.json"), end_id=1), "token-files"))
