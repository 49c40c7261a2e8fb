"""Prepare stored documents for training: filter, deduplicate, decontaminate, mask and pack.

Each stage takes (spark, documents, base_dir) and returns the documents it keeps with
the same columns; the last returns packed sequences. ``run`` writes every stage's
result to the shared scratch folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyho.llm.common import read, staged
from tallyho.llm.contamination import find_contamination
from tallyho.llm.credentials import mask_credentials
from tallyho.llm.near_duplicates import near_duplicates
from tallyho.llm.packing import pack_documents
from tallyho.llm.tokens import read_tokenizer
from tallyho.llm.toxicity import score_toxicity

# The score from which a document is rejected as toxic.
TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity, judged by all labelled examples, stays below ``TOXIC_FROM``."""
    scores = score_toxicity(documents, read(spark, base_dir, "labels", "doc_id", "toxic"))
    return documents.join(scores.where(scores["score"] >= TOXIC_FROM).select("doc_id"), "doc_id", "left_anti").select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id."""
    copies = near_duplicates(documents).where("not kept").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = find_contamination(documents, read(spark, base_dir, "benchmark", "item_id", "text"))
    return documents.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def mask_secrets(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """All documents, with notes in place of credentials."""
    return mask_credentials(documents)


def pack(spark: SparkSession, documents: DataFrame, base_dir: str) -> DataFrame:
    """The documents' tokens in sequences for a context of 1024 tokens."""
    return pack_documents(documents, read_tokenizer("byte_bpe_50k.json"), end_id=0)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark contamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the last one's result."""
    documents = read(spark, base_dir, "documents", "*")
    for name, stage in STAGES:
        documents = staged(stage(spark, documents, base_dir), name.replace(" ", "-"))
    return documents
