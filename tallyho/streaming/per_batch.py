"""Per-batch stream jobs: every micro-batch is summarised on its own.

The word count and JSON summary jobs carry no state from one batch to the
next, so they run a batch query inside ``foreachBatch``. Each batch's result
is written under ``batch_id=<n>`` (a retried batch rewrites its own folder),
which with the checkpoint makes a restart neither lose nor repeat a batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyho.functions.json import SUMMARY_FIELDS, with_json_objects
from tallyho.operators import records, words
from tallyho.operators.ranking import top_k_with_ties
from tallyho.sources.sinks import preview, preview_batches, write_batch

BatchTransform = Callable[[DataFrame], DataFrame]


def run_per_batch(stream: DataFrame, transform: BatchTransform, target: str, checkpoint: str, *,
                  interval: str | None = "10 seconds", available_now: bool = False,
                  skip_empty: bool = True, preview_rows: int | None = None,
                  query_name: str | None = None) -> StreamingQuery:
    """Start a query that applies ``transform`` to each micro-batch and writes the result.

    ``preview_rows`` prints the first rows of each result, or of each 10-second batch in it.
    ``available_now`` processes what the source holds and stops (replays and
    tests); otherwise batches are triggered every ``interval``.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        if skip_empty and batch.isEmpty():
            return
        result = transform(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if preview_rows:
                if "batch_start" in result.columns:
                    preview_batches(result, preview_rows)
                else:
                    preview(result, preview_rows, f"batch {batch_id}")
            write_batch(result, target, batch_id)
        finally:
            result.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif interval:
        writer = writer.trigger(processingTime=interval)
    return writer.start()


# ------------------------------------------------------- batch transforms

def batch_word_counts(batch: DataFrame) -> DataFrame:
    """``word, count`` of one batch of lines."""
    return (words.line_word_counts(batch).groupBy("word")
            .agg(F.sum("count").cast("bigint").alias("count")))


def hourly_word_counts(batch: DataFrame) -> DataFrame:
    """``hour_start, word, count`` of one batch of lines, by their time of arrival."""
    lines = words.with_batch_start(batch, words.HOUR_SECONDS)
    return (words.line_word_counts(lines, "batch_start").groupBy(F.col("batch_start").alias("hour_start"), "word")
            .agg(F.sum("count").alias("count")))


def batch_top_words(batch: DataFrame, k: int = 10) -> DataFrame:
    """``rank, word, count`` of the ``k`` most frequent words of one batch, ties included."""
    return top_k_with_ties(batch_word_counts(batch), [], "count", k).select("rank", "word", "count")


def batch_json_summary(batch: DataFrame) -> DataFrame:
    """``a_id, b_id, sum_count`` of one batch of JSON lines (DataFrame form)."""
    return records.summary(records.json_records(batch))


def batch_json_summary_sql(batch: DataFrame) -> DataFrame:
    """The same summary as SQL over the batch's records registered as ``json_data``."""
    recs = records.json_records(batch)
    recs.createOrReplaceTempView(records.SUMMARY_VIEW)
    # The batch's own session: a view created here is not visible elsewhere.
    return recs.sparkSession.sql(
        f"SELECT a_id, b_id, SUM(count) AS SUM FROM {records.SUMMARY_VIEW} GROUP BY a_id, b_id")


def json_summary_inferred(lines: DataFrame) -> DataFrame:
    """The summary of each 10-second batch, with every field's type inferred from that batch's own lines.

    A field's type is the narrowest that holds all its values: ``count`` is a whole number in one
    batch, a fraction in the next and text in a third. Sums and keys of all batches must fit one table. So
    ``sum_count`` is a DOUBLE, keys are text, and ``count_type`` names the type that was inferred. Text is summed
    as far as it is a number. A batch none of whose lines holds one of the fields can't be summed: it
    gives one row that names them in ``missing``.
    """
    docs = (with_json_objects(words.with_batch_start(lines).select("batch_start", "value"))
            .select("batch_start", F.explode("objects").alias("doc")))
    field = lambda name: F.try_variant_get("doc", f"$.{name}", "variant")
    shapes = docs.groupBy("batch_start").agg(*[F.schema_of_variant_agg(field(name)).alias(f"{name}_type") for name in SUMMARY_FIELDS])
    absent = lambda name: F.coalesce(F.col(f"{name}_type"), F.lit("VOID")) == "VOID"
    missing = F.array_join(F.array_compact(F.array(*[F.when(absent(name), name) for name in SUMMARY_FIELDS])), ", ")
    shapes = shapes.select("batch_start", "count_type", F.nullif(missing, F.lit("")).alias("missing"))
    text = lambda name: F.try_variant_get("doc", f"$.{name}", "string")
    sums = docs.groupBy("batch_start", text("a_id").alias("a_id"), text("b_id").alias("b_id")).agg(
        F.sum(text("count").try_cast("double")).alias("sum_count"))
    whole = F.col("missing").isNull()
    summed = sums.join(shapes.where(whole), "batch_start").select("batch_start", "a_id", "b_id", "sum_count", "count_type", "missing")
    unsummed = shapes.where(~whole).select("batch_start", *[F.lit(None).cast(t).alias(n) for n, t in
                                           (("a_id", "string"), ("b_id", "string"), ("sum_count", "double"))], "count_type", "missing")
    return summed.unionByName(unsummed)
