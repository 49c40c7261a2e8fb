"""Relations that must hold between jobs over the same tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyho.plans import jsonstream, scoreboard, segments, textstream


def test_batch_word_counts_add_up_to_totals(spark, data_root):
    base = f"{data_root}/odd"
    per_batch = (textstream.stream_word_counts(spark, base).groupBy("word")
                 .agg(F.sum("count").alias("count")))
    totals = textstream.word_counts_total(spark, base).select("word", "count")
    assert per_batch.exceptAll(totals).count() == 0 and totals.exceptAll(per_batch).count() == 0


def test_sql_and_dataframe_summaries_agree(spark, data_root):
    base = f"{data_root}/odd"
    frame = jsonstream.stream_json_summary(spark, base)
    sql = jsonstream.stream_json_summary_sql(spark, base).withColumnRenamed("SUM", "sum_count")
    assert frame.exceptAll(sql).count() == 0 and sql.exceptAll(frame).count() == 0


def test_batch_json_sums_add_up_to_totals(spark, data_root):
    base = f"{data_root}/odd"
    per_batch = (jsonstream.stream_json_summary(spark, base).groupBy("a_id", "b_id")
                 .agg(F.sum("sum_count").alias("sum_count")))
    totals = jsonstream.json_summary_total(spark, base).select("a_id", "b_id", "sum_count")
    assert per_batch.exceptAll(totals).count() == 0 and totals.exceptAll(per_batch).count() == 0


def test_reconciliation_matches_window_totals(spark, data_root):
    base = f"{data_root}/odd"
    rec = scoreboard.team_window_reconciliation(spark, base).where(F.col("counted_total").isNotNull())
    totals = scoreboard.team_window_totals(spark, base)
    joined = rec.join(totals, ["team", "window_start"], "left")
    counted = joined.where(F.col("messages").isNotNull())
    assert counted.where(F.col("counted_total") != F.col("total_score")).count() == 0
    dropped_only = joined.where(F.col("messages").isNull())
    assert dropped_only.where(F.col("counted_total") != 0).count() == 0


def test_distinct_memberships_cover_drop_bad_rows(spark, data_root):
    base = f"{data_root}/odd"
    rows = segments.segment_users_drop_bad(spark, base).count()
    distinct = segments.segment_memberships_distinct(spark, base)
    assert distinct.agg(F.sum("matching_rows")).collect()[0][0] == rows


def test_merged_histories_never_repeat_a_membership(spark, data_root):
    base = f"{data_root}/odd"
    merged = segments.segment_users_merged_histories(spark, base)
    assert merged.count() == merged.select("user_id", "segment_id").distinct().count()


def test_quarantine_jobs_write_their_tables(spark, data_root, scratch):
    base = f"{data_root}/odd"
    scoreboard.run_score_quarantine(spark, base, f"{scratch}/rejects", f"{scratch}/drops")
    jsonstream.run_json_quarantine(spark, base, f"{scratch}/corrupt")
    assert spark.read.parquet(f"{scratch}/rejects").count() == scoreboard.score_message_rejects(spark, base).count()
    assert spark.read.parquet(f"{scratch}/drops").count() == scoreboard.late_score_drops(spark, base).count()
    assert spark.read.parquet(f"{scratch}/corrupt").count() == jsonstream.json_corrupt_lines(spark, base).count()
