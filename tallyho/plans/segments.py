"""Segmentation jobs: which users belong to which segments, and reports on them.

Each public function with the signature ``(spark, base_dir)`` reads the raw
tables stored under ``base_dir`` and returns the job's result as a DataFrame.
The ``run_*`` functions are the production entry points: they take the rule
database, the input table and the output tables, and write.

Shared plan: histories are decoded and counted inside each row (no shuffle),
then matched against the broadcast rule table. Only the reports that group by
user or segment shuffle, and those aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import clusters
from tallyho.operators import histories as hist
from tallyho.operators import segmentation as seg
from tallyho.operators.lookalikes import lookalikes
from tallyho.operators.rules import InvalidRules, rule_problems, validate_rules
from tallyho.sources.histories import read_histories
from tallyho.sources.rules import read_rules, typed_rules
from tallyho.sources.sinks import overwrite_table, replace_partition
from tallyho.sources.tables import table_path


# ----------------------------------------------------------------- inputs

def load_user_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The history export read with its declared schema; a row without user_id fails the job."""
    return read_histories(spark, table_path(base_dir, "user_histories"), "parquet")


def load_checked_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The later export, whose histories were checked before delivery."""
    return read_histories(spark, table_path(base_dir, "checked_histories"), "parquet")


def load_rules(spark: SparkSession, source: str, fmt: str = "parquet", **options: str) -> DataFrame:
    """The whole rule table, unfiltered and unvalidated.

    ``fmt="jdbc"`` reads from the relational database that owns the table
    (``source`` is the connection URL; pass ``user``, ``password`` and
    ``table`` as options). Any other format reads an export of the table.
    """
    if fmt == "jdbc":
        user = options.pop("user", None)
        password = options.pop("password", None)
        table = options.pop("table", "segment")
        return read_rules(spark, source, user, password, table, **options)
    return typed_rules(spark.read.format(fmt).options(**options).load(source))


def load_segment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every row of the segment master table with its declared types; nothing filtered."""
    return load_rules(spark, table_path(base_dir, "segment_rules"))


def validate_segment_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every defect that makes segmentation fail: ``id, problem``; empty when the table is valid."""
    return rule_problems(load_segment_rules(spark, base_dir)).select("id", "problem")


# ------------------------------------------------------------ decoding

def decode_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each checked history as an ordered array of action ids; any undecodable row fails the job."""
    return hist.decode_histories(load_checked_histories(spark, base_dir), on_error="fail")


def history_decode_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Undecodable history rows with the reason, for the quarantine table."""
    return hist.history_rejects(load_user_histories(spark, base_dir))


def _decodable(spark: SparkSession, base_dir: str) -> DataFrame:
    return hist.decode_histories(load_user_histories(spark, base_dir), on_error="drop")


def history_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decodable history row and distinct action: how often it occurs in that row."""
    return hist.action_counts(_decodable(spark, base_dir), "user_id")


# -------------------------------------------------------------- matching

def _validated_rules(spark: SparkSession, base_dir: str, unit: int | None = None) -> tuple[DataFrame, int]:
    rules = load_segment_rules(spark, base_dir)
    count = validate_rules(rules, unit)
    if unit is not None:
        rules = rules.where(F.col("unit_id") == F.lit(unit))
    return rules, count


def segmentation_matches(decoded: DataFrame, rules: DataFrame, rule_count: int) -> DataFrame:
    """Per history row, every satisfied rule with its action and count."""
    return seg.match_rules(hist.action_counts(decoded, "user_id"), rules, rule_count)


def segment_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships of every checked history row; invalid rules or undecodable histories fail the job."""
    rules, count = _validated_rules(spark, base_dir)
    decoded = decode_histories(spark, base_dir)
    return seg.memberships(segmentation_matches(decoded, rules, count))


def segment_users_drop_bad(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships of every decodable history row; undecodable rows are skipped (see rejects)."""
    rules, count = _validated_rules(spark, base_dir)
    return seg.memberships(segmentation_matches(_decodable(spark, base_dir), rules, count))


def segment_users_for_unit(spark: SparkSession, base_dir: str, unit: int = 1) -> DataFrame:
    """Memberships from the rules of one business unit only."""
    rules, count = _validated_rules(spark, base_dir, unit)
    return seg.memberships(segmentation_matches(_decodable(spark, base_dir), rules, count))


def segment_membership_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Memberships that a later, checked export adds (``joined``) or no longer gives (``left``).

    Invalid rules, or an undecodable history in the later export, fail the job.
    """
    rules, count = _validated_rules(spark, base_dir)
    after = seg.memberships(segmentation_matches(decode_histories(spark, base_dir), rules, count))
    before = seg.memberships(segmentation_matches(_decodable(spark, base_dir), rules, count))
    found = before.withColumn("_later", F.lit(False)).unionByName(after.withColumn("_later", F.lit(True)))
    return (found.groupBy("unit_id", "user_id", "segment_id")
            .agg(F.min("_later").alias("_new"), F.max("_later").alias("_held"))
            .where(F.col("_new") == F.col("_held"))
            .select("unit_id", "user_id", "segment_id", F.when(F.col("_new"), "joined").otherwise("left").alias("change")))


def segment_match_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per decodable history row, each satisfied rule with the action and count that met it."""
    rules, count = _validated_rules(spark, base_dir)
    return (segmentation_matches(_decodable(spark, base_dir), rules, count)
            .select("unit_id", "user_id", "segment_id", "action_id", "action_count"))


def segment_users_merged_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    """User-level memberships: a user's rows are merged (exact copies once) before counting."""
    rules, count = _validated_rules(spark, base_dir)
    rows = (load_user_histories(spark, base_dir)
            .dropDuplicates(["user_id", "action_history"]))
    decoded = hist.decode_histories(rows, on_error="drop")
    per_user = (hist.action_counts(decoded, "user_id")
                .groupBy("user_id", "action_id")
                .agg(F.sum("action_count").cast("int").alias("action_count")))
    return seg.memberships(seg.match_rules(per_user, rules, count))


# --------------------------------------------------------------- reports

def _members(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    rules, count = _validated_rules(spark, base_dir)
    members = seg.memberships(segmentation_matches(_decodable(spark, base_dir), rules, count))
    return members, rules


def segment_memberships_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user once per segment, with the number of membership rows behind it."""
    members, _ = _members(spark, base_dir)
    return seg.distinct_memberships(members)


def segment_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Membership rows and distinct users for every rule, zero for rules without members."""
    members, rules = _members(spark, base_dir)
    return seg.segment_sizes(members, rules)


def approx_segment_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct users per segment with members (HyperLogLog++, about 1% error)."""
    members, _ = _members(spark, base_dir)
    return seg.segment_reach(members)


def segment_unit_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per business unit: rules, rules with members, membership rows and distinct users reached."""
    members, rules = _members(spark, base_dir)
    sizes = seg.segment_sizes(members, rules)
    per_unit_rules = sizes.groupBy("unit_id").agg(
        F.count(F.lit(1)).alias("rules"),
        F.count(F.when(F.col("member_rows") > 0, F.lit(1))).alias("rules_with_members"),
        F.sum("member_rows").cast("bigint").alias("member_rows"))
    reached = members.groupBy("unit_id").agg(F.count_distinct("user_id").alias("distinct_users"))
    return (per_unit_rules.join(reached, "unit_id", "left")
            .select("unit_id", "rules", "rules_with_members", "member_rows",
                    F.coalesce("distinct_users", F.lit(0)).cast("bigint").alias("distinct_users")))


def segment_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared users for each pair of segments of one unit."""
    members, _ = _members(spark, base_dir)
    return seg.segment_overlap(members)


def unmatched_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules no decodable history row satisfies, with how many rows hold the rule's action."""
    rules, count = _validated_rules(spark, base_dir)
    decoded = _decodable(spark, base_dir)
    counts = hist.action_counts(decoded, "user_id")
    matched = seg.match_rules(counts, rules, count).select(F.col("segment_id").alias("id")).distinct()
    presence = counts.groupBy("action_id").agg(F.count(F.lit(1)).alias("rows_with_action"))
    return (rules.join(matched, "id", "left_anti")
            .join(presence, "action_id", "left")
            .select("id", "unit_id", "action_id", "frequency", "symbol",
                    F.coalesce("rows_with_action", F.lit(0)).cast("bigint").alias("rows_with_action")))


def users_without_segment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users with decodable rows none of which satisfies any rule."""
    rules, count = _validated_rules(spark, base_dir)
    decoded = _decodable(spark, base_dir)
    matched_users = (seg.match_rules(hist.action_counts(decoded, "user_id"), rules, count)
                     .select("user_id").distinct())
    # One exploded row per distinct action of a row; an empty history keeps one
    # row with a null action so that it still counts as a history row.
    exploded = decoded.select("user_id", F.posexplode_outer(F.array_distinct("actions")).alias("pos", "action_id"))
    profile = exploded.groupBy("user_id").agg(
        F.count(F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.lit(1))).alias("history_rows"),
        F.count_distinct("action_id").alias("distinct_actions"))
    return (profile.join(matched_users, "user_id", "left_anti")
            .select("user_id", F.col("history_rows").cast("bigint"), F.col("distinct_actions").cast("bigint")))


def action_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per action: rows holding it, total occurrences, largest and lower-median per-row count."""
    counts = hist.action_counts(_decodable(spark, base_dir), "user_id")
    return counts.groupBy("action_id").agg(
        F.count(F.lit(1)).alias("rows_with_action"),
        F.sum("action_count").cast("bigint").alias("total_occurrences"),
        F.max("action_count").cast("int").alias("max_count"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY action_count)").cast("int").alias("median_count"),
    )


def user_action_clusters(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Users grouped by the mix of actions in their decodable histories (k-means, k clusters)."""
    return clusters.cluster_users(_decodable(spark, base_dir), k=k)


def segment_lookalikes(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """For each segment, the ``k`` users outside it who most resemble its members, by their checked histories."""
    rules, count = _validated_rules(spark, base_dir)
    decoded = decode_histories(spark, base_dir)
    members = seg.memberships(segmentation_matches(decoded, rules, count)).select("user_id", "segment_id")
    return lookalikes(decoded, members, k)


# ------------------------------------------------------- production jobs

def _fail_on_undecodable(histories: DataFrame) -> None:
    bad = hist.first_undecodable(histories)
    if bad is not None:
        raise ValueError(f"undecodable action_history ({bad[1]}) for user_id {bad[0]}; nothing written")


def run_segment_users(spark: SparkSession, rules_url: str, rules_user: str | None, input_table: str,
                      output_table: str, *, rules_password: str | None = None, rules_table: str = "segment",
                      input_format: str = "table", output_format: str = "parquet",
                      output_as_table: bool = False) -> None:
    """Rebuild the membership table from the rule database and the history table.

    Rules are validated and the histories checked for undecodable rows before
    anything is written, so a failing run leaves the previous table in place.
    """
    rules = read_rules(spark, rules_url, rules_user, rules_password, rules_table)
    count = validate_rules(rules)
    histories = read_histories(spark, input_table, input_format)
    _fail_on_undecodable(histories)
    decoded = hist.decode_histories(histories, on_error="fail")
    members = seg.memberships(segmentation_matches(decoded, rules, count))
    overwrite_table(members, output_table, output_format, as_table=output_as_table)


def run_segment_users_drop_bad(spark: SparkSession, rules: DataFrame, histories: DataFrame,
                               output: str, quarantine: str, fmt: str = "parquet") -> None:
    """Rebuild memberships from decodable rows; write undecodable rows to a quarantine table."""
    count = validate_rules(rules)
    decoded = hist.decode_histories(histories, on_error="drop")
    overwrite_table(hist.history_rejects(histories), quarantine, fmt)
    overwrite_table(seg.memberships(segmentation_matches(decoded, rules, count)), output, fmt)


def run_segment_users_for_unit(spark: SparkSession, rules: DataFrame, histories: DataFrame,
                               output: str, unit: int = 1, fmt: str = "parquet") -> None:
    """Replace one unit's memberships in a table partitioned by ``unit_id``; other units stay."""
    count = validate_rules(rules, unit)
    unit_rules = rules.where(F.col("unit_id") == F.lit(unit))
    decoded = hist.decode_histories(histories, on_error="drop")
    members = seg.memberships(segmentation_matches(decoded, unit_rules, count))
    replace_partition(members, output, "unit_id", unit, fmt)


def run_memberships_distinct(spark: SparkSession, rules: DataFrame, histories: DataFrame,
                             output: str, fmt: str = "parquet") -> None:
    """Replace the deduplicated membership table, creating it if missing."""
    count = validate_rules(rules)
    decoded = hist.decode_histories(histories, on_error="drop")
    members = seg.memberships(segmentation_matches(decoded, rules, count))
    overwrite_table(seg.distinct_memberships(members), output, fmt)


__all__ = [
    "InvalidRules", "action_usage_profile", "approx_segment_reach", "decode_histories",
    "history_action_counts", "history_decode_rejects", "load_rules", "load_segment_rules",
    "load_user_histories", "run_memberships_distinct", "run_segment_users", "run_segment_users_drop_bad",
    "run_segment_users_for_unit", "segment_lookalikes", "segment_match_details", "segment_membership_changes", "segment_memberships_distinct",
    "segment_overlap", "segment_sizes", "segment_unit_coverage", "segment_users", "segment_users_drop_bad",
    "segment_users_for_unit", "segment_users_merged_histories", "unmatched_segments", "user_action_clusters",
    "users_without_segment", "validate_segment_rules",
]
