"""Matching action counts against segment rules, and the reports built on memberships.

The rule table is small and fixed in size (hundreds of rows, it does not grow
with the histories), so matching is a broadcast hash join: every history row
is matched where it was read, with no shuffle. The broadcast is used only when
the validated rule count is under ``RULE_BROADCAST_LIMIT``; beyond that the
join falls back to a shuffle on ``action_id``, with adaptive skew handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.operators.rules import satisfies

RULE_BROADCAST_LIMIT = 1_000_000


def match_rules(counts: DataFrame, rules: DataFrame, rule_count: int | None = None) -> DataFrame:
    """Pair every ``(…, action_id, action_count)`` row with each rule it satisfies.

    Output keeps the count columns and adds ``unit_id`` and ``segment_id``.
    Rules of every unit apply; callers narrow ``rules`` to restrict them.
    """
    slim = rules.select(
        F.col("id").alias("segment_id"), "unit_id", F.col("action_id").alias("_rule_action"),
        "frequency", "symbol")
    if rule_count is not None and rule_count <= RULE_BROADCAST_LIMIT:
        slim = F.broadcast(slim)
    joined = counts.join(slim, counts["action_id"] == slim["_rule_action"], "inner")
    return (joined.where(satisfies(F.col("action_count"), F.col("frequency"), F.col("symbol")))
            .drop("_rule_action", "frequency", "symbol"))


def memberships(matches: DataFrame) -> DataFrame:
    """Narrow matches to the membership columns ``unit_id, user_id, segment_id``."""
    return matches.select("unit_id", "user_id", "segment_id")


def distinct_memberships(members: DataFrame) -> DataFrame:
    """Each (unit, user, segment) once, with how many membership rows it stands for."""
    return (members.groupBy("unit_id", "user_id", "segment_id")
            .agg(F.count(F.lit(1)).alias("matching_rows")))


def segment_sizes(members: DataFrame, rules: DataFrame) -> DataFrame:
    """Membership rows and distinct users per rule; rules without members show zeros."""
    sizes = members.groupBy("segment_id").agg(
        F.count(F.lit(1)).alias("member_rows"),
        F.count_distinct("user_id").alias("distinct_users"))
    catalog = rules.select("unit_id", F.col("id").alias("segment_id"))
    return (catalog.join(sizes, "segment_id", "left")
            .select("unit_id", "segment_id",
                    F.coalesce("member_rows", F.lit(0)).cast("bigint").alias("member_rows"),
                    F.coalesce("distinct_users", F.lit(0)).cast("bigint").alias("distinct_users")))


def segment_reach(members: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct users per segment (HyperLogLog++), bounded memory per group."""
    return (members.groupBy("unit_id", "segment_id")
            .agg(F.approx_count_distinct("user_id", relative_error).cast("double").alias("approx_users")))


def segment_overlap(members: DataFrame) -> DataFrame:
    """Shared distinct users for every pair of segments of one unit that share any.

    Each user's segment set is gathered per (unit, user); its size is bounded
    by the number of rules, not by the data, and the set aggregate combines
    map-side, so even a user with a huge number of history rows sends at most
    one small set per task. Pairs are then counted with map-side combining.
    """
    sets = (members.groupBy("unit_id", "user_id")
            .agg(F.array_sort(F.collect_set("segment_id")).alias("segments")))
    pairs = sets.select(
        "unit_id",
        F.explode(F.flatten(F.transform(
            "segments",
            lambda a, i: F.transform(F.slice("segments", i + 2, F.size("segments")),
                                     lambda b: F.struct(a.alias("segment_a"), b.alias("segment_b"))),
        ))).alias("pair"))
    return (pairs.groupBy("unit_id", F.col("pair.segment_a").alias("segment_a"),
                          F.col("pair.segment_b").alias("segment_b"))
            .agg(F.count(F.lit(1)).alias("shared_users")))
