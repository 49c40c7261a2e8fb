"""Decoding pipe-delimited action histories and counting actions per history row.

Decoding rules: the history is cut at every ``|``; empty pieces at the end are
discarded (``'1|2||'`` is ``[1, 2]``, ``'|'`` is ``[]``). Every other piece must
be a strict integer within 64 bits (optional sign, decimal digits, any Unicode
decimal digit by its value). A null or empty history, an empty piece before the
end, or a bad piece makes the row undecodable; the leftmost failing piece
names the reason.

Everything is a per-row expression: no shuffle, and a row never needs another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.functions.numbers import ascii_digits, strict_integer
from tallyho.functions.text import split_dropping_trailing, with_value_counts

DECODED = "_decoded"
_PIECES = "_pieces"


# A history of ASCII digits and single pipes, with no run of 19 or more
# digits, decodes without checking piece by piece. Flat patterns only: a
# repeated group would make the regex engine recurse once per piece.
_ONLY_DIGITS_AND_PIPES = r"^[0-9][0-9|]*\z"
_LONG_NUMBER = r"[0-9]{19}"


def with_decoded(histories: DataFrame) -> DataFrame:
    """Add ``_decoded``: ``struct(actions ARRAY<BIGINT>, reason STRING)``, reason null when decodable.

    Plain histories (digits and single pipes) take a fast path: one split and
    one array cast, compiled code with no per-piece lambda. Other rows are
    parsed piece by piece, in two projections: the pieces are parsed once
    into ``(empty, value)`` structs, and the actions and the reason are read
    from that array (an expression referenced inside a lambda would otherwise
    be recomputed for every element).
    """
    history = F.col("action_history")
    stripped = F.rtrim(history, F.lit("|"))
    plain = (history.rlike(_ONLY_DIGITS_AND_PIPES) & ~stripped.contains("||")
             & ~history.rlike(_LONG_NUMBER))
    pieces = split_dropping_trailing(ascii_digits(history), "|")
    parsed = F.transform(
        pieces, lambda p: F.struct((p == "").alias("empty"),
                                   strict_integer(p, "bigint", normalized=True).alias("value")))
    staged = (histories.withColumn("_plain", F.coalesce(plain, F.lit(False)))
              .withColumn(_PIECES, F.when(~F.col("_plain"), parsed)))
    piece_reasons = F.transform(
        F.col(_PIECES),
        lambda x: F.when(x["empty"], F.lit("empty_token")).when(x["value"].isNull(), F.lit("bad_token")),
    )
    reason = (
        F.when(F.col("_plain"), F.lit(None).cast("string"))
        .when(history.isNull(), F.lit("null"))
        .when(history == "", F.lit("empty"))
        .otherwise(F.get(F.array_compact(piece_reasons), 0))
    )
    actions = F.when(F.col("_plain"), F.split(stripped, r"\|", -1).cast("array<bigint>")).otherwise(
        F.transform(F.col(_PIECES), lambda x: x["value"]))
    decoded = F.struct(actions.alias("actions"), reason.alias("reason"))
    # Emitted through a one-element generator so that a filter on the reason
    # stays above the decoding instead of being pushed below it and
    # re-evaluating the whole decoding inside the filter.
    out = staged.select(*histories.columns, F.explode_outer(F.array(decoded)).alias(DECODED))
    return out


def decode_histories(histories: DataFrame, on_error: str = "fail") -> DataFrame:
    """``user_id, actions, n_actions`` per history row, in the original order.

    ``on_error="fail"`` raises on the first undecodable row (the job produces
    nothing); ``"drop"`` skips such rows (see :func:`history_rejects`).
    """
    decoded = with_decoded(histories)
    reason = F.col(f"{DECODED}.reason")
    if on_error == "fail":
        # A filter, not a projected column: the check cannot be pruned away
        # when a caller needs only some of the output columns.
        failure = F.raise_error(F.concat(
            F.lit("undecodable action_history ("), reason, F.lit(") for user_id "),
            F.coalesce(F.col("user_id"), F.lit("null"))))
        out = (decoded.where(F.when(reason.isNotNull(), failure).otherwise(F.lit(True)))
               .select("user_id", F.col(f"{DECODED}.actions").alias("actions")))
    elif on_error == "drop":
        out = decoded.where(reason.isNull()).select("user_id", F.col(f"{DECODED}.actions").alias("actions"))
    else:
        raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")
    return out.withColumn("n_actions", F.size("actions").cast("int"))


def history_rejects(histories: DataFrame) -> DataFrame:
    """Undecodable history rows with their reason (``null``, ``empty``, ``empty_token``, ``bad_token``)."""
    return (with_decoded(histories)
            .where(F.col(f"{DECODED}.reason").isNotNull())
            .select("user_id", "action_history", F.col(f"{DECODED}.reason").alias("reason")))


def first_undecodable(histories: DataFrame) -> tuple[str | None, str] | None:
    """The first undecodable row found (user_id, reason), or None. Stops at the first hit."""
    hit = history_rejects(histories).select("user_id", "reason").limit(1).collect()
    return (hit[0]["user_id"], hit[0]["reason"]) if hit else None


def action_counts(decoded: DataFrame, *keep: str) -> DataFrame:
    """One row per history row and distinct action: ``action_id, action_count``.

    Counting happens inside each row (sort and run-length), so no shuffle is
    needed; repeated rows and repeated users each give their own rows.
    """
    staged = with_value_counts(decoded.select(*keep, "actions"), "actions", "_runs", "action_id", "action_count")
    # inline_outer, then drop the padding row of an empty history: a plain
    # inline makes the optimizer add a size(...) > 0 filter below the staged
    # projections, which would recompute the sort inside every lambda call.
    counted = staged.select(*keep, F.inline_outer("_runs")).where(F.col("action_id").isNotNull())
    return counted.select(*keep, F.col("action_id").cast("bigint"), F.col("action_count").cast("int"))
