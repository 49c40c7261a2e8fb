"""Users outside a segment whose action histories resemble those of its members.

A user's mix is the vector of how often they performed each action, over all their rows, with
length one. A segment's profile is the sum of its members' mixes. Users are ranked by the
cosine between the two.

Users are read once per block of segments and never paired with segments in a shuffle:
a block's profiles have a bounded size and go to every task, which keeps the best few users of each
segment it has seen.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.common import staged
from tallyho.operators.histories import action_counts

# Cells (segments by actions) of the profiles that go to every task at once, and of the users (by actions) compared
# with them. More are worked on in several blocks.
CELLS = 4_000_000
# Scores are compared at this precision, so that the order of additions decides nothing.
DIGITS = 9


def user_mixes(decoded: DataFrame) -> DataFrame:
    """``user_id, mix``: each user's actions as an array of (action_id, weight) of length one."""
    counts = action_counts(decoded, "user_id").groupBy("user_id", "action_id").agg(F.sum("action_count").cast("double").alias("count"))
    whole = counts.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("action_id", "count"))).alias("counts"))
    length = F.sqrt(F.aggregate("counts", F.lit(0.0), lambda total, x: total + x["count"] * x["count"]))
    return (whole.withColumn("length", length)
            .select("user_id", F.transform("counts", lambda x: F.struct(x["action_id"], (x["count"] / F.col("length")).alias("weight"))).alias("mix")))


def lookalikes(decoded: DataFrame, members: DataFrame, k: int = 20) -> DataFrame:
    """``segment_id, rank, user_id, similarity``: the ``k`` users most like each segment's members.

    ``members`` has (user_id, segment_id); repeated rows count once. Members themselves and users who share no action with
    them are never listed; of equally similar users, those with the smaller user_id come first. A segment without members has no rows.
    """
    sets = members.groupBy("user_id").agg(F.collect_set("segment_id").alias("segments"))
    users = staged(user_mixes(decoded).join(sets, "user_id", "left"), "user-mixes")
    profiles = staged(users.select(F.explode("segments").alias("segment_id"), "mix").select("segment_id", F.inline("mix"))
                      .groupBy("segment_id", "action_id").agg(F.sum("weight").alias("weight")), "segment-profiles")
    segments = [row["segment_id"] for row in profiles.select("segment_id").distinct().orderBy("segment_id").collect()]  # as many as rules at most
    at_once = max(1, CELLS // max(1, profiles.select("action_id").distinct().count()))
    blocks = [segments[i:i + at_once] for i in range(0, len(segments), at_once)]
    best = None
    for block in blocks:
        found = _best_of_block(users, profiles.where(F.col("segment_id").between(block[0], block[-1])), block, k)
        best = found if best is None else best.unionByName(found)
    if best is None:
        best = decoded.sparkSession.createDataFrame([], "segment_id BIGINT, user_id STRING, similarity DOUBLE")
    order = Window.partitionBy("segment_id").orderBy(F.col("similarity").desc(), "user_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("segment_id", "rank", "user_id", "similarity"))


def _best_of_block(users: DataFrame, profiles: DataFrame, segments: list[int], k: int) -> DataFrame:
    entries = profiles.toPandas()  # at most CELLS, or one segment
    actions = np.unique(entries["action_id"])
    matrix = np.zeros((len(actions), len(segments)), np.float64)
    matrix[np.searchsorted(actions, entries["action_id"]), np.searchsorted(segments, entries["segment_id"])] = entries["weight"]
    shared = users.sparkSession.sparkContext.broadcast((actions, matrix / np.linalg.norm(matrix, axis=0), np.array(segments)))

    def search(batches):
        actions, matrix, segments = shared.value
        kept = pd.DataFrame({"segment_id": pd.Series(dtype="int64"), "user_id": pd.Series(dtype="str"), "similarity": pd.Series(dtype="float64")})
        at_once = max(1, CELLS // len(actions))
        for batch in batches:
            for start in range(0, len(batch), at_once):
                rows = batch.iloc[start:start + at_once]
                sizes = rows["ids"].map(len).to_numpy()
                ids, weights = np.concatenate(rows["ids"].to_list()), np.concatenate(rows["weights"].to_list())
                at = np.minimum(np.searchsorted(actions, ids), len(actions) - 1)
                known = actions[at] == ids
                mixes = np.zeros((len(rows), len(actions)))
                mixes[np.repeat(np.arange(len(rows)), sizes)[known], at[known]] = weights[known]
                scores = np.round(mixes @ matrix, DIGITS)
                for i, own in enumerate(rows["segments"]):
                    if own is not None and len(own):
                        scores[i, np.flatnonzero(np.isin(segments, own))] = 0
                # All users at least as similar as the k-th, so that ties can be settled by user_id.
                least = np.partition(scores, -k, axis=0)[-k] if len(rows) > k else np.zeros(len(segments))
                user, segment = np.nonzero((scores >= least) & (scores > 0))
                new = pd.DataFrame({"segment_id": segments[segment], "user_id": rows["user_id"].to_numpy()[user], "similarity": scores[user, segment]})
                kept = pd.concat([kept, new]).sort_values(["similarity", "user_id"], ascending=[False, True]).groupby("segment_id").head(k)
        yield kept

    columns = users.select("user_id", F.col("mix.action_id").alias("ids"), F.col("mix.weight").alias("weights"), "segments")
    return columns.mapInPandas(search, "segment_id BIGINT, user_id STRING, similarity DOUBLE")
