"""Clustering users by the mix of actions in their histories.

A learned complement to rule segments: each decodable history row becomes a
sparse count vector over the action vocabulary (``CountVectorizer``), a
user's rows are summed (``Summarizer``, a map-side combined aggregate), the
sum is scaled to proportions (L1 norm), and k-means groups users with a
similar mix. Every step is a distributed Spark ML stage.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizer, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def action_mix(decoded: DataFrame) -> DataFrame:
    """``user_id, mix``: each user's share of every action over all their rows."""
    tokens = decoded.select("user_id", F.transform("actions", lambda a: a.cast("string")).alias("tokens"))
    actions = tokens.select(F.explode("tokens")).distinct().count()
    vectorizer = CountVectorizer(inputCol="tokens", outputCol="counts", vocabSize=max(actions, 1)).fit(tokens)
    per_user = (vectorizer.transform(tokens).groupBy("user_id")
                .agg(Summarizer.sum(F.col("counts")).alias("counts")))
    return Normalizer(p=1.0, inputCol="counts", outputCol="mix").transform(per_user).select("user_id", "mix")


def cluster_users(decoded: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """``user_id, cluster, distance``: the k-means cluster of each user's action mix."""
    mixes = action_mix(decoded.where(F.size("actions") > 0))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="mix", predictionCol="cluster").fit(mixes)
    centers = model.clusterCenters()
    assigned = model.transform(mixes)
    spark = decoded.sparkSession
    center_df = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                      "cluster INT, center ARRAY<DOUBLE>")
    with_center = assigned.join(F.broadcast(center_df), "cluster")
    distance = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("mix"), "center", lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return with_center.select("user_id", F.col("cluster").cast("int"), distance.alias("distance"))
