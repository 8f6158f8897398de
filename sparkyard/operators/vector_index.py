"""Topics of a vector collection, and a stored index that is read list by list.

Both are k-means clusterings by Spark MLlib. The index stores the collection
partitioned by cluster, so a search only reads the files of the lists nearest to
its query; the few centres are all that reaches the driver.
"""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkyard.operators.vectors import top_k_for_vector
from sparkyard.session import checkpointed
from sparkyard.sinks.store import TableStore

# Rows that the centres of an index are fitted on, at most.
SAMPLE = 50_000
LIST_SIZE, MOST_LISTS = 500, 4096
# Share of its lists that a search reads.
READ_SHARE = 0.25


def best_topics(vectors: DataFrame, k: int, starts: int = 6, iterations: int = 100) -> tuple[DataFrame, DataFrame]:
    """Group ``id, values`` into ``k`` topics: the k-means result with the smallest sum
    of squared distances, from ``starts`` random starts and as many spread ones.
    Random starts do better without clear groups, spread ones with them.

    Returns ``id, topic, distance`` (from the mean of the topic's vectors) and the
    topics' ``topic, centre``. Equal vectors share a topic.
    """
    points = checkpointed(vectors.select("id", "values", array_to_vector(F.col("values").cast("array<double>")).alias("features")))
    if points.isEmpty():
        none = points.select("id", F.lit(0).alias("topic"), F.lit(0.0).alias("distance"))
        return none, points.select(F.lit(0).alias("topic"), F.col("values").cast("array<double>").alias("centre"))
    points = points.repartition(F.xxhash64("id")).cache()  # read once per iteration
    fit = lambda start: KMeans(k=k, initMode=start[0], seed=start[1], maxIter=iterations, tol=1e-5).fit(points)
    with ThreadPool(4) as pool:
        models = pool.map(fit, [(mode, seed) for mode in ("random", "k-means||") for seed in range(starts)])
    best = min(models, key=lambda m: m.summary.trainingCost)
    placed = checkpointed(best.transform(points).select("id", "values", F.col("prediction").alias("topic")))
    points.unpersist()
    means = placed.select("topic", F.posexplode("values").alias("at", "value")).groupBy("topic", "at").agg(
        F.avg(F.col("value").cast("double")).alias("mean"))
    centres = means.groupBy("topic").agg(F.sort_array(F.collect_list(F.struct("at", "mean"))).getField("mean").alias("centre"))
    off = F.aggregate(F.zip_with("values", "centre", lambda x, c: (x.cast("double") - c) * (x.cast("double") - c)),
                      F.lit(0.0), lambda total, x: total + x)
    return placed.join(F.broadcast(centres), "topic").select("id", "topic", F.sqrt(off).alias("distance")), centres  # k rows


def store_index(store: TableStore, name: str, vectors: DataFrame) -> DataFrame:
    """Store ``id, values, metadata`` as table ``name``, partitioned by ``list``, with the
    centres of its lists in ``<name>_centres``."""
    n = vectors.count()
    features = array_to_vector(F.col("values").cast("array<double>")).alias("features")
    n_lists = max(1, min(MOST_LISTS, n // LIST_SIZE))
    if n_lists > 1:
        sample = vectors.where(F.pmod(F.xxhash64("id"), F.lit(max(1, n // SAMPLE))) == 0).select(features)
        model = KMeans(k=n_lists, seed=0, maxIter=15).fit(sample)
        centres = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
        rows = model.transform(vectors.select("*", features)).withColumnRenamed("prediction", "list").drop("features")
    else:
        centres, rows = [], vectors.withColumn("list", F.lit(0))
    store.replace(f"{name}_centres", vectors.sparkSession.createDataFrame(centres, "list int, centre array<double>"))
    store.replace(name, rows.repartition("list").sortWithinPartitions("list"), partition_by=["list"])
    return store.read(name)


def search_index(store: TableStore, name: str, query: list[float], k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest dot product against ``query`` in the lists nearest to it."""
    lists = store.read(f"{name}_centres").toPandas()  # at most MOST_LISTS rows
    rows = store.read(name)
    if len(lists):
        near = np.argsort(-(np.stack(lists["centre"]) @ np.array(query, float)))[:max(2, math.ceil(READ_SHARE * len(lists)))]
        rows = rows.where(F.col("list").isin([int(x) for x in lists["list"].iloc[near]]))
    return top_k_for_vector(rows.drop("list"), F.array(*(F.lit(float(x)) for x in query)), k)
