import numpy as np
from pyspark.sql import functions as F

from sparkyard.llm import neighbours
from sparkyard.llm.neighbours import nearest_neighbours


def test_recall_and_order(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 16))
    x = centres[rng.integers(0, 20, 3000)] + rng.normal(size=(3000, 16)) * 0.4
    x[100:400] = x[7]  # many copies of one vector tie
    x = x.astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (None, x[0].tolist()), rows[3]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("score", F.lit(1))
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).toPandas().sort_values(["query_id", "rank"])
    hits, exact = 0, x.astype(np.float64)
    for q, own in found.groupby("query_id"):
        scores = (exact * exact[q]).sum(1)
        order = np.lexsort((np.arange(3000), -scores))
        want = order[order != q][:20]
        hits += len(set(want) & set(own["vec_id"]))
        assert own["rank"].tolist() == list(range(1, 21)) and np.allclose(own["score"], scores[own["vec_id"]], rtol=1e-12)
    assert found["query_id"].nunique() == 150 and hits >= 0.9 * 150 * 20


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [2.0, 0.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()] == [
        (0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_recall_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_SIZE", 10)
    x = np.random.default_rng(6).normal(size=(6000, 48))
    x /= np.sqrt((x**2).sum(1))[:, None]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, 20).toPandas().groupby("query_id")["vec_id"]
    hits = sum(len(set(np.argsort(-(x @ x[q]))[1:21]) & set(own)) for q, own in found)
    assert len(found) == 300 and hits >= 0.9 * 300 * 20


def test_queries_read_as_many_lists_as_lie_near():
    rng = np.random.default_rng(2)
    centres = np.concatenate([rng.normal(size=(100, 8)) + 9, rng.normal(size=(100, 8)) * 0.1 - 9])
    graph = neighbours.CentroidGraph.build(centres)
    x = np.array([centres[3] + 0.1, centres[:100].mean(0), centres[100:].mean(0)])
    row, lists, place = graph.within(x, 1.5)
    far = np.sqrt(((x[:, None] - centres) ** 2).sum(2))
    want = far <= 1.5 * far.min(1, keepdims=True)
    assert len(set(want.sum(1))) == 3 and np.bincount(row).tolist() == want.sum(1).tolist()
    assert want[row, lists].all() and place[row == 0].tolist() == list(range(want[0].sum()))
