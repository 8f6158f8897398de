import numpy as np
import pandas as pd

from sparkyard.operators import vector_index
from sparkyard.sinks.store import TableStore


def made_up_articles(spark, rows):
    return spark.createDataFrame(rows, "article_id long, url string, title string, subtitle string")


def test_a_search_reads_only_its_lists(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "LIST_SIZE", 50)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.3
    x /= np.linalg.norm(x, axis=1)[:, None]
    table = spark.createDataFrame([(str(i), v.tolist(), (f"t{i}",)) for i, v in enumerate(x)],
                                  "id string, values array<float>, metadata struct<title: string>")
    store = TableStore.fresh(spark, "lists")
    vector_index.store_index(store, "vectors", table)
    hits = 0
    for q in range(0, 3000, 150):
        found = vector_index.search_index(store, "vectors", x[q].tolist(), 5)
        hits += len({r.id for r in found.collect()} & {str(i) for i in np.argsort(-(x @ x[q]))[:5]})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [list" in plan and hits >= 0.9 * 20 * 5


def test_topics(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(8, 6))[rng.integers(0, 8, 700)] * 2 + rng.normal(size=(700, 6)) * 0.2
    x[50:90] = x[1]
    table = spark.createDataFrame([(str(i), v.tolist()) for i, v in enumerate(x)], "id string, values array<float>")
    topics, centres = vector_index.best_topics(table, 8)
    found = topics.toPandas().set_index("id").loc[[str(i) for i in range(700)]]
    label = found["topic"].to_numpy()
    means = np.stack([x[label == t].mean(0) for t in range(8)])
    assert np.allclose(found["distance"], np.linalg.norm(x - means[label], axis=1), atol=1e-5)
    assert len(set(label[50:90])) == 1 and label[50] == label[1] and centres.count() == 8
    assert (found["distance"] ** 2).sum() < 700 * 6 * 0.2**2 * 1.05
    assert vector_index.best_topics(table.limit(0), 8)[0].count() == 0
