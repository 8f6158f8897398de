"""Pipeline stages on rows that share an id or have none, made up for the tests."""

import corpus_pipeline

LONG = " ".join(f"w{i}" for i in range(44))


def test_near_duplicates_by_row(spark):
    rows = [(None, "one text"), (None, "another text"), (None, LONG + " a"), (None, LONG + " b"), (5, "first of five"),
            (5, "One text of its own"), (6, "first of FIVE"), (7, "same"), (7, "same"), (8, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as source")
    left = corpus_pipeline.keep_one_of_each(spark, docs, "")
    found = sorted(((r.doc_id or 0, r.text or "") for r in left.collect()), key=str)
    long = [t for _, t in found if t.startswith(LONG)]
    assert left.columns == docs.columns and len(long) == 1
    assert found == sorted([(0, "one text"), (0, "another text"), (0, long[0]), (5, "first of five"), (5, "One text of its own"),
                            (7, "same"), (8, ""), (9, "")], key=str)


def test_benchmark_leaks_by_row(spark, tmp_path):
    question = "how many of the old boats in the harbour were painted blue before the storm came"
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(None, f"Well, {question}?"), (None, "clean"), (None, None), (3, question), (3, "clean too")]
    left = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path))
    assert sorted((tuple(r) for r in left.collect()), key=str) == sorted([(None, "clean"), (None, None), (3, "clean too")], key=str)
