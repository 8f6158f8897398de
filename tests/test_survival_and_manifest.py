import pytest
from pyspark.sql import functions as F

from sparkyard.plans import churn, landing
from sparkyard.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_rows


def test_survival_of_four_customers(spark):
    rows = [(1, 10, 1.0), (2, 20, 0.0), (3, 30, 1.0), (4, 40, 0.0), (4, 40, 0.0), (5, None, 1.0), (6, 5, None)]
    found = churn.build_survival_curve(spark.createDataFrame(rows, "individual_id long, days_tenure long, churn double"))
    assert [tuple(r) for r in found.orderBy("days_tenure").collect()] == [(10, 4, 1, 0.75), (30, 2, 1, 0.375)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_survival_matches_sql(spark, folder):
    found = churn.churn_survival_curve(spark, data_dir(folder))
    assert assert_same_rows(found, churn.CHURN_SURVIVAL_CURVE_SQL, data_dir(folder)) > 0
    assert found.agg(F.sum("churned")).first()[0] == read_table(spark, data_dir(folder), "autoinsurance_churn").distinct().where(
        "churn = 1 and days_tenure is not null").count()


def test_resent_files_by_content(spark):
    # Made-up deliveries: the same lines in another order of rows, with carriage returns, in another feed, and changed ones.
    files = {"landing/a/1/z.csv": ["h", "x", ""], "landing/a/2/b.csv": ["h\r", "x\r", "\r"], "landing/b/1/z.csv": ["h", "x", ""],
             "landing/a/1/z_resend.csv": ["h", "X", ""], "landing/a/3/c.csv": ["h", "", "x"], "landing/a/4/d.csv": ["h", "x"]}
    rows = [(f, n, line) for f, lines in files.items() for n, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows[::-1], "file_path string, line_no long, line string")
    found = {r.file_path: (r.feed, r.resend_of) for r in landing.build_delivery_manifest(table).collect()}
    assert found == {f: (f.split("/")[1], "landing/a/1/z.csv" if f == "landing/a/2/b.csv" else None) for f in files}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_manifest_matches_sql(spark, folder):
    assert assert_same_rows(landing.delivery_manifest(spark, data_dir(folder)), landing.DELIVERY_MANIFEST_SQL, data_dir(folder)) > 0
