import pytest
from pyspark.sql import functions as F
from sparkyard.plans import churn
from sparkyard.sinks.maintenance import DuplicateKeyError
from tests.conftest import data_dir
from tests.oracle import assert_same_rows

CASES = [
    (churn.stg_customer, churn.STG_CUSTOMER_SQL),
    (churn.stg_address, churn.STG_ADDRESS_SQL),
    (churn.stg_demographic, churn.STG_DEMOGRAPHIC_SQL),
    (churn.stg_termination, churn.STG_TERMINATION_SQL),
    (churn.stg_autoinsurance_churn, churn.STG_AUTOINSURANCE_CHURN_SQL),
    (churn.customer_enriched, churn.CUSTOMER_ENRICHED_SQL),
    (churn.dim_customer, churn.DIM_CUSTOMER_SQL),
    (churn.dim_address, churn.DIM_ADDRESS_SQL),
    (churn.fact_churn, churn.FACT_CHURN_SQL),
    (churn.churn_map, churn.CHURN_MAP_SQL),
    (churn.churn_metrics, churn.CHURN_METRICS_SQL),
    (churn.churn_rate_by_segment, churn.CHURN_RATE_BY_SEGMENT_SQL),
    (churn.check_not_null, churn.CHECK_NOT_NULL_SQL),
    (churn.check_unique, churn.CHECK_UNIQUE_SQL),
    (churn.check_report, churn.CHECK_REPORT_SQL),
    (churn.churn_marts_build, churn.CHURN_MARTS_BUILD_SQL),
]


FACT_BASED = {"fact_churn", "churn_map", "churn_metrics", "check_not_null", "check_report",
              "churn_marts_build"}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, query, sql):
    if sf == "odd" and query.__name__ in FACT_BASED:
        # the odd tables hold customers whose id repeats with other attributes,
        # so two different fact rows share (individual_id, churn_date): the build must fail
        with pytest.raises(DuplicateKeyError):
            query(spark, data_dir(sf)).collect()
        return
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf))


def test_metrics_sum_to_fact_rows(spark):
    d = data_dir("sf0.01")
    n = churn.fact_churn(spark, d).count()
    sums = churn.churn_metrics(spark, d).groupBy("category").agg(F.sum("churn_count").alias("s")).collect()
    assert len(sums) == 5 and all(r.s == n for r in sums)


def test_fact_key_conflict_fails(spark):
    term = spark.createDataFrame([(1, None)], "individual_id long, churn_date date")
    customers = spark.createDataFrame(
        [(1, 10, 100.0, 10, 30.0), (1, 11, 100.0, 10, 30.0)],
        "individual_id long, address_id long, annual_premium double, days_tenure long, age_in_years double")
    addresses = spark.createDataFrame([(10, "a", "s", "c"), (11, "b", "s", "c")],
                                      "address_id long, city string, state string, county string")
    flag = spark.createDataFrame([(1, 1.0)], "individual_id long, churn_flag double")
    with pytest.raises(DuplicateKeyError):
        churn.build_fact_churn(term, customers, addresses, flag)


def test_copies_do_not_change_distinct_models(spark):
    d = data_dir("sf0.01")
    m = churn.ChurnInputs(spark, d)
    doubled = churn.ChurnInputs(spark, d)
    doubled.policyholders = m.policyholders.unionByName(m.policyholders)
    doubled.addresses = m.addresses.unionByName(m.addresses)
    for name in ("dim_customer", "dim_address", "fact_churn"):
        a = sorted(map(repr, getattr(m, name)().collect()))
        b = sorted(map(repr, getattr(doubled, name)().collect()))
        assert a == b, name


def test_incremental_rerun_changes_nothing_and_lookback_merges(spark):
    import datetime as dt

    from sparkyard.sinks.store import TableStore
    d = data_dir("sf0.01")
    terms = spark.read.parquet(d + "/terminations.parquet")
    store = TableStore.fresh(spark, "incremental-test")
    early = churn.ChurnInputs(spark, d, terms.where(F.col("acct_suspd_date") <= F.lit(dt.date(2022, 6, 30))))
    first = churn.update_fact_churn(store, early).count()
    later = churn.ChurnInputs(spark, d, terms)
    second = churn.update_fact_churn(store, later).collect()
    again = churn.update_fact_churn(store, later).collect()
    assert len(second) >= first and sorted(map(repr, second)) == sorted(map(repr, again))
    looked_back = churn.update_fact_churn(store, later, lookback_days=400).collect()
    keys = [(r.individual_id, r.churn_date) for r in looked_back]
    assert len(keys) == len(set(keys)) and len(looked_back) >= len(second)
