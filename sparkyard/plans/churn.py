"""Auto-insurance churn warehouse: staging views, enriched customers, a star
schema (customer and address dimensions, churn fact), breakdowns for charts,
not-null tests and a churn score.

Raw tables: ``policyholders``, ``addresses``, ``demographics``,
``terminations`` and ``autoinsurance_churn``. The ``build_*`` functions take
DataFrames; the functions named after a model take ``(spark, data_dir)`` and
read the raw tables from ``data_dir``.

Joins are plain equi-joins; adaptive execution splits a skewed key (many
households at one address) and broadcasts small sides once their size is
measured. Models that are distinct sets de-duplicate their inputs first, so
repeated rows combine map-side instead of multiplying in a join. ``*_SQL`` constants state each model in DuckDB SQL over the raw
tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkyard.functions.bands import age_band, premium_band, tenure_band
from sparkyard.operators import quality
from sparkyard.operators.running import in_ranges, with_running
from sparkyard.sinks.maintenance import checked_unique, incremental_source, merge_upsert
from sparkyard.sinks.store import TableStore
from sparkyard.sources.tables import read_table

FACT_KEY = ["individual_id", "churn_date"]
FACT_COLUMNS = ["individual_id", "churn_date", "city", "state", "county", "age_in_years",
                "days_tenure", "annual_premium", "churn_flag"]


# ---------------------------------------------------------------- staging
def build_stg_customer(policyholders: DataFrame) -> DataFrame:
    """Customers with an id; premium renamed; no social security number."""
    return policyholders.where(F.col("individual_id").isNotNull()).select(
        "individual_id", "address_id", F.col("curr_ann_amt").alias("annual_premium"),
        "days_tenure", "cust_orig_date", "age_in_years", "date_of_birth")


def build_stg_address(addresses: DataFrame) -> DataFrame:
    return addresses.select(
        "address_id", "street_address", "city", "state", "county",
        F.col("latitude").cast("double").alias("lat"), F.col("longitude").cast("double").alias("lon"))


def build_stg_demographic(demographics: DataFrame) -> DataFrame:
    return demographics.select(
        "individual_id", "income", "has_children", "length_of_residence", "marital_status",
        "home_owner", "home_market_value", "college_degree", "good_credit")


def build_stg_termination(terminations: DataFrame) -> DataFrame:
    return terminations.select("individual_id", F.col("acct_suspd_date").alias("churn_date"))


def build_stg_autoinsurance_churn(churn: DataFrame) -> DataFrame:
    return churn.select("individual_id", F.col("churn").alias("churn_flag"))


# ---------------------------------------------------------------- models
def build_customer_enriched(stg_customer: DataFrame, stg_demographic: DataFrame,
                            stg_address: DataFrame) -> DataFrame:
    """Every customer row, left-joined to demographics by id and to the address
    by address id; repeated rows on either side multiply, NULL ids match nothing."""
    demo = stg_demographic.select("individual_id", "has_children", "length_of_residence",
                                  "marital_status", "home_owner", "home_market_value")
    addr = stg_address.select("address_id", "city", "state", "county", "lat", "lon")
    return (stg_customer.join(demo, "individual_id", "left")
            .join(addr, "address_id", "left")
            .select("individual_id", "annual_premium", "days_tenure", "cust_orig_date",
                    "age_in_years", "date_of_birth", "has_children", "length_of_residence",
                    "marital_status", "home_owner", "home_market_value",
                    "city", "state", "county", "lat", "lon"))


def build_dim_customer(stg_customer: DataFrame, stg_demographic: DataFrame) -> DataFrame:
    """Distinct customer attributes of the enriched customers. Addresses never
    change which demographic rows a customer meets, so they are left out, and
    both sides are de-duplicated before the join: repeated rows (however many)
    combine map-side instead of multiplying in the join."""
    c = stg_customer.select("individual_id", F.col("age_in_years").alias("age")).distinct()
    d = stg_demographic.select("individual_id", "marital_status", "has_children",
                               "length_of_residence").distinct()
    return c.join(d, "individual_id", "left").select(
        "individual_id", "age", "marital_status", "has_children", "length_of_residence")


def build_dim_address(stg_customer: DataFrame, stg_address: DataFrame) -> DataFrame:
    """Distinct location per customer (not per address) of the enriched
    customers; demographics only repeat rows, so they are left out."""
    c = stg_customer.select("individual_id", "address_id").distinct()
    a = stg_address.select("address_id", "city", "state", "county", "lat", "lon").distinct()
    return (c.join(a, "address_id", "left")
            .select("individual_id", "city", "state", "county", "lat", "lon").distinct())


def build_fact_churn(stg_termination: DataFrame, stg_customer: DataFrame, stg_address: DataFrame,
                     stg_churn: DataFrame, check_key: bool = True) -> DataFrame:
    """One row per customer suspension with location, age, tenure, premium and
    churn flag: terminations inner-joined to the enriched customers, then
    left-joined to the churn flag; rows are distinct, and two different rows
    with one (individual_id, churn_date) fail the job.

    Because the result is distinct, every input is de-duplicated on the
    columns it contributes before joining, and demographics (which only
    repeat rows) are not joined at all."""
    c = stg_customer.select("individual_id", "address_id", "age_in_years", "days_tenure",
                            "annual_premium").distinct()
    a = stg_address.select("address_id", "city", "state", "county").distinct()
    cust = c.join(a, "address_id", "left").select(
        "individual_id", "city", "state", "county", "age_in_years", "days_tenure", "annual_premium")
    fact = (stg_termination.distinct().join(cust, "individual_id", "inner")
            .join(stg_churn.distinct(), "individual_id", "left")
            .select(*FACT_COLUMNS).distinct())
    if check_key:
        fact = checked_unique(fact, FACT_KEY, "fact_churn")
    return fact


def build_churn_map(fact: DataFrame, dim_address: DataFrame) -> DataFrame:
    return (fact.select("individual_id", "churn_date", "churn_flag")
            .join(dim_address.select("individual_id", "lon", "lat"), "individual_id", "inner")
            .select("individual_id", "churn_date", "churn_flag", "lon", "lat"))


def breakdowns(fact_month: Column) -> Column:
    """Each fact row's ``(category, period)`` pairs: month, state, age, tenure and premium band."""
    periods = {"monthly": F.date_format(fact_month, "yyyy-MM-dd"), "by_state": F.col("state"), "by_age": age_band("age_in_years"),
               "by_tenure": tenure_band("days_tenure"), "by_premium": premium_band("annual_premium")}
    return F.array(*(F.struct(F.lit(category).alias("category"), period.alias("period")) for category, period in periods.items()))


def build_churn_metrics(fact: DataFrame) -> DataFrame:
    """Counts by month, state, age, tenure and premium band, stacked as
    ``(period, churn_count, category)``. One scan of the fact: each row expands
    to its five (category, period) pairs, then one partially-aggregated group-by."""
    return (fact.select(F.inline(breakdowns(F.trunc("churn_date", "month"))))
            .groupBy("category", "period").agg(F.count(F.lit(1)).alias("churn_count"))
            .select("period", "churn_count", "category"))


def build_churn_rate_by_segment(churn: DataFrame) -> DataFrame:
    """Share of churned customers per state and tenure band (distinct labelled rows)."""
    rows = churn.where(F.col("churn").isNotNull()).distinct()
    return (rows.groupBy("state", tenure_band("days_tenure").alias("tenure_band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churn") == 1).alias("churned"))
            .withColumn("churn_rate", F.col("churned") / F.col("customers")))


# ---------------------------------------------------------------- readers
class ChurnInputs:
    """The raw churn tables of one folder and the models built from them."""

    def __init__(self, spark: SparkSession, data_dir: str, terminations: DataFrame | None = None):
        self.policyholders = read_table(spark, data_dir, "policyholders")
        self.addresses = read_table(spark, data_dir, "addresses")
        self.demographics = read_table(spark, data_dir, "demographics")
        self.terminations = terminations if terminations is not None else \
            read_table(spark, data_dir, "terminations")
        self.autoinsurance_churn = read_table(spark, data_dir, "autoinsurance_churn")
        self._enriched: DataFrame | None = None

    def stg_customer(self): return build_stg_customer(self.policyholders)
    def stg_address(self): return build_stg_address(self.addresses)
    def stg_demographic(self): return build_stg_demographic(self.demographics)
    def stg_termination(self): return build_stg_termination(self.terminations)
    def stg_autoinsurance_churn(self): return build_stg_autoinsurance_churn(self.autoinsurance_churn)

    def customer_enriched(self):
        """One DataFrame per instance, so persisting it serves every model."""
        if self._enriched is None:
            self._enriched = build_customer_enriched(self.stg_customer(), self.stg_demographic(),
                                                     self.stg_address())
        return self._enriched

    def fact_churn(self, check_key: bool = True):
        return build_fact_churn(self.stg_termination(), self.stg_customer(), self.stg_address(),
                                self.stg_autoinsurance_churn(), check_key)

    def dim_customer(self):
        return build_dim_customer(self.stg_customer(), self.stg_demographic())

    def dim_address(self):
        return build_dim_address(self.stg_customer(), self.stg_address())


def stg_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).stg_customer()


def stg_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).stg_address()


def stg_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).stg_demographic()


def stg_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).stg_termination()


def stg_autoinsurance_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).stg_autoinsurance_churn()


def customer_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).customer_enriched()


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).dim_customer()


def dim_address(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).dim_address()


def fact_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return ChurnInputs(spark, data_dir).fact_churn()


def churn_map(spark: SparkSession, data_dir: str) -> DataFrame:
    m = ChurnInputs(spark, data_dir)
    return build_churn_map(m.fact_churn(), m.dim_address())


def churn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_churn_metrics(ChurnInputs(spark, data_dir).fact_churn())


def churn_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_churn_rate_by_segment(read_table(spark, data_dir, "autoinsurance_churn"))


# ---------------------------------------------------------------- tests
def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows whose churn date is missing (empty = pass)."""
    return quality.check_not_null(ChurnInputs(spark, data_dir).fact_churn(), "churn_date")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids occurring more than once in the raw customer table."""
    return quality.check_unique(read_table(spark, data_dir, "policyholders"), "individual_id")


def not_null_tests(m: ChurnInputs, fact: DataFrame | None = None,
                   dim_customer_df: DataFrame | None = None,
                   dim_address_df: DataFrame | None = None) -> DataFrame:
    """The warehouse's ten not-null tests as one report."""
    enriched = m.customer_enriched()
    fact = fact if fact is not None else m.fact_churn()
    dim_c = dim_customer_df if dim_customer_df is not None else m.dim_customer()
    dim_a = dim_address_df if dim_address_df is not None else m.dim_address()
    return quality.not_null_report([
        ("not_null_stg_customer_individual_id", m.stg_customer(), "individual_id"),
        ("not_null_stg_address_address_id", m.stg_address(), "address_id"),
        ("not_null_stg_demographic_individual_id", m.stg_demographic(), "individual_id"),
        ("not_null_stg_termination_individual_id", m.stg_termination(), "individual_id"),
        ("not_null_stg_autoinsurance_churn_individual_id", m.stg_autoinsurance_churn(), "individual_id"),
        ("not_null_int_customer_enriched_individual_id", enriched, "individual_id"),
        ("not_null_fact_churn_individual_id", fact, "individual_id"),
        ("not_null_fact_churn_churn_date", fact, "churn_date"),
        ("not_null_dim_customer_individual_id", dim_c, "individual_id"),
        ("not_null_dim_address_individual_id", dim_a, "individual_id"),
    ])


def check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return not_null_tests(ChurnInputs(spark, data_dir))


# ---------------------------------------------------------------- jobs
def update_fact_churn(store: TableStore, m: ChurnInputs, lookback_days: int = 0) -> DataFrame:
    """Incremental fact: on an empty (or missing) table build it in full;
    later runs take only fact rows dated past the stored high-water mark and
    merge them on (individual_id, churn_date). With ``lookback_days`` of 0 no
    key can match, so the merge appends; a lookback rewrites the table.
    Returns the stored table."""
    target = store.read("fact_churn")
    full = m.fact_churn(check_key=False)
    source = incremental_source(full, target, "churn_date", lookback_days)
    if target is not None and lookback_days == 0:
        # every new row is dated after every stored row, so no key can match:
        # the merge is an append and the stored fact is not rewritten
        store.append("fact_churn", checked_unique(source, FACT_KEY, "fact_churn source"))
        return store.read("fact_churn")
    merged = merge_upsert(target, source, FACT_KEY, check_source=True)
    return store.replace("fact_churn", merged)


def run_churn_warehouse(spark: SparkSession, m: ChurnInputs, store: TableStore) -> dict[str, DataFrame]:
    """Build every model in order: staging and enriched models as views; the
    dimensions, incremental fact, map and metrics as stored tables; then the
    not-null tests, stored as a report. The dimensions and the fact are
    distinct sets, so they are built from de-duplicated staging rows rather
    than by re-reading the enriched view."""
    views = {"stg_customer": m.stg_customer(), "stg_address": m.stg_address(),
             "stg_demographic": m.stg_demographic(), "stg_termination": m.stg_termination(),
             "stg_autoinsurance_churn": m.stg_autoinsurance_churn(),
             "int_customer_enriched": m.customer_enriched()}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    dim_c = store.replace("dim_customer", m.dim_customer())
    dim_a = store.replace("dim_address", m.dim_address())
    fact = update_fact_churn(store, m)
    store.replace("churn_map", build_churn_map(fact, dim_a))
    metrics = store.replace("churn_metrics", build_churn_metrics(fact))
    report = store.replace("test_results", not_null_tests(m, fact, dim_c, dim_a))
    return {"churn_metrics": metrics, "test_results": report, "fact_churn": fact}


def churn_marts_build(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Run the churn warehouse on an empty store and return ``churn_metrics``."""
    store = store or TableStore.fresh(spark, "churn-warehouse")
    return run_churn_warehouse(spark, ChurnInputs(spark, data_dir), store)["churn_metrics"]


def build_survival_curve(churn: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still insured after each
    ``days_tenure`` at which someone left.

    A current customer was only observed for ``days_tenure`` days, so they count as
    at risk up to then and not as staying for good. Customers are combined to one
    row per tenure first; running totals over tenures need no common partition.
    """
    left = F.count_if(F.col("churn") == 1)
    tenures = (churn.distinct().where("churn is not null and days_tenure is not null")
               .groupBy(F.col("days_tenure").cast("long").alias("days_tenure")).agg(F.count("*").alias("seen"), left.alias("churned")))
    ranged = in_ranges(tenures, "days_tenure")
    everyone = ranged.agg(F.sum("seen")).first()[0] or 0
    at_risk = with_running(ranged, "days_tenure", F.col("seen"), "gone").withColumn(
        "at_risk", F.lit(everyone) - F.col("gone") + F.col("seen"))
    curve = with_running(at_risk, "days_tenure", 1 - F.col("churned") / F.col("at_risk"), "survival", F.product)
    return curve.where("churned > 0").select("days_tenure", "at_risk", "churned", "survival")


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_survival_curve(read_table(spark, data_dir, "autoinsurance_churn"))


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold churn probability for every labelled customer."""
    from sparkyard.operators.classify import out_of_fold_scores
    churn = read_table(spark, data_dir, "autoinsurance_churn")
    labelled = churn.where(F.col("churn").isNotNull()).distinct()
    return out_of_fold_scores(labelled, id_col="individual_id", label_col="churn",
                              exclude=["acct_suspd_date"], folds=3).select(
        "individual_id", F.col("score").alias("churn_score"))


# ---------------------------------------------------------------- oracle SQL (DuckDB)
STG_CUSTOMER_SQL = """
SELECT individual_id, address_id, curr_ann_amt AS annual_premium, days_tenure,
       cust_orig_date, age_in_years, date_of_birth
FROM policyholders WHERE individual_id IS NOT NULL
"""

STG_ADDRESS_SQL = """
SELECT address_id, street_address, city, state, county,
       CAST(latitude AS DOUBLE) AS lat, CAST(longitude AS DOUBLE) AS lon
FROM addresses
"""

STG_DEMOGRAPHIC_SQL = """
SELECT individual_id, income, has_children, length_of_residence, marital_status,
       home_owner, home_market_value, college_degree, good_credit
FROM demographics
"""

STG_TERMINATION_SQL = "SELECT individual_id, acct_suspd_date AS churn_date FROM terminations"

STG_AUTOINSURANCE_CHURN_SQL = "SELECT individual_id, churn AS churn_flag FROM autoinsurance_churn"

CUSTOMER_ENRICHED_SQL = f"""
SELECT c.individual_id, c.annual_premium, c.days_tenure, c.cust_orig_date, c.age_in_years,
       c.date_of_birth, d.has_children, d.length_of_residence, d.marital_status, d.home_owner,
       d.home_market_value, a.city, a.state, a.county, a.lat, a.lon
FROM ({STG_CUSTOMER_SQL}) c
LEFT JOIN ({STG_DEMOGRAPHIC_SQL}) d ON c.individual_id = d.individual_id
LEFT JOIN ({STG_ADDRESS_SQL}) a ON c.address_id = a.address_id
"""

DIM_CUSTOMER_SQL = f"""
SELECT DISTINCT individual_id, age_in_years AS age, marital_status, has_children, length_of_residence
FROM ({CUSTOMER_ENRICHED_SQL}) e
"""

DIM_ADDRESS_SQL = f"""
SELECT DISTINCT individual_id, city, state, county, lat, lon FROM ({CUSTOMER_ENRICHED_SQL}) e
"""

FACT_CHURN_SQL = f"""
SELECT DISTINCT t.individual_id, t.churn_date, e.city, e.state, e.county, e.age_in_years,
       e.days_tenure, e.annual_premium, ch.churn_flag
FROM ({STG_TERMINATION_SQL}) t
JOIN ({CUSTOMER_ENRICHED_SQL}) e ON t.individual_id = e.individual_id
LEFT JOIN ({STG_AUTOINSURANCE_CHURN_SQL}) ch ON t.individual_id = ch.individual_id
"""

CHURN_MAP_SQL = f"""
SELECT f.individual_id, f.churn_date, f.churn_flag, a.lon, a.lat
FROM ({FACT_CHURN_SQL}) f JOIN ({DIM_ADDRESS_SQL}) a ON f.individual_id = a.individual_id
"""

CHURN_METRICS_SQL = f"""
WITH f AS ({FACT_CHURN_SQL}),
pairs AS (
  SELECT 'monthly' AS category, strftime(date_trunc('month', churn_date), '%Y-%m-%d') AS period FROM f
  UNION ALL SELECT 'by_state', state FROM f
  UNION ALL SELECT 'by_age', CASE WHEN age_in_years < 25 THEN 'Under 25' WHEN age_in_years < 35 THEN '25-34'
      WHEN age_in_years < 45 THEN '35-44' WHEN age_in_years < 55 THEN '45-54'
      WHEN age_in_years < 65 THEN '55-64' ELSE '65+' END FROM f
  UNION ALL SELECT 'by_tenure', CASE WHEN days_tenure <= 90 THEN '0-3 months' WHEN days_tenure <= 180 THEN '4-6 months'
      WHEN days_tenure <= 365 THEN '7-12 months' WHEN days_tenure <= 730 THEN '13-24 months'
      ELSE '25+ months' END FROM f
  UNION ALL SELECT 'by_premium', CASE WHEN annual_premium < 1000 THEN 'Under $1,000'
      WHEN annual_premium < 2000 THEN '$1,000-$1,999' WHEN annual_premium < 3000 THEN '$2,000-$2,999'
      ELSE '$3,000+' END FROM f)
SELECT period, count(*) AS churn_count, category FROM pairs GROUP BY category, period
"""

CHURN_RATE_BY_SEGMENT_SQL = """
WITH r AS (SELECT DISTINCT * FROM autoinsurance_churn WHERE churn IS NOT NULL)
SELECT state, CASE WHEN days_tenure <= 90 THEN '0-3 months' WHEN days_tenure <= 180 THEN '4-6 months'
         WHEN days_tenure <= 365 THEN '7-12 months' WHEN days_tenure <= 730 THEN '13-24 months'
         ELSE '25+ months' END AS tenure_band,
       count(*) AS customers, count(*) FILTER (WHERE churn = 1) AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM r GROUP BY 1, 2
"""

CHECK_NOT_NULL_SQL = f"SELECT * FROM ({FACT_CHURN_SQL}) f WHERE churn_date IS NULL"

CHECK_UNIQUE_SQL = """
SELECT individual_id, count(*) AS occurrences FROM policyholders
WHERE individual_id IS NOT NULL GROUP BY individual_id HAVING count(*) > 1
"""


def _not_null_sql(name: str, model_sql: str, column: str) -> str:
    return (f"SELECT '{name}' AS test_name, count(*) FILTER (WHERE {column} IS NULL) AS failures, "
            f"count(*) FILTER (WHERE {column} IS NULL) <> 0 AS should_warn, "
            f"count(*) FILTER (WHERE {column} IS NULL) <> 0 AS should_error FROM ({model_sql}) m")


CHECK_REPORT_SQL = "\nUNION ALL\n".join([
    _not_null_sql("not_null_stg_customer_individual_id", STG_CUSTOMER_SQL, "individual_id"),
    _not_null_sql("not_null_stg_address_address_id", STG_ADDRESS_SQL, "address_id"),
    _not_null_sql("not_null_stg_demographic_individual_id", STG_DEMOGRAPHIC_SQL, "individual_id"),
    _not_null_sql("not_null_stg_termination_individual_id", STG_TERMINATION_SQL, "individual_id"),
    _not_null_sql("not_null_stg_autoinsurance_churn_individual_id", STG_AUTOINSURANCE_CHURN_SQL, "individual_id"),
    _not_null_sql("not_null_int_customer_enriched_individual_id", CUSTOMER_ENRICHED_SQL, "individual_id"),
    _not_null_sql("not_null_fact_churn_individual_id", FACT_CHURN_SQL, "individual_id"),
    _not_null_sql("not_null_fact_churn_churn_date", FACT_CHURN_SQL, "churn_date"),
    _not_null_sql("not_null_dim_customer_individual_id", DIM_CUSTOMER_SQL, "individual_id"),
    _not_null_sql("not_null_dim_address_individual_id", DIM_ADDRESS_SQL, "individual_id"),
])

CHURN_MARTS_BUILD_SQL = CHURN_METRICS_SQL

CHURN_SURVIVAL_CURVE_SQL = """
WITH t AS (SELECT days_tenure, count(*) AS seen, count(*) FILTER (WHERE churn = 1) AS churned
           FROM (SELECT DISTINCT * FROM autoinsurance_churn) c
           WHERE churn IS NOT NULL AND days_tenure IS NOT NULL GROUP BY days_tenure),
r AS (SELECT *, CAST(sum(seen) OVER (ORDER BY days_tenure DESC) AS BIGINT) AS at_risk FROM t)
SELECT days_tenure, at_risk, churned,
       product(1 - churned / at_risk) OVER (ORDER BY days_tenure ROWS UNBOUNDED PRECEDING) AS survival
FROM r QUALIFY churned > 0
"""
