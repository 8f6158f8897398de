"""sparkyard: warehouse-style batch and streaming jobs as Spark DataFrame operators.

Areas covered:

* market data: quote ingest, price loads, moving averages, trend, RSI, returns,
  drift forecasts and back-tests (``plans.market``);
* web sessions: session/channel joins, audited publish, type-2 history,
  raw CSV loads (``plans.sessions``);
* customer churn: staging views, star schema, incremental fact, breakdowns,
  churn scoring (``plans.churn``);
* article search: text preparation, hashed text embeddings, vector collections,
  exact and approximate nearest neighbours (``plans.search``);
* data checks: not-null, uniqueness, accepted values, primary key, duplicate
  rows, rerun stability (``operators.quality``).

Every job is a function of DataFrames; the ``plans`` modules add thin wrappers
that read the raw tables from a folder of Parquet files.
"""

__all__ = ["session"]
