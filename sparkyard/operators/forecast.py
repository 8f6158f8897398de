"""Per-series drift forecasts (random walk with drift).

With T observations y_1..y_T, the drift is c = (y_T - y_1) / (T - 1) and s is
the sample standard deviation of the T - 1 successive changes. Step h ahead:
forecast y_T + h*c, interval +/- z * s * sqrt(h * (1 + h / (T - 1))).

Fitting is one pass over each symbol's window plus a group-by on the same
partitioning; prediction is an ``explode`` over the parameter table, one row
per series and step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkyard.operators.indicators import series_window
from sparkyard.session import checkpointed

# Two-sided 95% normal quantile.
Z95 = 1.959964


def fit_drift(bars: DataFrame, min_obs: int = 3) -> tuple[DataFrame, DataFrame]:
    """Fit every symbol of de-duplicated, non-NULL-close ``bars``.

    Returns ``(params, skipped)``: params ``symbol, n_obs, first_date,
    last_date, last_close, drift, sigma`` for series with at least ``min_obs``
    closes, and ``symbol, n_closes`` for the others.
    """
    x = bars.withColumn("_chg", F.col("close") - F.lag("close").over(series_window()))
    per = x.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_obs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", "date").alias("_first_close"),
        F.max_by("close", "date").alias("last_close"),
        F.stddev_samp("_chg").alias("sigma"),
    )
    per = checkpointed(per)  # one row per symbol, read for both results
    params = per.where(F.col("n_obs") >= min_obs).select(
        "symbol", "n_obs", "first_date", "last_date", "last_close",
        ((F.col("last_close") - F.col("_first_close")) / (F.col("n_obs") - 1)).alias("drift"),
        "sigma")
    skipped = per.where(F.col("n_obs") < min_obs).select("symbol", F.col("n_obs").alias("n_closes"))
    return params, skipped


def nth_weekday_after(day: Column, h: Column) -> Column:
    """The h-th Monday-to-Friday date after ``day``."""
    days = F.sequence(F.date_add(day, 1), F.date_add(day, h * 2 + 3))
    weekdays = F.filter(days, lambda d: ~F.dayofweek(d).isin(1, 7))
    return F.element_at(weekdays, h)


def interval_half_width(sigma: Column, h: Column, n_obs: Column, z: float) -> Column:
    return F.lit(z) * sigma * F.sqrt(h * (1 + h / (n_obs - 1)))


def predict_drift(params: DataFrame, horizon: int = 7, z: float = Z95,
                  weekdays_only: bool = False) -> DataFrame:
    """``series, ts, forecast, lower_bound, upper_bound`` for steps 1..horizon."""
    steps = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    day = nth_weekday_after(F.col("last_date"), F.col("h")) if weekdays_only else \
        F.date_add(F.col("last_date"), F.col("h"))
    forecast = F.col("last_close") + F.col("h") * F.col("drift")
    half = interval_half_width(F.col("sigma"), F.col("h"), F.col("n_obs"), z)
    return steps.select(
        F.col("symbol").alias("series"),
        day.cast("timestamp_ntz").alias("ts"),
        forecast.alias("forecast"),
        (forecast - half).alias("lower_bound"),
        (forecast + half).alias("upper_bound"))


def backtest_drift(bars: DataFrame, holdout: int = 7, min_obs: int = 10,
                   z: float = Z95) -> DataFrame:
    """Hold out each symbol's last ``holdout`` closes, refit on the rest and
    score the forecasts by position: ``symbol, mae, rmse, mape, coverage``.

    Fit parameters are attached with whole-partition windows on the same
    partitioning, so the back-test needs no join and no extra exchange.
    """
    whole = Window.partitionBy("symbol")
    x = (bars.withColumn("_n", F.count(F.lit(1)).over(whole))
         .withColumn("_rn", F.row_number().over(series_window()))
         .where(F.col("_n") >= min_obs))
    t = F.col("_n") - holdout
    x = (x.withColumn("_train", F.col("_rn") <= t)
         .withColumn("_chg", F.when(F.col("_train"), F.col("close") - F.lag("close").over(series_window()))))
    x = x.select(
        "*",
        F.first(F.when(F.col("_rn") == 1, F.col("close")), ignorenulls=True).over(whole).alias("_y1"),
        F.first(F.when(F.col("_rn") == t, F.col("close")), ignorenulls=True).over(whole).alias("_yt"),
        F.stddev_samp("_chg").over(whole).alias("_sigma"),
    )
    held = x.where(~F.col("_train")).withColumn("_h", (F.col("_rn") - t).cast("double"))
    drift = (F.col("_yt") - F.col("_y1")) / (t - 1)
    forecast = F.col("_yt") + F.col("_h") * drift
    half = interval_half_width(F.col("_sigma"), F.col("_h"), t.cast("double"), z)
    err = F.col("close") - forecast
    inside = (F.col("close") >= forecast - half) & (F.col("close") <= forecast + half)
    return held.groupBy("symbol").agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.when(F.col("close") != 0, F.abs(err) / F.abs(F.col("close")))).alias("mape"),
        F.avg(F.when(inside, 1.0).otherwise(0.0)).alias("coverage"),
    )
