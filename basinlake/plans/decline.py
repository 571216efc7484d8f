"""Decline-curve analysis and production forecasts per well.

Monthly volumes are first summed per (well, month) with Spark, so every well's
history is at most one row per reporting month.  The hyperbolic fit then runs
on each well's months gathered into arrays (bounded by the reporting span,
never by how many lines share a key), many wells per Arrow batch.  The
forecast needs only sums and regressions and stays in built-in aggregates.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinlake.plans.analytics import monthly_well_oil
from basinlake.session import ship_package

FIT_SCHEMA = ("well_id string, months_used long, initial_rate_m3 double, initial_decline double, "
              "b_exponent double, rmse_log double")

# Exponents tried by the hyperbolic fit (0 is the exponential limit).
B_GRID = np.round(np.concatenate([[0.0], np.linspace(0.05, 2.0, 40)]), 4)


def _line_fit(t: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Least-squares slope and intercept of y on t (closed form)."""
    tm, ym = t.mean(), y.mean()
    dt = t - tm
    denom = float(dt @ dt)
    slope = float(dt @ (y - ym)) / denom if denom > 0 else 0.0
    return slope, float(ym - slope * tm)


def _fit_one(t: np.ndarray, q: np.ndarray) -> tuple[float, float, float, float]:
    """Best (qi, Di, b, rmse of ln q) over the exponent grid for q(t) = qi / (1 + b Di t)^(1/b)."""
    lq = np.log(q)
    best = (np.nan, np.nan, np.nan, np.inf)
    for b in B_GRID:
        if b == 0.0:
            slope, intercept = _line_fit(t, lq)
            qi, di = float(np.exp(intercept)), float(-slope)
            pred = intercept + slope * t
        else:
            # For fixed b the model is linear in t after the transform q^-b = qi^-b (1 + b Di t).
            slope, intercept = _line_fit(t, q ** (-b))
            if intercept <= 0 or slope <= 0:
                continue
            qi = float(intercept ** (-1.0 / b))
            di = float(slope / (intercept * b))
            pred = np.log(qi) - np.log1p(b * di * t) / b
        rmse = float(np.sqrt(np.mean((lq - pred) ** 2)))
        if rmse < best[3] - 1e-12:
            best = (qi, di, float(b), rmse)
    return best


def well_decline_curve_fit(ngl_volumes: DataFrame, min_months: int = 3) -> DataFrame:
    """Hyperbolic (Arps) decline per well: initial rate, initial decline per month and exponent b.

    Months with positive oil count; t is months since the well's first such month.
    Each well's history (one value per month) is gathered into two arrays with
    built-in aggregates, and ``mapInPandas`` fits many wells per Arrow batch.
    """
    ship_package(ngl_volumes.sparkSession)
    m = monthly_well_oil(ngl_volumes).where(F.col("oil") > 0)
    hist = m.groupBy("well_id").agg(F.sort_array(F.collect_list(F.struct("t", "oil"))).alias("h")).where(
        F.size("h") >= min_months).select("well_id", F.col("h.t").alias("t"), F.col("h.oil").alias("oil"))

    def fit(batches):
        for pdf in batches:
            rows = []
            for well, ts, qs in zip(pdf["well_id"], pdf["t"], pdf["oil"]):
                t = np.asarray(ts, dtype=float)
                qi, di, b, rmse = _fit_one(t - t[0], np.asarray(qs, dtype=float))
                rows.append((well, len(t), qi, di, b, rmse))
            yield pd.DataFrame(rows, columns=["well_id", "months_used", "initial_rate_m3", "initial_decline",
                                              "b_exponent", "rmse_log"])

    return hist.mapInPandas(fit, FIT_SCHEMA)


def _log_trend(history: DataFrame, value: str) -> list:
    ok = F.col(value) > 0
    y = F.when(ok, F.ln(value))
    x = F.when(ok, F.col("t").cast("double"))
    return [
        F.regr_slope(y, x).alias(f"{value}_slope"),
        F.regr_count(y, x).alias(f"{value}_n"),
        F.avg(y).alias(f"{value}_ybar"),
        F.avg(x).alias(f"{value}_xbar"),
    ]


def forecast_well_production(ngl_volumes: DataFrame, wells: DataFrame, horizon: int = 6, window_months: int = 12,
                             shrink_months: float = 3.0, active_months: int = 3) -> DataFrame:
    """Oil and gas forecasts for each active well for the next ``horizon`` months.

    Each well's recent trend (log-linear over its last ``window_months``
    reported months) is shrunk towards its formation's median trend, weighted
    by how many months the well has: wells with short histories borrow from
    their formation.  Active wells produced in the last ``active_months``
    months of the data.  Rates start from the fitted level at the well's last
    month.
    """
    m = monthly_well_oil(ngl_volumes)
    last_t = m.select(F.max("t")).scalar()
    recent_rank = F.row_number().over(Window.partitionBy("well_id").orderBy(F.col("t").desc()))
    recent = m.withColumn("_r", recent_rank).where(F.col("_r") <= window_months)
    per_well = recent.groupBy("well_id").agg(
        F.max("t").alias("well_last_t"),
        F.max(F.when((F.col("oil") > 0) | (F.col("gas") > 0), F.col("t"))).alias("last_producing_t"),
        *_log_trend(recent, "oil"), *_log_trend(recent, "gas"))
    per_well = per_well.join(wells.select("well_id", "formation"), "well_id", "left")
    prior = per_well.groupBy("formation").agg(
        F.percentile_approx("oil_slope", 0.5, 1000).alias("oil_prior"),
        F.percentile_approx("gas_slope", 0.5, 1000).alias("gas_prior"))
    fitted = per_well.join(prior, "formation", "left").withColumn("last_t", last_t)

    def blended(kind: str):
        n = F.coalesce(F.col(f"{kind}_n"), F.lit(0)).cast("double")
        own = F.coalesce(F.col(f"{kind}_slope"), F.lit(0.0))
        pri = F.coalesce(F.col(f"{kind}_prior"), own)
        slope = (n * own + F.lit(shrink_months) * pri) / (n + F.lit(shrink_months))
        level = F.col(f"{kind}_ybar") + own * (F.col("well_last_t") - F.col(f"{kind}_xbar"))
        return slope, level

    oil_slope, oil_level = blended("oil")
    gas_slope, gas_level = blended("gas")
    active = fitted.where(F.col("last_producing_t") > F.col("last_t") - active_months).select(
        "well_id", "well_last_t", "last_t", oil_slope.alias("oil_s"), oil_level.alias("oil_l"),
        gas_slope.alias("gas_s"), gas_level.alias("gas_l"))
    steps = active.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    target_t = F.col("last_t") + F.col("horizon")
    ahead = (target_t - F.col("well_last_t")).cast("double")
    month = F.format_string("%04d-%02d", F.floor(target_t / 12).cast("int"), (target_t % 12 + 1).cast("int"))
    return steps.select(
        "well_id", month.alias("forecast_month"), "horizon",
        F.when(F.col("oil_l").isNotNull(), F.exp(F.col("oil_l") + F.col("oil_s") * ahead)).otherwise(F.lit(0.0))
        .alias("oil_m3"),
        F.when(F.col("gas_l").isNotNull(), F.exp(F.col("gas_l") + F.col("gas_s") * ahead)).otherwise(F.lit(0.0))
        .alias("gas_e3m3"),
    )
