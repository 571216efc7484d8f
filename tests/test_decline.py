"""Decline fits and forecasts checked on wells whose histories follow known curves."""

import math

import pytest

from basinlake.jobs import analytics as jobs
from basinlake.plans import decline


def _well_lines(spark, wells):
    rows = []
    for well, q_of_t, months in wells:
        for t in range(months):
            month = f"{2024 + t // 12}-{t % 12 + 1:02d}"
            q = q_of_t(t)
            # Made-up well lines for the test; gas follows oil at a fixed ratio.
            rows.append((well, month, "F1", f"{q:.6f}", f"{q * 2:.6f}", "09500001"))
    rows.append(("W-junk", "2024-01", "F1", "***", None, None))
    schema = "WellID string, ProductionMonth string, ReportingFacilityID string, OilProduction string, " \
             "GasProduction string, Pool string"
    return spark.createDataFrame(rows, schema)


def test_hyperbolic_fit_recovers_parameters(spark):
    qi, di, b = 900.0, 0.12, 0.8

    def curve(t):
        return qi / (1 + b * di * t) ** (1 / b)

    def exp_curve(t):
        return 500.0 * math.exp(-0.05 * t)

    lines = _well_lines(spark, [("W-hyp", curve, 24), ("W-exp", exp_curve, 18), ("W-short", exp_curve, 2)])
    out = {r.well_id: r for r in decline.well_decline_curve_fit(lines).collect()}
    assert set(out) == {"W-hyp", "W-exp"}
    assert out["W-hyp"].b_exponent == pytest.approx(b, abs=0.03)
    assert out["W-hyp"].initial_rate_m3 == pytest.approx(qi, rel=0.02)
    assert out["W-hyp"].initial_decline == pytest.approx(di, rel=0.05)
    assert out["W-exp"].rmse_log < 1e-3


def test_forecast_matches_held_out_months(spark):
    def exp_curve(t):
        return 800.0 * math.exp(-0.04 * t)

    full = _well_lines(spark, [("W1", exp_curve, 24)])
    history = full.where("ProductionMonth < '2025-10'")
    wells = spark.createDataFrame([("W1", "Montney")], "well_id string, formation string")
    fc = {r.forecast_month: r for r in decline.forecast_well_production(history, wells, horizon=3).collect()}
    assert sorted(fc) == ["2025-10", "2025-11", "2025-12"]
    for h, month in enumerate(["2025-10", "2025-11", "2025-12"], start=1):
        actual = exp_curve(20 + h)
        assert fc[month].oil_m3 == pytest.approx(actual, rel=1e-6)
        assert fc[month].gas_e3m3 == pytest.approx(2 * actual, rel=1e-6)


def test_forecast_on_tables_beats_flat_on_held_out_quarter(spark, sf_mid):
    from pyspark.sql import functions as F
    from basinlake.plans.analytics import monthly_well_oil
    from basinlake.plans.warehouse import build_wells
    ngl = spark.read.parquet(f"{sf_mid}/ngl_volumes.parquet")
    codes = spark.read.parquet(f"{sf_mid}/field_codes.parquet")
    history = ngl.where(F.col("ProductionMonth") <= "2025-09")
    fc = decline.forecast_well_production(history, build_wells(history, codes), horizon=3)
    actual = monthly_well_oil(ngl).where((F.col("production_month") > "2025-09") & (F.col("oil") > 0))
    last = monthly_well_oil(history).where(F.col("oil") > 0).groupBy("well_id").agg(
        F.max_by("oil", "t").alias("flat"))
    joined = fc.join(actual, (fc.well_id == actual.well_id) & (fc.forecast_month == actual.production_month)) \
        .join(last, fc.well_id == last.well_id).where(fc.oil_m3 > 0)
    errs = joined.select(F.abs(F.log(fc.oil_m3 / actual.oil)).alias("e"),
                         F.abs(F.log(last.flat / actual.oil)).alias("flat_e")).agg(
        F.percentile_approx("e", 0.5).alias("e"), F.percentile_approx("flat_e", 0.5).alias("flat_e")).first()
    assert errs.e is not None and errs.e <= errs.flat_e * 1.05


def test_registered_jobs_run(spark, sf_small):
    assert jobs.well_decline_curve_fit(spark, sf_small).count() > 0
    assert jobs.forecast_well_production(spark, sf_small).count() > 0
