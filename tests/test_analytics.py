import math

import pytest

from basinlake.jobs import analytics as jobs
from basinlake.plans import analytics, quality
from compare import assert_same, duck

CASES = [
    (jobs.facility_operator_changes, analytics.FACILITY_OPERATOR_CHANGES_SQL, 1e-9),
    (jobs.emissions_intensity_ranking, analytics.EMISSIONS_INTENSITY_RANKING_SQL, 1e-9),
    (jobs.operator_benchmarking, analytics.OPERATOR_BENCHMARKING_SQL, 1e-9),
    (jobs.formation_production_percentiles, analytics.FORMATION_PRODUCTION_PERCENTILES_SQL, 1e-9),
    (jobs.well_decline_rates, analytics.WELL_DECLINE_RATES_SQL, 1e-6),
    (jobs.production_price_correlation, analytics.PRODUCTION_PRICE_CORRELATION_SQL, 1e-9),
    (jobs.water_cut_by_well, analytics.WATER_CUT_BY_WELL_SQL, 1e-9),
    (jobs.gas_oil_ratio_by_formation, analytics.GAS_OIL_RATIO_BY_FORMATION_SQL, 1e-9),
    (jobs.ngl_yield_by_facility, analytics.NGL_YIELD_BY_FACILITY_SQL, 1e-9),
    (jobs.unmatched_field_codes, analytics.UNMATCHED_FIELD_CODES_SQL, 1e-9),
    (jobs.inactive_wells, analytics.INACTIVE_WELLS_SQL, 1e-9),
    (jobs.active_wells_by_month, analytics.ACTIVE_WELLS_BY_MONTH_SQL, 1e-9),
    (jobs.facility_monthly_rates, analytics.FACILITY_MONTHLY_RATES_SQL, 1e-9),
    (jobs.regional_monthly_production, analytics.REGIONAL_MONTHLY_PRODUCTION_SQL, 1e-9),
    (jobs.operator_monthly_production, analytics.OPERATOR_MONTHLY_PRODUCTION_SQL, 1e-9),
    (jobs.wells_with_facility_locations, analytics.WELLS_WITH_FACILITY_LOCATIONS_SQL, 1e-9),
    (jobs.facility_volume_balance, analytics.FACILITY_VOLUME_BALANCE_SQL, 1e-9),
    (jobs.validate_volumetric_rows, quality.VALIDATE_VOLUMETRIC_ROWS_SQL, 1e-9),
    (jobs.validate_ngl_rows, quality.VALIDATE_NGL_ROWS_SQL, 1e-9),
    (jobs.duplicate_report_lines, quality.DUPLICATE_REPORT_LINES_SQL, 1e-9),
    (jobs.late_submissions_by_month, quality.LATE_SUBMISSIONS_BY_MONTH_SQL, 1e-9),
    (jobs.operator_monthly_emissions, analytics.OPERATOR_MONTHLY_EMISSIONS_SQL, 1e-9),
    (jobs.field_production_summary, analytics.FIELD_PRODUCTION_SUMMARY_SQL, 1e-9),
    (jobs.monthly_oil_value, analytics.MONTHLY_OIL_VALUE_SQL, 1e-9),
    (jobs.operator_name_variants, quality.OPERATOR_NAME_VARIANTS_SQL, 1e-9),
    (jobs.facility_operator_spans, analytics.FACILITY_OPERATOR_SPANS_SQL, 1e-9),
    (jobs.regional_monthly_emissions, analytics.REGIONAL_MONTHLY_EMISSIONS_SQL, 1e-9),
]


@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, job, sql, rel):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), duck(src), sql, rel=rel)


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_operator_counts_within_five_percent(spark, request, which):
    src = request.getfixturevalue(which)
    got = {r[0]: r for r in jobs.approx_operator_facility_counts(spark, src).collect()}
    exact = duck(src).sql(
        "SELECT OperatorBAID, count(DISTINCT ReportingFacilityID), count(DISTINCT ProductionMonth) "
        "FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY 1").fetchall()
    assert len(got) == len(exact)
    for baid, fac, months in exact:
        assert abs(got[baid][1] - fac) <= 0.05 * fac
        assert abs(got[baid][2] - months) <= 0.05 * months


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_approx_formation_percentiles_rank_bound(spark, request, which):
    src = request.getfixturevalue(which)
    from basinlake.plans.warehouse import BUILD_WELLS_SQL
    con = duck(src)
    values = {}
    for formation, oil in con.sql(f"WITH w AS ({BUILD_WELLS_SQL}) SELECT formation, total_oil_m3 FROM w "
                                  "WHERE total_oil_m3 IS NOT NULL").fetchall():
        values.setdefault(formation, []).append(oil)
    rows = jobs.approx_formation_percentiles(spark, src).collect()
    assert {r.formation for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r.formation])
        n = len(vals)
        assert r.wells == n
        for p, got in ((0.5, r.approx_p50_oil_m3), (0.9, r.approx_p90_oil_m3)):
            assert got in vals
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_rank_within_spreads_one_hot_group(spark):
    from basinlake.operators.ranking import exact_percentiles, rank_within
    # One hot group, one value shared by a third of all rows, a NULL group and a NULL value.
    rows = ([("hot", float(i % 50)) for i in range(2000)] + [("hot", 0.0)] * 1100
            + [("cold", 3.0), ("cold", 1.0), ("cold", 1.0), (None, 7.0), ("cold", None)])
    df = spark.createDataFrame(rows, "g string, x double")
    ranked = rank_within(df, "x", ["g"], name="r", size_name="n", num_partitions=16).collect()
    assert len(ranked) == len(rows)
    for r in ranked:
        same_group = [x for g, x in rows if g == r.g]
        if r.x is None:
            assert r.r == 1 + sum(1 for x in same_group if x is not None)
        else:
            assert r.r == 1 + sum(1 for x in same_group if x is not None and x < r.x)
        assert r.n == len(same_group)
    q = {r.g: r for r in exact_percentiles(df, "x", ["g"], {"p50": 0.5, "p90": 0.9}, count_name="n").collect()}
    hot = sorted(x for g, x in rows if g == "hot")
    h = (len(hot) - 1) * 0.9
    want90 = hot[int(h)] + (h - int(h)) * (hot[int(h) + 1] - hot[int(h)])
    assert q["cold"].p50 == 1.0 and q["cold"].n == 3 and q[None].p50 == 7.0
    assert q["hot"].p50 == hot[(len(hot) - 1) // 2] and abs(q["hot"].p90 - want90) < 1e-9


def test_quarantine_spreads_a_hot_repeated_line(spark, scratch_dir):
    from basinlake.plans.quality import quarantine_volumetric_lines, validate_volumetric_rows
    from basinlake.plans.warehouse import VOLUMETRIC_COLUMNS
    # Made-up report lines for the test: one line repeated 3000 times across many splits, a clean
    # line, and a line with a bad volume and no operator.
    hot = ("2025-01", "ABCD", "Op", "ABBT0000001", "Fac", "BT", "Sub", "01-01-001-01W4", "1", "1", "4", "1", "1",
           "PROD", "OIL", None, "10", "700", "2025-02-15")
    clean = hot[:1] + ("WXYZ",) + hot[2:16] + ("5",) + hot[17:]
    bad = hot[:1] + (None,) + hot[2:16] + ("N/A",) + hot[17:]
    rows = [hot] * 3000 + [clean, bad]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in VOLUMETRIC_COLUMNS)).repartition(16)
    q = quarantine_volumetric_lines(df, copies_per_task=400)
    counts = {r.reason: r.lines for r in validate_volumetric_rows(q).collect()}
    assert q.count() == 2999 + 1
    assert counts["repeated_line"] == 2999
    assert counts["volume_unparseable"] == 1 and counts["operator_missing"] == 1
    assert sum(counts.values()) == 2999 + 2
