import re

import pytest

from basinlake.jobs import production as jobs
from basinlake.plans import reports, trace, warehouse
from compare import assert_same, duck

CASES = [
    (jobs.build_facilities, warehouse.BUILD_FACILITIES_SQL, False),
    (jobs.build_operators, warehouse.BUILD_OPERATORS_SQL, False),
    (jobs.build_wells, warehouse.BUILD_WELLS_SQL, False),
    (jobs.build_facility_emissions, warehouse.BUILD_FACILITY_EMISSIONS_SQL, False),
    (jobs.market_price_benchmarks, warehouse.MARKET_PRICE_BENCHMARKS_SQL, False),
    (jobs.top_oil_producers, reports.TOP_OIL_PRODUCERS_SQL, True),
    (jobs.top_gas_producers, reports.TOP_GAS_PRODUCERS_SQL, True),
    (jobs.wells_by_formation, reports.WELLS_BY_FORMATION_SQL, True),
    (jobs.top_flaring_facilities, reports.TOP_FLARING_FACILITIES_SQL, True),
    (jobs.peak_oil_wells, reports.PEAK_OIL_WELLS_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, job, sql, ordered):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), duck(src), sql, ordered=ordered)


def test_join_related_follows_documented_keys(spark, sf_small):
    from basinlake.sources.tables import read_input
    vol = read_input(spark, sf_small, "volumetrics")
    ngl = read_input(spark, sf_small, "ngl_volumes")
    codes = read_input(spark, sf_small, "field_codes")
    tables = {"volumetrics": vol, "ngl_volumes": ngl, "field_codes": codes,
              "facilities": warehouse.build_facilities(vol), "operators": warehouse.build_operators(vol),
              "wells": warehouse.build_wells(ngl, codes), "facility_emissions": warehouse.build_facility_emissions(vol)}
    wells = tables["wells"]
    left = warehouse.join_related(tables, "wells", "field_codes", "left")
    assert left.count() == wells.count()
    swapped = warehouse.join_related(tables, "facilities", "wells")
    assert swapped.count() == warehouse.join_related(tables, "wells", "facilities").count()
    emis = warehouse.join_related(tables, "facility_emissions", "facilities")
    assert "facilities_facility_name" in emis.columns
    with pytest.raises(KeyError):
        warehouse.join_related(tables, "operators", "wells")


def distinct_before_sorting(df):
    """Whether rows are reduced by hash before the first sort, so that no sort sees every report line."""
    steps = re.findall(r"SortAggregate|HashAggregate", df._jdf.queryExecution().executedPlan().toString())
    return "SortAggregate" in steps and steps[-1] == "HashAggregate"


def test_report_lines_are_reduced_before_texts_are_compared(spark, sf_small):
    vol = spark.read.parquet(f"{sf_small}/volumetrics.parquet")
    assert distinct_before_sorting(warehouse.build_facilities(vol))


def test_names_are_reduced_before_they_are_compared(spark, sf_small):
    vol, ngl = (spark.read.parquet(f"{sf_small}/{name}.parquet") for name in ("volumetrics", "ngl_volumes"))
    graph = spark.createDataFrame([("well", "w", "facility", "f")], "source_type string, source_id string, target_type string, target_id string")
    assert distinct_before_sorting(trace.linked_entities(graph, vol, ngl))
