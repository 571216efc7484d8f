import pytest

from basinlake.jobs import analytics as jobs
from basinlake.plans import reconcile, trace
from compare import assert_same, duck

CASES = [
    (jobs.reconcile_wells_with_facilities, reconcile.RECONCILE_WELLS_WITH_FACILITIES_SQL),
    (jobs.reconcile_facility_transfers, reconcile.RECONCILE_FACILITY_TRANSFERS_SQL),
    (jobs.audit_warehouse_links, reconcile.AUDIT_WAREHOUSE_LINKS_SQL),
    (jobs.operator_emissions_intensity, trace.OPERATOR_EMISSIONS_INTENSITY_SQL),
    (jobs.formation_type_curves, trace.FORMATION_TYPE_CURVES_SQL),
    (jobs.detect_facility_outages, trace.DETECT_FACILITY_OUTAGES_SQL),
    (jobs.build_entity_graph, trace.BUILD_ENTITY_GRAPH_SQL),
    (jobs.build_map_tiles, trace.BUILD_MAP_TILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_matches_duckdb_statement(spark, request, which, job, sql):
    src = request.getfixturevalue(which)
    assert_same(job(spark, src), duck(src), sql)


def test_transfers_keep_sides_without_lines_apart_from_sides_without_numbers(spark):
    # Made-up report lines for the test: B confirms A's oil without a number, and reports water that A does not.
    rows = [("2025-01", "A", "DISP", "OIL", "B", "10"), ("2025-01", "A", "DISP", "OIL", "B", "10"), ("2025-01", "B", "REC", "OIL", "A", "***"),
            ("2025-01", "B", "REC", "WATER", "A", " 2.5 "), ("2025-01", "A", "DISP", "GAS", None, "4"), ("2025-01", "A", "disp", "GAS", "B", "4")]
    lines = spark.createDataFrame(rows, "ProductionMonth string, ReportingFacilityID string, ActivityID string, ProductID string, FromToID string, Volume string")
    found = {tuple(r) for r in reconcile.reconcile_facility_transfers(lines).collect()}
    assert found == {("A", "B", "2025-01", "OIL", 20.0, 0.0, 20.0), ("A", "B", "2025-01", "WATER", None, 2.5, -2.5)}


def test_entities_have_the_names_that_lines_report(spark, sf_small, scratch_dir):
    graph = jobs.build_entity_graph(spark, sf_small, scratch_dir)
    vol, ngl = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("volumetrics", "ngl_volumes"))
    entities = trace.linked_entities(graph, vol, ngl)
    ends = {(r[0], r[1]) for r in graph.select("source_type", "source_id").union(graph.select("target_type", "target_id")).collect()}
    assert {(r.type, r.id) for r in entities.collect()} == ends and entities.count() == len(ends)
    assert entities.where("type = 'formation' and name <> id").count() == 0


def test_map_tiles_add_up_to_the_same_totals_at_every_zoom(spark, sf_mid, scratch_dir):
    totals = jobs.build_map_tiles(spark, sf_mid, scratch_dir).groupBy("zoom").sum("facilities", "wells").drop("zoom").distinct().collect()
    assert len(totals) == 1 and totals[0][0] > 0 and totals[0][1] > 0
