"""Plan shape, invariants and reader round trips."""

import os

import pytest

from basinlake.functions.enrich import ModelBackend, RuleBackend
from basinlake.jobs import analytics, market, production
from basinlake.plans import market as market_plans
from basinlake.plans import warehouse
from basinlake.sources.tables import read_input, read_raw_csv, read_snapshot_csv


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_built_in_paths_run_without_python(spark, sf_small):
    for df in (production.top_oil_producers(spark, sf_small), analytics.facility_volume_balance(spark, sf_small),
               market.normalised_daily_sentiment(spark, sf_small), market.extract_market_fields(spark, sf_small, RuleBackend())):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns_with_pushed_filters(spark, sf_small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(production.top_oil_producers(spark, sf_small))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(ActivityID), EqualTo(ActivityID,PROD)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "SubmissionDate" not in read_schema and "Volume" in read_schema


def test_model_backend_plans_one_python_node_per_operator(spark, sf_small):
    def factory():
        return lambda prompts: ["{}" for _ in prompts]

    silver = market_plans.build_silver(read_input(spark, sf_small, "scraped_articles"), ModelBackend(factory))
    plan = _plan(silver)
    assert plan.count("ArrowEvalPython") == 2


def test_dimension_keys_are_unique(spark, sf_mid):
    vol = read_input(spark, sf_mid, "volumetrics")
    ngl = read_input(spark, sf_mid, "ngl_volumes")
    codes = read_input(spark, sf_mid, "field_codes")
    for df, key in ((warehouse.build_facilities(vol), ["facility_id"]),
                    (warehouse.build_operators(vol), ["operator_baid"]),
                    (warehouse.build_wells(ngl, codes), ["well_id"]),
                    (warehouse.build_facility_emissions(vol), ["facility_id", "production_month"])):
        assert df.count() == df.select(*key).distinct().count()
    assert warehouse.build_wells(ngl, codes).count() == ngl.where("WellID IS NOT NULL").select("WellID").distinct().count()


@pytest.mark.parametrize("job", [production.top_oil_producers, analytics.emissions_intensity_ranking,
                                 analytics.formation_production_percentiles, market.dedupe_articles_by_url])
def test_results_do_not_depend_on_partitioning(spark, sf_mid, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = sorted(map(tuple, job(spark, sf_mid).collect()), key=str)
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = sorted(map(tuple, job(spark, sf_mid).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_raw_csv_round_trip_latin1_and_quoted_breaks(spark, scratch_dir):
    path = os.path.join(scratch_dir, "vol.csv")
    # Made-up report lines for the test: a Latin-1 name, a quoted line break, an empty field, padded text.
    text = ('ProductionMonth,OperatorName,Volume\r\n'
            '2025-01,Énergie Ltée,12.5\r\n'
            '2025-02,"Two\r\nLines",\r\n'
            '2025-03, padded ,***\r\n')
    with open(path, "wb") as f:
        f.write(text.encode("latin-1"))
    rows = read_raw_csv(spark, path).collect()
    # The generic reader normalises a quoted CRLF to LF; archive loading passes the file's line ending.
    assert [tuple(r) for r in rows] == [("2025-01", "Énergie Ltée", "12.5"), ("2025-02", "Two\nLines", None),
                                         ("2025-03", " padded ", "***")]


def test_snapshot_csv_keeps_multiline_text(spark, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    # Made-up article rows for the test.
    df = spark.createDataFrame([("a1", "Headline\n\nBody with, comma and \"quote\""), ("a2", None)],
                               "id string, text_data string")
    df.write.option("header", True).option("escape", '"').csv(path)
    back = read_snapshot_csv(spark, path, "id string, text_data string")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
