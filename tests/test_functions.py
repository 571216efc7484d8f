"""Edge cases of the column helpers, on small rows built here (odd values included)."""

import datetime
import tracemalloc
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basinlake.functions.enrich import ModelBackend
from basinlake.functions.numbers import month_index, parse_decimal, parse_int, parse_number
from basinlake.functions.products import formation, is_condensate, is_gas, is_oil, is_water
from basinlake.functions.survey import dls_latitude, dls_longitude, facility_type_name, survey_region, within_bounds
from basinlake.functions.text import first_price, norm, utc_date, utc_month
from basinlake.plans.bronze import iso_instant


def _one(spark, col, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col).collect()]


def test_parse_number_accepts_plain_numbers_only(spark):
    values = ["12.5", " 12.5 ", "-4.2", "7.5E3", "+3", ".5", "5.", "***", "N/A", "1,204.5", "", "  ", None,
              "1d", "NaN", "Infinity", "0x10", "1 2"]
    got = _one(spark, parse_number(F.col("v")), values)
    assert got == [12.5, 12.5, -4.2, 7500.0, 3.0, 0.5, 5.0] + [None] * 11


def test_parse_decimal_rounds_half_away_from_zero(spark):
    got = _one(spark, parse_decimal(F.col("v"), 18, 1), ["304.44", "304.45", "-304.45", "7.5E3", "x", None])
    assert got == [Decimal("304.4"), Decimal("304.5"), Decimal("-304.5"), Decimal("7500.0"), None, None]


def test_parse_int_and_month_index(spark):
    assert _one(spark, parse_int(F.col("v")), ["045", "7", " 12 ", "1.6", "", None, "-3"]) == \
        [45, 7, 12, None, None, None, -3]
    assert _one(spark, month_index(F.col("v")), ["2025-12", "2024-01"]) == [2025 * 12 + 11, 2024 * 12]


def test_product_groups_are_case_sensitive_and_overlap(spark):
    df = spark.createDataFrame([("CRDOIL",), ("oil",), ("ENTRGAS",), ("COND",), ("WATER",), ("CND-WTR",), (None,)],
                               "p string")
    rows = df.select(is_oil(F.col("p")), is_gas(F.col("p")), is_condensate(F.col("p")), is_water(F.col("p"))).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, False, False), (False, False, False, False), (False, True, False, False),
        (False, False, True, False), (False, False, False, True), (False, False, True, True),
        (None, None, None, None)]


def test_formation_by_pool_prefix(spark):
    assert _one(spark, formation(F.col("v")), ["0950123", "0999000", "1234567", "095", None]) == \
        ["Montney", "Miscellaneous", "Other", "Other", "Other"]


def test_survey_geocoding_and_bounds(spark):
    df = spark.createDataFrame([(45, 12, 5, 16), (1, 1, 4, 1), (139, 1, 4, 1), (70, 1, 7, None)],
                               "t int, r int, m int, s int")
    rows = df.select(dls_latitude(F.col("t"), F.col("s")).alias("lat"),
                     dls_longitude(F.col("t"), F.col("r"), F.col("m")).alias("lon"),
                     survey_region(F.col("t"), F.col("r"), F.col("m")).alias("region")).collect()
    # 49 + 44.5 * 0.08674 + (floor(15 / 6) - 2.5) * 0.01445
    assert rows[0].lat == Decimal("52.852705")
    assert rows[0].region == "Central Alberta"
    assert rows[1].region == "Southeast Alberta" and rows[2].region == "Peace Country"
    assert rows[3].lat is None and rows[3].lon == pytest.approx(-(110 + 0.5 * 9.656 / (111.32 * 0.6184)), rel=1e-2)
    inside = df.select(within_bounds(dls_latitude(F.col("t"), F.col("s")),
                                     dls_longitude(F.col("t"), F.col("r"), F.col("m")))).collect()
    assert [r[0] for r in inside] == [True, True, False, False]
    assert _one(spark, facility_type_name(F.col("v")), ["BT", "gp", None, "IF"]) == \
        ["Battery", "Other", "Other", "Injection Facility"]


def test_text_helpers(spark):
    assert _one(spark, norm(F.col("v")), [" Crude Oil ", "\tNATURAL GAS\n", "   ", None]) == \
        ["crude oil", "natural gas", None, None]
    assert _one(spark, first_price(F.col("v")), ["$1,234.50", "USD 70.1/bbl", "78.2", "not stated", None,
                                                 "12,34", "C$1,000,000.5"]) == \
        [1234.5, 70.1, 78.2, None, None, 12.0, 1000000.5]
    ts = datetime.datetime(2025, 3, 1, 23, 30, tzinfo=datetime.timezone(datetime.timedelta(hours=-7)))
    df = spark.createDataFrame([(ts,)], "t timestamp")
    row = df.select(utc_date("t").alias("d"), utc_month("t").alias("m")).first()
    assert row.d == datetime.date(2025, 3, 2) and row.m == "2025-03"


def test_iso_instant_forms(spark):
    values = ["2026-02-18T21:41:17Z", "2025-10-03", "2025-03-09T19:13:58.870454", "2025-12-21T04:42:07+02:00",
              "2025-12-21T04:42Z", "yesterday", "March 3rd, 2025", "", None]
    got = _one(spark, iso_instant(F.col("v")).cast("string"), values)
    spark_tz = spark.conf.get("spark.sql.session.timeZone")
    assert spark_tz == "UTC"
    assert got == ["2026-02-18 21:41:17", "2025-10-03 00:00:00", "2025-03-09 19:13:58.870454",
                   "2025-12-21 02:42:07", "2025-12-21 04:42:00", None, None, None, None]


def test_one_long_answer_takes_no_room_for_the_others(spark):
    backend = ModelBackend(lambda: lambda prompts: [p * 2 for p in prompts], "doubled")
    prompts = pd.Series(["a", None, "b" * 100_000] + ["c"] * 500)  # made up for this test
    tracemalloc.start()
    answers = next(backend._ask.func(iter([prompts])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert answers.tolist() == ["aa", None, "b" * 200_000] + ["cc"] * 500
    assert peak < 10_000_000
