"""Ranked production reports over the raw and derived tables.

Each report aggregates first (partial aggregation on the map side), joins
dimension rows only to the aggregated result, and ends in a top-k that Spark
plans as ``TakeOrderedAndProject`` with a deterministic tie-break.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinlake.functions.numbers import parse_decimal, parse_number
from basinlake.functions.products import is_gas, is_oil
from basinlake.functions.units import BBL_PER_M3, DAYS_PER_MONTH, MCF_PER_E3M3, e3m3_to_mcf, m3_to_bbl
from basinlake.plans import oracle
from basinlake.plans.warehouse import BUILD_FACILITIES_SQL, BUILD_FACILITY_EMISSIONS_SQL, BUILD_WELLS_SQL


def _top_producers(volumetrics: DataFrame, product_flag, factor: float, rate_name: str, k: int) -> DataFrame:
    lines = volumetrics.where((F.col("ActivityID") == "PROD") & product_flag(F.col("ProductID"))).select(
        F.col("OperatorName").alias("operator_name"),
        F.col("ReportingFacilityID").alias("facility"),
        F.col("ProductionMonth").alias("month"),
        parse_number("Volume").alias("v"),
    )
    # Collapse lines to (name, facility, month) before the distinct counts.
    fine = lines.groupBy("operator_name", "facility", "month").agg(F.sum("v").alias("v"))
    per_name = fine.groupBy("operator_name").agg(
        F.sum("v").alias("v"),
        F.count_distinct("month").alias("months"),
        F.count_distinct("facility").alias("facilities"),
    )
    rate = F.round(F.col("v") * F.lit(factor) / (F.col("months") * F.lit(DAYS_PER_MONTH)), 0)
    return (
        per_name.select("operator_name", rate.alias(rate_name), "facilities")
        .orderBy(F.col(rate_name).desc_nulls_last(), F.col("operator_name").asc_nulls_first())
        .limit(k)
    )


def top_oil_producers(volumetrics: DataFrame, k: int = 10) -> DataFrame:
    """Operator names with the highest average daily oil rate (bbl/d) over their producing months."""
    return _top_producers(volumetrics, is_oil, BBL_PER_M3, "avg_bbl_per_day", k)


def top_gas_producers(volumetrics: DataFrame, k: int = 10) -> DataFrame:
    """Operator names with the highest average daily gas rate (mcf/d) over their producing months."""
    return _top_producers(volumetrics, is_gas, MCF_PER_E3M3, "avg_mcf_per_day", k)


def wells_by_formation(wells: DataFrame) -> DataFrame:
    """Well count and lifetime oil (bbl) and gas (mcf) per formation, most wells first."""
    return (
        wells.groupBy("formation").agg(
            F.count(F.lit(1)).alias("wells"),
            F.round(m3_to_bbl(F.sum("total_oil_m3")), 0).alias("total_oil_bbl"),
            F.round(e3m3_to_mcf(F.sum("total_gas_e3m3")), 0).alias("total_gas_mcf"),
        )
        .orderBy(F.col("wells").desc(), F.col("formation").asc())
    )


def top_flaring_facilities(emissions: DataFrame, facilities: DataFrame, k: int = 20) -> DataFrame:
    """Facility name / operator / region groups with the most flared gas (namesakes merge)."""
    per_facility = emissions.groupBy("facility_id").agg(
        F.sum("flare_volume").alias("flare"), F.sum("vent_volume").alias("vent"),
    )
    dims = facilities.select("facility_id", "facility_name", "operator_name", "region")
    keys = ["facility_name", "operator_name", "region"]
    return (
        per_facility.join(dims, "facility_id")
        .groupBy(*keys)
        .agg(F.sum("flare").alias("total_flare_e3m3"), F.sum("vent").alias("total_vent_e3m3"))
        .orderBy(F.col("total_flare_e3m3").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in keys])
        .limit(k)
        .select(*keys, "total_flare_e3m3", "total_vent_e3m3")
    )


def peak_oil_wells(ngl_volumes: DataFrame, wells: DataFrame, k: int = 20) -> DataFrame:
    """Licensed (ABWI) wells with the highest peak monthly oil rate in bbl/d, in exact decimals."""
    peaks = (
        ngl_volumes.where(F.col("WellID").startswith("ABWI"))
        .groupBy(F.col("WellID").alias("well_id"))
        .agg(F.max(parse_decimal("OilProduction", 18, 1)).alias("peak_m3"))
    )
    rate = F.round(
        F.col("peak_m3") * F.lit(str(BBL_PER_M3)).cast("decimal(5,4)") / F.lit(str(DAYS_PER_MONTH)).cast("decimal(4,2)"),
        1,
    ).cast("double")
    dims = wells.select("well_id", "field_display_name", "formation", "operator_name")
    return (
        peaks.join(dims, "well_id")
        .select("well_id", "field_display_name", "formation", "operator_name", rate.alias("peak_bbl_d"))
        .orderBy(F.col("peak_bbl_d").desc_nulls_last(), F.col("well_id").asc())
        .limit(k)
    )


_V = oracle.num("Volume")


def _top_producers_sql(flag: str, factor: float, name: str) -> str:
    return f"""
SELECT OperatorName AS operator_name,
  round(sum({_V}) * {factor} / (count(DISTINCT ProductionMonth) * {DAYS_PER_MONTH})) AS {name},
  count(DISTINCT ReportingFacilityID) AS facilities
FROM volumetrics WHERE ActivityID = 'PROD' AND {flag}
GROUP BY OperatorName ORDER BY {name} DESC NULLS LAST, operator_name ASC NULLS FIRST LIMIT 10
"""


# Equivalent DuckDB statements over the input tables; derived tables are inlined as CTEs.
TOP_OIL_PRODUCERS_SQL = _top_producers_sql(oracle.contains_any("ProductID", ("OIL", "CRD")), BBL_PER_M3,
                                           "avg_bbl_per_day")
TOP_GAS_PRODUCERS_SQL = _top_producers_sql(oracle.contains_any("ProductID", ("GAS",)), MCF_PER_E3M3,
                                           "avg_mcf_per_day")

WELLS_BY_FORMATION_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL})
SELECT formation, count(*) AS wells, round(sum(total_oil_m3) * {BBL_PER_M3}) AS total_oil_bbl,
  round(sum(total_gas_e3m3) * {MCF_PER_E3M3}) AS total_gas_mcf
FROM wells GROUP BY formation ORDER BY wells DESC, formation
"""

TOP_FLARING_FACILITIES_SQL = f"""
WITH em AS ({BUILD_FACILITY_EMISSIONS_SQL}), fac AS ({BUILD_FACILITIES_SQL})
SELECT f.facility_name, f.operator_name, f.region, sum(e.flare_volume) AS total_flare_e3m3,
  sum(e.vent_volume) AS total_vent_e3m3
FROM em e JOIN fac f ON e.facility_id = f.facility_id
GROUP BY 1, 2, 3
ORDER BY total_flare_e3m3 DESC NULLS LAST, 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST LIMIT 20
"""

PEAK_OIL_WELLS_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL}),
peaks AS (
  SELECT WellID AS well_id,
    max(CAST(CAST({oracle.num("OilProduction").replace("AS DOUBLE", "AS DECIMAL(38,18)")} AS DECIMAL(38,18)) AS DECIMAL(18,1))) AS peak
  FROM ngl_volumes WHERE starts_with(WellID, 'ABWI') GROUP BY WellID)
SELECT p.well_id, w.field_display_name, w.formation, w.operator_name,
  CAST(round(p.peak * 6.2898 / 30.44, 1) AS DOUBLE) AS peak_bbl_d
FROM peaks p JOIN wells w ON p.well_id = w.well_id
ORDER BY peak_bbl_d DESC NULLS LAST, p.well_id LIMIT 20
"""
