"""The production warehouse: facility, operator, well and emissions tables.

Each builder is a pure ``DataFrame → DataFrame`` function over the raw report
tables (all columns text).  Aggregation always happens before geocoding and
before joins, so the expensive per-line work is one scan plus one shuffle of
partially aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinlake.functions.numbers import parse_int, parse_number
from basinlake.functions.products import FORMATION_BY_POOL_PREFIX, formation, is_condensate, is_gas, is_oil, is_water
from basinlake.functions.survey import (dls_latitude, dls_longitude, facility_type_name, survey_region,
                                        within_bounds)
from basinlake.operators.broadcast import bounded_broadcast
from basinlake.plans import oracle
from basinlake.session import stored

VOLUMETRIC_COLUMNS = [
    "ProductionMonth", "OperatorBAID", "OperatorName", "ReportingFacilityID", "ReportingFacilityName",
    "ReportingFacilityType", "ReportingFacilitySubTypeDesc", "ReportingFacilityLocation", "FacilityTownship",
    "FacilityRange", "FacilityMeridian", "FacilitySection", "FacilityLegalSubdivision", "ActivityID", "ProductID",
    "FromToID", "Volume", "Hours", "SubmissionDate",
]

NGL_COLUMNS = [
    "WellID", "ProductionMonth", "ReportingFacilityID", "ReportingFacilityName", "OperatorBAID", "OperatorName",
    "Field", "Pool", "Area", "WellLicenseNumber", "GasProduction", "OilProduction", "CondensateProduction",
    "WaterProduction", "ResidueGasVolume", "Energy", "EthaneMixVolume", "EthaneSpecVolume", "PropaneMixVolume",
    "PropaneSpecVolume", "ButaneMixVolume", "ButaneSpecVolume", "PentaneMixVolume", "PentaneSpecVolume",
    "LiteMixVolume", "Hours",
]

# Facility attributes taken from one report line, in tie-break order, with output names.
FACILITY_ATTRIBUTES = [
    ("ReportingFacilityName", "facility_name"),
    ("ReportingFacilityType", "facility_type_code"),
    ("ReportingFacilitySubTypeDesc", "facility_subtype"),
    ("OperatorBAID", "operator_baid"),
    ("OperatorName", "operator_name"),
    ("FacilityTownship", "township"),
    ("FacilityRange", "range_num"),
    ("FacilityMeridian", "meridian"),
    ("FacilitySection", "section"),
    ("FacilityLegalSubdivision", "lsd"),
    ("ReportingFacilityLocation", "dls_location"),
]

# Well measures in input order, with the output total's name.
WELL_MEASURES = [
    ("GasProduction", "total_gas_e3m3"),
    ("OilProduction", "total_oil_m3"),
    ("CondensateProduction", "total_condensate_m3"),
    ("WaterProduction", "total_water_m3"),
    ("ResidueGasVolume", "total_residue_gas_e3m3"),
    ("Energy", "total_energy_gj"),
    ("EthaneMixVolume", "total_ethane_mix_m3"),
    ("EthaneSpecVolume", "total_ethane_spec_m3"),
    ("PropaneMixVolume", "total_propane_mix_m3"),
    ("PropaneSpecVolume", "total_propane_spec_m3"),
    ("ButaneMixVolume", "total_butane_mix_m3"),
    ("ButaneSpecVolume", "total_butane_spec_m3"),
    ("PentaneMixVolume", "total_pentane_mix_m3"),
    ("PentaneSpecVolume", "total_pentane_spec_m3"),
    ("LiteMixVolume", "total_lite_mix_m3"),
    ("Hours", "total_hours"),
]

# Well attributes chosen independently as the greatest non-null value.
WELL_ATTRIBUTES = [
    ("ReportingFacilityID", "facility_id"),
    ("ReportingFacilityName", "facility_name"),
    ("OperatorBAID", "operator_baid"),
    ("OperatorName", "operator_name"),
    ("Field", "field_name"),
    ("Pool", "pool_name"),
    ("Area", "area_name"),
    ("WellLicenseNumber", "well_license"),
]

EMISSION_ACTIVITIES = ("FLARE", "VENT", "FUEL", "PROD")


def build_facilities(volumetrics: DataFrame) -> DataFrame:
    """Geocoded facility dimension, one row per facility inside the provincial bounds.

    All attributes of a facility come from a single line: the one with the
    earliest month, ties broken by the smallest attribute tuple (NULLs first).
    The earliest months are found first, from two columns, so that only the
    distinct lines of those months are compared as a whole.  The least of
    texts is found by sorting; without ``repartition``, Spark would drop the
    step that leaves equal rows out and sort every report line.
    """
    facility, month = F.col("ReportingFacilityID"), F.col("ProductionMonth")
    months = volumetrics.select(facility.alias("facility_id"), month.alias("month")).distinct().repartition("facility_id")
    first = stored(months.groupBy("facility_id").agg(F.min(F.struct("month")).alias("first")).select("facility_id", "first.month"))
    lines = volumetrics.join(bounded_broadcast(first), facility.eqNullSafe(F.col("facility_id")) & month.eqNullSafe(F.col("month")))
    picked = lines.select("facility_id", *[F.col(src).alias(dst) for src, dst in FACILITY_ATTRIBUTES]).distinct().repartition("facility_id").groupBy("facility_id").agg(
        F.min(F.struct(*[dst for _, dst in FACILITY_ATTRIBUTES])).alias("line"))
    f = picked.select("facility_id", *[F.col(f"line.{dst}").alias(dst) for _, dst in FACILITY_ATTRIBUTES])
    f = f.where(F.col("township").isNotNull() & F.col("range_num").isNotNull() & F.col("meridian").isNotNull())
    t, r, m, s = (parse_int(F.col(c)) for c in ("township", "range_num", "meridian", "section"))
    f = f.withColumns({
        "latitude": dls_latitude(t, s),
        "longitude": dls_longitude(t, r, m),
        "region": survey_region(t, r, m),
        "facility_type": facility_type_name(F.col("facility_type_code")),
    })
    return f.where(within_bounds(F.col("latitude"), F.col("longitude")))


def _group_sum(flag, value):
    """Sum of ``value`` over lines in a group; other lines count as 0."""
    return F.sum(F.when(flag, value).otherwise(F.lit(0.0)))


def build_operators(volumetrics: DataFrame) -> DataFrame:
    """One profile per operator business id over all of its lines.

    Lines are first combined per (operator, name, facility, month), which is
    where the volume collapses; names are compared and facilities and months
    counted over that much smaller set instead of every report line.
    """
    v = volumetrics.where(F.col("OperatorBAID").isNotNull()).select(
        F.col("OperatorBAID").alias("operator_baid"),
        F.col("OperatorName").alias("name"),
        F.col("ReportingFacilityID").alias("facility"),
        F.col("ProductionMonth").alias("month"),
        parse_number("Volume").alias("v"),
        parse_number("Hours").alias("h"),
        F.col("ProductID").alias("p"),
    )
    p = F.col("p")
    fine = v.groupBy("operator_baid", "name", "facility", "month").agg(
        _group_sum(is_oil(p), F.col("v")).alias("oil"),
        _group_sum(is_gas(p), F.col("v")).alias("gas"),
        _group_sum(is_condensate(p), F.col("v")).alias("cond"),
        _group_sum(is_water(p), F.col("v")).alias("water"),
        F.sum("h").alias("hours"),
    )
    return fine.groupBy("operator_baid").agg(
        F.max("name").alias("operator_name"),
        F.count_distinct("facility").alias("facility_count"),
        F.count_distinct("month").alias("active_months"),
        F.sum("oil").alias("total_oil_m3"),
        F.sum("gas").alias("total_gas_e3m3"),
        F.sum("cond").alias("total_condensate_m3"),
        F.sum("water").alias("total_water_m3"),
        F.sum("hours").alias("total_hours"),
        F.min("month").alias("first_production_month"),
        F.max("month").alias("last_production_month"),
    )


def build_wells(ngl_volumes: DataFrame, field_codes: DataFrame) -> DataFrame:
    """Well dimension: lifetime totals, formation and field display name per well."""
    w = ngl_volumes.where(F.col("WellID").isNotNull())
    wells = w.groupBy(F.col("WellID").alias("well_id")).agg(
        *[F.max(src).alias(dst) for src, dst in WELL_ATTRIBUTES],
        F.count_distinct("ProductionMonth").alias("active_months"),
        *[F.sum(parse_number(src)).alias(dst) for src, dst in WELL_MEASURES],
        F.min("ProductionMonth").alias("first_production_month"),
        F.max("ProductionMonth").alias("last_production_month"),
    ).withColumn("formation", formation(F.col("pool_name")))
    codes = bounded_broadcast(field_codes.select(F.col("field_code"), F.col("field_name").alias("_display")))
    return (
        wells.join(codes, wells["field_name"] == codes["field_code"], "left")
        .withColumn("field_display_name", F.coalesce(F.col("_display"), F.col("field_name")))
        .drop("field_code", "_display")
    )


def build_facility_emissions(volumetrics: DataFrame) -> DataFrame:
    """Flare, vent, fuel and production volume per facility and month (units as reported).

    Lines are summed per reported names first, so that names are compared once per variant instead of once per line.
    """
    v = volumetrics.where(F.col("ActivityID").isin(*EMISSION_ACTIVITIES)).select(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        F.col("ReportingFacilityName").alias("facility_name"), F.col("OperatorBAID").alias("operator_baid"),
        F.col("OperatorName").alias("operator_name"), F.col("ActivityID").alias("a"), parse_number("Volume").alias("v"),
    )
    a, val = F.col("a"), F.col("v")
    names = ["facility_name", "operator_baid", "operator_name"]
    sums = {
        "flare_volume": a == "FLARE",
        "vent_volume": a == "VENT",
        "fuel_volume": a == "FUEL",
        "total_emissions_volume": a.isin("FLARE", "VENT", "FUEL"),
        "production_volume": a == "PROD",
    }
    fine = v.groupBy("facility_id", "production_month", *names).agg(*[_group_sum(flag, val).alias(name) for name, flag in sums.items()])
    return fine.groupBy("facility_id", "production_month").agg(
        *[F.max(name).alias(name) for name in names], *[F.sum(name).alias(name) for name in sums],
    ).select("facility_id", *names, "production_month", *sums)


def market_price_benchmarks(market_prices: DataFrame) -> DataFrame:
    """Monthly benchmarks with the heavy-oil discount and CAD prices, in exact decimals."""
    wti, wcs, fx = F.col("wti_usd_bbl"), F.col("wcs_usd_bbl"), F.col("exchange_rate_usd_cad")
    return market_prices.select(
        "price_month", "wti_usd_bbl", "wcs_usd_bbl",
        (wti - wcs).cast("decimal(10,2)").alias("wcs_discount_usd"),
        "aeco_cad_gj", "exchange_rate_usd_cad",
        F.round(wti * fx, 2).cast("decimal(10,2)").alias("wti_cad_bbl"),
        F.round(wcs * fx, 2).cast("decimal(10,2)").alias("wcs_cad_bbl"),
    )


# Documented key relationships between warehouse tables: (left table, right table) → (left key, right key).
KEY_RELATIONSHIPS = {
    ("volumetrics", "facilities"): ("ReportingFacilityID", "facility_id"),
    ("volumetrics", "operators"): ("OperatorBAID", "operator_baid"),
    ("ngl_volumes", "wells"): ("WellID", "well_id"),
    ("wells", "facilities"): ("facility_id", "facility_id"),
    ("wells", "field_codes"): ("field_name", "field_code"),
    ("facility_emissions", "facilities"): ("facility_id", "facility_id"),
}


def join_related(tables: dict[str, DataFrame], left: str, right: str, how: str = "inner") -> DataFrame:
    """Join two warehouse tables along their documented key (either order).

    Columns of the right table that share a name with the left table are
    prefixed with the right table's name, so both sides stay readable.
    """
    if (left, right) in KEY_RELATIONSHIPS:
        lkey, rkey = KEY_RELATIONSHIPS[(left, right)]
    elif (right, left) in KEY_RELATIONSHIPS:
        rkey, lkey = KEY_RELATIONSHIPS[(right, left)]
    else:
        raise KeyError(f"no documented key between {left} and {right}")
    lhs = tables[left]
    rhs = tables[right]
    rhs = rhs.select(*[F.col(c).alias(f"{right}_{c}" if c in lhs.columns else c) for c in rhs.columns])
    rkey_renamed = f"{right}_{rkey}" if rkey in lhs.columns else rkey
    return lhs.join(rhs, lhs[lkey] == rhs[rkey_renamed], how)


# Equivalent DuckDB statements for the builders above, used by the tests.
BUILD_FACILITIES_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ReportingFacilityID ORDER BY ProductionMonth,
    {", ".join(f"{src} NULLS FIRST" for src, _ in FACILITY_ATTRIBUTES)}) AS rn
  FROM volumetrics),
one AS (SELECT * FROM ranked WHERE rn = 1
        AND FacilityTownship IS NOT NULL AND FacilityRange IS NOT NULL AND FacilityMeridian IS NOT NULL),
num AS (SELECT *, {oracle.integer('FacilityTownship')} AS t, {oracle.integer('FacilityRange')} AS r,
               {oracle.integer('FacilityMeridian')} AS m, {oracle.integer('FacilitySection')} AS s FROM one),
geo AS (
  SELECT ReportingFacilityID AS facility_id, ReportingFacilityName AS facility_name,
    ReportingFacilityType AS facility_type_code, ReportingFacilitySubTypeDesc AS facility_subtype,
    OperatorBAID AS operator_baid, OperatorName AS operator_name, FacilityTownship AS township,
    FacilityRange AS range_num, FacilityMeridian AS meridian, FacilitySection AS section,
    FacilityLegalSubdivision AS lsd, ReportingFacilityLocation AS dls_location,
    CAST(round(49 + (CAST(t AS DECIMAL(10,0)) - 0.5) * 0.08674
         + (CAST(floor((s - 1) / 6) AS DECIMAL(10,0)) - 2.5) * 0.01445, 6) AS DECIMAL(12,6)) AS latitude,
    round(-((CASE m WHEN 1 THEN 97.4573 WHEN 2 THEN 102 WHEN 3 THEN 106 WHEN 4 THEN 110 WHEN 5 THEN 114
                    WHEN 6 THEN 118 ELSE 110 END)::DOUBLE
            + (r - 0.5)::DOUBLE * 9.656 / (111.32 * cos(radians(49 + (t - 0.5)::DOUBLE * 0.08674)))), 6) AS longitude,
    CASE WHEN t >= 70 THEN 'Peace Country' WHEN t >= 55 AND m <= 4 THEN 'Athabasca'
         WHEN t >= 55 AND m >= 5 THEN 'West-Central Alberta' WHEN t >= 35 THEN 'Central Alberta'
         WHEN t >= 20 AND r >= 15 THEN 'Foothills' ELSE 'Southeast Alberta' END AS region,
    CASE ReportingFacilityType WHEN 'BT' THEN 'Battery' WHEN 'GP' THEN 'Gas Plant'
         WHEN 'GS' THEN 'Gas Gathering System' WHEN 'IF' THEN 'Injection Facility' ELSE 'Other' END AS facility_type
  FROM num)
SELECT * FROM geo WHERE latitude BETWEEN 48.5 AND 60.5 AND longitude BETWEEN -121 AND -109
"""

_V = oracle.num("Volume")
BUILD_OPERATORS_SQL = f"""
SELECT OperatorBAID AS operator_baid, max(OperatorName) AS operator_name,
  count(DISTINCT ReportingFacilityID) AS facility_count, count(DISTINCT ProductionMonth) AS active_months,
  sum(CASE WHEN {oracle.contains_any('ProductID', ('OIL', 'CRD'))} THEN {_V} ELSE 0 END) AS total_oil_m3,
  sum(CASE WHEN {oracle.contains_any('ProductID', ('GAS',))} THEN {_V} ELSE 0 END) AS total_gas_e3m3,
  sum(CASE WHEN {oracle.contains_any('ProductID', ('CND', 'COND'))} THEN {_V} ELSE 0 END) AS total_condensate_m3,
  sum(CASE WHEN {oracle.contains_any('ProductID', ('WTR', 'WATER'))} THEN {_V} ELSE 0 END) AS total_water_m3,
  sum({oracle.num('Hours')}) AS total_hours,
  min(ProductionMonth) AS first_production_month, max(ProductionMonth) AS last_production_month
FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY OperatorBAID
"""

_FORMATION_CASE = "CASE substr(pool_name, 1, 4) " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in FORMATION_BY_POOL_PREFIX.items()) + " ELSE 'Other' END"

BUILD_WELLS_SQL = f"""
WITH w AS (
  SELECT WellID AS well_id, {", ".join(f"max({s}) AS {d}" for s, d in WELL_ATTRIBUTES)},
    count(DISTINCT ProductionMonth) AS active_months,
    {", ".join(f"sum({oracle.num(s)}) AS {d}" for s, d in WELL_MEASURES)},
    min(ProductionMonth) AS first_production_month, max(ProductionMonth) AS last_production_month
  FROM ngl_volumes WHERE WellID IS NOT NULL GROUP BY WellID)
SELECT w.*, {_FORMATION_CASE} AS formation, coalesce(fc.field_name, w.field_name) AS field_display_name
FROM w LEFT JOIN field_codes fc ON fc.field_code = w.field_name
"""

BUILD_FACILITY_EMISSIONS_SQL = f"""
SELECT ReportingFacilityID AS facility_id, max(ReportingFacilityName) AS facility_name,
  max(OperatorBAID) AS operator_baid, max(OperatorName) AS operator_name, ProductionMonth AS production_month,
  sum(CASE WHEN ActivityID = 'FLARE' THEN {_V} ELSE 0 END) AS flare_volume,
  sum(CASE WHEN ActivityID = 'VENT' THEN {_V} ELSE 0 END) AS vent_volume,
  sum(CASE WHEN ActivityID = 'FUEL' THEN {_V} ELSE 0 END) AS fuel_volume,
  sum(CASE WHEN ActivityID IN ('FLARE', 'VENT', 'FUEL') THEN {_V} ELSE 0 END) AS total_emissions_volume,
  sum(CASE WHEN ActivityID = 'PROD' THEN {_V} ELSE 0 END) AS production_volume
FROM volumetrics WHERE ActivityID IN ('FLARE', 'VENT', 'FUEL', 'PROD')
GROUP BY ReportingFacilityID, ProductionMonth
"""

MARKET_PRICE_BENCHMARKS_SQL = """
SELECT price_month, wti_usd_bbl, wcs_usd_bbl, CAST(wti_usd_bbl - wcs_usd_bbl AS DECIMAL(10,2)) AS wcs_discount_usd,
  aeco_cad_gj, exchange_rate_usd_cad,
  CAST(round(wti_usd_bbl * exchange_rate_usd_cad, 2) AS DECIMAL(10,2)) AS wti_cad_bbl,
  CAST(round(wcs_usd_bbl * exchange_rate_usd_cad, 2) AS DECIMAL(10,2)) AS wcs_cad_bbl
FROM market_prices
"""
