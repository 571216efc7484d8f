"""Production analytics over report lines and the derived dimensions.

All of these reduce report lines with partial (map-side) aggregation before
any join, window or ranking, so the shuffled volume is bounded by the number
of groups, not by the number of lines.  Windows only run over already
aggregated rows whose partitions are bounded (for example the months of one
facility), and global rankings use :func:`basinlake.operators.ranking.rank_within`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlake.functions.numbers import month_index, parse_number
from basinlake.functions.products import is_gas, is_oil, is_water, is_condensate
from basinlake.functions.units import BBL_PER_M3, DAYS_PER_MONTH, MCF_PER_E3M3, e3m3_to_mcf, m3_to_bbl, per_day
from basinlake.operators.broadcast import bounded_broadcast
from basinlake.operators.ranking import exact_percentiles, rank_within
from basinlake.plans import oracle
from basinlake.plans.warehouse import BUILD_FACILITIES_SQL, BUILD_FACILITY_EMISSIONS_SQL, BUILD_WELLS_SQL

NGL_PRODUCT_COLUMNS = ["EthaneMixVolume", "EthaneSpecVolume", "PropaneMixVolume", "PropaneSpecVolume",
                       "ButaneMixVolume", "ButaneSpecVolume", "PentaneMixVolume", "PentaneSpecVolume",
                       "LiteMixVolume"]


def _vol() -> "F.Column":
    return parse_number("Volume")


def monthly_majority_operator(volumetrics: DataFrame) -> DataFrame:
    """Per (facility, month): the BAID on most of its lines (ties to the smallest), over lines with a BAID."""
    counts = (
        volumetrics.where(F.col("OperatorBAID").isNotNull())
        .groupBy("ReportingFacilityID", "ProductionMonth", "OperatorBAID")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts.groupBy("ReportingFacilityID", "ProductionMonth").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("OperatorBAID").alias("baid"))).alias("pick")
    ).select(
        F.col("ReportingFacilityID").alias("facility_id"),
        F.col("ProductionMonth").alias("production_month"),
        F.col("pick.baid").alias("operator_baid"),
    )


def facility_operator_changes(volumetrics: DataFrame) -> DataFrame:
    """Months in which a facility's majority operator differs from its previous reported month."""
    w = Window.partitionBy("facility_id").orderBy("production_month")
    return (
        monthly_majority_operator(volumetrics).withColumn("previous_operator_baid", F.lag("operator_baid").over(w))
        .where(F.col("previous_operator_baid").isNotNull()
               & (F.col("previous_operator_baid") != F.col("operator_baid")))
        .select("facility_id", "production_month", "previous_operator_baid", "operator_baid")
    )


def facility_operator_spans(volumetrics: DataFrame) -> DataFrame:
    """Each run of consecutive reported months in which one operator held a facility.

    A facility's window holds one row per reported month, so it stays small.
    """
    w = Window.partitionBy("facility_id").orderBy("production_month")
    monthly = monthly_majority_operator(volumetrics)
    changed = F.coalesce(F.lag("operator_baid").over(w) != F.col("operator_baid"), F.lit(True))
    spans = monthly.withColumn("_new", changed.cast("int")).withColumn("_span", F.sum("_new").over(w))
    return spans.groupBy("facility_id", "_span", "operator_baid").agg(
        F.min("production_month").alias("first_month"), F.max("production_month").alias("last_month"),
        F.count(F.lit(1)).alias("months"),
    ).select("facility_id", "operator_baid", "first_month", "last_month", "months")


def regional_monthly_emissions(emissions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Flared, vented and fuel gas per survey region and month, through the geocoded facilities."""
    joined = emissions.join(facilities.select("facility_id", "region"), "facility_id")
    return joined.groupBy("region", "production_month").agg(
        F.count(F.lit(1)).alias("facilities"),
        F.sum("flare_volume").alias("flare_e3m3"),
        F.sum("vent_volume").alias("vent_e3m3"),
        F.sum("fuel_volume").alias("fuel_e3m3"),
    )


def emissions_intensity_ranking(volumetrics: DataFrame) -> DataFrame:
    """Facilities ranked by (flare + vent) / produced gas over the whole period, highest first."""
    v = volumetrics.where(F.col("ActivityID").isin("FLARE", "VENT", "PROD"))
    per_fac = v.groupBy(F.col("ReportingFacilityID").alias("facility_id")).agg(
        F.coalesce(F.sum(F.when(F.col("ActivityID").isin("FLARE", "VENT"), _vol())), F.lit(0.0))
        .alias("flare_vent_e3m3"),
        F.coalesce(F.sum(F.when((F.col("ActivityID") == "PROD") & is_gas(F.col("ProductID")), _vol())), F.lit(0.0))
        .alias("gas_production_e3m3"),
    ).where(F.col("gas_production_e3m3") > 0)
    per_fac = per_fac.withColumn("intensity", F.col("flare_vent_e3m3") / F.col("gas_production_e3m3"))
    ranked = rank_within(per_fac, "intensity", ascending=False, name="intensity_rank")
    return ranked.select("facility_id", "flare_vent_e3m3", "gas_production_e3m3", "intensity",
                         F.col("intensity_rank").cast("int").alias("intensity_rank"))


def operator_benchmarking(volumetrics: DataFrame) -> DataFrame:
    """Oil per producing facility by operator, with its percentile rank among operators."""
    lines = volumetrics.where(
        (F.col("ActivityID") == "PROD") & is_oil(F.col("ProductID")) & F.col("OperatorBAID").isNotNull()
    )
    per_fac = lines.groupBy("OperatorBAID", "ReportingFacilityID").agg(F.sum(_vol()).alias("oil"))
    per_op = per_fac.groupBy(F.col("OperatorBAID").alias("operator_baid")).agg(
        F.count(F.lit(1)).alias("facilities"),
        F.coalesce(F.sum("oil"), F.lit(0.0)).alias("oil_m3"),
    ).withColumn("oil_m3_per_facility", F.col("oil_m3") / F.col("facilities"))
    ranked = rank_within(per_op, "oil_m3_per_facility", name="_r", size_name="_n")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("_r") - 1) / (F.col("_n") - 1))
    return ranked.select("operator_baid", "facilities", "oil_m3", "oil_m3_per_facility", pct.alias("percentile"))


def formation_production_percentiles(wells: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of lifetime oil per well, by formation."""
    out = exact_percentiles(wells.select("formation", "total_oil_m3"), "total_oil_m3", ["formation"],
                            {"p50_oil_m3": 0.5, "p90_oil_m3": 0.9}, count_name="wells")
    return out.select("formation", "wells", "p50_oil_m3", "p90_oil_m3")


def approx_formation_percentiles(wells: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and p90 of lifetime oil per well; rank error about 1/accuracy.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates
    partially on the map side like a sum.
    """
    w = wells.where(F.col("total_oil_m3").isNotNull())
    return w.groupBy("formation").agg(
        F.count(F.lit(1)).alias("wells"),
        F.percentile_approx("total_oil_m3", [0.5, 0.9], accuracy).alias("q"),
    ).select("formation", "wells", F.col("q")[0].alias("approx_p50_oil_m3"), F.col("q")[1].alias("approx_p90_oil_m3"))


def approx_operator_facility_counts(volumetrics: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct facilities and months per operator."""
    return volumetrics.where(F.col("OperatorBAID").isNotNull()).groupBy(
        F.col("OperatorBAID").alias("operator_baid")
    ).agg(
        F.approx_count_distinct("ReportingFacilityID", rsd).alias("approx_facilities"),
        F.approx_count_distinct("ProductionMonth", rsd).alias("approx_months"),
    )


def monthly_well_oil(ngl_volumes: DataFrame) -> DataFrame:
    """Per (well, month): summed parsed oil and gas, with the month as an index."""
    return ngl_volumes.where(F.col("WellID").isNotNull()).groupBy(
        F.col("WellID").alias("well_id"), F.col("ProductionMonth").alias("production_month")
    ).agg(
        F.sum(parse_number("OilProduction")).alias("oil"),
        F.sum(parse_number("GasProduction")).alias("gas"),
    ).withColumn("t", month_index(F.col("production_month")))


def well_decline_rates(ngl_volumes: DataFrame, min_months: int = 3) -> DataFrame:
    """Exponential decline per well: minus the least-squares slope of ln(oil) on months on production."""
    m = monthly_well_oil(ngl_volumes).where(F.col("oil") > 0)
    # Months are counted from each well's first producing month (a well has few rows).
    m = m.withColumn("t", F.col("t") - F.min("t").over(Window.partitionBy("well_id")))
    return m.groupBy("well_id").agg(
        F.count(F.lit(1)).alias("months_used"),
        F.min_by("oil", "t").alias("initial_oil_m3"),
        (-F.regr_slope(F.ln("oil"), F.col("t").cast("double"))).alias("decline_per_month"),
    ).where(F.col("months_used") >= min_months)


def production_price_correlation(volumetrics: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Pearson correlation of monthly oil production with the light-oil benchmark."""
    oil = volumetrics.where((F.col("ActivityID") == "PROD") & is_oil(F.col("ProductID"))).groupBy(
        F.col("ProductionMonth").alias("price_month")
    ).agg(F.sum(_vol()).alias("oil")).where(F.col("oil").isNotNull())
    prices = bounded_broadcast(market_prices.select("price_month", F.col("wti_usd_bbl").cast("double").alias("wti")))
    paired = oil.join(prices, "price_month")
    return paired.agg(
        F.count(F.lit(1)).alias("months"),
        F.corr("oil", "wti").alias("c"),
        (F.min("oil") < F.max("oil")).alias("oil_varies"),
        (F.min("wti") < F.max("wti")).alias("wti_varies"),
    ).select(
        "months",
        F.when((F.col("months") >= 2) & F.col("oil_varies") & F.col("wti_varies"), F.col("c")).alias("correlation"),
    )


def water_cut_by_well(wells: DataFrame) -> DataFrame:
    """Water share of each well's lifetime liquids."""
    liquid = F.coalesce(F.col("total_oil_m3"), F.lit(0.0)) + F.coalesce(F.col("total_water_m3"), F.lit(0.0))
    return wells.select(
        "well_id", "formation", "total_oil_m3", "total_water_m3",
        F.when(liquid > 0, F.coalesce(F.col("total_water_m3"), F.lit(0.0)) / liquid).alias("water_cut"),
    )


def gas_oil_ratio_by_formation(wells: DataFrame) -> DataFrame:
    """Produced gas to oil ratio per formation, m3 of gas per m3 of oil."""
    g = wells.groupBy("formation").agg(
        F.coalesce(F.sum("total_gas_e3m3"), F.lit(0.0)).alias("gas_e3m3"),
        F.coalesce(F.sum("total_oil_m3"), F.lit(0.0)).alias("oil_m3"),
    )
    return g.withColumn("gor_m3_per_m3",
                        F.when(F.col("oil_m3") > 0, F.col("gas_e3m3") * 1000 / F.col("oil_m3")))


def ngl_yield_by_facility(ngl_volumes: DataFrame) -> DataFrame:
    """Natural gas liquids recovered per unit of raw gas at each reporting facility."""
    ngl = sum(F.coalesce(parse_number(c), F.lit(0.0)) for c in NGL_PRODUCT_COLUMNS)
    g = ngl_volumes.groupBy(F.col("ReportingFacilityID").alias("facility_id")).agg(
        F.coalesce(F.sum(ngl), F.lit(0.0)).alias("ngl_m3"),
        F.coalesce(F.sum(parse_number("GasProduction")), F.lit(0.0)).alias("gas_e3m3"),
    )
    return g.withColumn("ngl_yield", F.when(F.col("gas_e3m3") > 0, F.col("ngl_m3") / F.col("gas_e3m3")))


def unmatched_field_codes(ngl_volumes: DataFrame, field_codes: DataFrame) -> DataFrame:
    """Field codes on well lines that the lookup does not name, with line and well counts."""
    codes = bounded_broadcast(field_codes.select(F.col("field_code").alias("Field")))
    lines = ngl_volumes.where(F.col("Field").isNotNull()).join(codes, "Field", "left_anti")
    return lines.groupBy(F.col("Field").alias("field_code")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("WellID").alias("wells")
    )


def _producing() -> "F.Column":
    """A well line with parsed oil or gas above zero (NULL-safe: unparsed counts as not producing)."""
    return F.coalesce((parse_number("OilProduction") > 0) | (parse_number("GasProduction") > 0), F.lit(False))


def inactive_wells(ngl_volumes: DataFrame, quiet_months: int = 3) -> DataFrame:
    """Wells with no oil or gas in the last ``quiet_months`` months of the reporting period."""
    last_month = ngl_volumes.select(F.max("ProductionMonth")).scalar()
    per_well = ngl_volumes.where(F.col("WellID").isNotNull()).groupBy(F.col("WellID").alias("well_id")).agg(
        F.max(F.when(_producing(), F.col("ProductionMonth"))).alias("last_producing_month"),
        F.max("OperatorBAID").alias("operator_baid"),
    )
    cutoff = month_index(last_month) - (quiet_months - 1)
    return per_well.where(
        F.col("last_producing_month").isNull() | (month_index(F.col("last_producing_month")) < cutoff)
    ).select("well_id", "last_producing_month", "operator_baid")


def active_wells_by_month(ngl_volumes: DataFrame, wells: DataFrame) -> DataFrame:
    """Distinct producing wells per month and formation."""
    producing = ngl_volumes.where(F.col("WellID").isNotNull() & _producing()).select(
        F.col("WellID").alias("well_id"), F.col("ProductionMonth").alias("production_month")
    ).distinct()
    return producing.join(wells.select("well_id", "formation"), "well_id").groupBy(
        "production_month", "formation"
    ).agg(F.count(F.lit(1)).alias("producing_wells"))


def facility_monthly_rates(volumetrics: DataFrame) -> DataFrame:
    """Produced volume and daily rate per facility, month and product (bbl/d or mcf/d)."""
    g = volumetrics.where(F.col("ActivityID") == "PROD").groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        F.col("ProductID").alias("product_id"),
    ).agg(F.sum(_vol()).alias("volume"))
    gas = F.coalesce(is_gas(F.col("product_id")), F.lit(False))
    return g.select(
        "facility_id", "production_month", "product_id", "volume",
        F.when(gas, per_day(e3m3_to_mcf(F.col("volume")))).otherwise(per_day(m3_to_bbl(F.col("volume"))))
        .alias("daily_rate"),
        F.when(gas, F.lit("mcf/d")).otherwise(F.lit("bbl/d")).alias("rate_unit"),
    )


def _group_volume(flag) -> "F.Column":
    return F.sum(F.when(flag, _vol()))


def regional_monthly_production(volumetrics: DataFrame, facilities: DataFrame) -> DataFrame:
    """Monthly oil, gas and water per survey region through the geocoded facilities."""
    p = F.col("ProductID")
    per_fac = volumetrics.where(F.col("ActivityID") == "PROD").groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month")
    ).agg(
        _group_volume(is_oil(p)).alias("oil"), _group_volume(is_gas(p)).alias("gas"),
        _group_volume(is_water(p)).alias("water"),
    )
    joined = per_fac.join(facilities.select("facility_id", "region"), "facility_id")
    return joined.groupBy("region", "production_month").agg(
        F.sum("oil").alias("oil_m3"), F.sum("gas").alias("gas_e3m3"), F.sum("water").alias("water_m3"),
        F.count(F.lit(1)).alias("reporting_facilities"),
    )


def operator_monthly_production(volumetrics: DataFrame) -> DataFrame:
    """Monthly production by product group per operator, production lines only."""
    p = F.col("ProductID")
    per_fac = volumetrics.where((F.col("ActivityID") == "PROD") & F.col("OperatorBAID").isNotNull()).groupBy(
        F.col("OperatorBAID").alias("operator_baid"), F.col("ProductionMonth").alias("production_month"),
        "ReportingFacilityID",
    ).agg(
        _group_volume(is_oil(p)).alias("oil"), _group_volume(is_gas(p)).alias("gas"),
        _group_volume(is_condensate(p)).alias("cond"), _group_volume(is_water(p)).alias("water"),
    )
    return per_fac.groupBy("operator_baid", "production_month").agg(
        F.sum("oil").alias("oil_m3"), F.sum("gas").alias("gas_e3m3"), F.sum("cond").alias("condensate_m3"),
        F.sum("water").alias("water_m3"), F.count(F.lit(1)).alias("facilities"),
    )


def wells_with_facility_locations(wells: DataFrame, facilities: DataFrame) -> DataFrame:
    """Every well with its reporting facility's coordinates and region (NULL when unplaced)."""
    return wells.select("well_id", "facility_id", "formation").join(
        facilities.select("facility_id", "latitude", "longitude", "region"), "facility_id", "left"
    ).select("well_id", "facility_id", "formation", "latitude", "longitude", "region")


BALANCE_ACTIVITIES = {"REC": "receipts", "PROD": "production", "DISP": "dispositions", "INJ": "injected"}
USED_ACTIVITIES = ("FUEL", "FLARE", "VENT")


def facility_volume_balance(volumetrics: DataFrame) -> DataFrame:
    """Receipts plus production against dispositions, injection and on-site use per facility-month-product."""
    acts = [*BALANCE_ACTIVITIES, *USED_ACTIVITIES]
    a = F.col("ActivityID")
    g = volumetrics.where(a.isin(*acts)).groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month"),
        F.col("ProductID").alias("product_id"),
    ).agg(
        *[F.coalesce(F.sum(F.when(a == k, _vol())), F.lit(0.0)).alias(v) for k, v in BALANCE_ACTIVITIES.items()],
        F.coalesce(F.sum(F.when(a.isin(*USED_ACTIVITIES), _vol())), F.lit(0.0)).alias("used"),
    )
    return g.withColumn(
        "imbalance",
        F.col("receipts") + F.col("production") - F.col("dispositions") - F.col("injected") - F.col("used"),
    )


# Equivalent DuckDB statements over the input tables, used by the tests.
_V = oracle.num("Volume")
_OIL = oracle.contains_any("ProductID", ("OIL", "CRD"))
_GAS = oracle.contains_any("ProductID", ("GAS",))
_WATER = oracle.contains_any("ProductID", ("WTR", "WATER"))
_COND = oracle.contains_any("ProductID", ("CND", "COND"))
_PRODUCING = f"({oracle.num('OilProduction')} > 0 OR {oracle.num('GasProduction')} > 0)"

FACILITY_OPERATOR_CHANGES_SQL = """
WITH c AS (SELECT ReportingFacilityID f, ProductionMonth m, OperatorBAID b, count(*) n
           FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY 1, 2, 3),
op AS (SELECT f, m, b FROM (SELECT *, row_number() OVER (PARTITION BY f, m ORDER BY n DESC, b) rn FROM c) WHERE rn = 1),
l AS (SELECT f, m, b, lag(b) OVER (PARTITION BY f ORDER BY m) pb FROM op)
SELECT f AS facility_id, m AS production_month, pb AS previous_operator_baid, b AS operator_baid
FROM l WHERE pb IS NOT NULL AND pb <> b
"""

EMISSIONS_INTENSITY_RANKING_SQL = f"""
WITH f AS (
  SELECT ReportingFacilityID AS facility_id,
    coalesce(sum(CASE WHEN ActivityID IN ('FLARE', 'VENT') THEN {_V} END), 0) AS flare_vent_e3m3,
    coalesce(sum(CASE WHEN ActivityID = 'PROD' AND {_GAS} THEN {_V} END), 0) AS gas_production_e3m3
  FROM volumetrics GROUP BY 1)
SELECT *, flare_vent_e3m3 / gas_production_e3m3 AS intensity,
  CAST(rank() OVER (ORDER BY flare_vent_e3m3 / gas_production_e3m3 DESC) AS INTEGER) AS intensity_rank
FROM f WHERE gas_production_e3m3 > 0
"""

OPERATOR_BENCHMARKING_SQL = f"""
WITH o AS (
  SELECT OperatorBAID AS operator_baid, count(DISTINCT ReportingFacilityID) AS facilities,
    coalesce(sum({_V}), 0) AS oil_m3
  FROM volumetrics WHERE ActivityID = 'PROD' AND {_OIL} AND OperatorBAID IS NOT NULL GROUP BY 1)
SELECT *, oil_m3 / facilities AS oil_m3_per_facility,
  CASE WHEN count(*) OVER () = 1 THEN 0.0
       ELSE (rank() OVER (ORDER BY oil_m3 / facilities) - 1) / (count(*) OVER () - 1) END AS percentile
FROM o
"""

FORMATION_PRODUCTION_PERCENTILES_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL})
SELECT formation, count(*) AS wells, quantile_cont(total_oil_m3, 0.5) AS p50_oil_m3,
  quantile_cont(total_oil_m3, 0.9) AS p90_oil_m3
FROM wells WHERE total_oil_m3 IS NOT NULL GROUP BY formation
"""

WELL_DECLINE_RATES_SQL = f"""
WITH m AS (
  SELECT WellID AS well_id, ProductionMonth AS pm, sum({oracle.num('OilProduction')}) AS oil
  FROM ngl_volumes WHERE WellID IS NOT NULL GROUP BY 1, 2),
p AS (SELECT *, CAST(substr(pm, 1, 4) AS INTEGER) * 12 + CAST(substr(pm, 6, 2) AS INTEGER) AS idx
      FROM m WHERE oil > 0),
t AS (SELECT *, idx - min(idx) OVER (PARTITION BY well_id) AS t FROM p)
SELECT well_id, count(*) AS months_used, arg_min(oil, t) AS initial_oil_m3,
  -regr_slope(ln(oil), t) AS decline_per_month
FROM t GROUP BY well_id HAVING count(*) >= 3
"""

PRODUCTION_PRICE_CORRELATION_SQL = f"""
WITH o AS (SELECT ProductionMonth AS m, sum({_V}) AS oil FROM volumetrics
           WHERE ActivityID = 'PROD' AND {_OIL} GROUP BY 1),
p AS (SELECT o.oil, CAST(mp.wti_usd_bbl AS DOUBLE) AS wti FROM o JOIN market_prices mp ON mp.price_month = o.m
      WHERE o.oil IS NOT NULL)
SELECT count(*) AS months,
  CASE WHEN count(*) >= 2 AND min(oil) < max(oil) AND min(wti) < max(wti) THEN corr(oil, wti) END AS correlation
FROM p
"""

WATER_CUT_BY_WELL_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL})
SELECT well_id, formation, total_oil_m3, total_water_m3,
  CASE WHEN coalesce(total_oil_m3, 0) + coalesce(total_water_m3, 0) > 0
       THEN coalesce(total_water_m3, 0) / (coalesce(total_oil_m3, 0) + coalesce(total_water_m3, 0)) END AS water_cut
FROM wells
"""

GAS_OIL_RATIO_BY_FORMATION_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL}),
g AS (SELECT formation, coalesce(sum(total_gas_e3m3), 0) AS gas_e3m3, coalesce(sum(total_oil_m3), 0) AS oil_m3
      FROM wells GROUP BY formation)
SELECT *, CASE WHEN oil_m3 > 0 THEN gas_e3m3 * 1000 / oil_m3 END AS gor_m3_per_m3 FROM g
"""

NGL_YIELD_BY_FACILITY_SQL = f"""
WITH g AS (
  SELECT ReportingFacilityID AS facility_id,
    coalesce(sum({" + ".join(f"coalesce({oracle.num(c)}, 0)" for c in NGL_PRODUCT_COLUMNS)}), 0) AS ngl_m3,
    coalesce(sum({oracle.num('GasProduction')}), 0) AS gas_e3m3
  FROM ngl_volumes GROUP BY 1)
SELECT *, CASE WHEN gas_e3m3 > 0 THEN ngl_m3 / gas_e3m3 END AS ngl_yield FROM g
"""

UNMATCHED_FIELD_CODES_SQL = """
SELECT Field AS field_code, count(*) AS lines, count(DISTINCT WellID) AS wells
FROM ngl_volumes n WHERE Field IS NOT NULL AND NOT EXISTS (SELECT 1 FROM field_codes f WHERE f.field_code = n.Field)
GROUP BY Field
"""

INACTIVE_WELLS_SQL = f"""
WITH l AS (SELECT max(ProductionMonth) AS lm FROM ngl_volumes),
w AS (SELECT WellID AS well_id, max(CASE WHEN {_PRODUCING} THEN ProductionMonth END) AS last_producing_month,
        max(OperatorBAID) AS operator_baid FROM ngl_volumes WHERE WellID IS NOT NULL GROUP BY 1)
SELECT w.* FROM w, l
WHERE last_producing_month IS NULL
   OR CAST(substr(last_producing_month, 1, 4) AS INTEGER) * 12 + CAST(substr(last_producing_month, 6, 2) AS INTEGER)
      < CAST(substr(lm, 1, 4) AS INTEGER) * 12 + CAST(substr(lm, 6, 2) AS INTEGER) - 2
"""

ACTIVE_WELLS_BY_MONTH_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL})
SELECT n.ProductionMonth AS production_month, w.formation, count(DISTINCT n.WellID) AS producing_wells
FROM ngl_volumes n JOIN wells w ON w.well_id = n.WellID
WHERE n.WellID IS NOT NULL AND {_PRODUCING}
GROUP BY 1, 2
"""

FACILITY_MONTHLY_RATES_SQL = f"""
WITH g AS (SELECT ReportingFacilityID AS facility_id, ProductionMonth AS production_month, ProductID AS product_id,
             sum({_V}) AS volume FROM volumetrics WHERE ActivityID = 'PROD' GROUP BY 1, 2, 3)
SELECT *, CASE WHEN contains(product_id, 'GAS') THEN volume * {MCF_PER_E3M3} / {DAYS_PER_MONTH}
               ELSE volume * {BBL_PER_M3} / {DAYS_PER_MONTH} END AS daily_rate,
  CASE WHEN contains(product_id, 'GAS') THEN 'mcf/d' ELSE 'bbl/d' END AS rate_unit
FROM g
"""

REGIONAL_MONTHLY_PRODUCTION_SQL = f"""
WITH fac AS ({BUILD_FACILITIES_SQL})
SELECT f.region, v.ProductionMonth AS production_month,
  sum(CASE WHEN {_OIL} THEN {_V} END) AS oil_m3, sum(CASE WHEN {_GAS} THEN {_V} END) AS gas_e3m3,
  sum(CASE WHEN {_WATER} THEN {_V} END) AS water_m3, count(DISTINCT v.ReportingFacilityID) AS reporting_facilities
FROM volumetrics v JOIN fac f ON f.facility_id = v.ReportingFacilityID
WHERE v.ActivityID = 'PROD' GROUP BY 1, 2
"""

OPERATOR_MONTHLY_PRODUCTION_SQL = f"""
SELECT OperatorBAID AS operator_baid, ProductionMonth AS production_month,
  sum(CASE WHEN {_OIL} THEN {_V} END) AS oil_m3, sum(CASE WHEN {_GAS} THEN {_V} END) AS gas_e3m3,
  sum(CASE WHEN {_COND} THEN {_V} END) AS condensate_m3, sum(CASE WHEN {_WATER} THEN {_V} END) AS water_m3,
  count(DISTINCT ReportingFacilityID) AS facilities
FROM volumetrics WHERE ActivityID = 'PROD' AND OperatorBAID IS NOT NULL GROUP BY 1, 2
"""

WELLS_WITH_FACILITY_LOCATIONS_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL}), fac AS ({BUILD_FACILITIES_SQL})
SELECT w.well_id, w.facility_id, w.formation, f.latitude, f.longitude, f.region
FROM wells w LEFT JOIN fac f ON f.facility_id = w.facility_id
"""

FACILITY_VOLUME_BALANCE_SQL = f"""
WITH g AS (
  SELECT ReportingFacilityID AS facility_id, ProductionMonth AS production_month, ProductID AS product_id,
    coalesce(sum(CASE WHEN ActivityID = 'REC' THEN {_V} END), 0) AS receipts,
    coalesce(sum(CASE WHEN ActivityID = 'PROD' THEN {_V} END), 0) AS production,
    coalesce(sum(CASE WHEN ActivityID = 'DISP' THEN {_V} END), 0) AS dispositions,
    coalesce(sum(CASE WHEN ActivityID = 'INJ' THEN {_V} END), 0) AS injected,
    coalesce(sum(CASE WHEN ActivityID IN ('FUEL', 'FLARE', 'VENT') THEN {_V} END), 0) AS used
  FROM volumetrics WHERE ActivityID IN ('REC', 'PROD', 'DISP', 'INJ', 'FUEL', 'FLARE', 'VENT') GROUP BY 1, 2, 3)
SELECT *, receipts + production - dispositions - injected - used AS imbalance FROM g
"""


def operator_monthly_emissions(volumetrics: DataFrame) -> DataFrame:
    """Flared, vented and fuel gas per operator business id and month.

    Each line counts under its own operator, so a facility that changes hands within a month is shared out.
    """
    a = F.col("ActivityID")

    def part(*activities: str) -> Column:
        return F.sum(F.when(a.isin(*activities), _vol()).otherwise(F.lit(0.0)))

    lines = volumetrics.where(a.isin("FLARE", "VENT", "FUEL", "PROD") & F.col("OperatorBAID").isNotNull())
    return lines.groupBy(F.col("OperatorBAID").alias("operator_baid"), F.col("ProductionMonth").alias("production_month")).agg(
        F.count_distinct("ReportingFacilityID").alias("facilities"), part("FLARE").alias("flare_e3m3"), part("VENT").alias("vent_e3m3"),
        part("FUEL").alias("fuel_e3m3"), part("FLARE", "VENT", "FUEL").alias("total_e3m3"))


def field_production_summary(wells: DataFrame) -> DataFrame:
    """Wells and lifetime oil (bbl), gas (mcf) and water (m3) per field display name."""
    return wells.groupBy("field_display_name").agg(
        F.count(F.lit(1)).alias("wells"),
        F.round(m3_to_bbl(F.sum("total_oil_m3")), 0).alias("total_oil_bbl"),
        F.round(e3m3_to_mcf(F.sum("total_gas_e3m3")), 0).alias("total_gas_mcf"),
        F.sum("total_water_m3").alias("total_water_m3"),
    )


def monthly_oil_value(volumetrics: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Monthly produced oil in barrels valued at the light and heavy benchmarks (USD and CAD).

    Production lines (ActivityID PROD) of oil products are summed per month and
    joined to that month's benchmarks; months without a benchmark have no values.
    """
    oil = volumetrics.where((F.col("ActivityID") == "PROD") & is_oil(F.col("ProductID"))).groupBy(
        F.col("ProductionMonth").alias("price_month")
    ).agg(F.sum(_vol()).alias("oil_m3")).where(F.col("oil_m3").isNotNull())
    prices = bounded_broadcast(market_prices.select(
        "price_month", F.col("wti_usd_bbl").cast("double").alias("wti"), F.col("wcs_usd_bbl").cast("double")
        .alias("wcs"), F.col("exchange_rate_usd_cad").cast("double").alias("fx")))
    bbl = F.col("oil_m3") * F.lit(BBL_PER_M3)
    return oil.join(prices, "price_month", "left").select(
        F.col("price_month").alias("production_month"), "oil_m3", bbl.alias("oil_bbl"),
        (bbl * F.col("wti")).alias("value_wti_usd"),
        (bbl * F.col("wti") * F.col("fx")).alias("value_wti_cad"), (bbl * F.col("wcs")).alias("value_wcs_usd"),
        (bbl * F.col("wcs") * F.col("fx")).alias("value_wcs_cad"))


OPERATOR_MONTHLY_EMISSIONS_SQL = f"""
SELECT OperatorBAID AS operator_baid, ProductionMonth AS production_month, count(DISTINCT ReportingFacilityID) AS facilities,
  sum(CASE WHEN ActivityID = 'FLARE' THEN {_V} ELSE 0 END) AS flare_e3m3, sum(CASE WHEN ActivityID = 'VENT' THEN {_V} ELSE 0 END) AS vent_e3m3,
  sum(CASE WHEN ActivityID = 'FUEL' THEN {_V} ELSE 0 END) AS fuel_e3m3, sum(CASE WHEN ActivityID <> 'PROD' THEN {_V} ELSE 0 END) AS total_e3m3
FROM volumetrics WHERE ActivityID IN ('FLARE', 'VENT', 'FUEL', 'PROD') AND OperatorBAID IS NOT NULL GROUP BY 1, 2
"""

FIELD_PRODUCTION_SUMMARY_SQL = f"""
WITH wells AS ({BUILD_WELLS_SQL})
SELECT field_display_name, count(*) AS wells, round(sum(total_oil_m3) * {BBL_PER_M3}) AS total_oil_bbl,
  round(sum(total_gas_e3m3) * {MCF_PER_E3M3}) AS total_gas_mcf, sum(total_water_m3) AS total_water_m3
FROM wells GROUP BY 1
"""

MONTHLY_OIL_VALUE_SQL = f"""
WITH o AS (SELECT ProductionMonth AS m, sum({_V}) AS oil_m3 FROM volumetrics
           WHERE ActivityID = 'PROD' AND {_OIL} GROUP BY 1)
SELECT o.m AS production_month, o.oil_m3, o.oil_m3 * {BBL_PER_M3} AS oil_bbl,
  o.oil_m3 * {BBL_PER_M3} * CAST(p.wti_usd_bbl AS DOUBLE) AS value_wti_usd,
  o.oil_m3 * {BBL_PER_M3} * CAST(p.wti_usd_bbl AS DOUBLE) * CAST(p.exchange_rate_usd_cad AS DOUBLE) AS value_wti_cad,
  o.oil_m3 * {BBL_PER_M3} * CAST(p.wcs_usd_bbl AS DOUBLE) AS value_wcs_usd,
  o.oil_m3 * {BBL_PER_M3} * CAST(p.wcs_usd_bbl AS DOUBLE) * CAST(p.exchange_rate_usd_cad AS DOUBLE) AS value_wcs_cad
FROM o LEFT JOIN market_prices p ON p.price_month = o.m WHERE o.oil_m3 IS NOT NULL
"""

FACILITY_OPERATOR_SPANS_SQL = """
WITH c AS (SELECT ReportingFacilityID f, ProductionMonth m, OperatorBAID b, count(*) n
           FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY 1, 2, 3),
op AS (SELECT f, m, b FROM (SELECT *, row_number() OVER (PARTITION BY f, m ORDER BY n DESC, b) rn FROM c) WHERE rn = 1),
l AS (SELECT *, CASE WHEN lag(b) OVER (PARTITION BY f ORDER BY m) = b THEN 0 ELSE 1 END AS new_span FROM op),
s AS (SELECT *, sum(new_span) OVER (PARTITION BY f ORDER BY m) AS span FROM l)
SELECT f AS facility_id, b AS operator_baid, min(m) AS first_month, max(m) AS last_month, count(*) AS months
FROM s GROUP BY f, span, b
"""

REGIONAL_MONTHLY_EMISSIONS_SQL = f"""
WITH em AS ({BUILD_FACILITY_EMISSIONS_SQL}), fac AS ({BUILD_FACILITIES_SQL})
SELECT f.region, e.production_month, count(*) AS facilities, sum(e.flare_volume) AS flare_e3m3,
  sum(e.vent_volume) AS vent_e3m3, sum(e.fuel_volume) AS fuel_e3m3
FROM em e JOIN fac f ON f.facility_id = e.facility_id GROUP BY 1, 2
"""
