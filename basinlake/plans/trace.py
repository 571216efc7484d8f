"""Where production, operators and places hang together: links between entities, map tiles, outages, type curves."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinlake.functions.numbers import month_index, month_text, parse_number
from basinlake.functions.products import formation, is_gas, is_oil
from basinlake.functions.units import BBL_PER_M3, DAYS_PER_MONTH, MCF_PER_E3M3
from basinlake.operators.ranking import exact_percentiles, rank_within
from basinlake.plans import oracle
from basinlake.plans.analytics import monthly_well_oil
from basinlake.plans.warehouse import BUILD_FACILITIES_SQL, BUILD_WELLS_SQL, _FORMATION_CASE

DEEPEST_ZOOM = 12


def operator_emissions_intensity(volumetrics: DataFrame) -> DataFrame:
    """Operators ranked by (flare + vent) / produced gas, highest first; each line counts for its own operator."""
    activity, volume = F.col("ActivityID"), parse_number("Volume")
    sums = volumetrics.where(F.col("OperatorBAID").isNotNull() & activity.isin("FLARE", "VENT", "PROD")).groupBy(F.col("OperatorBAID").alias("operator_baid")).agg(
        F.coalesce(F.sum(F.when(activity != "PROD", volume)), F.lit(0.0)).alias("flare_vent_e3m3"),
        F.coalesce(F.sum(F.when((activity == "PROD") & is_gas(F.col("ProductID")), volume)), F.lit(0.0)).alias("gas_production_e3m3"),
    ).where("gas_production_e3m3 > 0").withColumn("intensity", F.col("flare_vent_e3m3") / F.col("gas_production_e3m3"))
    return rank_within(sums, "intensity", ascending=False, name="_rank").select("*", F.col("_rank").cast("int").alias("intensity_rank")).drop("_rank")


def formation_type_curves(ngl_volumes: DataFrame) -> DataFrame:
    """Mean and 10th, 50th and 90th percentile of monthly oil per well, by formation and months since the well's first oil."""
    months = monthly_well_oil(ngl_volumes).where("oil > 0")
    age = F.col("t") - F.min("t").over(Window.partitionBy("well_id"))
    pools = ngl_volumes.where(F.col("WellID").isNotNull()).groupBy(F.col("WellID").alias("well_id")).agg(formation(F.max("Pool")).alias("formation"))
    aged = months.select("well_id", "oil", age.cast("int").alias("months_since_first_oil")).join(pools, "well_id")
    keys = ["formation", "months_since_first_oil"]
    spread = exact_percentiles(aged, "oil", keys, {"p10_oil_m3": 0.1, "p50_oil_m3": 0.5, "p90_oil_m3": 0.9}, count_name="wells")
    return spread.join(aged.groupBy(*keys).agg(F.avg("oil").alias("mean_oil_m3")), keys).select(*keys, "wells", "mean_oil_m3", "p10_oil_m3", "p50_oil_m3", "p90_oil_m3")


def detect_facility_outages(volumetrics: DataFrame) -> DataFrame:
    """Runs of calendar months in which a facility that produced before stood still, with the daily rates lost.

    Lost rates are the means of the last three producing months before the run.  A run that nothing ends lasts to
    the table's last month.  Windows see one row per facility and producing month.
    """
    volume, product = parse_number("Volume"), F.col("ProductID")
    oil, gas = F.when(is_oil(product), volume), F.when(is_gas(product), volume)
    monthly = volumetrics.where((F.col("ActivityID") == "PROD") & (is_oil(product) | is_gas(product))).groupBy(
        F.col("ReportingFacilityID").alias("facility_id"), month_index("ProductionMonth").alias("month")).agg(
        F.coalesce(F.sum(oil), F.lit(0.0)).alias("oil"), F.coalesce(F.sum(gas), F.lit(0.0)).alias("gas"), F.max(volume).alias("most")).where("most > 0")
    last = volumetrics.agg(month_index(F.max("ProductionMonth"))).first()[0]
    order = Window.partitionBy("facility_id").orderBy("month")
    recent = order.rowsBetween(-2, Window.currentRow)
    runs = monthly.select("facility_id", "month", F.lead("month").over(order).alias("next"), F.avg("oil").over(recent).alias("oil"), F.avg("gas").over(recent).alias("gas"))
    end = F.coalesce(F.col("next") - 1, F.lit(last))
    return runs.where(end > F.col("month")).select(
        "facility_id", month_text(F.col("month") + 1).alias("first_month"), month_text(end).alias("last_month"), (end - F.col("month")).cast("int").alias("months"),
        F.col("next").isNotNull().alias("resumed"), (F.col("oil") * BBL_PER_M3 / DAYS_PER_MONTH).alias("lost_oil_bbl_d"),
        (F.col("gas") * MCF_PER_E3M3 / DAYS_PER_MONTH).alias("lost_gas_mcf_d"))


def _link(source_type: str, source: Column, target_type: str, target: Column) -> Column:
    return F.struct(F.lit(source_type).alias("source_type"), source.alias("source_id"), F.lit(target_type).alias("target_type"), target.alias("target_id"))


def build_entity_graph(volumetrics: DataFrame, ngl_volumes: DataFrame) -> DataFrame:
    """Every link that report lines state between wells, facilities, operators, fields and formations, with its months.

    Of two facilities, the source delivers to the target.  Links are first reduced to one row per month.
    """
    well, here, there, activity = F.col("WellID"), F.col("ReportingFacilityID"), F.col("FromToID"), F.col("ActivityID")
    of_wells = ngl_volumes.select("ProductionMonth", F.explode(F.array(
        _link("well", well, "facility", here), _link("well", well, "operator", F.col("OperatorBAID")), _link("well", well, "field", F.col("Field")),
        _link("well", well, "formation", F.when(F.col("Pool").isNotNull(), formation(F.col("Pool")))))).alias("link"))
    sent, received = activity == "DISP", activity == "REC"
    of_facilities = volumetrics.select("ProductionMonth", F.explode(F.array(
        _link("facility", here, "operator", F.col("OperatorBAID")),
        _link("facility", F.when(sent, here).when(received, there), "facility", F.when(sent, there).when(received, here)))).alias("link"))
    monthly = of_wells.unionByName(of_facilities).select("link.*", "ProductionMonth").where("source_id is not null and target_id is not null").distinct()
    return monthly.groupBy("source_type", "source_id", "target_type", "target_id").agg(
        F.min("ProductionMonth").alias("first_month"), F.max("ProductionMonth").alias("last_month"), F.count(F.lit(1)).alias("months"))


def linked_entities(graph: DataFrame, volumetrics: DataFrame, ngl_volumes: DataFrame) -> DataFrame:
    """``(type, id, name)`` of all entities in the graph; names are the greatest reported ones, a formation's is its id."""
    ends = graph.select(F.explode(F.array(*[F.struct(F.col(f"{end}_type").alias("type"), F.col(f"{end}_id").alias("id")) for end in ("source", "target")])).alias("e"))
    reported = reduce(DataFrame.unionByName, [
        lines.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("type"), F.col(key).alias("id"), F.col(name).alias("name"))
                                         for kind, key, name in (("facility", "ReportingFacilityID", "ReportingFacilityName"), ("operator", "OperatorBAID", "OperatorName"))])).alias("n"))
        for lines in (volumetrics, ngl_volumes)])
    # The greatest of texts is found by sorting; without repartition, Spark would drop the distinct and sort every report line.
    names = reported.select("n.*").distinct().repartition("type", "id").groupBy("type", "id").agg(F.max("name").alias("name"))
    return ends.select("e.*").distinct().join(names, ["type", "id"], "left").select(
        "type", "id", F.when(F.col("type") == "formation", F.col("id")).otherwise(F.col("name")).alias("name"))


def build_map_tiles(facilities: DataFrame, wells: DataFrame, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Facilities, wells and their lifetime oil and gas per map tile, operator and formation, at every zoom.

    Points are summed at the deepest zoom once; each tile above it is the sum of its four quarters.
    """
    nothing = F.lit(0).cast("long")
    shown = facilities.select(F.col("latitude").cast("double").alias("lat"), F.col("longitude").alias("lon"), "operator_baid", F.lit(None).cast("string").alias("formation"),
                              F.lit(1).cast("long").alias("facilities"), nothing.alias("wells"), F.lit(0.0).alias("oil_m3"), F.lit(0.0).alias("gas_e3m3"))
    places = facilities.select("facility_id", F.col("latitude").cast("double").alias("lat"), F.col("longitude").alias("lon"))
    drilled = wells.join(places, "facility_id").select(
        "lat", "lon", "operator_baid", "formation", nothing.alias("facilities"), F.lit(1).cast("long").alias("wells"),
        F.coalesce("total_oil_m3", F.lit(0.0)).alias("oil_m3"), F.coalesce("total_gas_e3m3", F.lit(0.0)).alias("gas_e3m3"))
    a, side = F.radians("lat"), F.lit(float(1 << deepest))
    keys, sums = ["tile_x", "tile_y", "operator_baid", "formation"], ["facilities", "wells", "oil_m3", "gas_e3m3"]
    finest = shown.unionByName(drilled).withColumns({
        "tile_x": F.floor((F.col("lon") + 180) / 360 * side), "tile_y": F.floor((1 - F.ln(F.tan(a) + 1 / F.cos(a)) / F.pi()) / 2 * side),
    }).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = F.pow(F.lit(2.0), deepest - F.col("zoom"))
    return zoomed.withColumns({c: F.floor(F.col(c) / up).cast("int") for c in ("tile_x", "tile_y")}).groupBy("zoom", *keys).agg(*[F.sum(c).alias(c) for c in sums])


# Equivalent DuckDB statements over the input tables, used by the tests.
_V = oracle.num("Volume")
_OIL, _GAS = oracle.contains_any("ProductID", ("OIL", "CRD")), oracle.contains_any("ProductID", ("GAS",))
_INDEX = "CAST(substr({0}, 1, 4) AS INTEGER) * 12 + CAST(substr({0}, 6, 2) AS INTEGER) - 1"
_TEXT = "printf('%04d-%02d', ({0}) // 12, ({0}) % 12 + 1)"

OPERATOR_EMISSIONS_INTENSITY_SQL = f"""
WITH o AS (SELECT OperatorBAID AS operator_baid, coalesce(sum({_V}) FILTER (ActivityID IN ('FLARE', 'VENT')), 0) AS flare_vent_e3m3,
             coalesce(sum({_V}) FILTER (ActivityID = 'PROD' AND {_GAS}), 0) AS gas_production_e3m3
           FROM volumetrics WHERE OperatorBAID IS NOT NULL GROUP BY 1)
SELECT *, flare_vent_e3m3 / gas_production_e3m3 AS intensity,
  CAST(rank() OVER (ORDER BY flare_vent_e3m3 / gas_production_e3m3 DESC) AS INTEGER) AS intensity_rank
FROM o WHERE gas_production_e3m3 > 0
"""

FORMATION_TYPE_CURVES_SQL = f"""
WITH m AS (SELECT WellID AS w, {_INDEX.format('ProductionMonth')} AS i, sum({oracle.num('OilProduction')}) AS oil
           FROM ngl_volumes WHERE WellID IS NOT NULL GROUP BY 1, 2 HAVING oil > 0),
p AS (SELECT WellID AS w, max(Pool) AS pool_name FROM ngl_volumes WHERE WellID IS NOT NULL GROUP BY 1),
t AS (SELECT w, oil, i - min(i) OVER (PARTITION BY w) AS t FROM m)
SELECT {_FORMATION_CASE} AS formation, CAST(t AS INTEGER) AS months_since_first_oil, count(*) AS wells, avg(oil) AS mean_oil_m3,
  quantile_cont(oil, 0.1) AS p10_oil_m3, quantile_cont(oil, 0.5) AS p50_oil_m3, quantile_cont(oil, 0.9) AS p90_oil_m3
FROM t JOIN p USING (w) GROUP BY 1, 2
"""

DETECT_FACILITY_OUTAGES_SQL = f"""
WITH m AS (SELECT ReportingFacilityID AS facility_id, {_INDEX.format('ProductionMonth')} AS i,
             coalesce(sum({_V}) FILTER ({_OIL}), 0) AS oil, coalesce(sum({_V}) FILTER ({_GAS}), 0) AS gas
           FROM volumetrics WHERE ActivityID = 'PROD' AND ({_OIL} OR {_GAS}) GROUP BY 1, 2 HAVING max({_V}) > 0),
l AS (SELECT max({_INDEX.format('ProductionMonth')}) AS last FROM volumetrics),
n AS (SELECT facility_id, i, lead(i) OVER w AS next, avg(oil) OVER r AS oil, avg(gas) OVER r AS gas FROM m
      WINDOW w AS (PARTITION BY facility_id ORDER BY i), r AS (PARTITION BY facility_id ORDER BY i ROWS 2 PRECEDING))
SELECT facility_id, {_TEXT.format('i + 1')} AS first_month, {_TEXT.format('coalesce(next - 1, last)')} AS last_month,
  CAST(coalesce(next - 1, last) - i AS INTEGER) AS months, next IS NOT NULL AS resumed,
  oil * 6.2898 / 30.44 AS lost_oil_bbl_d, gas * 35.3147 / 30.44 AS lost_gas_mcf_d
FROM n, l WHERE coalesce(next - 1, last) > i
"""

BUILD_ENTITY_GRAPH_SQL = f"""
WITH w AS (SELECT *, CASE WHEN Pool IS NOT NULL THEN {_FORMATION_CASE.replace('pool_name', 'Pool')} END AS formation FROM ngl_volumes),
l AS (SELECT 'well' AS st, WellID AS s, 'facility' AS tt, ReportingFacilityID AS t, ProductionMonth AS m FROM w
  UNION ALL SELECT 'well', WellID, 'operator', OperatorBAID, ProductionMonth FROM w
  UNION ALL SELECT 'well', WellID, 'field', Field, ProductionMonth FROM w
  UNION ALL SELECT 'well', WellID, 'formation', formation, ProductionMonth FROM w
  UNION ALL SELECT 'facility', ReportingFacilityID, 'operator', OperatorBAID, ProductionMonth FROM volumetrics
  UNION ALL SELECT 'facility', ReportingFacilityID, 'facility', FromToID, ProductionMonth FROM volumetrics WHERE ActivityID = 'DISP'
  UNION ALL SELECT 'facility', FromToID, 'facility', ReportingFacilityID, ProductionMonth FROM volumetrics WHERE ActivityID = 'REC')
SELECT st AS source_type, s AS source_id, tt AS target_type, t AS target_id, min(m) AS first_month, max(m) AS last_month, count(DISTINCT m) AS months
FROM l WHERE s IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2, 3, 4
"""

BUILD_MAP_TILES_SQL = f"""
WITH fac AS ({BUILD_FACILITIES_SQL}), well AS ({BUILD_WELLS_SQL}),
p AS (SELECT latitude, longitude, operator_baid, CAST(NULL AS VARCHAR) AS formation, 1 AS f, 0 AS w, 0 AS oil, 0 AS gas FROM fac
  UNION ALL SELECT fac.latitude, fac.longitude, well.operator_baid, well.formation, 0, 1, coalesce(total_oil_m3, 0), coalesce(total_gas_e3m3, 0)
  FROM well JOIN fac ON fac.facility_id = well.facility_id),
z AS (SELECT *, radians(CAST(latitude AS DOUBLE)) AS a, unnest(range(13)) AS z FROM p)
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor((longitude + 180) / 360 * pow(2, z)) AS INTEGER) AS tile_x,
  CAST(floor((1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2 * pow(2, z)) AS INTEGER) AS tile_y, operator_baid, formation,
  CAST(sum(f) AS BIGINT) AS facilities, CAST(sum(w) AS BIGINT) AS wells, sum(oil) AS oil_m3, sum(gas) AS gas_e3m3
FROM z GROUP BY 1, 2, 3, 4, 5
"""
