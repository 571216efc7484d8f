"""Checks between filings: what wells, facilities and their counterparts report about the same volumes.

Both sides of a comparison are reduced together in one grouped sum, so rows that only one side has are kept
without an outer join, and no single key is ever joined line by line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinlake.functions.numbers import parse_number
from basinlake.functions.products import is_gas, is_oil
from basinlake.plans import oracle
from basinlake.plans.warehouse import BUILD_FACILITIES_SQL, BUILD_WELLS_SQL, KEY_RELATIONSHIPS


def _total(flag: Column, value: str) -> Column:
    return F.coalesce(F.sum(F.when(flag, F.col(value))), F.lit(0.0))


def reconcile_wells_with_facilities(ngl_volumes: DataFrame, volumetrics: DataFrame) -> DataFrame:
    """Oil and gas per facility and month as wells report them and as their facility does, with the difference.

    ``reported_by`` tells which side has lines at all: ``wells``, ``facility`` or ``both``.
    """
    wells = ngl_volumes.select("ReportingFacilityID", "ProductionMonth", F.lit(True).alias("well"),
                               parse_number("OilProduction").alias("oil"), parse_number("GasProduction").alias("gas"))
    volume, product = parse_number("Volume"), F.col("ProductID")
    produced = volumetrics.where(F.col("ActivityID") == "PROD").select(
        "ReportingFacilityID", "ProductionMonth", F.lit(False).alias("well"),
        F.when(is_oil(product), volume).alias("oil"), F.when(is_gas(product), volume).alias("gas"))
    well = F.col("well")
    sums = wells.unionByName(produced).groupBy(F.col("ReportingFacilityID").alias("facility_id"), F.col("ProductionMonth").alias("production_month")).agg(
        F.when(F.min("well"), "wells").when(F.max("well"), "both").otherwise("facility").alias("reported_by"),
        _total(well, "oil").alias("well_oil_m3"), _total(~well, "oil").alias("facility_oil_m3"),
        _total(well, "gas").alias("well_gas_e3m3"), _total(~well, "gas").alias("facility_gas_e3m3"))
    return sums.select("facility_id", "production_month", "reported_by",
                       "well_oil_m3", "facility_oil_m3", (F.col("well_oil_m3") - F.col("facility_oil_m3")).alias("oil_difference_m3"),
                       "well_gas_e3m3", "facility_gas_e3m3", (F.col("well_gas_e3m3") - F.col("facility_gas_e3m3")).alias("gas_difference_e3m3"))


def reconcile_facility_transfers(volumetrics: DataFrame) -> DataFrame:
    """What one facility says it sent to another beside what the other says it received, per month and product.

    A side without lines has a null volume; one whose lines hold no number has 0.
    """
    sent = F.col("ActivityID") == "DISP"
    here, there = F.col("ReportingFacilityID"), F.col("FromToID")
    lines = volumetrics.where(F.col("ActivityID").isin("DISP", "REC") & there.isNotNull()).select(
        F.when(sent, here).otherwise(there).alias("sender_id"), F.when(sent, there).otherwise(here).alias("receiver_id"),
        F.col("ProductionMonth").alias("production_month"), F.col("ProductID").alias("product_id"), sent.alias("sent"), parse_number("Volume").alias("v"))

    def side(flag: Column) -> Column:
        return F.when(F.count_if(flag) > 0, _total(flag, "v"))

    sums = lines.groupBy("sender_id", "receiver_id", "production_month", "product_id").agg(
        side(F.col("sent")).alias("sent_volume"), side(~F.col("sent")).alias("received_volume"))
    return sums.withColumn("difference", F.coalesce("sent_volume", F.lit(0.0)) - F.coalesce("received_volume", F.lit(0.0)))


def audit_warehouse_links(tables: dict[str, DataFrame]) -> DataFrame:
    """For each documented key between two tables, the rows that a join along it would lose.

    Every table is read once for all of its keys, and reduced to its distinct values before they are looked up.
    """
    names = list(KEY_RELATIONSHIPS)
    used = []
    for table in dict.fromkeys(a for a, _ in names):
        keys = [F.struct(F.lit(to).alias("to_table"), F.col(key).cast("string").alias("value")) for (a, to), (key, _) in KEY_RELATIONSHIPS.items() if a == table]
        used.append(tables[table].select(F.lit(table).alias("from_table"), F.explode(F.array(*keys)).alias("k")).groupBy("from_table", "k").agg(F.count(F.lit(1)).alias("n")))
    known = [tables[to].select(F.lit(to).alias("to_table"), F.col(key).cast("string").alias("value"))
             for to, key in dict.fromkeys((to, key) for (_, to), (_, key) in KEY_RELATIONSHIPS.items())]
    held = reduce(DataFrame.unionByName, known).distinct().withColumn("found", F.lit(True))
    looked_up = reduce(DataFrame.unionByName, used).select("from_table", "k.*", "n").join(held, ["to_table", "value"], "left")
    lost = F.col("value").isNotNull() & F.col("found").isNull()
    sums = looked_up.groupBy("from_table", "to_table").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("n"))).alias("unmatched_rows"), F.count_if(lost).alias("unmatched_values"))
    links = tables["volumetrics"].sparkSession.createDataFrame(names, "from_table string, to_table string")
    counts = ["row_count", "null_rows", "unmatched_rows", "unmatched_values"]
    return links.join(sums, ["from_table", "to_table"], "left").select("from_table", "to_table", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


# Equivalent DuckDB statements over the input tables, used by the tests.
_V = oracle.num("Volume")
_OIL, _GAS = oracle.contains_any("ProductID", ("OIL", "CRD")), oracle.contains_any("ProductID", ("GAS",))

RECONCILE_WELLS_WITH_FACILITIES_SQL = f"""
WITH w AS (SELECT ReportingFacilityID AS f, ProductionMonth AS m, coalesce(sum({oracle.num('OilProduction')}), 0) AS oil,
             coalesce(sum({oracle.num('GasProduction')}), 0) AS gas FROM ngl_volumes GROUP BY 1, 2),
p AS (SELECT ReportingFacilityID AS f, ProductionMonth AS m, coalesce(sum(CASE WHEN {_OIL} THEN {_V} END), 0) AS oil,
        coalesce(sum(CASE WHEN {_GAS} THEN {_V} END), 0) AS gas FROM volumetrics WHERE ActivityID = 'PROD' GROUP BY 1, 2)
SELECT coalesce(w.f, p.f) AS facility_id, coalesce(w.m, p.m) AS production_month,
  CASE WHEN p.f IS NULL THEN 'wells' WHEN w.f IS NULL THEN 'facility' ELSE 'both' END AS reported_by,
  coalesce(w.oil, 0) AS well_oil_m3, coalesce(p.oil, 0) AS facility_oil_m3, coalesce(w.oil, 0) - coalesce(p.oil, 0) AS oil_difference_m3,
  coalesce(w.gas, 0) AS well_gas_e3m3, coalesce(p.gas, 0) AS facility_gas_e3m3, coalesce(w.gas, 0) - coalesce(p.gas, 0) AS gas_difference_e3m3
FROM w FULL JOIN p ON w.f = p.f AND w.m = p.m
"""

RECONCILE_FACILITY_TRANSFERS_SQL = f"""
WITH s AS (SELECT ReportingFacilityID AS a, FromToID AS b, ProductionMonth AS m, ProductID AS p, coalesce(sum({_V}), 0) AS v
           FROM volumetrics WHERE ActivityID = 'DISP' AND FromToID IS NOT NULL GROUP BY 1, 2, 3, 4),
r AS (SELECT FromToID AS a, ReportingFacilityID AS b, ProductionMonth AS m, ProductID AS p, coalesce(sum({_V}), 0) AS v
      FROM volumetrics WHERE ActivityID = 'REC' AND FromToID IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT coalesce(s.a, r.a) AS sender_id, coalesce(s.b, r.b) AS receiver_id, coalesce(s.m, r.m) AS production_month,
  coalesce(s.p, r.p) AS product_id, s.v AS sent_volume, r.v AS received_volume, coalesce(s.v, 0) - coalesce(r.v, 0) AS difference
FROM s FULL JOIN r ON s.a = r.a AND s.b = r.b AND s.m = r.m AND s.p = r.p
"""


def _link_sql(from_table: str, key: str, to_table: str, to_key: str) -> str:
    lost = f"{key} IS NOT NULL AND {key} NOT IN (SELECT {to_key} FROM {to_table} WHERE {to_key} IS NOT NULL)"
    return (f"SELECT '{from_table}' AS from_table, '{to_table}' AS to_table, count(*) AS row_count, count(*) FILTER ({key} IS NULL) AS null_rows, "
            f"count(*) FILTER ({lost}) AS unmatched_rows, count(DISTINCT {key}) FILTER ({lost}) AS unmatched_values FROM {from_table}")


AUDIT_WAREHOUSE_LINKS_SQL = f"""
WITH facilities AS ({BUILD_FACILITIES_SQL}), wells AS ({BUILD_WELLS_SQL}),
operators AS (SELECT DISTINCT OperatorBAID AS operator_baid FROM volumetrics WHERE OperatorBAID IS NOT NULL),
facility_emissions AS (SELECT DISTINCT ReportingFacilityID AS facility_id, ProductionMonth FROM volumetrics
                       WHERE ActivityID IN ('FLARE', 'VENT', 'FUEL', 'PROD'))
{" UNION ALL ".join(_link_sql(a, ka, b, kb) for (a, b), (ka, kb) in KEY_RELATIONSHIPS.items())}
"""
