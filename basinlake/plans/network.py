"""Facility networks from the counterpart facility on receipt, disposition and injection lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinlake.operators.graph import connected_components, upstream_reach


def facility_links(volumetrics: DataFrame) -> DataFrame:
    """Distinct undirected links between a reporting facility and its counterpart."""
    return volumetrics.where(F.col("FromToID").isNotNull()).select(
        F.col("ReportingFacilityID").alias("a"), F.col("FromToID").alias("b")).distinct()


def facility_flow_components(volumetrics: DataFrame) -> DataFrame:
    """Every facility (reporting or counterpart) with its network's smallest id and size."""
    nodes = volumetrics.select(F.col("ReportingFacilityID").alias("node")).unionByName(
        volumetrics.select(F.col("FromToID").alias("node"))).where(F.col("node").isNotNull()).distinct()
    comp = connected_components(nodes, facility_links(volumetrics))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("facility_id"),
                                                F.col("component").alias("component_id"), "component_size")


def delivery_edges(volumetrics: DataFrame) -> DataFrame:
    """Directed deliveries: a receipt at A from B is B→A; a disposition at A to B is A→B."""
    a, b = F.col("ReportingFacilityID"), F.col("FromToID")
    rec = volumetrics.where(F.col("ActivityID") == "REC").select(b.alias("src"), a.alias("dst"))
    disp = volumetrics.where(F.col("ActivityID") == "DISP").select(a.alias("src"), b.alias("dst"))
    return rec.unionByName(disp).where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()


def plant_supply_reach(volumetrics: DataFrame) -> DataFrame:
    """For each gas plant: facilities delivering to it directly or indirectly, and the longest shortest chain."""
    plants = volumetrics.where(F.col("ReportingFacilityType") == "GP").select(
        F.col("ReportingFacilityID").alias("target")).distinct()
    reach = upstream_reach(plants, delivery_edges(volumetrics))
    per_plant = reach.groupBy("target").agg(F.count(F.lit(1)).alias("upstream_facilities"),
                                            F.max("hops").alias("max_hops"))
    return plants.join(per_plant, "target", "left").select(
        F.col("target").alias("plant_id"),
        F.coalesce(F.col("upstream_facilities"), F.lit(0)).cast("long").alias("upstream_facilities"),
        F.col("max_hops").cast("int").alias("max_hops"))
