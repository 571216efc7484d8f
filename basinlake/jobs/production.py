"""Runnable production jobs: each takes a session and the folder of input tables.

These are the entry points a scheduler calls.  They read the inputs, run the
plans from :mod:`basinlake.plans`, write the tables a step must keep, and
return the result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinlake.plans import reports, warehouse
from basinlake.session import store_root
from basinlake.sources.tables import TableStore, read_input, row_count_table


def _store(spark: SparkSession, source_dir: str, target: str | None) -> TableStore:
    return TableStore(spark, target or store_root(spark, source_dir))


def _wells(spark: SparkSession, source_dir: str) -> DataFrame:
    return warehouse.build_wells(read_input(spark, source_dir, "ngl_volumes"),
                                 read_input(spark, source_dir, "field_codes"))


def build_facilities(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Derive and store the geocoded facility dimension."""
    df = warehouse.build_facilities(read_input(spark, source_dir, "volumetrics"))
    return _store(spark, source_dir, target).replace(df, "facilities")


def build_operators(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Derive and store one profile per operator business id."""
    df = warehouse.build_operators(read_input(spark, source_dir, "volumetrics"))
    return _store(spark, source_dir, target).replace(df, "operators")


def build_wells(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Derive and store the well dimension."""
    return _store(spark, source_dir, target).replace(_wells(spark, source_dir), "wells")


def build_facility_emissions(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Derive and store facility-month flare, vent, fuel and production volumes."""
    df = warehouse.build_facility_emissions(read_input(spark, source_dir, "volumetrics"))
    return _store(spark, source_dir, target).replace(df, "facility_emissions")


def market_price_benchmarks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly benchmarks with the heavy-oil discount and CAD prices, in exact decimals."""
    return warehouse.market_price_benchmarks(read_input(spark, source_dir, "market_prices"))


def top_oil_producers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator names with the highest average daily oil rate (bbl/d) over their producing months."""
    return reports.top_oil_producers(read_input(spark, source_dir, "volumetrics"))


def top_gas_producers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator names with the highest average daily gas rate (mcf/d) over their producing months."""
    return reports.top_gas_producers(read_input(spark, source_dir, "volumetrics"))


def wells_by_formation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Well count and lifetime oil (bbl) and gas (mcf) per formation, most wells first."""
    return reports.wells_by_formation(_wells(spark, source_dir))


def top_flaring_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facility name / operator / region groups with the most flared gas (namesakes merge)."""
    v = read_input(spark, source_dir, "volumetrics")
    return reports.top_flaring_facilities(warehouse.build_facility_emissions(v), warehouse.build_facilities(v))


def peak_oil_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licensed (ABWI) wells with the highest peak monthly oil rate in bbl/d, in exact decimals."""
    return reports.peak_oil_wells(read_input(spark, source_dir, "ngl_volumes"), _wells(spark, source_dir))


INPUT_TABLES = ["volumetrics", "ngl_volumes", "field_codes", "market_prices", "report_archives",
                "search_responses", "scraped_articles", "news_extracts"]


def warehouse_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load audit: rows in each input table (metadata-only counts where Parquet allows)."""
    return row_count_table(spark, [(n, read_input(spark, source_dir, n)) for n in INPUT_TABLES])


def build_production_warehouse(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write all eight warehouse tables in dependency order and report their row counts.

    The raw tables are stored first; every derived table is then computed from
    the stored copies, so each step reads exactly what the step before wrote.
    Report lines and emissions are partitioned by month, so month filters
    prune whole folders.  Snapshot folders are named after the step, so a
    rerun overwrites its own output rather than adding copies.
    """
    store = _store(spark, source_dir, target)
    vol = store.replace(read_input(spark, source_dir, "volumetrics"), "volumetrics", "build",
                        partition_by=["ProductionMonth"])
    ngl = store.replace(read_input(spark, source_dir, "ngl_volumes"), "ngl_volumes", "build",
                        partition_by=["ProductionMonth"])
    codes = store.replace(read_input(spark, source_dir, "field_codes"), "field_codes", "build")
    prices = store.replace(warehouse.market_price_benchmarks(read_input(spark, source_dir, "market_prices")),
                           "market_prices", "build")
    facilities = store.replace(warehouse.build_facilities(vol), "facilities", "build")
    operators = store.replace(warehouse.build_operators(vol), "operators", "build")
    wells = store.replace(warehouse.build_wells(ngl, codes), "wells", "build")
    emissions = store.replace(warehouse.build_facility_emissions(vol), "facility_emissions", "build",
                              partition_by=["production_month"])
    return row_count_table(spark, [
        ("volumetrics", vol), ("ngl_volumes", ngl), ("facilities", facilities), ("operators", operators),
        ("field_codes", codes), ("wells", wells), ("facility_emissions", emissions), ("market_prices", prices),
    ])
