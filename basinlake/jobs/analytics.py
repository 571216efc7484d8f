"""Runnable analytics jobs over the production inputs: each takes (spark, source_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinlake.plans import analytics, decline, network, quality, reconcile, trace, warehouse
from basinlake.session import store_root
from basinlake.sources.tables import TableStore, read_input


def _vol(spark, src) -> DataFrame:
    return read_input(spark, src, "volumetrics")


def _ngl(spark, src) -> DataFrame:
    return read_input(spark, src, "ngl_volumes")


def _wells(spark, src) -> DataFrame:
    return warehouse.build_wells(_ngl(spark, src), read_input(spark, src, "field_codes"))


def facility_operator_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a facility's majority operator differs from its previous reported month."""
    return analytics.facility_operator_changes(_vol(spark, source_dir))


def emissions_intensity_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facilities ranked by (flare + vent) / produced gas over the whole period, highest first."""
    return analytics.emissions_intensity_ranking(_vol(spark, source_dir))


def operator_benchmarking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oil per producing facility by operator, with its percentile rank among operators."""
    return analytics.operator_benchmarking(_vol(spark, source_dir))


def formation_production_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and 90th percentile of lifetime oil per well, by formation."""
    return analytics.formation_production_percentiles(_wells(spark, source_dir))


def approx_formation_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and p90 of lifetime oil per well; rank error about 1/accuracy."""
    return analytics.approx_formation_percentiles(_wells(spark, source_dir))


def approx_operator_facility_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct facilities and months per operator."""
    return analytics.approx_operator_facility_counts(_vol(spark, source_dir))


def well_decline_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exponential decline per well: minus the least-squares slope of ln(oil) on months on production."""
    return analytics.well_decline_rates(_ngl(spark, source_dir))


def production_price_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of monthly oil production with the light-oil benchmark."""
    return analytics.production_price_correlation(_vol(spark, source_dir), read_input(spark, source_dir, "market_prices"))


def water_cut_by_well(spark: SparkSession, source_dir: str) -> DataFrame:
    """Water share of each well's lifetime liquids."""
    return analytics.water_cut_by_well(_wells(spark, source_dir))


def gas_oil_ratio_by_formation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Produced gas to oil ratio per formation, m3 of gas per m3 of oil."""
    return analytics.gas_oil_ratio_by_formation(_wells(spark, source_dir))


def ngl_yield_by_facility(spark: SparkSession, source_dir: str) -> DataFrame:
    """Natural gas liquids recovered per unit of raw gas at each reporting facility."""
    return analytics.ngl_yield_by_facility(_ngl(spark, source_dir))


def unmatched_field_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Field codes on well lines that the lookup does not name, with line and well counts."""
    return analytics.unmatched_field_codes(_ngl(spark, source_dir), read_input(spark, source_dir, "field_codes"))


def inactive_wells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells with no oil or gas in the last ``quiet_months`` months of the reporting period."""
    return analytics.inactive_wells(_ngl(spark, source_dir))


def active_wells_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct producing wells per month and formation."""
    return analytics.active_wells_by_month(_ngl(spark, source_dir), _wells(spark, source_dir))


def facility_monthly_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Produced volume and daily rate per facility, month and product (bbl/d or mcf/d)."""
    return analytics.facility_monthly_rates(_vol(spark, source_dir))


def regional_monthly_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly oil, gas and water per survey region through the geocoded facilities."""
    v = _vol(spark, source_dir)
    return analytics.regional_monthly_production(v, warehouse.build_facilities(v))


def operator_monthly_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly production by product group per operator, production lines only."""
    return analytics.operator_monthly_production(_vol(spark, source_dir))


def wells_with_facility_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every well with its reporting facility's coordinates and region (NULL when unplaced)."""
    return analytics.wells_with_facility_locations(_wells(spark, source_dir),
                                                   warehouse.build_facilities(_vol(spark, source_dir)))


def facility_volume_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts plus production against dispositions, injection and on-site use per facility-month-product."""
    return analytics.facility_volume_balance(_vol(spark, source_dir))


def validate_volumetric_rows(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write failing lines with their rules to the quarantine table, then count failures per rule.

    The loaded volumetrics table itself is only read.
    """
    store = TableStore(spark, target or store_root(spark, source_dir))
    quarantined = store.replace(quality.quarantine_volumetric_lines(_vol(spark, source_dir)),
                                "volumetrics_quarantine")
    return quality.validate_volumetric_rows(quarantined)


def validate_ngl_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, unparseable and negative counts for each of the sixteen well measures."""
    return quality.validate_ngl_rows(_ngl(spark, source_dir))


def duplicate_report_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sets of equal lines (all 19 columns, NULL equal to NULL) with more than one member."""
    return quality.duplicate_report_lines(_vol(spark, source_dir))


def late_submissions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per production month: all lines, lines filed more than ``late_after_days`` after the month began."""
    return quality.late_submissions_by_month(_vol(spark, source_dir))


def facility_flow_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every facility (reporting or counterpart) with its network's smallest id and size."""
    return network.facility_flow_components(_vol(spark, source_dir))


def plant_supply_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each gas plant: facilities delivering to it directly or indirectly, and the longest shortest chain."""
    return network.plant_supply_reach(_vol(spark, source_dir))


def well_decline_curve_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hyperbolic (Arps) decline per well: initial rate, initial decline per month and exponent b."""
    return decline.well_decline_curve_fit(_ngl(spark, source_dir))


def forecast_well_production(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oil and gas forecasts for each active well for the next ``horizon`` months."""
    return decline.forecast_well_production(_ngl(spark, source_dir), _wells(spark, source_dir))


def operator_monthly_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flared, vented and fuel gas per operator business id and month, from facility-month emissions."""
    return analytics.operator_monthly_emissions(_vol(spark, source_dir))


def field_production_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wells and lifetime oil (bbl), gas (mcf) and water (m3) per field display name."""
    return analytics.field_production_summary(_wells(spark, source_dir))


def monthly_oil_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly produced oil in barrels valued at the light and heavy benchmarks (USD and CAD)."""
    return analytics.monthly_oil_value(_vol(spark, source_dir), read_input(spark, source_dir, "market_prices"))


def operator_name_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operator business ids reported under more than one name, with the names and line count."""
    return quality.operator_name_variants(_vol(spark, source_dir))


def facility_operator_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each run of consecutive reported months in which one operator held a facility."""
    return analytics.facility_operator_spans(_vol(spark, source_dir))


def regional_monthly_emissions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flared, vented and fuel gas per survey region and month, through the geocoded facilities."""
    v = _vol(spark, source_dir)
    return analytics.regional_monthly_emissions(warehouse.build_facility_emissions(v), warehouse.build_facilities(v))


def reconcile_wells_with_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Oil and gas per facility and month as its wells report them and as it does itself, with the difference."""
    return reconcile.reconcile_wells_with_facilities(_ngl(spark, source_dir), _vol(spark, source_dir))


def reconcile_facility_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What one facility says it sent to another beside what the other says it received, per month and product."""
    return reconcile.reconcile_facility_transfers(_vol(spark, source_dir))


def audit_warehouse_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that a join along each documented key between warehouse tables would lose."""
    vol = _vol(spark, source_dir)
    return reconcile.audit_warehouse_links({
        "volumetrics": vol, "ngl_volumes": _ngl(spark, source_dir), "field_codes": read_input(spark, source_dir, "field_codes"),
        "facilities": warehouse.build_facilities(vol), "operators": warehouse.build_operators(vol), "wells": _wells(spark, source_dir),
        "facility_emissions": warehouse.build_facility_emissions(vol)})


def operator_emissions_intensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operators ranked by flared plus vented gas per unit of gas produced."""
    return trace.operator_emissions_intensity(_vol(spark, source_dir))


def formation_type_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typical monthly oil of a well by its age, for each formation."""
    return trace.formation_type_curves(_ngl(spark, source_dir))


def detect_facility_outages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which a producing facility stood still, with the daily oil and gas lost."""
    return trace.detect_facility_outages(_vol(spark, source_dir))


def build_entity_graph(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write the links between wells, facilities, operators, fields and formations, and a table of the linked entities."""
    store = TableStore(spark, target or store_root(spark, source_dir))
    vol, ngl = _vol(spark, source_dir), _ngl(spark, source_dir)
    graph = store.replace(trace.build_entity_graph(vol, ngl), "entity_links")
    store.replace(trace.linked_entities(graph, vol, ngl), "entities")
    return graph


def build_map_tiles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write facility and well counts per map tile, in order of tiles, so that a map reads one tile from few row groups."""
    tiles = trace.build_map_tiles(warehouse.build_facilities(_vol(spark, source_dir)), _wells(spark, source_dir))
    order = ["zoom", "tile_x", "tile_y"]
    return TableStore(spark, target or store_root(spark, source_dir)).replace(
        tiles.repartitionByRange(*order).sortWithinPartitions(*order), "map_tiles")
