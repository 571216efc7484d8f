"""Dominion Land Survey addresses → approximate coordinates, region and type labels.

A facility's legal location (township, range, meridian, section) is turned
into a point near the centre of its township row and section band.  Latitude
is computed in exact decimal arithmetic; longitude involves a cosine and is a
DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longitude of meridians W1..W6 in degrees west; any other meridian uses 110.
MERIDIAN_BASE_LONGITUDE = {1: 97.4573, 2: 102.0, 3: 106.0, 4: 110.0, 5: 114.0, 6: 118.0}
DEFAULT_BASE_LONGITUDE = 110.0

# Facility type codes and their display names; anything else is "Other".
FACILITY_TYPE_NAMES = {"BT": "Battery", "GP": "Gas Plant", "GS": "Gas Gathering System", "IF": "Injection Facility"}

# Provincial bounding box kept by the facility dimension (inclusive).
LATITUDE_RANGE = (48.5, 60.5)
LONGITUDE_RANGE = (-121.0, -109.0)


def dls_latitude(township: Column, section: Column) -> Column:
    """Latitude, DECIMAL(12,6): township row centre plus a section-band offset."""
    # 49 degrees at the first township's edge, 0.08674 degrees per township row,
    # 0.01445 degrees per band of six sections.
    t = township.cast("decimal(10,0)")
    s = section.cast("decimal(10,0)")
    base = F.lit(49).cast("decimal(2,0)") + (t - F.lit(0.5).cast("decimal(2,1)")) * F.lit("0.08674").cast("decimal(5,5)")
    band = F.floor((s - F.lit(1)) / F.lit(6)).cast("decimal(20,0)") - F.lit("2.5").cast("decimal(2,1)")
    return F.round(base + band * F.lit("0.01445").cast("decimal(5,5)"), 6).cast("decimal(12,6)")


def base_longitude(meridian: Column) -> Column:
    expr = None
    for m, lon in MERIDIAN_BASE_LONGITUDE.items():
        expr = (F.when(meridian == m, F.lit(lon)) if expr is None else expr.when(meridian == m, F.lit(lon)))
    return expr.otherwise(F.lit(DEFAULT_BASE_LONGITUDE))


def dls_longitude(township: Column, rng: Column, meridian: Column) -> Column:
    """Longitude, DOUBLE: meridian base plus range offset shrunk by cos(latitude of the row)."""
    # A range is 9.656 km (six miles) wide; a degree of longitude is 111.32 km times cos(latitude).
    row_lat = (F.lit(49.0) + (township.cast("double") - 0.5) * 0.08674)
    offset = (rng.cast("double") - 0.5) * 9.656 / (F.lit(111.32) * F.cos(F.radians(row_lat)))
    return F.round(-(base_longitude(meridian) + offset), 6)


def survey_region(township: Column, rng: Column, meridian: Column) -> Column:
    """Coarse region name from the survey grid; the first matching rule wins."""
    return (
        F.when(township >= 70, "Peace Country")
        .when((township >= 55) & (meridian <= 4), "Athabasca")
        .when((township >= 55) & (meridian >= 5), "West-Central Alberta")
        .when(township >= 35, "Central Alberta")
        .when((township >= 20) & (rng >= 15), "Foothills")
        .otherwise("Southeast Alberta")
    )


def facility_type_name(code: Column) -> Column:
    """Display name of an exact facility type code; anything else, NULL included, is Other."""
    mapping = F.create_map(*[F.lit(x) for kv in FACILITY_TYPE_NAMES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, code), F.lit("Other"))


def within_bounds(lat: Column, lon: Column) -> Column:
    """True inside the provincial box; a NULL coordinate fails."""
    return F.coalesce(lat.between(*LATITUDE_RANGE) & lon.between(*LONGITUDE_RANGE), F.lit(False))
