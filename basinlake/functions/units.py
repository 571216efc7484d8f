"""Unit conversions used by the production reports.

Liquids are reported in cubic metres, gas in thousands of cubic metres and
energy in gigajoules.  Reports convert to barrels, thousand cubic feet and
per-day rates with these factors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors: barrels per m3, thousand cubic feet per e3m3, average days per month.
BBL_PER_M3 = 6.2898
MCF_PER_E3M3 = 35.3147
DAYS_PER_MONTH = 30.44


def m3_to_bbl(c: Column) -> Column:
    return c * F.lit(BBL_PER_M3)


def e3m3_to_mcf(c: Column) -> Column:
    return c * F.lit(MCF_PER_E3M3)


def per_day(monthly: Column, months: Column | int = 1) -> Column:
    return monthly / (months * F.lit(DAYS_PER_MONTH))
