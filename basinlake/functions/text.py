"""Text and time helpers for the market-news tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Energy keywords that make an article relevant (matched anywhere, any case).
ENERGY_KEYWORDS = ("oil", "gas", "crude", "petroleum", "brent", "wti", "lng", "energy", "barrel", "opec", "fuel",
                   "diesel", "gasoline", "hydrocarbon")

# First number in free text: digits, optionally in comma-separated groups of three, optional fraction.
PRICE_NUMBER_PATTERN = r"[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def norm(c) -> Column:
    """Trimmed, lower-cased text; NULL when nothing is left."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def mentions_any(c, keywords=ENERGY_KEYWORDS) -> Column:
    """True when the text contains any keyword, ignoring case and word boundaries; NULL text gives False."""
    pattern = "(?i)(" + "|".join(keywords) + ")"
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def first_price(c) -> Column:
    """First number mentioned in the text, commas removed, as DOUBLE; NULL when there is none."""
    found = F.regexp_extract(_col(c), PRICE_NUMBER_PATTERN, 0)
    return F.nullif(F.regexp_replace(found, ",", ""), F.lit("")).try_cast("double")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_month(ts) -> Column:
    """``yyyy-MM`` of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later`` (negative when reversed)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_HOUR))
