"""Product groups and geological formations.

Product codes are matched by case-sensitive substring, so one code can fall in
several groups (for example a blended crude code).  Formations come from the
first four characters of a pool code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Product groups: the substrings of ProductID that place a line in each group.
PRODUCT_GROUP_SUBSTRINGS = {
    "oil": ("OIL", "CRD"),
    "gas": ("GAS",),
    "condensate": ("CND", "COND"),
    "water": ("WTR", "WATER"),
}

# Formation names by the first four characters of the pool code; anything else is "Other".
FORMATION_BY_POOL_PREFIX = {
    "0950": "Montney",
    "0800": "Mannville",
    "0952": "Spirit River",
    "0951": "Cardium",
    "0176": "Duvernay",
    "0524": "Leduc",
    "0250": "Edmonton",
    "0801": "Upper Mannville",
    "0728": "Nisku",
    "0961": "Viking",
    "0310": "Halfway",
    "0953": "Wilrich",
    "0803": "Lower Mannville",
    "0802": "Basal Quartz",
    "0218": "Debolt",
    "0508": "Kiskatinaw",
    "0248": "Dunvegan",
    "0280": "Ellerslie",
    "0300": "Gething",
    "0276": "Elkton",
    "0192": "Charlie Lake",
    "0336": "Glauconite",
    "0251": "Wabamun",
    "0720": "Nordegg",
    "0999": "Miscellaneous",
}


def in_product_group(product_id: Column, group: str) -> Column:
    """True when the code contains any of the group's substrings (NULL code: NULL)."""
    return reduce(lambda a, b: a | b, [product_id.contains(s) for s in PRODUCT_GROUP_SUBSTRINGS[group]])


def is_oil(product_id: Column) -> Column:
    return in_product_group(product_id, "oil")


def is_gas(product_id: Column) -> Column:
    return in_product_group(product_id, "gas")


def is_condensate(product_id: Column) -> Column:
    return in_product_group(product_id, "condensate")


def is_water(product_id: Column) -> Column:
    return in_product_group(product_id, "water")


def formation(pool: Column) -> Column:
    """Formation name from a pool code's four-character prefix; NULL or unknown → Other."""
    mapping = F.create_map(*[F.lit(x) for kv in FORMATION_BY_POOL_PREFIX.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.substring(pool, 1, 4)), F.lit("Other"))
