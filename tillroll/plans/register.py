"""Cleaning the customer register, whose places are spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import PLACE_COLUMNS

# All characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind at its ends."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def clean_customer_register(customers: DataFrame) -> DataFrame:
    """The register with each place in one spelling, and how many rows (``listings``)
    each distinct row stands for.

    Places lose white space at their ends, provinces also one final 省 or 市,
    and empty text becomes NULL. A customer listed with different places or
    sign-up days keeps a row for each.
    """
    places = {name: trimmed(name) for name in PLACE_COLUMNS}
    places["chinese_province"] = F.regexp_replace(places["chinese_province"], "[省市]\\z", "")
    cleaned = customers.withColumns({name: F.nullif(place, F.lit("")) for name, place in places.items()})
    return cleaned.groupBy("customer_key", "register_date", *PLACE_COLUMNS).agg(F.count("*").alias("listings"))
