"""Addresses that one typing slip turns into each other.

Comparing every address with every other, or with all of its domain, would grow with the
square of a common domain. Instead each address lists itself and what is left of it without
one of its characters. Two addresses one slip apart always share such a remainder: a lost
character leaves the shorter address, a replaced one what stands around it, and two swapped
neighbours what is left without one of the two.

So one equality join finds all of them, and a common domain or name costs no more than its
addresses and their near matches. Only numbers go through that join, a hash of the remainder and
the number of the address; the pairs found are then compared as text, which removes other pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadline.sources.checkpoints import materialize


def address_rows(*tables: DataFrame) -> DataFrame:
    """(email, rows) of every address in some tables with a column ``email``."""
    rows = tables[0].select("email")
    for table in tables[1:]:
        rows = rows.unionByName(table.select("email"))
    return rows.where("email is not null").groupBy("email").agg(F.count(F.lit(1)).alias("rows"))


def _without(place: Column) -> Column:
    return F.concat(F.substring("email", F.lit(1), place - 1), F.substring("email", place + 1, F.length("email")))


def _swapped(place: Column) -> Column:
    return F.concat(F.substring("email", F.lit(1), place - 1), F.substring("email", place + 1, F.lit(1)),
                    F.substring("email", place, F.lit(1)), F.substring("email", place + 2, F.length("email")))


def _one_slip() -> Column:
    """Whether one slip turns ``email`` into ``similar_email``."""
    size, edits = F.length("email"), F.levenshtein("email", "similar_email")
    swap = F.exists(F.sequence(F.lit(1), size - 1), lambda place: _swapped(place) == F.col("similar_email"))
    return (edits == 1) | F.when((edits == 2) & (size == F.length("similar_email")) & (size > 1), swap).otherwise(F.lit(False))


def remainders(numbered: DataFrame) -> DataFrame:
    """(id, rest) for every remainder of every address; numbers only, since this is by far the largest table."""
    places = F.sequence(F.lit(0), F.length("email"))  # Without its 0th character an address is whole.
    rests = F.array_distinct(F.transform(places, lambda place: F.xxhash64(_without(place))))
    return numbered.select("id", F.explode(rests).alias("rest"))


def similar_addresses(addresses: DataFrame) -> DataFrame:
    """Once per pair of different addresses one slip apart: all columns of both rows.

    A slip inserts, deletes or replaces one character or swaps two neighbours. ``addresses`` has one
    row per address. The columns of the greater address of a pair begin with ``similar_``.
    """
    numbered = materialize(addresses.withColumn("id", F.monotonically_increasing_id()), "addresses")
    rests = remainders(numbered)
    # Spark takes the remainders for as small as the addresses and might broadcast them.
    pairs = (rests.alias("a").join(rests.alias("b").hint("merge"), F.col("a.rest") == F.col("b.rest"))
             .where(F.col("a.id") < F.col("b.id"))
             .select(F.col("a.id").alias("one"), F.col("b.id").alias("other")).distinct())
    row = F.struct("email", *[c for c in addresses.columns if c != "email"])
    ends = (pairs.join(numbered.select(F.col("id").alias("one"), row.alias("x")), "one")
            .join(numbered.select(F.col("id").alias("other"), row.alias("y")), "other")
            .select(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))
    return ends.select("x.*", *[F.col(f"y.{c}").alias(f"similar_{c}") for c in addresses.columns]).where(_one_slip())


def slips(addresses: DataFrame) -> DataFrame:
    """(email, similar_email), once per pair of different addresses one slip apart, the smaller one first."""
    return similar_addresses(addresses.select("email")).select("email", "similar_email")


def misspelled_emails(staged_leads: DataFrame, staged_contracts: DataFrame) -> DataFrame:
    """Address pairs one slip apart, with how often each occurs and whether their digits differ."""
    digits = [F.regexp_replace(c, "[^0-9]", "") for c in ("email", "similar_email")]
    return similar_addresses(address_rows(staged_leads, staged_contracts)).select(
        "email", "similar_email", F.col("rows").alias("email_rows"), F.col("similar_rows").alias("similar_email_rows"),
        (digits[0] != digits[1]).alias("numbers_differ"))
