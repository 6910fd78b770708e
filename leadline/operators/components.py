"""Connected components of a graph given as a table of links.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond": each step hangs a vertex's neighbours on its smallest
neighbour. Link tables never grow beyond their first size, and the number of rounds
depends on the logarithm of the component size, not on the length of chains.

A vertex with very many links is no hot spot: its minimum is aggregated before the
shuffle, and the join that hands the minimum back reads two stored tables, so adaptive
execution can split its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.sources.checkpoints import ScratchTables


def _hang_on_minimum(tables: ScratchTables, links: DataFrame, name: str) -> DataFrame:
    """(u, v, m) for links (u, v), m being the smallest vertex among u and its v."""
    lowest = tables.write(links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), f"{name}-min")
    return links.join(lowest, "u")


def _signature(links: DataFrame) -> tuple:
    """Equal for equal link sets; the hash sum is over decimals, so it cannot overflow."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(v, label) for every vertex that has a link to another vertex.

    ``label`` is the smallest vertex of the component, itself included; vertices may be
    of any ordered type. Links are undirected; repeated links, self-links and links with
    a null end are allowed and the latter two are ignored. Vertices without links are
    components of their own and are not returned.
    """
    tables = ScratchTables(links.sparkSession, "components")
    ends = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
    current = tables.write(ends.where("a != b").select("u", "v").distinct(), "links")
    seen = _signature(current)
    while seen[0]:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = tables.write(_hang_on_minimum(tables, both, "large").where("v > u and v != m")
                             .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct(), "large")
        hung = _hang_on_minimum(tables, large, "small")
        small = tables.write(hung.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
                             .where("u != v").distinct(), "small")
        tables.drop(current, large)
        current, before, seen = small, seen, _signature(small)
        if seen == before:
            break
    return current.select(F.col("u").alias("v"), F.col("v").alias("label")).unionByName(
        current.select("v", F.col("v").alias("label")).distinct())
