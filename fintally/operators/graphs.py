"""Connected components of a graph that is stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fintally.sources.tables import materialize


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Return ``(node, component)`` for every node that has a link to another node.

    ``component`` is the smallest node reachable. Every pass points each node's
    larger neighbours at the smallest node around it, then does the same with
    its smaller neighbours, until only stars around the smallest nodes are left;
    the number of passes grows with the logarithm of the longest chain. The
    links are stored after each pass, so a lost executor repeats one pass at
    most, and only two totals per pass reach the driver. Links with a NULL end
    and links of a node to itself are ignored.
    """
    links = materialize(links.where(F.col(a) != F.col(b))
                        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
                        .distinct(), "component_links")
    before = None
    while (state := _totals(links)) != before:
        before = state
        links = materialize(_shrink_low(_shrink_high(links)), "component_links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())


def _totals(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("lowest"))


def _shrink_high(links: DataFrame) -> DataFrame:
    """Point each node's larger neighbours at the smallest node around it."""
    return (links.join(_lowest(links), F.col("low") == F.col("node"), "left")
            .select("high", F.coalesce("lowest", "low").alias("low")).distinct())


def _shrink_low(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    ends = links.join(_lowest(links), F.col("high") == F.col("node"))
    return (ends.select(F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("lowest").alias("low")),
                                          F.struct(F.col("low").alias("high"), F.col("lowest").alias("low"))))
                        .alias("link"))
            .select("link.*").where("high <> low").distinct())
