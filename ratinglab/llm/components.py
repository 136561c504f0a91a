"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b: longs).

    Each round every node joins the neighbour that is least in that round's
    order, links are redrawn between the nodes joined to, and inner links
    vanish.  The order is new each round (ids XOR a constant), so long chains
    shrink by a constant factor too.  Rounds are written to the shared store;
    no neighbourhood is gathered in one place.
    """
    links = saved(links.where("a <> b").select("a", "b").distinct(), "links")
    rounds: list[DataFrame] = []
    while not links.isEmpty():
        mask = F.lit((0x9E3779B97F4A7C15 * (len(rounds) + 1)) & 0x7FFFFFFFFFFFFFFF)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = saved(both.groupBy(F.col("a").alias("node")).agg(
            F.min(F.col("b").bitwiseXOR(mask)).alias("least")).select(
            "node", F.least("least", F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("root")), "joined")
        rounds.append(joined)
        a, b = (joined.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        links = saved(links.join(a, "a").join(b, "b").where("root_a <> root_b").select(
            F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
    if not rounds:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    result = rounds[0]
    for later in rounds[1:]:
        later = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        result = result.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return result
