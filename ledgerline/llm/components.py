"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored


def _hang(links: DataFrame, upward: bool) -> DataFrame:
    """Hang each node's neighbours on the smallest of them: the larger ones
    (``upward``) or the smaller ones together with the node itself."""
    both = links.union(links.select("b", "a").toDF("a", "b")) if upward else links
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    joined = both.join(least, "a")
    if upward:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return hung.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: columns node, component.

    ``links`` has two columns of node ids; direction, repeated links, links of a
    node to itself and nulls do not matter.  Rounds of hanging neighbours on
    their smallest one flatten each component into a star; their number grows with
    the logarithm of its size.  Every round reduces by partial aggregation
    before it shuffles and ends in a stored table.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        links = stored(_hang(_hang(links, True), False), "links")
