"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wicketlake.sources.tables import written



def _hooked(links: DataFrame, towards_larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    side = both if towards_larger else links
    least = side.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    if towards_larger:
        joined = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        joined = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        joined = joined.union(least.select("a", F.col("least").alias("b")))
    return joined.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) for every node of ``links(a, b)``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours too. The
    links never outnumber those at the start and end as one star per
    component. Each round is written to the shared folder, so a lost executor
    costs at most one round. Links with a null end are ignored.
    """
    clean = links.where("a is not null and b is not null and a <> b")
    current = written(clean.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or mark[0] == 0:
            break
        before = mark
        current = written(_hooked(written(_hooked(current, True), "components"), False), "components")
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select(F.col("component").alias("node"), "component").distinct())
