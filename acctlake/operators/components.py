"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlake.session import stage


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest node around it.

    With ``only_larger`` the neighbours above the node move (its own links to
    smaller nodes stay with those), else the node and its neighbours below it.
    """
    both = links.select("src", "dst")
    if only_larger:
        both = both.union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    moved = both.join(low, "src")
    if only_larger:
        moved = moved.filter("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        moved = moved.filter("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst")).union(
            low.select("src", F.col("low").alias("dst"))
        )
    return moved.filter("src <> dst").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node of its part) for every node of ``links``.

    ``links`` has the columns ``src`` and ``dst``, in either order; loops and
    repeated links do no harm. Each round ties neighbours to the smallest node
    around them, which halves long chains, until nothing changes. Every round
    is written to the shared scratch folder, so plans stay short and lost
    executors cost one round at most.
    """
    links = stage(
        links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).filter("src <> dst").distinct(),
        "links",
    )
    mark = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            break
        mark = now
        links = stage(_to_smallest(_to_smallest(links, True), False), "links")
    # Each node is now tied to the smallest of its part only.
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).union(
        links.select(F.col("dst"), F.col("dst")).distinct()
    )
