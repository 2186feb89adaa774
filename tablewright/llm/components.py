"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (a, b).

    ``component`` is the smallest node that links reach.  In each round every
    node takes the smallest component among itself and its neighbours, and
    then the component that this one has itself, which halves long chains.
    Each round is checkpointed, so a lost executor costs one round at most.
    Null ends are ignored; nodes without a link are not listed.
    """
    both = links.where("a is not null and b is not null and a <> b")
    both = both.select("a", "b").union(both.select("b", "a")).distinct().checkpoint()
    state = both.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")).checkpoint()
    while True:
        offered = both.join(state, both.b == state.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearer = state.join(offered, "node").select("node", "component", F.least("component", "near").alias("low"))
        jump = state.select(F.col("node").alias("low"), F.col("component").alias("beyond"))
        moved = (
            nearer.join(jump, "low")
            .select("node", F.least("low", "beyond").alias("component"), (F.least("low", "beyond") < F.col("component")).alias("moved"))
            .checkpoint()
        )
        state = moved.select("node", "component")
        if moved.where("moved").isEmpty():
            return state
