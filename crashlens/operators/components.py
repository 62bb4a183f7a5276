"""Connected components of a bipartite graph given as an edge DataFrame.

Used to group crashes linked through shared vehicles. Labels propagate by
alternating minimum aggregations (entity -> smallest label of its nodes,
node -> smallest label of its entities), followed by pointer jumping (a node
takes its label's label), until no label changes. Every label is a node of
the same component and never grows, so the fixpoint labels each component by
its smallest node; pointer jumping makes long chains settle in a number of
rounds near the logarithm of their length. Every step
is a distributed aggregation; the driver only sees whether any label
changed. Each round's labels are written as a reliable checkpoint (in the shared
checkpoint folder), so lineage stays one round long and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.joins import hot_keys, salted_inner_join
from crashlens.session import shared_root


def connected_components(
    edges: DataFrame, node: str, entity: str, max_iterations: int = 100, hot_share: float = 0.001
) -> DataFrame:
    """Label each ``node`` with the smallest node of its component.

    ``edges`` holds (node, entity) pairs; two nodes are linked when they share
    an entity, and links chain. Returns (node, component) for every node
    that appears in ``edges``. Raises if labels have not settled after
    ``max_iterations`` rounds. Entities on at least ``hot_share`` of all
    edges (a vehicle in a large share of crashes, say) are found once and
    their edges salted over several tasks in every round.
    """
    shared_root(edges.sparkSession)
    pairs = edges.select(F.col(node).alias("node"), F.col(entity).alias("entity")).distinct().checkpoint()
    hot = hot_keys(pairs, ["entity"], hot_share, 1000)
    labels = pairs.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_iterations):
        entity_label = pairs.join(labels, "node").groupBy("entity").agg(F.min("label").alias("entity_label"))
        offered = (
            salted_inner_join(pairs, entity_label, ["entity"], hot=hot)
            .groupBy("node")
            .agg(F.min("entity_label").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.col("label").alias("before"), F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label")
        )
        # Pointer jumping: a node's label is itself a node of the same component, so taking that
        # node's label (from the previous, checkpointed round) too shortens label chains fast.
        jumped = stepped.alias("n").join(labels.alias("p"), F.col("n.label") == F.col("p.node"), "left")
        shorter = F.least(F.col("n.label"), F.coalesce(F.col("p.label"), F.col("n.label")))
        updated = jumped.select("n.node", "n.before", shorter.alias("label")).checkpoint()
        settled = updated.where("label != before").isEmpty()
        labels = updated.drop("before")
        if settled:
            return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not settle within {max_iterations} iterations")
