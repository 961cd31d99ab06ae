"""Connected components of an undirected graph held as an edge DataFrame.

Min-label propagation with pointer jumping: every round each node takes the smallest
label among itself and its neighbours, then jumps to its label's label. Labels only
decrease and always name a node of the same component, so the fixpoint labels every
node with its component's smallest node id; jumping makes long chains converge in a
logarithmic number of rounds instead of their length. Each round is a join and a
grouping (combined map-side, so a high-degree node costs one partial row per task) and
is checkpointed to the shared checkpoint folder, which keeps the lineage short and lets a
lost executor recompute one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmine.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """``(node, component)`` for every node of ``edges(src, dst)`` (and of ``nodes(node)``).

    ``component`` is the smallest node id of the node's component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    seeds = both.select(F.col("a").alias("node"))
    if nodes is not None:
        seeds = seeds.unionByName(nodes.select("node"))
    labels = seeds.distinct().select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = both.join(labels.withColumnRenamed("node", "a"), "a").select(F.col("b").alias("node"), "label")
        step = (labels.unionByName(offered).groupBy("node").agg(F.min("label").alias("label"))
                .checkpoint())
        target = step.select(F.col("node").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (step.join(target, "label", "left")
                  .select("node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
                  .checkpoint())
        changed = (jumped.alias("n").join(labels.alias("o"), "node")
                   .where(F.col("n.label") != F.col("o.label")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def product_name_clusters(lines: DataFrame) -> DataFrame:
    """Clusters of references and descriptions linked through shared purchase lines.

    Nodes are distinct non-null references and descriptions; a line holding both links
    them. ``cluster_id`` is the smallest reference of the cluster (null for a cluster of
    descriptions only), members are sorted, and ``n_lines`` counts lines whose reference
    lies in the cluster.
    """
    ref_node = F.concat(F.lit("r"), F.col("ref"))
    des_node = F.concat(F.lit("s"), F.col("designation"))
    edges = (lines.where(F.col("ref").isNotNull() & F.col("designation").isNotNull())
             .select(ref_node.alias("src"), des_node.alias("dst")).distinct())
    nodes = (lines.where(F.col("ref").isNotNull()).select(ref_node.alias("node"))
             .unionByName(lines.where(F.col("designation").isNotNull()).select(des_node.alias("node"))))
    comp = connected_components(edges, nodes)
    kind = F.substring("node", 1, 1)
    name = F.expr("substring(node, 2)")
    members = comp.select("component", kind.alias("kind"), name.alias("name"))
    per_ref = (lines.where(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("n")))
    ref_lines = (per_ref.join(members.where("kind = 'r'").withColumnRenamed("name", "ref"), "ref")
                 .groupBy("component").agg(F.sum("n").alias("n_lines")))
    clusters = members.groupBy("component").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "r", F.col("name")))).alias("refs"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "s", F.col("name")))).alias("designations"))
    return (clusters.join(ref_lines, "component", "left")
            .select(F.try_element_at("refs", F.lit(1)).alias("cluster_id"), "refs", "designations",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines")))
